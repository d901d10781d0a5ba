"""Nothing is lost: NULL-date partitions, interrupted replacements, folder feeds, dates past a source's end."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.plans.replay import replay_daily_line_loads
from tidemark.sources import sinks
from tidemark.sources.tables import ENGAGEMENT
from tidemark.streaming import feeds


def test_a_replacement_stopped_between_its_renames_is_finished_on_the_next_read(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    sinks.overwrite_table(spark.range(3), path)
    renames = []

    def stop_before_the_second(session, src, dst, rename=sinks._rename):
        renames.append(dst)
        if len(renames) == 2:
            raise OSError("stopped for the test")
        rename(session, src, dst)

    monkeypatch.setattr(sinks, "_rename", stop_before_the_second)
    try:
        sinks.overwrite_table(spark.range(5), path)
    except OSError:
        pass
    monkeypatch.undo()
    assert not os.path.exists(path)
    assert sinks.read_table(spark, path).count() == 5


def test_partitions_without_a_date_are_selected_too(spark):
    rows = spark.createDataFrame([(None,), (dt.date(2026, 7, 1),), (dt.date(2026, 7, 2),)], "report_date date")
    assert rows.where(sinks.is_one_of("report_date", [None, dt.date(2026, 7, 1)])).count() == 2
    assert rows.where(sinks.is_one_of("report_date", [dt.date(2026, 7, 1)])).count() == 1


def test_a_stream_reads_a_feed_delivered_as_a_folder(spark, sf001, tmp_path):
    delivered = spark.read.parquet(f"{sf001}/{ENGAGEMENT.name}.parquet")
    landing = str(tmp_path / "landing")
    delivered.repartition(3).write.parquet(f"{landing}/{ENGAGEMENT.name}.parquet")
    table = str(tmp_path / "current")
    feeds.upsert_current_versions(spark, landing, ENGAGEMENT, table, str(tmp_path / "checkpoint"))
    keys = delivered.select(*ENGAGEMENT.natural_key).distinct().count()
    assert spark.read.parquet(table).count() == keys


def test_the_replay_loads_no_date_past_the_slowest_source(spark, sf001):
    last = replay_daily_line_loads(spark, sf001).agg(F.max("report_date")).first()[0]
    assert last <= dt.date(2026, 12, 29)
