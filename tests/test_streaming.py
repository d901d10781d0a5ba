"""Streaming jobs give the batch result whatever the micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from tidemark.operators.current import current_source
from tidemark.operators.marts import delivery_measures
from tidemark.plans.loads import typed_current_products
from tidemark.sources.sinks import read_table
from tidemark.sources.tables import CAMPAIGN, CONVERSION, ENGAGEMENT, PRODUCT, SourceTables
from tidemark.streaming import feeds


def _land_in_parts(src_dir: str, name: str, landing: str, parts: int, only=None) -> None:
    """Split a feed by delivery instant into ``parts`` files under sub-folders of ``landing``.

    ``only`` limits the write to some of the parts, so a test can land the
    feed in several arrivals.
    """
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by("loaded_at")
    n = table.num_rows
    for i in only if only is not None else range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        folder = os.path.join(landing, f"arrival-{i:03d}")
        os.makedirs(folder, exist_ok=True)
        pq.write_table(chunk, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing")


def test_current_versions_survive_restarts_and_batching(spark, sf001, landing, tmp_path):
    table, ckpt = str(tmp_path / "current"), str(tmp_path / "ckpt")
    for step in ((0, 1), (2, 3)):
        _land_in_parts(sf001, ENGAGEMENT.name, landing, 4, only=step)
        feeds.upsert_current_versions(spark, landing, ENGAGEMENT, table, ckpt, max_files_per_trigger=1)
    want = current_source(SourceTables(spark, sf001).engagement, ENGAGEMENT)
    got = read_table(spark, table, ENGAGEMENT.declared_schema)
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_line_totals_do_not_depend_on_batch_boundaries(spark, sf001, landing, tmp_path):
    _land_in_parts(sf001, ENGAGEMENT.name, landing, 3)
    _land_in_parts(sf001, CONVERSION.name, landing, 2)
    root, ckpt = str(tmp_path / "root"), str(tmp_path / "ckpt")
    feeds.stream_line_totals(spark, landing, root, ckpt, max_files_per_trigger=2)
    t = SourceTables(spark, sf001)
    want = delivery_measures(current_source(t.engagement, ENGAGEMENT), current_source(t.conversion, CONVERSION),
                             ["report_date", "line_id"])
    got = read_table(spark, f"{root}/line_totals", StructType.fromDDL(feeds.LINE_TOTALS_DDL))
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_feeds_are_found_at_any_depth_and_apart_from_others(spark, sf001, landing, tmp_path):
    _land_in_parts(sf001, ENGAGEMENT.name, os.path.join(landing, "2026", "12", "31"), 1)
    _land_in_parts(sf001, ENGAGEMENT.name, os.path.join(landing, "2027", "01", "01", f"{ENGAGEMENT.name}.parquet"), 1)
    os.makedirs(os.path.join(landing, "other"))
    # Another feed's file, with a column of the same name and another type.
    pq.write_table(pa.table({"line_id": ["text"]}), os.path.join(landing, "other", f"x_{ENGAGEMENT.name}.parquet"))
    query = feeds.read_feed_stream(spark, landing, ENGAGEMENT).writeStream.format("parquet").option("path", str(tmp_path / "out"))
    query.option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2 * SourceTables(spark, sf001).engagement.count()


def test_late_arrival_counts_across_restarts(spark, sf001, landing, tmp_path):
    table, ckpt = str(tmp_path / "late"), str(tmp_path / "ckpt")
    for part in range(3):
        _land_in_parts(sf001, CAMPAIGN.name, landing, 3, only=(part,))
        feeds.stream_late_arrivals(spark, landing, table, ckpt, sources=(CAMPAIGN,))
    from tidemark.functions.instants import utc_midnight

    raw = SourceTables(spark, sf001).campaign
    want = raw.groupBy(F.lit("campaign_data").alias("source"), "report_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loaded_at") >= utc_midnight(F.col("report_date"), 2)).alias("late_rows"),
    )
    got = spark.read.parquet(table).select("source", "report_date", "rows", "late_rows")
    assert_same_rows(got, [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("buckets", [1, 3])
def test_sku_totals_take_replaced_versions_back(spark, sf001, landing, tmp_path, buckets):
    root, ckpt = str(tmp_path / "root"), str(tmp_path / "ckpt")
    for step in ((0, 1), (2,)):
        _land_in_parts(sf001, PRODUCT.name, landing, 3, only=step)
        feeds.stream_sku_totals(spark, landing, root, ckpt, max_files_per_trigger=1, buckets=buckets)
    want = typed_current_products(SourceTables(spark, sf001).product).groupBy("report_date", "sku_id").agg(
        F.sum("units").alias("units"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,9)").alias("revenue")
    )
    got = read_table(spark, f"{root}/sku_totals", StructType.fromDDL(feeds.SKU_TOTALS_DDL)).drop("slot")
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_a_late_row_rewrites_only_its_bucket(spark, landing, tmp_path):
    table, ckpt = str(tmp_path / "current"), str(tmp_path / "ckpt")
    columns = "report_date date, line_id long, campaign_id long, campaign_name string, line_name string, line_status string, budget decimal(18,2), loaded_at timestamp"

    def land(name: str, rows: list) -> None:
        spark.createDataFrame([(dt.date(2026, 7, 1), line, 1, "c", "l", "active", budget, loaded) for line, budget, loaded in rows], columns).write.parquet(
            os.path.join(landing, name, f"{CAMPAIGN.name}.parquet")
        )
        feeds.upsert_current_versions(spark, landing, CAMPAIGN, table, ckpt, buckets=4)

    day = dt.datetime(2026, 7, 2)
    land("first", [(line, decimal.Decimal(1), day) for line in range(40)])
    files = {part: os.listdir(os.path.join(table, part)) for part in os.listdir(table) if part.startswith("slot=")}
    assert len(files) == 4
    land("late", [(7, decimal.Decimal(2), day + dt.timedelta(days=9)), (7, decimal.Decimal(3), day - dt.timedelta(days=1))])
    changed = [part for part, own in files.items() if os.listdir(os.path.join(table, part)) != own]
    assert len(changed) == 1
    rows = {r.line_id: r.budget for r in read_table(spark, table, CAMPAIGN.declared_schema).collect()}
    assert len(rows) == 40 and rows[7] == 2 and sum(rows.values()) == 41
