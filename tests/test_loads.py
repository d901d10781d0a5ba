"""Incremental loads: skip on rerun, several loads equal one, breakdowns add up, backfills restate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import daily, reporting
from tidemark.plans.daily import fresh_warehouse
from tidemark.plans.loads import AGE_JOB, GENDER_JOB, LINE_JOB, LINE_TABLE, incremental_load, run_daily_load
from tidemark.sources.sinks import read_table
from tidemark.sources.tables import SourceTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_skips_and_changes_nothing(spark, sf001):
    t = SourceTables(spark, sf001)
    wh = fresh_warehouse(spark, "t-rerun")
    first = incremental_load(spark, LINE_JOB, t, wh)
    before = _rows(wh.read(spark, LINE_TABLE))
    second = incremental_load(spark, LINE_JOB, t, wh)
    assert first["status"] == "loaded" and first["rows"] == len(before)
    assert second["status"] == "skipped" and second["rows"] == 0
    assert _rows(wh.read(spark, LINE_TABLE)) == before


def test_several_windows_equal_one_load(spark, sf001):
    t = SourceTables(spark, sf001)
    one = fresh_warehouse(spark, "t-one")
    incremental_load(spark, LINE_JOB, t, one)
    many = fresh_warehouse(spark, "t-many")
    for end in ("2026-08-15", "2026-10-01", "2026-12-01"):
        incremental_load(spark, LINE_JOB, t, many, end=end)
    incremental_load(spark, LINE_JOB, t, many)
    assert _rows(many.read(spark, LINE_TABLE)) == _rows(one.read(spark, LINE_TABLE))


def test_breakdowns_add_up_to_line_totals(spark, sf001):
    t = SourceTables(spark, sf001)
    wh = fresh_warehouse(spark, "t-breakdown")
    for job in (LINE_JOB, AGE_JOB, GENDER_JOB):
        incremental_load(spark, job, t, wh)
    line = wh.read(spark, LINE_TABLE).select("report_date", "line_id", "spend", "impressions", "revenue")
    for job in (AGE_JOB, GENDER_JOB):
        sums = wh.read(spark, job.table).groupBy("report_date", "line_id").agg(
            F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"), F.sum("revenue").alias("revenue")
        )
        assert _rows(sums) == _rows(line)


def test_backfill_restates_only_its_window(spark, sf001):
    out = daily.backfill_line_window(spark, sf001)
    full = reporting.line_performance(spark, sf001)
    inside = F.col("report_date").between(dt.date(2026, 10, 1), dt.date(2026, 10, 10))
    assert _rows(out.where(inside)) == _rows(full.where(inside))
    assert out.where(F.col("report_date") > dt.date(2026, 10, 10)).count() == 0
    assert out.groupBy("report_date", "line_id").count().where("count > 1").count() == 0
    assert _rows(daily.backfill_line_window(spark, sf001)) == _rows(out)


def test_daily_run_reports_each_job_then_skips(spark, sf001):
    t = SourceTables(spark, sf001)
    wh = fresh_warehouse(spark, "t-daily")
    first = {r.job: r for r in run_daily_load(spark, t, wh).collect()}
    assert list(first) == ["metadata", "line", "age", "gender", "sku", "history", "discrepancy"]
    assert all(r.status == "loaded" for r in first.values())
    assert first["line"].end_date == dt.date(2026, 12, 30) and first["sku"].end_date == dt.date(2026, 12, 31)
    assert first["history"].start_date is None and first["history"].rows > 0
    second = {r.job: r for r in run_daily_load(spark, t, wh).collect()}
    for job in ("metadata", "line", "age", "gender", "sku"):
        assert second[job].status == "skipped" and second[job].rows == 0


def test_write_staging_tags_each_run(spark, sf001):
    staged = daily.write_staging_twice(spark, sf001)
    ids = [r.load_id for r in staged.select("load_id").distinct().collect()]
    assert len(ids) == 2
    batch = daily.line_batch_after_mark(spark, sf001).count()
    assert staged.count() == 2 * batch


def test_overwrite_from_itself_keeps_only_the_selected_rows(spark, sf001):
    out = daily.overwrite_active_campaigns(spark, sf001)
    assert out.count() > 0
    assert out.where(F.col("line_status") != "active").count() == 0


def test_failed_cast_stops_the_remaining_jobs(spark, sf001, monkeypatch):
    import pytest

    from tidemark.functions.casts import cast_strict
    from tidemark.plans import loads

    def failing_build(tables, start, end):
        # A batch whose declared int32 column cannot hold the values: the strict cast fails the run.
        return LINE_JOB.build(tables, start, end).withColumn("impressions", cast_strict(F.lit("x"), "int32", "impressions"))

    bad = loads.LoadJob("age", loads.AGE_TABLE, LINE_JOB.probes, failing_build)
    monkeypatch.setitem(loads.DATED_JOBS, "age", bad)
    wh = fresh_warehouse(spark, "t-fail")
    statuses = []
    with pytest.raises(Exception, match="cannot cast"):
        run_daily_load(spark, SourceTables(spark, sf001), wh, report=statuses.append)
    assert [s["status"] for s in statuses] == ["loaded", "loaded", "failed", *["not_run"] * 4]
    # Later jobs were already under way, yet neither staging nor gold shows them.
    for job in ("age", "gender", "sku"):
        assert wh.read(spark, loads.DATED_JOBS[job].table) is None
        assert read_table(spark, wh.staging(loads.DATED_JOBS[job].table)) is None
        assert read_table(spark, wh.rejects(loads.DATED_JOBS[job].table)) is None
    assert wh.read(spark, loads.HISTORY_TABLE) is None
    assert wh.read(spark, loads.DISCREPANCY_TABLE) is None
    assert wh.read(spark, loads.METADATA_TABLE) is not None


def test_schema_drift_stops_the_load(spark, sf001, tmp_path):
    import os
    import shutil

    import pytest

    from tidemark.sources.tables import SchemaDriftError

    drifted = str(tmp_path / "drifted")
    os.makedirs(drifted)
    for name in ("engagement_metrics", "campaign_data"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), drifted)
    # The conversion feed arrives with revenue as text instead of a decimal.
    conv = SourceTables(spark, sf001).conversion.withColumn("revenue", F.col("revenue").cast("string"))
    conv.coalesce(1).write.parquet(str(tmp_path / "conv"))
    part = [p for p in os.listdir(tmp_path / "conv") if p.endswith(".parquet")][0]
    shutil.copy(os.path.join(tmp_path, "conv", part), os.path.join(drifted, "conversion_metrics.parquet"))
    wh = fresh_warehouse(spark, "t-drift")
    with pytest.raises(SchemaDriftError, match="conversion_metrics"):
        incremental_load(spark, LINE_JOB, SourceTables(spark, drifted), wh)
    assert wh.read(spark, LINE_TABLE) is None
