"""Rows that a dated load can't place, and runs that must not start."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.sources.tables import SourceTables
from tidemark.plans.daily import fresh_warehouse
from tidemark.plans.loads import METADATA_TABLE, run_daily_load
from tidemark.plans.partners import PARTNER_FEEDS, PartnerTables, quarantine_undated


def test_undated_partner_rows_are_quarantined_as_often_as_delivered(spark, odd):
    tables, warehouse = PartnerTables(spark, odd), fresh_warehouse(spark, "quarantine-test")
    for _ in range(2):
        path = quarantine_undated(tables, warehouse)
    kept = {r["source"]: r["count"] for r in spark.read.parquet(path).groupBy("source").count().collect()}
    delivered = {feed: tables.read(name).where(F.col("report_date").isNull()).count() for name, feed in PARTNER_FEEDS.items()}
    assert kept == delivered and sum(delivered.values()) > 0


def test_an_unknown_job_stops_the_run_before_any_table_is_written(spark, sf001):
    warehouse = fresh_warehouse(spark, "unknown-job")
    with pytest.raises(ValueError, match="unknown job: lines"):
        run_daily_load(spark, PartnerTables(spark, sf001), warehouse, ("metadata", "lines"))
    assert warehouse.read(spark, METADATA_TABLE) is None


def test_arrivals_are_taken_and_reported_once(spark, sf001):
    from tidemark.functions.casts import cast_rejects
    from tidemark.operators.marts import PRODUCT_FEED_TYPES
    from tidemark.plans import arrivals
    from tidemark.plans.daily import fresh_warehouse

    tables, warehouse = SourceTables(spark, sf001), fresh_warehouse(spark, "t-arrivals")
    taken = [arrivals.take_arrivals(spark, tables, warehouse, until) for until in ("2026-10-01 00:00:00", "2026-12-01 00:00:00", None)]
    assert sum(taken) == tables.product.count() and all(taken)
    gold = sorted(map(str, warehouse.read(spark, arrivals.SKU_ARRIVALS).collect()))
    rejected = arrivals.rejected_values(spark, warehouse).groupBy("column_name", "value").agg({"n": "sum"})
    assert sorted(map(str, map(tuple, rejected.collect()))) == sorted(map(str, map(tuple, cast_rejects(tables.product, PRODUCT_FEED_TYPES).collect())))
    assert arrivals.take_arrivals(spark, tables, warehouse) == 0
    assert sorted(map(str, warehouse.read(spark, arrivals.SKU_ARRIVALS).collect())) == gold
