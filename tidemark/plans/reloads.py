"""Reloads of loaded dates whose sources changed afterwards.

The daily load only looks past gold's latest date, so rows delivered late for
dates already loaded would never arrive.  A reload finds those dates by the
delivery instants in the sources and recomputes exactly them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.instants import utc_instant
from tidemark.plans.daily import VisibleSourceTables, fresh_warehouse
from tidemark.plans.loads import LINE_JOB, LINE_TABLE, LoadJob, Warehouse, incremental_load, upsert_partitions
from tidemark.sources.sinks import is_one_of, write_staging
from tidemark.sources.tables import SourceTables


class SourceTablesOnDates(SourceTables):
    """The source feeds restricted to some report dates."""

    def __init__(self, spark: SparkSession, data_dir: str, dates: Sequence[_dt.date]):
        super().__init__(spark, data_dir)
        self.dates = dates

    def read(self, name: str) -> DataFrame:
        return super().read(name).where(is_one_of("report_date", self.dates))


def stale_dates(tables: SourceTables, sources: Sequence[str], loaded_at: str, last_date: _dt.date) -> list[_dt.date]:
    """Report dates up to ``last_date`` for which any source delivered rows at or after ``loaded_at`` (at most one per day)."""
    found = None
    for name in sources:
        late = tables.read(name).where((F.col("loaded_at") >= utc_instant(loaded_at)) & (F.col("report_date") <= F.lit(last_date)))
        dates = late.select("report_date").distinct()
        found = dates if found is None else found.unionByName(dates)
    return sorted(row.report_date for row in found.distinct().collect())


def reload_dates(spark: SparkSession, job: LoadJob, data_dir: str, warehouse: Warehouse, dates: Sequence[_dt.date]) -> None:
    """Recompute a job's rows of the given dates from all current rows and merge them; other partitions aren't touched."""
    if not dates:
        return
    batch = job.table.conform(job.build(SourceTablesOnDates(spark, data_dir, dates), None, None))
    _, staged = write_staging(batch, warehouse.staging(job.table))
    upsert_partitions(spark, job.table, warehouse.gold(job.table), staged.drop("load_id"), is_one_of(job.table.partition_col, dates))


def reload_late_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line table as loaded on 2026-11-16 for dates up to 2026-11-14, after reloading the dates that changed since."""
    loaded_at, last_date = "2026-11-16 00:00:00", _dt.date(2026, 11, 14)
    warehouse = fresh_warehouse(spark, "reload")
    incremental_load(spark, LINE_JOB, VisibleSourceTables(spark, data_dir, loaded_at), warehouse, end=last_date + _dt.timedelta(days=1))
    dates = stale_dates(SourceTables(spark, data_dir), LINE_JOB.sources, loaded_at, last_date)
    reload_dates(spark, LINE_JOB, data_dir, warehouse, dates)
    reloaded = is_one_of("report_date", dates) if dates else F.lit(False)
    return warehouse.read_or_empty(spark, LINE_TABLE).withColumn("reloaded", F.coalesce(reloaded, F.lit(False)))
