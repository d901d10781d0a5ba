"""The daily loads on catalog tables: sources, staging and gold are all addressed by name."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.loads import DATED_JOBS, LoadJob, run_daily_load
from tidemark.sources.catalog import CatalogSourceTables, CatalogWarehouse, register_feeds
from tidemark.sources.workspace import new_run_dir


def new_database(spark: SparkSession, label: str) -> str:
    """A fresh database whose tables lie in the session's shared run folder; returns its name."""
    name = f"tidemark_{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_run_dir(spark, label)}'")
    return name


def loaded_tables(spark: SparkSession, warehouse: CatalogWarehouse, jobs: Mapping[str, LoadJob] = DATED_JOBS) -> DataFrame:
    """Per job: its staging mode, how many rows its staging and gold tables hold, and gold's first and last date."""
    found = None
    for name, job in jobs.items():
        staged = warehouse.read_staging(spark, job.table)
        staged = staged if staged is not None else spark.createDataFrame([], job.table.schema)
        gold = warehouse.read_or_empty(spark, job.table).agg(
            F.count(F.lit(1)).alias("gold_rows"), F.min("report_date").alias("gold_from"), F.max("report_date").alias("gold_to")
        )
        row = staged.agg(F.count(F.lit(1)).alias("staged_rows")).crossJoin(gold)
        row = row.select(F.lit(name).alias("job"), F.lit(job.staging_mode).alias("write_mode"), "*")
        found = row if found is None else found.unionByName(row)
    return found


def load_catalog_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every job's tables after three daily runs: up to November 2026, the rest, and one with nothing to do."""
    database = new_database(spark, "catalog")
    register_feeds(spark, data_dir, database)
    tables, warehouse = CatalogSourceTables(spark, database), CatalogWarehouse(database)
    run_daily_load(spark, tables, warehouse, tuple(DATED_JOBS), end="2026-12-01")
    for _ in range(2):
        run_daily_load(spark, tables, warehouse, tuple(DATED_JOBS))
    return loaded_tables(spark, warehouse)
