"""Streaming jobs over a folder of delivered source tables (each takes ``(spark, data_dir)``).

Each job streams the folder's feeds to completion (``availableNow``) with a
fresh checkpoint and returns the table it maintains, read back.  Started
again with the same checkpoint after more files land, a job picks up only
the new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.daily import fresh_warehouse
from tidemark.sources.sinks import read_table
from tidemark.sources.tables import CAMPAIGN, ENGAGEMENT
from tidemark.streaming import feeds


def stream_engagement_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean engagement table (current version per natural key) built by streaming the feed."""
    root = fresh_warehouse(spark, "stream-engagement").root
    feeds.upsert_current_versions(spark, data_dir, ENGAGEMENT, f"{root}/engagement_current", f"{root}/_checkpoint")
    return read_table(spark, f"{root}/engagement_current", ENGAGEMENT.declared_schema)


def stream_metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current daily metadata snapshot per ad line built by streaming campaign rows."""
    root = fresh_warehouse(spark, "stream-metadata").root
    feeds.upsert_current_versions(spark, data_dir, CAMPAIGN, f"{root}/campaign_current", f"{root}/_checkpoint")
    return read_table(spark, f"{root}/campaign_current", CAMPAIGN.declared_schema)


def stream_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day line totals kept current while engagement and conversion rows stream in."""
    from pyspark.sql.types import StructType

    root = fresh_warehouse(spark, "stream-totals").root
    feeds.stream_line_totals(spark, data_dir, root, f"{root}/_checkpoint")
    table = read_table(spark, f"{root}/line_totals", StructType.fromDDL(feeds.LINE_TOTALS_DDL))
    return table if table is not None else spark.createDataFrame([], feeds.LINE_TOTALS_DDL)


LATE_DDL = "source string, report_date date, rows bigint, late_rows bigint"


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and late rows per source and report date, counted as the feeds stream in."""
    from pyspark.sql.types import StructType

    root = fresh_warehouse(spark, "stream-late").root
    feeds.stream_late_arrivals(spark, data_dir, f"{root}/late_arrivals", f"{root}/_checkpoint")
    table = read_table(spark, f"{root}/late_arrivals", StructType.fromDDL(LATE_DDL))
    return table if table is not None else spark.createDataFrame([], LATE_DDL)


def stream_product_feed_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed product table built by streaming the raw feed (rows that fail typing go to quarantine)."""
    root = fresh_warehouse(spark, "stream-product").root
    feeds.stream_product_feed_typed(spark, data_dir, f"{root}/typed", f"{root}/quarantine", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/typed")


def stream_sku_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's units and revenue per day, kept current while the raw product feed streams in."""
    from pyspark.sql.types import StructType

    root = fresh_warehouse(spark, "stream-sku").root
    feeds.stream_sku_totals(spark, data_dir, root, f"{root}/_checkpoint")
    table = read_table(spark, f"{root}/sku_totals", StructType.fromDDL(feeds.SKU_TOTALS_DDL))
    return (table if table is not None else spark.createDataFrame([], feeds.SKU_TOTALS_DDL)).drop(feeds.SLOT)
