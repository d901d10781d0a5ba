"""The SKU table kept up to date with what has arrived, whatever dates the new rows are for.

Each run takes the product rows delivered since the last one, by their delivery
instant.  It types them once, merges them into a dated table of current
versions, and recomputes gold for exactly the dates they touch.  A log row
ends the run: a run that stops before takes the same rows again, which
changes nothing, and values it rejected count only once it is logged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.casts import cast_rejects, enforce_schema
from tidemark.functions.instants import utc_instant
from tidemark.operators.current import current_rows, current_source
from tidemark.operators.marts import PRODUCT_FEED_TYPES, sku_performance
from tidemark.plans.daily import fresh_warehouse
from tidemark.plans.loads import GoldTable, Warehouse, upsert_partitions
from tidemark.sources.sinks import commit_partitions, is_one_of, new_load_id, read_table_or_empty, recover_partitions, write_staging
from tidemark.sources.tables import CAMPAIGN, SourceTables

SKU_ARRIVALS = GoldTable(
    "sku_arrivals", ("report_date", "line_id", "sku_id"),
    "report_date date, line_id bigint, sku_id bigint, campaign_id bigint, line_name string, units bigint, revenue decimal(38,9), last_run int",
)
#: Current versions by raw natural key, with the run that took each.
TYPED_PRODUCTS = "report_date date, date_text string, line_id bigint, creative_id bigint, sku_id bigint, units bigint, revenue decimal(38,9), loaded_at timestamp, run int"
_TYPED_KEY = ("date_text", "line_id", "creative_id", "sku_id")
#: Instants are kept in microseconds since 1970, which no time zone setting changes.
_LOG = "run int, load_id long, taken_to long, rows long"


def arrival_log(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The finished runs: each one's load id, the latest delivery instant it took, and its rows."""
    return read_table_or_empty(spark, f"{warehouse.root}/arrivals/log", StructType.fromDDL(_LOG))


def rejected_values(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Each finished run's rejected date and revenue texts: load_id, column_name, value, n."""
    schema = StructType.fromDDL("column_name string, value string, n long, load_id long")
    rejects = read_table_or_empty(spark, warehouse.rejects(SKU_ARRIVALS), schema)
    return rejects.join(arrival_log(spark, warehouse).select("load_id"), "load_id", "left_semi")


def take_arrivals(spark: SparkSession, tables: SourceTables, warehouse: Warehouse, until: str | _dt.datetime | None = None) -> int:
    """Bring gold up to date with the product rows delivered before ``until``; returns how many were new.

    Rows must become visible in the order of their delivery instants: one that
    appears with an instant before the last run's end is not taken.
    """
    last = arrival_log(spark, warehouse).orderBy(F.desc("run")).first()
    new = tables.product
    if last is not None:
        new = new.where(F.col("loaded_at") > F.timestamp_micros(F.lit(last.taken_to)))
    if until is not None:
        new = new.where(F.col("loaded_at") < utc_instant(until))
    taken = new.agg(F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("loaded_at")).alias("taken_to")).first()
    if not taken.rows:
        return 0
    run, load_id = (last.run if last else 0) + 1, new_load_id()
    write_staging(cast_rejects(new, PRODUCT_FEED_TYPES), warehouse.rejects(SKU_ARRIVALS), load_id)

    typed = enforce_schema(new.withColumn("date_text", F.col("report_date")), PRODUCT_FEED_TYPES).where("report_date is not null")
    schema = StructType.fromDDL(TYPED_PRODUCTS)
    typed = typed.withColumn("run", F.lit(run)).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    _, batch = write_staging(typed, f"{warehouse.root}/staging/products", load_id)
    batch = batch.drop("load_id")
    # One entry for each day that the new rows report on, so the calendar bounds the list.
    dates = [row.report_date for row in batch.select("report_date").distinct().collect()]
    if dates:
        products = f"{warehouse.root}/typed/products"
        recover_partitions(spark, products)
        known = read_table_or_empty(spark, products, schema).where(is_one_of("report_date", dates))
        commit_partitions(current_rows(known.unionByName(batch), _TYPED_KEY), products, "report_date")

        touched = read_table_or_empty(spark, products, schema).where(is_one_of("report_date", dates))
        campaign = current_source(tables.campaign.where(is_one_of("report_date", dates)), CAMPAIGN)
        runs = touched.groupBy("report_date", "line_id", "sku_id").agg(F.max("run").alias("last_run"))
        rows = sku_performance(touched, campaign).join(runs, list(SKU_ARRIVALS.keys))
        _, staged = write_staging(SKU_ARRIVALS.conform(rows), warehouse.staging(SKU_ARRIVALS), load_id)
        upsert_partitions(spark, SKU_ARRIVALS, warehouse.gold(SKU_ARRIVALS), staged.drop("load_id"), is_one_of("report_date", dates))
    entry = spark.createDataFrame([(run, load_id, taken.taken_to, taken.rows)], _LOG)
    entry.coalesce(1).write.mode("append").parquet(f"{warehouse.root}/arrivals/log")
    return taken.rows


def load_sku_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SKU table after three runs, which took what had arrived by October 2026, by December, and all the rest."""
    tables, warehouse = SourceTables(spark, data_dir), fresh_warehouse(spark, "sku-arrivals")
    for until in ("2026-10-01 00:00:00", "2026-12-01 00:00:00", None):
        take_arrivals(spark, tables, warehouse, until)
    return warehouse.read_or_empty(spark, SKU_ARRIVALS)
