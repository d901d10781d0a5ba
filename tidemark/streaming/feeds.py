"""Structured Streaming versions of the feed-cleaning jobs.

Sources are read as file streams: every Parquet file named ``<feed>.parquet``
under a landing folder (sub-folders included) is one unit of arrival, so a
feed can land as many files over time.  Progress lives in a checkpoint
folder; a stopped query restarted with the same checkpoint neither loses nor
repeats files.

Sinks are made idempotent so that a micro-batch replayed after a failure
changes nothing:

* **current-version tables** (``upsert_current_versions``): each micro-batch
  is reduced to its current rows and merged into the date partitions it
  touches, the latest delivery instant winning; replaying rows that are
  already merged is a no-op;
* **derived totals** (``stream_line_totals``, ``stream_sku_totals``): after the
  current tables are updated, the totals of exactly the touched partitions are
  recomputed from them,
  so the result never depends on batch boundaries;
* **running counts** (``stream_late_arrivals``): a streaming aggregation whose
  state holds one row per source and day; updated rows replace their key;
* **append-only outputs** (``stream_product_feed_typed``): Spark's file sink,
  which commits each batch exactly once through its metadata log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.functions.instants import utc_midnight
from tidemark.operators.current import current_rows
from tidemark.operators.marts import delivery_performance
from tidemark.plans.feed_typing import quarantine_rows, typed_feed
from tidemark.sources.sinks import commit_partitions, is_one_of, read_table, recover_partitions
from tidemark.sources.tables import CAMPAIGN, CONVERSION, ENGAGEMENT, ENTERPRISE, PRODUCT, SourceSpec
from tidemark.operators.upsert import upsert


def read_feed_stream(spark: SparkSession, landing_dir: str, spec: SourceSpec,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over every ``<feed>.parquet`` in ``landing_dir``, however many folders below.

    Each may be a file or a folder of part files.  All files below
    ``landing_dir`` are listed and count towards ``max_files_per_trigger``;
    those of other feeds are left out by their path, without being opened.
    """
    reader = spark.readStream.schema(spec.declared_schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = F.concat(F.col("_metadata.file_path"), F.lit("/"))
    return reader.parquet(landing_dir).where(path.contains(f"/{spec.name}.parquet/"))


def _batch_dates(df: DataFrame, col: str = "report_date") -> list:
    # One value per delivered day in the micro-batch: bounded by the calendar.
    return [r[0] for r in df.select(col).distinct().collect()]


#: Partition column of tables that keep each day in several buckets.
SLOT = "slot"


def with_slot(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """``rows`` with the partition that each belongs to: its report date and a bucket by the hash of ``keys``."""
    day = F.coalesce(F.col("report_date").cast("string"), F.lit("none"))
    return rows.withColumn(SLOT, F.concat_ws(".", day, F.pmod(F.xxhash64(*keys), F.lit(buckets))))


def merge_current_versions(batch: DataFrame, table_path: str, keys: Sequence[str], version_col: str, schema: StructType,
                           partition_col: str = "report_date") -> list:
    """Merge a batch of delivered rows into a current-version table.

    The batch's current rows are unioned with the touched partitions of the
    table and reduced again to current rows, so the latest delivery instant
    wins whichever batch brought it.  Returns the touched partitions' values.
    """
    spark = batch.sparkSession
    touched = _batch_dates(batch, partition_col)
    if not touched:
        return []
    incoming = current_rows(batch.select(*schema.fieldNames()), keys, version_col)
    recover_partitions(spark, table_path, partition_col)
    existing = read_table(spark, table_path, schema)
    if existing is not None:
        incoming = current_rows(existing.where(is_one_of(partition_col, touched)).unionByName(incoming), keys, version_col)
    commit_partitions(incoming, table_path, partition_col)
    return touched


def _run(query_builder, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def upsert_current_versions(spark: SparkSession, landing_dir: str, spec: SourceSpec, table_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True, buckets: int = 0) -> StreamingQuery:
    """Stream a feed into a table holding only the current version of each natural key.

    The table has a partition for each report date.  With ``buckets`` each day
    is split into that many partitions (column ``slot``) by the hash of the
    key, and a late row rewrites only its own.  Choose as many as make a
    bucket of a usual day some hundred MB; the number must stay the same for
    the life of the table.
    """
    stream = read_feed_stream(spark, landing_dir, spec, max_files_per_trigger)
    schema, partition_col = spec.declared_schema, "report_date"
    if buckets:
        stream, partition_col = with_slot(stream, spec.natural_key, buckets), SLOT
        schema = StructType(list(schema)).add(SLOT, "string")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_current_versions(batch, table_path, spec.natural_key, spec.version_col, schema, partition_col)
        finally:
            batch.unpersist()

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


PRODUCT_VERSIONS_DDL = (
    "report_date date, date_text string, line_id bigint, creative_id bigint, sku_id bigint, units bigint, "
    "revenue decimal(38,9), loaded_at timestamp, slot string"
)
SKU_TOTALS_DDL = "report_date date, sku_id bigint, units bigint, revenue decimal(38,9), slot string"


def stream_sku_totals(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True, buckets: int = 1) -> StreamingQuery:
    """Keep each product's daily units and revenue (``<root>/sku_totals``) current while the raw feed streams in.

    The current version of every delivered row is kept under
    ``<root>/product_current``, in ``buckets`` partitions a day by product.  A
    restated row replaces its earlier version there, and the totals of exactly
    the touched partitions are summed anew, which takes the replaced version's
    units and revenue back.  A batch that is repeated after a failure finds its
    rows merged and changes nothing.  Rows whose date doesn't parse are left
    out; revenue that doesn't parse counts as 0.
    """
    current, totals = f"{root}/product_current", f"{root}/sku_totals"
    schema = StructType.fromDDL(PRODUCT_VERSIONS_DDL)
    raw = read_feed_stream(spark, landing_dir, PRODUCT, max_files_per_trigger).withColumn("date_text", F.col("report_date"))
    typed = with_slot(typed_feed(raw), ["sku_id"], buckets)
    typed = typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            slots = merge_current_versions(batch, current, ("date_text", "line_id", "creative_id", "sku_id"), "loaded_at", schema, SLOT)
        finally:
            batch.unpersist()
        if slots:
            rows = read_table(spark, current, schema).where(is_one_of(SLOT, slots))
            sums = rows.groupBy("report_date", "sku_id", SLOT).agg(
                F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,9)").alias("revenue"),
            )
            recover_partitions(spark, totals, SLOT)
            commit_partitions(sums, totals, SLOT)

    return _run(typed.writeStream.foreachBatch(apply), checkpoint, available_now)


_FACT_COLUMNS = ("report_date", "line_id", "creative_id", "age_band", "gender", "device_type",
                 "impressions", "clicks", "spend", "conversions", "revenue", "loaded_at")

LINE_TOTALS_DDL = (
    "report_date date, line_id bigint, impressions bigint, clicks bigint, spend decimal(38,6), "
    "conversions bigint, revenue decimal(38,6)"
)


def _tagged(df: DataFrame, source: str) -> DataFrame:
    cols = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in _FACT_COLUMNS]
    typed = df.select(*cols)
    return typed.select(
        F.lit(source).alias("source"),
        *[F.col(c).cast(t).alias(c) for c, t in zip(_FACT_COLUMNS, (
            "date", "bigint", "bigint", "string", "string", "string", "bigint", "bigint", "decimal(18,6)",
            "bigint", "decimal(18,6)", "timestamp"))],
    )


def stream_line_totals(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-day line totals current as engagement and conversion rows stream in.

    Both feeds are read as one tagged stream.  Each micro-batch updates the
    two current-version tables under ``root`` and then recomputes the line
    totals of exactly the dates it touched, from those tables.
    """
    e_path, c_path, totals_path = f"{root}/engagement_current", f"{root}/conversion_current", f"{root}/line_totals"
    stream = _tagged(read_feed_stream(spark, landing_dir, ENGAGEMENT, max_files_per_trigger), "e").unionByName(
        _tagged(read_feed_stream(spark, landing_dir, CONVERSION, max_files_per_trigger), "c")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _apply_totals(batch)
        finally:
            batch.unpersist()

    def _apply_totals(batch: DataFrame) -> None:
        e = batch.where(F.col("source") == "e")
        c = batch.where(F.col("source") == "c")
        touched = set(merge_current_versions(e, e_path, ENGAGEMENT.natural_key, "loaded_at", ENGAGEMENT.declared_schema))
        touched |= set(merge_current_versions(c, c_path, CONVERSION.natural_key, "loaded_at", CONVERSION.declared_schema))
        if not touched:
            return
        dates = sorted(touched)

        def day_rows(path, spec):
            df = read_table(spark, path, spec.declared_schema)
            if df is None:
                return spark.createDataFrame([], spec.declared_schema)
            return df.where(is_one_of("report_date", dates))

        e_cur, c_cur = day_rows(e_path, ENGAGEMENT), day_rows(c_path, CONVERSION)
        no_meta = spark.createDataFrame([], "report_date date, line_id bigint, campaign_id bigint, line_name string")
        totals = delivery_performance(e_cur, c_cur, no_meta).select(*[f.split(" ")[0] for f in LINE_TOTALS_DDL.split(", ")])
        commit_partitions(totals, totals_path, "report_date")

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def late_arrival_counts(stream: DataFrame, source: str, days_late: int = 2) -> DataFrame:
    """Per report date: rows delivered and rows delivered at or after report_date + ``days_late`` 00:00 UTC."""
    late = F.col("loaded_at") >= utc_midnight(F.col("report_date"), days_late)
    return stream.select(F.lit(source).alias("source"), "report_date", late.alias("__late"))


def stream_late_arrivals(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                         sources: Sequence[SourceSpec] = (ENGAGEMENT, CONVERSION, CAMPAIGN, ENTERPRISE),
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running counts of rows and late rows per source and report date, upserted per micro-batch."""
    tagged = None
    for spec in sources:
        s = late_arrival_counts(read_feed_stream(spark, landing_dir, spec, max_files_per_trigger), spec.name)
        tagged = s if tagged is None else tagged.unionByName(s)
    counts = tagged.groupBy("source", "report_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("__late").alias("late_rows")
    )
    keys = ("source", "report_date")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("source", "report_date", F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"))
        dates = _batch_dates(rows)
        if not dates:
            return
        recover_partitions(spark, table_path)
        existing = read_table(spark, table_path, rows.schema)
        merged = rows if existing is None else upsert(existing.where(is_one_of("report_date", dates)), rows, keys)
        commit_partitions(merged, table_path, "report_date")

    return _run(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now)


def stream_product_feed_typed(spark: SparkSession, landing_dir: str, typed_path: str, quarantine_path: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream the raw product feed into a typed table, diverting rows that fail typing to quarantine.

    Two file-sink queries over the same feed, each with its own checkpoint;
    the file sink commits every micro-batch exactly once.
    """
    raw = read_feed_stream(spark, landing_dir, PRODUCT, max_files_per_trigger)
    typed = typed_feed(raw).writeStream.format("parquet").option("path", typed_path)
    quarantined = quarantine_rows(raw).writeStream.format("parquet").option("path", quarantine_path)
    return (_run(typed, f"{checkpoint}/typed", available_now), _run(quarantined, f"{checkpoint}/quarantine", available_now))
