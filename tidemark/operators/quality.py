"""Data-quality summaries of the delivered feeds.

Each summary is a few aggregations over the feeds, with partial aggregation
before every shuffle, so that a hot key or a heavily resent row group costs
one combined row per map task rather than all of its copies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.instants import utc_date


def validate_schemas(spark: SparkSession, schemas: Mapping[str, tuple[StructType, StructType]]) -> DataFrame:
    """Declared against delivered columns and types, one row per (table, column) on either side.

    ``schemas`` maps a table name to (declared, delivered) schemas.  Status is
    ``OK``, ``MISSING`` (declared, not delivered), ``UNEXPECTED`` (delivered,
    not declared) or ``TYPE_MISMATCH``.  Only schema metadata is involved.
    """
    rows = []
    for table, (declared, found) in schemas.items():
        d = {f.name: f.dataType.simpleString() for f in declared.fields}
        g = {f.name: f.dataType.simpleString() for f in found.fields}
        for name in list(d) + [n for n in g if n not in d]:
            dt, ft = d.get(name), g.get(name)
            status = "MISSING" if ft is None else "UNEXPECTED" if dt is None else "OK" if dt == ft else "TYPE_MISMATCH"
            rows.append((table, name, dt, ft, status))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, found_type string, status string"
    )


def source_freshness(spark: SparkSession, sources: Mapping[str, tuple[DataFrame, Column, Column | None]]) -> DataFrame:
    """Latest report date and delivery instant per source, and days behind the freshest source.

    ``sources`` maps a name to (frame, date expression, delivery-instant
    expression or None).  Rows whose date is NULL are ignored.
    """
    frames = []
    for name, (df, date_expr, loaded) in sources.items():
        instant = loaded if loaded is not None else F.lit(None).cast("timestamp")
        frames.append(
            df.select(date_expr.alias("__d"), instant.alias("__l"))
            .where(F.col("__d").isNotNull())
            .agg(F.max("__d").alias("max_report_date"), F.max("__l").alias("max_loaded_at"))
            .select(F.lit(name).alias("source"), "max_report_date", "max_loaded_at")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    freshest = F.max("max_report_date").over(Window.partitionBy(F.lit(1)))
    return out.withColumn("lag_days", F.datediff(freshest, F.col("max_report_date")).cast("int"))


def duplicate_deliveries(df: DataFrame, keys: Sequence[str], report_date: Column, version_col: str = "loaded_at") -> DataFrame:
    """Per report date: rows, exact repeats, restated keys and current rows (distinct keys).

    Copies share key and delivery instant, so distinct rows are distinct
    (key, instant) pairs.  Three aggregations, each partially combined.
    """
    keyed = df.select(*keys, F.col(version_col).alias("__v"), report_date.alias("__rd"))
    versions = keyed.groupBy(*keys, "__v").agg(F.first("__rd").alias("__rd"), F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy(*keys).agg(
        F.first("__rd").alias("__rd"), F.count(F.lit(1)).alias("__versions"), F.sum("__copies").alias("__rows")
    )
    return per_key.groupBy(F.col("__rd").alias("report_date")).agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        (F.sum("__rows") - F.sum("__versions")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("__versions") > 1).cast("bigint").alias("restated_keys"),
        F.count(F.lit(1)).cast("bigint").alias("current_rows"),
    )


def measure_quality(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Per measure: rows, NULL values and negative values (NULL is not negative), in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name, expr in measures.items():
        aggs.append(F.count_if(expr.isNull()).alias(f"__null_{name}"))
        aggs.append(F.count_if(expr < 0).alias(f"__neg_{name}"))
    counts = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(n).alias("measure"), F.col(f"__null_{n}").alias("null_values"), F.col(f"__neg_{n}").alias("negative_values"))
            for n in measures
        ]
    )
    return counts.select(F.col("__rows").alias("rows"), F.explode(entries).alias("m")).select(
        "m.measure",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("m.null_values").cast("bigint").alias("null_values"),
        F.col("m.negative_values").cast("bigint").alias("negative_values"),
    )


def restatement_totals(df: DataFrame, keys: Sequence[str], measure: str, version_col: str = "loaded_at",
                       money=None) -> DataFrame:
    """Per report date: the measure summed over first-delivered and over current versions.

    First and current versions are picked per key by ``min_by``/``max_by`` of
    the delivery instant in one partially combined aggregation.
    """
    per_key = df.groupBy(*keys).agg(
        F.min_by(measure, version_col).alias("__first"), F.max_by(measure, version_col).alias("__current")
    )
    out = per_key.groupBy("report_date").agg(
        F.coalesce(F.sum("__first"), F.lit(0)).alias("first_total"),
        F.coalesce(F.sum("__current"), F.lit(0)).alias("current_total"),
    )
    if money is not None:
        out = out.select("report_date", F.col("first_total").cast(money), F.col("current_total").cast(money))
    return out.withColumn("change", (F.col("current_total") - F.col("first_total")).cast(money) if money else
                          F.col("current_total") - F.col("first_total"))


def settling_totals(df: DataFrame, keys: Sequence[str], measure: str, version_col: str = "loaded_at") -> DataFrame:
    """How each report date's total changed with every UTC day on which rows of it were delivered.

    Each delivered version adds what it changes of its key's value, so one sort
    per natural key gives the change of every day, and running sums over the
    few days of a report date give the totals.  Repeats change nothing but
    their day counts.  ``df`` has ``report_date`` as a date and ``measure`` of
    at most 28 digits, 9 of them decimal; NULL counts as 0.
    """
    value = F.coalesce(F.col(measure), F.lit(0)).cast("decimal(28,9)")
    versions = df.groupBy("report_date", *[k for k in keys if k != "report_date"], version_col).agg(F.max(value).alias("value"))
    earlier = F.lag("value", 1).over(Window.partitionBy("report_date", *[k for k in keys if k != "report_date"]).orderBy(version_col))
    changed = versions.select(
        "report_date", utc_date(F.col(version_col)).alias("delivered_on"),
        (F.col("value") - F.coalesce(earlier, F.lit(0).cast("decimal(28,9)"))).alias("change"),
    )
    days = changed.groupBy("report_date", "delivered_on").agg(F.sum("change").cast("decimal(38,9)").alias("change"))
    total = F.sum("change").over(Window.partitionBy("report_date").orderBy("delivered_on")).cast("decimal(38,9)")
    return days.select("report_date", "delivered_on", F.date_diff("delivered_on", "report_date").alias("days_after"), total.alias("total"), "change")
