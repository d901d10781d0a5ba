"""Data-quality jobs over a folder of delivered source tables (each takes ``(spark, data_dir)``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.casts import cast_date_lenient, cast_decimal_safe
from tidemark.operators import quality
from tidemark.operators.current import current_source_measures
from tidemark.operators.marts import MONEY
from tidemark.sources.tables import (
    CAMPAIGN,
    CONVERSION,
    ENGAGEMENT,
    ENTERPRISE,
    PRODUCT,
    SOURCES,
    SourceTables,
)

DATED_SOURCES = (ENGAGEMENT, CONVERSION, PRODUCT, CAMPAIGN, ENTERPRISE)


def validate_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered columns and types of every source against its declaration."""
    t = SourceTables(spark, data_dir)
    return quality.validate_schemas(spark, {name: (spec.declared_schema, t.read(name).schema) for name, spec in SOURCES.items()})


def _report_date(spec, df: DataFrame):
    return cast_date_lenient(F.col("report_date")) if spec is PRODUCT else F.col("report_date")


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report date and delivery instant per source, and its lag behind the freshest."""
    t = SourceTables(spark, data_dir)
    sources = {}
    for spec in (ENGAGEMENT, CONVERSION, PRODUCT, CAMPAIGN, ENTERPRISE, SOURCES["program_spend"]):
        df = t.read(spec.name)
        loaded = F.col("loaded_at") if "loaded_at" in df.columns else None
        sources[spec.name] = (df, _report_date(spec, df), loaded)
    return quality.source_freshness(spark, sources)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and report date: rows, exact repeats, restated keys and current rows."""
    t = SourceTables(spark, data_dir)
    frames = []
    for spec in DATED_SOURCES:
        df = t.read(spec.name)
        rep = quality.duplicate_deliveries(df, spec.natural_key, _report_date(spec, df), spec.version_col)
        frames.append(rep.select(F.lit(spec.name).alias("source"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def measure_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and negative counts of every delivered measure, per source."""
    t = SourceTables(spark, data_dir)
    plan = {
        "engagement_metrics": (t.engagement, {m: F.col(m) for m in ("impressions", "clicks", "spend")}),
        "conversion_metrics": (t.conversion, {m: F.col(m) for m in ("conversions", "revenue")}),
        "product_metrics": (t.product, {"units": F.col("units"), "revenue": cast_decimal_safe(F.col("revenue"))}),
        "program_spend": (t.program, {m: F.col(m) for m in ("spend", "impressions", "clicks")}),
        "enterprise_spend": (t.enterprise, {"spend": F.col("spend")}),
    }
    frames = [quality.measure_quality(df, measures).select(F.lit(name).alias("source"), "*") for name, (df, measures) in plan.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-delivered against current spend (engagement) and revenue (conversion) per day."""
    t = SourceTables(spark, data_dir)
    e = quality.restatement_totals(t.engagement, ENGAGEMENT.natural_key, "spend", money=MONEY)
    c = quality.restatement_totals(t.conversion, CONVERSION.natural_key, "revenue", money=MONEY)
    return e.select(F.lit("engagement").alias("source"), "*").unionByName(c.select(F.lit("conversion").alias("source"), "*"))


def settling_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and revenue of each report date after every later delivery, to tell when figures are final."""
    t = SourceTables(spark, data_dir)
    product = t.product.withColumns({
        "date_text": F.col("report_date"), "report_date": cast_date_lenient(F.col("report_date")), "revenue": cast_decimal_safe(F.col("revenue")),
    }).where("report_date is not null")
    product_key = ["date_text", *[k for k in PRODUCT.natural_key if k != "report_date"]]
    feeds = {
        "engagement": (t.engagement, ENGAGEMENT.natural_key, "spend"),
        "conversion": (t.conversion, CONVERSION.natural_key, "revenue"),
        "product": (product, product_key, "revenue"),
    }
    frames = [quality.settling_totals(*feed).select(F.lit(name).alias("source"), "*") for name, feed in feeds.items()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivering engagement or conversions that never appear in campaign metadata."""
    t = SourceTables(spark, data_dir)
    known = t.campaign.select("line_id").distinct()
    e = t.engagement.join(known, "line_id", "left_anti")
    c = t.conversion.join(known, "line_id", "left_anti")
    dates = e.select("line_id", "report_date").unionByName(c.select("line_id", "report_date")).groupBy("line_id").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        F.count_distinct("report_date").alias("n_dates"),
    )
    spend = current_source_measures(e, ENGAGEMENT, ["spend"]).groupBy("line_id").agg(F.sum("spend").alias("spend"))
    revenue = current_source_measures(c, CONVERSION, ["revenue"]).groupBy("line_id").agg(F.sum("revenue").alias("revenue"))
    out = dates.join(spend, "line_id", "left").join(revenue, "line_id", "left")
    return out.select(
        "line_id", "first_date", "last_date", "n_dates",
        F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY).alias("spend"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
