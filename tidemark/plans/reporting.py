"""Reporting queries over a folder of delivered source tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame over
the whole of the delivered feeds: current rows are selected per natural key,
facts are aggregated before metadata is attached, and periods come from the
fiscal calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import marts
from tidemark.operators.analytics import ratio
from tidemark.operators.current import current_source, current_source_measures
from tidemark.plans.loads import typed_current_products
from tidemark.sources.tables import CAMPAIGN, CONVERSION, ENGAGEMENT, ENTERPRISE, SourceTables


def current_delivery(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Current engagement and conversion measures (per natural key) and current campaign rows."""
    t = SourceTables(spark, data_dir)
    return (
        current_source_measures(t.engagement, ENGAGEMENT, marts.ENGAGEMENT_MEASURES),
        current_source_measures(t.conversion, CONVERSION, marts.CONVERSION_MEASURES),
        current_source(t.campaign, CAMPAIGN),
    )


def line_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery per ad line over every delivered date, with campaign attributes."""
    return marts.line_performance(*current_delivery(spark, data_dir))


def age_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery per ad line and age band over every delivered date."""
    return marts.age_performance(*current_delivery(spark, data_dir))


def gender_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery per ad line and gender over every delivered date."""
    return marts.gender_performance(*current_delivery(spark, data_dir))


def sku_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units and revenue per ad line and SKU from the typed product feed."""
    t = SourceTables(spark, data_dir)
    return marts.sku_performance(typed_current_products(t.product), current_source(t.campaign, CAMPAIGN))


def campaign_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current campaign attributes for every date and line with activity."""
    t = SourceTables(spark, data_dir)
    return marts.campaign_metadata(t.engagement, t.conversion, current_source(t.campaign, CAMPAIGN))


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = SourceTables(spark, data_dir)
    return t.program, current_source(t.enterprise, ENTERPRISE), t.fiscal_calendar


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend per feed and campaign of the second platform's two feeds."""
    program, enterprise, _ = _feeds(spark, data_dir)
    return marts.campaign_summary(program, enterprise)


def fiscal_campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per feed and fiscal month of the second platform (the summary table's contents)."""
    return marts.fiscal_campaign_summary(*_feeds(spark, data_dir))


def with_fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily line delivery with fiscal year, quarter, month and week attached."""
    t = SourceTables(spark, data_dir)
    return marts.with_fiscal_calendar(line_performance(spark, data_dir), t.fiscal_calendar)


def fiscal_month_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line delivery and return on spend per fiscal month."""
    t = SourceTables(spark, data_dir)
    daily = marts.with_fiscal_calendar(
        line_performance(spark, data_dir), t.fiscal_calendar, columns=("fiscal_year", "fiscal_month")
    )
    sums = [F.sum(m).cast(marts.MEASURE_TYPES[m]).alias(m) for m in marts.DELIVERY_MEASURES]
    out = daily.groupBy("fiscal_year", "fiscal_month", "line_id").agg(*sums)
    return out.withColumn("roas", ratio(F.col("revenue"), F.col("spend")))


def campaign_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery per campaign, each line counted under the campaign it had that day."""
    daily = line_performance(spark, data_dir)
    sums = [F.sum(m).cast(marts.MEASURE_TYPES[m]).alias(m) for m in marts.DELIVERY_MEASURES]
    return daily.groupBy("report_date", "campaign_id").agg(F.count_distinct("line_id").alias("n_lines"), *sums)
