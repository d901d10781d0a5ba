"""Delivery analytics jobs over a folder of delivered source tables (each takes ``(spark, data_dir)``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import analytics as A
from tidemark.operators.current import current_source, current_source_measures
from tidemark.functions.casts import cast_date_lenient
from tidemark.operators.marts import DELIVERY_MEASURES, MEASURE_TYPES, MONEY, PRODUCT_MONEY, SPEND_MONEY, delivery_measures, with_fiscal_calendar
from tidemark.plans.daily import fresh_warehouse
from tidemark.plans.loads import typed_current_products
from tidemark.plans.reporting import current_delivery
from tidemark.sources.sinks import overwrite_table, read_table
from tidemark.sources.tables import CAMPAIGN, ENGAGEMENT, ENTERPRISE, PRODUCT, SourceTables


def line_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime delivery KPIs per ad line."""
    e, c, _ = current_delivery(spark, data_dir)
    return A.line_kpis(delivery_measures(e, c, ["line_id"]))


def _product_line_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    products = typed_current_products(SourceTables(spark, data_dir).product)
    return products.groupBy("line_id", "sku_id").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(PRODUCT_MONEY).alias("revenue"),
    )


def top_skus_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five SKUs with the most attributed revenue per ad line."""
    per = _product_line_sku(spark, data_dir)
    top = A.top_per_group(per, "line_id", [F.col("revenue").desc(), F.col("sku_id").asc()], 5, "sku_rank")
    return top.select("line_id", F.col("sku_rank").cast("int"), "sku_id", "units", "revenue")


def creative_share_of_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each creative's share of its line's lifetime spend and impressions."""
    e = current_source_measures(SourceTables(spark, data_dir).engagement, ENGAGEMENT, ["spend", "impressions"])
    per = e.groupBy("line_id", "creative_id").agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
    )
    return A.shares_of_line(per)


def cross_platform_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily media spend of the ad-line platform and both feeds of the second platform."""
    t = SourceTables(spark, data_dir)
    line = current_source_measures(t.engagement, ENGAGEMENT, ["spend"]).select("report_date", F.col("spend").cast(MONEY).alias("line_spend"),
                                                           F.lit(None).cast(SPEND_MONEY).alias("program_spend"),
                                                           F.lit(None).cast(SPEND_MONEY).alias("enterprise_spend"))
    prog = t.program.select("report_date", F.lit(None).cast(MONEY).alias("line_spend"),
                            F.col("spend").cast(SPEND_MONEY).alias("program_spend"),
                            F.lit(None).cast(SPEND_MONEY).alias("enterprise_spend"))
    ent = current_source(t.enterprise, ENTERPRISE).select("report_date", F.lit(None).cast(MONEY).alias("line_spend"),
                                                          F.lit(None).cast(SPEND_MONEY).alias("program_spend"),
                                                          F.col("spend").cast(SPEND_MONEY).alias("enterprise_spend"))
    daily = line.unionByName(prog).unionByName(ent).groupBy("report_date").agg(
        F.coalesce(F.sum("line_spend"), F.lit(0)).cast(MONEY).alias("line_spend"),
        F.coalesce(F.sum("program_spend"), F.lit(0)).cast(SPEND_MONEY).alias("program_spend"),
        F.coalesce(F.sum("enterprise_spend"), F.lit(0)).cast(SPEND_MONEY).alias("enterprise_spend"),
    )
    total = (F.col("line_spend") + F.col("program_spend") + F.col("enterprise_spend")).cast(MONEY)
    return daily.withColumn("total_spend", total)


def line_flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivering ad line: flight dates, active days, lifetime totals, latest campaign."""
    t = SourceTables(spark, data_dir)
    flight = t.engagement.groupBy("line_id").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        F.count_distinct("report_date").alias("active_days"),
    )
    totals = current_source_measures(t.engagement, ENGAGEMENT, ["impressions", "spend"]).groupBy("line_id").agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"),
    )
    latest = current_source(t.campaign, CAMPAIGN).groupBy("line_id").agg(
        F.max_by("campaign_id", "report_date").alias("latest_campaign_id")
    )
    return flight.join(totals, "line_id").join(latest, "line_id", "left").select(
        "line_id", "first_date", "last_date", "active_days", "impressions", "spend", "latest_campaign_id"
    )


def week_over_week_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal-week spend per ad line next to the previous fiscal week's."""
    t = SourceTables(spark, data_dir)
    daily = A.daily_line_spend(current_source_measures(t.engagement, ENGAGEMENT, ["spend"]))
    weekly = with_fiscal_calendar(daily, t.fiscal_calendar, columns=("fiscal_year", "fiscal_week")).groupBy(
        "fiscal_year", "fiscal_week", "line_id"
    ).agg(F.sum("spend").cast(MONEY).alias("spend"))
    out = A.previous_period(weekly, ["line_id"], "fiscal_year", "fiscal_week", "spend", "prev_spend")
    return out.select("fiscal_year", "fiscal_week", "line_id", "spend", F.col("prev_spend").cast(MONEY),
                      (F.col("spend") - F.col("prev_spend")).cast(MONEY).alias("change"))


def spend_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-days whose spend departs sharply from the line's previous two weeks."""
    e = current_source_measures(SourceTables(spark, data_dir).engagement, ENGAGEMENT, ["spend"])
    return A.spend_anomalies(A.daily_line_spend(e))


def line_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend per line and day against that day's budget."""
    e, _, m = current_delivery(spark, data_dir)
    return A.cumulative_pacing(A.daily_line_spend(e), m)


def approx_distinct_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct delivering creatives per campaign and fiscal month."""
    t = SourceTables(spark, data_dir)
    pairs = t.engagement.select("report_date", "line_id", "creative_id").distinct()
    meta = current_source(t.campaign, CAMPAIGN).select("report_date", "line_id", "campaign_id")
    mapped = with_fiscal_calendar(pairs.join(meta, ["report_date", "line_id"], "left"), t.fiscal_calendar,
                                  columns=("fiscal_year", "fiscal_month"))
    est = A.approx_distinct(mapped, ["campaign_id", "fiscal_year", "fiscal_month"], "creative_id")
    return est.select("campaign_id", "fiscal_year", "fiscal_month", F.col("estimate").cast("bigint").alias("creatives"))


def approx_daily_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each line's daily spend."""
    e = current_source_measures(SourceTables(spark, data_dir).engagement, ENGAGEMENT, ["spend"])
    q = A.approx_quantiles(A.daily_line_spend(e), "line_id", F.col("spend").cast("double"), [0.5, 0.95])
    return q.select("line_id", F.col("days").cast("bigint"), F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


def approx_top_skus(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The best-selling SKUs by units over current typed product rows (top ``k``).

    Units are summed per SKU with partial aggregation (a popular SKU is
    combined map-side), then the top ``k`` are taken without a full sort.
    """
    products = typed_current_products(SourceTables(spark, data_dir).product)
    per = products.groupBy("sku_id").agg(F.sum("units").cast("bigint").alias("units"))
    top = per.orderBy(F.col("units").desc(), F.col("sku_id").asc()).limit(k)
    ranked = A.top_per_group(top.withColumn("__all", F.lit(1)), "__all", [F.col("units").desc(), F.col("sku_id").asc()], k, "sku_rank")
    return ranked.select(F.col("sku_rank").cast("int"), "sku_id", "units")


def sku_fiscal_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product revenue, units, selling lines and most frequent title per SKU and fiscal month."""
    t = SourceTables(spark, data_dir)
    products = with_fiscal_calendar(typed_current_products(t.product), t.fiscal_calendar,
                                    columns=("fiscal_year", "fiscal_month"))
    grain = ["fiscal_year", "fiscal_month", "sku_id"]
    totals = products.groupBy(*grain).agg(
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(PRODUCT_MONEY).alias("revenue"),
        F.count_distinct("line_id").alias("n_lines"),
    )
    titles = products.where(F.col("sku_title").isNotNull()).groupBy(*grain, "sku_title").agg(F.count(F.lit(1)).alias("__n"))
    best = titles.groupBy(*grain).agg(F.min_by("sku_title", F.struct(-F.col("__n"), F.col("sku_title"))).alias("sku_title"))
    return totals.join(best, grain, "left").select(*grain, "sku_title", "units", "revenue", "n_lines")


def budget_overspend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad lines whose cumulative spend passed their budget: the first such day, with spend and budget then.

    Built on the daily pacing rows; lines that never overspend are absent.
    """
    pacing = line_pacing(spark, data_dir).where(F.col("cum_spend") > F.col("budget"))
    return pacing.groupBy("line_id").agg(
        F.min_by(F.struct("report_date", "cum_spend", "budget"), "report_date").alias("__first"),
        F.count(F.lit(1)).alias("days_over"),
    ).select(
        "line_id",
        F.col("__first.report_date").alias("first_over_date"),
        F.col("__first.cum_spend").alias("cum_spend"),
        F.col("__first.budget").alias("budget"),
        F.col("days_over").cast("bigint").alias("days_over"),
    )


AUDIENCE = ("age_band", "gender", "device_type")


def audience_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery per fiscal month for every combination of age band, gender and device, with all subtotals.

    Facts are summed per day and audience first, so the subtotals are taken
    over a few rows per day and a busy audience is combined before the shuffle.
    """
    e, c, _ = current_delivery(spark, data_dir)
    daily = delivery_measures(e, c, ["report_date", *AUDIENCE])
    months = with_fiscal_calendar(daily, SourceTables(spark, data_dir).fiscal_calendar, columns=("fiscal_year", "fiscal_month"))
    clean = months.withColumns({d: F.lower(F.trim(d)) for d in AUDIENCE})
    period = ["fiscal_year", "fiscal_month"]
    subsets = [[*period, *[d for i, d in enumerate(AUDIENCE) if chosen >> i & 1]] for chosen in range(2 ** len(AUDIENCE))]
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in AUDIENCE])
    sums = [F.sum(m).cast(MEASURE_TYPES[m]).alias(m) for m in DELIVERY_MEASURES]
    totals = clean.groupingSets(subsets, *period, *AUDIENCE).agg(grouped_by.alias("grouped_by"), *sums)
    return totals.select(*period, "grouped_by", *AUDIENCE, *DELIVERY_MEASURES)


def product_catalog(products: DataFrame) -> DataFrame:
    """One row per product of the current feed rows: its most frequent title and the dates it first and last sold.

    Titles are counted per product and text before the product's rows meet,
    so a popular product is one row per title there.
    """
    title = F.trim("sku_title")
    sold = F.when(F.col("units") > 0, cast_date_lenient(F.col("report_date")))
    titles = products.select("sku_id", F.when(title != "", title).alias("title"), sold.alias("sold")).groupBy("sku_id", "title").agg(
        F.count("*").alias("n"), F.min("sold").alias("first_sold"), F.max("sold").alias("last_sold")
    )
    best = F.max(F.when(F.col("title").isNotNull(), F.struct("n", "title")))
    return titles.groupBy("sku_id").agg(
        best["title"].alias("sku_title"), F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold")
    )


def build_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the product table by the catalog of the delivered product feed; read it back."""
    path = fresh_warehouse(spark, "catalog").gold("product_catalog")
    overwrite_table(product_catalog(current_source(SourceTables(spark, data_dir).product, PRODUCT)), path)
    return read_table(spark, path)
