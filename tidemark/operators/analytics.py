"""Delivery analytics: KPIs, shares, pacing, anomalies, rankings and sketches.

All inputs are current rows (see ``tidemark.operators.current``).  Window
functions here are partitioned by ad line over rows already aggregated to one
per line and day (or per line and product), so a window partition is bounded
by the calendar or the catalogue, never by the raw row count.  Top-k filters
on ``row_number`` are planned with a partial limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 6)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def daily_line_spend(engagement: DataFrame) -> DataFrame:
    """Spend per (report_date, line_id) with NULL spend as 0."""
    return engagement.groupBy("report_date", "line_id").agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend")
    )


def line_kpis(line_totals: DataFrame) -> DataFrame:
    """Click-through, cost per click, conversion rate and return on ad spend per line."""
    return line_totals.select(
        "*",
        ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        ratio(F.col("spend"), F.col("clicks")).alias("cpc"),
        ratio(F.col("conversions"), F.col("clicks")).alias("cvr"),
        ratio(F.col("revenue"), F.col("spend")).alias("roas"),
    )


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_name: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def shares_of_line(per_creative: DataFrame) -> DataFrame:
    """Each creative's share of its line's spend and impressions."""
    w = Window.partitionBy("line_id")
    return per_creative.select(
        "*",
        ratio(F.col("spend"), F.sum("spend").over(w)).alias("spend_share"),
        ratio(F.col("impressions"), F.sum("impressions").over(w)).alias("impression_share"),
    )


def cumulative_pacing(daily: DataFrame, campaign: DataFrame) -> DataFrame:
    """Cumulative spend to date per line against the line's budget on that day."""
    w = Window.partitionBy("line_id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.withColumn("cum_spend", F.sum("spend").over(w).cast(MONEY))
    budget = campaign.select("report_date", "line_id", "budget")
    out = cum.join(budget, ["report_date", "line_id"], "left")
    return out.select("report_date", "line_id", "spend", "cum_spend", "budget",
                      ratio(F.col("cum_spend"), F.col("budget")).alias("pacing"))


def spend_anomalies(daily: DataFrame, lookback_days: int = 14, min_prior: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Flag line-days whose spend departs from the line's previous ``lookback_days`` calendar days.

    The baseline is a range window over the day number, so gaps in delivery
    shrink the baseline instead of reaching further back.
    """
    day = F.unix_date(F.col("report_date"))
    w = Window.partitionBy("line_id").orderBy(day).rangeBetween(-lookback_days, -1)
    x = F.col("spend").cast("double")
    n_prior = F.count(x).over(w)
    mean = F.when(n_prior >= 2, F.avg(x).over(w))
    std = F.when(n_prior >= 2, F.stddev_samp(x).over(w))
    out = daily.select("report_date", "line_id", "spend", n_prior.alias("n_prior"), mean.alias("mean"), std.alias("stddev"))
    flagged = (F.col("n_prior") >= min_prior) & (F.col("stddev") > 0) & (
        F.abs(F.col("spend").cast("double") - F.col("mean")) > F.lit(sigmas) * F.col("stddev")
    )
    return out.withColumn("flagged", F.coalesce(flagged, F.lit(False)))


def previous_period(df: DataFrame, keys: list[str], year: str, period: str, value: str, prev_name: str) -> DataFrame:
    """``value`` of the immediately preceding ``period`` of the same ``year`` and keys; NULL when absent."""
    w = Window.partitionBy(*keys, year).orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.lag(value).over(w)
    return df.withColumn(prev_name, F.when(prev_period == F.col(period) - 1, prev_value))


def approx_distinct(df: DataFrame, group: list[str], col: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct counts per group from mergeable HLL sketches.

    Sketches stay exact lists for small groups and grow to a fixed
    2^lg_config_k registers for large ones (relative error about
    1.04 / sqrt(2^lg_config_k), 0.8 % at the default).
    """
    return df.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)).alias("estimate"))


def approx_quantiles(df: DataFrame, group: str, value: Column, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """``percentile_approx`` per group (GK summaries, rank error at most 1/accuracy)."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("days"), F.percentile_approx(value, probs, accuracy).alias("__q")
    )
