"""Reporting marts built from current source rows.

The delivery tables (line, age band, gender) share one shape: engagement and
conversion facts are projected onto common columns, unioned and aggregated
once by the table's grain, and only then joined to campaign metadata.  The
union-then-aggregate plan has a single shuffle whose map side already
combines partial sums, so a hot ad line (one line can carry a large share of
the rows) is reduced before it reaches the wire, and the metadata join sees one
row per key, so nothing fans out.

Measures missing on one side, or NULL, count as 0.  A NULL breakdown value
(age band, gender) is its own group; values compare as delivered.  Facts
without metadata are kept with NULL attributes.

The grain, columns and joins of these marts are this library's own design for
the reporting tables the loads maintain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidemark.functions.casts import enforce_schema

MONEY = DecimalType(38, 6)
PRODUCT_MONEY = DecimalType(38, 9)
SPEND_MONEY = DecimalType(38, 2)

ENGAGEMENT_MEASURES = ("impressions", "clicks", "spend")
CONVERSION_MEASURES = ("conversions", "revenue")
DELIVERY_MEASURES = ENGAGEMENT_MEASURES + CONVERSION_MEASURES
MEASURE_TYPES = {
    "impressions": "bigint",
    "clicks": "bigint",
    "spend": MONEY,
    "conversions": "bigint",
    "revenue": MONEY,
}

# Declared types of the raw product feed, as the SKU load configures them.
PRODUCT_FEED_TYPES = {"report_date": "date", "revenue": "bignum"}


def _zero_sum(name: str, data_type) -> Column:
    return F.coalesce(F.sum(F.col(name)), F.lit(0)).cast(data_type).alias(name)


def delivery_measures(engagement: DataFrame, conversion: DataFrame, grain: Sequence[str],
                      together: Sequence[str] = ()) -> DataFrame:
    """Engagement and conversion measures summed per ``grain`` (union, then one aggregate).

    Rows with the same ``together`` columns, if given, come out in one partition.
    """
    grain = list(grain)
    # Measures keep their narrower delivered types until they are summed: fewer bytes are moved.
    facts = engagement.select(*grain, *ENGAGEMENT_MEASURES).unionByName(conversion.select(*grain, *CONVERSION_MEASURES), allowMissingColumns=True)
    facts = facts.repartition(*together) if together else facts
    return facts.groupBy(*grain).agg(*[_zero_sum(m, MEASURE_TYPES[m]) for m in DELIVERY_MEASURES])


def attach_campaign(facts: DataFrame, campaign: DataFrame, attributes: Sequence[str] = ("campaign_id", "line_name"),
                    keys: Sequence[str] = ("report_date", "line_id")) -> DataFrame:
    """Left-join current campaign attributes of the same date and line onto facts.

    Campaign rows grow with lines and days, so they are never gathered for a
    broadcast, which a small compressed file would otherwise suggest.
    """
    meta = campaign.select(*keys, *attributes).hint("merge")
    return facts.join(meta, on=list(keys), how="left")


def delivery_performance(engagement: DataFrame, conversion: DataFrame, campaign: DataFrame,
                         dims: Sequence[str] = ()) -> DataFrame:
    """Daily delivery per ad line and the given breakdown columns, with campaign attributes.

    Inputs are current rows.  Columns: ``report_date, line_id, *dims,
    campaign_id, line_name, impressions, clicks, spend, conversions, revenue``.
    """
    grain = ["report_date", "line_id", *dims]
    totals = delivery_measures(engagement, conversion, grain)
    out = attach_campaign(totals, campaign)
    return out.select(*grain, "campaign_id", "line_name", *DELIVERY_MEASURES)


def roll_up_delivery(base: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """``delivery_performance`` from measures per a finer grain that have their line's attributes of the day."""
    grain = ["report_date", "line_id", *dims, "campaign_id", "line_name"]
    return base.groupBy(*grain).agg(*[_zero_sum(m, MEASURE_TYPES[m]) for m in DELIVERY_MEASURES])


def line_performance(engagement: DataFrame, conversion: DataFrame, campaign: DataFrame) -> DataFrame:
    return delivery_performance(engagement, conversion, campaign)


def age_performance(engagement: DataFrame, conversion: DataFrame, campaign: DataFrame) -> DataFrame:
    return delivery_performance(engagement, conversion, campaign, ("age_band",))


def gender_performance(engagement: DataFrame, conversion: DataFrame, campaign: DataFrame) -> DataFrame:
    return delivery_performance(engagement, conversion, campaign, ("gender",))


def typed_product_rows(product: DataFrame) -> DataFrame:
    """The raw product feed with its declared types applied (dates lenient, revenue safe)."""
    return enforce_schema(product, PRODUCT_FEED_TYPES)


def sku_performance(product_typed_current: DataFrame, campaign: DataFrame) -> DataFrame:
    """Daily units and revenue per ad line and SKU, with campaign attributes.

    Input: current, typed product rows with a parsed date.
    """
    totals = product_typed_current.groupBy("report_date", "line_id", "sku_id").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        _zero_sum("revenue", PRODUCT_MONEY),
    )
    out = attach_campaign(totals, campaign)
    return out.select("report_date", "line_id", "sku_id", "campaign_id", "line_name", "units", "revenue")


METADATA_ATTRIBUTES = ("campaign_id", "campaign_name", "line_name", "line_status", "budget")


def active_keys(*facts: DataFrame, keys: Sequence[str] = ("report_date", "line_id")) -> DataFrame:
    """Distinct (date, line) pairs with any activity in the given fact tables."""
    frames = [f.select(*keys) for f in facts]
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    return u.distinct()


def campaign_metadata(engagement: DataFrame, conversion: DataFrame, campaign: DataFrame) -> DataFrame:
    """Current campaign attributes for every date and line that had engagement or conversion activity."""
    keys = active_keys(engagement, conversion)
    return attach_campaign(keys, campaign, METADATA_ATTRIBUTES).select("report_date", "line_id", *METADATA_ATTRIBUTES)


HISTORY_ATTRIBUTES = ("campaign_id", "line_name", "budget")


def campaign_history(campaign: DataFrame, keys: Sequence[str] = ("line_id",),
                     tracked: Sequence[str] = HISTORY_ATTRIBUTES, date_col: str = "report_date") -> DataFrame:
    """One row per run of unchanged attributes per line: ``valid_from``, exclusive ``valid_to``, ``is_current``.

    A run starts at a line's first row and wherever any tracked attribute
    differs from the previous row's (NULLs compare equal, text exactly).  Gaps
    in dates do not start runs.  The windows are per line over one row per
    day, so each window partition is bounded by the calendar.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    changed = F.row_number().over(w) == 1
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    runs = campaign.select(*keys, date_col, *tracked).withColumn("__start", changed).where("__start")
    w2 = Window.partitionBy(*keys).orderBy(date_col)
    return runs.select(
        *keys,
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(w2).alias("valid_to"),
        *tracked,
    ).withColumn("is_current", F.col("valid_to").isNull())


def campaign_discrepancy(campaign: DataFrame, attributes: Sequence[str] = ("campaign_id", "line_name"),
                         keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """Lines whose should-be-stable attributes took more than one non-NULL value.

    Each row is unpivoted to one (attribute, value-as-text) entry per checked
    attribute, so a single distinct count serves every attribute.
    """
    entries = F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
    )
    return (
        campaign.select(*keys, entries.alias("e"))
        .select(*keys, "e.attribute", "e.value")
        .where(F.col("value").isNotNull())
        .groupBy(*keys, "attribute")
        .agg(F.count_distinct("value").alias("n_values"))
        .where(F.col("n_values") > 1)
    )


def campaign_feeds(program: DataFrame, enterprise: DataFrame) -> DataFrame:
    """The two campaign feeds, whose columns differ, on common columns tagged by ``feed``."""
    p = program.select(
        F.lit("program").alias("feed"), "report_date", "campaign_id", "spend", "impressions", "clicks",
        F.lit(None).cast("string").alias("status"),
    )
    e = enterprise.select(
        F.lit("enterprise").alias("feed"), "report_date", "campaign_id", "spend",
        F.lit(None).cast("bigint").alias("impressions"), F.lit(None).cast("bigint").alias("clicks"), "status",
    )
    return p.unionByName(e)


def _program_only(c: str) -> Column:
    return F.when(F.col("feed") == "program", F.coalesce(F.sum(c), F.lit(0))).cast("bigint").alias(c)


def campaign_summary(program: DataFrame, enterprise: DataFrame) -> DataFrame:
    """Daily spend per feed and campaign; impressions and clicks for program campaigns only."""
    return (
        campaign_feeds(program, enterprise)
        .groupBy("feed", "report_date", "campaign_id")
        .agg(
            _zero_sum("spend", SPEND_MONEY),
            _program_only("impressions"),
            _program_only("clicks"),
            F.max("status").alias("status"),
        )
    )


FISCAL_COLUMNS = ("fiscal_year", "fiscal_quarter", "fiscal_month", "fiscal_week")


def with_fiscal_calendar(df: DataFrame, calendar: DataFrame, date_col: str = "report_date",
                         columns: Sequence[str] = FISCAL_COLUMNS) -> DataFrame:
    """Attach fiscal periods by date; NULL where the calendar has no row.

    The calendar holds one row per day, so the planner's size check broadcasts
    it; were it ever large, the same join runs as a shuffle join.
    """
    cal = calendar.select(F.col("calendar_date").alias("__cal_date"), *columns)
    return df.join(cal, F.col(date_col) == F.col("__cal_date"), "left").drop("__cal_date")


def fiscal_campaign_summary(program: DataFrame, enterprise: DataFrame, calendar: DataFrame) -> DataFrame:
    """Spend per feed and fiscal month (impressions for program only)."""
    feeds = with_fiscal_calendar(campaign_feeds(program, enterprise), calendar, columns=("fiscal_year", "fiscal_month"))
    return feeds.groupBy("feed", "fiscal_year", "fiscal_month").agg(
        _zero_sum("spend", SPEND_MONEY), _program_only("impressions")
    )
