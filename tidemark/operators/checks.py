"""Verification checks over gold and source tables.

Checks never raise: each returns rows with a ``status`` column so that the
verification report shows passes and failures alike.  The checks are this
library's own design for the verification run's reconcile, presence,
metadata and day-by-day sections.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

VALUE = DecimalType(38, 6)


def verification_window(spark: SparkSession, as_of: _dt.date) -> DataFrame:
    """Default dates of a verification run: start = as_of - 13, end = as_of - 2, report = as_of - 1."""
    d = F.lit(as_of).cast("date")
    return spark.range(1).select(
        F.date_sub(d, 13).alias("start_dt"), F.date_sub(d, 2).alias("end_dt"), F.date_sub(d, 1).alias("report_dt")
    )


def _totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(F.col(m).cast(VALUE)).cast(VALUE).alias(f"__{m}") for m in measures])


def reconcile(source: DataFrame, gold: DataFrame, keys: Sequence[str], measures: Sequence[str],
              tolerance: float = 0) -> DataFrame:
    """Source against gold totals per key and measure.

    Returns ``*keys, measure, source_total, gold_total, difference, status``
    with status ``OK``, ``MISMATCH``, ``MISSING_IN_GOLD`` or
    ``MISSING_IN_SOURCE``.  Both sides are summed per key (so either may be
    at a finer grain), then joined with NULL-safe keys; only joined rows are
    split into one for each measure.
    """
    s = _totals(source, keys, measures).withColumn("__in_s", F.lit(True)).alias("s")
    g = _totals(gold, keys, measures).withColumn("__in_g", F.lit(True)).alias("g")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"s.{k}").eqNullSafe(F.col(f"g.{k}"))
    each = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"s.__{m}").alias("source_total"), F.col(f"g.__{m}").alias("gold_total")) for m in measures
    ]))
    j = s.join(g, cond, "full_outer").select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"g.{k}")).alias(k) for k in keys], "__in_s", "__in_g", each.alias("__each")
    ).select(*keys, "__in_s", "__in_g", "__each.*")
    diff = (F.col("gold_total") - F.col("source_total")).cast(VALUE)
    status = (
        F.when(F.col("__in_g").isNull(), F.lit("MISSING_IN_GOLD"))
        .when(F.col("__in_s").isNull(), F.lit("MISSING_IN_SOURCE"))
        .when(F.coalesce(F.abs(diff), F.lit(0)) <= F.lit(tolerance), F.lit("OK"))
        .otherwise(F.lit("MISMATCH"))
    )
    gold_total = F.when(F.col("__in_g").isNotNull(), F.col("gold_total")).cast(VALUE)
    source_total = F.when(F.col("__in_s").isNotNull(), F.col("source_total")).cast(VALUE)
    return j.select(
        *keys,
        "measure",
        source_total.alias("source_total"),
        gold_total.alias("gold_total"),
        diff.alias("difference"),
        status.alias("status"),
    )


def compare_by_day(source: DataFrame, gold: DataFrame, keys: Sequence[str], start_dt: _dt.date, end_dt: _dt.date,
                   date_col: str = "report_date") -> DataFrame:
    """How far a gold table is from what its sources give, for each day of an inclusive range.

    Returns ``report_date, gold_rows, missing, extra, different, status``:
    keys only in the sources, only in gold, and in both with any other column
    unequal.  NULLs equal each other in keys and in columns.  Status is
    ``NO_ROWS`` for a day without gold rows, else ``OK`` or ``FAULT``.
    """
    others = [c for c in source.columns if c not in keys]

    def side(df: DataFrame, is_gold: bool) -> DataFrame:
        inside = df.where(F.col(date_col).between(F.lit(start_dt), F.lit(end_dt)))
        return inside.select(*keys, F.struct(*others).alias("__row"), F.lit(is_gold).alias("__gold"))

    in_gold = F.col("__gold")
    by_key = side(source, False).unionByName(side(gold, True)).groupBy(*keys).agg(
        F.count_if(in_gold).alias("__g"), F.count_if(~in_gold).alias("__s"),
        F.min("__row").alias("__low"), F.max("__row").alias("__high"),
    )
    both = (F.col("__g") > 0) & (F.col("__s") > 0)
    by_day = by_key.groupBy(F.col(date_col).alias("report_date")).agg(
        F.sum("__g").alias("gold_rows"), F.count_if(F.col("__g") == 0).alias("missing"),
        F.count_if(F.col("__s") == 0).alias("extra"),
        F.count_if(both & ~F.col("__low").eqNullSafe(F.col("__high"))).alias("different"),
    )
    counts = ("gold_rows", "missing", "extra", "different")
    days = calendar_days(source.sparkSession, start_dt, end_dt).join(by_day, "report_date", "left")
    filled = days.select("report_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    faults = F.col("missing") + F.col("extra") + F.col("different")
    return filled.withColumn("status", F.when(F.col("gold_rows") == 0, "NO_ROWS").when(faults == 0, "OK").otherwise("FAULT"))


def data_presence_check(tables: Mapping[str, DataFrame], report_dt: _dt.date, date_col: str = "report_date") -> DataFrame:
    """Rows per table on the report date; ``MISSING`` when there are none."""
    frames = [
        df.where(F.col(date_col) == F.lit(report_dt).cast("date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("status", F.when(F.col("rows") > 0, "OK").otherwise("MISSING"))


def metadata_check(facts: DataFrame, meta: DataFrame, report_dt: _dt.date,
                   required: Sequence[str] = ("campaign_id", "line_name"),
                   keys: Sequence[str] = ("report_date", "line_id")) -> DataFrame:
    """Report-date metadata checks on a gold fact table.

    ``lines_without_metadata`` counts fact rows of the report date with no
    metadata row for their key; ``null_<attr>`` counts those with the
    attribute NULL.  One pass over the day's facts, one semi-join.
    """
    day = F.lit(report_dt).cast("date")
    f = facts.where(F.col("report_date") == day)
    m = meta.where(F.col("report_date") == day).select(*keys).distinct().withColumn("__has_meta", F.lit(True))
    joined = f.join(m, list(keys), "left")
    counts = joined.agg(
        F.count_if(F.col("__has_meta").isNull()).alias("lines_without_metadata"),
        *[F.count_if(F.col(a).isNull()).alias(f"null_{a}") for a in required],
    )
    names = ["lines_without_metadata", *[f"null_{a}" for a in required]]
    long = counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("n")) for n in names])).alias("c")
    ).select("c.check_name", "c.n")
    return long.withColumn("status", F.when(F.col("n") == 0, "OK").otherwise("FAIL"))


def gold_metadata_check(tables: Mapping[str, DataFrame], meta: DataFrame, dates: Sequence[_dt.date],
                        attributes: Sequence[str] = ("campaign_id", "campaign_name", "line_name", "line_status", "budget")) -> DataFrame:
    """Missing campaign attributes in several gold tables on the given report dates, in one pass over them all.

    One row per date, table and check: the table's rows of that date, how many
    fail the check, and ``NO_ROWS``, ``OK`` or ``FAIL``.  ``no_metadata_row``
    counts rows whose date and line ``meta`` doesn't have; ``null_<attribute>``
    those whose own attribute is NULL, for each attribute the table has.
    """
    days = [F.lit(d).cast("date") for d in dates]
    keys, found, expected = ["report_date", "line_id"], None, []
    for name, table in tables.items():
        own = [a for a in attributes if a in table.columns]
        expected += [(name, check) for check in ("no_metadata_row", *[f"null_{a}" for a in own])]
        rows = table.where(F.col("report_date").isin(*days)).select(F.lit(name).alias("table_name"), *keys, *[
            (F.col(a).isNull() if a in own else F.lit(False)).alias(f"null_{a}") for a in attributes
        ])
        found = rows if found is None else found.unionByName(rows)
    known = meta.where(F.col("report_date").isin(*days)).select(*keys).distinct().withColumn("__known", F.lit(True))
    names = ["no_metadata_row", *[f"null_{a}" for a in attributes]]
    counts = found.join(known, keys, "left").withColumn("no_metadata_row", F.col("__known").isNull()).groupBy("report_date", "table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*[F.count_if(n) for n in names])).alias("failed")
    )
    spark = meta.sparkSession
    every = spark.createDataFrame([(d, *check) for d in dates for check in expected], "report_date date, table_name string, check_name string")
    every = every.join(counts, ["report_date", "table_name"], "left")
    rows, n = F.coalesce("rows", F.lit(0)), F.coalesce(F.element_at("failed", F.col("check_name")), F.lit(0))
    status = F.when(rows == 0, "NO_ROWS").when(n == 0, "OK").otherwise("FAIL")
    return every.select("report_date", "table_name", "check_name", rows.alias("rows"), n.alias("n"), status.alias("status"))


def calendar_days(spark: SparkSession, start_dt: _dt.date, end_dt: _dt.date, name: str = "report_date") -> DataFrame:
    """One row per day of an inclusive range (bounded by the range, not the data)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start_dt).cast("date"), F.lit(end_dt).cast("date"))).alias(name)
    )


def window_check(spark: SparkSession, left: DataFrame, right: DataFrame, start_dt: _dt.date, end_dt: _dt.date,
                 left_name: str = "engagement_rows", right_name: str = "conversion_rows",
                 date_col: str = "report_date") -> DataFrame:
    """Compare two tables day by day over an inclusive range, including days absent from both."""
    def daily(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col(date_col).between(F.lit(start_dt).cast("date"), F.lit(end_dt).cast("date")))
            .groupBy(F.col(date_col).alias("report_date"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    days = calendar_days(spark, start_dt, end_dt)
    out = days.join(daily(left, left_name), "report_date", "left").join(daily(right, right_name), "report_date", "left")
    l, r = F.coalesce(F.col(left_name), F.lit(0)), F.coalesce(F.col(right_name), F.lit(0))
    status = (
        F.when((l > 0) & (r > 0), "OK")
        .when((l == 0) & (r == 0), "MISSING_BOTH")
        .when(l == 0, "MISSING_" + left_name.split("_")[0].upper())
        .otherwise("MISSING_" + right_name.split("_")[0].upper())
    )
    return out.select("report_date", l.cast("bigint").alias(left_name), r.cast("bigint").alias(right_name),
                      status.alias("status"))


def breakdown_consistency(line: DataFrame, breakdowns: Mapping[str, DataFrame], measures: Sequence[str],
                          keys: Sequence[str] = ("report_date", "line_id")) -> DataFrame:
    """Per breakdown and measure: keys of the line table, and keys whose breakdown sum differs.

    A key present on only one side counts as mismatched.
    """
    frames = []
    base = line.select(*keys, *measures).withColumn("__in_line", F.lit(True))
    for name, df in breakdowns.items():
        sums = df.groupBy(*keys).agg(*[F.sum(m).alias(f"__b_{m}") for m in measures]).withColumn("__in_b", F.lit(True))
        j = base.join(sums, list(keys), "full_outer")
        aggs = [F.count_if(F.col("__in_line").isNotNull()).alias("n_keys")]
        for m in measures:
            bad = F.col("__in_line").isNull() | F.col("__in_b").isNull() | ~F.col(m).eqNullSafe(F.col(f"__b_{m}"))
            aggs.append(F.count_if(bad).alias(f"bad_{m}"))
        counts = j.agg(*aggs)
        frames.append(
            counts.select(
                F.lit(name).alias("breakdown"),
                F.explode(
                    F.array(*[F.struct(F.lit(m).alias("measure"), F.col("n_keys"), F.col(f"bad_{m}").alias("n_mismatched"))
                              for m in measures])
                ).alias("r"),
            ).select("breakdown", "r.measure", "r.n_keys", "r.n_mismatched")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
