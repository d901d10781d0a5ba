"""Replaying a season of daily automatic line loads, as the sources arrived.

A run on day ``D`` at ``hour:00`` UTC sees only rows delivered before that
instant and loads the dates strictly between gold's latest date and one day
after the slowest source's latest visible date.  Rows that arrive later for
a date already loaded are never picked up.

Running ~200 sequential loads would cost ~200 rounds of jobs and writes.
The same gold follows in one pass from three observations (``r(d)`` is the
first run that could load date ``d``):

* a date can be loaded by run ``i`` once some engagement or conversion row of
  that date is visible and ``d`` lies below the run's end bound; both hold
  from some run onwards, so ``r(d)`` is the later of the two first runs;
* the end bound of run ``i`` exceeds ``d`` exactly when every source has a
  visible row dated ``d`` or later, i.e. from the latest, over sources, of
  the earliest run at which any row dated ``>= d`` becomes visible;
* gold's high-water mark only grows, so ``d`` is loaded (at run ``r(d)``)
  exactly when no later date becomes loadable before it:
  ``r(d) <= min(r(d') for d' > d)``; otherwise a later date is loaded first
  and ``d`` is never looked back at.

Each loaded date's rows are then computed from the rows visible at its run.
The per-date schedule has one row per calendar day of the season (bounded by
the calendar, not by the data), so it is broadcast to the fact scans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.current import current_source, current_source_measures
from tidemark.operators.marts import CONVERSION_MEASURES, ENGAGEMENT_MEASURES, delivery_performance
from tidemark.plans.loads import LINE_TABLE
from tidemark.sources.tables import CAMPAIGN, CONVERSION, ENGAGEMENT, SourceTables

_DAY_SECONDS = 86400


def _run_of(ts, first_cutoff_seconds: int):
    """Index of the first run whose cut-off is after instant ``ts`` (runs are daily)."""
    delta = F.unix_seconds(ts) - F.lit(first_cutoff_seconds)
    return F.when(delta < 0, F.lit(0)).otherwise(F.floor(delta / _DAY_SECONDS) + 1).cast("int")


def load_schedule(engagement: DataFrame, conversion: DataFrame, campaign: DataFrame,
                  first_run: _dt.date, last_run: _dt.date, hour: int = 6) -> DataFrame:
    """``DataFrame[report_date, run_no, cutoff]``: the run that first loads each date that gets loaded."""
    c0 = int(_dt.datetime(first_run.year, first_run.month, first_run.day, hour, tzinfo=_dt.timezone.utc).timestamp())
    n_runs = (last_run - first_run).days + 1
    sources = {"e": engagement, "c": conversion, "m": campaign}

    arrivals = None
    for tag, df in sources.items():
        a = df.groupBy("report_date").agg(F.min("loaded_at").alias("first_seen")).select(
            F.lit(tag).alias("source"), "report_date", _run_of(F.col("first_seen"), c0).alias("run_no")
        )
        arrivals = a if arrivals is None else arrivals.unionByName(a)

    span = arrivals.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("report_date"))
    # One row per (source, calendar day): the earliest run at which a row of
    # that source dated on or after the day becomes visible.
    per_source = []
    for tag in sources:
        s = days.join(arrivals.where(F.col("source") == tag).select("report_date", "run_no"), "report_date", "left")
        suffix = Window.orderBy(F.col("report_date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        per_source.append(s.select("report_date", F.lit(tag).alias("source"), F.min("run_no").over(suffix).alias("reach")))
    reach = per_source[0]
    for p in per_source[1:]:
        reach = reach.unionByName(p)
    window_run = reach.groupBy("report_date").agg(
        F.when(F.count("reach") == len(sources), F.max("reach")).alias("window_run")
    )

    facts = engagement.select("report_date", "loaded_at").unionByName(conversion.select("report_date", "loaded_at"))
    fact_run = facts.groupBy("report_date").agg(_run_of(F.min("loaded_at"), c0).alias("fact_run"))

    cand = window_run.join(fact_run, "report_date", "left").select(
        "report_date",
        # A date past the slowest source's end has no run, whatever the other sources hold.
        F.when(F.col("window_run").isNotNull() & F.col("fact_run").isNotNull(), F.greatest("window_run", "fact_run")).alias("r"),
    ).withColumn("r", F.when(F.col("r") < n_runs, F.col("r")))
    later = Window.orderBy(F.col("report_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sched = cand.withColumn("__later_min", F.min("r").over(later)).where(
        F.col("r").isNotNull() & (F.col("__later_min").isNull() | (F.col("r") <= F.col("__later_min")))
    )
    cutoff = F.timestamp_seconds(F.lit(c0).cast("bigint") + F.col("r").cast("bigint") * _DAY_SECONDS)
    return sched.select("report_date", F.col("r").alias("run_no"), cutoff.alias("cutoff"))


def _visible_at_run(df: DataFrame, schedule: DataFrame) -> DataFrame:
    s = F.broadcast(schedule.select("report_date", F.col("cutoff").alias("__cutoff")))
    return df.join(s, "report_date").where(F.col("loaded_at") < F.col("__cutoff")).drop("__cutoff")


def replay_line_loads(tables: SourceTables, first_run: _dt.date, last_run: _dt.date, hour: int = 6) -> DataFrame:
    """The gold line table after daily automatic loads from ``first_run`` to ``last_run`` on empty gold."""
    e, c, m = tables.engagement, tables.conversion, tables.campaign
    schedule = load_schedule(e, c, m, first_run, last_run, hour)
    line = delivery_performance(
        current_source_measures(_visible_at_run(e, schedule), ENGAGEMENT, ENGAGEMENT_MEASURES),
        current_source_measures(_visible_at_run(c, schedule), CONVERSION, CONVERSION_MEASURES),
        current_source(_visible_at_run(m, schedule), CAMPAIGN),
    )
    return LINE_TABLE.conform(line)


SEASON_FIRST, SEASON_LAST = _dt.date(2026, 7, 2), _dt.date(2027, 1, 31)


def replay_daily_line_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after replaying the daily 06:00 UTC line loads from 2026-07-02 to 2027-01-31."""
    return replay_line_loads(SourceTables(spark, data_dir), SEASON_FIRST, SEASON_LAST)


def replay_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per replayed date: what the no-look-back loads hold against a full recomputation."""
    from tidemark.plans.reporting import line_performance

    replayed = replay_daily_line_loads(spark, data_dir)
    full = line_performance(spark, data_dir).join(replayed.select("report_date").distinct(), "report_date", "left_semi")

    def per_day(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("report_date").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.sum("spend").cast("decimal(38,6)").alias(f"{prefix}_spend"),
            F.sum("revenue").cast("decimal(38,6)").alias(f"{prefix}_revenue"),
        )

    j = per_day(replayed, "replay").join(per_day(full, "full"), "report_date", "left")
    return j.select(
        "report_date", "replay_rows", F.coalesce("full_rows", F.lit(0)).cast("bigint").alias("full_rows"),
        "replay_spend", "full_spend", (F.col("full_spend") - F.col("replay_spend")).cast("decimal(38,6)").alias("missed_spend"),
        "replay_revenue", "full_revenue",
        (F.col("full_revenue") - F.col("replay_revenue")).cast("decimal(38,6)").alias("missed_revenue"),
    )


def replay_by_running_loads(spark: SparkSession, data_dir: str, first_run: _dt.date, last_run: _dt.date,
                            hour: int = 6) -> DataFrame:
    """The same replay done literally: one automatic load per simulated day (slow; for checking)."""
    from tidemark.plans.daily import VisibleSourceTables, fresh_warehouse
    from tidemark.plans.loads import LINE_JOB, incremental_load

    wh = fresh_warehouse(spark, "replay-loop")
    day = first_run
    while day <= last_run:
        cutoff = _dt.datetime(day.year, day.month, day.day, hour)
        incremental_load(spark, LINE_JOB, VisibleSourceTables(spark, data_dir, cutoff), wh)
        day += _dt.timedelta(days=1)
    return wh.read_or_empty(spark, LINE_TABLE)
