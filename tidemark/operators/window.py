"""Load windows: which dates an incremental load takes.

A load runs over the open interval ``(start, end)``:

* ``start`` is the latest date already in the gold table (its high-water
  mark), NULL when gold is empty, in which case there is no lower bound;
* ``end`` is one day after the earliest of the sources' latest dates, so the
  slowest source sets the pace; it is NULL when any source is empty;
* either bound may be given explicitly for a backfill; an explicit end gets
  no extra day, and an explicitly given bound is not probed;
* the load is skipped when no date lies strictly between the bounds, or when
  the end is unknown.

The sources' latest dates are probed in one aggregate over a union, looking
only at dates from gold's mark on; the answer is one row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Pass as ``start`` to load with no lower bound without probing gold (a full
# reload or the recovery of an interrupted first load).
UNBOUNDED = "unbounded"


def high_water_mark(target: DataFrame, date_col: str = "report_date") -> DataFrame:
    """``DataFrame[start_date]``: the latest date in ``target``; NULL when empty."""
    return target.agg(F.max(F.col(date_col)).cast("date").alias("start_date"))


def source_max_dates(sources: Mapping[str, DataFrame], date_col: str = "report_date") -> DataFrame:
    """``DataFrame[source, max_date]``: the latest date of each source; NULL for an empty one."""
    frames = [
        df.agg(F.max(F.col(date_col)).cast("date").alias("max_date")).select(
            F.lit(name).alias("source"), F.col("max_date")
        )
        for name, df in sources.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _end_from_maxima(max_date: Column, is_source: Column) -> Column:
    missing = F.count_if(is_source & max_date.isNull())
    present = F.count_if(is_source)
    earliest = F.min(F.when(is_source, max_date))
    return F.when((missing > 0) | (present == 0), F.lit(None).cast("date")).otherwise(F.date_add(earliest, 1))


def common_end_date(max_dates: DataFrame) -> DataFrame:
    """``DataFrame[end_date]``: one day after the earliest source maximum; NULL if any source is empty."""
    return max_dates.agg(_end_from_maxima(F.col("max_date"), F.lit(True)).alias("end_date"))


def _date_lit(value: _dt.date | None) -> Column:
    return F.lit(value).cast("date")


def should_load(start: Column, end: Column) -> Column:
    """True when some date lies strictly between the bounds (no start means no lower bound)."""
    return F.when(end.isNull(), F.lit(False)).when(start.isNull(), F.lit(True)).otherwise(F.date_add(start, 1) < end)


def _source_maxima(sources: Mapping[str, DataFrame], date_col: str, since: _dt.date | None) -> dict:
    """Latest date per source, looking only at dates on or after ``since`` when given."""
    frames = {
        name: (df.where(F.col(date_col) >= _date_lit(since)) if since is not None else df)
        for name, df in sources.items()
    }
    return {r.source: r.max_date for r in source_max_dates(frames, date_col).collect()}


def load_window(
    spark: SparkSession,
    target: DataFrame | None,
    sources: Mapping[str, DataFrame],
    date_col: str = "report_date",
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    target_date_col: str | None = None,
) -> DataFrame:
    """``DataFrame[start_date, end_date, should_load]`` for one job (one row).

    ``target`` is the gold table (None when it does not exist yet); ``sources``
    maps source names to frames whose ``date_col`` is already a date.  Explicit
    ``start``/``end`` override the probes independently.

    The sources are probed only from the start date on: after any load every
    source holds rows at gold's mark, so their latest dates lie there or
    later, and a filter on the date reaches the scans (partition pruning and
    Parquet statistics), so a daily probe reads the new data only.  A source
    with nothing from the start on is probed again over all its dates, so the
    reported end is exact in every case.
    """
    start_fixed = start is not None
    if start == UNBOUNDED:
        start = None
    if not start_fixed and target is not None:
        start = target.agg(F.max(F.col(target_date_col or date_col)).cast("date")).first()[0]
    if end is None:
        maxima = _source_maxima(sources, date_col, start)
        missing = [n for n, v in maxima.items() if v is None]
        if start is not None and missing:
            maxima.update(_source_maxima({n: sources[n] for n in missing}, date_col, None))
        if not maxima or any(v is None for v in maxima.values()):
            end = None
        else:
            end = min(maxima.values()) + _dt.timedelta(days=1)
    row = spark.range(1).select(_date_lit(start).alias("start_date"), _date_lit(end).alias("end_date"))
    return row.withColumn("should_load", should_load(F.col("start_date"), F.col("end_date")))


def window_condition(date: Column, start: _dt.date | None, end: _dt.date | None) -> Column:
    """``start < date < end``; a missing bound is no bound."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (date > _date_lit(start))
    if end is not None:
        cond = cond & (date < _date_lit(end))
    return cond


def filter_window(df: DataFrame, date_col: str, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    """Rows with ``start < date_col < end``.  Literal bounds reach the Parquet scan as
    pushed (or partition) filters, so dates outside the window are not read."""
    return df.where(window_condition(F.col(date_col), start, end))
