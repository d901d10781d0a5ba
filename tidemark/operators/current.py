"""Current versions of delivered facts.

Feeds resend rows: some byte for byte, some restated with new values under the
same natural key.  The current version of a key is the row with the latest
delivery instant; rows equal in key and instant are copies, so any one of them
stands for the key.

Two plans, both reducing copies before the shuffle:

* ``current_rows`` keeps whole rows: a ``row_number`` over the natural key
  ordered by the delivery instant, filtered to 1.  Spark plans this as a
  partial top-1 per key *before* the shuffle (``WindowGroupLimit``), so a key
  resent millions of times costs one row per map task on the wire.
* ``current_measures`` keeps only the key and some measures: one hash
  aggregation with ``max_by(measure, instant)`` per measure, partially
  combined map-side and free of sorts.  Copies agree on every value, so the
  measures all come from the current version (a NULL value included).

Both shuffle on the full natural key, which spreads even the busiest ad line
over all reducers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import SourceSpec

_RANK = "__version_rank"


def current_rows(df: DataFrame, keys: Sequence[str], version_col: str | None = "loaded_at") -> DataFrame:
    """One row per natural key: the one with the latest ``version_col`` (NULL keys compare equal)."""
    if version_col is None:
        return df
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def current_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                     version_col: str = "loaded_at") -> DataFrame:
    """One row per natural key with the given measures of its current version."""
    if not measures:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*[F.max_by(m, version_col).alias(m) for m in measures])


def current_source_measures(df: DataFrame, spec: SourceSpec, measures: Sequence[str]) -> DataFrame:
    """Current measures of a delivered source, by its declared natural key."""
    return current_measures(df, spec.natural_key, measures, spec.version_col)


def current_source(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Current rows of a delivered source, by its declared natural key."""
    return current_rows(df, spec.natural_key, spec.version_col)
