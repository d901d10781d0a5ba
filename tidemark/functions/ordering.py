"""Consecutive row numbers in a global order without funnelling rows through one task.

``row_number()`` over an un-partitioned window moves every row to a single
task.  Here the rows are range-partitioned on the order keys and sorted within
each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (whose low 33 bits count rows within the
partition).  The tagged rows are checkpointed once (to the session's
checkpoint folder), so the per-partition counts and the numbering read the
very same partitions; a tiny count table then gives each partition its
offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.workspace import scratch_root

_PID = "__pid"
_LOCAL = "__local"


def with_row_numbers(df: DataFrame, order: Sequence[Column | str], name: str = "row_no", start: int = 1) -> DataFrame:
    """``df`` plus ``name``: consecutive integers from ``start`` in ``order`` (ties in any order)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    scratch_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sorted_parts = df.repartitionByRange(max(1, n), *cols).sortWithinPartitions(*cols)
    tagged = sorted_parts.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias(_LOCAL),
    ).checkpoint(eager=True)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    out = tagged.join(F.broadcast(offsets), _PID)
    number = (F.col("__offset") + F.col(_LOCAL) + F.lit(start)).cast("int")
    return out.withColumn(name, number).drop(_PID, _LOCAL, "__offset")
