"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.workspace import scratch_root


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.where("high <> low").distinct()


def _state(links: DataFrame) -> tuple[int, int | None]:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("sum")).first()
    return row.n, row.sum


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that columns ``a`` and ``b`` link to another one.

    A component is named by its smallest node.  Null ends, self links, repeated
    and reversed links are fine.  Each round hooks a node's neighbours onto the
    smallest of them, which only moves (node, neighbour) pairs: no group is
    gathered, and the number of rounds grows with the logarithm of the longest
    path.  Every round is checkpointed, so lost executors cost one round.
    """
    scratch_root(links.sparkSession)
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    now = _links(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))).checkpoint()
    state = _state(now)
    while state[0]:
        both = now.unionAll(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        large = _links(both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")))
        root = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(root, "high").select(F.explode(F.array(
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")), F.struct("high", F.col("least").alias("low"))
        )).alias("link")).select("link.*")
        now = _links(small).checkpoint()
        before, state = state, _state(now)
        if state == before:
            break
    roots = now.select(F.col("low").alias("node")).distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots.select("node", F.col("node").alias("component")))
