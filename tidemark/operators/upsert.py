"""Keyed upsert of a staged batch into a target.

Contract: a batch row replaces the target row with the same key, new keys are
inserted and nothing is deleted.  Keys compare NULL-safely.  A key repeated
within the batch is an error.  Running the same batch twice changes nothing.

Only the part of the target that the batch can touch is merged: for a
date-partitioned target the caller passes just the affected partitions (a
partition filter, so other partitions are neither read nor rewritten).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COUNT = "__key_count"


def require_unique_keys(batch: DataFrame, keys: Sequence[str], label: str = "batch") -> DataFrame:
    """``batch`` unchanged, failing the run lazily if any key occurs more than once.

    Only the keys are moved to count them, so ``batch`` is read twice.
    """
    repeated = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias(_COUNT)).where(F.col(_COUNT) > 1)
    msg = F.concat(F.lit(f"repeated key in {label}: "), F.to_json(F.struct(*keys)))
    guard = F.when(F.col(_COUNT) > 1, F.raise_error(msg)).otherwise(F.lit(""))
    # No row passes: there is no repeated key, or the first one ends the run.
    none = repeated.where(guard == "").select(*keys)
    return batch.unionByName(none, allowMissingColumns=True)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The merged rows: target rows whose key is not in the batch, plus the whole batch.

    The result has the batch's columns; target rows are aligned by name.
    """
    checked = require_unique_keys(batch, keys)
    t = target.select(*batch.columns).alias("__t")
    b = batch.select(*keys).alias("__b")
    cond = None
    for k in keys:
        c = F.col(f"__t.{k}").eqNullSafe(F.col(f"__b.{k}"))
        cond = c if cond is None else cond & c
    kept = t.join(b, cond, "left_anti")
    return kept.unionByName(checked)
