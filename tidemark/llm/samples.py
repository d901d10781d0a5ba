"""Bounded samples of labelled texts that classifiers are fitted on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents whose id falls in this remainder are never learned from.
FOLDS = 4
HELD_OUT_FOLD = 2


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring, not for learning (a missing id is)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int], max_chars: int) -> pd.DataFrame:
    """At most ``per_class[v]`` texts of each label value ``v``, as columns text and label.

    Held-out documents, missing labels and texts above ``max_chars`` are left
    out, so the sample's size is bounded by the parameters.  Documents are
    chosen by a hash of their id: the same tables give the same sample.  An id
    counts once; of its texts and labels the least ones are taken.
    """
    labels = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    known = labels.where(~is_held_out(F.col("labelled_id"))).groupBy("labelled_id").agg(F.min("label").alias("label"))
    order = F.xxhash64("labelled_id")
    chosen = None
    for value, most in per_class.items():
        part = known.where(F.col("label") == value).orderBy(order, "labelled_id").limit(most)
        chosen = part if chosen is None else chosen.unionAll(part)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull() & (F.length("text") <= max_chars))
    found = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return found.toPandas().sort_values("doc_id", ignore_index=True)[["text", "label"]]
