"""Intermediate tables in the run's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.workspace import new_run_dir

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def saved(frame: DataFrame, label: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back: it is computed once and survives lost executors."""
    path = new_run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = 1 << 22) -> Iterator[None]:
    """Jobs that run meanwhile hand rows to Python in batches of about ``most_bytes``, unless the session has a size of its own.

    A worker holds two batches at a time and keeps that memory, and Spark's
    batches of 10000 long texts are large.
    """
    if spark.conf.get(_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES, str(most_bytes))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES)


def set_aside(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns but the text in one column ``others``, where no name can clash with a working column."""
    return docs.select(F.struct(*[docs[f"`{n}`"] for n in docs.columns if n != "text"]).alias("others"), "doc_id", "text")


def put_back(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that ``set_aside`` made and whose text was changed; ``n_chars`` follows the text."""
    columns = {n: F.col("others").getField(n) for n in docs.columns} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), columns["n_chars"])
    return changed.select(*[column.alias(n) for n, column in columns.items()])
