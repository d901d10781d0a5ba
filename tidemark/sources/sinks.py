"""Sinks: staging, gold partition commits, whole-table replacement, exports and reports.

Two rules shape every write here:

* **Never read and replace the same files in one step.**  A new version is
  always written completely to a fresh folder first; only then is it swapped
  into place with directory renames (metadata operations on the driver).  A
  failure while writing leaves the table exactly as it was.
* **Nothing is deleted.**  The version a swap replaces is moved aside into a
  hidden folder inside the table (``_replaced/<run>``; Spark ignores
  underscore folders when reading), where it serves as a rollback point until
  a retention policy prunes it.

Renames go through the Hadoop FileSystem of the target path, so the same code
works on local disk, HDFS and object stores that support directory renames.
"""

from __future__ import annotations

import random
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from pyspark.sql.utils import AnalysisException

PENDING = "_pending"
REPLACED = "_replaced"
#: Folder name of the partition whose value is NULL.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


# --------------------------------------------------------------------- paths
def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    jvm, fs, s = _jvm_fs(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"rename failed: {src} -> {dst}")


def _touch(spark: SparkSession, path: str) -> None:
    _, fs, p = _jvm_fs(spark, path)
    fs.create(p, True).close()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    _, fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def new_load_id() -> int:
    """A random positive 63-bit id for one run."""
    return random.SystemRandom().getrandbits(62) + 1


# ------------------------------------------------------------------- reading
def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a Parquet table folder, columns in ``schema`` order; None when it holds no table."""
    recover_table(spark, path)
    if not path_exists(spark, path):
        return None
    if schema is not None:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a folder without data files
            return None
        raise


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = read_table(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


# ------------------------------------------------------------------- staging
# No reader sees a pending folder until it is swapped in, so it needs no success marker.
PENDING_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def prepare_staging(df: DataFrame, path: str, load_id: int, mode: str = "append") -> tuple[DataFrame, Callable[[], None]]:
    """Write a batch beside the staging table, unseen by its readers; returns its rows and what publishes them.

    Publishing adds the batch to the table.  In mode ``overwrite`` the batches
    of earlier runs then move aside, so that the table holds this run's alone.
    The returned rows can be read until then.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown staging mode: {mode}")
    spark, part = df.sparkSession, f"load_id={load_id}"
    pending = f"{path}/{PENDING}/{part}"
    df.write.options(**PENDING_WRITE_OPTIONS).parquet(pending)

    def publish() -> None:
        earlier = [d for d in list_folders(spark, path) if d.startswith("load_id=")] if mode == "overwrite" else []
        _rename(spark, pending, f"{path}/{part}")
        for old in earlier:
            _rename(spark, f"{path}/{old}", f"{path}/{REPLACED}/{load_id}/{old}")

    return spark.read.schema(df.schema).parquet(pending), publish


def write_staging(df: DataFrame, path: str, load_id: int | None = None, mode: str = "append") -> tuple[int, DataFrame]:
    """Write a typed batch to the staging table, tagged with this run's ``load_id``.

    The staging table is partitioned by ``load_id``, so the read-back of one
    run is a partition filter and earlier runs never interfere.  Returns the
    id and the staged rows of this run (read back from storage, so the batch
    is computed once and kept until the upsert has committed).
    """
    load_id = load_id if load_id is not None else new_load_id()
    _, publish = prepare_staging(df, path, load_id, mode)
    publish()
    staged = df.sparkSession.read.schema(StructType(df.schema.fields).add("load_id", LongType())).parquet(path)
    return load_id, staged.where(F.col("load_id") == F.lit(load_id).cast("bigint"))


# ------------------------------------------------------- partition commits
READY = "_READY"
DONE = "_DONE"


def _swap_in(spark: SparkSession, table_path: str, run_id: str, part: str) -> None:
    """Move one pending partition into place, the live one aside; safe to repeat after a crash."""
    pending_part = f"{table_path}/{PENDING}/{run_id}/{part}"
    if not path_exists(spark, pending_part):
        return
    live = f"{table_path}/{part}"
    aside = f"{table_path}/{REPLACED}/{run_id}/{part}"
    if path_exists(spark, live) and not path_exists(spark, aside):
        _rename(spark, live, aside)
    _rename(spark, pending_part, live)


def _finish(spark: SparkSession, table_path: str, run_id: str, partition_col: str) -> list[str]:
    pending = f"{table_path}/{PENDING}/{run_id}"
    parts = sorted(d for d in list_folders(spark, pending) if d.startswith(f"{partition_col}="))
    for part in parts:
        _swap_in(spark, table_path, run_id, part)
    _touch(spark, f"{pending}/{DONE}")
    return parts


def recover_partitions(spark: SparkSession, table_path: str, partition_col: str = "report_date") -> list[str]:
    """Finish partition swaps that an earlier run wrote completely but did not finish.

    A pending run marked ready holds the complete new contents of the
    partitions it touches; rolling it forward is always safe, and must happen
    before the table is read for the next merge.  Returns the runs finished.
    """
    finished = []
    for run_id in sorted(list_folders(spark, f"{table_path}/{PENDING}")):
        pending = f"{table_path}/{PENDING}/{run_id}"
        if path_exists(spark, f"{pending}/{READY}") and not path_exists(spark, f"{pending}/{DONE}"):
            _finish(spark, table_path, run_id, partition_col)
            finished.append(run_id)
    return finished


def prepare_partitions(
    df: DataFrame, table_path: str, partition_col: str, run_id: str | None = None
) -> Callable[[], list[str]]:
    """Write the new contents of partitions where no reader sees them; returns what puts them into the table.

    ``df`` holds the complete new contents of every partition it touches.  It
    is written to ``<table>/_pending/<run>``.  The returned function marks it
    ready, swaps each touched partition folder in, the old one moved to
    ``<table>/_replaced/<run>``, marks the run done, and gives the partition
    folder names.  A crash after the ready mark is rolled forward by
    ``recover_partitions``; a crash before it leaves the table as it was.
    Untouched partitions are not read or written.  When the table does not
    exist yet, the whole new table is written beside it and moved into place
    with one rename.

    The data is rebalanced on the partition column before writing so each
    partition gets a few well-sized files; adaptive execution splits a
    partition that is unusually large.
    """
    spark = df.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    first_write = not path_exists(spark, table_path)
    pending = f"{table_path.rstrip('/')}.__pending-{run_id}" if first_write else f"{table_path}/{PENDING}/{run_id}"
    (
        df.hint("rebalance", partition_col)
        .write.mode("errorifexists")
        .options(**PENDING_WRITE_OPTIONS)
        .partitionBy(partition_col)
        .parquet(pending)
    )

    def commit() -> list[str]:
        if first_write:
            touched = sorted(d for d in list_folders(spark, pending) if d.startswith(f"{partition_col}="))
            _rename(spark, pending, table_path)
            return touched
        _touch(spark, f"{pending}/{READY}")
        return _finish(spark, table_path, run_id, partition_col)

    return commit


def commit_partitions(df: DataFrame, table_path: str, partition_col: str, run_id: str | None = None) -> list[str]:
    """Replace whole partitions of a table with ``df``'s rows, which are their complete new contents."""
    return prepare_partitions(df, table_path, partition_col, run_id)()


def is_one_of(column: str, values: Sequence) -> Column:
    """Whether a column has one of the values, NULL included."""
    found = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(found, F.lit(None in values))


# ---------------------------------------------------- whole-table replacement
def recover_table(spark: SparkSession, path: str) -> bool:
    """Finish a replacement that stopped after the old version had been moved aside.

    The old version moves only when the new one is complete, so its presence
    beside a new version of the same run means that the new one is due.
    """
    if path_exists(spark, path):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    siblings = set(list_folders(spark, parent)) if parent else set()
    for old in sorted(s for s in siblings if s.startswith(f"{name}.__replaced-")):
        new = old.replace(".__replaced-", ".__next-")
        if new in siblings:
            _rename(spark, f"{parent}/{new}", path)
            return True
    return False


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None,
                  partition_by: Sequence[str] = (), coalesce_to: int | None = None) -> str:
    """Replace the contents of the folder ``path`` with ``df``, safely.

    The new version is written to a fresh sibling folder first (so ``df`` may
    be computed from ``path`` itself), then swapped in by two renames; the old
    version is kept aside as ``<path>.__replaced-<run>``.  A failure while
    writing leaves the old version in place; one between the renames is made
    good by ``recover_table`` before the next read or replacement.  Returns the
    new version's path.
    """
    spark = df.sparkSession
    run_id = uuid.uuid4().hex[:12]
    staged = f"{path.rstrip('/')}.__next-{run_id}"
    out = df.coalesce(coalesce_to) if coalesce_to else df
    writer = out.write.mode("errorifexists").format(fmt).options(**PENDING_WRITE_OPTIONS)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staged)
    recover_table(spark, path)
    if path_exists(spark, path):
        _rename(spark, path, f"{path.rstrip('/')}.__replaced-{run_id}")
    _rename(spark, staged, path)
    return path


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace a Parquet table's contents with ``df`` (which may be computed from that table)."""
    return replace_table(df, path, "parquet", partition_by=partition_by)


# ------------------------------------------------------------------- exports
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_table(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Deliver a table as files in a folder for downstream consumers, replacing an earlier export.

    CSV exports carry a header line, quote fields holding separators, quotes
    or line breaks with doubled quotes, write NULL as an empty field and dates
    as ``yyyy-MM-dd``; decimals keep their scale in plain notation.
    """
    options = dict(CSV_OPTIONS) if fmt == "csv" else {}
    if fmt == "csv":
        df = df.select(
            *[
                F.col(f.name).cast("string").alias(f.name) if f.dataType.typeName() == "decimal" else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    return replace_table(df, path, fmt, options)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with its declared column types.

    An unquoted empty field is NULL and a quoted empty field (``""``) is an
    empty string: the parser hands unquoted empty fields over as the null
    marker, so the marker is set to a character that cannot occur in text.
    """
    opts = dict(CSV_OPTIONS)
    opts.update({"nullValue": "\u0000", "emptyValue": ""})
    return spark.read.options(**opts).option("multiLine", "true").schema(schema).csv(path)


# ------------------------------------------------------------------- reports
def write_report_text(lines: DataFrame, path: str, order_cols: Sequence[str] = ("line_no",)) -> str | None:
    """Write ordered text lines (column ``text``) as exactly one UTF-8 part file, replacing an earlier report."""
    one = lines.repartition(1).sortWithinPartitions(*order_cols).select("text")
    return replace_table(one, path, "text", {"lineSep": "\n"})
