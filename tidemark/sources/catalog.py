"""Tables that are addressed by name in Spark's catalog: delivered feeds, staging and gold.

Every version of a partition is a folder of its own, and the catalog says
which one counts.  A commit points partitions at new folders, one partition
at a time; nothing is renamed or deleted, so it also works where renaming
folders is slow, and readers that have started go on reading the old files.
The tables are external: their files stay when a partition is replaced or
dropped, until a retention policy prunes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidemark.sources.sinks import NO_DATE, PENDING_WRITE_OPTIONS, list_folders, new_load_id
from tidemark.sources.tables import SOURCES, SourceTables, scan_table, source_path


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def register_feeds(spark: SparkSession, data_dir: str, database: str) -> None:
    """Make every feed in a data folder a table of ``database``."""
    for name in SOURCES:
        spark.sql(f"CREATE TABLE {_quoted(f'{database}.{name}')} USING parquet OPTIONS (path {_text(source_path(data_dir, name))})")


class CatalogSourceTables(SourceTables):
    """The source feeds as tables of one database."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)

    def read(self, name: str) -> DataFrame:
        return scan_table(self.spark, f"{self.data_dir}.{name}")


def new_version_folder(spark: SparkSession, database: str, table: str) -> str:
    """A fresh folder under the database's own location."""
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}/{uuid.uuid4().hex[:12]}"


def ensure_table(spark: SparkSession, database: str, table: str, schema: StructType, partition_col: str) -> str:
    """The full name of a partitioned table, created empty if it is missing."""
    name = f"{database}.{table}"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        folder = new_version_folder(spark, database, table)
        spark.sql(f"CREATE TABLE {_quoted(name)} ({columns}) USING parquet PARTITIONED BY ({_quoted(partition_col)}) LOCATION {_text(folder)}")
    return name


def _known_partitions(spark: SparkSession, name: str) -> set[str]:
    return {row.partition for row in spark.sql(f"SHOW PARTITIONS {_quoted(name)}").collect()}


def _spec(partition: str) -> str:
    column, _, value = partition.partition("=")
    return f"PARTITION ({_quoted(column)} = {'NULL' if value == NO_DATE else _text(value)})"


def point_partitions(spark: SparkSession, name: str, folder: str) -> None:
    """Have a table's partitions read from the partition folders in ``folder``, those it has first, then new ones in order.

    New dates are added together and ascending: when a commit stops halfway,
    no date is missing below the latest one, and a rerun takes up the rest.
    """
    written, known = sorted(list_folders(spark, folder)), _known_partitions(spark, name)
    for part in written:
        if part in known:
            spark.sql(f"ALTER TABLE {_quoted(name)} {_spec(part)} SET LOCATION {_text(f'{folder}/{part}')}")
    new = [f"{_spec(part)} LOCATION {_text(f'{folder}/{part}')}" for part in written if part not in known]
    if new:
        spark.sql(f"ALTER TABLE {_quoted(name)} ADD {' '.join(new)}")


class CatalogWarehouse:
    """Gold, staging and rejects as tables of one database, named ``gold_<table>`` and so on."""

    def __init__(self, database: str):
        self.database = database

    def read(self, spark: SparkSession, table) -> DataFrame | None:
        return self._read(spark, f"gold_{table.name}", table.schema)

    def read_or_empty(self, spark: SparkSession, table) -> DataFrame:
        df = self.read(spark, table)
        return df if df is not None else spark.createDataFrame([], table.schema)

    def read_staging(self, spark: SparkSession, table) -> DataFrame | None:
        return self._read(spark, f"staging_{table.name}", StructType(list(table.schema)).add("load_id", LongType()))

    def _read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame | None:
        name = f"{self.database}.{table}"
        return scan_table(spark, name).select(*schema.fieldNames()) if spark.catalog.tableExists(name) else None

    def recover(self, spark: SparkSession, table) -> None:
        """Nothing to do: a partition reads either its old or its new folder."""

    def prepare_batch(self, batch: DataFrame, layer: str, table, mode: str) -> tuple[DataFrame, Callable[[], None]]:
        """Write a batch where no reader sees it; returns its rows and what makes them the table's."""
        spark, load_id = batch.sparkSession, new_load_id()
        folder = new_version_folder(spark, self.database, f"{layer}_{table.name}")
        batch.write.options(**PENDING_WRITE_OPTIONS).parquet(f"{folder}/load_id={load_id}")

        def publish() -> None:
            schema = StructType(list(batch.schema)).add("load_id", LongType())
            name = ensure_table(spark, self.database, f"{layer}_{table.name}", schema, "load_id")
            earlier = sorted(_known_partitions(spark, name)) if mode == "overwrite" else []
            point_partitions(spark, name, folder)
            for part in earlier:
                spark.sql(f"ALTER TABLE {_quoted(name)} DROP {_spec(part)}")

        return spark.read.schema(batch.schema).parquet(f"{folder}/load_id={load_id}"), publish

    def prepare_gold(self, merged: DataFrame, table) -> Callable[[], None]:
        """Write the new contents of partitions where no reader sees them; returns what puts them into the table."""
        spark = merged.sparkSession
        folder = new_version_folder(spark, self.database, f"gold_{table.name}")
        merged.hint("rebalance", table.partition_col).write.options(**PENDING_WRITE_OPTIONS).partitionBy(table.partition_col).parquet(folder)

        def commit() -> None:
            point_partitions(spark, ensure_table(spark, self.database, f"gold_{table.name}", table.schema, table.partition_col), folder)

        return commit

    def replace_gold(self, df: DataFrame, table) -> int:
        """Replace an unpartitioned table's contents; returns the number of rows."""
        spark, name = df.sparkSession, f"{self.database}.gold_{table.name}"
        folder = new_version_folder(spark, self.database, f"gold_{table.name}")
        df.write.parquet(folder)
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION {_text(folder)}")
        else:
            columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in table.schema.fields)
            spark.sql(f"CREATE TABLE {_quoted(name)} ({columns}) USING parquet LOCATION {_text(folder)}")
        return spark.table(name).agg(F.count(F.lit(1))).first()[0]
