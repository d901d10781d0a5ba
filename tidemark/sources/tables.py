"""Declared source tables and readers.

Each source feed lands as a Parquet table named after the feed inside a data
folder (``<folder>/<name>.parquet``).  The specs below carry what the loads
need to know about a feed: its natural key (the columns that identify one
delivered fact), the column holding the delivery instant used to pick the
current version of a restated key, and the declared column types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class SourceSpec:
    name: str
    natural_key: tuple[str, ...]
    declared_ddl: str
    version_col: str | None = "loaded_at"

    @property
    def declared_schema(self) -> StructType:
        return StructType.fromDDL(self.declared_ddl)


ENGAGEMENT = SourceSpec(
    "engagement_metrics",
    ("report_date", "line_id", "creative_id", "age_band", "gender", "device_type"),
    "report_date date, line_id bigint, creative_id bigint, age_band string, gender string, "
    "device_type string, impressions bigint, clicks bigint, spend decimal(18,6), loaded_at timestamp",
)

CONVERSION = SourceSpec(
    "conversion_metrics",
    ("report_date", "line_id", "creative_id", "age_band", "gender", "device_type"),
    "report_date date, line_id bigint, creative_id bigint, age_band string, gender string, "
    "device_type string, conversions bigint, revenue decimal(18,6), loaded_at timestamp",
)

PRODUCT = SourceSpec(
    "product_metrics",
    ("report_date", "line_id", "creative_id", "sku_id"),
    "report_date string, line_id bigint, creative_id bigint, sku_id bigint, sku_title string, "
    "units bigint, revenue string, loaded_at timestamp",
)

CAMPAIGN = SourceSpec(
    "campaign_data",
    ("report_date", "line_id"),
    "report_date date, line_id bigint, campaign_id bigint, campaign_name string, line_name string, "
    "line_status string, budget decimal(18,2), loaded_at timestamp",
)

PROGRAM = SourceSpec(
    "program_spend",
    ("report_date", "campaign_id", "ad_group_id"),
    "report_date date, campaign_id bigint, ad_group_id bigint, spend decimal(18,2), "
    "impressions bigint, clicks bigint",
    version_col=None,
)

ENTERPRISE = SourceSpec(
    "enterprise_spend",
    ("report_date", "campaign_id"),
    "report_date date, campaign_id bigint, spend decimal(18,2), status string, loaded_at timestamp",
)

FISCAL_CALENDAR = SourceSpec(
    "fiscal_calendar",
    ("calendar_date",),
    "calendar_date date, fiscal_year int, fiscal_quarter int, fiscal_month int, fiscal_week int",
    version_col=None,
)

SOURCES: dict[str, SourceSpec] = {
    s.name: s for s in (ENGAGEMENT, CONVERSION, PRODUCT, CAMPAIGN, PROGRAM, ENTERPRISE, FISCAL_CALENDAR)
}


def schema_drift(declared: StructType, found: StructType) -> list[tuple[str, str | None, str | None]]:
    """Columns whose delivered type differs from the declaration: (name, declared, found)."""
    d = {f.name: f.dataType.simpleString() for f in declared.fields}
    g = {f.name: f.dataType.simpleString() for f in found.fields}
    return [(n, d.get(n), g.get(n)) for n in list(d) + [n for n in g if n not in d] if d.get(n) != g.get(n)]


class SchemaDriftError(ValueError):
    """A delivered feed's columns or types differ from its declaration."""


def require_declared_schema(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """``df`` unchanged if its schema matches the feed's declaration; raises ``SchemaDriftError`` otherwise."""
    drift = schema_drift(spec.declared_schema, df.schema)
    if drift:
        raise SchemaDriftError(f"{spec.name}: delivered schema differs from its declaration: {drift}")
    return df


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered source table from a data folder, schema as delivered."""
    return spark.read.parquet(source_path(data_dir, name))


class SourceTables:
    """Lazy accessors for the source feeds of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    @property
    def engagement(self) -> DataFrame:
        return self.read(ENGAGEMENT.name)

    @property
    def conversion(self) -> DataFrame:
        return self.read(CONVERSION.name)

    @property
    def product(self) -> DataFrame:
        return self.read(PRODUCT.name)

    @property
    def campaign(self) -> DataFrame:
        return self.read(CAMPAIGN.name)

    @property
    def program(self) -> DataFrame:
        return self.read(PROGRAM.name)

    @property
    def enterprise(self) -> DataFrame:
        return self.read(ENTERPRISE.name)

    @property
    def fiscal_calendar(self) -> DataFrame:
        return self.read(FISCAL_CALENDAR.name)


def scan_table(spark: SparkSession, ref: str, fmt: str | None = None, schema: StructType | str | None = None,
               options: dict | None = None) -> DataFrame:
    """Read a table by reference: a catalog table name, or a path with an optional format.

    ``ref`` is a path when it contains ``/`` (read as ``fmt``, Parquet by
    default) and a catalog name otherwise.  Column pruning and filters applied
    to the result reach the scan.
    """
    if "/" not in ref and fmt is None:
        return spark.table(ref)
    reader = spark.read.format(fmt or "parquet").options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(ref)
