"""The line load over partner feeds, whose rows may lack their ad line or report date.

Rows without an ad line are loaded under a NULL line.  Rows without a report
date belong to no partition of gold: they are kept, as delivered, in a
quarantine table that each run replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.daily import fresh_warehouse
from tidemark.plans.loads import LINE_JOB, LINE_TABLE, Warehouse, incremental_load
from tidemark.sources.sinks import overwrite_table
from tidemark.sources.tables import CONVERSION, ENGAGEMENT, SourceTables

PARTNER_FEEDS = {ENGAGEMENT.name: "partner_engagement", CONVERSION.name: "partner_conversions"}


class PartnerTables(SourceTables):
    """Source feeds with the partner sites' facts in place of the platform's own."""

    def read(self, name: str) -> DataFrame:
        return super().read(PARTNER_FEEDS.get(name, name))


def quarantine_undated(tables: SourceTables, warehouse: Warehouse) -> str:
    """Write every fact row without a report date to the quarantine table; returns its path."""
    undated = [
        tables.read(name).where(F.col("report_date").isNull()).withColumn("source", F.lit(feed))
        for name, feed in PARTNER_FEEDS.items()
    ]
    return overwrite_table(undated[0].unionByName(undated[1], allowMissingColumns=True), warehouse.gold("undated_facts"))


def load_partner_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner line table after a first automatic load and a rerun; undated rows are in quarantine."""
    tables, warehouse = PartnerTables(spark, data_dir), fresh_warehouse(spark, "partner-line")
    for _ in range(2):
        quarantine_undated(tables, warehouse)
        incremental_load(spark, LINE_JOB, tables, warehouse)
    return warehouse.read_or_empty(spark, LINE_TABLE)
