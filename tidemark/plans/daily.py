"""Daily-load jobs over a folder of delivered source tables.

Every function here takes ``(spark, data_dir)``: it reads the source feeds
from ``data_dir``, does its work in a fresh warehouse folder under the
session's checkpoint folder (see ``tidemark.sources.workspace``) and returns
the resulting table as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.instants import utc_instant
from tidemark.operators.current import current_source
from tidemark.operators.window import filter_window, load_window
from tidemark.plans.loads import (
    AGE_JOB,
    DISCREPANCY_TABLE,
    GENDER_JOB,
    GoldTable,
    HISTORY_TABLE,
    LINE_JOB,
    LINE_TABLE,
    METADATA_JOB,
    SKU_JOB,
    LoadJob,
    Warehouse,
    incremental_load,
    rebuild_discrepancy,
    rebuild_history,
    run_daily_load as _run_daily_load,
    upsert_partitions,
)
from tidemark.sources.sinks import overwrite_table, read_table, write_staging
from tidemark.sources.tables import CAMPAIGN, SourceTables
from tidemark.sources.workspace import new_run_dir


class VisibleSourceTables(SourceTables):
    """The source feeds as a run at ``cutoff`` saw them: only rows delivered before it."""

    def __init__(self, spark: SparkSession, data_dir: str, cutoff: str | _dt.datetime):
        super().__init__(spark, data_dir)
        self.cutoff = cutoff

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        if "loaded_at" in df.columns:
            df = df.where(F.col("loaded_at") < utc_instant(self.cutoff))
        return df


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(new_run_dir(spark, label))


def _load_twice(spark: SparkSession, data_dir: str, job: LoadJob) -> DataFrame:
    tables = SourceTables(spark, data_dir)
    wh = fresh_warehouse(spark, f"load-{job.name}")
    incremental_load(spark, job, tables, wh)
    incremental_load(spark, job, tables, wh)
    return wh.read_or_empty(spark, job.table)


def loaded_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold line table after an automatic load on empty gold."""
    tables = SourceTables(spark, data_dir)
    wh = fresh_warehouse(spark, "line-table")
    incremental_load(spark, LINE_JOB, tables, wh)
    return wh.read_or_empty(spark, LINE_TABLE)


def load_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold line table after a first automatic load on empty gold and a rerun (which skips)."""
    return _load_twice(spark, data_dir, LINE_JOB)


def load_age_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold age-band table after a first load and a rerun."""
    return _load_twice(spark, data_dir, AGE_JOB)


def load_gender_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold gender table after a first load and a rerun."""
    return _load_twice(spark, data_dir, GENDER_JOB)


def load_sku_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold product SKU table after a first load and a rerun, typing the raw feed."""
    return _load_twice(spark, data_dir, SKU_JOB)


def load_metadata_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold metadata table after a first load and a rerun."""
    return _load_twice(spark, data_dir, METADATA_JOB)


def rebuild_campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribute history table after a rebuild from current campaign rows."""
    wh = fresh_warehouse(spark, "history")
    rebuild_history(spark, SourceTables(spark, data_dir), wh)
    return wh.read_or_empty(spark, HISTORY_TABLE)


def rebuild_campaign_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discrepancy table after a rebuild from current campaign rows."""
    wh = fresh_warehouse(spark, "discrepancy")
    rebuild_discrepancy(spark, SourceTables(spark, data_dir), wh)
    return wh.read_or_empty(spark, DISCREPANCY_TABLE)


def run_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows of one scheduled daily run on empty gold."""
    return _run_daily_load(spark, SourceTables(spark, data_dir), fresh_warehouse(spark, "daily"))


MARK_DATE = _dt.date(2026, 12, 20)

# Current campaign rows as delivered, kept per report date.
METADATA_SNAPSHOT = GoldTable(
    "campaign_snapshot", ("report_date", "line_id"),
    "report_date date, line_id bigint, campaign_id bigint, campaign_name string, line_name string, "
    "line_status string, budget decimal(18,2), loaded_at timestamp",
)


def pending_batch(spark: SparkSession, job: LoadJob, tables: SourceTables, warehouse: Warehouse) -> DataFrame:
    """The batch the next automatic run of ``job`` would stage (empty when it would skip)."""
    gold = warehouse.read(spark, job.table)
    w = load_window(spark, gold, job.probes(tables)).first()
    batch = job.table.conform(job.build(tables, w.start_date, w.end_date))
    return batch if w.should_load else batch.limit(0)


def line_batch_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line rows a daily run would stage once gold holds dates through 2026-12-20.

    Gold is first loaded with an explicit end (dates up to the mark); the
    automatic window then runs from the mark to the sources' common end.
    """
    tables = SourceTables(spark, data_dir)
    wh = fresh_warehouse(spark, "line-after-mark")
    incremental_load(spark, LINE_JOB, tables, wh, end=MARK_DATE + _dt.timedelta(days=1))
    return pending_batch(spark, LINE_JOB, tables, wh)


def backfill_line_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill (2026-09-30, 2026-10-11) over a line table built from rows delivered before 2026-10-15.

    The built table is what loads run before 2026-10-15 held for dates up to
    2026-10-10; the backfill restates those dates from all current rows.
    """
    wh = fresh_warehouse(spark, "backfill")
    early = VisibleSourceTables(spark, data_dir, "2026-10-15 00:00:00")
    incremental_load(spark, LINE_JOB, early, wh, end="2026-10-11")
    incremental_load(spark, LINE_JOB, SourceTables(spark, data_dir), wh, start="2026-09-30", end="2026-10-11")
    return wh.read_or_empty(spark, LINE_TABLE)


def recover_line_load(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                      start: str, end: str) -> DataFrame:
    """Rerun a line load over the same explicit window after an interruption; returns gold.

    ``start`` is the window's explicit start (``UNBOUNDED`` for a first load).
    """
    incremental_load(spark, LINE_JOB, SourceTables(spark, data_dir), warehouse, start=start, end=end)
    return warehouse.read_or_empty(spark, LINE_TABLE)


def _current_campaign(tables: SourceTables) -> DataFrame:
    return current_source(tables.campaign, CAMPAIGN)


def upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of current campaign rows (2026-09-25..2026-10-05) into a snapshot table.

    The target is the snapshot as known on 2026-10-01 (rows delivered before
    then, dates before then), stored partitioned by report date; only the
    batch's date partitions are rewritten.
    """
    wh = fresh_warehouse(spark, "upsert")
    snapshot = METADATA_SNAPSHOT
    early = VisibleSourceTables(spark, data_dir, "2026-10-01 00:00:00")
    target = filter_window(_current_campaign(early), "report_date", None, _dt.date(2026, 10, 1))
    upsert_partitions(spark, snapshot, wh.gold(snapshot), snapshot.conform(target), None)
    batch = filter_window(_current_campaign(SourceTables(spark, data_dir)), "report_date",
                          _dt.date(2026, 9, 24), _dt.date(2026, 10, 6))
    _, staged = write_staging(snapshot.conform(batch), wh.staging(snapshot))
    upsert_partitions(spark, snapshot, wh.gold(snapshot), staged.drop("load_id"), None)
    return wh.read_or_empty(spark, snapshot)




def write_staging_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table after the pending line batch was appended by two runs."""
    batch = line_batch_after_mark(spark, data_dir)
    wh = fresh_warehouse(spark, "staging")
    path = wh.staging(LINE_TABLE)
    write_staging(batch, path)
    write_staging(batch, path)
    return read_table(spark, path)


def overwrite_active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a snapshot table with its own rows whose status is 'active'; read it back."""
    wh = fresh_warehouse(spark, "overwrite")
    path = wh.gold("campaign_snapshot")
    overwrite_table(METADATA_SNAPSHOT.conform(_current_campaign(SourceTables(spark, data_dir))), path)
    table = read_table(spark, path, METADATA_SNAPSHOT.schema)
    overwrite_table(table.where(F.col("line_status") == "active"), path)
    return read_table(spark, path, METADATA_SNAPSHOT.schema)


# ------------------------------------------------------------ window probes
def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start bound of the next load: the latest date in the loaded line table."""
    from tidemark.operators.window import high_water_mark as mark

    return mark(loaded_line_table(spark, data_dir))


def source_max_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report date of each source of the line and SKU loads (product dates parsed)."""
    from tidemark.operators.window import source_max_dates as maxima
    from tidemark.plans.loads import delivery_sources, product_sources

    t = SourceTables(spark, data_dir)
    d, p = delivery_sources(t), product_sources(t)
    return maxima({n: d.get(n, p.get(n)) for n in
                   ("engagement_metrics", "conversion_metrics", "product_metrics", "campaign_data")})


def common_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exclusive end of the line load: one day after the slowest source's latest date."""
    from tidemark.operators.window import common_end_date as end, source_max_dates as maxima
    from tidemark.plans.loads import delivery_sources

    return end(maxima(delivery_sources(SourceTables(spark, data_dir))))


def load_window_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line load's window under automatic bounds and backfill overrides, gold marked at 2026-12-20."""
    from tidemark.plans.loads import delivery_sources

    tables = SourceTables(spark, data_dir)
    wh = fresh_warehouse(spark, "window")
    incremental_load(spark, LINE_JOB, tables, wh, end=MARK_DATE + _dt.timedelta(days=1))
    gold = wh.read(spark, LINE_TABLE)
    sources = delivery_sources(tables)
    scenarios = [
        ("auto", gold, None, None),
        ("end_override", gold, None, _dt.date(2026, 12, 25)),
        ("start_override", gold, _dt.date(2026, 12, 29), None),
        ("empty_gold", None, None, None),
    ]
    frames = [load_window(spark, g, sources, start=s, end=e).select(F.lit(n).alias("scenario"), "*")
              for n, g, s, e in scenarios]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filter_engagement_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every engagement row dated strictly inside (2026-12-20, 2026-12-30)."""
    return filter_window(SourceTables(spark, data_dir).engagement, "report_date", MARK_DATE, _dt.date(2026, 12, 30))


def preview_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10 rows of the loaded line table by date, then line."""
    from tidemark.operators.report import preview

    return preview(loaded_line_table(spark, data_dir), 10, ["report_date", "line_id"])


def export_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded line table as header-bearing CSV files and read the folder back."""
    from tidemark.sources.sinks import export_table, read_export

    line = loaded_line_table(spark, data_dir)
    path = f"{fresh_warehouse(spark, 'export').root}/export/line"
    export_table(line, path)
    return read_export(spark, path, LINE_TABLE.schema)


def build_campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the second platform's summary table (spend per feed and fiscal month); read it back."""
    from tidemark.plans.reporting import fiscal_campaign_summary

    path = fresh_warehouse(spark, "summary").gold("campaign_summary")
    overwrite_table(fiscal_campaign_summary(spark, data_dir), path)
    return read_table(spark, path)


# A configured query text, as a job configuration would carry it: the line
# batch over a window, with table names and dates bound, never spliced in.
CONFIGURED_LINE_BATCH_SQL = """
WITH e AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
            ORDER BY loaded_at DESC) AS version_rank
        FROM IDENTIFIER(:engagement)
        WHERE report_date > :start_date AND report_date < :end_date)
    WHERE version_rank = 1
),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY report_date, line_id, creative_id, age_band, gender, device_type
            ORDER BY loaded_at DESC) AS version_rank
        FROM IDENTIFIER(:conversion)
        WHERE report_date > :start_date AND report_date < :end_date)
    WHERE version_rank = 1
),
m AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report_date, line_id ORDER BY loaded_at DESC) AS version_rank
        FROM IDENTIFIER(:campaign)
        WHERE report_date > :start_date AND report_date < :end_date)
    WHERE version_rank = 1
),
f AS (
    SELECT report_date, line_id, impressions, clicks, CAST(spend AS DECIMAL(38,6)) AS spend,
           CAST(NULL AS BIGINT) AS conversions, CAST(NULL AS DECIMAL(38,6)) AS revenue FROM e
    UNION ALL
    SELECT report_date, line_id, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(38,6)),
           conversions, CAST(revenue AS DECIMAL(38,6)) FROM c
),
a AS (
    SELECT report_date, line_id,
           CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
           CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks,
           CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,6)) AS spend,
           CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions,
           CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,6)) AS revenue
    FROM f GROUP BY report_date, line_id
)
SELECT a.report_date, a.line_id, m.campaign_id, m.line_name,
       a.impressions, a.clicks, a.spend, a.conversions, a.revenue
FROM a LEFT JOIN m ON a.report_date = m.report_date AND a.line_id = m.line_id
"""


def parameterized_line_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured line-batch query text run over (2026-12-20, 2026-12-30) with bound parameters."""
    from tidemark.sources.parameterized import parameterized_query

    t = SourceTables(spark, data_dir)
    return parameterized_query(
        spark, CONFIGURED_LINE_BATCH_SQL,
        {"engagement": t.engagement, "conversion": t.conversion, "campaign": t.campaign},
        {"start_date": MARK_DATE, "end_date": _dt.date(2026, 12, 30)},
    )
