"""The verification run: data checks over gold, rendered as one HTML report.

Each function takes ``(spark, data_dir)``.  Gold tables are produced by the
library's own loads in a fresh warehouse, so every check here runs over the
whole of the delivered feeds.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import checks
from tidemark.operators.current import current_source, current_source_measures
from tidemark.operators.marts import DELIVERY_MEASURES, campaign_discrepancy
from tidemark.operators.report import html_table as render_table
from tidemark.operators.report import report_lines, report_sections, result_sections
from tidemark.operators.window import load_window
from tidemark.plans import reporting
from tidemark.plans.daily import fresh_warehouse, loaded_line_table
from tidemark.plans.loads import (
    AGE_TABLE,
    DATED_JOBS,
    GENDER_TABLE,
    LINE_JOB,
    LINE_TABLE,
    METADATA_TABLE,
    SKU_TABLE,
    SharedDelivery,
    Warehouse,
    run_daily_load,
)
from tidemark.sources.sinks import path_exists, write_report_text
from tidemark.sources.tables import CAMPAIGN, CONVERSION, ENGAGEMENT, SourceTables
from tidemark.functions.ordering import with_row_numbers
from tidemark.sources.workspace import scratch_root

LINE_KEYS = ("report_date", "line_id")


def reconcile_line_table(source_line: DataFrame, gold_line: DataFrame) -> DataFrame:
    """Source line totals against gold line totals per date, line and measure."""
    return checks.reconcile(source_line, gold_line, LINE_KEYS, DELIVERY_MEASURES)


def gold_tables(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "line": warehouse.read_or_empty(spark, LINE_TABLE),
        "age": warehouse.read_or_empty(spark, AGE_TABLE),
        "gender": warehouse.read_or_empty(spark, GENDER_TABLE),
        "sku": warehouse.read_or_empty(spark, SKU_TABLE),
        "metadata": warehouse.read_or_empty(spark, METADATA_TABLE),
    }


PRESENCE_DATE = _dt.date(2026, 12, 30)


def data_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated 2026-12-30 in each gold table after the daily loads on empty gold."""
    wh = fresh_warehouse(spark, "presence")
    run_daily_load(spark, SourceTables(spark, data_dir), wh, ("metadata", "line", "age", "gender", "sku"))
    return checks.data_presence_check(gold_tables(spark, wh), PRESENCE_DATE)


METADATA_CHECK_DATE = _dt.date(2026, 12, 29)


def metadata_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata checks of the loaded line table on 2026-12-29."""
    line = loaded_line_table(spark, data_dir)
    return checks.metadata_check(line, SourceTables(spark, data_dir).campaign, METADATA_CHECK_DATE)


def check_gold_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing campaign attributes in every dated gold table on 2026-12-29 and 2026-12-30; also written as a report."""
    tables, warehouse = SourceTables(spark, data_dir), fresh_warehouse(spark, "gold-metadata")
    run_daily_load(spark, tables, warehouse, tuple(DATED_JOBS))
    found = checks.gold_metadata_check(gold_tables(spark, warehouse), tables.campaign, (METADATA_CHECK_DATE, PRESENCE_DATE)).checkpoint()
    order = ["report_date", "table_name", "check_name"]
    write_results(spark, [("Campaign metadata of all gold tables", found, order)], f"{warehouse.root}/report")
    return found


WINDOW_START, WINDOW_END = _dt.date(2026, 12, 19), _dt.date(2026, 12, 30)


def window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current engagement against current conversion rows per day, 2026-12-19..2026-12-30."""
    t = SourceTables(spark, data_dir)
    return checks.window_check(
        spark, current_source_measures(t.engagement, ENGAGEMENT, []), current_source_measures(t.conversion, CONVERSION, []),
        WINDOW_START, WINDOW_END,
    )


def breakdown_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do age and gender breakdowns add up to the line totals for every date, line and measure?"""
    return checks.breakdown_consistency(
        reporting.line_performance(spark, data_dir),
        {"age": reporting.age_performance(spark, data_dir), "gender": reporting.gender_performance(spark, data_dir)},
        DELIVERY_MEASURES,
    )


SNAPSHOT_DATE = _dt.date(2026, 12, 31)


def metadata_snapshot(spark: SparkSession, data_dir: str, day: _dt.date = SNAPSHOT_DATE) -> DataFrame:
    t = SourceTables(spark, data_dir)
    cur = current_source(t.campaign.where(F.col("report_date") == F.lit(day).cast("date")), CAMPAIGN)
    return cur.select("line_id", "campaign_id", "line_name", "budget")


def html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2026-12-31 metadata snapshot rendered as HTML table rows, ordered by line."""
    return render_table(metadata_snapshot(spark, data_dir), ["line_id"])


def _discrepancy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    return campaign_discrepancy(current_source(t.campaign, CAMPAIGN))


def _two_sections(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    return [
        ("Metadata on 2026-12-31", html_table(spark, data_dir)),
        ("Lines with discrepancies", render_table(_discrepancy_rows(spark, data_dir), ["line_id", "attribute"])),
    ]


def verification_report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two titled sections (metadata snapshot, discrepancies) as ordered report lines."""
    return report_sections(spark, _two_sections(spark, data_dir))


def write_report(spark: SparkSession, sections: Sequence[tuple[str, DataFrame]], path: str) -> str | None:
    """Render titled results in order and write them as one text file, a single-space line first.

    An empty section list writes no file.  The report is computed once, by
    the write itself.
    """
    if not sections:
        return None
    return write_report_text(report_lines(report_sections(spark, sections)), path, ("section_no", "row_no"))


def write_results(spark: SparkSession, results: Sequence[tuple[str, DataFrame, Sequence[str]]], path: str) -> str | None:
    """``write_report`` for (title, result, order) triples, rendered together in one sorted pass."""
    if not results:
        return None
    return write_report_text(report_lines(result_sections(spark, results)), path, ("section_no", "row_no"))


def read_report(spark: SparkSession, path: str | None) -> DataFrame:
    """A written report read back as ``(line_no, text)`` from line 0; empty when none was written."""
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], "line_no int, text string")
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("text"), F.monotonically_increasing_id().alias("__pos")
    )
    return with_row_numbers(raw, ["__pos"], "line_no", 0).select("line_no", "text")


def write_report_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two-section report as one text file and read it back."""
    path = f"{fresh_warehouse(spark, 'report').root}/report"
    return read_report(spark, write_report(spark, _two_sections(spark, data_dir), path))


def default_as_of(spark: SparkSession, data_dir: str) -> _dt.date:
    """The day after the latest engagement date: the run date a daily verification would have."""
    latest = SourceTables(spark, data_dir).engagement.agg(F.max("report_date")).first()[0]
    return latest + _dt.timedelta(days=1)


def verify_warehouse(spark: SparkSession, tables: SourceTables, warehouse: Warehouse, start_dt: _dt.date,
                     end_dt: _dt.date, report_dt: _dt.date, report_path: str) -> DataFrame:
    """Check the gold tables of an existing warehouse against their sources; nothing is reloaded.

    Commits that were interrupted are finished first, as any load would.

    Returns one row per dated gold table and day from ``start_dt`` to
    ``report_dt`` (see :func:`tidemark.operators.checks.compare_by_day`).  The
    report written to ``report_path`` has these rows, the tables' row counts
    on ``report_dt``, and engagement against conversion rows for each day
    from ``start_dt`` to ``end_dt``.  All dates are inclusive.
    """
    scratch_root(spark)
    for job in DATED_JOBS.values():
        warehouse.recover(spark, job.table)
    before, after = start_dt - _dt.timedelta(days=1), report_dt + _dt.timedelta(days=1)
    gold, found, tables = gold_tables(spark, warehouse), None, SharedDelivery(tables)
    for name, job in DATED_JOBS.items():
        expected = job.table.conform(job.build(tables, before, after))
        days = checks.compare_by_day(expected, gold[name], job.table.keys, start_dt, report_dt)
        days = days.select(F.lit(name).alias("table_name"), "*")
        found = days if found is None else found.unionByName(days)
    found = found.checkpoint()
    daily = checks.window_check(
        spark, current_source_measures(tables.engagement, ENGAGEMENT, []),
        current_source_measures(tables.conversion, CONVERSION, []), start_dt, end_dt,
    )
    write_results(spark, [
        (f"Gold against sources, {start_dt} to {report_dt}", found, ["table_name", "report_date"]),
        (f"Data presence on {report_dt}", checks.data_presence_check(gold, report_dt), ["table_name"]),
        (f"Engagement vs conversion rows, {start_dt} to {end_dt}", daily, ["report_date"]),
    ], report_path)
    return found


def verification_report(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """The daily verification run over freshly loaded gold, as report lines read back from the file.

    Sections, in order: reconcile of source and gold line totals, presence
    and metadata of every gold table on the report date,
    and the day-by-day engagement/conversion comparison over the range.
    """
    tables = SourceTables(spark, data_dir)
    wh = fresh_warehouse(spark, "verification")
    run_daily_load(spark, tables, wh, ("metadata", "line", "age", "gender", "sku"))
    as_of = as_of or default_as_of(spark, data_dir)
    dates = checks.verification_window(spark, as_of).first()
    gold = gold_tables(spark, wh)
    # Days that the line load isn't due to have loaded yet are no differences, and later days are not of this run.
    due = load_window(spark, None, LINE_JOB.probes(tables)).first().end_date
    checked = (F.col("report_date") < F.lit(due)) & (F.col("report_date") <= F.lit(dates.report_dt))
    source_line = reporting.line_performance(spark, data_dir).where(checked)
    recon = reconcile_line_table(source_line, gold["line"].where(checked)).where(F.col("status") != "OK")
    presence = checks.data_presence_check(gold, dates.report_dt)
    meta = checks.gold_metadata_check(gold, tables.campaign, [dates.report_dt])
    daily = checks.window_check(
        spark, current_source_measures(tables.engagement, ENGAGEMENT, []),
        current_source_measures(tables.conversion, CONVERSION, []), dates.start_dt, dates.end_dt,
    )
    results = [
        ("Reconcile: source vs gold line totals (differences only)", recon, ["report_date", "line_id", "measure"]),
        (f"Data presence on {dates.report_dt}", presence, ["table_name"]),
        (f"Metadata check on {dates.report_dt}", meta, ["table_name", "check_name"]),
        (f"Engagement vs conversion rows, {dates.start_dt} to {dates.end_dt}", daily, ["report_date"]),
    ]
    return read_report(spark, write_results(spark, results, f"{wh.root}/report"))


def sku_revenue_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-feed check: attributed product revenue against attributed conversion revenue per date and line.

    Both feeds attribute sales to ad lines; a date and line present in only
    one of them, or with different totals, is worth a look.  Status is
    ``OK`` (equal), ``DIFFERENT``, ``ONLY_SKU`` or ``ONLY_CONVERSION``.
    """
    from tidemark.plans.loads import typed_current_products

    t = SourceTables(spark, data_dir)
    sku = typed_current_products(t.product).groupBy("report_date", "line_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,9)").alias("sku_revenue"), F.lit(True).alias("__s")
    )
    conv = current_source_measures(t.conversion, CONVERSION, ["revenue"]).groupBy("report_date", "line_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,9)").alias("conversion_revenue"), F.lit(True).alias("__c")
    )
    j = sku.join(conv, ["report_date", "line_id"], "full_outer")
    # Narrowed operands keep all 9 decimal places in the difference.
    diff = (F.col("sku_revenue").cast("decimal(37,9)") - F.col("conversion_revenue").cast("decimal(37,9)")).cast("decimal(38,9)")
    status = (
        F.when(F.col("__c").isNull(), "ONLY_SKU").when(F.col("__s").isNull(), "ONLY_CONVERSION")
        .when(diff == 0, "OK").otherwise("DIFFERENT")
    )
    return j.select("report_date", "line_id", "sku_revenue", "conversion_revenue", diff.alias("difference"),
                    status.alias("status"))
