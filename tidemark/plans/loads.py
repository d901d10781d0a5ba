"""Incremental loads of the gold reporting tables.

One load of one table:

1. **Window** - probe gold's high-water mark and the sources' latest dates in
   one Spark job (either bound may be given explicitly for a backfill) and
   skip the table when no date lies strictly between the bounds.
2. **Build** - compute the batch from the sources restricted to the window.
   The date bounds are literals, so they reach the Parquet scans as pushed
   filters; restated and repeated deliveries are reduced to current rows;
   facts are aggregated before metadata is joined.
3. **Type and stage** - apply the job's declared types and write the batch
   beside the staging table, tagged with this run's ``load_id``.  The staged
   copy is what the upsert reads, so the batch is computed once.
4. **Merge** - merge the staged rows into the gold partitions of the window
   only (a partition filter) and write the merged partitions where no reader
   sees them.  Other partitions are never read or rewritten.
5. **Commit** - publish the staged batch in the job's staging mode, which
   adds it to earlier batches or leaves it alone in the table, then put the
   merged partitions into gold.

Steps 1 to 4 change nothing that a reader sees, so the jobs of one run do them
side by side; their commits follow each other in the run's order.

A rerun of the same window is idempotent: the batch replaces the same keys
with the same values.  Recovery from a load that stopped anywhere after
staging is to rerun the same explicit window.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.casts import cast_date_lenient, enforce_schema
from tidemark.functions.instants import to_date_value
from tidemark.operators.current import current_source, current_source_measures
from tidemark.operators.marts import (
    CONVERSION_MEASURES,
    ENGAGEMENT_MEASURES,
    PRODUCT_FEED_TYPES,
    attach_campaign,
    campaign_discrepancy,
    campaign_history,
    campaign_metadata,
    delivery_measures,
    delivery_performance,
    roll_up_delivery,
    sku_performance,
)
from tidemark.operators.upsert import require_unique_keys, upsert
from tidemark.operators.window import UNBOUNDED, filter_window, load_window, window_condition
from tidemark.sources.catalog import CatalogWarehouse
from tidemark.sources.sinks import (
    commit_partitions,
    is_one_of,
    new_load_id,
    overwrite_table,
    prepare_partitions,
    prepare_staging,
    read_table,
    recover_partitions,
)
from tidemark.sources.tables import (
    CAMPAIGN,
    CONVERSION,
    ENGAGEMENT,
    PRODUCT,
    SOURCES,
    SourceTables,
    require_declared_schema,
)
from tidemark.functions.casts import cast_rejects
from tidemark.sources.workspace import new_run_dir


@dataclass(frozen=True)
class GoldTable:
    """A gold reporting table: its key, its columns in order and how it is partitioned."""

    name: str
    keys: tuple[str, ...]
    ddl: str
    partition_col: str | None = "report_date"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """``df`` with exactly this table's columns, in order and of its types."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])


_DELIVERY = "impressions bigint, clicks bigint, spend decimal(38,6), conversions bigint, revenue decimal(38,6)"

LINE_TABLE = GoldTable(
    "line", ("report_date", "line_id"),
    f"report_date date, line_id bigint, campaign_id bigint, line_name string, {_DELIVERY}",
)
AGE_TABLE = GoldTable(
    "age", ("report_date", "line_id", "age_band"),
    f"report_date date, line_id bigint, age_band string, campaign_id bigint, line_name string, {_DELIVERY}",
)
GENDER_TABLE = GoldTable(
    "gender", ("report_date", "line_id", "gender"),
    f"report_date date, line_id bigint, gender string, campaign_id bigint, line_name string, {_DELIVERY}",
)
SKU_TABLE = GoldTable(
    "sku", ("report_date", "line_id", "sku_id"),
    "report_date date, line_id bigint, sku_id bigint, campaign_id bigint, line_name string, "
    "units bigint, revenue decimal(38,9)",
)
METADATA_TABLE = GoldTable(
    "metadata", ("report_date", "line_id"),
    "report_date date, line_id bigint, campaign_id bigint, campaign_name string, line_name string, "
    "line_status string, budget decimal(18,2)",
)
HISTORY_TABLE = GoldTable(
    "history", ("line_id", "valid_from"),
    "line_id bigint, valid_from date, valid_to date, campaign_id bigint, line_name string, "
    "budget decimal(18,2), is_current boolean",
    partition_col=None,
)
DISCREPANCY_TABLE = GoldTable(
    "discrepancy", ("line_id", "attribute"), "line_id bigint, attribute string, n_values bigint", partition_col=None,
)


@dataclass(frozen=True)
class LoadJob:
    """One dated load: its gold table, the sources that set its window and how its batch is built."""

    name: str
    table: GoldTable
    probes: Callable[[SourceTables], Mapping[str, DataFrame]]
    build: Callable[[SourceTables, _dt.date | None, _dt.date | None], DataFrame]
    declared_types: Mapping[str, str] = field(default_factory=dict)
    rejects: Callable[[SourceTables], DataFrame] | None = None
    #: ``append`` keeps the staged batches of all runs, ``overwrite`` the last one's alone.
    staging_mode: str = "overwrite"
    sources: tuple[str, ...] = (ENGAGEMENT.name, CONVERSION.name, CAMPAIGN.name)


def _window_current(df: DataFrame, spec, start, end) -> DataFrame:
    return current_source(filter_window(df, "report_date", start, end), spec)


def delivery_sources(t: SourceTables) -> dict[str, DataFrame]:
    return {ENGAGEMENT.name: t.engagement, CONVERSION.name: t.conversion, CAMPAIGN.name: t.campaign}


def _current_delivery(t: SourceTables, start, end) -> tuple[DataFrame, DataFrame]:
    return tuple(
        current_source_measures(filter_window(df, "report_date", start, end), spec, measures)
        for df, spec, measures in ((t.engagement, ENGAGEMENT, ENGAGEMENT_MEASURES), (t.conversion, CONVERSION, CONVERSION_MEASURES))
    )


class SharedDelivery(SourceTables):
    """The sources of one run, whose delivery facts are reduced once per window for all tables that roll up from them."""

    def __init__(self, tables: SourceTables):
        super().__init__(tables.spark, tables.data_dir)
        self._tables, self._lock, self._reduced = tables, threading.Lock(), {}

    def read(self, name: str) -> DataFrame:
        return self._tables.read(name)

    def delivery(self, start, end) -> DataFrame:
        """Measures per date, line, age band and gender, with campaign attributes.

        The first table that asks writes them to the run folder.  A line's rows
        of one day are written together, so each table's sums are nearly done
        before their rows are moved.
        """
        with self._lock:
            if (start, end) not in self._reduced:
                keys = ("report_date", "line_id")
                measures = delivery_measures(*_current_delivery(self, start, end), (*keys, "age_band", "gender"), together=keys)
                base = attach_campaign(measures, _window_current(self.campaign, CAMPAIGN, start, end))
                path = new_run_dir(self.spark, "delivery")
                base.write.parquet(path)
                self._reduced[start, end] = self.spark.read.schema(base.schema).parquet(path)
            return self._reduced[start, end]


def _delivery_build(dims: Sequence[str]):
    def build(t: SourceTables, start, end) -> DataFrame:
        if isinstance(t, SharedDelivery):
            return roll_up_delivery(t.delivery(start, end), dims)
        return delivery_performance(*_current_delivery(t, start, end), _window_current(t.campaign, CAMPAIGN, start, end), dims)

    return build


PARSED_DATE = "__parsed_date"


def product_with_parsed_date(product: DataFrame) -> DataFrame:
    return product.withColumn(PARSED_DATE, cast_date_lenient(F.col("report_date")))


def product_sources(t: SourceTables) -> dict[str, DataFrame]:
    parsed = product_with_parsed_date(t.product).select(F.col(PARSED_DATE).alias("report_date"))
    return {PRODUCT.name: parsed, CAMPAIGN.name: t.campaign}


def typed_current_products(product: DataFrame, start=None, end=None,
                           declared: Mapping[str, str] = PRODUCT_FEED_TYPES) -> DataFrame:
    """Current product rows (by the raw natural key) whose date parses, typed as declared.

    Rows whose date does not parse, or falls outside the window, are dropped
    before the shuffle that picks current versions: all versions of a raw key
    share its date text, so this changes no outcome and moves fewer rows.
    """
    parsed = product_with_parsed_date(product)
    inside = parsed.where(F.col(PARSED_DATE).isNotNull() & window_condition(F.col(PARSED_DATE), start, end))
    current = current_source(inside, PRODUCT).drop(PARSED_DATE)
    return enforce_schema(current, declared)


def _sku_build(t: SourceTables, start, end) -> DataFrame:
    products = typed_current_products(t.product, start, end)
    return sku_performance(products, _window_current(t.campaign, CAMPAIGN, start, end))


def _sku_rejects(t: SourceTables) -> DataFrame:
    return cast_rejects(t.product, PRODUCT_FEED_TYPES)


def _metadata_build(t: SourceTables, start, end) -> DataFrame:
    return campaign_metadata(
        filter_window(t.engagement, "report_date", start, end),
        filter_window(t.conversion, "report_date", start, end),
        _window_current(t.campaign, CAMPAIGN, start, end),
    )


METADATA_JOB = LoadJob("metadata", METADATA_TABLE, delivery_sources, _metadata_build)
LINE_JOB = LoadJob("line", LINE_TABLE, delivery_sources, _delivery_build(()), staging_mode="append")
AGE_JOB = LoadJob("age", AGE_TABLE, delivery_sources, _delivery_build(("age_band",)))
GENDER_JOB = LoadJob("gender", GENDER_TABLE, delivery_sources, _delivery_build(("gender",)))
SKU_JOB = LoadJob("sku", SKU_TABLE, product_sources, _sku_build, PRODUCT_FEED_TYPES, _sku_rejects,
                  "append", (PRODUCT.name, CAMPAIGN.name))

DATED_JOBS: dict[str, LoadJob] = {j.name: j for j in (METADATA_JOB, LINE_JOB, AGE_JOB, GENDER_JOB, SKU_JOB)}


@dataclass(frozen=True)
class Warehouse:
    """Where one deployment keeps its gold and staging tables."""

    root: str

    def gold(self, table: GoldTable | str) -> str:
        return f"{self.root}/gold/{table if isinstance(table, str) else table.name}"

    def staging(self, table: GoldTable | str) -> str:
        return f"{self.root}/staging/{table if isinstance(table, str) else table.name}"

    def rejects(self, table: GoldTable | str) -> str:
        return f"{self.root}/rejects/{table if isinstance(table, str) else table.name}"

    def read(self, spark: SparkSession, table: GoldTable) -> DataFrame | None:
        return read_table(spark, self.gold(table), table.schema)

    def read_or_empty(self, spark: SparkSession, table: GoldTable) -> DataFrame:
        df = self.read(spark, table)
        return df if df is not None else spark.createDataFrame([], table.schema)

    def recover(self, spark: SparkSession, table: GoldTable) -> None:
        """Finish what an interrupted commit to a gold table left half done."""
        recover_partitions(spark, self.gold(table), table.partition_col)

    def prepare_batch(self, batch: DataFrame, layer: str, table: GoldTable, mode: str) -> tuple[DataFrame, Callable[[], None]]:
        """Write a batch for the ``staging`` or ``rejects`` table; returns its rows and what publishes them."""
        return prepare_staging(batch, f"{self.root}/{layer}/{table.name}", new_load_id(), mode)

    def prepare_gold(self, merged: DataFrame, table: GoldTable) -> Callable[[], object]:
        """Write the new contents of gold partitions; returns what puts them into the table."""
        return prepare_partitions(merged, self.gold(table), table.partition_col)

    def replace_gold(self, df: DataFrame, table: GoldTable) -> int:
        """Replace an unpartitioned gold table's contents; returns the number of rows."""
        return df.sparkSession.read.parquet(overwrite_table(df, self.gold(table))).count()


STATUS_DDL = "job string, status string, start_date date, end_date date, rows bigint"


def _merged(table: GoldTable, target: DataFrame | None, staged: DataFrame, affected: Column | None) -> DataFrame:
    """The affected partitions' new contents; see ``upsert_partitions``."""
    if target is None:
        return table.conform(require_unique_keys(staged, table.keys))
    if affected is None:
        affected = is_one_of(table.partition_col, [r[0] for r in staged.select(table.partition_col).distinct().collect()])
    return table.conform(upsert(target.where(affected), staged, table.keys))


def upsert_partitions(spark: SparkSession, table: GoldTable, gold_path: str, staged: DataFrame,
                      affected: Column | None) -> list[str]:
    """Merge staged rows into the affected partitions of a partitioned gold table and commit them.

    ``affected`` is a predicate on the partition column selecting every
    partition the batch touches; ``None`` collects the batch's distinct
    partition values (one per day, so the list is bounded by the calendar).
    """
    recover_partitions(spark, gold_path, table.partition_col)
    merged = _merged(table, read_table(spark, gold_path, table.schema), staged, affected)
    return commit_partitions(merged, gold_path, table.partition_col)


def prepare_load(
    spark: SparkSession,
    job: LoadJob,
    tables: SourceTables,
    warehouse: Warehouse | CatalogWarehouse,
    start: str | _dt.date | None = None,
    end: str | _dt.date | None = None,
) -> tuple[dict, Callable[[], None]]:
    """Do all of one table's load but what readers see; returns its status and what commits it.

    The commit publishes rejected values and the staged batch, then gold.  It
    must follow before another load of the same table is prepared.
    """
    table = job.table
    for name in job.sources:
        require_declared_schema(tables.read(name), SOURCES[name])
    warehouse.recover(spark, table)
    gold = warehouse.read(spark, table)
    start = start if start == UNBOUNDED else to_date_value(start)
    w = load_window(spark, gold, job.probes(tables), start=start, end=to_date_value(end)).first()
    status = {"job": job.name, "start_date": w.start_date, "end_date": w.end_date}
    if not w.should_load:
        return {**status, "status": "skipped", "rows": 0}, lambda: None
    batch = table.conform(job.build(tables, w.start_date, w.end_date))
    staged, publish = warehouse.prepare_batch(batch, "staging", table, job.staging_mode)
    steps = [publish]
    if job.rejects is not None:
        steps.append(warehouse.prepare_batch(job.rejects(tables), "rejects", table, "append")[1])
    rows = staged.count()
    if rows:
        affected = window_condition(F.col(table.partition_col), w.start_date, w.end_date)
        steps.append(warehouse.prepare_gold(_merged(table, gold, staged, affected), table))

    def commit() -> None:
        for step in steps:
            step()

    return {**status, "status": "loaded", "rows": rows}, commit


def incremental_load(
    spark: SparkSession,
    job: LoadJob,
    tables: SourceTables,
    warehouse: Warehouse | CatalogWarehouse,
    start: str | _dt.date | None = None,
    end: str | _dt.date | None = None,
) -> dict:
    """Run one table's load; returns its status (job, status, start_date, end_date, rows).

    ``start``/``end`` override the probed bounds (``yyyy-MM-dd`` text or
    dates); ``start=UNBOUNDED`` loads with no lower bound without probing gold.
    """
    status, commit = prepare_load(spark, job, tables, warehouse, start, end)
    commit()
    return status


def rebuild_history(spark: SparkSession, tables: SourceTables, warehouse: Warehouse | CatalogWarehouse) -> dict:
    """Recompute the attribute history from current campaign rows and replace the history table."""
    rows = warehouse.replace_gold(HISTORY_TABLE.conform(campaign_history(current_source(tables.campaign, CAMPAIGN))), HISTORY_TABLE)
    return {"job": "history", "status": "loaded", "start_date": None, "end_date": None, "rows": rows}


def rebuild_discrepancy(spark: SparkSession, tables: SourceTables, warehouse: Warehouse | CatalogWarehouse) -> dict:
    """Recompute the discrepancy table from current campaign rows and replace it."""
    found = DISCREPANCY_TABLE.conform(campaign_discrepancy(current_source(tables.campaign, CAMPAIGN)))
    rows = warehouse.replace_gold(found, DISCREPANCY_TABLE)
    return {"job": "discrepancy", "status": "loaded", "start_date": None, "end_date": None, "rows": rows}


DAILY_ORDER = ("metadata", "line", "age", "gender", "sku", "history", "discrepancy")

REBUILDS = {"history": rebuild_history, "discrepancy": rebuild_discrepancy}


def run_daily_load(spark: SparkSession, tables: SourceTables, warehouse: Warehouse | CatalogWarehouse,
                   jobs: Sequence[str] = DAILY_ORDER, start: str | _dt.date | None = None, end: str | _dt.date | None = None,
                   dated: Mapping[str, LoadJob] = DATED_JOBS, report: Callable[[dict], object] | None = None) -> DataFrame:
    """One scheduled run of ``jobs``: dated loads and rebuilds, committed in the given order.

    Each dated job computes its own window from its own sources; ``start`` and
    ``end`` override it for all of them.  The dated jobs are prepared side by
    side, which keeps the cluster busy while another job is planning or
    probing, and each is committed once all jobs before it are.  Rebuilds run
    at their turn.  The delivery facts that several tables sum up are reduced
    once (see ``SharedDelivery``).

    When a job fails (for example by a strict cast), the jobs before it are
    still committed.  It and all later ones leave staging and gold as they
    were, and its error is raised.  The next run loads what is left.

    Returns one status row per job, in order.  ``report`` gets each of them as
    soon as it is known, also ``failed`` and ``not_run`` ones.
    """
    unknown = [n for n in jobs if n not in dated and n not in REBUILDS]
    if unknown:
        raise ValueError(f"unknown job: {unknown[0]}")
    tables = SharedDelivery(tables)
    context, run_id, statuses = spark.sparkContext, uuid.uuid4().hex[:8], []

    def tell(status: dict) -> None:
        if report is not None:
            report(status)

    def prepare(name: str) -> tuple[dict, Callable[[], None]]:
        context.setJobGroup(f"{run_id}-{name}", f"load {name}", interruptOnCancel=True)
        return prepare_load(spark, dated[name], tables, warehouse, start, end)

    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        prepared = {n: pool.submit(prepare, n) for n in jobs if n in dated}
        for at, name in enumerate(jobs):
            try:
                if name in dated:
                    status, commit = prepared[name].result()
                    commit()
                else:
                    status = REBUILDS[name](spark, tables, warehouse)
            except BaseException:
                for later in jobs[at + 1:]:
                    if later in prepared:
                        prepared[later].cancel()
                        context.cancelJobGroup(f"{run_id}-{later}")
                for state, left in (("failed", [name]), ("not_run", jobs[at + 1:])):
                    for n in left:
                        tell({"job": n, "status": state, "start_date": None, "end_date": None, "rows": 0})
                raise
            statuses.append(status)
            tell(status)
    return status_frame(spark, statuses)


def status_frame(spark: SparkSession, statuses: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        [tuple(s[k] for k in ("job", "status", "start_date", "end_date", "rows")) for s in statuses], STATUS_DDL
    )
