"""Plan shape: filters reach the scans, no Python UDF runs, current versions shuffle once."""

from __future__ import annotations

import pytest

from tidemark.plans import daily, insights, reporting, verification


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_bounds_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(daily.filter_engagement_window(spark, sf001))
    assert "PushedFilters: [IsNotNull(report_date), GreaterThan(report_date,2026-12-20), LessThan(report_date,2026-12-30)]" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(insights.spend_anomaly_flags(spark, sf001))
    scan = [line for line in plan.splitlines() if "engagement_metrics" in line][0]
    assert "clicks" not in scan and "impressions" not in scan


@pytest.mark.parametrize("job", [reporting.line_performance, reporting.sku_performance, insights.line_kpis,
                                 verification.window_check, insights.approx_distinct_creatives])
def test_no_python_udf_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_current_versions_limit_before_the_shuffle(spark, sf001):
    plan = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = reporting.line_performance(spark, sf001)._jdf.queryExecution().explainString(plan)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_current_measures_combine_before_the_shuffle(spark, sf001):
    text = _plan(reporting.line_performance(spark, sf001))
    assert "partial_max_by" in text


def test_campaign_rows_are_not_gathered_for_a_broadcast(spark, sf001):
    assert "BroadcastHashJoin" not in _plan(reporting.age_performance(spark, sf001))
