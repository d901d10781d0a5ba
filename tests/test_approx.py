"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidemark.operators.current import current_source, current_source_measures
from tidemark.operators.analytics import daily_line_spend
from tidemark.operators.marts import with_fiscal_calendar
from tidemark.plans import insights
from tidemark.sources.tables import CAMPAIGN, ENGAGEMENT, SourceTables


def test_distinct_creatives_within_five_percent_and_exact_below_100(spark, sf01):
    t = SourceTables(spark, sf01)
    meta = current_source(t.campaign, CAMPAIGN).select("report_date", "line_id", "campaign_id")
    rows = with_fiscal_calendar(t.engagement.join(meta, ["report_date", "line_id"], "left"), t.fiscal_calendar,
                                columns=("fiscal_year", "fiscal_month"))
    exact = {(r.campaign_id, r.fiscal_year, r.fiscal_month): r.n for r in
             rows.groupBy("campaign_id", "fiscal_year", "fiscal_month").agg(F.count_distinct("creative_id").alias("n")).collect()}
    est = {(r.campaign_id, r.fiscal_year, r.fiscal_month): r.creatives
           for r in insights.approx_distinct_creatives(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def _nearest_rank(values, q):
    v = sorted(values)
    return v[max(0, math.ceil(q * len(v)) - 1)]


def test_daily_spend_quantiles_within_one_percent_of_rank(spark, sf01):
    e = current_source_measures(SourceTables(spark, sf01).engagement, ENGAGEMENT, ["spend"])
    per_line = {}
    for r in daily_line_spend(e).collect():
        per_line.setdefault(r.line_id, []).append(float(r.spend))
    for r in insights.approx_daily_spend_quantiles(spark, sf01).collect():
        values = per_line[r.line_id]
        assert r.days == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            lo, hi = _nearest_rank(values, max(q - 0.01, 0)), _nearest_rank(values, min(q + 0.01, 1))
            assert lo <= got <= hi
