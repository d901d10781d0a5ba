"""Each check reports a seeded fault and passes on clean data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.operators import checks

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
LINE = "report_date date, line_id bigint, spend decimal(18,6), clicks bigint"


def test_reconcile_flags_each_kind_of_difference(spark):
    src = spark.createDataFrame([(D1, 1, Decimal("1.5"), 2), (D1, 2, Decimal("2"), 1), (D2, None, Decimal("3"), 0)], LINE)
    gold = spark.createDataFrame([(D1, 1, Decimal("1.5"), 3), (D2, None, Decimal("3"), 0), (D2, 9, Decimal("1"), 1)], LINE)
    out = checks.reconcile(src, gold, ["report_date", "line_id"], ["spend", "clicks"])
    got = {(r.report_date, r.line_id, r.measure): r.status for r in out.collect()}
    assert got[(D1, 1, "spend")] == "OK" and got[(D1, 1, "clicks")] == "MISMATCH"
    assert got[(D1, 2, "spend")] == "MISSING_IN_GOLD"
    assert got[(D2, 9, "clicks")] == "MISSING_IN_SOURCE"
    assert got[(D2, None, "spend")] == "OK"
    clean = checks.reconcile(src, src, ["report_date", "line_id"], ["spend", "clicks"])
    assert {r.status for r in clean.collect()} == {"OK"}


def test_breakdown_consistency_counts_mismatched_keys(spark):
    line = spark.createDataFrame([(D1, 1, Decimal("3"), 3), (D1, 2, Decimal("1"), 1)], LINE)
    good = spark.createDataFrame([(D1, 1, Decimal("1"), 1), (D1, 1, Decimal("2"), 2), (D1, 2, Decimal("1"), 1)], LINE)
    bad = spark.createDataFrame([(D1, 1, Decimal("1"), 1), (D1, 1, Decimal("2"), 1)], LINE)
    out = checks.breakdown_consistency(line, {"good": good, "bad": bad}, ["spend", "clicks"]).collect()
    got = {(r.breakdown, r.measure): (r.n_keys, r.n_mismatched) for r in out}
    assert got[("good", "spend")] == (2, 0) and got[("good", "clicks")] == (2, 0)
    assert got[("bad", "spend")] == (2, 1) and got[("bad", "clicks")] == (2, 2)


def test_metadata_check_reports_missing_metadata_and_nulls(spark):
    facts = spark.createDataFrame([(D1, 1, 10, "a"), (D1, 2, None, None), (D2, 3, 5, "c")],
                                  "report_date date, line_id bigint, campaign_id bigint, line_name string")
    meta = spark.createDataFrame([(D1, 1)], "report_date date, line_id bigint")
    got = {r.check_name: (r.n, r.status) for r in checks.metadata_check(facts, meta, D1).collect()}
    assert got == {"lines_without_metadata": (1, "FAIL"), "null_campaign_id": (1, "FAIL"), "null_line_name": (1, "FAIL")}
    clean = {r.check_name: r.status for r in checks.metadata_check(facts, meta, D2).collect()}
    assert clean["null_campaign_id"] == "OK" and clean["lines_without_metadata"] == "FAIL"


def test_window_check_lists_days_absent_from_both(spark):
    left = spark.createDataFrame([(D1,), (D1,)], "report_date date")
    right = spark.createDataFrame([(D2,)], "report_date date")
    out = checks.window_check(spark, left, right, D1, dt.date(2024, 1, 3)).orderBy("report_date").collect()
    assert [(r.report_date, r.engagement_rows, r.conversion_rows, r.status) for r in out] == [
        (D1, 2, 0, "MISSING_CONVERSION"), (D2, 0, 1, "MISSING_ENGAGEMENT"), (dt.date(2024, 1, 3), 0, 0, "MISSING_BOTH"),
    ]


def test_presence_check_marks_empty_tables_missing(spark):
    a = spark.createDataFrame([(D1,)], "report_date date")
    got = {r.table_name: (r.rows, r.status) for r in checks.data_presence_check({"a": a, "b": a.limit(0)}, D1).collect()}
    assert got == {"a": (1, "OK"), "b": (0, "MISSING")}


def test_verification_window_defaults(spark):
    w = checks.verification_window(spark, dt.date(2024, 1, 30)).first()
    assert (w.start_dt, w.end_dt, w.report_dt) == (dt.date(2024, 1, 17), dt.date(2024, 1, 28), dt.date(2024, 1, 29))


def test_gold_is_compared_with_its_sources_by_key_and_day(spark):
    ddl, days = "report_date date, line_id bigint, clicks bigint", [dt.date(2026, 12, d) for d in range(1, 6)]
    source = [(days[0], 1, 5), (days[0], None, None), (days[1], 1, 5), (days[1], 2, None), (days[2], 1, 5), (days[4], 1, 5)]
    gold = [(days[0], 1, 5), (days[0], None, None), (days[1], 1, 6), (days[1], 2, 0), (days[1], None, 1), (days[4], 9, 9)]
    rows = checks.compare_by_day(
        spark.createDataFrame(source, ddl), spark.createDataFrame(gold, ddl), ("report_date", "line_id"), days[0], days[3]
    ).collect()
    assert sorted(tuple(r) for r in rows) == [
        (days[0], 2, 0, 0, 0, "OK"), (days[1], 3, 0, 1, 2, "FAULT"), (days[2], 0, 1, 0, 0, "NO_ROWS"), (days[3], 0, 0, 0, 0, "NO_ROWS"),
    ]


def test_gold_metadata_check_covers_every_table_and_date(spark):
    meta = spark.createDataFrame([(D1, 1), (D1, 2)], "report_date date, line_id bigint")
    line = spark.createDataFrame([(D1, 1, 5, "a"), (D1, 3, None, None), (D1, None, 5, "")], "report_date date, line_id bigint, campaign_id bigint, line_name string")
    tables = {"line": line, "bare": line.select("report_date", "line_id").where("line_id = 1")}
    found = {(r.report_date, r.table_name, r.check_name): (r.rows, r.n, r.status) for r in checks.gold_metadata_check(tables, meta, [D1, D2]).collect()}
    assert found == {
        (D1, "line", "no_metadata_row"): (3, 2, "FAIL"), (D1, "line", "null_campaign_id"): (3, 1, "FAIL"), (D1, "line", "null_line_name"): (3, 1, "FAIL"),
        (D1, "bare", "no_metadata_row"): (1, 0, "OK"), **{(D2, t, c): (0, 0, "NO_ROWS") for t, c in (
            ("line", "no_metadata_row"), ("line", "null_campaign_id"), ("line", "null_line_name"), ("bare", "no_metadata_row"))},
    }


def test_clean_gold_has_no_differences_on_any_run_date(spark, sf001):
    from tidemark.plans.verification import verification_report

    for as_of in (dt.date(2026, 12, 20), dt.date(2026, 12, 31)):
        text = [r.text for r in verification_report(spark, sf001, as_of).orderBy("line_no").collect()]
        assert "MISSING_IN" not in "".join(text) and "MISMATCH" not in "".join(text)
        assert any(f"Metadata check on {as_of - dt.timedelta(days=1)}" in line for line in text)
