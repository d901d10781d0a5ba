"""Rendering results as HTML table rows, report sections and one report file."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import with_row_numbers
from tidemark.operators.report import html_table, report_sections, result_sections
from tidemark.plans.verification import read_report, write_report


def test_cells_are_escaped_and_null_is_empty(spark):
    df = spark.createDataFrame([(1, "Line <1> & co"), (2, None)], "id int, name string")
    rows = {r.row_no: r.html for r in html_table(df, ["id"]).collect()}
    assert rows[0] == "<tr><th>id</th><th>name</th></tr>"
    assert rows[1] == "<tr><td>1</td><td>Line &lt;1&gt; &amp; co</td></tr>"
    assert rows[2] == "<tr><td>2</td><td></td></tr>"


def test_row_numbers_match_a_global_ordering(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(13)
    numbered = with_row_numbers(df, ["v"], "n", 1)
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("v")))
    assert sorted(tuple(r) for r in numbered.collect()) == sorted(tuple(r) for r in expected.collect())


def test_sections_keep_order_and_empty_results_keep_title_and_header(spark):
    full = html_table(spark.createDataFrame([(1,)], "a int"), ["a"])
    empty = html_table(spark.createDataFrame([], "b int"), ["b"])
    lines = report_sections(spark, [("First & one", full), ("Second", empty)]).orderBy("section_no", "row_no").collect()
    html = [r.html for r in lines]
    assert html == [
        "<p><b><u>First &amp; one</u></b></p><div><table>", "<tr><th>a</th></tr>", "<tr><td>1</td></tr>",
        "</table></div><div> </div>",
        "<p><b><u>Second</u></b></p><div><table>", "<tr><th>b</th></tr>", "</table></div><div> </div>",
    ]


def test_report_file_is_one_part_and_independent_of_partitioning(spark, tmp_path):
    data = spark.range(0, 300).select(F.col("id").alias("k"), F.concat(F.lit("v"), F.col("id")).alias("v"))
    texts = []
    for i, parts in enumerate((1, 7)):
        sections = [("T", html_table(data.repartition(parts), ["k"]))]
        path = str(tmp_path / f"r{i}")
        write_report(spark, sections, path)
        part_files = [p for p in (tmp_path / f"r{i}").iterdir() if p.name.startswith("part-")]
        assert len(part_files) == 1
        texts.append([tuple(r) for r in read_report(spark, path).orderBy("line_no").collect()])
    assert texts[0] == texts[1]
    assert texts[0][0] == (0, " ")
    assert len(texts[0]) == 1 + 1 + 1 + 300 + 1


def test_empty_section_list_writes_nothing(spark, tmp_path):
    assert write_report(spark, [], str(tmp_path / "none")) is None
    assert read_report(spark, None).count() == 0


def test_results_numbered_together_equal_sections_numbered_one_by_one(spark):
    long = spark.createDataFrame([(i % 7, f"v{i}", i) for i in range(200)], "a int, v string, b long")
    results = [("First & one", long, ["a", "b"]), ("Empty", spark.createDataFrame([], "b int"), ["b"]), ("Last", long.select("v").repartition(5), ["v"])]
    want = report_sections(spark, [(title, html_table(df, order)) for title, df, order in results])
    assert sorted(map(tuple, result_sections(spark, results).collect())) == sorted(map(tuple, want.collect()))
    assert result_sections(spark, []).count() == 0
