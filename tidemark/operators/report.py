"""Rendering check results as an ordered HTML report.

A result becomes ``(row_no, html)`` table rows: a header row 0 with the
column names, then one ``<tr>`` per row in the requested order, with cell
text escaped.  Titled sections are concatenated, in the configured order,
into ``(section_no, row_no, html)`` report lines.  Everything stays a
DataFrame until the single text file is written; row numbers are assigned
without moving all rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.html import cell_text, escape_html, wrap
from tidemark.functions.ordering import with_row_numbers


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given (a top-n, no full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _row_html(columns: Sequence[str]) -> Column:
    cells = [wrap("td", cell_text(F.col(c))) for c in columns]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")) if cells else F.lit("<tr></tr>")


def _header(columns: Sequence[str]) -> str:
    return "<tr>" + "".join(f"<th>{c}</th>" for c in columns) + "</tr>"


def html_table(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """``DataFrame[row_no, html]``: header row 0, then each row of ``df`` in order from 1."""
    spark = df.sparkSession
    rows = with_row_numbers(df.select("*", _row_html(df.columns).alias("__html")), order_by, "row_no", 1)
    head = spark.range(1).select(F.lit(0).alias("row_no"), F.lit(_header(df.columns)).alias("html"))
    return head.unionByName(rows.select("row_no", F.col("__html").alias("html")))


SECTION_OPEN = "<p><b><u>{title}</u></b></p><div><table>"
SECTION_CLOSE = "</table></div><div> </div>"


def report_sections(spark: SparkSession, sections: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``DataFrame[section_no, row_no, html]`` for titled ``html_table`` results, in order from 1.

    Per section: row 0 opens the section with its (escaped) title, the
    table's rows follow as 1, 2, ... and a closing row ends it.  An empty
    result keeps its title, header and closing row.
    """
    frames = []
    for i, (title, table) in enumerate(sections, start=1):
        opening = SECTION_OPEN.replace("{title}", "%s")
        t = spark.range(1).select(
            F.lit(i).alias("section_no"), F.lit(0).alias("row_no"),
            F.format_string(opening, escape_html(F.lit(title))).alias("html"),
        )
        body = table.select(F.lit(i).alias("section_no"), (F.col("row_no") + 1).alias("row_no"), "html")
        close = table.agg((F.max("row_no") + 2).alias("row_no")).select(
            F.lit(i).alias("section_no"), F.col("row_no").cast("int"), F.lit(SECTION_CLOSE).alias("html")
        )
        frames += [t, body, close]
    if not frames:
        return spark.createDataFrame([], "section_no int, row_no int, html string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(F.col("section_no").cast("int"), F.col("row_no").cast("int"), "html")


def result_sections(spark: SparkSession, results: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """``report_sections`` for (title, result, order) triples, with the rows of all results numbered in one sorted pass.

    Each result's order columns have names of their own in the union, so rows
    of one section compare by its order alone.
    """
    if not results:
        return report_sections(spark, [])
    rows, order = None, ["section_no"]
    for i, (_, df, order_by) in enumerate(results, start=1):
        keys = [f"__{i}_{k}" for k in range(len(order_by))]
        own = df.select(F.lit(i).alias("section_no"), _row_html(df.columns).alias("html"), *[F.col(c).alias(k) for c, k in zip(order_by, keys)])
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
        order += keys
    numbered = with_row_numbers(rows, order, "n", 1).select("section_no", "n", "html")
    # One row for each section.
    bounds = numbered.groupBy("section_no").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("rows"))
    fixed = spark.createDataFrame([(i, title, _header(df.columns)) for i, (title, df, _) in enumerate(results, start=1)], "section_no int, title string, header string")
    opening = F.format_string(SECTION_OPEN.replace("{title}", "%s"), escape_html(F.col("title")))
    ends = fixed.join(bounds, "section_no", "left").select("section_no", F.explode(F.array(
        F.struct(F.lit(0).alias("row_no"), opening.alias("html")), F.struct(F.lit(1).alias("row_no"), F.col("header").alias("html")),
        F.struct((F.coalesce("rows", F.lit(0)) + 2).cast("int").alias("row_no"), F.lit(SECTION_CLOSE).alias("html")),
    )).alias("line")).select("section_no", "line.*")
    body = numbered.join(F.broadcast(bounds), "section_no").select("section_no", (F.col("n") - F.col("first") + 2).cast("int").alias("row_no"), "html")
    return ends.unionByName(body)


def report_lines(sections: DataFrame) -> DataFrame:
    """The report's text lines in order: a single-space line, then every section line."""
    spark = sections.sparkSession
    opening = spark.range(1).select(F.lit(0).alias("section_no"), F.lit(-1).alias("row_no"), F.lit(" ").alias("text"))
    body = sections.select("section_no", "row_no", F.col("html").alias("text"))
    return opening.unionByName(body)
