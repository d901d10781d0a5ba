r"""Finds personal data: by pattern, and by the wording that surrounds what the patterns found.

Emails, IP addresses, card and phone numbers are found by pattern.  They seed
a graph of contexts (the word before) and the emails and number-bearing strings
seen in them, and so do secrets: long strings given to a name like ``token``.
A context is as reliable as the strings it is seen with, and a string as
reliable as its contexts.  Numbers that only look like a card, an address or a
phone number speak against their contexts.  After a few rounds, secrets and the
strings that the patterns missed but that stand in reliable contexts are found
as ``identifier``.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.expressions import let
from tidemark.llm.tables import put_back, set_aside
from tidemark.sources.workspace import scratch_root

# Possessive quantifiers and the looks behind leave the matches as they are and
# keep the time linear in the text: no run of characters is tried from within.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*_PATTERNS, "identifier")
# Strings with an email count even without a digit, so that all the patterns' matches are seeds.
_WITH_EMAIL = r"(?<!\S)\S*?[A-Za-z0-9._%+-]@[A-Za-z0-9-]++\.[A-Za-z0-9-]\S*+"
_CANDIDATE = rf"{_PATTERNS['phone']}|{_PATTERNS['card']}|(?<!\S)[^\s0-9]*+[0-9]\S*+|{_WITH_EMAIL}"
# In lower case, over a string and its context: a long value with a digit, given to a name that secrets have.
_SECRET = r"""(?:^|[^a-z])(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s*(?:=|:)\s*["']?(?=[^0-9]*[0-9])[a-z0-9+/_.~-]{16,}"""
#: A context is looked for in so many characters before a string; of a longer word it has the end.
_CONTEXT_CHARS = 80
_SPANS = "array<struct<start:int,rank:int,end:int>>"


@dataclass(frozen=True)
class ContextSettings:
    rounds: int = 3
    reliability: float = 0.8
    #: Different known entities that a context must have been seen with.
    support: int = 5
    identifier_chars: int = 8
    identifier_digits: int = 3


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
    ))
    return F.aggregate(F.filter(each, lambda d: d.isNotNull()), F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (p.cast("int") <= 255))
    if kind == "card":
        return _passes_luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _totals(values: Column) -> Column:
    last = lambda sums: F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))
    return F.aggregate(values, F.array().cast("array<int>"), lambda sums, v: F.array_append(sums, last(sums) + v))


def _running_totals(values: Column, block: int = 64) -> Column:
    """Sums of each value and all before it; in blocks, as appending to a long array copies it."""

    def shifted(blocks: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), _totals(F.transform(blocks, lambda b: F.element_at(b, -1))))
        return F.flatten(F.zip_with(blocks, F.slice(ends, 1, F.size(blocks)), lambda b, before: F.transform(b, lambda v: v + before)))

    def in_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(block))
        return let(F.transform(starts, lambda at: _totals(F.slice(values, at, block))), shifted)

    return let(values, in_blocks)


def _starts(found: Column, between: Column) -> Column:
    """Where each match begins (characters, from 0), given the texts before, between and after all."""
    before = F.concat(F.array(F.lit(0)), F.transform(found, F.length))
    return F.slice(_running_totals(F.zip_with(between, before, lambda text, n: F.length(text) + n)), 1, F.size(found))


def _with_matches(rows: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add columns ``name`` (all matches in the text), ``name``_between and ``name``_starts."""
    rows = rows.withColumn(name, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    rows = rows.withColumn(f"{name}_between", F.when(F.size(name) > 0, F.split("text", pattern, -1)))
    return rows.withColumn(f"{name}_starts", F.when(F.size(name) > 0, _starts(F.col(name), F.col(f"{name}_between"))))


def _valid_spans(kind: str, rank: int) -> Column:
    spans = F.zip_with(kind, f"{kind}_starts", lambda m, start: F.when(_is_valid(kind, m), F.struct(
        start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(m)).alias("end")
    )))
    return F.filter(spans, lambda s: s.isNotNull())


def _has_entity(text: Column, kind: str) -> Column:
    return F.exists(F.regexp_extract_all(text, F.lit(_PATTERNS[kind]), F.lit(0)), lambda m: _is_valid(kind, m))


def _word_before(text: Column) -> Column:
    """The last word in lower case, and the one before it too if the last has no letter or digit (``token =``)."""
    tail = F.lower(F.regexp_replace(F.right(text, F.lit(_CONTEXT_CHARS)), r"\s+$", ""))
    return let(F.split(tail, r"\s+"), lambda words: F.array_join(
        F.slice(words, -F.least(F.size(words), F.when(F.element_at(words, -1).rlike(r"[\p{L}\p{N}]"), 1).otherwise(2)), 2), " "
    ))


def _pattern_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: row, doc_id, text_key, the patterns' spans, and candidates with their contexts."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    none = F.array().cast(_SPANS)
    spans = []
    for rank, (kind, pattern) in enumerate(_PATTERNS.items()):
        rows = _with_matches(rows, kind, pattern)
        spans.append(F.when(F.size(kind) > 0, _valid_spans(kind, rank)).otherwise(none))
    rows = rows.select("doc_id", "text", "text_key", F.array_sort(F.concat(*spans)).alias("spans"))
    rows = _with_matches(rows, "near", _CANDIDATE)
    # An email without a digit is also the context of what follows it.
    before = F.concat(F.array(F.lit("")), F.transform("near", lambda m: F.when(m.rlike("[0-9]"), "").otherwise(m)))
    contexts = F.transform(F.zip_with(F.slice(before, 1, F.size("near")), F.slice("near_between", 1, F.size("near")), lambda b, t: F.concat(b, t)), _word_before)
    values = F.zip_with("near", "near_starts", lambda m, start: F.struct(m.alias("value"), start.alias("start")))
    candidates = F.zip_with(contexts, values, lambda c, v: F.struct(c.alias("context"), v["value"].alias("value"), v["start"].alias("start")))
    return rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", "spans", F.when(F.size("near") > 0, candidates).alias("candidates"))


def _discover(rows: DataFrame, settings: ContextSettings) -> DataFrame:
    """(row, found) with the spans of identifiers that reliable contexts reveal."""
    seen = rows.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    value = F.col("value")
    secret = F.lower(F.concat_ws(" ", "context", "value")).rlike(_SECRET)
    known = secret | reduce(operator.or_, [_has_entity(value, kind) for kind in _PATTERNS])
    rejected = reduce(operator.or_, [value.rlike(pattern) for pattern in _PATTERNS.values()])
    links = seen.groupBy("context", "value").agg(F.lit(1).alias("one"))
    links = links.select("context", "value", secret.alias("secret"), known.alias("known"), (~known & rejected).alias("rejected")).where("context <> '' or secret").checkpoint()
    scored = links.withColumn("score", F.col("known").cast("double"))
    for _ in range(settings.rounds):
        contexts = scored.groupBy("context").agg(F.avg("score").alias("context_score"), F.count_if("known").alias("support"))
        reliable = links.join(contexts, "context")
        values = reliable.where("not known and not rejected").groupBy("value").agg(F.avg("context_score").alias("value_score"))
        scored = reliable.join(values, "value", "left").withColumn("score", F.when(F.col("known"), 1.0).when(F.col("rejected"), 0.0).otherwise(F.col("value_score"))).checkpoint()
        scored = scored.select("context", "value", "secret", "known", "rejected", "score", "context_score", "support")
    good = scored.where(F.col("secret") | ~F.col("known") & ~F.col("rejected")
        & (F.least("score", "context_score") >= settings.reliability) & (F.col("support") >= settings.support)
        & (F.length("value") >= settings.identifier_chars) & (F.length(_digits(value)) >= settings.identifier_digits)
    ).select("context", "value")
    # Quotes and other marks around the string are not part of it.
    begin = F.col("start") + F.length("value") - F.length(F.regexp_replace("value", r"^[^\p{L}\p{N}]+", ""))
    end = F.col("start") + F.length(F.regexp_replace("value", r"[^\p{L}\p{N}]++$", ""))
    span = F.struct(begin.cast("int").alias("start"), F.lit(len(_PATTERNS)).alias("rank"), end.cast("int").alias("end"))
    return seen.join(good, ["context", "value"]).groupBy("row").agg(F.collect_list(span).alias("found"))


def find_personal_data(docs: DataFrame, settings: ContextSettings = ContextSettings()) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key (the text's xxhash64), spans and all_spans.

    Spans are (start, rank, end) in characters, the end exclusive, sorted;
    ``rank`` is the kind's place in ``KINDS``.  ``spans`` has the patterns'
    matches, ``all_spans`` also the identifiers.  Kinds may overlap.  Null and
    empty texts have no spans.  The texts are read once and never shuffled.
    """
    scratch_root(docs.sparkSession)
    rows = _pattern_spans(docs).checkpoint()
    every = F.when(F.col("found").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "found")))
    return rows.join(_discover(rows, settings), "row", "left").select("doc_id", "text_key", "spans", every.alias("all_spans"))


def redact_personal_data(docs: DataFrame, settings: ContextSettings = ContextSettings()) -> DataFrame:
    """``docs`` with a placeholder like ``[EMAIL]`` for every span; other texts stay as they are.

    Of overlapping spans the first one names the placeholder for them all.
    Where there is an ``n_chars`` column it is brought up to date.
    """
    found = find_personal_data(docs, settings).where(F.size("all_spans") > 0)
    found = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.first("all_spans").alias("_spans"))
    joined = set_aside(docs).join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    merged = F.aggregate("_spans", F.array().cast(_SPANS), lambda done, s: F.when(
        s.start < F.coalesce(F.try_element_at(done, F.lit(-1)).end, F.lit(0)),
        F.array_append(F.slice(done, 1, F.size(done) - 1), F.struct(
            F.element_at(done, -1).start.alias("start"), F.element_at(done, -1)["rank"].alias("rank"), F.greatest(F.element_at(done, -1).end, s.end).alias("end")
        )),
    ).otherwise(F.array_append(done, s)))
    joined = joined.withColumn("_merged", F.when(F.col("_spans").isNotNull(), merged))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    # The text before each span starts where the one before it ended.
    ends = F.concat(F.array(F.lit(0)), F.transform("_merged", lambda s: s.end))
    gaps = F.zip_with("_merged", F.slice(ends, 1, F.size("_merged")), lambda s, end: F.struct(end.alias("from"), (s.start - end).alias("chars"), s["rank"].alias("rank")))
    pieces = let(F.struct(F.col("text"), gaps.alias("gaps")), lambda t: F.transform(
        t.gaps, lambda g: F.concat(F.substring(t.text, g["from"] + 1, g.chars), F.get(names, g["rank"]))
    ))
    rest = F.substring(F.col("text"), F.element_at("_merged", -1).end + 1, F.length("text"))
    text = F.when(F.col("_merged").isNull(), F.col("text")).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return put_back(joined.withColumn("text", text), docs)


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document, the matches of each pattern and all spans as ``kind:start:end`` text."""
    kinds = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s.start, s.end)), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")

    counts = [count(rank) for rank in range(len(_PATTERNS))]
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(listed("spans").cast("binary"), 256).alias("base_sha256"), listed("all_spans").alias("spans"))
