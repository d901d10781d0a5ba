"""Each operator against a plain version of what it computes, over small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.chat import format_conversations, parse_conversation
from tidemark.llm.components import connected_components
from tidemark.llm.decontamination import benchmark_hits, build_automaton, find_windows, remove_benchmark
from tidemark.llm.fingerprints import containment, likeness, merge_sketches, sketch
from tidemark.llm.language_model import HiddenMarkovModel, LanguageModelSettings, log_likelihoods, score_texts
from tidemark.llm.near_copies import _neighbours, keep_one_of_each_class, near_copy_classes
from tidemark.llm.packing import PackingSettings, pack_documents, pack_lengths
from tidemark.llm.personal_data import personal_data_digests, redact_personal_data
from tidemark.llm.quality import QualitySettings, document_quality, fit_quality, quality_of
from tidemark.llm.samples import labelled_sample
from tidemark.llm.tables import small_batches
from tidemark.llm.toxicity import ToxicityModel, _text_scores, document_toxicity
from tidemark.llm.urls import UrlRule, judge_urls, page_links
from tidemark.llm.words import hash_shingles, text_parts

DOCS = "doc_id long, text string"
WORDS = "the of and river stone light paper cloud green seven market winter".split()


def _said(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: null, empty, blank, one word, long ones, repeats, and rows without an id."""
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, _said(5, 20_000)), (6, _said(6, 80)), (7, _said(6, 80)), (7, _said(6, 80)), (None, "no id here"), (None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_packing_covers_every_token_once_and_fits(spark, odd_docs):
    settings = PackingSettings(lengths=(16, 64, 256))
    rows = pack_documents(odd_docs, settings=settings).collect()
    assert all(r.n_tokens == len(r.tokens) == sum(p.n_tokens for p in r.parts) <= r.length for r in rows)
    assert all(r.length == min(n for n in settings.lengths if n >= r.n_tokens) for r in rows)
    pieces = sorted((p.first_token, p.n_tokens) for r in rows for p in r.parts if p.doc_id == 5)
    assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
    assert sum(t == settings.end_token for r in rows for t in r.tokens) == 10
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_packing_wastes_little_when_lengths_are_mixed():
    draw = random.Random(1)
    sizes = [draw.randint(1, 8192) for _ in range(3000)]
    packed = pack_lengths(sizes)
    assert sorted(i for _, own in packed for i in own) == list(range(3000))
    assert sum(sizes) / sum(n for n, _ in packed) > 0.95


def test_packing_opens_the_length_that_is_cheapest_when_filled():
    packed = pack_lengths([700] * 51)
    assert [(n, len(own)) for n, own in packed] == [(4096, 5)] * 10 + [(1024, 1)]
    settings = PackingSettings()
    draw = random.Random(2)
    sizes = [draw.randint(600, 1500) for _ in range(2000)]
    packed = pack_lengths(sizes, settings)
    assert sorted(i for _, own in packed for i in own) == list(range(2000))
    assert all(n == min(m for m in settings.lengths if m >= sum(sizes[i] for i in own)) for n, own in packed)
    assert sum(settings.cost(n) for n, _ in packed) / sum(sizes) < 1.12


def test_forward_recursion_equals_the_sum_over_all_paths():
    draw = np.random.default_rng(0)
    norm = lambda x, axis: x / x.sum(axis, keepdims=True)
    model = HiddenMarkovModel(norm(draw.random(2), 0), norm(draw.random((2, 2)), 1), norm(draw.random((3, 2)), 0))
    classes = np.array([0, 2, 1, 1])
    total = sum(
        model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])]) * np.prod([model.emit[c, s] for c, s in zip(classes, p)])
        for p in np.ndindex(2, 2, 2, 2)
    )
    expected = np.zeros(2 * (1 + 2 + 3))
    assert log_likelihoods(classes, np.array([0, 4]), model, expected)[0] == pytest.approx(np.log(total))
    assert (expected[:2].sum(), expected[2:6].sum(), expected[6:].sum()) == pytest.approx((1, 3, 4))


def test_every_row_gets_a_language_score(spark, odd_docs):
    settings = LanguageModelSettings(states=2, own_classes=4, ending_classes=8, shared_counts=6, rounds=2)
    rows = score_texts(odd_docs, odd_docs, settings).collect()
    assert len(rows) == odd_docs.count()
    assert {r.n_tokens for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in rows)


def test_automaton_finds_what_comparing_all_windows_finds():
    draw = random.Random(2)
    for _ in range(400):
        letters, window = [b"a", b"b", b"c"][: draw.choice([1, 2, 3])], draw.choice([2, 3, 4])
        items = [(i, draw.choices(letters, k=draw.randint(1, 9))) for i in range(draw.randint(1, 5))]
        text = draw.choices([*letters, b"x"], k=draw.randint(0, 20))
        hit, found = set(), set()
        for item, words in items:
            size = min(window, len(words))
            for a in range(len(words) - size + 1):
                for at in range(len(text) - size + 1):
                    if text[at : at + size] == words[a : a + size]:
                        hit |= set(range(at, at + size))
                        found.add(item)
        spans, seen = find_windows(text, build_automaton(items, window))
        assert ({w for a, b in spans for w in range(a, b)}, seen) == (hit, found)


def test_benchmark_passages_are_cut_and_the_rest_stays(spark, odd_docs):
    items = spark.createDataFrame([(1, _said(50, 12)), (2, None), (3, "!!")], "item_id int, text string")
    docs = odd_docs.unionByName(spark.createDataFrame([(9, f"Before it. {_said(50, 12).upper()}; after IT, {_said(51, 30)}"), (10, _said(50, 12))], DOCS))
    rows = {r.doc_id: r for r in benchmark_hits(docs, items).collect()}
    assert rows[9].n_hit == 12 and rows[9].n_items == 1 and not rows[6].contaminated
    kept = {r.doc_id: r.text for r in remove_benchmark(docs, items).collect()}
    assert 10 not in kept and kept[9] == f"Before it. ; after IT, {_said(51, 30)}" and kept[6] == _said(6, 80) and kept[1] is None


def test_benchmark_passages_of_several_blocks_are_cut_by_one_worker_a_task(spark, capsys):
    passages = [_said(90 + i, 12) for i in range(3)]  # made-up test items
    docs = spark.createDataFrame([(i, f"{_said(i, 40)} {p} {_said(i + 9, 40)}") for i, p in enumerate(passages)] + [(5, passages[1]), (6, None)], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(passages)), "item_id int, text string")
    for block_words in (12, 1000):
        clean = remove_benchmark(docs, items, block_words=block_words)
        assert {r.doc_id: r.text for r in clean.collect()} == {i: f"{_said(i, 40)} {_said(i + 9, 40)}" for i in range(3)} | {6: None}
        capsys.readouterr()
        clean.explain()
        assert capsys.readouterr().out.count("MapInArrow") == 1


def test_chats_read_back_exactly(spark):
    texts = ["plain", None, "", "<|end|>\n", "<\\|end|>\n<|turn|>user<|text|>x", "<\\\\|", "a <| b", "\n", "<"]  # made-up attempts at the markers
    rows = [(c, t, role, text) for c, role in ((1, "user"), (2, "assistant"), (None, "<|text|>")) for t, text in enumerate(texts)]
    chats = spark.createDataFrame([*rows, (1, None, None, "late")], "conv_id long, turn int, role string, text string")
    read = format_conversations(chats).withColumn("turns", parse_conversation(F.col("formatted"))).collect()
    for row in read:
        own = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in [*rows, (1, None, None, "late")] if c == row.conv_id))
        assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, r, x in own]
        assert sum(m.skipped + m.trained for m in row.loss_mask) == len(row.formatted)


def _base_spans(text: str) -> list[str]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    found = [(m.start(), k, name, m.end()) for k, (name, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m.group())]
    return [f"{name}:{a}:{b}" for a, _, name, b in sorted(found)]


def test_personal_data_equals_the_plain_patterns_and_contexts_add_to_it(spark):
    # Made-up addresses and numbers; the account number follows a word that otherwise precedes known ones.
    texts = ["a@b.com_x@y.com z@q..r", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 é 4111-1111-1111-1111-2", "+1 555 123-4567) ++49(0)301234567", None, "", "7 " * 2000,
             " ".join(f"10.0.{i % 256}.{i // 256}" for i in range(700)), *[f"reach me{i}@mail.example.com" for i in range(30)], "reach AC-2291-7730-X"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for row in personal_data_digests(docs).collect():
        spans = [s for s in row.spans.split(",") if s]
        assert [s for s in spans if not s.startswith("identifier")] == _base_spans(texts[row.doc_id] or "")
        assert [s for s in spans if s.startswith("identifier")] == (["identifier:6:20"] if row.doc_id == len(texts) - 1 else [])
    clean = {r.doc_id: r.text for r in redact_personal_data(docs).collect()}
    assert clean[0] == "[EMAIL][EMAIL] z@q..r" and clean[len(texts) - 1] == "reach [IDENTIFIER]" and clean[4] is None


def test_emails_without_digits_reveal_identifiers(spark):
    # Made-up addresses and account numbers; one number follows an email in place of a word.
    texts = [*[f"reach <{word}@mail.example.com>, please" for word in WORDS], "reach AC-2291-7730-X", "@all reach a@b",
             *[f"desk@example.com 10.0.0.{i}" for i in range(12)], "desk@example.com AC-5518-2046-Y"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    spans = {texts[r.doc_id]: r.spans for r in personal_data_digests(docs).collect()}
    assert spans["reach AC-2291-7730-X"] == "identifier:6:20" and spans["@all reach a@b"] == ""
    assert spans["desk@example.com AC-5518-2046-Y"] == "email:0:16,identifier:17:31"


def test_secrets_are_found_and_numbers_that_fail_their_check_are_not(spark):
    # Made-up secrets, card numbers with a wrong last digit, and addresses that make their contexts look reliable.
    secrets = [f"x token = \"{i:05}beef{i:05}cafe{i:05}\"### y" for i in range(3)] + ["API_KEY: abcdefghijklmnop0123", "password=hunter2hunter2hunter2", "token = short1", "tokens of 2024-11-30"]
    numbers = [f"in {w} 10.1.2.{i}" for i in range(40) for w in ("the", "a")] + [f"in the 411111111111111{i}" for i in (2, 3, 4, 5)]
    docs = spark.createDataFrame(list(enumerate(secrets + numbers)), DOCS)
    rows = {r.doc_id: r.spans for r in personal_data_digests(docs).collect()}
    assert [rows[i] for i in range(7)] == ["identifier:11:34"] * 3 + ["identifier:9:29", "identifier:0:30", "", ""]
    assert not any("identifier" in rows[i] for i in range(7, len(rows)))


def test_other_columns_pass_through_whatever_their_names(spark):
    names = ["doc_id", "n_chars", "n_words", "text", "hit_spans", "_id", "_key", "_spans", "_merged", "kept_id", "others", "a.b", "component_id"]
    made_up = [(i, 1, "five", text, *"stuvwxyz", None) for i, text in enumerate([_said(1, 40), f"{_said(50, 12)} and {_said(2, 40)}", "write to a@b.com", None, _said(1, 40)])]
    docs = spark.createDataFrame(made_up, "doc_id int, n_chars int, " + ", ".join(f"`{n}` string" for n in names[2:]))
    items = spark.createDataFrame([(1, _said(50, 12))], "item_id int, text string")
    for clean, kept in ((remove_benchmark(docs, items), 5), (redact_personal_data(docs), 5), (keep_one_of_each_class(docs), 4)):
        assert clean.schema.simpleString() == docs.schema.simpleString()
        rows = clean.collect()
        assert len(rows) == kept
        assert all(tuple(r)[2:3] + tuple(r)[4:] == ("five", *"stuvwxyz", None) for r in rows)
    assert {r.doc_id: (r.text, r.n_chars) for r in redact_personal_data(docs).collect()}[2] == ("write to [EMAIL]", 16)


def test_sample_is_bounded_when_ids_repeat(spark):
    docs = spark.createDataFrame([(i % 10, f"text {i}") for i in range(2000)], DOCS)
    labels = spark.createDataFrame([(i % 10, i % 2) for i in range(200)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, "toxic", {1: 3, 0: 2}, 100)
    assert sorted(sample.label) == [0, 0, 1, 1, 1] and sample.text.is_unique


def test_quality_network_reads_every_byte():
    """The only telling bytes lie across the border of two half chunks."""
    settings = QualitySettings(half_chunk=16, filters=4, hidden=2)
    weights = fit_quality(["abc", "xyz"], np.array([1.0, 0.0], np.float32), settings)
    weights = {n: np.zeros_like(w) for n, w in weights.items()}
    for k, byte in enumerate(b"good"):
        weights["filters"][k, byte, 0] = 1
    weights["mix"][0, 0], weights["mix_bias"][0], weights["out"][0] = 1, -3, 5
    texts = ["." * at + "good" + "." * (60 - at) for at in range(61)] + ["." * 16 + "goo", "." * 29 + "goo", "good", ""]
    scores = quality_of(pa.array(texts), weights, settings)
    assert (scores[:61] > 0.9).all() and scores[61:].round(1).tolist() == [0.5, 0.5, 1.0, 0.5]


def test_without_labels_quality_is_undecided(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r.score, r.predicted) for r in document_quality(odd_docs, none).collect()} == {(0.5, 0)}


def test_classifiers_score_all_rows_and_learn_from_others(spark, odd_docs):
    rows = [(i, _said(i, 60) + (" you utter nitwit" if i % 2 else "") + (" %%%$$$" * 9 if i % 3 == 0 else "")) for i in range(100, 500)]  # a made-up insult and junk
    docs = odd_docs.unionByName(spark.createDataFrame(rows, DOCS))
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 2)) for i, _ in rows], "doc_id long, quality int, toxic int")
    for found, right in ((document_toxicity(docs, labels), lambda i: i % 2), (document_quality(docs, labels), lambda i: i % 3 != 0)):
        got = found.collect()
        assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
        held_out = [r.predicted == right(r.doc_id) for r in got if r.held_out and (r.doc_id or 0) >= 100]
        assert sum(held_out) / len(held_out) > 0.95
    assert document_toxicity(docs, labels.limit(0)).count() == docs.count()


def test_equal_texts_have_equal_sketches_and_parts_are_found(spark, odd_docs):
    rows = odd_docs.select("doc_id", sketch(F.col("text")).alias("s")).collect()
    by_id = {r.doc_id: r.s for r in rows if r.doc_id}
    assert by_id[1] == by_id[2] == by_id[3] == [] and by_id[6] == by_id[7] and by_id[4]
    both = spark.createDataFrame([(_said(5, 3000), _said(6, 400))], "a string, b string").select(
        merge_sketches(sketch(F.col("a")), sketch(F.col("b"))).alias("m"), sketch(F.col("b")).alias("b")
    ).select(likeness(F.col("m"), F.col("b"))).first()[0]
    assert both == 1


def test_parts_of_long_texts_are_estimated_at_every_length(spark):
    long = _said(8, 3000) + " " + " ".join(f"w{i}" for i in range(3000))
    words, rows = long.split(), []
    for n in (5, 8, 40, 130, 400, 3000):
        for at in range(0, 3000, 150):
            rows.append((n, " ".join(words[at : at + n]), " ".join(words[at : at + n] + ["more"] * (n // 2))))
    found = spark.createDataFrame(rows, "n int, part string, longer string").select(
        "n", containment(sketch(F.col("part")), sketch(F.lit(long))).alias("inside"), likeness(sketch(F.col("part")), sketch(F.col("longer"))).alias("alike"),
        containment(sketch(F.col("part")), sketch(F.lit(_said(9, 10) + " other words"))).alias("elsewhere"),
    ).collect()
    # Where anything can be compared, a part is wholly in its text; no short part scores 0 by accident.
    assert {r.inside for r in found} <= {1.0, None} and {r.alike for r in found} == {1.0}
    assert all(r.inside == 1 for r in found if r.n >= 130)
    assert {r.elsewhere for r in found} <= {0.0, None}


def test_pages_without_a_lookup_stay_spread_over_a_join(spark):
    pages = spark.range(4000).select("id", F.concat(F.lit("http://x.com/"), "id").alias("url"))
    links = spark.createDataFrame([("http://a.io/1", "http://b.io/2")], "url string, target string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in judge_urls(pages, links).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_near_copies_equal_comparing_all_pairs(spark, odd_docs):
    draw, rows = random.Random(4), []
    for i in range(160):
        words = _said(100 + i % 8, 90).split()
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(90)] = f"w{draw.randrange(9**6)}"
        rows.append((1000 + i, " ".join(words)))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in rows for w in [t.split()]}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    docs = odd_docs.unionByName(spark.createDataFrame(rows, DOCS))
    found = near_copy_classes(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.component_id for r in found if (r.doc_id or 0) >= 1000} == root
    assert {r.doc_id: r.component_id for r in found if r.doc_id and r.doc_id < 8} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}
    kept = [r.doc_id for r in keep_one_of_each_class(docs).collect()]
    assert sorted(i for i in kept if i) == [1, 2, 3, 4, 5, 6, *sorted(set(root.values()))] and kept.count(None) == 2


def test_few_pairs_are_made_of_a_large_group_of_similar_sets(spark):
    sets = [(token, bytes([n]), 100, [n, 0]) for token in (1, 2) for n in range(200)]
    unlike = [(1, b"other", 100, [-1, -1])]  # its marks rule it out
    pairs = _neighbours(spark.createDataFrame(sets + unlike, "token long, set_key binary, n_shingles long, marks array<long>")).collect()
    assert 200 < len(pairs) <= 3 * len(sets)
    assert not any(b"other" in (bytes(p.a), bytes(p.b)) for p in pairs)


def test_texts_of_a_batch_are_worked_on_in_little_memory():
    column = pa.array([" ".join(f"w{i * k % 9973}" for i in range(1000)) for k in range(1, 6001)])
    model = ToxicityModel(b"w1 w2 w3 w4 w5", b"other words", (0.0, 0.0, 0.0), 4096, 4096)
    for work in (lambda: [len(sets) for _, part in text_parts(column) for sets in [hash_shingles(part)]], lambda: _text_scores(model, column)):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < column.nbytes


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    with small_batches(spark):
        found = [r.n for r in docs.mapInArrow(sizes, "n long").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 6_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_components_and_passed_on_blocks(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (60, 60), (None, 1)], "a long, b long")
    assert {tuple(r) for r in connected_components(links, "a", "b").collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (51, 50)}
    urls = ["http://bad.org/x", "https://alias.io/y?q=1", "http://ok.net/", "http://WWW.ok.net/z#f", "nothing", None, "http://both.io/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    targets = spark.createDataFrame([("http://alias.io/y", "http://mid.io/"), ("http://mid.io/", "http://bad.org/x"), ("http://both.io/", "http://bad.org/w"), ("http://both.io/", "http://ok.net/")], "url string, target string")
    rules = (UrlRule("block", "bad.org"), UrlRule("allow", "ok.net"), UrlRule("block", "ok.net", "/z"))
    rows = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, targets, rules).collect()}
    assert rows == {0: ("bad.org/", "block"), 1: (None, "block"), 2: ("ok.net/", "allow"), 3: ("ok.net/z", "block"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_declared_links_are_resolved_against_the_page(spark):
    refresh = '<meta http-equiv="refresh" content="0; url=%s">'
    cases = [  # made-up pages
        ("http://a.io/x/y?q=1", "moved.html", "http://a.io/x/moved.html"), ("http://a.io/x/y", "../z/./w?b=1&amp;c=2", "http://a.io/z/w?b=1&c=2"),
        ("http://a.io", "z", "http://a.io/z"), ("http://a.io/x/y", "../../..", "http://a.io/"), ("http://a.io/x/y?q=1", "?q=2", "http://a.io/x/y?q=2"),
        ("http://a.io/x/", "/w/../v#top", "http://a.io/v#top"), ("http://a.io/x", "//b.io/v", "http://b.io/v"), ("http://a.io/x", "mailto:me", None),
    ]
    pages = spark.createDataFrame([(url, refresh % target) for url, target, _ in cases], "url string, html string")
    assert sorted(map(tuple, page_links(pages).collect())) == sorted((url, full) for url, _, full in cases if full)


def test_blocks_pass_on_by_query_and_never_through_missing_addresses(spark):
    urls = ["http://a.io/view?id=1", "http://a.io/view?id=2", "http://c.io/", "http://d.io/old?x=1", "http://d.io/old?x=2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    links = [(urls[0], "http://bad.org/"), (None, "http://bad.org/"), ("nothing", "http://bad.org/"), (None, urls[2]), ("nothing", urls[2]),
             ("http://d.io/old", "http://bad.org/"), (urls[4], "http://d.io/new")]
    found = judge_urls(pages, spark.createDataFrame(links, "url string, target string"), (UrlRule("block", "bad.org"),))
    assert {r.page_id: r.verdict for r in found.collect()} == {0: "block", 1: "allow", 2: "allow", 3: "block", 4: "allow"}
