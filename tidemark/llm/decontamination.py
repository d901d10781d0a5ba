"""Finds and removes benchmark passages in documents with a suffix automaton of the test items.

The automaton holds every run of words of every item.  Streaming a document
through it gives, at each word, the longest run ending there that some item
also has.  Where such a run is at least a window long, all of its words are in
occurrences of windows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tidemark.llm.tables import put_back, set_aside
from tidemark.llm.words import each_text
from tidemark.sources.workspace import scratch_root

WINDOW_WORDS = 10
#: Words of test items in one automaton; larger benchmarks are searched for part by part.
BLOCK_WORDS = 500_000

_PUNCTUATION = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_LOWER_WORDS = bytes(32 if b in _PUNCTUATION else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER_WORDS).split()


@dataclass(frozen=True)
class ItemAutomaton:
    """Generalised suffix automaton of word sequences; state 0 is the empty run.

    ``items[s]`` are the items whose windows end where the longest match is in
    state s with ``length[s]`` words or more of it matched; ``short[s]`` lists
    items that are shorter than a window, with their lengths, longest first.
    """

    next: list[dict[bytes, int]]
    link: list[int]
    length: list[int]
    items: dict[int, frozenset[int]]
    short: dict[int, tuple[tuple[int, int], ...]]
    window: int


def build_automaton(items: Sequence[tuple[int, list[bytes]]], window: int = WINDOW_WORDS) -> ItemAutomaton:
    """Build the automaton of (number, words) items in time linear in their words."""
    following: list[dict[bytes, int]] = [{}]
    link, length = [-1], [0]
    ends: list[tuple[int, int, int]] = []  # state, item, words of the item up to here

    def new(words: int, edges: dict[bytes, int], suffix: int) -> int:
        following.append(edges)
        link.append(suffix)
        length.append(words)
        return len(length) - 1

    def split(state: int, word: bytes, target: int) -> int:
        copy = new(length[state] + 1, dict(following[target]), link[target])
        link[target] = copy
        while state >= 0 and following[state].get(word) == target:
            following[state][word] = copy
            state = link[state]
        return copy

    for item, words in items:
        last = 0
        for at, word in enumerate(words, 1):
            known = following[last].get(word)
            if known is not None:
                last = known if length[known] == length[last] + 1 else split(last, word, known)
            else:
                added = new(length[last] + 1, {}, 0)
                state = last
                while state >= 0 and word not in following[state]:
                    following[state][word] = added
                    state = link[state]
                if state >= 0:
                    target = following[state][word]
                    link[added] = target if length[target] == length[state] + 1 else split(state, word, target)
                last = added
            ends.append((last, item, at))

    found: dict[int, set[int]] = {}
    short: dict[int, set[tuple[int, int]]] = {}
    sizes = {item: len(words) for item, words in items}
    for state, item, at in ends:
        # The window ending here is in the state on the suffix path whose runs include that length.
        size = min(window, sizes[item])
        if at < size:
            continue
        while length[link[state]] >= size:
            state = link[state]
        if size == window:
            found.setdefault(state, set()).add(item)
        else:
            short.setdefault(state, set()).add((size, item))
    # What ends in a state also ends in all states that have it as a suffix.
    reach: dict[int, tuple[tuple[int, int], ...]] = {}
    if short:
        for state in sorted(range(len(length)), key=length.__getitem__):
            here = (*short.get(state, ()), *(reach.get(link[state], ()) if state else ()))
            if here:
                reach[state] = tuple(sorted(here, reverse=True))
    return ItemAutomaton(following, link, length, {s: frozenset(i) for s, i in found.items()}, reach, window)


def find_windows(words: list[bytes], automaton: ItemAutomaton) -> tuple[list[tuple[int, int]], set[int]]:
    """Merged (begin, end) spans of words inside occurrences of windows, and the items found."""
    following, link, length = automaton.next, automaton.link, automaton.length
    window, short, root = automaton.window, automaton.short, automaton.next[0]
    spans: list[tuple[int, int]] = []
    items: set[int] = set()
    state = matched = 0
    for at, word in enumerate(words):
        target = following[state].get(word)
        if target is None:
            if not state:
                continue
            while state and word not in following[state]:
                state = link[state]
            matched = length[state]
            target = root.get(word) if not state else following[state][word]
            if target is None:
                matched = 0
                continue
        state, matched = target, matched + 1
        begin = at + 1
        if matched >= window:
            begin = at + 1 - matched
            holder = state
            while length[link[holder]] >= window:
                holder = link[holder]
            items |= automaton.items.get(holder, frozenset())
        if short:
            for size, item in short.get(state, ()):
                if size <= matched:
                    items.add(item)
                    begin = min(begin, at + 1 - size)
        if begin <= at:
            while spans and spans[-1][1] >= begin:
                begin = min(begin, spans.pop()[0])
            spans.append((begin, at + 1))
    return spans, items


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[int, str, list[bytes]]]]:
    """The distinct normalised items, at most ``block_words`` words at a time (or one item)."""
    block: list[tuple[int, str, list[bytes]]] = []
    held = 0
    for number, row in enumerate(items.select(F.col("item_id").cast("string"), "text").toLocalIterator()):
        words = words_of(row.text)
        if not words:
            continue
        if block and held + len(words) > block_words:
            yield block
            block, held = [], 0
        block.append((number, row.item_id or "", words))
        held += len(words)
    if block:
        yield block


def _last_search(docs: DataFrame, items: DataFrame, window: int, block_words: int) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], StructType]:
    """``docs`` searched for all blocks of items but the last, the search for that one, and the schema of what it yields."""
    session = docs.sparkSession
    scratch_root(session)
    names = ("n_words", "hit_spans", "hit_items")
    kept = docs.drop(*names)
    other = kept.columns
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(
        "n_words bigint, hit_spans array<struct<begin:int,end:int>>, hit_items array<string>"
    ).fields])
    kinds = [pa.int64(), pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())]
    marked = kept.withColumns({n: F.lit(None).cast(schema[n].dataType) for n in names})

    def search(block: list[tuple[int, str, list[bytes]]]):
        ids = {number: item for number, item, _ in block}
        shared = session.sparkContext.broadcast((build_automaton([(n, w) for n, _, w in block], window), ids))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton, ids = shared.value
            for batch in batches:
                found: tuple[list, list, list] = ([], [], [])
                before = zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist(), strict=True)
                for text, (old_spans, old_items) in zip(each_text(batch.column("text")), before, strict=True):
                    words = words_of(text)
                    spans, items = find_windows(words, automaton)
                    if old_spans:
                        spans = _merge(spans + [(s["begin"], s["end"]) for s in old_spans])
                    found[0].append(len(words))
                    found[1].append([{"begin": a, "end": b} for a, b in spans])
                    found[2].append(sorted({ids[i] for i in items} | set(old_items or ())))
                columns = [batch.column(n) for n in other] + [pa.array(v, k) for v, k in zip(found, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

        return run

    blocks = _blocks(items, block_words)
    last = next(blocks, [])
    for block in blocks:
        marked = marked.mapInArrow(search(last), schema).checkpoint()
        last = block
    return marked, search(last), schema


def match_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add the words of each document that are in test items: n_words, hit_spans, hit_items.

    ``hit_spans`` are (begin, end) word positions and don't overlap;
    ``hit_items`` are the ids, as text, of all items that have a window in the
    document, sorted.  Null and empty texts have no words; items without words
    match nothing.  Existing columns of these names are replaced.  The
    automaton sent to the executors never holds more than ``block_words``
    words: a larger benchmark takes one pass per block, each checkpointed.
    """
    searched, search, schema = _last_search(docs, items, window, block_words)
    return searched.mapInArrow(search, schema)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and merged[-1][1] >= begin:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def _cut(text: str, spans: list[dict]) -> str:
    """The text without the given spans of words, and with one space in place of each."""
    data = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_LOWER_WORDS))]
    kept, done = [], 0
    for span in spans:
        kept.append(data[done : words[span["begin"]][0]].rstrip())
        done = words[span["end"] - 1][1]
    return b" ".join([*kept, data[done:].lstrip()]).decode("utf-8", "surrogatepass").strip()


def remove_benchmark(docs: DataFrame, items: DataFrame, max_words: int = WINDOW_WORDS, max_coverage: float = 0.5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents without the passages they share with test items.

    Spans of more than ``max_words`` - 1 shared words are cut out of the text,
    and documents that have more than ``max_coverage`` of their words in such
    spans are left out.  Documents without such a span stay as they are; where
    there is an ``n_chars`` column it is brought up to date.
    """
    searched, search, schema = _last_search(set_aside(docs), items, max_words, block_words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Searching and cutting in one pass takes one Python worker a task, not two.
        for batch in search(batches):
            spans = batch.column("hit_spans").to_pylist()
            hit = [sum(s["end"] - s["begin"] for s in own) for own in spans]
            clean = [h <= n * max_coverage for h, n in zip(hit, batch.column("n_words").to_pylist(), strict=True)]
            rows = zip(each_text(batch.column("text")), spans, clean, strict=True)
            texts = pa.array([_cut(text, own) if own and stays else text for text, own, stays in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("others"), texts, pa.array(clean, pa.bool_())], ["others", "text", "clean"])

    cleaned = searched.mapInArrow(cut, StructType([schema["others"], schema["text"], StructField("clean", BooleanType())]))
    return put_back(cleaned.where("clean"), docs)


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document lies in benchmark windows, and which items they come from."""
    matched = match_benchmark(docs.select("doc_id", "text"), items)
    hit = F.aggregate("hit_spans", F.lit(0), lambda total, s: total + s.end - s.begin).cast("long")
    return matched.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
