"""Which tokens of one tokenizer stand for which tokens of another, over whole texts.

Both tokenizers cut the same bytes.  Places where a token of each ends cut a
text into groups, and the tokens of a group are linked: every one of the first
tokenizer's with every one of the second's.  The two token lists of all texts
are merged in lockstep: one numpy vector holds where each text stands in both
lists, and each step advances every text by the token that ends first.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.pretokens import PretokenCache, encoder, split_pretokens
from tidemark.llm.tables import saved
from tidemark.llm.words import text_parts

#: Pre-tokens after which a long text goes on as a further entry of the state vector.
_STRETCH = 48
#: Groups with more links than this are counted by distinct tokens.
_MANY_LINKS = 64
#: Id pairs whose counts are broadcast; all others are joined.
BROADCAST_PAIRS = 1 << 20
_PART_BYTES = 1 << 21

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


@lru_cache(maxsize=4)
def _token_ids(path: str) -> PretokenCache:
    """Token ids of pre-tokens as int32 bytes; none where the tokens don't spell the pre-token."""
    source = encoder(path)

    def spells(ids: Iterable[int], words: Iterable[str]) -> bool:
        return b"".join([source.token_bytes[i] for i in ids]) == "".join(words).encode()

    def ids(words: list[str]) -> list[bytes]:
        found = source.encode(words)
        if not spells(chain.from_iterable(found), words):
            found = [own if spells(own, [word]) else [] for own, word in zip(found, words, strict=True)]
        return [array("i", own).tobytes() for own in found]

    return PretokenCache(ids)


@lru_cache(maxsize=4)
def _token_sizes(path: str) -> np.ndarray:
    return np.array([len(b) for b in encoder(path).token_bytes], dtype=np.int64)


def _between(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of runs that begin at ``starts``, run by run."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray, stop_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both token lists where tokens end together, in order.

    Entry i of the state vector merges the tokens from ``first_a[i]`` up to
    ``stop_a[i]`` with those from ``first_b[i]`` on; both runs end together.
    Each step keeps the cuts it finds and drops entries that have finished.
    """
    a, b, stop, cuts_a, cuts_b = first_a, first_b, stop_a, [], []
    while len(a):
        at_a, at_b = ends_a[a], ends_b[b]
        cut = at_a == at_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    if not cuts_a:
        return first_a, first_b
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def _links(ids_a: np.ndarray, ids_b: np.ndarray, starts: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray], texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, id pair, times) for the links of all groups; a pair is ``a * width + b``."""
    total = sizes[0] * sizes[1]
    usual = np.flatnonzero(total <= _MANY_LINKS)
    group = np.repeat(usual, total[usual])
    place = _between(np.zeros(len(usual), dtype=np.int64), total[usual])
    a = ids_a[starts[0][group] + place // sizes[1][group]]
    b = ids_b[starts[1][group] + place % sizes[1][group]]
    found = [(texts[group], a * np.int64(width) + b, np.ones(len(group), dtype=np.int64))]
    for g in np.flatnonzero(total > _MANY_LINKS):
        own_a, n_a = np.unique(ids_a[starts[0][g] : starts[0][g] + sizes[0][g]], return_counts=True)
        own_b, n_b = np.unique(ids_b[starts[1][g] : starts[1][g] + sizes[1][g]], return_counts=True)
        pairs = (own_a[:, None] * np.int64(width) + own_b).ravel()
        found.append((np.full(len(pairs), texts[g]), pairs, np.outer(n_a, n_b).ravel()))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _joined(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids).cast(pa.string())), ",")


def align_texts(texts: pa.Array, path_a: str, path_b: str) -> list[pa.Array]:
    """For each text: both numbers of tokens, of groups and of links, the groups' hash, and its linked id pairs with their times."""
    words, bounds = split_pretokens(texts)
    codes = words.dictionary_encode()
    distinct, code = codes.dictionary.to_pylist(), codes.indices.to_numpy()
    found = [_token_ids(path).values(distinct) for path in (path_a, path_b)]
    counts = [np.array([len(ids) // 4 for ids in own], dtype=np.int64) for own in found]
    unlike = np.append(0, np.cumsum(((counts[0] == 0) | (counts[1] == 0))[code]))
    whole = unlike[bounds[1:]] == unlike[bounds[:-1]]
    kept = np.repeat(whole, np.diff(bounds))
    code, in_text = code[kept], np.append(0, np.cumsum(np.where(whole, np.diff(bounds), 0)))

    ids, ends, at_word = [], [], []
    for path, own, n in zip((path_a, path_b), found, counts, strict=True):
        flat = np.frombuffer(b"".join(own), dtype=np.int32)
        ids.append(flat[_between((np.cumsum(n) - n)[code], n[code])])
        ends.append(np.cumsum(_token_sizes(path)[ids[-1]]))
        at_word.append(np.append(0, np.cumsum(n[code])))
    first = np.zeros(len(code) + 1, dtype=bool)
    first[::_STRETCH] = True
    first[in_text] = True
    first = np.flatnonzero(first[:-1])
    stop = np.append(first[1:], len(code))[: len(first)]
    cuts = common_ends(ends[0], ends[1], at_word[0][first], at_word[1][first], at_word[0][stop])

    starts = tuple(np.append(0, c + 1)[: len(c)] for c in cuts)
    sizes = tuple(c + 1 - s for c, s in zip(cuts, starts, strict=True))
    tokens = [at[in_text] for at in at_word]
    groups = np.searchsorted(starts[0], tokens[0])
    text_of = np.repeat(np.arange(len(texts)), np.diff(groups))
    text, pair, times = _links(ids[0], ids[1], starts, sizes, text_of, len(_token_sizes(path_b)))
    order = np.argsort(text << 40 | pair)
    text, pair, times = text[order], pair[order], times[order]
    new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(pair) != 0))[: len(pair)])
    times = np.add.reduceat(times, new) if len(new) else times
    own_pairs = np.searchsorted(text[new], np.arange(len(texts) + 1))
    total = np.append(0, np.cumsum(times))[own_pairs]

    written = pc.binary_join_element_wise(_joined(ids[0], sizes[0]), _joined(ids[1], sizes[1]), "|")
    written = pc.binary_join(pa.ListArray.from_arrays(pa.array(groups, pa.int32()), written), ";").to_pylist()
    offsets = pa.array(own_pairs, pa.int32())
    return [
        *(pa.array(np.diff(n)) for n in (*tokens, groups, total)),
        pa.array([hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]),
        pa.ListArray.from_arrays(offsets, pa.array(pair[new])), pa.ListArray.from_arrays(offsets, pa.array(times)),
    ]


def _aligned(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    names = [field.split(" ")[0] for field in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in text_parts(batch.column("text"), _PART_BYTES):
                keys = [batch.column(name).slice(at, len(part)) for name in ("row", "doc_id")]
                yield pa.RecordBatch.from_arrays([*keys, *align_texts(part, path_a, path_b)], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, ALIGNED)


def _tallied(aligned: DataFrame, frequent: DataFrame) -> DataFrame:
    """``aligned`` with the sums over pairs in ``frequent``, and the pairs that it lacks."""
    table = frequent.toArrow()
    order = np.argsort(table["pair"].to_numpy())
    # The first entry matches no pair and keeps the table from being empty.
    columns = [np.append(first, table[name].to_numpy()[order]) for name, first in (("pair", -1), ("n", 0), ("best", 0))]
    shared = aligned.sparkSession.sparkContext.broadcast(columns)
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            own, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(pairs, own, side="right") - 1
            known = pairs[at] == own
            sums = [np.append(0, np.cumsum(times * known * value[at]))[bounds] for value in (best, n)]
            rest = pa.array(np.append(0, np.cumsum(~known))[bounds], pa.int32())
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name) for name in kept), *(pa.array(np.diff(s)) for s in sums),
                pa.ListArray.from_arrays(rest, pa.array(own[~known])), pa.ListArray.from_arrays(rest, pa.array(times[~known])),
            ], [*kept, "n_best", "count_sum", "pairs", "times"])

    return aligned.mapInArrow(run, ALIGNED.replace("pairs", "n_best long, count_sum long, pairs"))


def align_tokenizers(docs: DataFrame, vocabulary_a: str | None = None, vocabulary_b: str | None = None, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers match in every text of ``docs``, and how usual its matches are.

    The vocabularies are files for tiktoken or sentencepiece, by default
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.  Each row
    gives doc_id and:

    - n_a, n_b: tokens of each tokenizer; n_groups, n_links: groups and links
    - n_best: links whose id pair no other pair of the same first id exceeds in
      the number of documents that hold it; count_sum: that number, over links
    - groups_sha256: a hash of all groups, written ``a1,a2|b1;a3|b2,b3``

    Null and empty texts, and texts that a tokenizer doesn't spell byte for
    byte, have no tokens: their numbers are 0 and the hash is empty.  Repeated
    rows count as documents of their own.  Other columns are not looked at.

    Pairs that most documents hold are the ones a join would pile up on; their
    counts are broadcast, at most ``broadcast_pairs`` of them, and only the
    links of rarer pairs are joined.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = vocabulary_a or os.path.join(folder, "byte_bpe_50k.tiktoken"), vocabulary_b or os.path.join(folder, "piece_bpe_32k.model")
    width = len(_token_sizes(paths[1]))
    aligned = saved(_aligned(docs, *paths), "aligned-tokens")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = saved(counts.withColumn("a", F.floor(F.col("pair") / width)), "token-pairs")
    # One row for each id of the first tokenizer, whatever the number of documents.
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = counts.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    order = [F.desc("n"), F.col("pair")]
    tallied = saved(_tallied(aligned, counts.orderBy(*order).limit(broadcast_pairs)), "token-pair-sums")
    rare = tallied.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    rare = rare.join(counts, F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_count")
    )
    found = tallied.drop("pairs", "times").join(rare, "row", "left")
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256",
    )
