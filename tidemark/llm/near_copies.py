"""Exact similarity join of documents on their word shingles, as classes of linked documents.

Two documents link when the Jaccard similarity of their sets of 5-word
shingles reaches 0.8.  All shingles have one order, rare ones first, and each
set's prefix is so long that two similar sets share a shingle of it.  Sets with
the same prefix and size are one group until groups that share a prefix
shingle have been found; then the groups' members are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.array_sums import PARTIAL_SUMS, partial_sums, total_sums
from tidemark.llm.components import connected_components
from tidemark.llm.tables import saved, small_batches
from tidemark.llm.words import hash_shingles, text_parts

#: Similarity at which documents link, in hundredths.
LINK_PERCENT = 80
#: Counters of the frequency sketch; a fixed size, whatever the number of documents.
SLOTS = 1 << 20
#: Bits of a set's parity marks, for up to 600 shingles and for each doubling more.
_MARK_BITS = 512
#: Sets before it that each set is first compared with under a shingle; it changes the work, not the result.
_NEIGHBOURS = 8
#: Of those that may be alike, how many each set is compared with in full at first, on either side.
_FIRST_PAIRS = 3


def _shingles(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, shingle sets) for a few rows at a time; their bytes are bounded, so the memory is."""
    for at, part in text_parts(batch.column("text")):
        yield at, hash_shingles(part)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _marks(hashes: np.ndarray) -> np.ndarray:
    """For each of many slots, whether an odd number of hashes falls in it.

    Each shingle that only one of two sets has turns one bit over, so the sets
    differ in at least as many shingles as their marks differ in bits.
    """
    bits = _MARK_BITS << max(0, (len(hashes) - 1) // 600).bit_length()
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _key(content: bytes) -> bytes:
    return hashlib.blake2b(content, digest_size=16).digest()


def _frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents have a shingle of each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS)
        for batch in batches:
            for _, sets in _shingles(batch):
                counts += np.bincount(_slot(np.concatenate(sets)), minlength=SLOTS)
        yield partial_sums(counts)

    return total_sums(docs.select("text").mapInArrow(count, PARTIAL_SUMS), SLOTS).astype(np.int64)


def _with_prefixes(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, the set's key and marks, its group's key and prefix (null where there are no words)."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value
        for batch in batches:
            for at, sets in _shingles(batch):
                prefixes = []
                for hashes in sets:
                    kept = len(hashes) - -(-len(hashes) * LINK_PERCENT // 100) + 1
                    prefixes.append(hashes[np.lexsort((hashes, order[_slot(hashes)]))[:kept]].astype(np.int64) if len(hashes) else None)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_key(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([_key(len(s).to_bytes(8, "big") + p.tobytes()) if len(s) else None for s, p in zip(sets, prefixes, strict=True)], pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())), pa.array([_marks(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "set_key", "group_key", "prefix", "marks"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, group_key binary, prefix array<long>, marks array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, hashes) for the sets in ``wanted`` (set_key).

    Texts are hashed again; a sketch of the wanted keys keeps most others from
    being moved, and the join drops the rest.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS)
        for batch in batches:
            counts[[int.from_bytes(k[:8], "big") % SLOTS for k in batch.column(0).to_pylist()]] = 1
        yield partial_sums(counts)

    shared = docs.sparkSession.sparkContext.broadcast(total_sums(wanted.mapInArrow(mark, PARTIAL_SUMS), SLOTS) > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for batch in batches:
            for _, sets in _shingles(batch):
                found = {k: s for s in sets if len(s) and marked[int.from_bytes((k := _key(s.tobytes()))[:8], "big") % SLOTS]}
                yield pa.RecordBatch.from_arrays([
                    pa.array(found, pa.binary()), pa.array([s.astype(np.int64) for s in found.values()], pa.list_(pa.int64())),
                ], ["key", "hashes"])

    sets = docs.select("text").mapInArrow(run, "key binary, hashes array<long>")
    return sets.join(wanted, F.col("key") == F.col("set_key"), "left_semi").groupBy("key").agg(F.first("hashes").alias("hashes"))


def _links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    sets = saved(_full_sets(docs, wanted), "near-copy-sets")
    left, right = (sets.select(F.col("key").alias(k), F.col("hashes").alias(f"{k}_hashes")) for k in ("a", "b"))
    both = F.size(F.array_intersect("a_hashes", "b_hashes"))
    return pairs.join(left, "a").join(right, "b").where(both * (100 + LINK_PERCENT) >= (F.size("a_hashes") + F.size("b_hashes")) * LINK_PERCENT).select("a", "b")


def _alike_in_size(a: Column, b: Column) -> Column:
    return (a * 100 >= b * LINK_PERCENT) & (b * 100 >= a * LINK_PERCENT)


def _may_link(a_n: Column, a_marks: Column, b_n: Column, b_marks: Column) -> Column:
    """False only if the sizes or the marks of two sets rule the similarity out."""
    apart = F.aggregate(F.zip_with(a_marks, b_marks, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    near = apart * (100 + LINK_PERCENT) <= (a_n + b_n) * (100 - LINK_PERCENT)
    return _alike_in_size(a_n, b_n) & ((F.size(a_marks) != F.size(b_marks)) | near)


def _shared_tokens(tokens: DataFrame) -> DataFrame:
    """``tokens`` that several groups have, with what tells each token's list of groups from other lists."""
    own = Window.partitionBy("token")
    listed = tokens.withColumns({
        "n": F.count(F.lit(1)).over(own), "first": F.min("group_id").over(own),
        "mix": F.bit_xor("group_id").over(own), "second_mix": F.bit_xor(F.xxhash64("group_id")).over(own),
    })
    return listed.where("n > 1")


def _telling_tokens(listed: DataFrame) -> DataFrame:
    """(token, group_id) under one token for each different list of groups.

    Near copies share dozens of prefix shingles, all with the same groups; one
    of these shingles gives the same pairs as all of them.
    """
    one = listed.where("group_id = first").groupBy("n", "first", "mix", "second_mix").agg(F.min("token").alias("token"))
    return listed.join(one.select("token"), "token", "left_semi").select("token", "group_id")


def _neighbours(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that are near each other under a shared shingle and may be alike.

    Each shingle has a mixed order of its own, so a set that many others
    resemble meets different ones of them under each of its shingles.  Marks
    are compared in place, so only the few pairs kept of each set are rows.
    """
    order = Window.partitionBy("token").orderBy(F.xxhash64("token", "set_key"), "set_key")
    own = F.struct("set_key", "n_shingles", "marks")
    met = entries.select("set_key", "n_shingles", "marks", F.array(*[F.lag(own, k).over(order) for k in range(1, _NEIGHBOURS + 1)]).alias("before"))
    alike = F.filter("before", lambda s: s.isNotNull() & (s.set_key != F.col("set_key")) & _may_link(F.col("n_shingles"), F.col("marks"), s.n_shingles, s.marks))
    pairs = met.select("set_key", F.explode(F.slice(F.transform(alike, lambda s: s.set_key), 1, _FIRST_PAIRS)).alias("before"))
    return pairs.select(F.least("set_key", "before").alias("a"), F.greatest("set_key", "before").alias("b")).distinct()


def _few_of_each(pairs: DataFrame) -> DataFrame:
    """A few pairs of every set, in a mixed order: enough to join large groups, and no more work than there are sets."""
    order = F.xxhash64("a", "b")
    ranked = pairs.select("a", "b", *[F.row_number().over(Window.partitionBy(side).orderBy(order)).alias(f"{side}_rank") for side in ("a", "b")])
    return ranked.where(F.least("a_rank", "b_rank") <= _FIRST_PAIRS).select("a", "b")


def _between_classes(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """``entries`` under shingles whose sets are in several classes, with each one's class."""
    known = entries.join(classes.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    open_ = known.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("token")
    return known.join(open_, "token", "left_semi")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for every document.

    Texts without words have no shingles, link with nothing and are their own
    class.  Exact copies are one set from the start.  Sets under a shared
    prefix shingle are first compared in chains, which joins large groups of
    copies at little cost; then all pairs that are still in different classes
    are compared, so that no link between classes is missed.  Marks of a few
    bytes rule most pairs out before full sets are fetched.  A document
    without an id belongs to its class, and is named null if it has no other.
    """
    with small_batches(docs.sparkSession):  # all passes over the texts run in here
        return _classes(docs)


def _classes(docs: DataFrame) -> DataFrame:
    # Hashing the texts again costs less than storing and moving every prefix.
    hashed = _with_prefixes(docs, _frequencies(docs))
    documents = saved(hashed.drop("prefix"), "near-copy-documents")
    group_id = F.xxhash64("group_key")
    groups = hashed.where("group_key is not null").groupBy("group_key").agg(F.first("prefix").alias("prefix"))
    tokens = groups.select(F.explode("prefix").alias("token"), group_id.alias("group_id"))
    shared = _telling_tokens(saved(_shared_tokens(tokens), "near-copy-tokens"))
    sets = saved(documents.where("set_key is not null").groupBy("set_key").agg(
        F.first("n_shingles").alias("n_shingles"), F.first(group_id).alias("group_id"), F.first("marks").alias("marks")
    ), "near-copy-distinct")
    larger = sets.groupBy("group_id").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low <> high")
    groupings = shared.unionAll(larger.select(F.col("group_id").alias("token"), "group_id"))
    entries = saved(groupings.join(sets, "group_id").select("token", "set_key", "n_shingles", "marks"), "near-copy-candidates")

    chained = _few_of_each(_neighbours(entries))
    links = saved(_links(docs, saved(chained, "near-copy-pairs")), "near-copy-links")
    rest = _between_classes(entries, connected_components(links, "a", "b"))
    rest = rest.withColumn("tokens", F.collect_set("token").over(Window.partitionBy("set_key")))
    names = {"set_key": "", "n_shingles": "_n", "marks": "_marks", "component": "_class", "tokens": "_tokens"}
    a, b = (rest.select("token", *[F.col(c).alias(side + end) for c, end in names.items()]) for side in ("a", "b"))
    # A pair counts under the first of its tokens.
    may_link = _may_link(*map(F.col, ("a_n", "a_marks", "b_n", "b_marks")))
    first = F.array_min(F.array_intersect("a_tokens", "b_tokens")) == F.col("token")
    left = a.join(b, "token").where((F.col("a") < F.col("b")) & (F.col("a_class") != F.col("b_class")) & may_link & first).select("a", "b")
    links = links.unionAll(_links(docs, saved(left, "near-copy-pairs")))
    classes = connected_components(links, "a", "b").withColumnRenamed("node", "set_key")

    names = documents.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    names = names.join(classes, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = names.groupBy("component").agg(F.min("least").alias("component_id"))
    named = names.select("set_key", "component").join(least, "component").select("set_key", "component_id")
    found = documents.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id of each class of near copies.

    Rows that repeat a kept id go too.  Rows without an id can't be named by
    their class and stay, exact repeats once.
    """
    classes = near_copy_classes(docs.select("doc_id", "text"))
    kept = classes.where("doc_id = component_id").select("doc_id").distinct()
    found = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return found.unionByName(docs.where("doc_id is null").dropDuplicates())
