"""Scores texts with a hidden Markov model of words.

A word's state emits its class and the class its words.  The most frequent
words are classes of their own; all others share the class of their ending.
States are trained by Baum-Welch over all training texts: each task sums the
expected counts of its texts and Spark adds them up.  The scaled forward
recursion gives a text's exact likelihood under the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.array_sums import PARTIAL_SUMS, partial_sums, total_sums
from tidemark.llm.tables import saved
from tidemark.llm.words import hash_words

END = -1  # the end of a text, among word hashes
_TEXTS_AT_ONCE = 1000


@dataclass(frozen=True)
class LanguageModelSettings:
    states: int = 8
    #: Frequent words with a class of their own, and classes of endings for the others.
    own_classes: int = 4096
    ending_classes: int = 1024
    #: Frequent words whose counts every task gets; other words are looked up by a join.
    shared_counts: int = 65_536
    rounds: int = 6

    @property
    def classes(self) -> int:
        return self.own_classes + self.ending_classes


@dataclass(frozen=True)
class Vocabulary:
    """What tasks know of the training counts; its size doesn't depend on the corpus."""

    words: np.ndarray  # sorted hashes of frequent words
    counts: np.ndarray
    classes: np.ndarray
    class_totals: np.ndarray
    n_tokens: int
    n_words: int


@dataclass(frozen=True)
class HiddenMarkovModel:
    start: np.ndarray
    move: np.ndarray  # from state, to state
    emit: np.ndarray  # class, state


def _texts(batch: pa.RecordBatch, settings: LanguageModelSettings) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, tokens, ending classes, bounds) for a few texts at a time; every text ends with END."""
    for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
        hashes, bounds, endings = hash_words(batch.column("text").slice(at, _TEXTS_AT_ONCE))
        ended = bounds[1:]
        group = settings.own_classes + (endings.astype(np.int64) * 40503 >> 4) % settings.ending_classes
        yield at, np.insert(hashes.astype(np.int64), ended, END), np.insert(group, ended, settings.own_classes), bounds + np.arange(len(bounds))


def _count_words(docs: DataFrame, settings: LanguageModelSettings) -> DataFrame:
    """(word, ending_class, n) for every word of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(tokens, groups) for _, tokens, groups, _ in _texts(batch, settings)]
            if parts:
                words, first, n = np.unique(np.concatenate([t for t, _ in parts]), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.concatenate([g for _, g in parts])[first], pa.int32()), pa.array(n)], ["word", "ending_class", "n"])

    return docs.select("text").mapInArrow(count, "word long, ending_class int, n long").groupBy("word").agg(F.min("ending_class").alias("ending_class"), F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame, settings: LanguageModelSettings) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(settings.shared_counts).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = np.arange(len(top)) < settings.own_classes
    classes = np.where(own, np.arange(len(top)), top.ending_class.to_numpy(dtype=np.int64))
    # An ending class holds its words' counts, each with the half that unseen words get too.
    totals = np.zeros(settings.classes)
    for row in counts.groupBy("ending_class").agg(F.sum(F.col("n") + 0.5).alias("total")).collect():
        totals[row.ending_class] = row.total
    np.subtract.at(totals, top.ending_class.to_numpy(dtype=np.int64)[own], top.n.to_numpy(dtype=float)[own] + 0.5)
    order = np.argsort(top.word.to_numpy(dtype=np.int64))
    return Vocabulary(top.word.to_numpy(dtype=np.int64)[order], top.n.to_numpy(dtype=np.int64)[order], classes[order], np.maximum(totals, 0) + 0.5, total.n, total.v)


def _look_up(tokens: np.ndarray, groups: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class and its count, -1 where only the join knows it."""
    if not len(vocabulary.words):
        return groups, np.full(len(tokens), -1)
    at = np.minimum(np.searchsorted(vocabulary.words, tokens), len(vocabulary.words) - 1)
    known = vocabulary.words[at] == tokens
    return np.where(known, vocabulary.classes[at], groups), np.where(known, vocabulary.counts[at], -1)


def _in_step(bounds: np.ndarray, at_once: int = 400_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts of like length together, longest first, as (text numbers, how many go on at each step)."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    group = np.cumsum(lengths[order]) // at_once
    for chosen in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        if len(chosen):
            yield chosen, np.searchsorted(-lengths[chosen], -np.arange(lengths[chosen[0]]), side="left")


def log_likelihoods(classes: np.ndarray, bounds: np.ndarray, model: HiddenMarkovModel, expected: np.ndarray | None = None) -> np.ndarray:
    """Natural log-likelihood of each text's classes by the scaled forward recursion.

    With ``expected``, the backward recursion adds the expected counts to it:
    starts, moves and emissions, laid out as :func:`_unpack` reads them.
    """
    states = len(model.start)
    found = np.zeros(len(bounds) - 1)
    into, back = np.ascontiguousarray(model.move.T), np.ascontiguousarray(model.move)
    for chosen, active in _in_step(bounds):
        # One column for each token: first all texts' first tokens, then all second ones, and so on.
        ends = np.cumsum(active)
        begins = ends - active
        text = np.arange(ends[-1]) - np.repeat(begins, active)
        kinds = classes[bounds[chosen][text] + np.repeat(np.arange(len(active)), active)]
        emit = np.ascontiguousarray(model.emit[kinds].T)
        forward, scales = np.empty_like(emit), np.empty(ends[-1])
        spans = list(zip(begins.tolist(), ends.tolist(), strict=True))
        state = np.repeat(model.start[:, None], len(chosen), 1)
        for step, (begin, end) in enumerate(spans):
            if step:
                state = into @ state[:, : end - begin]
            state *= emit[:, begin:end]
            scale = np.add.reduce(state, 0, out=scales[begin:end])
            state = np.divide(state, scale, out=forward[:, begin:end])
        found[chosen] = np.bincount(text, np.log(scales), len(chosen))
        if expected is None:
            continue
        starts, moves, emits = _unpack(expected, states)
        emit /= scales
        behind = np.ones_like(emit)
        for (before, _), (begin, end) in zip(spans[-2::-1], spans[:0:-1], strict=True):
            weighted = np.multiply(emit[:, begin:end], behind[:, begin:end], out=emit[:, begin:end])
            behind[:, before : before + end - begin] = back @ weighted
        later = np.arange(ends[0], ends[-1])
        moves += (forward[:, later - np.repeat(active[:-1], active[1:])] @ emit[:, ends[0] :].T) * model.move
        shares = np.multiply(forward, behind, out=forward)
        starts += shares[:, : ends[0]].sum(1)
        for state in range(states):
            emits[:, state] += np.bincount(kinds, shares[state], len(emits))
    return found


def _unpack(flat: np.ndarray, states: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return flat[:states], flat[states : states * (states + 1)].reshape(states, states), flat[states * (states + 1) :].reshape(-1, states)


def _normalised(flat: np.ndarray, states: int) -> HiddenMarkovModel:
    """A model from expected counts; every event keeps a small part of the mass."""
    starts, moves, emits = _unpack(flat, states)
    starts, moves, emits = starts + 0.1, moves + 0.1, emits + 0.02
    return HiddenMarkovModel(starts / starts.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def first_guess(frequencies: np.ndarray, states: int) -> HiddenMarkovModel:
    """States that last, each with its own random leaning towards some classes."""
    leaning = np.exp(np.random.default_rng(3).normal(0, 1, (len(frequencies), states)))
    emits = (frequencies[:, None] + 0.5) * leaning
    move = np.full((states, states), 0.02 / max(states - 1, 1))
    np.fill_diagonal(move, 0.98 if states > 1 else 1.0)
    return HiddenMarkovModel(np.full(states, 1 / states), move, emits / emits.sum(0))


def _gathered(batches: Iterator[pa.RecordBatch], at_once: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encoded texts as (classes, bounds), joined up to about ``at_once`` tokens so that long texts go in step with others."""
    classes, lengths, held = [], [], 0
    for batch in batches:
        for coded, bounds in zip(batch.column("classes"), batch.column("bounds"), strict=True):
            classes.append(np.frombuffer(coded.as_buffer(), np.uint16))
            lengths.append(np.diff(np.frombuffer(bounds.as_buffer(), np.int64)))
            held += len(classes[-1])
            if held >= at_once:
                yield np.concatenate(classes), np.concatenate(([0], *lengths)).cumsum()
                classes, lengths, held = [], [], 0
    if held:
        yield np.concatenate(classes), np.concatenate(([0], *lengths)).cumsum()


def _train(docs: DataFrame, vocabulary: Vocabulary, settings: LanguageModelSettings) -> HiddenMarkovModel:
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, groups, bounds in _texts(batch, settings):
                classes = _look_up(tokens, groups, shared.value)[0].astype(np.uint16)
                yield pa.RecordBatch.from_arrays([pa.array([classes.tobytes()], pa.binary()), pa.array([bounds.astype(np.int64).tobytes()], pa.binary())], ["classes", "bounds"])

    encoded = saved(docs.select("text").mapInArrow(encode, "classes binary, bounds binary"), "language-model-classes")
    states, size = settings.states, settings.states * (1 + settings.states + settings.classes)
    frequencies = np.zeros(settings.classes)
    np.add.at(frequencies, vocabulary.classes, vocabulary.counts)
    frequencies[settings.own_classes :] = vocabulary.class_totals[settings.own_classes :]
    model = first_guess(frequencies, states)
    for _ in range(settings.rounds):
        now = context.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(size)
            for classes, bounds in _gathered(batches):
                log_likelihoods(classes, bounds, now.value, expected)
            yield partial_sums(expected)

        model = _normalised(total_sums(encoded.mapInArrow(expect, PARTIAL_SUMS), size), states)
    return model


def score_texts(docs: DataFrame, training: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for every row of ``docs``.

    The model learns from all texts of ``training``.  ``score`` is its log10
    probability of the text with its end, ``base_score`` that of independent
    words.  Both give a word that training lacks half a count.  Null and empty
    texts are their end alone.  Only words outside the most frequent ones are
    moved to be looked up, so no word is hot.
    """
    counts = saved(_count_words(training, settings), "language-model-counts")
    vocabulary = _vocabulary(counts, settings)
    model = _train(training, vocabulary, settings)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        for batch in batches:
            for at, tokens, groups, bounds in _texts(batch, settings):
                n = len(bounds) - 1
                classes, known = _look_up(tokens, groups, vocabulary)
                text = np.repeat(np.arange(n), np.diff(bounds))
                here = known >= 0
                logs = np.log10(np.maximum(known, 0) + 0.5)
                local = np.bincount(text[here], logs[here], n)
                # Within a class of its own a word is certain; in an ending class its count decides.
                own = classes < settings.own_classes
                within = np.bincount(text, np.where(own, -np.where(here, logs, 0), -np.log10(vocabulary.class_totals[classes])), n)
                chain = log_likelihoods(classes, bounds, model) / np.log(10) + within
                # Rare words, once per text with their number; then a row of its own for each text.
                pairs = np.column_stack([text[~here], tokens[~here]])
                order = np.lexsort((pairs[:, 1], pairs[:, 0]))
                pairs = pairs[order]
                new = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]).any(1)))) if len(pairs) else np.zeros(0, np.int64)
                times = np.diff(np.append(new, len(pairs)))
                row = pa.array(np.concatenate([pairs[new, 0], np.arange(n)]) + at)
                keys = batch.column("text_key").take(row)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(row), keys, pa.concat_arrays([pa.array(pairs[new, 1]), keys.slice(len(new))]),
                    pa.array(np.concatenate([times, np.zeros(n, np.int64)])),
                    *[pa.array(np.concatenate([np.zeros(len(new)), v]).astype(kind)) for v, kind in (
                        (np.ones(n), np.int64), (np.diff(bounds), np.int64), (np.bincount(text[here], minlength=n), np.int64), (local, float), (chain, float),
                    )],
                ], ["doc_id", "text_key", "word", "times", "copies", "n_tokens", "known", "local", "chain"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    rows = keyed.mapInArrow(score, "doc_id long, text_key long, word long, times long, copies long, n_tokens long, known long, local double, chain double")
    rare = rows.join(counts.select("word", "n"), "word", "left")
    seen = F.coalesce("n", F.lit(0))
    rare = rare.withColumns({"rare": F.col("times") * F.log10(seen + 0.5), "known": F.col("known") + F.when(seen > 0, F.col("times")).otherwise(0)})
    # Rows that are equal in id and text are added up together and told apart again.
    names = ("copies", "n_tokens", "known", "local", "chain", "rare")
    summed = rare.groupBy("doc_id", "text_key").agg(*[F.sum(n).alias(n) for n in names])
    summed = summed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))

    def each(total: Column) -> Column:
        return total / F.col("copies")

    mass = float(np.log10(vocabulary.n_tokens + 0.5 * (vocabulary.n_words + 1)))
    return summed.select(
        "doc_id", each(F.col("n_tokens")).cast("long").alias("n_tokens"), each(F.col("known")).cast("long").alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (each(F.col("local") + F.col("rare")) - each(F.col("n_tokens")) * mass).alias("base_score"),
        each(F.col("chain") + F.col("local") + F.col("rare")).alias("score"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Whether the language model must not learn from a document."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()) -> DataFrame:
    """Score every document by a model of those that aren't held out."""
    scores = score_texts(docs, docs.where(~is_held_out(F.col("doc_id"))), settings)
    return scores.withColumn("held_out", is_held_out(F.col("doc_id"))).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
