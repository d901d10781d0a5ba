"""Document quality from a small convolutional network over bytes, in numpy.

Each filter looks at a few neighbouring bytes.  Its strongest response in each
half-overlapping chunk feeds a hidden layer, the strongest hidden responses of
all chunks make up the document, and a logistic unit turns them into one
probability.  Chunks cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.samples import is_held_out, labelled_sample
from tidemark.llm.words import text_bytes


@dataclass(frozen=True)
class QualitySettings:
    good_documents: int = 1500
    bad_documents: int = 1500
    max_chars: int = 8_000
    filters: int = 16
    filter_bytes: int = 4
    hidden: int = 12
    #: Half a chunk; two neighbouring halves make one.
    half_chunk: int = 128
    epochs: int = 10
    #: Steps of learning at least, however few documents are labelled.
    steps: int = 600
    batch: int = 32
    rate: float = 0.01
    threshold: float = 0.7


Weights = dict[str, np.ndarray]


def _start(settings: QualitySettings) -> Weights:
    draw = np.random.default_rng(11).normal
    return {
        "filters": draw(0, 0.3, (settings.filter_bytes, 256, settings.filters)).astype(np.float32),
        "mix": draw(0, 0.4, (settings.filters, settings.hidden)).astype(np.float32), "mix_bias": np.zeros(settings.hidden, np.float32),
        "out": draw(0, 0.4, settings.hidden).astype(np.float32), "out_bias": np.zeros(1, np.float32),
    }


def _halves(lengths: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of half chunks of each text, at least two, and each one's first."""
    counts = np.maximum(-(-lengths // half), 2)
    return counts, np.concatenate(([0], np.cumsum(counts)))


def _padded(data: np.ndarray, bounds: np.ndarray, half: int, filter_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts laid out in whole half chunks (rows), filled up with zero bytes.

    Each row goes on with the first bytes of the text's next half, so that a
    filter can start at every byte.
    """
    lengths = np.diff(bounds)
    counts, first = _halves(lengths, half)
    laid = np.zeros(int(first[-1]) * half, dtype=np.uint8)
    laid[np.arange(len(data)) + np.repeat(first[:-1] * half - bounds[:-1], lengths)] = data
    rows = laid.reshape(-1, half)
    after = np.zeros((len(rows), filter_bytes - 1), dtype=np.uint8)
    after[:-1] = rows[1:, : filter_bytes - 1]
    after[first[1:] - 1] = 0
    return np.hstack([rows, after]), first


def _responses(rows: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Each filter's response at each place of each half chunk; zero bytes respond like any other."""
    places = rows.shape[1] - len(filters) + 1
    found = filters[0][rows[:, :places]]
    for k in range(1, len(filters)):
        found += filters[k][rows[:, k : k + places]]
    return found


def _forward(weights: Weights, pooled: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """From the halves' strongest responses to probabilities; also what learning needs."""
    later = np.minimum(np.arange(len(pooled)) + 1, np.repeat(first[1:] - 1, np.diff(first)))
    chunks = np.maximum(np.maximum(pooled, pooled[later]), 0)
    hidden = np.maximum(chunks @ weights["mix"] + weights["mix_bias"], 0)
    document = np.maximum.reduceat(hidden, first[:-1])
    return 1 / (1 + np.exp(-np.clip(document @ weights["out"] + weights["out_bias"][0], -30, 30))), document, hidden, chunks, later


def _gradients(weights: Weights, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> Weights:
    responses = _responses(rows, weights["filters"])
    where = responses.argmax(1)
    pooled = np.take_along_axis(responses, where[:, None], 1)[:, 0]
    probability, document, hidden, chunks, later = _forward(weights, pooled, first)
    error = ((probability - labels) / len(labels)).astype(np.float32)
    to_document = error[:, None] * weights["out"]
    # Only the strongest chunk, half and place of each unit learn.
    owner = np.repeat(np.arange(len(labels)), np.diff(first))
    to_hidden = np.where((hidden == document[owner]) & (hidden > 0), to_document[owner], 0)
    to_chunks = np.where(chunks > 0, to_hidden @ weights["mix"].T, 0)
    to_pooled = np.where(pooled >= pooled[later], to_chunks, 0)
    np.add.at(to_pooled, later, np.where(pooled >= pooled[later], 0, to_chunks))
    to_filters = np.zeros_like(weights["filters"])
    half, unit = np.nonzero(to_pooled)
    for k in range(len(to_filters)):
        np.add.at(to_filters[k], (rows[half, where[half, unit] + k], unit), to_pooled[half, unit])
    return {"filters": to_filters, "mix": chunks.T @ to_hidden, "mix_bias": to_hidden.sum(0), "out": document.T @ error, "out_bias": error.sum(keepdims=True)}


def fit_quality(texts: list[str], labels: np.ndarray, settings: QualitySettings = QualitySettings()) -> Weights:
    """Fit the network by Adam; both labels weigh as much as they are frequent.

    Small samples are gone through more often, so that they get ``steps`` steps
    too.  Without texts of both labels every text scores 0.5.
    """
    weights, order = _start(settings), np.random.default_rng(5)
    if len(np.unique(labels)) < 2:
        weights["out"][:] = 0
        return weights
    epochs = max(settings.epochs, -(-settings.steps * settings.batch // len(texts)))
    mean, square = ({n: np.zeros_like(w) for n, w in weights.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        rate = settings.rate * (1 - epoch / epochs)
        shuffled = order.permutation(len(texts))
        for at in range(0, len(texts), settings.batch):
            chosen = shuffled[at : at + settings.batch]
            rows, first = _padded(*text_bytes(pa.array([texts[i] for i in chosen])), settings.half_chunk, settings.filter_bytes)
            step += 1
            for name, slope in _gradients(weights, rows, first, labels[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return weights


def quality_of(column: pa.Array, weights: Weights, settings: QualitySettings = QualitySettings(), at_once: int = 4096) -> np.ndarray:
    """The probability of good quality of each text; ``at_once`` half chunks are looked at together."""
    if not len(column):
        return np.zeros(0)
    data, bounds = text_bytes(column)
    rows, first = _padded(data, bounds, settings.half_chunk, settings.filter_bytes)
    pooled = np.concatenate([_responses(rows[at : at + at_once], weights["filters"]).max(1) for at in range(0, len(rows), at_once)])
    return _forward(weights, pooled, first)[0]


def score_quality(docs: DataFrame, weights: Weights, settings: QualitySettings = QualitySettings(), column: str = "quality") -> DataFrame:
    """Add each text's probability of good quality; an existing column of that name is replaced.

    Null texts count as empty ones, which get the score of a text of zero bytes.
    """
    kept = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = [quality_of(texts.slice(at, 500), shared.value, settings) for at in range(0, len(texts), 500)] or [np.zeros(0)]
            scores = pa.array(np.concatenate(found).astype(float), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(column, DoubleType())]))


def document_quality(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from the threshold on).

    The network is fitted on a bounded sample of labelled documents.
    """
    sizes = {1: settings.good_documents, 0: settings.bad_documents}
    sample = labelled_sample(docs, labels, "quality", sizes, settings.max_chars)
    weights = fit_quality(sample.text.tolist(), sample.label.to_numpy(dtype=np.float32), settings)
    return score_quality(docs.select("doc_id", "text"), weights, settings, "score").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= settings.threshold).cast("int").alias("predicted"),
    )
