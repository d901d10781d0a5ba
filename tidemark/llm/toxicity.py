"""Toxicity scores from how well two zstandard dictionaries compress a text's windows.

Both dictionaries hold the same ordinary text.  The toxic one also holds
wording that recurs in toxic documents and in no ordinary one, so a window
that it compresses better than the ordinary one contains such wording.  The
saving, calibrated on the labelled sample, is the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.samples import is_held_out, labelled_sample
from tidemark.llm.words import text_parts

GRAM_BYTES = 5


@dataclass(frozen=True)
class ToxicitySettings:
    toxic_documents: int = 1500
    ordinary_documents: int = 6000
    max_chars: int = 20_000
    #: Toxic documents that must share a piece of wording before it counts.
    shared_by: int = 4
    ordinary_bytes: int = 6000
    #: Pieces of 256 bytes that the ordinary dictionary is trained on, spread evenly over the sampled texts.
    ordinary_pieces: int = 20_000
    window: int = 64
    step: int = 48
    threshold: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, float, float]
    window: int
    step: int


def _lower(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").lower()


def _grams(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8).astype(np.int64)
    if len(data) < GRAM_BYTES:
        return data[:0]
    grams = data[: len(data) - GRAM_BYTES + 1].copy()
    for k in range(1, GRAM_BYTES):
        grams = grams << 8 | data[k : len(data) - GRAM_BYTES + 1 + k]
    return grams


def _distinct(texts: list[bytes], block: int = 500) -> np.ndarray:
    seen = np.zeros(0, dtype=np.int64)
    for at in range(0, len(texts), block):
        seen = np.union1d(seen, np.concatenate([_grams(t) for t in texts[at : at + block]]))
    return seen


def _toxic_wording(toxic: list[bytes], ordinary: list[bytes], shared_by: int) -> Counter[bytes]:
    """Stretches of toxic texts made of grams that several toxic and no ordinary documents have."""
    grams, counts = np.unique(np.concatenate([np.unique(_grams(t)) for t in toxic]), return_counts=True)
    own = np.setdiff1d(grams[counts >= shared_by], _distinct(ordinary), assume_unique=True)
    found: Counter[bytes] = Counter()
    for text in toxic:
        inside = np.concatenate(([False], np.isin(_grams(text), own), [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        found.update(text[a : b + GRAM_BYTES - 1] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return found


def _ordinary_dictionary(texts: list[bytes], size: int, most: int) -> bytes:
    pieces = [t[i : i + 256] for t in texts for i in range(0, len(t), 256)]
    pieces = pieces[:: -(-len(pieces) // most) or 1]
    try:
        return zstandard.train_dictionary(size, pieces, k=64, d=8).as_bytes()[-size:]
    except zstandard.ZstdError:  # too few texts to train on
        return b"".join(pieces)[:size]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Matches of at least the gram length only: shorter ones are chance.  The whole dictionary is within reach.
    reach = max(14, len(content).bit_length())
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5, window_log=reach, hash_log=reach, chain_log=reach, min_match=GRAM_BYTES, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _savings(model: ToxicityModel, texts: list[bytes]) -> np.ndarray:
    """Per text, the largest saving of a window and the sum of all savings, in bytes."""
    toxic, ordinary = _compressor(model.toxic).compress, _compressor(model.ordinary).compress
    found = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        most = total = 0
        for at in range(0, max(1, len(text) - model.window + model.step), model.step):
            piece = text[at : at + model.window]
            saved = len(ordinary(piece)) - len(toxic(piece))
            if saved > 0:
                total += saved
                most = max(most, saved)
        found[i] = most, total
    return found


def _probability(weights: tuple[float, float, float], savings: np.ndarray) -> np.ndarray:
    x = weights[0] + weights[1] * savings[:, 0] + weights[2] * np.log1p(savings[:, 1])
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrate(savings: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, lightly regularised."""
    x = np.column_stack([np.ones(len(savings)), savings[:, 0], np.log1p(savings[:, 1])])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = np.diag([1e-3, 0.1, 0.1])
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ w)
    return tuple(float(v) for v in w)


def train_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Fit the dictionaries and the calibration on a bounded sample of labelled documents.

    Half of the sample gives the wording, the other half the calibration.
    Without labels of both kinds the model gives every text the same low score.
    """
    sizes = {1: settings.toxic_documents, 0: settings.ordinary_documents}
    sample = labelled_sample(docs, labels, "toxic", sizes, settings.max_chars)
    texts, toxic = [_lower(t) for t in sample.text], sample.label.to_numpy()
    learn = np.arange(len(texts)) % 3 != 0
    bad = [t for t, y, use in zip(texts, toxic, learn, strict=True) if y and use]
    good = [t for t, y, use in zip(texts, toxic, learn, strict=True) if not y and use]
    if not bad or not good:
        return ToxicityModel(b"\0" * 8, b"\0" * 8, (-4.0, 0.0, 0.0), settings.window, settings.step)
    wording = b""
    for piece, n in sorted(_toxic_wording(bad, good, settings.shared_by).items(), key=lambda x: (-x[1], x[0])):
        if n >= 2 and piece not in wording:
            wording = piece + b"\0" + wording
    common = _ordinary_dictionary(good, settings.ordinary_bytes, settings.ordinary_pieces)
    filler = bytes(np.random.default_rng(7).integers(1, 8, len(wording), dtype=np.uint8))
    model = ToxicityModel(wording + common, filler + common, (0.0, 0.0, 0.0), settings.window, settings.step)
    rest = [t for t, use in zip(texts, learn, strict=True) if not use]
    weights = _calibrate(_savings(model, rest), toxic[~learn]) if 0 < toxic[~learn].sum() < len(rest) else (-4.0, 1.0, 0.0)
    return ToxicityModel(model.toxic, model.ordinary, weights, settings.window, settings.step)


def _text_scores(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Each text's toxicity; only a few texts at a time are held as Python strings."""
    scores = np.zeros(len(column))
    for at, part in text_parts(column):
        scores[at : at + len(part)] = _probability(model.weights, _savings(model, [_lower(t or "") for t in part.to_pylist()]))
    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add each text's toxicity from 0 to 1 in ``column``; other columns stay as they are.

    Every window of the whole text is compressed.  A null text scores as an
    empty one.  An existing column of that name is replaced.
    """
    kept = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_text_scores(shared.value, batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(column, DoubleType())]))


def document_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from the threshold on)."""
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels, settings), "score")
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= settings.threshold).cast("int").alias("predicted"),
    )
