"""How many tokens every text has, by a two-tier lookup of pre-token lengths.

The most frequent pre-tokens and their numbers of tokens are broadcast as one
small table.  Each task looks its own pre-tokens up there, then in its
worker's cache, and has the tokenizer encode only what neither holds.  No
text and no pre-token moves between tasks: what is shuffled is a summary of
bounded size a task, from which the table is chosen.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.pretokens import PretokenCache, encoder, split_pretokens
from tidemark.llm.words import text_parts

#: Texts with more tokens than this are over the limit.
TOKEN_LIMIT = 4096
#: Pre-tokens in the broadcast table; it speeds counting up and never changes a count.
TABLE_SIZE = 1 << 14


def _lengths(path: str, words: list[str]) -> list[int]:
    return [len(ids) for ids in encoder(path).encode(words)]


@lru_cache(maxsize=4)
def _worker_cache(path: str) -> PretokenCache:
    return PretokenCache(lambda words: _lengths(path, words))


def _frequent(texts: DataFrame, size: int) -> list[str]:
    """The pre-tokens that are most frequent over all texts.

    Each task keeps counts of a bounded number of pre-tokens and hands on its
    ``size`` most frequent ones.  One that is rare everywhere may be missed.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for _, part in text_parts(batch.column("text")):
                found = split_pretokens(part)[0].value_counts()
                counts.update(dict(zip(found.field("values").to_pylist(), found.field("counts").to_pylist(), strict=True)))
                if len(counts) > 8 * size:
                    counts = Counter(dict(counts.most_common(4 * size)))
        top = counts.most_common(size)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    summaries = texts.mapInArrow(summarise, "word string, n long").where(F.length("word") <= 64)
    top = summaries.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in top.collect()]


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = TOKEN_LIMIT, table_size: int = TABLE_SIZE) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row of ``docs``.

    ``vocabulary`` is a tokenizer's file, by default ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names; the file must be on every executor
    under the same path.  Counts are those of the tokenizer's library for the
    whole text, without special tokens.  Null and empty texts have no bytes
    and no tokens.  Rows with repeated or missing ids are counted one by one;
    columns other than doc_id and text are not looked at.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = _frequent(docs.select("text"), table_size)
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(words, _lengths(path, words), strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, cache = shared.value, _worker_cache(path)
        for batch in batches:
            for at, part in text_parts(batch.column("text")):
                found, bounds = split_pretokens(part)
                distinct = found.dictionary_encode()
                words = distinct.dictionary.to_pylist()
                lengths = np.array([table.get(w, 0) for w in words], dtype=np.int64)
                missed = np.flatnonzero(lengths == 0)
                lengths[missed] = cache.values([words[i] for i in missed])
                ends = np.append(0, np.cumsum(lengths[distinct.indices.to_numpy()]))
                n_tokens = ends[bounds[1:]] - ends[bounds[:-1]]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(part)), pc.binary_length(part).fill_null(0).cast(pa.int64()), pa.array(n_tokens), pa.array(n_tokens > limit),
                ], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
