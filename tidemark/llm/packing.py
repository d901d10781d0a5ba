"""Packs tokenised documents into training sequences of several permitted lengths.

Documents are cut to the longest permitted length.  The longest piece left
opens the next sequence: every permitted length that holds it is filled from
the pieces left, and the one with the least cost per token in it is kept.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.words import each_text

#: How the vocabulary's byte-pair ranks expect a text to be split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class PackingSettings:
    lengths: tuple[int, ...] = (1024, 2048, 4096, 8192)
    #: Cost of a sequence: its length, so many tokens more for any sequence, and
    #: a part that grows with the square (attention), as a share of the length at 8192.
    start_cost: float = 64.0
    attention_cost: float = 0.25
    #: Tokens packed together; a partition with more is packed block by block.
    block_tokens: int = 8_000_000
    #: Texts are tokenised in slices of so many characters, which bounds a worker's memory.
    slice_chars: int = 50_000
    end_token: int = 50_256

    def cost(self, length: int) -> float:
        return self.start_cost + length * (1 + self.attention_cost * length / 8192)


def pack_lengths(sizes: Sequence[int], settings: PackingSettings = PackingSettings()) -> list[tuple[int, list[int]]]:
    """Pack pieces, none longer than the longest permitted length, as (length, piece numbers).

    Each length is filled with the longest piece that fits, again and again,
    so a sequence is closed when it is made: nothing left would fit into it.
    Contents that fit a shorter length are also what that length is filled
    with, at less cost, so every sequence has the shortest length for its
    contents.  Ties go to the shorter length and to the piece that came first.
    """
    left: dict[int, list[int]] = {}  # size -> pieces, the first one last
    for i in reversed(range(len(sizes))):
        left.setdefault(sizes[i], []).append(i)
    there = sum(1 << size for size in left)  # bit s is set if a piece of s tokens is left

    def filling(length: int) -> tuple[int, list[tuple[int, int]]]:
        """Tokens placed, and how many pieces of which size."""
        room, taken = length, []
        while fitting := there & ((1 << min(room, taken[-1][0] - 1 if taken else room) + 1) - 1):
            size = fitting.bit_length() - 1
            taken.append((size, min(len(left[size]), room // size)))
            room -= size * taken[-1][1]
        return length - room, taken

    packed = []
    while there:
        tried = [(n, *filling(n)) for n in sorted(settings.lengths) if n >= there.bit_length() - 1]
        length, _, taken = min(tried, key=lambda t: settings.cost(t[0]) / t[1])
        packed.append((length, [left[size].pop() for size, n in taken for _ in range(n)]))
        there -= sum(1 << size for size, _ in taken if not left[size])
    return packed


def _slices(text: str, size: int) -> list[str]:
    """The text cut before a space or line break near every ``size`` characters, where there is one."""
    cuts, at = [], 0
    while len(text) - at > size:
        end = max(text.rfind(" ", at + size // 2, at + size), text.rfind("\n", at + size // 2, at + size))
        end = end if end > at else at + size
        cuts.append(text[at:end])
        at = end
    return [*cuts, text[at:]]


def pack_documents(docs: DataFrame, vocabulary: str | None = None, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Training sequences made of all texts: sequence_id, length, n_tokens, tokens, and where they come from.

    ``vocabulary`` is a file of byte-pair ranks that the driver reads; by
    default ``byte_bpe_multi_50k.tiktoken`` in the folder named by
    TOKENIZER_DIR.  Every text ends with the end token, so null and empty
    texts are that token alone.  ``parts`` lists the pieces of a sequence in
    order: doc_id, the piece's first token in its document, and its number of
    tokens; together they cover each document once.  Sequences shorter than
    ``length`` are to be padded.  Documents are packed with those of the same
    input partition, so nothing is shuffled and a lost executor costs its own
    partitions only.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    longest = max(settings.lengths)
    part = pa.struct([("doc_id", pa.int64()), ("first_token", pa.int32()), ("n_tokens", pa.int32())])
    schema = pa.schema([
        ("sequence_id", pa.int64()), ("length", pa.int32()), ("n_tokens", pa.int32()), ("tokens", pa.list_(pa.int32())), ("parts", pa.list_(part)),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from pyspark import TaskContext

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        number = TaskContext.get().partitionId() << 33
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            found = pack_lengths([len(tokens) for _, _, tokens in pieces], settings)
            for at in range(0, len(found), 256):
                some = found[at : at + 256]
                tokens = [np.concatenate([pieces[i][2] for i in own]) for _, own in some]
                ends = np.cumsum([0, *map(len, tokens)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(number, number + len(some)), pa.int64()), pa.array([n for n, _ in some], pa.int32()),
                    pa.array([len(t) for t in tokens], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens).astype(np.int32))),
                    pa.array([[(pieces[i][0], pieces[i][1], len(pieces[i][2])) for i in own] for _, own in some], pa.list_(part)),
                ], schema=schema)
                number += len(some)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), each_text(batch.column("text")), strict=True):
                tokens = np.array([t for s in _slices(text or "", settings.slice_chars) for t in encode(s)] + [settings.end_token], dtype=np.uint16)
                pieces += [(doc_id, at, tokens[at : at + longest]) for at in range(0, len(tokens), longest)]
                held += len(tokens)
                if held >= settings.block_tokens:
                    yield from packed()
                    pieces.clear()
                    held = 0
        if pieces:
            yield from packed()

    ddl = "sequence_id long, length int, n_tokens int, tokens array<int>, parts array<struct<doc_id:long,first_token:int,n_tokens:int>>"
    return docs.select("doc_id", "text").mapInArrow(pack, ddl)
