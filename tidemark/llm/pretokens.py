"""Texts cut into pre-tokens, and tokenizers that encode each distinct pre-token once.

A pre-token starts at the text's first character, or at a space that follows a
character other than white space and is not the last one.  Tokenizers that
keep white space at the front of a word never have a token across such a
place, so a text's tokens are those of its pre-tokens in order.  Every text
but an empty one gets a space in front, as these tokenizers expect it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.words import text_bytes

#: Characters beyond ASCII after which no pre-token starts: white space, and the mark that piece vocabularies write for a space.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x2581, 0x3000)]
_LONGEST_CACHED = 64
#: How byte-level vocabularies split text before they merge bytes.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _ends_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character whose last byte is at ``at`` is white space beyond ASCII."""
    found = np.zeros(len(at), dtype=bool)
    for size in (2, 3):
        codes = [int.from_bytes(c, "big") for c in _WIDE_SPACES if len(c) == size]
        value = np.zeros(len(at), dtype=np.int64)
        for back in range(size - 1, -1, -1):
            value = value << 8 | data[np.maximum(at - back, 0)]
        found |= np.isin(value, codes)
    return found


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pre-tokens of a text column in order, and each text's bounds among them (nulls and empty texts have none)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    spaced = pc.binary_join_element_wise(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string()), texts, pa.scalar("", pa.large_string()))
    data, bounds = text_bytes(spaced)
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, dtype=np.int64)
    begins = np.append(False, (data[1:] == 32) & (data[:-1] > 32))
    begins[bounds[1:][bounds[1:] > 0] - 1] = False
    wide = np.flatnonzero(begins[1:] & (data[:-1] >= 128)) + 1
    begins[wide] = ~_ends_wide_space(data, wide - 1)
    begins[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    starts = np.flatnonzero(begins)
    offsets = np.append(starts, len(data))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return words, np.searchsorted(starts, bounds)


class PretokenEncoder:
    """Encodes pre-tokens by the library that a vocabulary file is for.

    ``.model`` files are read by sentencepiece, ``.json`` files by tokenizers and
    ``.tiktoken`` files by tiktoken.  No begin, end or other special tokens are
    added, and each library handles their strings inside texts as it does by
    default; tiktoken files have none.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
            if any("▁" in name.lstrip("▁") for name in names):
                raise ValueError(f"{path} has pieces of several words, which can't be encoded one by one")
            # The library puts a space in front itself.
            self.encode = lambda words: pieces.encode([w[1:] for w in words], num_threads=1)
            self.token_bytes = [
                bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
            ]
        elif path.endswith(".tiktoken"):
            import tiktoken

            with open(path, "rb") as lines:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            words_of = tiktoken.Encoding("pre-tokens", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
            self.encode = lambda words: [words_of.encode_ordinary(w) for w in words]
            self.token_bytes = sorted(ranks, key=ranks.get)
        else:
            # Spark runs a task on every core already.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.encode = lambda words: [e.ids for e in model.encode_batch(words, add_special_tokens=False)]


@lru_cache(maxsize=4)
def encoder(path: str) -> PretokenEncoder:
    """The encoder of a vocabulary file, loaded once a process."""
    return PretokenEncoder(path)


class PretokenCache:
    """What a function gives for pre-tokens, kept for those met again.

    Pre-tokens above 64 characters are not kept, and a full cache starts
    afresh, so its memory is bounded whatever the texts hold.
    """

    def __init__(self, compute: Callable[[list[str]], list], most: int = 1 << 18):
        self._compute, self._most, self._known = compute, most, {}

    def values(self, words: list[str]) -> list:
        found = list(map(self._known.get, words))
        missing = [i for i, value in enumerate(found) if value is None]
        if missing:
            new = [words[i] for i in missing]
            values = self._compute(new)
            for i, value in zip(missing, values, strict=True):
                found[i] = value
            if len(self._known) + len(new) > self._most:
                self._known.clear()
            self._known.update((w, value) for w, value in zip(new[: self._most], values) if len(w) <= _LONGEST_CACHED)
        return found
