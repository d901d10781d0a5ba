"""Token counts, token alignment and conversation repair against plain versions over made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter
from functools import lru_cache

import pytest

from tidemark.llm.alignment import align_tokenizers
from tidemark.llm.repair import cheapest_edits, repair_conversations, repair_digests
from tidemark.llm.token_counts import count_tokens

#: Made-up texts with spaces of all kinds, special tokens' strings, bytes outside the vocabulary and long runs.
TEXTS = [
    None, "", " ", "a", "a ", "a  b", " a", "\n", "a\n b", "a\n\n  b", "a  b", "x　 y", "▁x ▁ y", "don't  stop \t now", "<|endoftext|> hi", "<s> a </s>",
    "“a” — b… c", "\x00 a", "1 234 5,6  7", "日本 語", "\U0001f642 \U0001f642\U0001f642 ", " " * 1001 + "x", "=" * 333, "y" * 5000, "river stone light " * 700,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (3, "a"), (None, "no id here")]
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, n_tokens string, row int")


def _library(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        import sentencepiece

        return path, sentencepiece.SentencePieceProcessor(model_file=path)
    import tokenizers

    return path, tokenizers.Tokenizer.from_file(path)


def test_token_counts_equal_the_library_on_whole_texts(spark, docs):
    path, pieces = _library("piece_bpe_32k.model")
    for table_size in (2, 1000):
        found = count_tokens(docs, path, limit=1000, table_size=table_size).collect()
        assert len(found) == docs.count()
        for row in found:
            text = (TEXTS[row.doc_id] if row.doc_id is not None else "no id here") or ""
            n = len(pieces.encode(text))
            assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 1000)
    path, model = _library("byte_bpe_50k.json")
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert all(counts[i] == len(model.encode(" " + t).ids) for i, t in enumerate(TEXTS) if t)
    assert count_tokens(docs.limit(0), path).count() == 0


def _plain_groups(text: str | None, model, pieces) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Groups of ids between byte offsets where tokens of both end."""
    if not text:
        return []
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}
    a = [(i, bytes(letters[c] for c in model.id_to_token(i))) for i in model.encode(" " + text, add_special_tokens=False).ids]
    names = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
    b = [(i, bytes([int(n[3:-1], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]
    if any(b"".join(t for _, t in own) != (" " + text).encode() for own in (a, b)):
        return []
    ends = [list(itertools.accumulate(len(t) for _, t in own)) for own in (a, b)]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple(tuple(i for (i, _), e in zip(own, own_ends) if start < e <= end) for own, own_ends in zip((a, b), ends)))
        start = end
    return groups


@pytest.mark.parametrize("broadcast_pairs", [0, 5, 1 << 20])
def test_alignment_equals_grouping_by_common_ends(spark, docs, broadcast_pairs):
    model, pieces = _library("byte_bpe_50k.json")[1], _library("piece_bpe_32k.model")[1]
    model.encode_special_tokens = True
    rows = docs.collect()
    groups = [_plain_groups(r.text, model, pieces) for r in rows]
    links = [Counter(pair for a, b in own for pair in itertools.product(a, b)) for own in groups]
    held = Counter(pair for own in links for pair in own)
    highest: dict[int, int] = {}
    for (a, _), n in held.items():
        highest[a] = max(highest.get(a, 0), n)
    want = []
    for row, own, pairs in zip(rows, groups, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        want.append((
            row.doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(pairs.values()),
            sum(n for p, n in pairs.items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in pairs.items()),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        ))
    found = [tuple(r) for r in align_tokenizers(docs, broadcast_pairs=broadcast_pairs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_alignment_of_no_texts(spark, docs):
    assert align_tokenizers(docs.limit(0)).count() == 0


def _tried_edits(roles: str, faults: str) -> tuple[int, str]:
    """The cheapest audit by trying every edit for every role string."""

    @lru_cache(None)
    def go(i: int, due: str) -> tuple[int, str]:
        if i == len(roles) and not due:
            return 0, ""
        found = []
        if i < len(roles):
            cost, audit = go(i + 1, due)
            found.append((cost + 3, "D" + audit))
            if due and faults[i] != "x" and (roles[i] == due[0] or due[0] != "s"):
                cost, audit = go(i + 1, due[1:])
                found.append((cost + (faults[i] == "t") + 2 * (roles[i] != due[0]), ("K" if roles[i] == due[0] else "R") + audit))
        if due and due[0] != "s":
            cost, audit = go(i, due[1:])
            found.append((cost + 2, "I" + audit))
        return min(found, default=(10**6, ""))

    return min(go(0, first + "ua" * k) for k in range(len(roles) + 3) for first in ("", "s") if k or not first)


def test_cheapest_edits_equal_trying_all():
    draw = random.Random(3)
    for _ in range(1500):
        n = draw.randint(0, 8)
        roles, faults = ("".join(draw.choice(letters) for _ in range(n)) for letters in ("uuaas?", "...tx"))
        assert cheapest_edits(roles, faults) == _tried_edits(roles, faults)


def test_conversations_are_repaired_with_an_audit(spark):
    # Made-up turns with a fault of every kind.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 5, "assistant", "cut off he"), (2, None, "user", " \t"),
        (3, None, None, None), (3, 4, None, None), (None, 0, "assistant", "Lost."), (4, 1, "user", None), (4, 2, None, "No role."),
    ]
    chats = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns]) for r in repair_conversations(chats).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]),
        2: (3, 1, 1, 1, 2, 7, "DKDK", [("user", "Hi!"), ("assistant", "cut off he")]),
        3: (0, 0, 0, 0, 0, 0, "", []),
        4: (0, 1, 0, 0, 1, 6, "DD", []),
        None: (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "Lost.")]),
    }
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(chats).collect()}
    assert digests[3] == hashlib.sha256(b"").hexdigest() and digests[2] == hashlib.sha256(b"user:Hi!\nassistant:cut off he").hexdigest()
    assert repair_conversations(chats.limit(0)).count() == 0
