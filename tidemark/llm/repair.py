"""Conversations brought back into turn order, with an audit of every edit.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, each said in full.  Turns are kept, given another role,
deleted or inserted; the cheapest way is found by Wagner-Fischer alignment of
the turns to every role string of the grammar whose length can be the best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETAG, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_ROLES = {"u": "user", "a": "assistant"}
_FAR = 1 << 29
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role: string, text: string>>"
)


def _first_cost(roles: str, faults: str) -> int:
    """The cost of one sound repair: turn by turn, each kept or given the role that is due."""
    cost, due = 0, "s"
    for role, fault in zip(roles, faults, strict=True):
        if fault == "x":
            cost += DELETE
            continue
        cost += TRUNCATED * (fault == "t")
        if due == "s" and role == "s":
            due = "first"
            continue
        wanted = "a" if due == "a" else "u"
        cost += RETAG * (role != wanted)
        due = "u" if wanted == "a" else "a"
    return min(cost + INSERT * {"a": 1, "first": 2}.get(due, 0), DELETE * len(roles))


@lru_cache(maxsize=1 << 14)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair; of several, the audit that sorts first.

    ``roles`` has each turn's role initial and ``faults`` an ``x`` for turns
    that must go, ``t`` for cut-off ones and ``.`` for others.  The audit has K
    for a kept turn, R for one of another role, D for a deleted and I for an
    inserted one.

    All role strings of the grammar end alike, so one table serves every
    length: ``table[i, k]`` is the cost of turning the turns from i on into the
    last ``n - i + k - down`` roles.  A length or a cell that is off the
    diagonal by more edits than the best known cost allows is never looked at,
    so the table is as wide as the repair is costly.
    """
    n, best = len(roles), _first_cost(roles, faults)
    down, up = best // DELETE, best // INSERT
    shift = np.arange(-down, up + 1)
    table = np.full((n + 1, len(shift) + 1), _FAR, dtype=np.int32)
    table[n, :-1] = np.where(shift >= 0, INSERT * shift, _FAR)

    def fit(i: int, role: str) -> int:
        return _FAR if faults[i] == "x" else RETAG * (roles[i] != role) + TRUNCATED * (faults[i] == "t")

    for i in range(n - 1, -1, -1):
        left = n - i + shift
        kept = np.where(left % 2 == 0, fit(i, "u"), fit(i, "a"))
        row = np.minimum(np.where(left > 0, table[i + 1, :-1] + np.minimum(kept, _FAR), _FAR), table[i + 1, 1:] + DELETE)
        row = np.where(left >= 0, row, _FAR)
        table[i, :-1] = np.minimum(np.minimum.accumulate(row - INSERT * shift) + INSERT * shift, _FAR)

    def cost(i: int, left: int) -> int:
        k = left - (n - i) + down
        return int(table[i, k]) if 0 <= k < len(shift) and left >= 0 else _FAR

    def walk(i: int, left: int) -> str:
        """The first audit in order among the cheapest from turn ``i`` on."""
        audit = []
        while i < n or left:
            now = cost(i, left)
            if i < n and DELETE + cost(i + 1, left) == now:
                audit.append("D")
                i += 1
            elif left and INSERT + cost(i, left - 1) == now:
                audit.append("I")
                left -= 1
            else:
                role = "u" if left % 2 == 0 else "a"
                audit.append("K" if roles[i] == role else "R")
                i, left = i + 1, left - 1
        return "".join(audit)

    answers = []
    for length in range(max(n - down, 0), n + up + 1):
        if length % 2 == 0:
            answers.append((cost(0, length), 0, length))
        elif length > 1:
            # Only a kept turn can be the system turn, and all before it go.
            begins = [(DELETE * i + fit(i, "s") + cost(i + 1, length - 1), -i) for i in range(min(n, down + 1)) if roles[i] == "s"]
            if begins:
                least, i = min(begins)
                answers.append((least, 1 - i, length))
    least = min(a[0] for a in answers)
    audits = [
        walk(0, length) if not start else "D" * (start - 1) + "K" + walk(start, length - 1)
        for total, start, length in answers if total == least
    ]
    return least, min(audits)


def _repaired(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns after the edits of ``audit``."""
    length = len(audit) - audit.count("D")
    at, done, found = 0, 0, []
    for edit in audit:
        role = _ROLES["u" if (length - done) % 2 == 0 else "a"]
        if edit == "I":
            found.append({"role": role, "text": ""})
        elif edit != "D":
            found.append({"role": turns[at][0] if edit == "K" else role, "text": turns[at][1]})
        at += edit != "I"
        done += edit != "D"
    return found


def repair_turns(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """The faults of one conversation and its cheapest repair, as the columns of ``repair_conversations`` after conv_id."""
    seen, faults, count = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        last = _LAST.search(text)
        fault = "blank" if last is None else "duplicate" if (role, text) in seen else "truncated" if last.group() not in ".!?" else None
        seen.add((role, text))
        faults.append({None: ".", "truncated": "t"}.get(fault, "x"))
        if fault:
            count[fault] += 1
    roles = [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    # A role without a first letter fits nowhere.
    cost, audit = cheapest_edits("".join(r or "\0" for r in roles), "".join(faults))
    return gaps, *count.values(), illegal, cost, audit, _repaired(turns, audit)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for every conversation in ``rows`` (conv_id, turn, role, text): its faults, the cheapest repair and the repaired turns.

    Turns are taken by number, missing numbers first, then by role and text.
    Each turn's first fault counts: blank, a duplicate of an earlier turn, or
    truncated (no sentence end).  gaps counts missing turn numbers, illegal
    counts neighbours whose roles don't follow each other.  Blank and duplicate
    turns must be deleted; a truncated turn that stays adds to the cost.

    A row without role and text is no turn, it only names its conversation; a
    conversation of such rows has no faults and no turns.  A role or text that
    is missing alone is empty.  A conversation without an id is one of its own.
    A task holds the turns of one conversation at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
        for batch in batches:
            found = []
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist(), strict=True):
                found.append((conv_id, *repair_turns([t["turn"] for t in turns], [(t["role"], t["text"]) for t in turns])))
            columns = zip(*found, strict=True) if found else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema, strict=True)], [f.split(" ")[0] for f in REPAIRED.split(", ", 8)])

    said = F.when(F.coalesce("role", "text").isNotNull(), F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ))
    grouped = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return grouped.mapInArrow(run, REPAIRED)


def repair_digests(rows: DataFrame) -> DataFrame:
    """``repair_conversations`` with a hash of the repaired turns, written ``role:text`` a line, in place of the turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    return repair_conversations(rows).withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("turns")
