"""Document fingerprints: every word-shingle hash below a fixed share of the hash range.

Whether a hash is kept depends on the hash alone, so the fingerprint of two
texts together is the union of theirs, and a short text can be looked for in a
very long one.  Texts of few shingles keep them all, and are compared in full
with each other.  With a longer text's fingerprint only hashes below the share
are compared, since it can't hold others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.expressions import let

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 8


#: Texts with at most this many shingles keep them all.
KEPT_WHOLE = 128


def _border(share: float) -> int:
    """The end of the share's part of the signed 64-bit range."""
    return -(2**63) + int(2**64 * share)


def _low(hashes: Column, share: float) -> Column:
    border = _border(share)
    return F.filter(hashes, lambda h: h < border)


def _kept(hashes: Column, share: float) -> Column:
    """Distinct hashes in order: all of a few, else those below the share; all again if none is."""
    return let(F.array_sort(F.array_distinct(hashes)), lambda own: let(_low(own, share), lambda low: (
        F.when((F.size(own) <= KEPT_WHOLE) | (F.size(low) == 0), own).otherwise(low)
    )))


def _comparable(a: Column, b: Column, share: float) -> Column:
    """Both sketches as far as each can hold the other's hashes; one with a hash above the share holds all of its text's."""
    border = _border(share)
    whole = (F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(border)) >= border) & (F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(border)) >= border)
    return F.struct(F.when(whole, a).otherwise(_low(a, share)).alias("a"), F.when(whole, b).otherwise(_low(b, share)).alias("b"))


def sketch(text: Column, share: float = KEPT_SHARE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The kept shingle hashes of a text in ascending order.

    Words are runs of anything but white space, A-Z lower-cased.  A text with
    fewer words than a shingle has one shingle: all of them.  Null, empty and
    blank texts have none.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, shingle_words)))

    none = F.array().cast("array<bigint>")
    return _kept(let(words, lambda w: F.when(F.size(w) > 0, shingles(w)).otherwise(none)), share)


def merge_sketches(a: Column, b: Column, share: float = KEPT_SHARE) -> Column:
    """The fingerprint of both texts' shingles together."""
    return let(_comparable(a, b, share), lambda both: _kept(F.array_union(both.a, both.b), share))


def containment(part: Column, whole: Column, share: float = KEPT_SHARE) -> Column:
    """The estimated share of ``part``'s shingles that ``whole`` has, 0 to 1.

    An empty part is in everything.  Null where ``part`` is so short that none
    of its hashes can be in the other sketch, which says nothing either way.
    """
    return F.when(F.size(part) == 0, 1.0).otherwise(let(_comparable(part, whole, share), lambda both: (
        F.when(F.size(both.a) > 0, F.size(F.array_intersect(both.a, both.b)) / F.size(both.a))
    )))


def likeness(a: Column, b: Column, share: float = KEPT_SHARE) -> Column:
    """The containment of the smaller text in the larger, 0 to 1; an empty text is like an empty one only.

    It is 0 where nothing can be compared (see ``containment``).
    """

    def overlap(both: Column) -> Column:
        smaller = F.least(F.size(both.a), F.size(both.b))
        return F.when(smaller == 0, 0.0).otherwise(F.size(F.array_intersect(both.a, both.b)) / smaller)

    empty = (F.size(a) == 0) | (F.size(b) == 0)
    return F.when(empty, (F.size(a) == F.size(b)).cast("double")).otherwise(let(_comparable(a, b, share), overlap))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
