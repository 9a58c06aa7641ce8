"""Document fingerprints: a Merkle tree over passages and sections.

A text is cut into passages of up to sixteen words. A line's end closes a passage, and so does
a word whose hash ends in 0 or 1; a passage whose hash does closes a section. So an edit changes
the passages and sections it touches and leaves the borders of all others, also within a line. A section's hash covers its passages' hashes, and the
root covers the sections'. The fingerprint is printed as

    root:section.passages/section.passages/...

with 64 digits for the root, 8 for a section and 6 for each passage. Everything is computed by
built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[^ \n]*+[ \n]|[^ \n]++"
#: In the hashes of words, each followed by a line's end or a blank.
_PASSAGE = r"(?:.{31}[2-9a-f] ){0,15}.{32}[ \n]"
_ROOT = 64


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text. A NULL text counts as empty; equal texts have equal
    fingerprints, and different ones have different roots."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    hashed = F.transform(words, lambda w: F.concat(F.md5(w), F.when(F.endswith(w, F.lit("\n")), "\n").otherwise(" ")))
    passages = F.regexp_extract_all(F.array_join(hashed, ""), F.lit(_PASSAGE), F.lit(0))
    hashes = F.array_join(F.transform(passages, F.md5), " ")

    def printed(sections: Column) -> Column:
        root = F.sha2(F.array_join(F.transform(sections, F.md5), ""), 256)
        short = lambda s: F.regexp_replace(s, "([0-9a-f]{6})[0-9a-f]{26} ?", "$1")
        bodies = F.transform(sections, lambda s: F.concat(F.left(F.md5(s), F.lit(8)), F.lit("."), short(s)))
        return F.concat(root, F.lit(":"), F.array_join(bodies, "/"))

    return _with(F.split(hashes, "(?<=[01]) "), printed)


def root(fingerprint: Column) -> Column:
    """The root hash: equal for equal texts only."""
    return F.left(fingerprint, F.lit(_ROOT))


def _passages(fingerprint: Column) -> Column:
    hashes = F.regexp_replace(F.substring(fingerprint, _ROOT + 2, 2**31 - 1), "/?[0-9a-f]{8}[.]", "")
    return F.array_distinct(F.regexp_extract_all(hashes, F.lit(".{6}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprinted texts share, 0 to 1: 1 for equal roots, else twice the
    distinct passages in common over the distinct passages of both."""
    def share(a: Column) -> Column:
        return _with(_passages(other), lambda b: 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b)))

    return F.when(root(one) == root(other), 1.0).otherwise(_with(_passages(one), share))


def changed_sections(old: Column, new: Column) -> Column:
    """The positions, from 0, of the sections of ``new`` that ``old`` doesn't have."""
    sections = lambda f: F.split(F.substring(f, _ROOT + 2, 2**31 - 1), "/")
    return _with(sections(old), lambda known: F.filter(
        F.transform(sections(new), lambda s, i: F.when(~F.array_contains(known, s), i)), lambda i: i.isNotNull()))
