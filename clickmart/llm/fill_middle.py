"""Fill-in-the-middle examples: a text is cut in three and its middle is put last.

Texts are cut between units: a run of the letters A-Z and a-z, or any other single character.
Unit borders are found without looking at characters one by one. The UTF-8 bytes of many texts
are read as 64-bit words; a few additions and shifts mark every byte that ends a unit, eight at a
time. Counting the marks of each word gives running totals, and a binary search in those finds
the word that holds the n-th border.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that are marked at once.
CHUNK_BYTES = 1 << 20
_EACH = 0x0101010101010101
_HIGH, _LOW, _CASE = np.uint64(0x80 * _EACH), np.uint64(0x7F * _EACH), np.uint64(0x20 * _EACH)
_FROM_A, _PAST_Z = np.uint64((0x80 - ord("a")) * _EACH), np.uint64((0x7F - ord("z")) * _EACH)
_ONE, _BYTE, _LAST_BYTE = np.uint64(1), np.uint64(8), np.uint64(56)


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """The marks of each byte's successor."""
    moved = marks >> _BYTE
    moved[:-1] |= marks[1:] << _LAST_BYTE
    return moved


class _Marks:
    """Marked bytes, in the high bit of each, with the number of marks before every word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many bytes before each place are marked."""
        word = places >> 3
        below = (_ONE << ((places & 7) * 8).astype(np.uint64)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def after(self, numbers: np.ndarray) -> np.ndarray:
        """The place right after the marked byte with each number, counted from 1."""
        word = np.searchsorted(self.before, numbers) - 1
        rest, left = self.words[word], numbers - self.before[word] - 1
        for n in range(7):
            rest = np.where(left > n, rest & (rest - _ONE), rest)
        lowest = rest & (~rest + _ONE)
        return word * 8 + (np.bitwise_count(lowest - _ONE) >> 3) + 1


def cut_places(data: np.ndarray, borders: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units, and characters before and between the cuts, of the texts that lie in ``data`` from
    each of ``borders`` to the next. With n units, the cuts are after first % (n + 1) and
    second % (n + 1) of them, the smaller number first."""
    padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
    padded[:len(data)] = data
    words = padded.view("<u8")
    folded = (words | _CASE) & _LOW
    letter = (folded + _FROM_A) & ~(folded + _PAST_Z) & ~words & _HIGH
    inside = words & ~(words << _ONE) & _HIGH
    ends = _HIGH & ~_next_byte(inside) & ~(letter & _next_byte(letter))
    starts, stops = borders[:-1], borders[1:]
    last = stops[stops > starts] - 1
    ends.view(np.uint8)[last] |= 0x80  # a unit ends with its text, whatever letter follows
    units, characters = _Marks(ends), _Marks(_HIGH & ~inside)
    before = units.count(starts)
    total = units.count(stops) - before
    cuts = np.sort(np.stack([first % (total + 1), second % (total + 1)]), axis=0)
    places = [np.where(cut > 0, units.after(np.maximum(before + cut, 1)), starts) for cut in cuts]
    at = [characters.count(x) for x in (starts, *places)]
    return total, at[1] - at[0], at[2] - at[1]


def cut_in_three(text: Column, first: Column, second: Column) -> Column:
    """struct<units, prefix, middle>, all bigint: the units of a text and the characters before
    and between two cuts. ``first`` and ``second`` are any numbers from 0 on, such as hashes, that
    choose the cuts; a NULL text counts as empty."""

    @F.arrow_udf("struct<units:bigint,prefix:bigint,middle:bigint>")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        borders = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        draws = [np.asarray(x.to_numpy(zero_copy_only=False), np.int64) for x in (first, second)]
        found, at = [], 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(borders, borders[at] + CHUNK_BYTES)))
            to = min(to, len(texts))
            own = borders[at:to + 1]
            found.append(cut_places(data[own[0]:own[-1]], own - own[0], *(x[at:to] for x in draws)))
            at = to
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["units", "prefix", "middle"])

    return cut(text, first, second)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One training example for each row of ``docs``.

    Returns doc_id, units, form, prefix_chars, middle_chars and example. The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; ``suffix_first_percent`` of those
    that are cut) or ``plain``, the unchanged text: ``plain_percent`` of all, every empty text and
    those that hold a marker themselves. Cuts and forms depend only on the id and ``seed``, so
    equal rows give equal examples. A NULL text counts as empty, a NULL id as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_digest", 1 + 8 * n, 8), 16, 10).cast("bigint") for n in range(4)]
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), digest.alias("_digest"))
    rows = rows.select("doc_id", "text", "_digest", cut_in_three(F.col("text"), *draws[:2]).alias("_cut"))
    holds_marker = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | holds_marker | (draws[2] % 100 >= 100 - plain_percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = rows.select("doc_id", "text", F.col("_cut.units").alias("units"), form.alias("form"),
                       F.col("_cut.prefix").alias("_prefix"), F.col("_cut.middle").alias("_middle"))
    prefix = F.expr("left(text, cast(_prefix as int))")
    middle = F.expr("substring(text, cast(_prefix as int) + 1, cast(_middle as int))")
    suffix = F.expr("substring(text, cast(_prefix + _middle as int) + 1)")
    example = (F.when(F.col("form") == "plain", F.col("text"))
               .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
               .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    cut = F.col("form") != "plain"
    return rows.select("doc_id", "units", "form", F.when(cut, F.col("_prefix")).alias("prefix_chars"),
                       F.when(cut, F.col("_middle")).alias("middle_chars"), example.alias("example"))


def original_text(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        """What follows the first, the second and the last marker."""
        head = F.substring_index(example, MIDDLE, 1)
        return (F.substring_index(F.substring_index(head, second, 1), first, -1),
                F.substring_index(head, second, -1), F.substring_index(example, MIDDLE, -1))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    late_suffix, late_prefix, late_middle = parts(SUFFIX, PREFIX)
    return (F.when(form == "plain", example).when(form == "spm", F.concat(late_prefix, late_middle, late_suffix))
            .otherwise(F.concat(prefix, middle, suffix)))
