"""Best-two-fit packing of tokenized documents into sequences of a fixed length.

A sequence is filled with the longest document that fits, again and again. Then its smallest
document gives way to two unpacked ones that together fill its place and the gap more tightly,
if there are any. Only lengths matter for that, and there are at most as many lengths as a
sequence has tokens. So the plan is made on the counts of each length, every composition is
used as often as the counts allow, and the documents look their places up by their rank. The
plan has the same few thousand lines for any number of documents.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.numbering import with_row_number

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 1_000_000
_OTHER_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class ByteTokens(dict):
    """Maps a word after a blank, or a line end and the word after it, to its ids as uint32 bytes."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> bytes:
        return np.array(self.coder.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        out = self._ids(word if word[0] == "\n" else " " + word)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = out
        return out

    def encode(self, text: str) -> bytes:
        """All ids of a text; the names of special tokens are ordinary text."""
        # A single blank or line end between two words always begins a token of its own or
        # that of the next word, so the words can be encoded one by one.
        first, *words = text.replace("\n", " \n").split(" ")
        if not first or "" in words or "\n" in words or _OTHER_SPACE.search(text):
            return self._ids(text)
        return self._ids(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _tokens(path: str) -> ByteTokens:
    return ByteTokens(path)


def token_pieces(docs: DataFrame, length: int = 2048, end_token: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Tokenized documents, cut where they are longer than a sequence.

    Every document (a NULL text is empty) ends with ``end_token``. Of a longer one the first
    piece takes what is left over, all others fill a sequence. Returns per piece: doc_id,
    piece, start, length and ids_crc32 (of the ids as little-endian uint32). ``ranks_path``
    names the vocabulary file; by default that of 50k tokens in the folder TOKENIZER_DIR names.
    """
    end = np.array([end_token], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        for batch in batches:
            row, out = [], []
            for n, text in enumerate(batch.column(1)):
                ids = memoryview(tokens.encode(text.as_py() or "") + end)
                size = len(ids) // 4
                starts = [0, *range(size % length or length, size, length)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], size])):
                    row.append(n)
                    out.append((k, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            columns = np.array(out, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def plan_sequences(counts: np.ndarray, length: int) -> list[tuple[int, int, int, int, int]]:
    """The best-two-fit plan for ``counts[n]`` pieces of n tokens each, n from 1 to ``length``.

    Its lines are (piece length, rank of the first piece, pieces in each sequence, first
    sequence, offset): pieces of this length from that rank on go side by side into the
    sequences from the first one on, until the next line for the length takes over.
    """
    left, used = counts.astype(np.int64).copy(), np.zeros(length + 1, np.int64)
    lines, sequence = [], 0

    def longest(most: int) -> int:
        there = np.flatnonzero(left[:most + 1])
        return int(there[-1]) if len(there) else 0

    while longest(length):
        taken: dict[int, int] = {}

        def take(n: int, times: int) -> None:
            left[n] -= times
            taken[n] = taken.get(n, 0) + times

        gap = length
        while n := longest(gap):
            times = min(int(left[n]), gap // n)
            take(n, times)
            gap -= n * times
        if gap and sum(taken.values()) > 1:
            smallest = min(taken)
            room = smallest + gap
            there = np.flatnonzero(left[:room])
            # The best partner of each length is the longest that fits beside it.
            at = np.searchsorted(there, room - there, side="right") - 1
            partner = np.where(at >= 0, there[np.maximum(at, 0)], 0)
            partner = np.where((partner == there) & (left[there] < 2), there[np.maximum(at - 1, 0)] * (at > 0), partner)
            both = np.where(partner > 0, there + partner, 0)
            if len(both) and both.max() > smallest:
                one = int(both.argmax())
                take(smallest, -1)
                take(int(there[one]), 1)
                take(int(partner[one]), 1)
        taken = {n: times for n, times in taken.items() if times}
        again = min(int(left[n]) // times for n, times in taken.items())
        offset = 0
        for n, times in taken.items():
            lines.append((n, int(used[n]), times, sequence, offset))
            used[n] += times * (again + 1)
            left[n] -= times * again
            offset += n * times
        sequence += again + 1
    return lines


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with sequence_id and offset.

    No sequence holds more than ``length`` tokens, pieces in it lie side by side from 0, and
    each piece has one place. Only the number of pieces of each length reaches the driver.
    """
    numbered = with_row_number(pieces, ["length", "doc_id", "piece"])
    counts = np.zeros(length + 1, np.int64)
    for row in numbered.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    before = np.concatenate([[0], np.cumsum(counts)[:-1]])
    plan = np.array(plan_sequences(counts, length), dtype=np.int64).reshape(-1, 5)
    first = before[plan[:, 0]] + plan[:, 1]
    order = np.argsort(first)
    plan, first = plan[order], first[order]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(numbers: pa.Array) -> pa.Array:
        number = numbers.to_numpy(zero_copy_only=False)
        line = np.searchsorted(first, number, side="right") - 1
        size, _, times, sequence, offset = plan[line].T
        rank = number - first[line]
        return pa.StructArray.from_arrays([pa.array(sequence + rank // times), pa.array(offset + rank % times * size)],
                                          names=["sequence_id", "offset"])

    return numbered.withColumn("_at", place("row_number")).select(*pieces.columns, "_at.sequence_id", "_at.offset")
