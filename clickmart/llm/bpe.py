"""SentencePiece BPE encoding and decoding, by a table of each prefix's last token.

In byte-pair encoding every prefix of a word has exactly one last token. An automaton reports
the pieces that end at each position; the one that the token before it can stand beside is
that prefix's last token. The table is filled from left to right, and the ids are read off it
backwards. That takes time in proportion to the word, where merging takes more for long words.

Model files with an identity normalizer, a dummy prefix and byte fallback are read, the common
kind for byte-fallback BPE.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Cached words per process; beyond it the cache starts anew.
CACHED_WORDS = 1_000_000
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"


def model_path(path: str | None = None) -> str:
    """A model file: ``path``, or the public 32k BPE model in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceTable(dict):
    """Maps a chunk of text (blanks and the word after them) to its ids as int32 bytes."""

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.end_id = model.eos_id()
        self.plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.runs = sorted(((len(p), i) for i, p in enumerate(self.pieces) if self.plain[i] and not p.strip(SPACE)), reverse=True)
        self.known = {p: i for i, p in enumerate(self.pieces) if self.plain[i] and (p == SPACE or p.strip(SPACE))}
        order = sorted(self.known.values(), key=lambda i: -model.get_score(i))
        self.rank = {i: n if len(self.pieces[i]) > 1 else -1 for n, i in enumerate(order)}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.known.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # No merge crosses a line end, the border before a blank, or that between marks and
        # letters unless a piece joins them; the text between such borders is a chunk.
        marks = set(_MARKS)
        pairs = {(a, b) for p in self.known for a, b in zip(p, p[1:]) if a != SPACE}
        while joined := {c for a, b in pairs if (a in marks) != (b in marks) for c in (a, b)} - marks:
            marks |= joined
        own = r"\n" if any(map(str.isalpha, marks)) else re.escape("".join(sorted(marks)))
        self.chunks = re.compile(rf"\n| *[^ \n{own}]+| *[{own}]+| +").findall
        self.halves: dict[int, tuple[int, int]] = {}
        self.beside: dict[int, bool] = {}
        for i in order:  # by rank: the halves of a piece come before it
            if len(self.pieces[i]) > 1:
                self.halves[i] = self._last_merge(i)

    def _last_merge(self, piece: int) -> tuple[int, int]:
        """The two tokens whose merge made a piece: what the ranks below its own leave of it."""
        text = self.pieces[piece]
        parts = [self.known[c] for c in text]
        while len(parts) > 2:
            ranks = [self.rank.get(self._merged(a, b), 1 << 60) for a, b in zip(parts, parts[1:])]
            k = min(range(len(ranks)), key=ranks.__getitem__)
            parts[k:k + 2] = [self._merged(parts[k], parts[k + 1])]
        return parts[0], parts[1]

    def _merged(self, left: int, right: int) -> int | None:
        return self.known.get(self.pieces[left] + self.pieces[right])

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side in an encoding.

        Both are taken apart again, the later merge first. They can unless, at some time, the
        two tokens at their border would have merged with each other before either merged
        within its own side.
        """
        key = left << 32 | right
        until, ok = 1 << 60, True
        while True:
            across = self.rank.get(self._merged(left, right), 1 << 60)
            if across < until:
                ok = False
                break
            if self.rank[left] > self.rank[right]:
                until, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:
                # Of equal merges the left one comes first, so a tie goes to the border.
                until, right = self.rank[right] + 1, self.halves[right][0]
            else:
                break
        self.beside[key] = ok
        return ok

    def word_ids(self, word: str) -> list[int]:
        """The ids of a text in which at most the first character is a blank."""
        last: list[int | None] = [None] * (len(word) + 1)
        beside, fits, pieces = self.beside.get, self.fits, self.pieces
        for end, (piece, size) in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - size]
                # No token ends there: the word's start, or a character without a piece.
                if before is None or (ok := beside(before << 32 | piece)) or ok is None and fits(before, piece):
                    last[end + 1] = piece
        at, ids = len(word), []
        while at:
            piece = last[at]
            if piece is None:
                ids += [self.bytes[b] for b in reversed(word[at - 1].encode())]
                at -= 1
            else:
                ids.append(piece)
                at -= len(pieces[piece])
        return ids[::-1]

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.lstrip(" ")
        blanks = len(chunk) - len(word)
        ids = self.word_ids(SPACE + word if blanks and word else word)
        if blanks and word:
            blanks -= 1
            if ids[0] == self.known[SPACE]:
                blanks, ids = blanks + 1, ids[1:]
        run = []
        for size, piece in self.runs if blanks else ():  # blanks merge last, and the longest run wins
            run += [piece] * (blanks // size)
            blanks %= size
        out = np.array(run + ids, dtype="<i4").tobytes()
        if len(chunk) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[chunk] = out
        return out

    def encode(self, text: str) -> bytes:
        """All ids of a text as int32 bytes; an empty text has none."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.chunks(" " + text.replace(SPACE, " "))))


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    return PieceTable(path)


def _ids(texts: pa.Array, path: str, end_id: bool) -> pa.Array:
    """The token ids of each text, those of a NULL text being none."""
    table = piece_table(path)
    tail = np.array([table.end_id] * end_id, dtype="<i4").tobytes()
    found = [table.encode(x.as_py() or "") + tail for x in texts]
    offsets = np.cumsum([0] + [len(x) // 4 for x in found])
    flat = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(found))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def encode(text: Column, path: str | None = None, end_id: bool = False) -> Column:
    """The token ids of whole texts, array<int>, as the sentencepiece library gives them.

    A NULL text counts as empty. ``end_id`` appends the model's end id.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _ids(texts, model_path(path), end_id)

    return ids(text)


@lru_cache(maxsize=2)
def _piece_bytes(path: str) -> pa.Array:
    """What each id stands for: blanks for their marks, a byte, nothing for control ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def of(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_control(i):
            return b""
        if model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return " ⁇ ".encode() if model.is_unknown(i) else piece.replace(SPACE, " ").encode()

    return pa.array([of(i) for i in range(model.get_piece_size())], pa.large_binary())


def _texts(lists: pa.Array, path: str) -> pa.Array:
    """The text of each list of token ids."""
    table = _piece_bytes(path)
    lists = lists.fill_null([]) if lists.null_count else lists
    token = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.values.slice(token[0], token[-1] - token[0])
    taken = table.take(flat)
    _, offsets, data = taken.buffers()
    at = np.frombuffer(offsets, np.int64)[taken.offset:][token - token[0]] if len(flat) else np.zeros(len(token), np.int64)
    whole = memoryview(data) if data else b""
    out = []
    for a, b in zip(at.tolist(), at[1:].tolist()):
        one = bytes(whole[a:b])
        # The blank before the first word was put there by the encoder.
        out.append((one[1:] if one[:1] == b" " else one).decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def decode(ids: Column, path: str | None = None) -> Column:
    """The texts of token ids, string. NULL ids count as none; bytes that form no UTF-8 text
    become replacement characters."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return _texts(lists, model_path(path))

    return text(ids)


def encode_and_decode(text: Column, path: str | None = None, end_id: bool = False) -> Column:
    """The token ids of whole texts and what these ids decode to, struct<ids, text>.

    The same as :func:`encode` and then :func:`decode`. With those two, Spark encodes every text
    once for the ids and again for decoding them; here both come from one encoding.
    """

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, model_path(path), end_id)
        return pa.StructArray.from_arrays([ids, _texts(ids, model_path(path))], ["ids", "text"])

    return both(text)
