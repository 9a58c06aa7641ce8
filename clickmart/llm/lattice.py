"""Probability of words under subword pieces, summed over all segmentations.

A word, with a mark for its start, can be cut into pieces of a fixed vocabulary in many ways.
The forward recursion adds up the probabilities of all of them from left to right, for many
words at once. Words so long that a probability could be too small for a float are summed in
log space, which takes several times as long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece

START = "▁"
#: Places of a piece in its word; each has its own weights.
WHOLE, FIRST, LAST, INNER = 0, 1, 2, 3
#: Stands between words; no character has this code.
_BORDER = (1 << 21) - 1
#: Probabilities down to exp(-_RANGE) are added up as they are.
_RANGE = 600


class Automaton(dict):
    """The ids of pieces by their text, with an automaton that looks for them at all places of a
    text at once: all places go on by one character together."""

    def __init__(self, pieces: dict[str, int]):
        super().__init__(pieces)
        moves, ends = {}, {}
        for piece, i in pieces.items():
            state = 0
            for c in piece:
                state = moves.setdefault(state << 21 | ord(c), len(moves) + 1)
            ends[state] = i
        self.moves = pd.Index(np.fromiter(moves, np.int64, len(moves)))
        self.found = np.full(len(moves) + 1, -1)
        self.found[list(ends)] = list(ends.values())

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where pieces start and end in a text of character codes that ends with a border, and their ids."""
        at, state, size, out = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            state = self.moves.get_indexer(state << 21 | codes[at + size]) + 1
            on = np.flatnonzero(state)
            at, state, size = at[on], state[on], size + 1
            ids = self.found[state]
            hit = np.flatnonzero(ids >= 0)
            out.append((at[hit], at[hit] + size, ids[hit]))
        return tuple(map(np.concatenate, zip(*out)))


class Cuts(NamedTuple):
    """All pieces that occur in a list of words, as steps between places of the joined text, in
    order of the distance of their ends from their words' starts."""

    begins: np.ndarray
    lasts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    gains: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    #: -1 for a character that has no piece and is spelt as bytes.
    ids: np.ndarray
    #: The ids of each way of spelling, and which of them each such step has.
    spelt: list[tuple[np.ndarray, int]]
    which: np.ndarray
    #: Where the steps of each distance begin.
    borders: np.ndarray
    size: int


def _ways(cuts: Cuts, logs: bool, back: bool = False) -> np.ndarray:
    """The (log) probability of all ways together from a word's start to each place of the text,
    or from there to the word's end."""
    add, times, none, one = (np.logaddexp, np.add, -np.inf, 0.0) if logs else (np.add, np.multiply, 0.0, 1.0)
    ways = np.full((cuts.size, cuts.gains.shape[1]), none)
    ways[cuts.lasts if back else cuts.begins] = one
    spans = list(zip(cuts.borders, [*cuts.borders[1:], len(cuts.ends)]))
    if back:
        for a, b in reversed(spans):
            # Steps with the same end start at different places.
            at = cuts.starts[a:b]
            ways[at] = add(ways[at], times(ways[cuts.ends[a:b]], cuts.gains[a:b]))
        return ways
    for a, b in spans:
        ends = cuts.ends[a:b]
        at = np.flatnonzero(np.concatenate([[True], ends[1:] != ends[:-1]]))
        ways[ends[at]] = add.reduceat(times(ways[cuts.starts[a:b]], cuts.gains[a:b]), at, axis=0)
    return ways


class Pieces:
    """The vocabulary of a sentencepiece model, with an automaton that finds its pieces."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.model = model
        self.count = model.get_piece_size()
        self.byte = np.zeros(256, np.int64)
        found = {}
        for i in range(self.count):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)) and (piece == START or START not in piece[1:]):
                found[piece] = i
        self.automaton = Automaton(found)

    def count_pieces(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often pieces occur, by place: (4, pieces), from the model's own segmentation of
        each word, weighted by ``times``."""
        counts = np.zeros((4, self.count))
        ids = self.model.encode([w.replace(START, "_") for w in words], num_threads=1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum()))
        last = np.cumsum(sizes) - 1
        place = np.full(len(flat), INNER)
        place[last - sizes + 1] = FIRST
        place[last] = np.where(sizes == 1, WHOLE, LAST)
        np.add.at(counts, (place, flat), np.repeat(times, sizes))
        return counts

    def log_probabilities(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """(words, m) log probabilities from the log weights (4, pieces, m); words aren't empty.

        A character without a piece counts as its UTF-8 bytes.
        """
        out = np.zeros((len(words), weights.shape[2]))
        for some, logs in self._by_range(words, weights):
            cuts = self._cuts([words[k] for k in some], weights, logs)
            ways = _ways(cuts, logs)[cuts.lasts]
            out[some] = ways if logs else np.log(ways)
        return out

    def expected_pieces(self, words: list[str], times: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often pieces are expected, by place: (4, pieces, m), when each word occurs ``times``
        (words, m) and all its segmentations count by their share under the weights (4, pieces, 1)."""
        counts = np.zeros((4, self.count, times.shape[1]))
        for some, logs in self._by_range(words, weights):
            cuts = self._cuts([words[k] for k in some], weights, logs)
            before, after = _ways(cuts, logs), _ways(cuts, logs, back=True)
            parts = before[cuts.starts], cuts.gains, after[cuts.ends], before[cuts.lasts][cuts.owner]
            share = np.exp(parts[0] + parts[1] + parts[2] - parts[3]) if logs else parts[0] * parts[1] * parts[2] / parts[3]
            share = share * times[some][cuts.owner]
            known, spelt = np.flatnonzero(cuts.ids >= 0), share[cuts.ids < 0]
            flat = cuts.place[known] * self.count + cuts.ids[known]
            for k in range(times.shape[1]):
                counts[:, :, k] += np.bincount(flat, share[known, k], 4 * self.count).reshape(4, -1)
                for (ids, last), own in zip(cuts.spelt, np.bincount(cuts.which, spelt[:, k], len(cuts.spelt))):
                    np.add.at(counts[INNER, :, k], ids[:-1], own)
                    counts[last, ids[-1], k] += own
        return counts

    def _by_range(self, words: list[str], weights: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
        """The numbers of the words that need no log space, then of those that do."""
        # One way to cut a word is into its characters or their bytes.
        steps = np.fromiter((len(w.encode("utf-8", "replace")) + 1 for w in words), np.int64, len(words))
        small = steps * -weights.min(initial=0) > _RANGE
        for logs in (False, True):
            if len(some := np.flatnonzero(small == logs)):
                yield some, logs

    def _cuts(self, words: list[str], weights: np.ndarray, logs: bool) -> Cuts:
        text = "\n".join([START + w.replace(START, "_").replace("\n", " ") for w in words]) + "\n"
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        lasts = np.cumsum(sizes + 1) - 1
        begins = lasts - sizes
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes[lasts] = _BORDER
        starts, ends, ids = self.automaton.occurrences(codes)
        bare = np.ones(len(codes), bool)
        bare[starts[ends - starts == 1]] = bare[lasts] = False
        bare = np.flatnonzero(bare)
        starts, ends, ids = np.concatenate([starts, bare]), np.concatenate([ends, bare + 1]), np.concatenate([ids, np.full(len(bare), -1)])
        owner = np.repeat(np.arange(len(words)), sizes + 1)[starts]
        distance = ends - begins[owner]
        order = np.argsort(distance * len(codes) + ends)
        starts, ends, ids, owner, distance = starts[order], ends[order], ids[order], owner[order], distance[order]
        is_last = ends == lasts[owner]
        place = np.where(starts == begins[owner], np.where(is_last, WHOLE, FIRST), np.where(is_last, LAST, INNER))
        gains = weights[place, ids]
        odd = np.flatnonzero(ids < 0)
        kinds, which = np.unique(codes[starts[odd]] * 2 + is_last[odd], return_inverse=True)
        spelt = [(self.byte[list(chr(k // 2).encode("utf-8", "replace"))], LAST if k % 2 else INNER) for k in kinds.tolist()]
        if spelt:
            gains[odd] = np.array([weights[INNER, i[:-1]].sum(0) + weights[last, i[-1]] for i, last in spelt])[which]
        return Cuts(begins, lasts, starts, ends, gains if logs else np.exp(gains), owner, place, ids, spelt, which,
                    np.flatnonzero(np.diff(distance, prepend=0)), len(codes))


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def log_weights(counts: np.ndarray, smoothing: float = 0.1) -> np.ndarray:
    """Log weights (4, pieces, m) from counts of the same shape: a word opens with a whole
    word's piece or a first piece, after which come inner pieces up to a last one."""
    counts = counts + smoothing
    opening, going_on = counts[[WHOLE, FIRST]].sum((0, 1)), counts[[LAST, INNER]].sum((0, 1))
    return np.log(counts) - np.log(np.stack([opening, opening, going_on, going_on]))[:, None, :]
