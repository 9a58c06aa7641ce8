"""Personal data: patterns with checks, and a linear-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers. The tagger, trained
from a small labelled table over word shapes, finds more of them, such as phone numbers without
a country code. Only stretches of words with a digit or an @ can hold personal data, so only
these are tagged, each by Viterbi's algorithm, many at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The tagger also takes card numbers whose groups are parted by dots.
_TAGGED_CARD = re.compile(r"[0-9](?:[ .-]?[0-9])+")
_WORDS = re.compile(r"[^\W\d_]+")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_|\w")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(text: str) -> bool:
    return 12 <= len(d := _digits(text)) <= 19 and luhn(d)


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(_digits(p) or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """The spans of each kind that its pattern and its check accept, leftmost first and without
    overlap within a kind."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 12 and _is_card(m[0])]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def stretches(text: str) -> list[tuple[int, int]]:
    """The longest runs of neighbouring words that each hold a digit or an @."""
    found: list[tuple[int, int]] = []
    for m in re.finditer(r"[0-9@]\S*", text):
        start, least = m.start(), found[-1][1] if found else 0
        while start > least and not text[start - 1].isspace():
            start -= 1
        if found and not text[least:start].strip():
            found[-1] = (found[-1][0], m.end())
        else:
            found.append((start, m.end()))
    return found


def _shape(token: str) -> str:
    if token[0].isalpha():
        return "a" if len(token) > 3 else "a" * len(token)
    return f"d{min(len(token), 20)}" if "0" <= token[0] <= "9" else token


def _word_before(text: str, at: int) -> str:
    """The last word before a place, as in "call 555", in lower case."""
    words = _WORDS.findall(text, max(0, at - 40), at)
    return words[-1].lower() if words else ""


def token_features(text: str, word_before: str = "") -> tuple[list[tuple[int, int]], list[list[str]]]:
    """The tokens of a stretch and the features of each: its shape and its neighbours', whether
    blanks surround it, whether it lies in a valid card number, how many digits the stretch has,
    and the word before the stretch."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    shapes = ["^^", "^", *(_shape(text[a:b]) for a, b in tokens), "$", "$$"]
    cards = [m.span() for m in _TAGGED_CARD.finditer(text) if _is_card(m[0])]
    size = f"{min(len(_digits(text)), 20)}"
    features = []
    for k, (a, b) in enumerate(tokens):
        before, own, after = shapes[k + 1:k + 4]
        glued = f"{a > 0 and not text[a - 1].isspace()}{b < len(text) and not text[b].isspace()}"
        in_card = any(s <= a and b <= e for s, e in cards)
        features.append([f"0{own}", f"-{before} {own}", f"+{own} {after}", f"<{shapes[k]} {before}", f">{after} {shapes[k + 4]}",
                         f"g{glued} {own}", f"c{in_card}", "bias",
                         f"w{word_before}", f"w{word_before} {own[0]}", f"n{size} {own}", f"n{size} {shapes[2]}"])
    return tokens, features


@dataclass(frozen=True)
class Tagger:
    """A conditional random field: feature weights (features, labels) and transitions. Label 0
    is for tokens that are no personal data; label k is KINDS[k - 1]."""

    index: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: list[list[str]]) -> np.ndarray:
        return np.array([self.weights[[self.index[f] for f in own if f in self.index]].sum(0) for own in features])

    def labels(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of stretches given by their token scores, those of like length at once."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(stretches)
        by_size = defaultdict(list)
        for n, scores in enumerate(stretches):
            by_size[len(scores)].append(n)
        for size, own in by_size.items():
            if not size:
                continue
            emit = np.stack([stretches[n] for n in own])
            best, back = emit[:, 0], []
            for k in range(1, size):
                ways = best[:, :, None] + self.moves
                back.append(ways.argmax(1))
                best = ways.max(1) + emit[:, k]
            path = [best.argmax(1)]
            for step in reversed(back):
                path.append(step[np.arange(len(own)), path[-1]])
            for n, labels in zip(own, np.stack(path[::-1], axis=1)):
                out[n] = labels
        return out


def train(lines: Iterable[tuple[str, list[Span]]], steps: int = 300, penalty: float = 0.02) -> Tagger:
    """Fit a tagger to a small labelled table by gradient steps on its penalised likelihood."""
    examples = []
    for text, spans in lines:
        for a, b in stretches(text):
            tokens, features = token_features(text[a:b], _word_before(text, a))
            inside = lambda s, e: next((KINDS.index(k) + 1 for k, x, y in spans if x <= a + s and a + e <= y), 0)
            examples.append((features, [inside(s, e) for s, e in tokens]))
    index = {f: n for n, f in enumerate(sorted({f for features, _ in examples for own in features for f in own}))}
    kinds = len(KINDS) + 1
    by_size = defaultdict(list)
    for features, labels in examples:
        by_size[len(labels)].append(([[index[f] for f in own] for own in features], labels))
    hot = [tuple(map(np.array, zip(*own))) for size, own in by_size.items() if size]
    weights, moves = np.zeros((len(index), kinds)), np.zeros((kinds, kinds))
    speed = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(steps):
        up = [-penalty * weights, -penalty * moves]
        for ids, labels in hot:  # stretches of one length: (stretches, tokens, features or labels)
            emit = weights[ids].sum(2)
            ahead, behind = emit.copy(), np.zeros_like(emit)
            for k in range(1, emit.shape[1]):
                ahead[:, k] += np.logaddexp.reduce(ahead[:, k - 1, :, None] + moves, axis=1)
            for k in range(emit.shape[1] - 2, -1, -1):
                behind[:, k] = np.logaddexp.reduce(moves + (emit[:, k + 1] + behind[:, k + 1])[:, None], axis=2)
            whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            gain = np.eye(kinds)[labels] - np.exp(ahead + behind - whole)
            np.add.at(up[0], ids.ravel(), np.repeat(gain.reshape(-1, kinds), ids.shape[2], axis=0))
            np.add.at(up[1], (labels[:, :-1], labels[:, 1:]), 1)
            up[1] -= np.exp(ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None] - whole[..., None]).sum((0, 1))
        for value, gain, sum_of_squares in zip((weights, moves), up, speed):
            sum_of_squares += gain * gain
            value += 0.5 * gain / np.sqrt(sum_of_squares)
    return Tagger(index, weights, moves)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger finds in each text: neighbouring tokens of one kind."""
    places, scores, tokens = [], [], []
    for n, text in enumerate(texts):
        for a, b in stretches(text):
            own, features = token_features(text[a:b], _word_before(text, a))
            places.append((n, a))
            tokens.append(own)
            scores.append(tagger.scores(features) if own else np.zeros((0, 1)))
    out: list[list[Span]] = [[] for _ in texts]
    for (n, a), own, labels in zip(places, tokens, tagger.labels(scores)):
        last = 0
        for (start, end), label in zip(own, labels.tolist()):
            if label and label == last:
                out[n][-1] = (KINDS[label - 1], out[n][-1][1], a + end)
            elif label:
                out[n].append((KINDS[label - 1], a + start, a + end))
            last = label
    return out


def _plausible(kind: str, text: str) -> bool:
    """Whether a tagged span has what its kind needs at least."""
    digits = len(_digits(text))
    return {"email": "@" in text[1:-1], "ip": digits >= 4 and _is_ip(text),
            "card": _is_card(text), "phone": 9 <= digits <= 15}[kind]


def all_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """Pattern spans and, where they touch none of these, tagged ones, in order of start."""
    out = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        more = [s for s in tagged if _plausible(s[0], text[s[1]:s[2]]) and not any(s[1] < e and b < s[2] for _, b, e in base)]
        out.append(sorted([(*s, True) for s in base] + [(*s, False) for s in more], key=lambda s: (s[1], KINDS.index(s[0]))))
    return out


def find_personal_data(text: Column, tagger: Tagger) -> Column:
    """The personal data in whole texts: an array of (kind, start, end, by_pattern) in code
    points, ``end`` exclusive. A NULL or empty text has none."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))
        found = []
        for k in range(0, len(texts), 500):
            found += all_spans([t or "" for t in texts.slice(k, 500).to_pylist()], tagger)
        return pa.array([[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in spans] for spans in found], kind)

    return find(text)


def mask_personal_data(text: Column, tagger: Tagger) -> Column:
    """Texts with each piece of personal data replaced by its kind in angle brackets; spans
    that overlap are replaced as one. A NULL text stays NULL."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for k in range(0, len(texts), 500):
            some = texts.slice(k, 500).to_pylist()
            for text, spans in zip(some, all_spans([t or "" for t in some], tagger)):
                parts, at = [], 0
                for kind, start, end, _ in spans:
                    if start >= at:
                        parts += [text[at:start], f"<{kind}>"]
                    at = max(at, end)
                out.append("".join([*parts, text[at:]]) if spans else text)
        return pa.array(out, pa.string())

    return mask(text)
