"""Periodic runs, fingerprint groups and fill-in-the-middle examples against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clickmart.llm import fill_middle, periodic, simhash

# Made-up texts with control strings, odd white space and letters of several scripts.
TEXTS = ["", None, " \n ", "one", "Ab1 c\n", "é😀 你好 ıß x", "<P> kept", "a<S", "words " * 3000, "a" * 50_000, "[@`{Zz", "x\x1cy\x00z"]


def rows(spark, texts):
    """Texts with further columns whose names operators use inside, the first row twice."""
    listed = [(n, t, "x", 1) for n, t in enumerate(texts)]
    return spark.createDataFrame(listed + listed[:1], "doc_id long, text string, form string, print int")


def all_runs(words):
    """Every stretch with a smallest period of at most half its length, twelve words or more."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(draw):
    words = [str(draw.randrange(draw.choice([1, 2, 3, 50]))) for _ in range(draw.randint(0, 150))]
    for _ in range(draw.randint(0, 4)):
        if words:
            at, size = draw.randrange(len(words)), draw.randint(1, 60)
            words[at:at + size] = words[at:at + size] * draw.randint(1, 5) + ["x"] * draw.randint(0, 1)
    return words[:700]


def test_all_periodic_runs(spark):
    draw = random.Random(4)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [*TEXTS, " ".join(fibonacci[-1]), *(" ".join(repetitive_words(draw)) for _ in range(300))]
    found = rows(spark, texts).select("doc_id", periodic.periodic_runs(F.col("text")).alias("f")).collect()
    assert len(found) == len(texts) + 1
    for doc_id, (runs, collapsed) in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or "")
        expected = all_runs(words) if len(words) < 1000 else [(0, 3000, 1)]
        assert [tuple(r) for r in runs] == expected
        repeated = {n for start, length, period in expected for n in range(start + period, start + length)}
        assert collapsed == " ".join(w for n, w in enumerate(words) if n not in repeated)


def test_run_search_grows_with_the_words():
    words = [b"a", b"b"] * 40 + [b"a"]
    runs, left = periodic._search([words * 300, [b"x"] * 50_000])
    assert len(runs[0]) <= len(words) * 300 and runs[1] == [{"start": 0, "length": 50_000, "period": 1}] and left[1] == b"x"


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[n:n + size]), 42) for n in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 4, 9])
def test_fingerprint_groups(spark, distance, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 5)  # several blocks in a group
    draw = random.Random(distance)
    texts = list(TEXTS)
    for _ in range(12):
        words = [str(draw.randrange(500)) for _ in range(draw.randint(1, 400))]
        for _ in range(draw.randint(1, 12)):
            texts.append(" ".join(words))
            words = words[:] + [str(draw.randrange(9))] * draw.randint(0, 2)
    prints = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[m] for m in np.flatnonzero(np.bitwise_count(prints ^ p) <= distance)) for p in prints]
    got = simhash.fingerprint_groups(rows(spark, texts), distance).collect()
    assert sorted((r.doc_id, r.print % 2**64, r.component_id) for r in got) == sorted(
        [*zip(range(len(texts)), prints.tolist(), least), (0, int(prints[0]), least[0])])


def test_fingerprint_groups_of_few_rows(spark):
    without_id = spark.createDataFrame([(None, "a b"), (5, "a b"), (None, "c")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in simhash.fingerprint_groups(without_id, 0).collect()} == {(None, 5), (5, 5), (None, None)}
    assert simhash.fingerprint_groups(without_id.limit(0)).count() == 0


def test_thresholds_cover_the_distance_at_least_cost():
    draw = random.Random(1)
    for _ in range(50):
        costs = [[draw.random() for _ in range(5)] for _ in range(3)]
        options = [(a, b, c) for a in range(-1, 5) for b in range(-1, 5) for c in range(-1, 5) if a + b + c + 3 == 5]
        best = min(sum(own[t] for own, t in zip(costs, option) if t >= 0) for option in options)
        cost, thresholds = simhash.least_thresholds(costs, 4)
        assert cost == pytest.approx(best) and sum(t + 1 for t in thresholds) == 5


def test_fill_in_middle(spark):
    draw = random.Random(5)
    parts = ["a", "Zb", "é", "😀", "1", " ", "\n", "[", "{", "<", ">", "P", "<M", "你"]
    texts = [*TEXTS, *("".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(2000))]
    made = fill_middle.fill_in_middle(rows(spark, texts), plain_percent=5, suffix_first_percent=40)
    made = made.withColumn("restored", fill_middle.original_text(F.col("example"), F.col("form"))).collect()
    forms = set()
    assert len(made) == len(texts) + 1
    for r in made:
        text = texts[r.doc_id] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert r.restored == text and r.units == len(units)
        borders = np.cumsum([0, *map(len, units)])
        forms.add(r.form)
        if r.form == "plain":
            assert r.example == text and r.prefix_chars is None
            continue
        first, second = r.prefix_chars, r.prefix_chars + r.middle_chars
        assert first in borders and second in borders
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        assert r.example == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(rows(spark, texts).limit(0)).count() == 0
