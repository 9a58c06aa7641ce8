"""De-duplication, sharding, packing and the pipeline, against plain versions of each."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickmart.llm import exact_dedup, packing, shards
from clickmart.llm.near_dedup import near_duplicates
from clickmart.llm.numbering import with_row_number


def table(spark, texts):
    """Documents with further columns whose names operators use inside."""
    return spark.createDataFrame([(n, t, "en", "made up", len(t or ""), 7) for n, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, set_key int")


def test_row_numbers(spark):
    keys = random.Random(1).sample(range(10_000), 3000)
    got = with_row_number(spark.createDataFrame([(k,) for k in keys], "k long"), ["k"]).collect()
    assert [r.row_number for r in sorted(got)] == list(range(3000))
    assert with_row_number(spark.range(0), ["id"]).count() == 0


def test_exact_copies_over_two_batches(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, f"file://{tmp_path}/index", buckets=4)
    first = table(spark, ["a", "b", "a", "", None, "A"])
    for _ in range(2):  # giving a batch again changes nothing
        got = sorted(exact_dedup.deduplicate(first, index).collect())
        assert [(r.keep_id, r.group_size, r.kept) for r in got] == [
            (2, 2, False), (1, 1, True), (2, 2, True), (4, 2, False), (4, 2, True), (5, 1, True)]
    later = table(spark, ["b", "c"]).withColumn("doc_id", F.col("doc_id") + 100)
    again = exact_dedup.DigestIndex(spark, f"file://{tmp_path}/index", buckets=4)
    assert [(r.keep_id, r.kept) for r in sorted(exact_dedup.deduplicate(later, again).collect())] == [(1, False), (101, True)]
    assert again.table().count() == 5
    assert exact_dedup.deduplicate(later.limit(0), again).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 64, 1000])
def test_permutation(size):
    numbers = np.arange(size)
    there = shards.permuted(numbers, size, seed=3)
    assert sorted(there) == list(numbers)
    assert (shards.permuted(there, size, seed=3, back=True) == numbers).all()


def test_shards_are_even(spark):
    got = shards.shard_rows(spark.range(1003), ["id"], 7, seed=1).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [143] * 5 + [144] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shard_rows(spark.range(0), ["id"], 7).count() == 0


def linked_groups(texts, percent):
    """Each document's smallest partner by links between full sets, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def test_near_duplicates(spark, monkeypatch):
    draw = random.Random(7)
    words = [f"w{n}" for n in range(400)]
    texts: list = ["", None, " ", "one two", "One  two", "one"]
    for _ in range(12):
        base = draw.choices(words, k=120)
        for _ in range(12):  # a chain of edits: its ends are no near copies of each other
            texts.append(" ".join(base))
            base[draw.randrange(120)] = draw.choice(words)
    for _ in range(2):
        got = sorted(near_duplicates(table(spark, texts), percent=85).collect())
        assert [(r.n_shingles, r.component_id) for r in got] == linked_groups(texts, 85)
        # Small blocks: groups are searched in pairs of blocks and must come out the same.
        monkeypatch.setattr("clickmart.llm.near_dedup.BLOCK_DOCS", 4)
        monkeypatch.setattr("clickmart.llm.near_dedup.BLOCK_RUNS", 500)
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_near_duplicates_at_a_low_threshold(spark):
    texts = []
    for n in range(300):  # pairs that share 72 of 120 runs of words
        words = [f"w{n}_{k}" for k in range(124)]
        texts += [" ".join(words[:100]), " ".join(words[:76] + words[100:])]
    got = sorted(near_duplicates(table(spark, texts), percent=60).collect())
    assert [r.component_id for r in got] == [n - n % 2 for n in range(600)]


def test_packing(spark):
    draw = random.Random(5)
    texts = [None, "", "a  b\n\nc\t", *("word " * draw.randint(1, 300) for _ in range(300))]
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack(packing.token_pieces(table(spark, texts), 128), 128).collect()
    sizes, sequences = Counter(), defaultdict(list)
    for r in got:
        sizes[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sizes == {n: len(coder.encode(t or "", add_special_tokens=False).ids) + 1 for n, t in enumerate(texts)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= 1.02 * sum(sizes.values()) / 128 + 1
    assert packing.pack(packing.token_pieces(table(spark, texts).limit(0), 128), 128).count() == 0


def test_repeated_rows_are_kept_once(spark, tmp_path):
    docs = table(spark, ["a", "b", "a", None]).unionByName(table(spark, ["c", "b"]))
    docs = docs.unionByName(docs.where("text = 'a'").withColumn("doc_id", F.lit(None).cast("long")))
    got = corpus_pipeline.without_copies(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == [(0, "c"), (1, "b"), (2, "a"), (3, "")]
    lost = docs.where("doc_id IS NULL")
    assert [(r.doc_id, r.text) for r in corpus_pipeline.without_copies(spark, lost, str(tmp_path)).collect()] == [(None, "a")]


def test_pipeline_without_languages(spark, tmp_path):
    texts = [None, "", "12 3!", "a first text", "ein zweiter Text", "мир", "你好", "x²"]
    docs = table(spark, texts).drop("set_key").withColumn("lang", F.lit(None).cast("string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {3, 4, 5, 6, 7}


def test_pipeline(spark, tmp_path):
    sentence = "the quick brown fox jumps over the lazy dog near the old stone bridge at noon"
    # A made-up address to mask.
    texts = [None, "123", sentence, sentence, sentence.upper(), "write to me@example.com soon", "an odd one out"]
    table(spark, texts).drop("set_key").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[2, 3, 4, 5, 6], [3, 4, 5, 6], [3, 5, 6], [3, 5, 6]]
    assert {r.text for r in docs.where("doc_id = 5").collect()} == {"write to <email> soon"}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {3, 5, 6}


def test_near_copies_without_an_id(spark):
    words = [str(n) for n in range(100)]
    texts = [" ".join([*words[:n], "new", *words[n:]]) for n in (0, 30, 60, 90)] + ["something else", "and more", None]
    docs = table(spark, texts).withColumn("doc_id", F.when(F.col("doc_id").isin(1, 2, 4), F.col("doc_id")))
    kept = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((r.text or "")[:9] for r in kept)[-2:] == ["and more", "something"] and len(kept) == 4


def test_pipeline_goes_on_after_the_last_finished_stage(spark, tmp_path, monkeypatch):
    table(spark, ["one text", "one text", "another one"]).drop("set_key").write.parquet(f"{tmp_path}/documents.parquet")
    whole = corpus_pipeline.run(spark, str(tmp_path)).count()
    stages, done = corpus_pipeline.STAGES, []

    def counted(name, stage, fails):
        def run(*args):
            done.append(name)
            if fails:
                raise RuntimeError("made up for the test")
            return stage(*args)
        return name, run

    for stopped in range(len(stages)):
        monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, n == stopped) for n, s in enumerate(stages)])
        with pytest.raises(RuntimeError):
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, False) for s in stages])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run").count() == whole
    assert done == [name for name, _ in stages for _ in range(2)]


def test_pipeline_over_an_empty_table(spark, tmp_path):
    table(spark, ["a"]).drop("set_key").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_exact_deduplication_leaves_no_table(spark, tmp_path):
    from clickmart.llm.queries import deduplicate_documents

    table(spark, ["a", "b", "a", None, "", "b " * 100_000]).write.parquet(f"{tmp_path}/documents.parquet")
    before = {t.name for t in spark.catalog.listTables()}
    decided = deduplicate_documents(spark, str(tmp_path))
    assert {t.name for t in spark.catalog.listTables()} == before
    assert sorted((r.doc_id, r.keep_id) for r in decided.collect()) == [(0, 2), (1, 1), (2, 2), (3, 4), (4, 4), (5, 5)]
    assert exact_dedup.DigestIndex(spark, f"{tmp_path}/large", texts=10**9).buckets == 334


def test_rows_sent_grow_with_a_group_of_near_copies(spark, monkeypatch):
    from clickmart.llm import near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK_RUNS", 1000)  # many blocks
    words, sent = [str(n) for n in range(200)], []
    search = near_dedup._search
    monkeypatch.setattr(near_dedup, "_search", lambda rows, value, link: sent.append(rows.count() if value == "text" else 0) or search(rows, value, link))
    for copies in (100, 400):
        # Made-up copies with one word changed, and three documents that are near some of these only.
        texts = [" ".join([*words[:n % 200], f"x{n}", *words[n % 200 + 1:]]) for n in range(copies)]
        texts += [" ".join([*words[12 * n + 9:], *(f"y{k}" for k in range(12))]) for n in (1, 2)] + ["something else"]
        got = near_duplicates(table(spark, texts), percent=85).collect()
        assert {r.component_id for r in got if r.doc_id < copies} == {0} and max(got).component_id == copies + 2
    assert sent[3] < 5 * max(sent[1], 100)
