"""Chat formatting, subword ids, fingerprints, personal data and languages, on small rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from clickmart.llm import bpe, chat, language, lattice, lm_score, merkle, pii
from clickmart.llm.numbering import with_next_row
from clickmart.llm.pii_lines import labelled_lines
from clickmart.llm.queries import encode_documents

# Made-up texts with odd white space, control strings and letters of several scripts.
TEXTS = ["", " ", "\n\n  a", "The end.\nThe  end.", "<s> </s> ▁x", "é😀 你好 ıß", "a" * 5000, "<|end|> <\\|turn|> \\", "1 2  3   4", None]


def rows(spark, texts=TEXTS):
    """Texts with further columns whose names operators use inside."""
    return spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(texts)], "doc_id long, text string, word string, sums int")


def test_layouts_give_the_same_turns(spark):
    want = [("user", "Hi"), ("assistant", "Hello")]
    tables = [
        spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([(1, [("user", "Hi"), ("assistant", "Hello")])], "conv_id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", "Hi"), ("gpt", "Hello")])], "conv_id long, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, "Hi", "", "Hello", "more")], "conv_id long, instruction string, input string, output string, source string"),
        spark.createDataFrame([(1, "Hi", "Hello")], "conv_id long, prompt string, response string"),
    ]
    for table in tables:
        turns = chat.canonical_turns(table).orderBy("turn").collect()
        assert [(t.role, t.text) for t in turns] == want
        assert chat.fingerprint(chat.schema_paths(table.schema) - {"conv_id"}) in chat._BY_FINGERPRINT or "source" in table.columns
    with pytest.raises(ValueError, match="no known"):
        chat.canonical_turns(spark.range(1))


def test_records_of_mixed_layouts(spark):
    records = ['{"prompt": "Hi", "completion": "Hello"}', '{"messages": [{"role": "user", "content": null}], "id": 3}', "no json", None, '{"a": 1}']
    found = chat.canonical_turns_of_records(spark.createDataFrame(list(enumerate(records)), "id long, record string"), "id", "record")
    got = sorted((r.conversation, r.turn if r.turn is not None else -1, r.role, r.text) for r in found.collect())
    assert got == [(0, 0, "user", "Hi"), (0, 1, "assistant", "Hello"), (1, 0, "user", ""), (2, -1, None, None), (3, -1, None, None), (4, -1, None, None)]


def test_formatted_turns_read_back(spark):
    turns = [(c, n, ["user", "assistant", None, "<|end|>"][n % 4], t) for c in (1, 2) for n, t in enumerate(TEXTS)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(chat.canonical_turns(table))
    for c in (1, 2):
        text = "".join(r.formatted for r in formatted.where(F.col("conversation") == c).orderBy("turn").collect())
        assert chat.read_formatted(text) == [(r or "", t or "") for k, _, r, t in turns if k == c]
    learned = "".join(t or "" for k, _, r, t in turns if k == 1 and r == "assistant")
    digest = {r.conversation: r for r in chat.conversation_digests(formatted).collect()}[1]
    assert digest.n_turns == len(TEXTS) and digest.loss_chars == len(learned)
    assert digest.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert digest.turns_sha256 == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for k, _, r, t in turns if k == 1).encode()).hexdigest()
    assert chat.conversation_digests(formatted.limit(0)).count() == 0


def test_subword_ids_are_the_library_s(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=bpe.model_path())
    draw = random.Random(3)
    parts = ["a", "the", "in", " ", "  ", "s", "\n", "1", "é", "你", ".", "X", "'", "</", "\t", "▁"]
    texts = [*TEXTS, *("".join(draw.choices(parts, k=draw.randint(1, 15))) for _ in range(3000)), *(" " * n + "x" for n in range(40))]
    coded = rows(spark, texts).select("doc_id", bpe.encode(F.col("text"), end_id=True).alias("ids"))
    got = {r.doc_id: (r.ids, r.text) for r in coded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("text")).collect()}
    for n, text in enumerate(texts):
        ids = model.encode(text or "") + [model.eos_id()]
        assert got[n] == (ids, model.decode(ids))
    both = rows(spark, texts).select("doc_id", bpe.encode_and_decode(F.col("text"), end_id=True).alias("coded"))
    assert {r.doc_id: tuple(r.coded) for r in both.collect()} == got


def test_documents_are_encoded_once(spark, tmp_path, capsys):
    rows(spark).write.parquet(f"{tmp_path}/documents.parquet")
    encode_documents(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan


def test_fingerprints_locate_edits(spark):
    lines = [f"line {n} holds words of its own number {n * n}" for n in range(200)]
    edited = [*lines[:150], "an edit", *lines[151:]]
    texts = ["\n".join(lines), "\n".join(lines), "\n".join(edited), "", None, "other words entirely"]
    found = rows(spark, texts).select("doc_id", merkle.fingerprint(F.col("text")).alias("f")).collect()
    f = [r.f for r in sorted(found)]
    assert f[0] == f[1] != f[2] and f[3] == f[4]
    pairs = spark.createDataFrame([(f[0], f[2]), (f[0], f[5]), (f[3], f[4]), (f[3], f[0])], "a string, b string")
    near = [r[0] for r in pairs.select(merkle.likeness(F.col("a"), F.col("b"))).collect()]
    assert 0.95 < near[0] < 1 and near[1:] == [0, 1, 0]
    changed = [r[0] for r in pairs.select(merkle.changed_sections(F.col("a"), F.col("b"))).collect()]
    assert 1 <= len(changed[0]) <= 3 and changed[2] == []


def test_fingerprints_locate_edits_within_a_line(spark):
    words = [f"w{n * n}" for n in range(3000)]
    texts = [words, [*words[:5], "new", *words[5:]], [*words[:5], *words[6:]], ["new", *words]]
    found = rows(spark, [" ".join(t) for t in texts]).select("doc_id", merkle.fingerprint(F.col("text")).alias("f")).collect()
    f = [r.f for r in sorted(found)]
    pairs = spark.createDataFrame([(f[0], x) for x in f[1:]], "a string, b string")
    for near, changed in pairs.select(merkle.likeness(F.col("a"), F.col("b")), merkle.changed_sections(F.col("a"), F.col("b"))).collect():
        assert 0.97 < near < 1 and 1 <= len(changed) <= 3


@pytest.mark.parametrize("size", [0, 1, 2, 500])
def test_next_rows(spark, size):
    keys = [3 * n * n for n in range(size)]
    table = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string")
    got = {r.k: r.n for r in with_next_row(table, "k", {"n": "v"}).collect()}
    assert got == {k: str(keys[(n + 1) % size]) for n, k in enumerate(keys)}


def test_personal_data(spark):
    tagger = pii.train(labelled_lines())
    # Made-up addresses and numbers.
    texts = ["write to a.b@example.com.", "call +1 (415) 555-0132 or (212) 555-0199", "4111 1111 1111 1111 but not 4111 1111 1111 1112",
             "10.0.0.1 and 10.0.0.999", "1" * 20000, "no data, 3 times", "", None]
    found = rows(spark, texts).select("doc_id", pii.find_personal_data(F.col("text"), tagger).alias("s"), pii.mask_personal_data(F.col("text"), tagger).alias("m"))
    got = sorted(found.collect())
    kinds = [[s.kind for s in r.s] for r in got]
    assert kinds == [["email"], ["phone", "phone"], ["card"], ["ip"], [], [], [], []]
    assert [s.by_pattern for s in got[1].s] == [True, False]
    assert [r.m for r in got][:2] == ["write to <email>.", "call <phone> or <phone>"] and got[7].m is None


# Made-up numbers in formats and sentences that the tagger wasn't trained on.
UNSEEN_LINES = """\
call 415.555.0134 now
tel 020 7946 0018 please
phone 4155550134
mobile 0151 5550 1234 works
free call 1-800-555-0199 today
card 5500.0055.5555.5559 expired
Ring 0161 496 0753 after work
fax (030) 5550 1234
the phone is 2125550136
tel: 212 555 0187
!serial number 4155550177 is worn off
!order no 3035550142
!invoice 415 555 0134
!we sold 4155550134 units
!version 415.555.0134
!id 0151 5550 1234
!the code 415-555-0134 is wrong
!part 555.010.4455 fits"""


def test_tagger_on_unseen_lines():
    tagger = pii.train(labelled_lines())
    right = found = wanted = 0
    for line in UNSEEN_LINES.splitlines():
        text = line.lstrip("!")
        number = None if line[0] == "!" else re.search(r"[(\d][\d .()-]*\d", text).span()
        got = [(a, b) for _, a, b, by_pattern in pii.all_spans([text], tagger)[0] if not by_pattern]
        right, found, wanted = right + (number in got), found + len(got), wanted + (number is not None)
    assert right / wanted >= 0.9 and right / found >= 0.9


def test_best_labels_are_the_best_of_all():
    draw = np.random.default_rng(3)
    for size in (1, 2, 4):
        tagger, scores = pii.Tagger({}, np.zeros((0, 5)), draw.normal(size=(5, 5))), draw.normal(size=(size, 5))
        value = lambda path: sum(scores[k, x] for k, x in enumerate(path)) + sum(tagger.moves[x, y] for x, y in zip(path, path[1:]))
        assert tuple(tagger.labels([scores])[0]) == max(itertools.product(range(5), repeat=size), key=value)


def test_patterns_equal_plain_searches():
    draw = random.Random(8)
    parts = ["a@b.de", "@", ".", "-", " ", "+", "1", "10", "255", "300", "4111 1111 1111 1111", "+49 (30) 5550-1234", "x_y", "é", "4222222222222", "10.0.0.1"]
    digits = lambda t: re.sub("[^0-9]", "", t)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 9)))
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
        found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and pii.luhn(digits(m[0]))]
        found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
        assert pii.pattern_spans(text) == sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_lattice_sums_all_segmentations():
    own = lattice.pieces(bpe.model_path())
    words = ["there", "the", "x", "é😀", "in"]
    counts = own.count_pieces(words, [1.0, 5, 1, 1, 3])
    weights = lattice.log_weights(counts[:, :, None])

    def ways(word, at=0):
        if at == len(word):
            return 1.0
        total = 0.0
        for end in range(at + 1, len(word) + 1):
            place = (lattice.WHOLE if end == len(word) else lattice.FIRST) if at == 0 else (lattice.LAST if end == len(word) else lattice.INNER)
            piece = own.automaton.get(word[at:end], None)
            if piece is not None:
                total += 2.718281828459045 ** weights[place, piece, 0] * ways(word, end)
            elif end == at + 1:
                ids = own.byte[list(word[at].encode())]
                total += 2.718281828459045 ** (weights[lattice.INNER, ids[:-1], 0].sum() + weights[place, ids[-1], 0]) * ways(word, end)
        return total

    got = own.log_probabilities(words, weights)[:, 0]
    for word, log in zip(words, got):
        assert 2.718281828459045 ** log == pytest.approx(ways("▁" + word), rel=1e-9)


def test_expected_pieces_are_those_of_all_segmentations():
    own = lattice.pieces(bpe.model_path())
    words = ["there", "x", "é😀", "in"]
    times = np.array([[2.0, 0], [1, 1], [3, 1], [0, 5]])
    weights = lattice.log_weights(own.count_pieces([*words, "the"], np.ones(5))[:, :, None])

    def cuts(word, at=0):
        """Each segmentation: its log weight and its (place, piece) pairs."""
        if at == len(word):
            yield 0.0, []
        for end in range(at + 1, len(word) + 1):
            place = (lattice.WHOLE if end == len(word) else lattice.FIRST) if at == 0 else (lattice.LAST if end == len(word) else lattice.INNER)
            piece = own.automaton.get(word[at:end], None)
            if piece is None and end > at + 1:
                continue
            spelt = own.byte[list(word[at].encode())]
            step = [(place, piece)] if piece is not None else [*[(lattice.INNER, i) for i in spelt[:-1]], (place, spelt[-1])]
            for log, rest in cuts(word, end):
                yield log + sum(weights[p, i, 0] for p, i in step), step + rest

    expected = np.zeros((4, own.count, 2))
    for word, often in zip(words, times):
        found = [(np.exp(log), steps) for log, steps in cuts("▁" + word)]
        for share, steps in found:
            for place, piece in steps:
                expected[place, piece] += often * share / sum(s for s, _ in found)
    assert np.allclose(own.expected_pieces(words, times, weights), expected)


def test_ordinary_words_need_no_log_space(monkeypatch):
    own = lattice.pieces(bpe.model_path())
    # The last two are made up: too unlikely for a float, and spelt as bytes.
    words = ["there", "the", "é😀", "there" * 60, "😀🤖" * 40]
    weights = lattice.log_weights(own.count_pieces(words, np.ones(5))[:, :, None])
    got, pieces = own.log_probabilities(words, weights), own.expected_pieces(words, np.ones((5, 1)), weights)
    monkeypatch.setattr(lattice, "_RANGE", -1)
    assert np.isfinite(got).all() and np.allclose(own.log_probabilities(words, weights), got)
    assert np.allclose(own.expected_pieces(words, np.ones((5, 1)), weights), pieces)
    monkeypatch.undo()
    monkeypatch.setattr(np, "logaddexp", None)
    assert np.array_equal(own.log_probabilities(words[:3], weights), got[:3])


def test_words_of_many_texts_at_once(monkeypatch):
    # Made-up texts with all kinds of white space; \x1c and the no-break space don't part words.
    texts = ["The cat the", None, "", " \t", "\x0bÉ é\r\n", "a" * 50, "x\x1cy\u00a0z X"]
    plain = [sorted([*(w.decode() for w in (t or "").encode().lower().split()), ""]) for t in texts]
    for size in (1, 20, 2**24):
        monkeypatch.setattr(lm_score, "_BYTES_AT_ONCE", size)
        got = [[] for _ in texts]
        for first, _, words, text, place in lm_score._words(pa.array(texts)):
            for n, w in zip(text, words.take(pa.array(place)).to_pylist()):
                got[first + n].append(w)
        assert [*map(sorted, got)] == plain


def test_languages(spark):
    # Made-up sentences in two languages.
    english, german = "the house and the garden with the trees", "das haus und der garten mit den bäumen"
    table = spark.createDataFrame([(n, [english, german][n % 2], ["en", "de"][n % 2]) for n in range(20)] + [(20, None, "en"), (21, "the", None)],
                                  "doc_id long, text string, lang string")
    model = language.learn_languages(table)
    assert model.languages == ["de", "en"]
    asked = rows(spark, ["the trees and the house", "der garten", "", None, "123 !", "😀", "½ ②"])
    got = [r.p for r in sorted(asked.select("doc_id", language.identify(F.col("text"), model).alias("p")).collect())]
    assert [p.lang for p in got] == ["en", "de", "und", "und", "und", "und", "und"] and got[0].score > 0.9
    nothing = language.learn_languages(table.limit(0))
    assert {r[0] for r in asked.select(language.identify(F.col("text"), nothing)["lang"]).collect()} == {"und"}


def test_held_out_languages(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.learn_languages(docs.where(~held))
    right = docs.where(held & (F.length("text") > 30)).select((language.identify(F.col("text"), model)["lang"] == F.col("lang")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.97


def test_word_scores(spark):
    from collections import Counter
    from math import log10

    texts = ["The cat", "the  dog\tthe", "É é", "", None, "unseen cat"]
    got = {r.doc_id: r for r in lm_score.score_texts(rows(spark, texts), F.col("doc_id") != 5).collect()}
    words = [[*(t or "").encode().lower().decode().split(), ""] for t in texts]
    seen = Counter(w for own in words[:5] for w in own)
    total = sum(seen.values())
    for n, own in enumerate(words):
        assert (got[n].n_tokens, got[n].n_known, got[n].train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert got[n].base_score == pytest.approx(sum(log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own))
        assert got[n].score < 0
    assert lm_score.score_texts(rows(spark, texts).limit(0), F.lit(True)).count() == 0


def test_held_out_texts_are_likelier_than_under_the_word_model(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = lm_score.score_texts(docs, ~held, kind_col="lang").where(held)
    found = scores.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert found[0] > found[1]


def test_a_text_s_score_is_the_mean_over_kinds(spark):
    # Made-up texts of two kinds; one has none, and a repeated row counts twice.
    docs = spark.createDataFrame([(1, "aa bb aa", "x"), (2, "cc dd", "y"), (3, "aa", None), (4, "aa bb", None), (4, "aa bb", None), (5, "w" * 100_000, "y")],
                                 "doc_id int, text string, kind string")
    got = {r.doc_id: r for r in lm_score.score_texts(docs, F.col("doc_id") < 4, kind_col="kind").collect()}
    assert got[4].n_tokens == 6 and all(r.score < 0 for r in got.values())
    ending = 3.5 / 10
    # Each kind has seen "aa" 2 of 3, 0 of 2 and (all texts) 3 of 6 times; new words' pieces add little.
    likely = sum(ending * (1 - ending) * max(n - lm_score.DISCOUNT, 0) / size for n, size in ((2, 3), (0, 2), (3, 6))) / 3
    assert likely < 10 ** got[3].score < 1.5 * likely
