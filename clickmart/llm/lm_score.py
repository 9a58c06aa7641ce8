"""Language-model scores of whole texts: words as sums over all their subword segmentations.

The vocabulary is that of an existing subword model. Its pieces get their weights from the
distinct words of the training documents, re-estimated over all segmentations, and a word's
probability is that of all its segmentations together; a word seen in training is one more piece
of its own. Texts of one kind, such as a language, share their words, so each kind has weights of
its own, and a text's probability is the mean over the kinds: its own kind is never looked at. A
plain smoothed word model is scored beside it, to compare with.

Words are counted once for all documents, and each distinct word is scored once. The scores of
the frequent words, a bounded number, go to every task; the other words of each document meet
theirs in a join, in which no word can be hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.bpe import model_path
from clickmart.llm.lattice import log_weights, pieces
from clickmart.sources.storage import ensure_checkpoint_dir

#: A word of at most 64 bytes with at least this share of all words is frequent.
FREQUENT_SHARE = 2.0**-17
#: Bytes of text that are cut into words at once.
_BYTES_AT_ONCE = 2**24
_WORDS_AT_ONCE = 5000
#: The most frequent kinds of text have weights of their own; all texts together are one more kind.
MAX_KINDS = 15
#: How often the pieces' weights are re-estimated.
ESTIMATES = 3
#: Taken off the count of every seen word, for the words not seen.
DISCOUNT = 0.7
#: The weight of all texts' pieces in those of each kind, in pieces.
_SHARED_PIECES = 300
#: Stands for the end of a text among the words; no word is empty.
END = ""


def _words(texts: pa.Array) -> Iterator[tuple[int, int, pa.Array, np.ndarray, np.ndarray]]:
    """The words of texts between ASCII white space, A-Z in lower case, and an end for each text.

    Some texts come at once: the first, the one after the last, words that have no repeats, and for
    each word of these texts the number of its text, from the first, and its place among those words.
    """
    texts = pc.fill_null(texts, "")
    parts = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _BYTES_AT_ONCE
    borders = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
    for first, end in zip(borders, [*borders[1:], len(texts)]):
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(first, end - first)))
        found = lists.flatten().dictionary_encode()
        text = np.repeat(np.arange(end - first), pc.list_value_length(lists).to_numpy())
        place, words = found.indices.to_numpy(), found.dictionary
        # White space at the start or end of a text leaves an empty word beside it.
        if (empty := words.index(END).as_py()) >= 0:
            kept = np.flatnonzero(place != empty)
            text, place = text[kept], place[kept]
        else:
            empty, words = len(words), pa.concat_arrays([words, pa.array([END])])
        yield first, end, words, np.concatenate([text, np.arange(end - first)]), np.concatenate([place, np.full(end - first, empty)])


def _counted(docs: DataFrame, kinds: int) -> DataFrame:
    """word, times (in the training texts: in all, then of each kind) and everywhere, of documents
    (text, kind), where kind is 1 to ``kinds``, 0 for another kind and NULL outside training."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds_of = pc.fill_null(batch.column(1), -1).to_numpy()
            for first, end, words, text, place in _words(batch.column(0)):
                found, times = np.unique((kinds_of[first:end][text] + 1) * len(words) + place, return_counts=True)
                kind = found // len(words) - 1
                yield pa.RecordBatch.from_arrays([words.take(pa.array(found % len(words))), pa.array(kind, pa.int32(), mask=kind < 0), pa.array(times)],
                                                 names=["word", "kind", "times"])

    of = lambda which: F.sum(F.when(which, F.col("times")).otherwise(0))
    return (docs.select("text", "kind").mapInArrow(count, "word string, kind int, times bigint").groupBy("word")
            .agg(F.array(of(F.col("kind").isNotNull()), *[of(F.col("kind") == k + 1) for k in range(kinds)]).alias("times"),
                 F.sum("times").alias("everywhere")))


def _table(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _learned_weights(words: DataFrame, kinds: int, path: str | None) -> np.ndarray:
    """The log weights of the pieces, for all texts and each kind, from the distinct training words."""
    words = words.where((F.get("times", F.lit(0)) > 0) & (F.col("word") != END)).select("word", "times")

    def estimate(weights: Broadcast | None) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, total = pieces(model_path(path)), 0
            for batch in batches:
                found, seen = batch.column(0).to_pylist(), (_table(batch.column(1), kinds + 1) > 0).astype(float)
                if weights is None:
                    total = total + own.count_pieces(found, seen[:, 0])[:, :, None]
                for k in range(0, len(found) if weights else 0, _WORDS_AT_ONCE):
                    at = slice(k, k + _WORDS_AT_ONCE)
                    total = total + own.expected_pieces(found[at], seen[at], weights.value[:, :, :1])
            if not isinstance(total, int):
                total = total.reshape(-1, total.shape[2])
                at = np.flatnonzero(total[:, 0])
                yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, total[at].T)], names=["piece", *columns])

        columns = [f"n{k}" for k in range(kinds + 1 if weights else 1)]
        sums = (words.mapInArrow(count, ", ".join(["piece bigint", *[f"{c} double" for c in columns]]))
                .groupBy("piece").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
        counts = np.zeros((4 * pieces(model_path(path)).count, len(columns)))
        counts[sums["piece"].to_numpy(np.int64)] = sums[columns]
        every = counts[:, :1] + 0.1
        counts = np.hstack([every, counts[:, 1:] + _SHARED_PIECES * every / every.sum()])
        return log_weights(counts.reshape(4, -1, len(columns)), 0)

    weights = estimate(None)
    for _ in range(ESTIMATES):
        weights = estimate(words.sparkSession.sparkContext.broadcast(weights))
    return weights


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                path: str | None = None, kind_col: str | None = None) -> DataFrame:
    """Score all texts with models learned from those for which ``training`` holds.

    Returns one row per id: doc_id, n_tokens (words and one end), n_known (tokens that the
    training texts have), train_tokens, base_score (log10 probability under the smoothed word
    model) and score (under the subword lattice). A NULL text is empty; rows that share an id
    are scored as one. ``path`` names the vocabulary's model file and ``kind_col`` a column that
    tells the kinds of the training texts apart; those without a kind count for all texts only.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    named = F.col(kind_col).cast("string") if kind_col else F.lit(None).cast("string")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"), named.alias("named"))
    labels = [r.named for r in docs.where("training AND named IS NOT NULL").groupBy("named").count()
              .orderBy(F.desc("count"), "named").limit(MAX_KINDS).collect()] if kind_col else []
    kinds = len(labels)
    kind = F.coalesce(F.array_position(F.array(*map(F.lit, labels)).cast("array<string>"), F.col("named")), F.lit(0))
    counted = _counted(docs.select("text", F.when(F.col("training"), kind).cast("int").alias("kind")), kinds).checkpoint()
    times = [F.get("times", F.lit(k)) for k in range(kinds + 1)]
    is_word = F.col("word") != END
    total = counted.agg(F.sum("everywhere"), F.max(F.when(~is_word, times[0])), F.count_if(times[0] > 0),
                        *[F.sum(F.when(is_word, t)) for t in times], *[F.count_if(is_word & (t > 0)) for t in times]).first()
    everywhere, ends, distinct, *sizes = (int(x or 0) for x in total)
    seen, different = np.array(sizes[:kinds + 1], float), np.array(sizes[kinds + 1:], float)
    tokens = sizes[0] + ends
    weights = spark.sparkContext.broadcast(_learned_weights(counted, kinds, path))
    room = np.log10(tokens + 0.5 * (distinct + 1))
    # A token is the end of its text or else a word.
    ending = (ends + 0.5) / (tokens + 1)
    # The share of words that no training text of the kind has.
    new = np.where(seen > 0, DISCOUNT * different / np.maximum(seen, 1), 1.0)

    @F.arrow_udf("array<float>")
    def lattice(words: pa.Array, times: pa.Array) -> pa.Array:
        own, found = pieces(model_path(path)), words.to_pylist()
        logs = np.zeros((len(found), kinds + 1), np.float32)
        known = np.maximum(_table(times, kinds + 1) - DISCOUNT, 0) / np.maximum(seen, 1)
        for k in range(0, len(found), _WORDS_AT_ONCE):
            at = slice(k, k + _WORDS_AT_ONCE)
            with np.errstate(divide="ignore"):
                either = np.logaddexp(np.log(known[at]), own.log_probabilities(found[at], weights.value) + np.log(new))
            logs[at] = either / np.log(10) + np.log10(1 - ending)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * (kinds + 1), pa.int32()), pa.array(logs.ravel()))

    scored = counted.where(is_word).select(
        "word", "everywhere", (times[0] > 0).cast("bigint").alias("known"),
        (F.log10(times[0] + 0.5) - F.lit(float(room))).alias("base"), lattice("word", "times").alias("model")).checkpoint()
    rows = scored.where((F.col("everywhere") >= max(1, everywhere * FREQUENT_SHARE)) & (F.octet_length("word") <= 64)).drop("everywhere").toPandas()
    frequent = pa.array([END, *rows["word"]], pa.string())
    # Of each frequent word: one, whether it is known, and its scores. The last row is for the other words.
    scores = np.array([[1, ends > 0, np.log10(ends + 0.5) - room, *[np.log10(ending)] * (kinds + 1)],
                       *[[1, k, b, *m] for k, b, m in zip(rows["known"], rows["base"], rows["model"])], [0] * (kinds + 4)], float)
    shared = spark.sparkContext.broadcast((frequent, scores))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, scores = shared.value
        for batch in batches:
            for first, end, words, text, place in _words(batch.column(1)):
                known = pc.fill_null(pc.index_in(words, frequent), -1).to_numpy()
                own = np.stack([np.bincount(text, column[known][place], end - first) for column in scores.T], 1)
                rare = np.flatnonzero(known[place] < 0)
                found, times = np.unique(text[rare] * len(words) + place[rare], return_counts=True)
                doc_id = batch.column(0).slice(first, end - first)
                # No word has a blank: the rows with a text's sums meet no other in the join.
                word = pa.concat_arrays([words.take(pa.array(found % len(words))), pa.array([f" {n}" for n in doc_id], pa.string())])
                is_rare = np.arange(len(word)) < len(found)
                sums = pa.ListArray.from_arrays(pa.array(np.maximum(np.arange(len(word) + 1) - len(found), 0) * own.shape[1], pa.int32()),
                                                pa.array(own.ravel()), mask=pa.array(is_rare))
                yield pa.RecordBatch.from_arrays(
                    [doc_id.take(pa.array(np.concatenate([found // len(words), np.arange(end - first)]))), word,
                     pa.array(np.concatenate([times, np.zeros(end - first, np.int64)])), sums], names=["doc_id", "word", "times", "sums"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(split, f"doc_id {kind}, word string, times bigint, sums array<double>")
    parts = parts.join(scored.drop("everywhere"), "word", "left")
    whole = lambda k, rare: F.sum(F.coalesce(F.get("sums", F.lit(k)), rare))
    sums = parts.groupBy("doc_id").agg(
        whole(0, F.col("times").cast("double")).cast("bigint").alias("n_tokens"),
        whole(1, (F.col("times") * F.col("known")).cast("double")).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        whole(2, F.col("times") * F.col("base")).alias("base_score"),
        F.array(*[whole(3 + k, F.col("times") * F.get("model", F.lit(k)).cast("double")) for k in range(kinds + 1)]).alias("models"))
    best = F.array_max("models")
    others = F.aggregate("models", F.lit(0.0), lambda total, m: total + F.pow(F.lit(10.0), m - best))
    return sums.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score",
                       (best + F.log10(others / (kinds + 1))).alias("score"))
