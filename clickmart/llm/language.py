"""Language identification by unigram pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary; each language has its own piece
probabilities, counted in labelled texts. A text's probability under a language is that of its
words, each summed over all ways to cut it into pieces.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.bpe import model_path
from clickmart.llm.lattice import log_weights, pieces

UNKNOWN = "und"
CACHED_WORDS = 1_000_000
_COUNTED_WORDS = 300_000
_letters = re.compile(r"[^\W\d_]+").findall


def words_of(text: str | None) -> list[str]:
    """A text's runs of letters, and numerals such as ½ among them, in lower case."""
    return [w for w in _letters((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def has_letter(text: Column) -> Column:
    """Whether :func:`words_of` finds a word in a text; false for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order with their log piece weights (4, pieces, languages)."""

    languages: list[str]
    weights: np.ndarray
    path: str | None = None
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", path: str | None = None) -> LanguageModel:
    """Count pieces per language in all texts of ``docs`` that have a language.

    Only the sums, at most four for each piece and language, reach the driver. ``path`` names
    the vocabulary's model file.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model_path(path))
        sums: dict[str, np.ndarray] = {}
        words: dict[str, Counter] = defaultdict(Counter)

        def add() -> None:
            for lang, times in words.items():
                own = vocabulary.count_pieces(list(times), np.fromiter(times.values(), np.float64, len(times)))
                sums[lang] = sums.get(lang, 0) + own
            words.clear()

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                words[lang].update(words_of(text.as_py()))
                if len(words[lang]) > _COUNTED_WORDS:
                    add()
        add()
        for lang, own in sums.items():
            flat = own.ravel()
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(flat[at])],
                                             names=["lang", "piece", "times"])

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    sums = (labelled.mapInArrow(count, "lang string, piece bigint, times double")
            .groupBy("lang", "piece").agg(F.sum("times").alias("times")).toPandas())
    languages = sorted(sums["lang"].unique())
    size = pieces(model_path(path)).count
    counts = np.zeros((4 * size, len(languages)))
    counts[sums["piece"].to_numpy(np.int64), np.searchsorted(languages, sums["lang"].to_numpy(str)) if languages else []] = sums["times"]
    return LanguageModel(languages, log_weights(counts.reshape(4, size, len(languages))), path)


class _Scores(dict):
    """Numbers words as they come, and keeps the log probabilities of those numbered."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.new = model, []
        self.table = np.zeros((0, len(model.languages)))

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n

    def of(self, texts: list[str | None]) -> list[np.ndarray | None]:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.table = self.table[:0]
        numbers = [np.fromiter(map(self.__getitem__, words_of(t)), np.int64) for t in texts]
        own = pieces(model_path(self.model.path))
        self.table = np.concatenate([self.table, *[own.log_probabilities(self.new[k:k + 5000], self.model.weights)
                                                   for k in range(0, len(self.new), 5000)]])
        self.new = []
        return [self.table[n].sum(0) if len(n) else None for n in numbers]


_scores: dict[str, _Scores] = {}


def identify(text: Column, model: LanguageModel) -> Column:
    """struct<lang, score> of whole texts: the most likely language of ``model`` and its
    probability among them. Texts without a letter, or a model without languages, give ``und``
    and 0; of equally likely languages the first in alphabetical order counts."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        own = shared.value
        if own.key not in _scores:
            _scores.clear()
            _scores[own.key] = _Scores(own)
        langs, scores = [], []
        for k in range(0, len(texts), 1000):
            for logs in _scores[own.key].of(texts.slice(k, 1000).to_pylist()):
                if logs is None or not own.languages:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    best = int(logs.argmax())
                    langs.append(own.languages[best])
                    scores.append(float(1 / np.exp(logs - logs[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return predict(text)
