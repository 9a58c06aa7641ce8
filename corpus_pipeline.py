"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and is written out before the next one starts. A
run that is given a folder goes on after the last stage that is finished there. All stages but the
last return documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import exact_dedup, language, packing, pii
from clickmart.llm.near_dedup import near_duplicates
from clickmart.llm.pii_lines import labelled_lines
from clickmart.llm.queries import SEQUENCE_TOKENS, documents
from clickmart.sources.storage import fresh_path, matching_paths


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: those without text or any letter. If no
    document with a letter is labelled, there are no languages to tell apart, and the others stay."""
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    return docs.where(language.identify(F.col("text"), model)["lang"] != language.UNKNOWN)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one row of each text, also where rows are repeated with the same doc_id."""
    index = exact_dedup.DigestIndex(spark, fresh_path(spark, "digest_index"), docs.count())
    kept = exact_dedup.deduplicate(docs, index).where("kept").select(F.struct("doc_id", "digest").alias("_copy"))
    index.forget()
    copies = docs.withColumn("_copy", F.struct("doc_id", exact_dedup.text_digest(F.col("text")).alias("digest")))
    return copies.join(kept, "_copy", "left_semi").dropDuplicates(["_copy"]).drop("_copy")


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its runs of five words. Documents
    without an id take part under a negative one made from their text."""
    named = docs.withColumn("_near_id", F.coalesce("doc_id", -1 - F.shiftrightunsigned(F.xxhash64("text"), 1)))
    groups = near_duplicates(named, percent=80, id_col="_near_id")
    return named.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias("_near_id")), "_near_id", "left_semi").drop("_near_id")


def without_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data in texts by its kind."""
    masked = docs.withColumn("text", pii.mask_personal_data(F.col("text"), pii.train(labelled_lines())))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every document, as tokens, in the training sequences."""
    return packing.pack(packing.token_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder.

    Each stage writes a folder in ``run_dir``, which all executors must reach, and is skipped if it
    was finished there before. Without ``run_dir`` a run starts anew, in a folder of its own.
    """
    docs, folder = documents(spark, base_dir), run_dir or fresh_path(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        # Each attempt writes a folder of its own, so what an interrupted one left is never read.
        attempts = os.path.join(folder, f"{number}_{name.replace(' ', '_')}")
        if not (done := matching_paths(spark, os.path.join(attempts, "*", "_SUCCESS"))):
            stage(spark, docs, base_dir).write.parquet(os.path.join(attempts, uuid.uuid4().hex))
            done = matching_paths(spark, os.path.join(attempts, "*", "_SUCCESS"))
        docs = spark.read.parquet(os.path.dirname(done[0][0]))
    return docs
