"""The corpus operators over a folder's ``documents`` table, with production settings.

Each function reads every document in full and returns one row per document (or piece), with
digests that let two runs, or two implementations, be compared without shipping texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import bpe, exact_dedup, fill_middle, language, lm_score, packing, pii, shards, simhash
from clickmart.llm.near_dedup import near_duplicates
from clickmart.llm.pii_lines import labelled_lines
from clickmart.sources.storage import fresh_path

SHARDS = 24
SEQUENCE_TOKENS = 2048


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of a folder: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """A stable part, 0 to parts - 1, of each id, to hold documents out by."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subword ids of every document with an end id, and what they decode to, as digests."""
    coded = documents(spark, base_dir).select("doc_id", bpe.encode_and_decode(F.col("text"), end_id=True).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.text"), 256).alias("decoded_sha256"))


def deduplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for each text, against an index that starts empty."""
    docs = documents(spark, base_dir)
    index = exact_dedup.DigestIndex(spark, fresh_path(spark, "digest_index"), docs.count())
    decided = exact_dedup.deduplicate(docs, index)
    index.forget()
    return (decided.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into shards of equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, base_dir).select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                                             F.crc32(text).alias("text_crc32"))
    return shards.shard_rows(rows, ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from four fifths of them."""
    held_out = fold(5) == 1
    scores = lm_score.score_texts(documents(spark, base_dir), ~held_out, kind_col="lang")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    tagger = pii.train(labelled_lines())
    found = documents(spark, base_dir).select("doc_id", pii.find_personal_data(F.col("text"), tagger).alias("found"))
    base = F.filter("found", lambda s: s.by_pattern)
    count = lambda kind: F.size(F.filter("found", lambda s: s.by_pattern & (s.kind == kind))).cast("bigint").alias(f"n_{kind}")
    printed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(printed(base), 256).alias("base_sha256"), printed(F.col("found")).alias("spans"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs, held_out = documents(spark, base_dir), fold(3) == 1
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of five words."""
    groups = near_duplicates(documents(spark, base_dir), percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as tokens in as few sequences of 2048 as best-two-fit finds."""
    return packing.pack(packing.token_pieces(documents(spark, base_dir), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def group_similar_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over runs of four words differ in up to 4 bits."""
    groups = simhash.fingerprint_groups(documents(spark, base_dir), distance=4, words=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def fill_documents_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, and the text read back from it."""
    made = fill_middle.fill_in_middle(documents(spark, base_dir))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"),
                       F.sha2(fill_middle.original_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"))
