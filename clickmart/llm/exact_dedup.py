"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced to distinct
digests, matched to it by sort-merge joins that leave the index where it is, and what it lacks
is appended. Only digests are shuffled, never texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.sources.storage import ensure_checkpoint_dir


#: Digests in a bucket, about 128 MB; a small index still has buckets for several tasks.
DIGESTS_PER_BUCKET, LEAST_BUCKETS = 3_000_000, 16


class DigestIndex:
    """The digests seen so far, each with the id of the document that is kept for it.

    ``path`` is a folder that all executors reach; an index that is there is continued. Its
    buckets are fixed when it is made, by the number of ``texts`` that it will hold. The session's
    catalog knows the index as a table until :meth:`forget` is called; its files stay.
    """

    def __init__(self, spark: SparkSession, path: str, texts: int = 0, id_type: str = "bigint", buckets: int | None = None):
        self.spark, self.buckets = spark, buckets or max(LEAST_BUCKETS, -(-texts // DIGESTS_PER_BUCKET))
        self.name = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def forget(self) -> None:
        """Take the table out of the catalog. Results of :func:`deduplicate` stay valid."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def append(self, rows: DataFrame) -> None:
        (rows.select("digest", "keep_id").repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text's UTF-8 bytes; a NULL text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide which documents to keep, and add the kept ones to the index.

    Returns one row per row of ``docs``: doc_id, keep_id (the document that stays for this
    text: the one in the index or else the largest id), group_size (rows of ``docs`` with this
    text), kept and digest. The same documents can be given again, for example after a failure:
    the answer stays the same. Rows without an id are kept only if no copy has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digests = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")).checkpoint()
    texts = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append(texts.join(index.table().hint("merge"), "digest", "left_anti"))
    # Checkpointed, so that both sides of the join below are shuffled and a text with very many
    # copies can be split over tasks.
    kept = texts.drop("keep_id").join(index.table().hint("merge"), "digest").checkpoint()
    return digests.join(kept, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
