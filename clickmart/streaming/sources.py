"""Streaming readers and sinks shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.schemas import RAW_EVENTS
from clickmart.sources.storage import matching_paths

#: Input bytes of a micro-batch at most: large ones, so that a long backlog takes few.
MAX_BATCH_BYTES = 64 * 1024**3
#: Files are read however much older they are than the newest one: backfills keep old times.
MAX_FILE_AGE = "36500d"
#: A changelog is merged once this many micro-batches have been written since the last merge.
MERGE_AFTER = 50


def landed_raw_events(spark: SparkSession, landing_dir: str, table: str = "raw_events",
                      max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """raw_events files landing in ``landing_dir`` as a stream, with the declared schema.

    The events may be single files (``raw_events*.parquet``), a folder of part files or a
    folder partitioned by columns such as the section. The file source records every file it
    has read in the query's checkpoint, which is what lets a restarted query skip loaded
    files. A landing folder without any input raises a FileNotFoundError.
    """
    pattern = os.path.join(landing_dir, f"{table}*.parquet")
    found = matching_paths(spark, pattern)
    if not found:
        raise FileNotFoundError(f"no input matches {pattern}")
    # Only a plain folder path makes the file source look for partition columns.
    source = found[0][0] if len(found) == 1 and found[0][1] else pattern
    return (spark.readStream.schema(RAW_EVENTS).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
            .option("maxBytesPerTrigger", max_batch_bytes).parquet(source))


def run_available(queries: Sequence[StreamingQuery]) -> None:
    """Wait until each query has processed everything that was available when it started."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def changelog_writer(path: str, reduce: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function that writes each micro-batch's rows under its batch id.

    Rewriting a batch's own folder makes a retried batch idempotent. ``reduce`` is applied to
    the micro-batch first.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = reduce(batch) if reduce else batch
        rows.write.mode("overwrite").parquet(os.path.join(path, f"_batch={int(batch_id)}"))
    return write


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the complete ``_batch=`` folders in a folder."""
    done = matching_paths(spark, os.path.join(path, "_batch=*", "_SUCCESS"))
    return sorted(int(os.path.basename(os.path.dirname(p)).partition("=")[2]) for p, _ in done)


def read_changelog(spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame],
                   reduced: bool = False) -> DataFrame:
    """The current table of a changelog: ``reduce`` applied to all its rows, each with the
    number of its ``_batch``.

    After every ``MERGE_AFTER`` micro-batches the reduced rows are stored too, and later reads
    start from there, so reading takes no longer the more micro-batches there have been.
    ``reduced`` tells that each micro-batch was written reduced in the same way: a lone one is
    then the table already, and is returned as stored.
    """
    merged = os.path.join(path, "merged")
    last = max(_numbers(spark, merged), default=-1)
    new = [n for n in _numbers(spark, path) if n > last]

    def rows() -> DataFrame:
        parts = [(merged, [last])] if last >= 0 else []
        parts += [(path, new)] if new else []
        log = [spark.read.option("basePath", base).parquet(*[os.path.join(base, f"_batch={n}") for n in numbers])
               for base, numbers in parts]
        return log[0] if len(log) == 1 else log[0].unionByName(log[1])

    if len(new) >= MERGE_AFTER:
        reduce(rows()).write.mode("overwrite").parquet(os.path.join(merged, f"_batch={new[-1]}"))
        last, new = new[-1], []
    return rows() if reduced and len(new) + (last >= 0) == 1 else reduce(rows())


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key in a changelog written by :func:`changelog_writer`."""
    def latest(log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in (*keys, "_batch")]
        found = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
        return found.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    return read_changelog(spark, path, latest)
