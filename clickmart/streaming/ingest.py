"""Loading landed raw-event files: validation, quarantine, optional de-duplication.

Both the batch loader and the continuous loader are Structured Streaming queries over the
landing folder. The file source's checkpoint records which files were read and the file
sink commits each micro-batch atomically, so a stop at any point followed by a restart
loads every file exactly once. Valid and invalid rows go to two sinks through two queries
with their own checkpoints.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickmart.operators.quality import dedupe_events, rejection_reason
from clickmart.schemas import RAW_EVENT_COLUMNS, RAW_EVENTS
from clickmart.streaming.sources import changelog_writer, read_changelog, run_available


def _start(df: DataFrame, path: str, checkpoint: str, name: str, once: bool) -> StreamingQuery:
    w = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).queryName(name))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def start_raw_event_loader(stream: DataFrame, events_path: str, quarantine_path: str, checkpoint_dir: str,
                           deduplicate: bool = False, once: bool = True,
                           name: str = "raw_events_loader") -> list[StreamingQuery]:
    """Start the loader queries; returns them so the caller can wait or stop.

    Valid rows are appended to ``events_path`` in the declared column order; rows failing
    validation go to ``quarantine_path`` with a ``reason``. With ``deduplicate`` only the
    earliest copy of each event_id in a micro-batch is written, to a changelog from which
    :func:`deduplicated_events` picks the earliest of all. So no state is kept, and the order
    in which copies land changes nothing.
    """
    reason = rejection_reason()
    valid = stream.where(reason.isNull()).select(*RAW_EVENT_COLUMNS)
    invalid = stream.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select(*RAW_EVENT_COLUMNS, "reason")
    if deduplicate:
        w = (valid.writeStream.foreachBatch(changelog_writer(events_path, dedupe_events))
             .option("checkpointLocation", os.path.join(checkpoint_dir, "events")).queryName(f"{name}_events"))
        loader = (w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")).start()
    else:
        loader = _start(valid, events_path, os.path.join(checkpoint_dir, "events"), f"{name}_events", once)
    return [loader, _start(invalid, quarantine_path, os.path.join(checkpoint_dir, "quarantine"),
                           f"{name}_quarantine", once)]


def deduplicated_events(spark: SparkSession, events_path: str) -> DataFrame:
    """One row per event_id loaded so far: the copy that arrived first."""
    found = read_changelog(spark, events_path, lambda log: dedupe_events(log.select(*RAW_EVENT_COLUMNS)), reduced=True)
    return found.select(*RAW_EVENT_COLUMNS)


def load_landed_raw_events(stream: DataFrame, out_dir: str, deduplicate: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load everything landed so far and return (events table, quarantine table).

    Running it again with the same ``out_dir`` resumes from the checkpoints there and loads
    only files that arrived since.
    """
    spark: SparkSession = stream.sparkSession
    events_path = os.path.join(out_dir, "events")
    quarantine_path = os.path.join(out_dir, "quarantine")
    run_available(start_raw_event_loader(stream, events_path, quarantine_path,
                                         os.path.join(out_dir, "_checkpoints"), deduplicate))
    q_schema = T.StructType(RAW_EVENTS.fields + [T.StructField("reason", T.StringType())])
    events = deduplicated_events(spark, events_path) if deduplicate \
        else spark.read.schema(RAW_EVENTS).parquet(events_path)
    quarantine = spark.read.schema(q_schema).parquet(quarantine_path)
    return events, quarantine
