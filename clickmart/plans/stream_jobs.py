"""Loading and streaming jobs over the raw-event landing folder.

``base_dir`` is the landing folder; the loaders pick up its ``raw_events*.parquet`` files and
folders. Outputs, checkpoints and stream state of a job have a lasting folder for each landing
folder under the shared checkpoint location, so the next run resumes there; ``out_dir`` names
another one.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.operators.staging import sessions_to_events
from clickmart.plans.common import Tables, write_named
from clickmart.schemas import EVENT_COLUMNS, RAW_EVENTS
from clickmart.sources.storage import ensure_checkpoint_dir, lasting_path, matching_paths
from clickmart.sources.tables import append_batch, union_batches
from clickmart.streaming import counters, visits
from clickmart.streaming.ingest import load_landed_raw_events
from clickmart.streaming.sources import landed_raw_events

#: Batches of the event history count from this date, forwards and backwards.
FIRST_BATCH, BATCH_DAYS = "2026-03-02", 10
#: Rows that are loaded before the next commit, unless one batch has more.
ROWS_PER_COMMIT = 2_000_000_000


def ingest_raw_event_batches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load landed raw-event files into the events table, quarantining invalid rows."""
    out = out_dir or lasting_path(spark, "ingest_raw_events", base_dir)
    events, _ = load_landed_raw_events(landed_raw_events(spark, base_dir), out)
    return events


def stream_ingest_raw_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously load raw events, keeping only the first arrival of each event_id."""
    out = out_dir or lasting_path(spark, "stream_ingest_raw_events", base_dir)
    events, _ = load_landed_raw_events(landed_raw_events(spark, base_dir), out, deduplicate=True)
    return events


def stream_daily_dashboard_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily real-estate counters kept current as events stream in."""
    out = out_dir or lasting_path(spark, "stream_daily_dashboard_counts", base_dir)
    return counters.run_daily_dashboard_counts(landed_raw_events(spark, base_dir), out)


def stream_active_users_approx(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming DAU estimates per section from mergeable sketches."""
    out = out_dir or lasting_path(spark, "stream_active_users_approx", base_dir)
    return counters.run_active_users_approx(landed_raw_events(spark, base_dir), out)


def stream_experiment_monitor(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              tables_dir: str | None = None) -> DataFrame:
    """Running per-arm counters for every experiment while events stream in.

    The registry and assignments are read from ``tables_dir`` (default: ``base_dir``).
    """
    folder = tables_dir or base_dir
    t = Tables(spark, folder)
    out = out_dir or lasting_path(spark, "stream_experiment_monitor", base_dir)
    return counters.run_experiment_monitor(landed_raw_events(spark, base_dir), t.experiments, t.experiment_assignments, out)


def stream_visits(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visits of all trackable visitors, kept current as events stream in.

    Every run writes the visits that have ended, with late events worked in, as the stored table
    visits; those still open are part of the result only.
    """
    out = out_dir or lasting_path(spark, "stream_visits", base_dir)
    ensure_checkpoint_dir(spark)
    found = visits.run_visits(landed_raw_events(spark, base_dir), out).checkpoint()
    write_named(found.where("ended").drop("ended"), "visits")
    return found.drop("ended")


def expand_sessions_to_events(spark: SparkSession, base_dir: str, events_path: str | None = None) -> DataFrame:
    """Expand flagged sessions into event rows, append them to an events table and return them.

    The table is ``events_path`` or a lasting one for ``base_dir``; every run appends its rows.
    """
    target = events_path or lasting_path(spark, "session_events", base_dir)
    schema = T.StructType([f for f in RAW_EVENTS.fields if f.name in EVENT_COLUMNS])
    events = sessions_to_events(Tables(spark, base_dir).sessions)
    append_batch(events, target, schema)
    return events.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_event_history(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       rows_per_commit: int = ROWS_PER_COMMIT) -> DataFrame:
    """Load delivered events and the events of flagged sessions in batches of ten days.

    Both feeds are united first. A batch is a partition of the events table, which appears in
    full or not at all and has a row for each united row, so the table itself records which
    batches are finished and from how many rows. Later runs skip a batch while the feeds, which
    only ever gain rows, have as many for it, and else load it again in full. Batches are
    committed in order, a large one alone and small ones together up to ``rows_per_commit``, so a
    run that stops keeps those it has finished.
    """
    target = out_dir or lasting_path(spark, "event_history", base_dir)
    tables = Tables(spark, base_dir)
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_EVENTS.fields if f.name in EVENT_COLUMNS]
    rows = union_batches(tables.raw_events.select(*columns), sessions_to_events(tables.sessions).select(*columns))
    days = F.datediff(F.to_date("event_timestamp"), F.lit(FIRST_BATCH).cast("date"))
    rows = rows.select(F.date_add(F.lit(FIRST_BATCH).cast("date"), (F.floor(days / BATCH_DAYS) * BATCH_DAYS).cast("int")).alias("batch_start"), "*")
    stored = {}
    if matching_paths(spark, os.path.join(target, "batch_start=*")):
        stored = _batch_sizes(spark.read.schema(rows.schema).parquet(target))
    missing = {batch: size for batch, size in _batch_sizes(rows).items() if stored.get(batch) != size}
    for batches in _commits(missing, rows_per_commit) or ([] if stored else [[]]):
        # The range of times lets the scan skip other batches.
        start, end = (F.lit(d).cast("timestamp_ntz") for d in (min(batches, default=None), max(batches, default=None)))
        own = rows.where(F.col("event_timestamp") >= start).where(F.col("event_timestamp") < end + F.make_dt_interval(F.lit(BATCH_DAYS)))
        (own.where(F.col("batch_start").isin(batches)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_start").parquet(target))
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def _batch_sizes(rows: DataFrame) -> dict[date, int]:
    """Rows of each batch; there is one for every ten days."""
    return {r.batch_start: r["count"] for r in rows.groupBy("batch_start").count().collect()}


def _commits(sizes: dict[date, int], rows_per_commit: int) -> list[list[date]]:
    """The batches in order, neighbours together as long as they have few enough rows."""
    commits, held = [], 0
    for batch, size in sorted(sizes.items()):
        if not commits or held + size > rows_per_commit:
            commits.append([])
            held = 0
        commits[-1].append(batch)
        held += size
    return commits
