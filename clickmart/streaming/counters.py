"""Live counters over the raw-event stream, kept in checkpointed streaming state.

Aggregations run in update mode without a watermark, so a late event updates its own day
however late it arrives. Each micro-batch's updated groups are written to a changelog
folder; the current table is the latest row of each key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.identity import analysis_id
from clickmart.operators.experiment_mart import kept_pairs, window_rows
from clickmart.operators.marts import DASHBOARD_DIMS, event_counters
from clickmart.operators.staging import stage_section
from clickmart.schemas import EVENT_COUNTERS, SECTIONS, TRACKABLE_USER_TYPES
from clickmart.streaming.sources import changelog_writer, read_latest, run_available

SKETCH_LG_K = 14


def start_changelog(agg: DataFrame, out_dir: str, name: str, once: bool) -> StreamingQuery:
    """Start a query that writes each micro-batch's changed groups to the changelog."""
    w = (agg.writeStream.outputMode("update").foreachBatch(changelog_writer(os.path.join(out_dir, "changelog")))
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).queryName(name))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


def daily_dashboard_counts(stream: DataFrame) -> DataFrame:
    """Streaming per-day, per-slice event counters of the real-estate section."""
    realty = stage_section(stream, "realty")
    return realty.groupBy(F.to_date("event_timestamp").alias("event_date"), *DASHBOARD_DIMS).agg(*event_counters())


def run_daily_dashboard_counts(stream: DataFrame, out_dir: str, once: bool = True) -> DataFrame:
    """Bring the dashboard counters up to date and return the current table."""
    run_available([start_changelog(daily_dashboard_counts(stream), out_dir, "daily_dashboard_counts", once)])
    keys = ["event_date", *DASHBOARD_DIMS]
    out = read_latest(stream.sparkSession, os.path.join(out_dir, "changelog"), keys)
    return out.select(*keys, *[F.col(c).cast("bigint").alias(c) for c in EVENT_COUNTERS.values()])


def active_user_sketches(stream: DataFrame, sections=SECTIONS) -> DataFrame:
    """Streaming HLL sketch of trackable users per section and event date."""
    rows = (stream.where(F.col("section").isin(*sections) & F.col("user_type").isin(*TRACKABLE_USER_TYPES))
            .select("section", F.to_date("event_timestamp").alias("event_date"), analysis_id().alias("aid"))
            .where(F.col("aid").isNotNull()))
    return rows.groupBy("section", "event_date").agg(F.hll_sketch_agg("aid", SKETCH_LG_K).alias("sketch"))


def run_active_users_approx(stream: DataFrame, out_dir: str, once: bool = True) -> DataFrame:
    """Bring the DAU sketches up to date and return the estimates."""
    run_available([start_changelog(active_user_sketches(stream), out_dir, "active_users_approx", once)])
    out = read_latest(stream.sparkSession, os.path.join(out_dir, "changelog"), ["section", "event_date"])
    return out.select("section", "event_date", F.hll_sketch_estimate("sketch").cast("double").alias("dau_est"))


def visitor_counters(stream: DataFrame, experiments: DataFrame) -> DataFrame:
    """Streaming counters per experiment and pair of account and cookie in its window.

    Arms aren't needed to count, so the stream is reduced to visitors without any join.
    """
    et = F.col("event_type")
    return window_rows(stream, experiments).groupBy("experiment_id", "user_id", "cookie_id").agg(
        F.count_if(et == "page_view").alias("n_page_views"),
        F.count_if(et == "listing_click").alias("n_clicks"),
        F.count_if(et == "contact_seller").alias("n_contacts"))


def run_experiment_monitor(stream: DataFrame, experiments: DataFrame, assignments: DataFrame,
                           out_dir: str, once: bool = True) -> DataFrame:
    """Bring the counters up to date and return them per experiment and arm.

    The arms meet the counted visitors, one row each, not the events. Visitors without an
    account or a cookie get spread-out keys there, so they don't share a task.
    """
    run_available([start_changelog(visitor_counters(stream, experiments), out_dir, "experiment_monitor", once)])
    visitors = read_latest(stream.sparkSession, os.path.join(out_dir, "changelog"), ["experiment_id", "user_id", "cookie_id"])
    return kept_pairs(visitors, experiments, assignments).groupBy("experiment_id", "experiment_group").agg(
        F.countDistinct("analysis_id").cast("bigint").alias("n_users"),
        F.sum("n_page_views").cast("bigint").alias("n_page_views"),
        F.sum("n_clicks").cast("bigint").alias("n_clicks"),
        F.sum("n_contacts").cast("bigint").alias("n_contacts"))
