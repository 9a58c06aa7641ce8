"""Visits while they stream in: a visitor's events with no pause of over 30 minutes between them.

The stream keeps one state entry for each visitor and half hour of the clock: its first and last
event, which events there were, and what they led to. Entries are updated however late an event
comes, and a repeated or late delivery leads to the same entry in any order. Events of one half
hour always share a visit, and events more than one apart never do, so visits are chains of
neighbouring entries; that is far less to go through than the events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.identity import analysis_id
from clickmart.schemas import SECTIONS, TRACKABLE_USER_TYPES
from clickmart.streaming.counters import start_changelog
from clickmart.streaming.sources import read_latest, run_available

PAUSE_MINUTES = 30
_KEYS = ("section", "analysis_id", "half_hour")
_VISITOR = ("section", "analysis_id")


def half_hours(events: DataFrame) -> DataFrame:
    """One row per section, visitor and half hour with events of trackable visitors."""
    rows = (events.where(F.col("section").isin(*SECTIONS) & F.col("user_type").isin(*TRACKABLE_USER_TYPES))
            .withColumn("analysis_id", analysis_id()).where(F.col("analysis_id").isNotNull()))
    start = F.window("event_timestamp", f"{PAUSE_MINUTES} minutes")["start"]
    happened = lambda event_type: F.coalesce(F.bool_or(F.col("event_type") == event_type), F.lit(False))
    return rows.withColumn("half_hour", start).groupBy(*_KEYS).agg(
        F.min("event_timestamp").alias("first_at"), F.max("event_timestamp").alias("last_at"), F.collect_set(F.xxhash64("event_id")).alias("events"),
        happened("listing_click").alias("click"), happened("contact_seller").alias("contact"), F.max("ingested_at").alias("arrived_at"))


def visits_from_half_hours(entries: DataFrame) -> DataFrame:
    """One row per visit: its first and last event, number of events and outcome. ``ended`` tells
    whether anything has arrived more than the longest pause after it."""
    in_time = Window.partitionBy(*_VISITOR).orderBy("half_hour")
    starts = F.col("first_at") > F.lag("last_at").over(in_time) + F.make_dt_interval(mins=F.lit(PAUSE_MINUTES))
    numbered = entries.withColumn("_starts", starts).withColumn("_visit", F.sum(F.coalesce(F.col("_starts").cast("int"), F.lit(0))).over(in_time))
    visits = numbered.withColumn("event", F.explode("events")).groupBy(*_VISITOR, "_visit").agg(
        F.min("first_at").alias("visit_start"), F.max("last_at").alias("visit_end"), F.count_distinct("event").alias("n_events"),
        F.bool_or("click").alias("had_click"), F.bool_or("contact").alias("had_contact"))
    now = F.broadcast(entries.agg(F.max("arrived_at").alias("_now")))  # one row
    ended = F.coalesce(F.col("visit_end") + F.make_dt_interval(mins=F.lit(PAUSE_MINUTES)) < F.col("_now"), F.lit(False))
    return visits.join(now).select(*_VISITOR, "visit_start", "visit_end", "n_events", "had_click", "had_contact", ended.alias("ended"))


def run_visits(stream: DataFrame, out_dir: str, once: bool = True) -> DataFrame:
    """Bring the half hours up to date with all that has landed and return the current visits."""
    run_available([start_changelog(half_hours(stream), out_dir, "visits", once)])
    return visits_from_half_hours(read_latest(stream.sparkSession, os.path.join(out_dir, "changelog"), _KEYS))
