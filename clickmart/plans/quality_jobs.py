"""Data-quality jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import quality
from clickmart.operators.identity_graph import stitch_identities as _stitch
from clickmart.plans.common import Tables, write_named


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys of the event, assignment and session tables."""
    t = Tables(spark, base_dir)
    return quality.check_unique({
        "raw_events": (t.raw_events, "event_id"),
        "experiment_assignments": (t.experiment_assignments, "assignment_id"),
        "sessions": (t.sessions, "session_id"),
    })


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of every column of the five tables."""
    t = Tables(spark, base_dir)
    return quality.check_not_null({
        "raw_events": t.raw_events,
        "experiment_assignments": t.experiment_assignments,
        "sessions": t.sessions,
        "experiments": t.experiments,
        "test_windows": t.test_windows,
    })


def identity_tier_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose ids and registration flag do not fit their user type."""
    return quality.identity_tier_check(Tables(spark, base_dir).raw_events)


def dedupe_raw_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event_id, the earliest-arrived copy, written as a table."""
    out = quality.dedupe_events(Tables(spark, base_dir).raw_events)
    return write_named(out, "raw_events_deduped")


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rows and the worst delay per section and event date."""
    return quality.late_arrival_report(Tables(spark, base_dir).raw_events)


def session_conversion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session-level click and contact conversion per section and device."""
    return quality.session_conversion_rates(Tables(spark, base_dir).sessions)


def stitch_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected identity clusters of accounts and cookies seen together."""
    return _stitch(Tables(spark, base_dir).raw_events)
