"""Bringing the stored marts up to date when a batch of events has landed."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions import calendar, identity
from clickmart.operators import experiment_mart, incremental, marts, registry, staging
from clickmart.operators.staging import stage_section
from clickmart.plans.common import Tables, write_named
from clickmart.sources.materialize import materialized
from clickmart.sources.storage import ensure_checkpoint_dir
from clickmart.sources.tables import union_batches

#: What identifies a row of each mart.
MART_KEYS = {
    "mart_ab_test": ["experiment_id", "analysis_id"],
    "mart_realty_dashboard": ["event_date", *marts.DASHBOARD_DIMS],
    "mart_realty_retention": ["cohort_date", "days_since_cohort"],
}


def refresh_marts_from_new_batch(spark: SparkSession, base_dir: str, cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    """Work the events landed since ``cutoff`` into the three marts and report what changed.

    The marts as of the cutoff are stored once per version of the input and never overwritten, and
    each refreshed mart appears in one step. So a run that stops leaves whole marts, and the next
    one ends with the same. The active dates of each real-estate visitor are stored beside the
    marts as realty_user_dates: with them, retention needs no event older than the batch.
    """
    t, cut = Tables(spark, base_dir), F.lit(cutoff).cast("timestamp_ntz")
    events, experiments, enrolments = t.raw_events, t.experiments, t.experiment_assignments
    earlier, batch = events.where(F.col("ingested_at") < cut), events.where(F.col("ingested_at") >= cut)
    ensure_checkpoint_dir(spark)

    def before(name: str, build: Callable[[], DataFrame], key: list[str]) -> DataFrame:
        inputs = [os.path.join(base_dir, f"{n}.parquet") for n in ("raw_events", "experiments", "experiment_assignments")]
        return materialized(spark, f"{name}_before_{''.join(filter(str.isdigit, cutoff))}", inputs,
                            [experiment_mart, marts, staging, registry, identity, calendar, schemas], build, sort_by=key)

    users = before("realty_user_dates", lambda: marts.user_active_dates(stage_section(earlier, "realty")), ["analysis_id"])
    old = {name: before(name, build, MART_KEYS[name]) for name, build in {
        "mart_ab_test": lambda: experiment_mart.experiment_user_mart(earlier, experiments, enrolments),
        "mart_realty_dashboard": lambda: marts.daily_metrics_mart(stage_section(earlier, "realty")),
        "mart_realty_retention": lambda: marts.retention_from_users(users),
    }.items()}
    merged = incremental.merge_active_dates(users, stage_section(batch, "realty")).checkpoint()
    new = {
        "mart_ab_test": incremental.refresh_experiment_mart(old["mart_ab_test"], events, batch, experiments, enrolments),
        "mart_realty_dashboard": incremental.refresh_dashboard_mart(old["mart_realty_dashboard"], events, batch),
        "mart_realty_retention": incremental.refresh_retention_mart(old["mart_realty_retention"], merged),
    }
    stored = {name: write_named(mart, name, sort_by=MART_KEYS[name]) for name, mart in new.items()}
    # Last, since cohorts that visitors have left are known from their earlier dates only.
    write_named(merged.select(*users.columns), "realty_user_dates", sort_by=["analysis_id"])
    return union_batches(*[incremental.mart_changes(old[name], stored[name], key).select(F.lit(name).alias("table_name"), "*")
                           for name, key in MART_KEYS.items()])
