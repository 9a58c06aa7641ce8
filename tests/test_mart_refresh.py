"""Marts refreshed from a batch equal those built from all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickmart.operators import incremental, marts
from clickmart.operators.experiment_mart import experiment_user_mart
from clickmart.operators.staging import stage_section
from clickmart.plans.common import Tables
from clickmart.plans.refresh_jobs import MART_KEYS, refresh_marts_from_new_batch
from clickmart.sources.storage import stored_table
from tests.conftest import data_dir


def built(t: Tables, events) -> dict:
    realty = stage_section(events, "realty")
    return {"mart_ab_test": experiment_user_mart(events, t.experiments, t.experiment_assignments),
            "mart_realty_dashboard": marts.daily_metrics_mart(realty), "mart_realty_retention": marts.cohort_retention(realty)}


def unchanged(old, new, name: str) -> bool:
    row = incremental.mart_changes(old, new, MART_KEYS[name]).first()
    return row.n_before == row.n_after > 0 and row.n_added == row.n_removed == row.n_changed == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_marts_equal_full_builds(spark, scale):
    base = data_dir(scale)
    first = refresh_marts_from_new_batch(spark, base).collect()
    assert all(r.n_after == r.n_before + r.n_added - r.n_removed for r in first)
    t = Tables(spark, base)
    for name, mart in built(t, t.raw_events).items():
        assert unchanged(mart, stored_table(spark, name), name)
    # A run after one that has finished, or stopped, ends with the same marts and report.
    assert sorted(refresh_marts_from_new_batch(spark, base).collect()) == sorted(first)


def test_working_a_batch_in_again_changes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    batch = t.raw_events.where(F.col("ingested_at") >= F.lit("2026-05-20").cast("timestamp_ntz"))
    full = built(t, t.raw_events)
    users = marts.user_active_dates(stage_section(t.raw_events, "realty"))
    merged = incremental.merge_active_dates(users, stage_section(batch, "realty"))
    again = {"mart_ab_test": incremental.refresh_experiment_mart(full["mart_ab_test"], t.raw_events, batch, t.experiments, t.experiment_assignments),
             "mart_realty_dashboard": incremental.refresh_dashboard_mart(full["mart_realty_dashboard"], t.raw_events, batch),
             "mart_realty_retention": incremental.refresh_retention_mart(full["mart_realty_retention"], merged)}
    assert all(unchanged(full[name], again[name], name) for name in full)


def test_late_event_moves_a_visitor_to_an_earlier_cohort(spark):
    rows = lambda *found: spark.createDataFrame(found, "event_id string, at string, user_type string, user_id string, cookie_id string") \
        .select("event_id", F.col("at").cast("timestamp_ntz").alias("event_timestamp"), "user_type", "user_id", "cookie_id")
    old = rows(("1", "2026-03-05 10:00:00", "registered", "a", None), ("2", "2026-03-09 10:00:00", "registered", "b", None))
    late = rows(("3", "2026-03-03 10:00:00", "registered", "a", None))
    merged = incremental.merge_active_dates(marts.user_active_dates(old), late)
    mart = incremental.refresh_retention_mart(marts.cohort_retention(old), merged)
    assert sorted((str(r.cohort_date), r.days_since_cohort, r.cohort_size) for r in mart.collect()) == [
        ("2026-03-03", 0, 1), ("2026-03-03", 2, 1), ("2026-03-09", 0, 1)]
