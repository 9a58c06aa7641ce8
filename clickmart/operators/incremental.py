"""Incremental refresh of the marts from a newly landed batch of events.

Each refresh finds what the batch touches (dates, visitors or cohorts), computes that anew and
keeps the other rows of the old mart. Nothing is added to old counts, so working a batch in
again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.identity import analysis_id
from clickmart.operators.experiment_mart import MART_COLUMNS, kept_pairs, user_rollup, visitor_pairs, window_rows
from clickmart.operators.marts import DASHBOARD_DIMS, daily_metrics_mart, retention_from_users, user_active_dates
from clickmart.operators.registry import small
from clickmart.operators.staging import stage_section


def touched_dates(batch: DataFrame, section: str = "realty") -> DataFrame:
    """Event dates that have at least one row of ``section`` in the new batch."""
    return stage_section(batch, section).select(F.to_date("event_timestamp").alias("event_date")).distinct()


def rows_of_dates(events: DataFrame, dates: DataFrame) -> DataFrame:
    """The events on the given dates (event_date).

    Their span is a literal range that Parquet pushes down to skip row groups; within it a
    semi-join with the dates, at most one row for each day of the calendar, picks the rows.
    """
    first, last = dates.agg(F.min("event_date"), F.max("event_date")).first()
    if first is None:
        return events.where(F.lit(False))
    ts = F.col("event_timestamp")
    span = (ts >= F.expr(f"TIMESTAMP_NTZ '{first} 00:00:00'")) & (ts < F.expr(f"CAST(DATE '{last}' + 1 AS TIMESTAMP_NTZ)"))
    return events.where(span).join(small(dates), F.to_date("event_timestamp") == F.col("event_date"), "left_semi")


def refresh_daily_mart(target: str, all_events: DataFrame, batch: DataFrame, section: str = "realty") -> DataFrame:
    """Recompute the dates the batch touches from all rows and overwrite only those partitions.

    The write uses dynamic partition overwrite, so a touched date's old slices are replaced in
    full (slices that no longer exist disappear) and untouched dates keep their files. Returns
    the refreshed mart read back.
    """
    rows = rows_of_dates(stage_section(all_events, section), touched_dates(batch, section))
    fresh = daily_metrics_mart(rows)
    (fresh.repartition("event_date").sortWithinPartitions(*DASHBOARD_DIMS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(target))
    spark = all_events.sparkSession
    return spark.read.parquet(target).select(*fresh.columns)


def refresh_dashboard_mart(mart: DataFrame, all_events: DataFrame, batch: DataFrame, section: str = "realty") -> DataFrame:
    """The daily mart with the dates that the batch touches computed anew from all their rows."""
    dates = touched_dates(batch, section)
    fresh = daily_metrics_mart(rows_of_dates(stage_section(all_events, section), dates))
    return mart.join(dates, "event_date", "left_anti").select(*fresh.columns).unionByName(fresh)


def refresh_experiment_mart(mart: DataFrame, all_events: DataFrame, batch: DataFrame, experiments: DataFrame,
                            assignments: DataFrame) -> DataFrame:
    """The experiment mart with the users that the batch touches computed anew.

    All events in the windows are reduced to visitor pairs first; only the pairs of touched users
    then get their arms.
    """
    key = ["experiment_id", "analysis_id"]
    touched = (window_rows(batch, experiments).select("experiment_id", analysis_id().alias("analysis_id"))
               .where(F.col("analysis_id").isNotNull()).distinct())
    pairs = visitor_pairs(window_rows(all_events, experiments)).withColumn("analysis_id", analysis_id())
    own = pairs.join(touched, key, "left_semi").drop("analysis_id")
    fresh = user_rollup(kept_pairs(own, experiments, assignments)).select(*MART_COLUMNS)
    return mart.join(touched, key, "left_anti").select(*MART_COLUMNS).unionByName(fresh)


def merge_active_dates(users: DataFrame, batch: DataFrame) -> DataFrame:
    """The active dates of all users (analysis_id, dates, cohort_date) with those of the batch.

    ``old_cohort_date`` is the cohort before, NULL for new users, and ``touched`` tells whether
    the batch has rows of the user.
    """
    old = users.select("analysis_id", F.col("dates").alias("_old"), F.col("cohort_date").alias("old_cohort_date"))
    new = user_active_dates(batch).select("analysis_id", F.col("dates").alias("_new"))
    none = F.array().cast("array<date>")
    dates = F.array_union(F.coalesce("_old", none), F.coalesce("_new", none))
    return old.join(new, "analysis_id", "full").select(
        "analysis_id", dates.alias("dates"), F.array_min(dates).alias("cohort_date"), "old_cohort_date",
        F.col("_new").isNotNull().alias("touched"))


def refresh_retention_mart(mart: DataFrame, merged: DataFrame) -> DataFrame:
    """The retention mart with the touched cohorts computed anew from ``merge_active_dates``.

    A late event can move a user to an earlier cohort, which touches the one left as well.
    """
    cohorts = (merged.where("touched").select(F.explode(F.array("cohort_date", "old_cohort_date")).alias("cohort_date"))
               .where(F.col("cohort_date").isNotNull()).distinct())
    fresh = retention_from_users(merged.join(cohorts, "cohort_date", "left_semi"))
    return mart.join(cohorts, "cohort_date", "left_anti").select(*fresh.columns).unionByName(fresh)


def mart_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row that counts the rows of two versions of a mart, and the keys that were added,
    removed, or kept with other values. NULL is a key value and a value like any other."""
    values = F.struct(*[c for c in new.columns if c not in key])
    sides = old.select(*key, values.alias("_old"), F.lit(None).cast(new.select(values).schema[0].dataType).alias("_new")).unionByName(
        new.select(*key, F.lit(None).cast(old.select(values).schema[0].dataType).alias("_old"), values.alias("_new")))
    was, now = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    return sides.groupBy(*key).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")).agg(
        F.count_if(was).alias("n_before"), F.count_if(now).alias("n_after"), F.count_if(now & ~was).alias("n_added"),
        F.count_if(was & ~now).alias("n_removed"), F.count_if(was & now & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("n_changed"))
