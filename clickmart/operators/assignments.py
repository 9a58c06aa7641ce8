"""Enrolment: stable hash assignment of visitors to arms, and audits of the assignments table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.hashing import pick_arm, salted_unit
from clickmart.functions.identity import analysis_id, is_missing, present
from clickmart.operators.experiment_mart import window_rows
from clickmart.operators.registry import small
from clickmart.operators.staging import attach_arms
from clickmart.schemas import TRACKABLE_USER_TYPES, ZERO_ID


def assign_variants(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Enrol every trackable visitor exposed in an experiment's window in one stable arm.

    The arm depends only on md5(experiment_id || ':' || analysis_id), never on other rows,
    so reruns and task retries give the same arm. assigned_at is the first exposure; ids
    come from the earliest exposure by (event_timestamp, event_id), missing ids as ZERO.
    """
    rows = window_rows(events.where(F.col("user_type").isin(*TRACKABLE_USER_TYPES)), experiments) \
        .withColumn("analysis_id", analysis_id()).where(F.col("analysis_id").isNotNull())
    first = rows.groupBy("experiment_id", "analysis_id").agg(
        F.min(F.struct("event_timestamp", "event_id", "user_id", "cookie_id")).alias("_f"))
    reg = small(experiments.select("experiment_id", "arms", "weights"))
    out = first.join(reg, "experiment_id")
    arm = pick_arm(salted_unit(F.col("experiment_id"), F.col("analysis_id")), F.col("arms"), F.col("weights"))
    zero = F.lit(ZERO_ID)
    return out.select(
        F.concat(F.lit("as-"), F.sha2(F.concat_ws(":", "experiment_id", "analysis_id"), 256)).alias("assignment_id"),
        "experiment_id", "analysis_id",
        F.coalesce(present("_f.user_id"), zero).alias("user_id"),
        F.coalesce(present("_f.cookie_id"), zero).alias("cookie_id"),
        arm.alias("experiment_group"),
        F.col("_f.event_timestamp").alias("assigned_at"),
    )


def assignment_conflicts(assignments: DataFrame) -> DataFrame:
    """Ids enrolled in two or more arms of the same experiment, and the arm attribution keeps."""
    ids = F.array(F.struct(F.lit("user_id").alias("id_kind"), F.col("user_id").alias("id")),
                  F.struct(F.lit("cookie_id").alias("id_kind"), F.col("cookie_id").alias("id")))
    long = assignments.select("experiment_id", "experiment_group", "assigned_at", "assignment_id", F.inline(ids)) \
        .where(~is_missing("id"))
    agg = long.groupBy("experiment_id", "id_kind", "id").agg(
        F.sort_array(F.collect_set("experiment_group")).alias("arms"),
        F.count("*").alias("n_assignments"),
        F.min_by("experiment_group", F.struct("assigned_at", "assignment_id")).alias("kept_arm"),
    )
    return agg.where(F.size("arms") >= 2)


def assignment_quality_report(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment: duplicate, re-enrolled, unknown-arm and out-of-window assignment rows."""
    reg = small(experiments.select("experiment_id", F.col("arms").alias("_arms"),
                                   F.col("start_at").alias("_s"), F.col("end_at").alias("_e"),
                                   F.lit(True).alias("_registered")))
    a = assignments.join(reg, "experiment_id", "left")
    known = F.coalesce(F.array_contains("_arms", F.col("experiment_group")), F.lit(False))
    outside = (F.col("assigned_at") < F.col("_s")) | (F.col("assigned_at") > F.col("_e"))
    base = a.groupBy("experiment_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~known).alias("n_unknown_arm"),
        F.when(F.max("_registered"), F.count_if(F.coalesce(outside, F.lit(False)))).alias("n_outside_window"),
    )
    distinct_rows = assignments.distinct().groupBy("experiment_id").agg(F.count("*").alias("n_distinct_rows"))
    reenrolled = (assignments.where(~is_missing("cookie_id"))
                  .groupBy("experiment_id", "cookie_id").agg(F.count_distinct("assignment_id").alias("_n"))
                  .where(F.col("_n") > 1).groupBy("experiment_id").agg(F.count("*").alias("n_reenrolled")))
    ids = assignments.select("experiment_id").union(experiments.select("experiment_id")).distinct()
    out = ids.join(base, "experiment_id", "left").join(distinct_rows, "experiment_id", "left") \
        .join(reenrolled, "experiment_id", "left")
    registered = small(experiments.select("experiment_id", F.lit(True).alias("_reg")))
    out = out.join(registered, "experiment_id", "left")
    z = F.lit(0)
    return out.select(
        "experiment_id",
        F.coalesce("n_rows", z).cast("bigint").alias("n_rows"),
        F.coalesce("n_distinct_rows", z).cast("bigint").alias("n_distinct_rows"),
        (F.coalesce("n_rows", z) - F.coalesce("n_distinct_rows", z)).cast("bigint").alias("n_duplicate_rows"),
        F.coalesce("n_reenrolled", z).cast("bigint").alias("n_reenrolled"),
        F.coalesce("n_unknown_arm", z).cast("bigint").alias("n_unknown_arm"),
        F.when(F.col("_reg"), F.coalesce("n_outside_window", z)).cast("bigint").alias("n_outside_window"),
    )


def cross_id_arm_conflicts(events: DataFrame, experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Window events whose account and cookie point to different arms, per experiment.

    Events are first reduced to (experiment, user_id, cookie_id) pairs with row counts, and
    arms are matched on the pairs.
    """
    rows = window_rows(events, experiments)
    pairs = rows.groupBy("experiment_id", "user_id", "cookie_id").agg(F.count("*").alias("n"))
    m = attach_arms(pairs, assignments).withColumn("analysis_id", analysis_id())
    matched = F.col("user_group").isNotNull() | F.col("cookie_group").isNotNull()
    conflict = F.col("user_group").isNotNull() & F.col("cookie_group").isNotNull() & \
        (F.col("user_group") != F.col("cookie_group"))
    agg = m.groupBy("experiment_id").agg(
        F.sum(F.when(matched, F.col("n")).otherwise(0)).alias("n_rows"),
        F.sum(F.when(conflict, F.col("n")).otherwise(0)).alias("n_conflict_rows"),
        F.count_distinct(F.when(conflict, F.col("analysis_id"))).alias("n_conflict_users"),
    )
    out = small(experiments.select("experiment_id")).join(agg, "experiment_id", "left").na.fill(
        0, ["n_rows", "n_conflict_rows", "n_conflict_users"])
    return out.select("experiment_id", F.col("n_rows").cast("bigint").alias("n_rows"),
                      F.col("n_conflict_rows").cast("bigint").alias("n_conflict_rows"),
                      F.col("n_conflict_users").cast("bigint").alias("n_conflict_users"),
                      F.try_divide(F.col("n_conflict_rows").cast("double"), F.col("n_rows").cast("double"))
                      .alias("conflict_share"))
