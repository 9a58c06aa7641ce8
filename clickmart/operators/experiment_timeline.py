"""Readouts over time: exposure pace, the cumulative daily test, novelty by week and the
pre-period check. All start from the same kept visitor pairs as the user mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.calendar import seconds_between
from clickmart.functions.stats import chi2_sf, two_proportion_ztest
from clickmart.operators.experiment_mart import kept_pairs, user_rollup, visitor_pairs, window_rows
from clickmart.operators.registry import experiment_arms, small

WEEK_SECONDS = 7 * 86_400


def _arm_flags(users: DataFrame, experiments: DataFrame) -> DataFrame:
    reg = experiments.select("experiment_id", F.col("arms").alias("_x_arms"))
    return users.join(small(reg), "experiment_id").withColumn(
        "_c", F.col("experiment_group") == F.try_element_at("_x_arms", F.lit(1))).withColumn(
        "_t", F.col("experiment_group") == F.try_element_at("_x_arms", F.lit(2)))


def test_dates(experiments: DataFrame, name: str = "as_of_date") -> DataFrame:
    """Every date from the date of start_at to the date of end_at, per experiment."""
    return experiments.select(
        "experiment_id",
        F.explode(F.sequence(F.to_date("start_at"), F.to_date("end_at"))).alias(name))


def daily_experiment_exposure(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """New and cumulative exposed users per experiment, date and arm, with zero rows.

    ``users`` is the mart with ``first_seen_at``; a user's first day is the date of their
    earliest kept row.
    """
    new = users.groupBy("experiment_id", F.to_date("first_seen_at").alias("exposure_date"), "experiment_group") \
        .agg(F.count("*").alias("new_users"))
    grid = small(test_dates(experiments, "exposure_date").join(
        experiment_arms(experiments).select("experiment_id", "experiment_group"), "experiment_id"))
    full = grid.join(new, ["experiment_id", "exposure_date", "experiment_group"], "left") \
        .withColumn("new_users", F.coalesce("new_users", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("experiment_id", "experiment_group").orderBy("exposure_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Users first seen before the window's first date cannot exist (kept rows lie in it).
    return full.withColumn("cumulative_users", F.sum("new_users").over(w).cast("bigint"))


def cumulative_daily_readout(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """The click-rate z-test as it stood at the end of each test day.

    A user is in the readout of day d once their earliest kept row is before d + 1 day and
    counts as a clicker once their first kept click is; their arm never changes, because it
    comes from that earliest row. New users and new clickers are counted per day and summed
    cumulatively over the date grid.
    """
    u = _arm_flags(users, experiments)
    events = F.array(
        F.struct(F.to_date("first_seen_at").alias("d"), F.lit(1).alias("seen"), F.lit(0).alias("click")),
        F.struct(F.to_date("first_click_at").alias("d"), F.lit(0).alias("seen"), F.lit(1).alias("click")),
    )
    daily = (u.select("experiment_id", "_c", "_t", F.inline(events)).where(F.col("d").isNotNull())
             .groupBy("experiment_id", F.col("d").alias("as_of_date"))
             .agg(F.sum(F.when(F.col("_c"), F.col("seen")).otherwise(0)).alias("n_c"),
                  F.sum(F.when(F.col("_t"), F.col("seen")).otherwise(0)).alias("n_t"),
                  F.sum(F.when(F.col("_c"), F.col("click")).otherwise(0)).alias("k_c"),
                  F.sum(F.when(F.col("_t"), F.col("click")).otherwise(0)).alias("k_t")))
    grid = small(test_dates(experiments))
    full = grid.join(daily, ["experiment_id", "as_of_date"], "left").na.fill(0, ["n_c", "n_t", "k_c", "k_t"])
    w = Window.partitionBy("experiment_id").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = full.select("experiment_id", "as_of_date",
                      *[F.sum(c).over(w).alias(c) for c in ("n_c", "n_t", "k_c", "k_t")])
    t = two_proportion_ztest("k_t", "n_t", "k_c", "n_c")
    return cum.select(
        "experiment_id", "as_of_date",
        F.col("n_c").cast("bigint").alias("n_control"), F.col("n_t").cast("bigint").alias("n_treatment"),
        t["rate_control"].alias("rate_control"), t["rate_treatment"].alias("rate_treatment"),
        t["lift"].alias("lift"), t["z"].alias("z"), t["p_value"].alias("p_value"),
    )


def daily_srm_monitor(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """Sample-ratio chi-square of the arms as they stood at the end of each test day.

    A user counts from the date of their earliest kept row, under the arm the user mart
    gives them, so each day's counts are those of the cumulative readout. chi2 is summed
    over every registry arm against N times its planned weight (dof = arms - 1); NULL while
    nobody has been exposed. Catches an enrolment fault in the first days of a test.
    """
    exposure = daily_experiment_exposure(users, experiments)
    weights = small(experiment_arms(experiments).select("experiment_id", "experiment_group", "arm_pos", "weight"))
    cells = exposure.join(weights, ["experiment_id", "experiment_group"]) \
        .withColumn("_n", F.sum("cumulative_users").over(Window.partitionBy("experiment_id", "exposure_date")))
    expected = F.col("_n") * F.col("weight")
    agg = cells.groupBy("experiment_id", F.col("exposure_date").alias("as_of_date")).agg(
        F.sum(F.when(F.col("arm_pos") == 0, F.col("cumulative_users"))).cast("bigint").alias("n_control"),
        F.sum(F.when(F.col("arm_pos") == 1, F.col("cumulative_users"))).cast("bigint").alias("n_treatment"),
        F.max("_n").alias("_n"),
        F.sum(F.try_divide((F.col("cumulative_users") - expected) * (F.col("cumulative_users") - expected),
                           expected)).alias("_chi2"),
        (F.count("*") - 1).cast("int").alias("dof"))
    reg = small(experiments.select("experiment_id", "alpha"))
    out = agg.join(reg, "experiment_id").withColumn("chi2", F.when(F.col("_n") > 0, F.col("_chi2")))
    p = chi2_sf("chi2", "dof")
    return out.select("experiment_id", "as_of_date", "n_control", "n_treatment", "chi2", "dof",
                      p.alias("p_value"), F.coalesce(p < F.col("alpha"), F.lit(False)).alias("mismatch"))


def _week_index(ts: Column, start: Column) -> Column:
    return F.floor(seconds_between(start, ts) / F.lit(WEEK_SECONDS)).cast("int")


def novelty_check(events: DataFrame, experiments: DataFrame, assignments: DataFrame,
                  mart: DataFrame) -> DataFrame:
    """Click-rate lift per complete test week and the last week's lift minus week 0's.

    Week w is [start + 7w days, start + 7(w+1) days); only weeks ending at or before the
    window's end count. A user counts in each week with a kept row, under the arm the user
    mart gives them.
    """
    reg = experiments.select("experiment_id", "start_at", "end_at").withColumn(
        "n_weeks", F.floor(seconds_between(F.col("start_at"), F.col("end_at")) / F.lit(WEEK_SECONDS)).cast("int"))
    rows = window_rows(events, experiments).join(small(reg.select("experiment_id", F.col("start_at").alias("_s"),
                                                                     F.col("n_weeks").alias("_nw"))), "experiment_id")
    rows = rows.withColumn("week", _week_index(F.col("event_timestamp"), F.col("_s"))) \
        .where(F.col("week") < F.col("_nw")).drop("_s", "_nw")
    weekly = user_rollup(kept_pairs(visitor_pairs(rows, ["week"]), experiments, assignments), ["week"]) \
        .select("experiment_id", "analysis_id", "week", "had_click")
    arms = _arm_flags(mart.select("experiment_id", "analysis_id", "experiment_group"), experiments)
    joined = weekly.join(arms, ["experiment_id", "analysis_id"])
    agg = joined.groupBy("experiment_id", "week").agg(
        F.count_if(F.col("_c")).alias("n_c"), F.count_if(F.col("_t")).alias("n_t"),
        F.sum(F.when(F.col("_c"), F.col("had_click")).otherwise(0)).alias("k_c"),
        F.sum(F.when(F.col("_t"), F.col("had_click")).otherwise(0)).alias("k_t"))
    grid = small(reg.where(F.col("n_weeks") > 0).select(
        "experiment_id", "n_weeks", F.explode(F.sequence(F.lit(0), F.col("n_weeks") - 1)).alias("week")))
    full = grid.join(agg, ["experiment_id", "week"], "left").na.fill(0, ["n_c", "n_t", "k_c", "k_t"])
    t = two_proportion_ztest("k_t", "n_t", "k_c", "n_c")
    full = full.withColumn("lift", t["lift"]).withColumn("rate_control", t["rate_control"]) \
        .withColumn("rate_treatment", t["rate_treatment"])
    w = Window.partitionBy("experiment_id")
    last = F.max(F.when(F.col("week") == F.col("n_weeks") - 1, F.col("lift"))).over(w)
    first = F.max(F.when(F.col("week") == 0, F.col("lift"))).over(w)
    return full.select(
        "experiment_id", F.col("week").cast("int").alias("week"),
        F.col("n_c").cast("bigint").alias("n_control"), F.col("n_t").cast("bigint").alias("n_treatment"),
        "rate_control", "rate_treatment", "lift", (last - first).alias("lift_change"))


def pre_period_users(events: DataFrame, experiments: DataFrame, assignments: DataFrame,
                     days: int = 28) -> DataFrame:
    """The user mart over the ``days`` days before each experiment started, same attribution."""
    reg = experiments.withColumn("_pre_start", F.col("start_at") - F.expr(f"INTERVAL {int(days)} DAYS"))
    rows = window_rows(events, reg, start_col="_pre_start", end_col="start_at", closed_end=False)
    return user_rollup(kept_pairs(visitor_pairs(rows), experiments, assignments))


def pre_period_aa_check(pre_users: DataFrame, experiments: DataFrame) -> DataFrame:
    """Click rates of the arms before treatment began, z-tested like the readout."""
    u = _arm_flags(pre_users, experiments)
    agg = u.groupBy("experiment_id").agg(
        F.count_if(F.col("_c")).alias("n_c"), F.count_if(F.col("_t")).alias("n_t"),
        F.sum(F.when(F.col("_c"), F.col("had_click")).otherwise(0)).alias("k_c"),
        F.sum(F.when(F.col("_t"), F.col("had_click")).otherwise(0)).alias("k_t"))
    out = small(experiments.select("experiment_id", "alpha")).join(agg, "experiment_id", "left") \
        .na.fill(0, ["n_c", "n_t", "k_c", "k_t"])
    t = two_proportion_ztest("k_t", "n_t", "k_c", "n_c")
    return out.select(
        "experiment_id",
        F.col("n_c").cast("bigint").alias("n_control"), F.col("n_t").cast("bigint").alias("n_treatment"),
        t["rate_control"].alias("rate_control"), t["rate_treatment"].alias("rate_treatment"),
        t["lift"].alias("lift"), t["z"].alias("z"), t["p_value"].alias("p_value"),
        F.coalesce(t["p_value"] < F.col("alpha"), F.lit(False)).alias("significant"))
