"""Real-estate dashboard and retention marts.

Retention shuffles the events once by user: each user's active dates are gathered into a
set (bounded by the number of days in the data), the cohort is its minimum, and the
offsets are exploded back out. The shared user-activity and cohort subplans of a
join-based formulation are never built twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.calendar import day_of_week, is_weekend, week_start
from clickmart.functions.identity import analysis_id
from clickmart.functions.stats import ratio
from clickmart.schemas import EVENT_COUNTERS, TRACKABLE_USER_TYPES, ZERO_ID

DASHBOARD_DIMS = ("category", "region", "device_type", "user_type")


def event_counters(event_type: str = "event_type") -> list[Column]:
    """count_if per event type, in dashboard order, counting repeated rows each time."""
    et = F.col(event_type)
    return [F.count_if(et == t).alias(name) for t, name in EVENT_COUNTERS.items()]


def daily_metrics_mart(events: DataFrame, dims: Sequence[str] = DASHBOARD_DIMS) -> DataFrame:
    """Per event date and dimension slice: exact unique users and seven event counts.

    Users are analysis_id with ZERO for rows without ids, so all anonymous rows of a slice
    count as one user. NULL is a value of its own in each dimension. n_unique_users is per
    slice and must never be summed across slices.
    """
    d = F.to_date("event_timestamp")
    rows = events.select(d.alias("event_date"), *dims, "event_type",
                         analysis_id("user_id", "cookie_id", fallback=ZERO_ID).alias("_aid"))
    agg = rows.groupBy("event_date", *dims).agg(
        F.count_distinct("_aid").alias("n_unique_users"), *event_counters())
    return agg.select("event_date", day_of_week("event_date").alias("day_of_week"),
                      is_weekend("event_date").alias("is_weekend"), *dims,
                      *[F.col(c).cast("bigint").alias(c) for c in ["n_unique_users", *EVENT_COUNTERS.values()]])


def trackable_activity(events: DataFrame) -> DataFrame:
    """(analysis_id, event_date) of trackable rows with an id; anonymous rows are left out."""
    return (events.where(F.col("user_type").isin(*TRACKABLE_USER_TYPES))
            .select(analysis_id().alias("analysis_id"), F.to_date("event_timestamp").alias("activity_date"))
            .where(F.col("analysis_id").isNotNull()))


def user_active_dates(events: DataFrame, extra: Sequence[Column] = (), carry: Sequence[str] = ()) -> DataFrame:
    """One row per trackable user: the set of active dates, the cohort date and ``extra``
    aggregates over the ``carry`` columns."""
    act = (events.where(F.col("user_type").isin(*TRACKABLE_USER_TYPES))
           .select(analysis_id().alias("analysis_id"), F.to_date("event_timestamp").alias("d"),
                   "event_timestamp", "event_id", *carry)
           .where(F.col("analysis_id").isNotNull()))
    users = act.groupBy("analysis_id").agg(F.collect_set("d").alias("dates"), *extra)
    return users.withColumn("cohort_date", F.array_min("dates"))


def retention_from_users(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (*by, cohort_date, days_since_cohort): active users, cohort size and their ratio."""
    offsets = users.select(*by, "cohort_date", F.explode("dates").alias("d")) \
        .withColumn("days_since_cohort", F.datediff("d", "cohort_date").cast("int"))
    active = offsets.groupBy(*by, "cohort_date", "days_since_cohort").agg(F.count("*").alias("n_active_users"))
    day0 = F.when(F.col("days_since_cohort") == 0, F.col("n_active_users"))
    out = active.withColumn("cohort_size", F.max(day0).over(Window.partitionBy(*by, "cohort_date")))
    return out.select(*by, "cohort_date", "days_since_cohort",
                      F.col("n_active_users").cast("bigint").alias("n_active_users"),
                      F.col("cohort_size").cast("bigint").alias("cohort_size"),
                      ratio("n_active_users", "cohort_size").alias("retention_rate"))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Per cohort date and day offset: users active on exactly that day, cohort size, ratio.

    Day 0 is always 1.0; offsets with nobody active have no row. Repeated rows change
    nothing. Every user of a cohort is active on day 0, so the cohort size is the day-0
    count and no second pass over the users is needed.
    """
    return retention_from_users(user_active_dates(events))


def retention_by_first(events: DataFrame, attribute: str) -> DataFrame:
    """Cohort retention split by ``attribute`` of each user's earliest row (NULL its own value).

    Ties on (event_timestamp, event_id) go to the least value, NULL first.
    """
    first = F.min_by(F.col(attribute), F.struct("event_timestamp", "event_id", F.col(attribute))).alias(attribute)
    return retention_from_users(user_active_dates(events, [first], [attribute]), [attribute])


def retention_by_device(events: DataFrame) -> DataFrame:
    """Cohort retention split by the device of each user's earliest row (NULL its own value)."""
    return retention_by_first(events, "device_type")


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Retention by week: cohorts by the Monday of the first visit, followed week by week."""
    users = user_active_dates(events).withColumn(
        "weeks", F.array_distinct(F.transform("dates", lambda d: week_start(d))))
    offsets = users.select(week_start(F.col("cohort_date")).alias("cohort_week"), F.explode("weeks").alias("w")) \
        .withColumn("weeks_since_cohort", (F.datediff("w", "cohort_week") / 7).cast("int"))
    active = offsets.groupBy("cohort_week", "weeks_since_cohort").agg(F.count("*").alias("n_active_users"))
    week0 = F.when(F.col("weeks_since_cohort") == 0, F.col("n_active_users"))
    out = active.withColumn("cohort_size", F.max(week0).over(Window.partitionBy("cohort_week")))
    return out.select("cohort_week", "weeks_since_cohort",
                      F.col("n_active_users").cast("bigint").alias("n_active_users"),
                      F.col("cohort_size").cast("bigint").alias("cohort_size"),
                      ratio("n_active_users", "cohort_size").alias("retention_rate"))
