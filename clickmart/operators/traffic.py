"""Traffic and its users over time: weekly growth, daily alerts, heavy visitors, shared audiences."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.calendar import week_start
from clickmart.functions.identity import analysis_id
from clickmart.functions.stats import ratio
from clickmart.operators.common import join_null_safe
from clickmart.operators.kpis import trackable_user_days
from clickmart.schemas import SECTIONS

KPI_EVENTS = {"page_views": "page_view", "listing_clicks": "listing_click", "contacts": "contact_seller"}
#: log2 of a sketch's entries: estimates have a standard error of about 0.8 %.
AUDIENCE_LG_K = 14


def weekly_user_growth(events: DataFrame, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """Per section and week, from its first active one to its last: active, new, retained,
    returned and lost users.

    Each active week of a user is compared with their active week before it, so one shuffle by
    user suffices; those lost are last week's active users who weren't retained.
    """
    weeks = trackable_user_days(events, sections).select("section", "analysis_id", week_start("event_date").alias("week_start")).distinct()
    before = F.lag("week_start").over(Window.partitionBy("section", "analysis_id").orderBy("week_start"))
    gap = F.datediff("week_start", before)
    active = weeks.select("section", "week_start", gap.alias("gap")).groupBy("section", "week_start").agg(
        F.count("*").alias("active_users"), F.count_if(F.col("gap").isNull()).alias("new_users"),
        F.count_if(F.col("gap") == 7).alias("retained_users"), F.count_if(F.col("gap") > 7).alias("returned_users"))
    every = active.groupBy("section").agg(F.sequence(F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS")).alias("w"))
    grown = every.select("section", F.explode("w").alias("week_start")).join(active, ["section", "week_start"], "left").na.fill(0)
    last_week = F.lag("active_users", 1, 0).over(Window.partitionBy("section").orderBy("week_start"))
    return grown.withColumn("lost_users", last_week - F.col("retained_users"))


def kpi_anomaly_alerts(events: DataFrame, first_date: str, last_date: str, days: int = 28, limit: float = 3.0) -> DataFrame:
    """Per date, region and key figure: its value, the mean and spread of the ``days`` before, and
    an alert where it lies more than ``limit`` spreads off.

    Dates without events count 0, so a silent region raises an alert too. The first ``days``
    dates have nothing to be compared with.
    """
    rows = events.select(F.to_date("event_timestamp").alias("event_date"), "region", "event_type", analysis_id().alias("_user"))
    rows = rows.where(F.col("event_date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date")))
    per_user = rows.groupBy("event_date", "region", "_user").agg(*[F.count_if(F.col("event_type") == e).alias(k) for k, e in KPI_EVENTS.items()])
    daily = per_user.groupBy("event_date", "region").agg(F.count("_user").alias("users"), *[F.sum(k).alias(k) for k in KPI_EVENTS])
    dates = F.sequence(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    grid = daily.select("region").distinct().select(F.explode(dates).alias("event_date"), "region")
    metrics = ["users", *KPI_EVENTS]
    full = join_null_safe(grid, daily, ["event_date", "region"], "left").na.fill(0, metrics)
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])
    long = full.select("event_date", "region", F.inline(items))
    past = Window.partitionBy("region", "metric").orderBy("event_date").rowsBetween(-days, -1)
    value = F.col("value").cast("double")
    long = long.select("*", F.count("*").over(past).alias("_n"), F.sum(value).over(past).alias("_s"), F.sum(value * value).over(past).alias("_ss"))
    known = F.col("_n") == days
    # From whole sums, so that equal values have a spread of exactly 0.
    variance = (days * F.col("_ss") - F.col("_s") * F.col("_s")) / (days * (days - 1))
    long = long.select("event_date", "region", "metric", F.col("value").cast("bigint").alias("value"),
                       F.when(known, F.col("_s") / days).alias("expected"), F.when(known, F.sqrt(variance)).alias("spread"))
    score = F.try_divide(F.col("value") - F.col("expected"), F.col("spread"))
    return long.withColumn("score", score).withColumn("alert", F.coalesce(F.abs("score") > limit, F.lit(False)))


def heavy_candidates(events: DataFrame, share: float, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """(section, analysis_id) of a few visitors, among them all with more than ``share`` of a
    section's rows.

    A frequent-items sketch is kept in each task, so no events are shuffled. Its counts are off by
    at most 0.04 % of the rows, and fewer than 1 / share + 5 visitors can come close.
    """
    visits = events.where(F.col("section").isin(*sections)).select("section", analysis_id().alias("analysis_id"))
    most = F.expr(f"approx_top_k(analysis_id, {math.ceil(1 / share) + 5}, 10000)")
    return (visits.where(F.col("analysis_id").isNotNull()).groupBy("section").agg(most.alias("_most"))
            .select("section", F.explode("_most.item").alias("analysis_id")))


def daily_traffic_by_visitor(events: DataFrame, visitors: DataFrame, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """Rows, page views and clicks per section and date, for each of ``visitors`` (a few) and, with
    a NULL analysis_id, for all others together."""
    rows = events.where(F.col("section").isin(*sections)).select("section", F.to_date("event_timestamp").alias("event_date"), "event_type", analysis_id().alias("_id"))
    listed = F.broadcast(visitors.select(F.col("section").alias("_section"), "analysis_id"))
    rows = rows.join(listed, (F.col("section") == F.col("_section")) & (F.col("_id") == F.col("analysis_id")), "left")
    return rows.groupBy("section", "event_date", "analysis_id").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("event_type") == "page_view").alias("views"),
        F.count_if(F.col("event_type") == "listing_click").alias("clicks"))


def heavy_visitors(daily: DataFrame, share: float) -> DataFrame:
    """(section, analysis_id, n_rows, share) of visitors with more than ``share`` of a section's
    rows, from the traffic per date."""
    total = daily.groupBy("section").agg(F.sum("n_rows").alias("_all"))
    own = daily.where(F.col("analysis_id").isNotNull()).groupBy("section", "analysis_id").agg(F.sum("n_rows").alias("n_rows"))
    return (own.join(total, "section").withColumn("share", ratio("n_rows", "_all")).where(F.col("n_rows") > share * F.col("_all"))
            .select("section", "analysis_id", "n_rows", "share"))


def heavy_visitor_impact(daily: DataFrame, heavy: DataFrame) -> DataFrame:
    """Clicks per view per section and date, with and without the ``heavy`` visitors."""
    flagged = daily.join(heavy.select("section", "analysis_id", F.lit(True).alias("_heavy")), ["section", "analysis_id"], "left")
    is_heavy = F.coalesce("_heavy", F.lit(False))
    sums = flagged.groupBy("section", "event_date").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(F.when(is_heavy, F.col("n_rows")).otherwise(0)).alias("n_heavy_rows"),
        *[F.sum(c).alias(c) for c in ("views", "clicks")], *[F.sum(F.when(~is_heavy, F.col(c))).alias(f"clean_{c}") for c in ("views", "clicks")])
    return sums.select("section", "event_date", "n_rows", "n_heavy_rows", ratio("clicks", "views").alias("clicks_per_view"),
                       ratio("clean_clicks", "clean_views").alias("clicks_per_view_clean"))


def daily_audiences(events: DataFrame, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """A sketch of the distinct users per section and date. Sketches of any dates can be united and
    intersected, so periods are compared without reading events again."""
    users = trackable_user_days(events, sections)
    return users.groupBy("section", "event_date").agg(F.expr(f"theta_sketch_agg(analysis_id, {AUDIENCE_LG_K})").alias("users"))


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """Estimated users of every two weeks of a section, and of both, from stored sketches."""
    weeks = audiences.groupBy("section", week_start("event_date").alias("week")).agg(F.expr(f"theta_union_agg(users, {AUDIENCE_LG_K})").alias("users"))
    one = weeks.select("section", F.col("week").alias("week_a"), F.col("users").alias("_a"))
    other = weeks.select("section", F.col("week").alias("week_b"), F.col("users").alias("_b"))
    pairs = one.join(other, "section").where("week_a < week_b")
    count = lambda sketch: F.expr(f"cast(theta_sketch_estimate({sketch}) AS double)")
    pairs = pairs.select("section", "week_a", "week_b", count("_a").alias("users_a_est"), count("_b").alias("users_b_est"),
                         count("theta_intersection(_a, _b)").alias("both_est"))
    return pairs.withColumn("return_share_est", ratio("both_est", "users_a_est"))
