"""Dashboard KPIs: active users, retention checkpoints, funnel, visit distribution, drilldown,
and sketch-based estimates for tables too large for exact distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.calendar import day_of_week, week_start
from clickmart.functions.identity import analysis_id
from clickmart.functions.stats import ratio
from clickmart.operators.marts import DASHBOARD_DIMS, event_counters
from clickmart.schemas import SECTIONS, TRACKABLE_USER_TYPES, ZERO_ID

# log2 of the number of HLL buckets: relative standard error about 1.04 / 2^(14/2) = 0.8%.
SKETCH_LG_K = 14


def trackable_user_days(events: DataFrame, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """(section, event_date, analysis_id) of trackable rows of the given sections, with an id."""
    return (events.where(F.col("section").isin(*sections) & F.col("user_type").isin(*TRACKABLE_USER_TYPES))
            .select("section", F.to_date("event_timestamp").alias("event_date"), analysis_id().alias("analysis_id"))
            .where(F.col("analysis_id").isNotNull()))


def active_users(events: DataFrame, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """DAU, calendar-month MAU and DAU/MAU per section and date, over trackable visitors.

    Distinct users are recounted per day and per whole month from the deduplicated
    user-days, never summed from days.
    """
    days = trackable_user_days(events, sections).distinct()
    dau = days.groupBy("section", "event_date").agg(F.count("*").alias("dau"))
    months = days.select("section", F.trunc("event_date", "month").alias("month"), "analysis_id").distinct() \
        .groupBy("section", "month").agg(F.count("*").alias("mau"))
    out = dau.withColumn("month", F.trunc("event_date", "month")).join(months, ["section", "month"])
    return out.select("section", "event_date", F.col("dau").cast("bigint").alias("dau"),
                      F.col("mau").cast("bigint").alias("mau"), ratio("dau", "mau").alias("dau_mau"))


def approx_active_users(events: DataFrame, sections: Sequence[str] = SECTIONS, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Sketch estimates of DAU and calendar-month MAU.

    One HLL sketch per (section, date) is built with partial aggregation, so user ids are
    never shuffled; the month's estimate is the union of its daily sketches and is the
    same on every date of the month.
    """
    days = trackable_user_days(events, sections)
    daily = days.groupBy("section", "event_date").agg(F.hll_sketch_agg("analysis_id", lg_k).alias("sk"))
    monthly = daily.groupBy("section", F.trunc("event_date", "month").alias("month")).agg(
        F.hll_union_agg("sk").alias("msk"))
    out = daily.withColumn("month", F.trunc("event_date", "month")).join(monthly, ["section", "month"])
    dau = F.hll_sketch_estimate("sk").cast("double")
    mau = F.hll_sketch_estimate("msk").cast("double")
    return out.select("section", "event_date", dau.alias("dau_est"), mau.alias("mau_est"),
                      ratio(dau, mau).alias("dau_mau_est"))


def approx_slice_unique_users(events: DataFrame, dims: Sequence[str] = DASHBOARD_DIMS,
                              lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Dashboard slices with a sketch estimate of unique users and exact page views.

    Small slices stay in the sketch's exact list mode, so counts up to a few hundred
    users are exact up to 26-bit hash collisions.
    """
    rows = events.select(F.to_date("event_timestamp").alias("event_date"), *dims, "event_type",
                         analysis_id("user_id", "cookie_id", fallback=ZERO_ID).alias("_aid"))
    agg = rows.groupBy("event_date", *dims).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_aid", lg_k)).cast("double").alias("n_unique_users_est"),
        F.count_if(F.col("event_type") == "page_view").cast("bigint").alias("n_page_views"))
    return agg


def approx_events_per_user_quantiles(events: DataFrame, sections: Sequence[str] = SECTIONS,
                                     accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of events per trackable visitor, per section.

    Per-user counts are exact (partial aggregation collapses heavy visitors before the
    shuffle); the percentiles come from a quantile summary with rank error 1/accuracy.
    """
    per_user = (events.where(F.col("section").isin(*sections) & F.col("user_type").isin(*TRACKABLE_USER_TYPES))
                .select("section", analysis_id().alias("analysis_id")).where(F.col("analysis_id").isNotNull())
                .groupBy("section", "analysis_id").agg(F.count("*").alias("n")))
    q = per_user.groupBy("section").agg(
        F.count("*").cast("bigint").alias("n_users"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("section", "n_users", *[F.col("_q")[i].cast("bigint").alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))])


def retention_checkpoints(retention: DataFrame, days: Sequence[int] = (1, 7, 14, 30)) -> DataFrame:
    """Day-N retention and churn per cohort, and a size-weighted overall row per day (cohort NULL).

    ``retention`` is the cohort retention mart. as_of is its latest active date. A day not
    yet reached (cohort_date + N > as_of) is NULL; a reached day with nobody active is 0.
    """
    sizes = retention.where(F.col("days_since_cohort") == 0).select("cohort_date", "cohort_size")
    as_of = retention.agg(F.max(F.date_add("cohort_date", F.col("days_since_cohort"))).alias("as_of")) \
        .withColumn("_k", F.lit(1))
    grid = sizes.withColumn("day_n", F.explode(F.array(*[F.lit(int(d)) for d in days])))
    active = retention.select("cohort_date", F.col("days_since_cohort").alias("day_n"), "n_active_users")
    full = grid.join(active, ["cohort_date", "day_n"], "left").withColumn("_k", F.lit(1)) \
        .join(F.broadcast(as_of), "_k").drop("_k")
    reached = F.date_add("cohort_date", F.col("day_n")) <= F.col("as_of")
    full = full.withColumn("_active", F.when(reached, F.coalesce("n_active_users", F.lit(0))))
    per_cohort = full.select("cohort_date", "day_n", "cohort_size",
                             ratio("_active", "cohort_size").alias("retention"))
    overall = full.groupBy("day_n").agg(
        F.sum(F.when(F.col("_active").isNotNull(), F.col("cohort_size"))).alias("cohort_size"),
        F.sum("_active").alias("_active_total"))
    overall = overall.select(F.lit(None).cast("date").alias("cohort_date"), "day_n",
                             "cohort_size", ratio("_active_total", "cohort_size").alias("retention"))
    out = per_cohort.unionByName(overall)
    return out.select("cohort_date", F.col("day_n").cast("int").alias("day_n"),
                      F.col("cohort_size").cast("bigint").alias("cohort_size"), "retention",
                      (F.lit(1.0) - F.col("retention")).alias("churn"))


def funnel_conversion(df: DataFrame) -> DataFrame:
    """Daily view-to-click and click-to-contact conversion per category (counts, no ordering).

    ``df`` is either real-estate events or the daily dashboard mart; the mart's counters
    are summed over its other dimensions, so a dashboard refresh need not rescan events.
    """
    if "n_page_views" in df.columns:
        agg = df.groupBy("event_date", "category").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("n_page_views", "n_listing_clicks", "n_contacts")])
    else:
        et = F.col("event_type")
        agg = df.groupBy(F.to_date("event_timestamp").alias("event_date"), "category").agg(
            F.count_if(et == "page_view").cast("bigint").alias("n_page_views"),
            F.count_if(et == "listing_click").cast("bigint").alias("n_listing_clicks"),
            F.count_if(et == "contact_seller").cast("bigint").alias("n_contacts"))
    return agg.withColumn("view_to_click", ratio("n_listing_clicks", "n_page_views")) \
        .withColumn("click_to_contact", ratio("n_contacts", "n_listing_clicks"))


def visit_distribution(df: DataFrame, dims: Sequence[str] = DASHBOARD_DIMS) -> DataFrame:
    """Page views and their share by weekday and each dimension.

    ``df`` is real-estate events or the daily dashboard mart. Views are first counted per
    full slice, so the unpivot runs on aggregated rows.
    """
    all_dims = ["day_of_week", *dims]
    if "n_page_views" in df.columns:
        slices = df.withColumn("day_of_week", F.col("day_of_week").cast("string")) \
            .groupBy(*all_dims).agg(F.sum("n_page_views").alias("n"))
    else:
        views = df.where(F.col("event_type") == "page_view") \
            .withColumn("day_of_week", day_of_week(F.to_date("event_timestamp")).cast("string"))
        slices = views.groupBy(*all_dims).agg(F.count("*").alias("n"))
    items = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in all_dims])
    long = slices.select("n", F.inline(items)).groupBy("dimension", "value").agg(F.sum("n").alias("n_page_views"))
    long = long.where(F.col("n_page_views") > 0)
    total = F.sum("n_page_views").over(Window.partitionBy("dimension"))
    return long.select("dimension", "value", F.col("n_page_views").cast("bigint").alias("n_page_views"),
                       ratio(F.col("n_page_views"), total).alias("share"))


def kpi_drilldown(events: DataFrame, period: str = "week", dims: Sequence[str] = ("region",),
                  where: Column | None = None) -> DataFrame:
    """The dashboard measures per period and dimension, with users recounted for the period.

    ``period`` is 'day', 'week' (Monday start) or 'month'; ``where`` is an optional filter
    (the dashboard's filters, e.g. one device type). Rows without ids add no users.
    """
    if where is not None:
        events = events.where(where)
    d = F.to_date("event_timestamp")
    start = {"day": d, "week": week_start(d), "month": F.trunc(d, "month")}[period]
    name = {"day": "event_date", "week": "week_start", "month": "month_start"}[period]
    agg = events.groupBy(start.alias(name), *dims).agg(
        F.count_distinct(analysis_id()).cast("bigint").alias("n_users"), *event_counters())
    return agg.select(name, *dims, "n_users", *[F.col(c).cast("bigint").alias(c) for c in agg.columns[len(dims) + 2:]])
