"""Real-estate dashboard jobs: daily mart, retention marts and the KPIs read from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions import calendar, identity
from clickmart.operators import kpis, marts, quality, return_visits, sessions, staging, traffic
from clickmart.operators.incremental import refresh_daily_mart
from clickmart.operators.staging import stage_section
from clickmart.plans.common import Tables, write_named
from clickmart.schemas import SECTIONS
from clickmart.sources.materialize import materialized
from clickmart.sources.storage import ensure_checkpoint_dir, fresh_path, stored_table
from clickmart.sources.tables import ordered_preview as _ordered_preview
from clickmart.sources.tables import replace_table

#: The dates that the daily health monitor covers.
MONITORED_DATES = ("2026-03-02", "2026-05-30")
#: A visitor with more than this share of a section's rows is heavy.
HEAVY_SHARE = 0.05
#: Return visits are predicted from this date on.
SCORING_DATE = "2026-05-01"


def _realty(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_section(Tables(spark, base_dir).raw_events, "realty")


def build_realty_dashboard_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily dashboard mart, replaced in full and partitioned by event_date."""
    mart = marts.daily_metrics_mart(_realty(spark, base_dir))
    return write_named(mart, "mart_realty_dashboard", sort_by=list(marts.DASHBOARD_DIMS),
                       partition_by=["event_date"])


def build_realty_retention_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort retention mart, replaced in full and sorted by its key."""
    mart = marts.cohort_retention(_realty(spark, base_dir))
    return write_named(mart, "mart_realty_retention", sort_by=["cohort_date", "days_since_cohort"])


def weekly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention by first-visit week, followed week by week."""
    return marts.weekly_cohort_retention(_realty(spark, base_dir))


def retention_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort retention split by each user's first device type."""
    return marts.retention_by_device(_realty(spark, base_dir))


def _daily_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily dashboard mart of these tables, materialized once per version of inputs and code."""
    return materialized(spark, "mart_realty_dashboard", [os.path.join(base_dir, "raw_events.parquet")],
                        [marts, staging, identity, calendar, schemas],
                        lambda: marts.daily_metrics_mart(_realty(spark, base_dir)),
                        sort_by=["event_date", *marts.DASHBOARD_DIMS])


def _retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retention mart of these tables, materialized once per version of inputs and code."""
    return materialized(spark, "mart_realty_retention", [os.path.join(base_dir, "raw_events.parquet")],
                        [marts, staging, identity, calendar, schemas],
                        lambda: marts.cohort_retention(_realty(spark, base_dir)),
                        sort_by=["cohort_date", "days_since_cohort"])


def retention_by_user_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort retention split by each user's first user type (registered or cookie)."""
    return marts.retention_by_first(_realty(spark, base_dir), "user_type")


def retention_checkpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-1, 7, 14 and 30 retention and churn per cohort, plus a weighted overall row."""
    return kpis.retention_checkpoints(_retention(spark, base_dir))


def ordered_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 rows of the retention mart in key order, as the dashboard lists them."""
    return _ordered_preview(_retention(spark, base_dir), ["cohort_date", "days_since_cohort"], 20)


def active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """DAU, calendar-month MAU and their ratio per section."""
    return kpis.active_users(Tables(spark, base_dir).raw_events, SECTIONS)


def approx_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimates of DAU and MAU per section."""
    return kpis.approx_active_users(Tables(spark, base_dir).raw_events, SECTIONS)


def approx_slice_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard slices with estimated unique users and exact page views."""
    return kpis.approx_slice_unique_users(_realty(spark, base_dir))


def approx_events_per_user_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, p90 and p99 of events per trackable visitor per section."""
    return kpis.approx_events_per_user_quantiles(Tables(spark, base_dir).raw_events, SECTIONS)


def funnel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily view-to-click and click-to-contact conversion per category, from the daily mart."""
    return kpis.funnel_conversion(_daily_mart(spark, base_dir))


def visit_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and shares by weekday, category, region, device and user type, from the daily mart."""
    return kpis.visit_distribution(_daily_mart(spark, base_dir))


def kpi_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly KPIs per region with users recounted per week."""
    return kpis.kpi_drilldown(_realty(spark, base_dir), "week", ["region"])


def monthly_kpis_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar-month real-estate KPIs per category, with users recounted for the month."""
    return kpis.kpi_drilldown(_realty(spark, base_dir), "month", ["category"])


def dashboard_mart_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw real-estate event counts against the stored dashboard mart's counters."""
    return quality.dashboard_reconciliation(_realty(spark, base_dir), _daily_mart(spark, base_dir))


def incremental_dashboard_refresh(spark: SparkSession, base_dir: str,
                                  cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    """Build the mart from rows landed before ``cutoff``, then refresh it with the rest.

    Only the event dates touched by the new batch are recomputed, from all rows, and they
    replace their partitions of the stored mart; other dates stay as written.
    """
    events = Tables(spark, base_dir).raw_events
    cut = F.lit(cutoff).cast("timestamp_ntz")
    first = events.where(F.col("ingested_at") < cut)
    batch = events.where(F.col("ingested_at") >= cut)
    target = fresh_path(spark, "mart_realty_dashboard_incremental")
    marts_df = marts.daily_metrics_mart(stage_section(first, "realty"))
    replace_table(marts_df, target, sort_by=list(marts.DASHBOARD_DIMS), partition_by=["event_date"])
    return refresh_daily_mart(target, events, batch)


def weekly_user_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, retained, returned and lost users of each section, week by week."""
    return traffic.weekly_user_growth(Tables(spark, base_dir).raw_events, SECTIONS)


def kpi_anomaly_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real-estate key figures per region and day that stand out from the four weeks before."""
    return traffic.kpi_anomaly_alerts(_realty(spark, base_dir), *MONITORED_DATES)


def heavy_visitor_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far visitors with over 5 % of a section's rows distort its daily clicks per view. They
    are stored as the table heavy_visitors."""
    events = Tables(spark, base_dir).raw_events
    ensure_checkpoint_dir(spark)
    daily = traffic.daily_traffic_by_visitor(events, traffic.heavy_candidates(events, HEAVY_SHARE, SECTIONS), SECTIONS).checkpoint()
    heavy = write_named(traffic.heavy_visitors(daily, HEAVY_SHARE), "heavy_visitors")
    return traffic.heavy_visitor_impact(daily, heavy)


def audience_overlap_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated users that any two weeks share, from the stored table daily_audiences."""
    audiences = write_named(traffic.daily_audiences(Tables(spark, base_dir).raw_events, SECTIONS), "daily_audiences")
    return traffic.audience_overlap(audiences)


def build_sessions_from_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sessions table of all traffic, rebuilt from raw events and stored by name."""
    events = quality.dedupe_events(Tables(spark, base_dir).raw_events)
    return write_named(sessions.sessions_from_events(events, SECTIONS), "sessions_from_events")


def ordered_session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions that view, click and contact in this order, each step soon after the last."""
    events = quality.dedupe_events(Tables(spark, base_dir).raw_events)
    return sessions.ordered_session_funnel(events, SECTIONS)


def return_visit_scores(spark: SparkSession, base_dir: str, stored_model: bool = False) -> DataFrame:
    """How likely each real-estate visitor is to come back in the next four weeks.

    The model is learned from earlier weeks and stored as return_visit_model; with
    ``stored_model`` the one stored last scores the visitors instead.
    """
    users = marts.user_active_dates(_realty(spark, base_dir)).select("analysis_id", "dates")
    model = stored_table(spark, "return_visit_model") if stored_model else write_named(
        return_visits.learn_returns(users, SCORING_DATE), "return_visit_model")
    return return_visits.score_returns(users, model, SCORING_DATE)
