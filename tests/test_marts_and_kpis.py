"""Daily mart, retention and KPI rules on hand-built real-estate rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmart.operators import kpis, marts
from tests.fixtures import Z, raw_events

ROWS = [
    ("2026-03-02 09:00:00", "page_view", "registered", "U1", "C1", "rent"),
    ("2026-03-02 09:01:00", "listing_click", "registered", "U1", "C1", "rent"),
    ("2026-03-02 20:00:00", "page_view", "registered", "U1", "C1", "sale"),
    ("2026-03-02 11:00:00", "page_view", "cookie", Z, "C2", "rent"),
    ("2026-03-08 12:00:00", "page_view", "anonymous", Z, Z, "rent"),
    ("2026-03-08 13:00:00", "page_view", "anonymous", Z, Z, "rent"),
    ("2026-03-09 10:00:00", "page_view", "registered", "U1", "C1", "rent"),
    ("2026-03-09 10:30:00", "search", "cookie", Z, "C3", "rent"),
]


@pytest.fixture
def realty(spark):
    return raw_events(spark, [dict(event_timestamp=t, event_type=e, user_type=u, user_id=uid, cookie_id=cid,
                                   category=c, section="realty") for t, e, u, uid, cid, c in ROWS]).drop("section")


def test_daily_mart(realty):
    got = sorted((r.event_date.isoformat(), r.day_of_week, r.is_weekend, r.category, r.user_type, r.n_unique_users,
                  r.n_page_views, r.n_listing_clicks, r.n_searches) for r in marts.daily_metrics_mart(realty).collect())
    assert got == [
        ("2026-03-02", 1, 0, "rent", "cookie", 1, 1, 0, 0),
        ("2026-03-02", 1, 0, "rent", "registered", 1, 1, 1, 0),
        ("2026-03-02", 1, 0, "sale", "registered", 1, 1, 0, 0),
        ("2026-03-08", 7, 1, "rent", "anonymous", 1, 2, 0, 0),
        ("2026-03-09", 1, 0, "rent", "cookie", 1, 0, 0, 1),
        ("2026-03-09", 1, 0, "rent", "registered", 1, 1, 0, 0),
    ]


def test_retention_and_checkpoints(realty):
    ret = marts.cohort_retention(realty)
    got = sorted((r.cohort_date.isoformat(), r.days_since_cohort, r.n_active_users, r.cohort_size, r.retention_rate)
                 for r in ret.collect())
    assert got == [("2026-03-02", 0, 2, 2, 1.0), ("2026-03-02", 7, 1, 2, 0.5), ("2026-03-09", 0, 1, 1, 1.0)]
    cp = {(r.cohort_date, r.day_n): r for r in kpis.retention_checkpoints(ret).collect()}
    first = dt.date(2026, 3, 2)
    assert cp[(first, 1)].retention == 0.0 and cp[(first, 7)].retention == 0.5
    assert cp[(first, 30)].retention is None and cp[(first, 7)].churn == 0.5
    assert cp[(None, 7)].cohort_size == 2 and cp[(None, 7)].retention == 0.5
    assert cp[(None, 1)].cohort_size == 2 and cp[(None, 30)].retention is None


def test_dau_is_recounted(realty):
    dau = {r.event_date.isoformat(): r.dau for r in
           kpis.active_users(realty.withColumn("section", F.lit("realty"))).collect()}
    assert dau["2026-03-02"] == 2 and "2026-03-08" not in dau


def test_repeated_rows_do_not_change_retention(realty):
    a = sorted(map(tuple, marts.cohort_retention(realty).collect()))
    b = sorted(map(tuple, marts.cohort_retention(realty.unionByName(realty)).collect()))
    assert a == b


def test_repartitioning_changes_nothing(realty):
    a = sorted(map(tuple, marts.daily_metrics_mart(realty).collect()))
    b = sorted(map(tuple, marts.daily_metrics_mart(realty.repartition(7, "category")).collect()))
    assert a == b


def test_approx_counts_are_exact_when_small(spark, sf001):
    from clickmart.plans import dashboard_jobs
    exact = {tuple(r[:5]): r.n_unique_users for r in dashboard_jobs.build_realty_dashboard_mart(spark, sf001)
             .select("event_date", "category", "region", "device_type", "user_type", "n_unique_users").collect()}
    est = {tuple(r[:5]): r.n_unique_users_est for r in dashboard_jobs.approx_slice_unique_users(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    for k, n in exact.items():
        if n <= 10:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_approx_active_users_within_five_percent(spark, sf001):
    from clickmart.plans import dashboard_jobs
    exact = {(r.section, r.event_date): r for r in dashboard_jobs.active_users(spark, sf001).collect()}
    est = {(r.section, r.event_date): r for r in dashboard_jobs.approx_active_users(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    for k, e in exact.items():
        assert abs(est[k].dau_est - e.dau) <= 0.05 * e.dau
        assert abs(est[k].mau_est - e.mau) <= 0.05 * e.mau


def test_quantiles_within_rank_error(spark, sf001):
    from clickmart.functions.identity import analysis_id
    from clickmart.plans import dashboard_jobs
    from clickmart.plans.common import Tables
    import math
    ev = Tables(spark, sf001).raw_events
    counts = (ev.where(F.col("section").isin("autoparts", "realty") & F.col("user_type").isin("registered", "cookie"))
              .select("section", analysis_id().alias("a")).where(F.col("a").isNotNull())
              .groupBy("section", "a").count().collect())
    per = {}
    for r in counts:
        per.setdefault(r.section, []).append(r["count"])
    for r in dashboard_jobs.approx_events_per_user_quantiles(spark, sf001).collect():
        values = sorted(per[r.section])
        n = len(values)
        assert r.n_users == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n


def test_kpis_from_mart_equal_kpis_from_events(spark, sf001):
    from clickmart.operators.staging import stage_section
    from clickmart.plans.common import Tables
    from tests.compare import normalise

    realty = stage_section(Tables(spark, sf001).raw_events, "realty")
    mart = marts.daily_metrics_mart(realty)
    for fn in (kpis.funnel_conversion, kpis.visit_distribution):
        a = normalise([tuple(r) for r in fn(realty).collect()])
        b = normalise([tuple(r) for r in fn(mart).collect()])
        assert a == b


def test_day_zero_retention_is_one(spark, sf001):
    from clickmart.plans import dashboard_jobs
    rows = dashboard_jobs.build_realty_retention_mart(spark, sf001).where("days_since_cohort = 0").collect()
    assert rows and all(r.retention_rate == 1.0 and r.n_active_users == r.cohort_size for r in rows)


def test_device_split_sums_to_retention_mart(spark, sf001):
    from clickmart.plans import dashboard_jobs
    whole = {(r.cohort_date, r.days_since_cohort): (r.n_active_users, r.cohort_size)
             for r in dashboard_jobs.build_realty_retention_mart(spark, sf001).collect()}
    summed = {}
    for r in dashboard_jobs.retention_by_segment(spark, sf001).collect():
        a, s = summed.get((r.cohort_date, r.days_since_cohort), (0, 0))
        summed[(r.cohort_date, r.days_since_cohort)] = (a + r.n_active_users, s + r.cohort_size)
    assert summed.keys() <= whole.keys()
    for key, (active, _) in whole.items():
        assert summed[key][0] == active
    # A device with nobody active on an offset has no row there, so sizes add up on day 0.
    for (cohort, day), (_, size) in whole.items():
        if day == 0:
            assert summed[(cohort, 0)][1] == size


def test_weekly_retention_week_zero(spark, sf001):
    from clickmart.plans import dashboard_jobs
    rows = dashboard_jobs.weekly_cohort_retention(spark, sf001).collect()
    assert rows and all(r.retention_rate == 1.0 for r in rows if r.weeks_since_cohort == 0)
    assert all(r.cohort_week.weekday() == 0 for r in rows)
