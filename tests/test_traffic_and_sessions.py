"""Weekly growth, return visits, shared audiences, heavy visitors and rebuilt sessions: laws that
hold on any data, and values that can be counted by hand."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from clickmart.operators import return_visits, sessions, traffic
from clickmart.operators.quality import dedupe_events
from clickmart.plans import dashboard_jobs
from clickmart.plans.common import Tables
from tests.compare import normalise
from tests.fixtures import Z, raw_events


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_weekly_growth_with_gaps(spark):
    # Made-up visits: week number (from Monday 2026-03-02) to who was there.
    visits = {0: "ab", 1: "a", 4: "abc", 5: "c"}
    events = raw_events(spark, [dict(event_timestamp=f"2026-0{3 if w < 4 else 4}-{[2, 9, 16, 23, 1, 6][w]:02d} 10:00:00", event_type="search", cookie_id=u)
                                for w, users in visits.items() for u in users * 2])
    got = [tuple(r)[2:] for r in traffic.weekly_user_growth(events).orderBy("week_start").collect()]
    assert got == [(2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (0, 0, 0, 0, 1), (0, 0, 0, 0, 0), (3, 1, 0, 2, 0), (1, 0, 1, 0, 2)]


def test_weekly_growth_laws(spark, odd):
    last = {}
    for r in dashboard_jobs.weekly_user_growth(spark, odd).orderBy("section", "week_start").collect():
        assert r.active_users == r.new_users + r.retained_users + r.returned_users
        assert r.active_users == last.get(r.section, 0) - r.lost_users + r.new_users + r.returned_users
        last[r.section] = r.active_users


def test_silent_days_count_as_zero(spark):
    events = raw_events(spark, [dict(event_timestamp=f"2026-03-{d:02d} 10:00:00", event_type="page_view", cookie_id=str(n), region=None)
                                for d in range(2, 30) for n in range(20 + d % 2)])
    got = {(str(r.event_date), r.metric): r for r in traffic.kpi_anomaly_alerts(events, "2026-03-02", "2026-03-31").collect()}
    assert len(got) == 30 * 4
    assert got["2026-03-29", "users"].expected is None and not got["2026-03-29", "users"].alert
    silent = got["2026-03-30", "users"]
    assert (silent.value, silent.expected, silent.alert) == (0, 20.5, True)
    assert got["2026-03-30", "contacts"].spread == 0 and got["2026-03-30", "contacts"].score is None


def test_heavy_visitors_are_found_exactly(spark):
    # Visitor 0 sends 6 % of all rows, visitor 1 exactly 5 %, and 800 others the rest.
    visitors = ["0"] * 60 + ["1"] * 50 + [str(2 + n % 800) for n in range(880)] + [Z] * 10
    random.Random(1).shuffle(visitors)
    events = raw_events(spark, [dict(event_timestamp="2026-04-01 10:00:00", event_type="page_view", cookie_id=v) for v in visitors]).repartition(7)
    daily = traffic.daily_traffic_by_visitor(events, traffic.heavy_candidates(events, 0.05))
    heavy = traffic.heavy_visitors(daily, 0.05)
    assert [tuple(r) for r in heavy.collect()] == [("autoparts", "0", 60, 0.06)]
    only = traffic.heavy_visitor_impact(daily, heavy).collect()[0]
    assert (only.n_rows, only.n_heavy_rows, only.clicks_per_view) == (1000, 60, 0.0)


def test_shared_audiences(spark, sf001):
    active = traffic.trackable_user_days(Tables(spark, sf001).raw_events).collect()
    weeks = defaultdict(set)
    for r in active:
        weeks[r.section, (r.event_date.toordinal() - 1) // 7].add(r.analysis_id)
    got = dashboard_jobs.audience_overlap_estimates(spark, sf001).collect()
    counts = defaultdict(int)
    for section, _ in weeks:
        counts[section] += 1
    assert len(got) == sum(n * (n - 1) // 2 for n in counts.values())
    for r in got:
        a, b = (weeks[r.section, (d.toordinal() - 1) // 7] for d in (r.week_a, r.week_b))
        assert abs(r.users_a_est - len(a)) <= 0.05 * len(a) and abs(r.both_est - len(a & b)) <= 0.05 * len(a | b)


def test_large_audiences(spark):
    days = [("2026-03-02", 0, 60_000), ("2026-03-03", 30_000, 90_000), ("2026-03-09", 80_000, 140_000)]
    users = None
    for day, start, stop in days:
        own = spark.range(start, stop).select(F.lit("realty").alias("section"), F.lit("cookie").alias("user_type"), F.lit(Z).alias("user_id"),
                                              F.col("id").cast("string").alias("cookie_id"), F.lit(day).cast("timestamp_ntz").alias("event_timestamp"))
        users = own if users is None else users.unionByName(own)
    only = traffic.audience_overlap(traffic.daily_audiences(users)).collect()
    assert len(only) == 1 and abs(only[0].users_a_est - 90_000) < 4_500 and abs(only[0].both_est - 10_000) < 7_000


def test_return_scores(spark):
    from tests.conftest import data_dir

    scores = dashboard_jobs.return_visit_scores(spark, data_dir("sf0.1"))
    got = sorted((r.score, r.returned) for r in scores.collect())
    back, away = [[s for s, returned in got if returned == x] for x in (1, 0)]
    assert len(got) > 1000 and all(0 <= s <= 1 for s, _ in got)
    wins = sum((s > other) + (s == other) / 2 for s in back for other in away)
    assert wins / len(back) / len(away) >= 0.8
    assert abs(sum(s for s, _ in got) / len(got) - len(back) / len(got)) <= 0.05
    again = dashboard_jobs.return_visit_scores(spark, data_dir("sf0.1"), stored_model=True)
    assert rows(again) == rows(scores)


def test_return_scores_use_no_later_dates(spark, sf001):
    from clickmart.operators.marts import user_active_dates

    events = Tables(spark, sf001).raw_events.where("section = 'realty'")
    found = []
    for own in (events, events.where("event_timestamp < '2026-05-01'"), events.limit(0)):
        users = user_active_dates(own).select("analysis_id", "dates")
        scored = return_visits.score_returns(users, return_visits.learn_returns(users, "2026-05-01"), "2026-05-01")
        found.append({r.analysis_id: r.score for r in scored.collect()})
    assert found[0].keys() == found[1].keys() and max(abs(found[0][k] - found[1][k]) for k in found[0]) < 0.001 and not found[2]


def test_sessions_of_unordered_events(spark):
    at = lambda second: f"2026-04-01 10:{second // 60:02d}:{second % 60:02d}"
    event = lambda kind, second, listing=Z, **more: dict(event_type=kind, event_timestamp=at(second), listing_id=listing, **more)
    found = raw_events(spark, [
        event("contact_seller", 590, "L2"), event("listing_click", 300, "L1", os=None), event("page_view", 0, os="first"), event("listing_click", 301, "L2"),
        event("page_view", 10, session_id="late"), event("listing_click", 311, "L3", session_id="late"), event("contact_seller", 312, session_id="late"),
        event("favorite_add", 5, session_id="no view")])
    got = {r.session_id: r for r in sessions.sessions_from_events(found).collect()}
    assert (got["s"].os, got["s"].listing_id, got["s"].had_click, got["s"].had_publish, got["s"].publish_listing_id) == ("first", "L1", True, False, Z)
    assert got["no view"].had_favorite and got["no view"].listing_id == Z
    funnel = sessions.ordered_session_funnel(found).collect()
    assert [tuple(r)[2:] for r in funnel] == [(3, 2, 1, 1, 0.5, 1.0)]


def test_repeated_deliveries_change_no_session(spark, sf0001):
    events = Tables(spark, sf0001).raw_events
    twice = events.unionByName(events.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY")))
    for build in (sessions.sessions_from_events, sessions.ordered_session_funnel):
        assert rows(build(dedupe_events(events))) == rows(build(dedupe_events(twice)))
