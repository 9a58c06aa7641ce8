"""Attribution, window and identity rules of staging and the user mart, on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickmart.operators.experiment_mart import experiment_user_mart
from clickmart.operators.staging import attribute_experiment, sessions_to_events, stage_section
from tests.fixtures import Z, assignments, experiments, raw_events

EVENTS = [
    dict(event_id="1", event_timestamp="2026-03-30 00:00:00", event_type="page_view", user_id="U1", cookie_id="C1"),
    dict(event_id="2", event_timestamp="2026-04-02 10:00:00", event_type="listing_click", user_id="U1", cookie_id="C2"),
    dict(event_id="3", event_timestamp="2026-04-02 10:01:00", event_type="contact_seller", user_id="U1", cookie_id="C1"),
    dict(event_id="4", event_timestamp="2026-03-29 23:59:59", event_type="listing_click", user_id=Z, cookie_id="C2"),
    dict(event_id="5", event_timestamp="2026-04-27 00:00:00", event_type="page_view", user_id=Z, cookie_id="C2"),
    dict(event_id="6", event_timestamp="2026-04-27 00:00:01", event_type="listing_click", user_id=Z, cookie_id="C2"),
    dict(event_id="7", event_timestamp="2026-04-05 12:00:00", event_type="page_view", user_id=Z, cookie_id=Z),
    dict(event_id="8", event_timestamp="2026-04-05 12:00:00", event_type="page_view", user_id=Z, cookie_id="C9"),
    dict(event_id="9", event_timestamp="2026-04-06 09:00:00", event_type="contact_seller", user_id="U4", cookie_id="C3"),
]
ASSIGN = [
    ("U1", "C1", "control", "2026-03-30 08:00:00"),
    (Z, "C2", "treatment", "2026-04-01 08:00:00"),
    (Z, "C3", "control", "2026-03-30 08:00:00"),
]
EXPECTED_GROUP = {"1": "control", "2": "control", "3": "control", "4": "treatment", "5": "treatment",
                  "6": "treatment", "7": "none", "8": "none", "9": "control"}


def test_attribution_precedence(spark):
    events = raw_events(spark, EVENTS)
    staged = attribute_experiment(stage_section(events, "autoparts"), assignments(spark, ASSIGN))
    got = {r.event_id: (r.experiment_group, r.experiment_id) for r in staged.collect()}
    assert {k: v[0] for k, v in got.items()} == EXPECTED_GROUP
    assert got["7"][1] == Z and got["1"][1] == "X"
    assert staged.count() == events.count()


def test_user_mart_window_and_counts(spark):
    mart = experiment_user_mart(raw_events(spark, EVENTS), experiments(spark, [{}]), assignments(spark, ASSIGN))
    got = sorted((r.analysis_id, r.experiment_group, r.had_click, r.had_contact, r.n_page_views, r.n_clicks,
                  r.n_contacts) for r in mart.collect())
    assert got == [("C2", "treatment", 0, 0, 1, 0, 0), ("U1", "control", 1, 1, 1, 1, 1),
                   ("U4", "control", 0, 1, 0, 0, 1)]


def test_missing_ids_never_match(spark):
    events = raw_events(spark, [
        dict(event_timestamp="2026-04-01 00:00:00", event_type="page_view", user_id=None, cookie_id=""),
        dict(event_timestamp="2026-04-01 00:00:00", event_type="page_view", user_id="", cookie_id=None),
        dict(event_timestamp="2026-04-01 00:00:00", event_type="page_view", user_id=Z, cookie_id=Z),
    ])
    a = assignments(spark, [(Z, Z, "control", "2026-03-30 00:00:00"), ("", "", "treatment", "2026-03-30 00:00:00")])
    staged = attribute_experiment(events, a)
    assert {r.experiment_group for r in staged.collect()} == {"none"}


def test_earliest_enrolment_wins(spark):
    events = raw_events(spark, [dict(event_timestamp="2026-04-01 00:00:00", event_type="listing_click",
                                     user_id=Z, cookie_id="C1")])
    a = assignments(spark, [(Z, "C1", "treatment", "2026-03-31 00:00:00"), (Z, "C1", "control", "2026-03-30 00:00:00")])
    mart = experiment_user_mart(events, experiments(spark, [{}]), a)
    assert [r.experiment_group for r in mart.collect()] == ["control"]


def test_sessions_expand_to_one_view_plus_flags(spark):
    from clickmart.schemas import SESSIONS
    import datetime as dt

    row = dict(session_id="s1", event_timestamp=dt.datetime(2026, 4, 1), section="realty", user_type="registered",
               is_registered=1, user_id="U1", cookie_id="C1", fingerprint_id="F1", category="c", listing_id="L1",
               device_type="mobile", os=None, region="r", had_click=True, had_contact=None, had_favorite=False,
               had_search=True, had_filter=None, had_publish=True, publish_listing_id="P1")
    sessions = spark.createDataFrame([tuple(row[f.name] for f in SESSIONS.fields)] * 2, SESSIONS)
    events = sessions_to_events(sessions).collect()
    by_type = {}
    for e in events:
        by_type.setdefault(e.event_type, []).append(e)
    assert sorted(by_type) == ["listing_click", "listing_publish", "page_view", "search"]
    assert all(len(v) == 2 for v in by_type.values())
    assert by_type["page_view"][0].listing_id == Z and by_type["search"][0].listing_id == Z
    assert by_type["listing_publish"][0].listing_id == "P1" and by_type["listing_click"][0].listing_id == "L1"
    ids = {t: {e.event_id for e in v} for t, v in by_type.items()}
    assert all(len(s) == 1 for s in ids.values()) and len({next(iter(s)) for s in ids.values()}) == 4


def test_stage_section_is_exact(spark):
    events = raw_events(spark, [dict(event_timestamp="2026-04-01 00:00:00", event_type="page_view", section=s)
                                for s in ("realty", "Realty", "realty ", "autoparts")])
    out = stage_section(events, "realty")
    assert out.count() == 1 and "section" not in out.columns
    assert out.where(F.col("event_type") == "page_view").count() == 1
