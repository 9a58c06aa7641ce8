"""Hash assignment of arms, checked against Python's md5, and the assignment audits."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from clickmart.functions.hashing import pick_arm, salted_unit
from clickmart.operators.assignments import assign_variants, assignment_conflicts
from tests.fixtures import Z, assignments, experiments, raw_events


def python_arm(experiment_id: str, aid: str, arms, weights):
    h = int(hashlib.md5(f"{experiment_id}:{aid}".encode()).hexdigest()[:8], 16) / 2 ** 32
    acc = 0.0
    for arm, w in zip(arms, weights):
        acc += w
        if h < acc:
            return arm
    return arms[-1]


def test_pick_arm_matches_python(spark):
    arms, weights = ["control", "treatment", "extra"], [0.5, 0.3, 0.2]
    ids = [f"visitor-{i}" for i in range(400)]
    df = spark.createDataFrame([(i,) for i in ids], "aid string")
    got = {r.aid: r.arm for r in df.select("aid", pick_arm(salted_unit(F.lit("EXP"), F.col("aid")),
                                                           F.array(*map(F.lit, arms)),
                                                           F.array(*map(F.lit, weights))).alias("arm")).collect()}
    assert got == {i: python_arm("EXP", i, arms, weights) for i in ids}


def test_assign_variants(spark):
    rows = [
        dict(event_id="b", event_timestamp="2026-04-02 10:00:00", event_type="page_view", user_id="U1", cookie_id="C1",
             user_type="registered"),
        dict(event_id="a", event_timestamp="2026-04-02 10:00:00", event_type="page_view", user_id="U1", cookie_id="C7",
             user_type="registered"),
        dict(event_timestamp="2026-04-03 10:00:00", event_type="page_view", user_id=Z, cookie_id="C2"),
        dict(event_timestamp="2026-04-03 10:00:00", event_type="page_view", user_id=Z, cookie_id="C2"),
        dict(event_timestamp="2026-04-03 10:00:00", event_type="page_view", user_id=Z, cookie_id=Z, user_type="anonymous"),
        dict(event_timestamp="2026-03-01 10:00:00", event_type="page_view", user_id=Z, cookie_id="C3"),
    ]
    x = experiments(spark, [dict(weights=[0.8, 0.2])])
    out = {r.analysis_id: r for r in assign_variants(raw_events(spark, rows), x).collect()}
    assert sorted(out) == ["C2", "U1"]
    assert out["U1"].cookie_id == "C7" and out["U1"].assigned_at.isoformat() == "2026-04-02T10:00:00"
    assert out["C2"].user_id == Z
    for aid, r in out.items():
        assert r.experiment_group == python_arm("X", aid, ["control", "treatment"], [0.8, 0.2])
    assert len({r.assignment_id for r in out.values()}) == 2


def test_assignment_conflicts(spark):
    a = assignments(spark, [(Z, "C1", "control", "2026-03-30 00:00:00"), (Z, "C1", "treatment", "2026-03-31 00:00:00"),
                            (Z, "C1", "treatment", "2026-03-31 00:00:00"), ("U2", "C2", "control", "2026-03-30 00:00:00")])
    rows = [tuple(r) for r in assignment_conflicts(a).collect()]
    assert rows == [("X", "cookie_id", "C1", ["control", "treatment"], 3, "control")]
