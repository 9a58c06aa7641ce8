"""Time-based readouts, planning and enrolment on the sf0.01 tables against DuckDB row
work plus plain-Python formulas."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from clickmart.plans import experiment_jobs
from clickmart.plans.reference_sql import reference_sql
from tests import brute as B
from tests.compare import duck

Z = "'00000000-0000-0000-0000-000000000000'"
AID = (f"CASE WHEN user_id IS NOT NULL AND user_id <> '' AND user_id <> {Z} THEN user_id "
       f"WHEN cookie_id IS NOT NULL AND cookie_id <> '' AND cookie_id <> {Z} THEN cookie_id END")


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def mart_ctes(window: str = "e.event_timestamp >= x.start_at AND e.event_timestamp <= x.end_at") -> str:
    body = reference_sql()["build_ab_test_mart"].split("\n", 1)[1][len("WITH "):]
    ctes = body.split("\nSELECT f.experiment_id", 1)[0]
    return ctes.replace("e.event_timestamp >= x.start_at AND e.event_timestamp <= x.end_at", window)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def registry(con):
    cols = [d[0] for d in con.execute("SELECT * FROM experiments").description]
    return {r[0]: dict(zip(cols, r)) for r in con.execute("SELECT * FROM experiments").fetchall()}


def test_load_experiment_assignments(spark, sf001, con, registry):
    rows = con.execute(f"""
        SELECT experiment_id, aid, MIN(event_timestamp), arg_min(uid, (event_timestamp, event_id)),
               arg_min(cid, (event_timestamp, event_id))
        FROM (SELECT x.experiment_id, {AID.replace('user_id', 'e.user_id').replace('cookie_id', 'e.cookie_id')} AS aid,
                     e.event_timestamp, e.event_id,
                     CASE WHEN e.user_id IS NULL OR e.user_id = '' OR e.user_id = {Z} THEN {Z} ELSE e.user_id END AS uid,
                     CASE WHEN e.cookie_id IS NULL OR e.cookie_id = '' OR e.cookie_id = {Z} THEN {Z} ELSE e.cookie_id END AS cid
              FROM raw_events e JOIN experiments x ON e.section = x.section
               AND e.event_timestamp >= x.start_at AND e.event_timestamp <= x.end_at
              WHERE e.user_type IN ('registered', 'cookie')) t
        WHERE aid IS NOT NULL GROUP BY 1, 2""").fetchall()
    got = {(r.experiment_id, r.analysis_id): r for r in experiment_jobs.load_experiment_assignments(spark, sf001).collect()}
    assert len(got) == len(rows)
    for e, aid, first, uid, cid in rows:
        x = registry[e]
        h = int(hashlib.md5(f"{e}:{aid}".encode()).hexdigest()[:8], 16) / 2 ** 32
        acc, arm = 0.0, x["arms"][-1]
        for a, w in zip(x["arms"], x["weights"]):
            acc += w
            if h < acc:
                arm = a
                break
        r = got[(e, aid)]
        assert (r.assigned_at, r.user_id, r.cookie_id, r.experiment_group) == (first, uid, cid, arm)
    assert len({r.assignment_id for r in got.values()}) == len(got)


def test_bootstrap_interval_is_plausible(spark, sf001, con, registry):
    got = {r.experiment_id: r for r in experiment_jobs.bootstrap_lift_interval(spark, sf001).collect()}
    point = {r.experiment_id: r for r in experiment_jobs.proportion_ztest(spark, sf001).collect() if r.metric == "had_click"}
    for e in registry:
        r, p = got[e], point[e]
        assert close(r.lift, p.lift)
        if p.lift is None:
            continue
        assert r.n_replicates == 200 and r.ci_low <= r.lift <= r.ci_high
        # The delta-method standard error of a ratio of rates; the bootstrap width should be near 2 * 1.96 of it.
        rt, rc, nt, nc = p.rate_treatment, p.rate_control, p.n_treatment, p.n_control
        se = (rt / rc) * math.sqrt((1 - rt) / (rt * nt) + (1 - rc) / (rc * nc))
        assert 0.6 < (r.ci_high - r.ci_low) / (2 * 1.96 * se) < 1.6


def mart_rows(con, columns: str):
    return con.execute(f"SELECT experiment_id, analysis_id, experiment_group, {columns} FROM ({reference_sql()['build_ab_test_mart']})").fetchall()


def difference(rows_t, rows_c, alpha):
    """Mean difference, interval and p-value of two samples with unequal variances."""
    var = lambda v: sum((x - sum(v) / len(v)) ** 2 for x in v) / (len(v) - 1)
    diff = sum(rows_t) / len(rows_t) - sum(rows_c) / len(rows_c)
    se = math.sqrt(var(rows_t) / len(rows_t) + var(rows_c) / len(rows_c))
    return diff, diff - se * B.zq(1 - alpha / 2), diff + se * B.zq(1 - alpha / 2), B.norm_sf2(diff / se)


def test_covariate_narrows_the_interval(spark):
    # Made-up users whose metric mostly repeats what they did before the test.
    from clickmart.operators.experiments import wald_diff_interval
    from clickmart.operators.sensitive_readouts import covariate_adjusted_readout
    from tests import fixtures

    registry, mart = fixtures.experiments(spark, [{}]), fixtures.mart(spark, {"control": (400, 200, 0), "treatment": (400, 230, 0)})
    earlier = mart.where("had_click = 1 AND crc32(analysis_id) % 10 > 0").select("experiment_id", "analysis_id")
    one, plain = covariate_adjusted_readout(mart, registry, earlier).first(), wald_diff_interval(mart, registry, ["had_click"]).first()
    assert one.variance_reduction > 0.7 and one.ci_high - one.ci_low < 0.6 * (plain.ci_high - plain.ci_low)
    none = covariate_adjusted_readout(mart.where("experiment_group = 'control'"), registry, earlier.limit(0)).first()
    assert (none.n_treatment, none.theta, none.diff, none.p_value) == (0, 0.0, None, None)
    assert covariate_adjusted_readout(mart.limit(0), registry, earlier).first().theta is None


def test_false_alarms_stay_rare_over_all_days(spark):
    """Of 400 made-up experiments without any difference, few are ever significant on any of 28 days."""
    from clickmart.operators.sensitive_readouts import always_valid_readout
    from tests import fixtures

    registry = fixtures.experiments(spark, [dict(experiment_id=str(n)) for n in range(400)])
    hash_of = lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1000))
    first = F.lit("2026-03-30 10:00:00").cast("timestamp_ntz") + F.make_dt_interval((hash_of(1) % 28).cast("int"))
    users = spark.range(400 * 1500).select(
        (F.col("id") % 400).cast("string").alias("experiment_id"), F.when(hash_of(2) < 500, "control").otherwise("treatment").alias("experiment_group"),
        first.alias("first_seen_at"), F.when(hash_of(3) < 300, first).alias("first_click_at"), F.lit(None).cast("timestamp_ntz").alias("first_contact_at"))
    ever = always_valid_readout(users, registry).groupBy("experiment_id").agg(F.max("significant").alias("ever"))
    assert ever.where("ever").count() <= 0.05 * 400 and ever.count() == 400
