"""Formula results computed by hand with Python's math and statistics modules."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from clickmart.functions import stats
from clickmart.operators import experiments as ev
from tests.fixtures import experiments, mart, raw_events


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_erfc_matches_math(spark):
    xs = [0.0, 1e-8, 0.3, 1.0, 1.9999, 2.0, 2.7, 4.0, 6.0, 9.0, 15.0, 25.0, -0.7, -2.5]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for r in df.select("x", stats.erfc("x").alias("e")).collect():
        assert r.e == pytest.approx(math.erfc(r.x), rel=1e-12, abs=1e-300)


def test_normal_quantile(spark):
    ps = [1e-9, 1e-4, 0.01, 0.05, 0.2, 0.5, 0.9, 0.975, 0.999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    for r in df.select("p", stats.norm_ppf("p").alias("q")).collect():
        assert r.q == pytest.approx(NormalDist().inv_cdf(r.p), abs=1e-9)


@pytest.mark.parametrize("k", [1, 2, 3, 4, 7, 12])
def test_chi2_tail_against_series(spark, k):
    def upper(x, k):
        a, s, term, n = k / 2, 0.0, 1 / (k / 2), 0
        while term > 1e-18:
            s += term
            n += 1
            term *= x / 2 / (a + n)
        return 1 - math.exp(-x / 2 + a * math.log(x / 2) - math.lgamma(a)) * s
    df = spark.createDataFrame([(x, k) for x in (0.2, 1.0, 3.84, 9.0, 30.0)], "x double, k int")
    for r in df.select("x", stats.chi2_sf("x", "k").alias("p")).collect():
        assert r.p == pytest.approx(upper(r.x, k), rel=1e-9, abs=1e-15)


def test_t_tail_known_values(spark):
    df = spark.createDataFrame([(2.0, 10), (1.0, 1), (1.0, 2), (2.5, 198)], "t double, v int")
    got = [r.p for r in df.select(stats.t_sf_two_sided("t", "v").alias("p")).collect()]
    # dof 1 is Cauchy: 1 - 2 atan(t)/pi; dof 2: 1 - t / sqrt(2 + t^2)
    assert got[0] == pytest.approx(0.0733880348, abs=1e-9)
    assert got[1] == pytest.approx(1 - 2 * math.atan(1.0) / math.pi, abs=1e-12)
    assert got[2] == pytest.approx(1 - 1 / math.sqrt(3.0), abs=1e-12)
    assert 0.01 < got[3] < 0.02


def test_srm(spark):
    m = mart(spark, {"control": (540, 0, 0), "treatment": (460, 0, 0)})
    r = one(ev.srm_test(m, experiments(spark, [{}])))
    assert (r.n_control, r.n_treatment, r.dof) == (540, 460, 1)
    assert r.chi2 == pytest.approx(6.4) and r.p_value == pytest.approx(0.011412, abs=1e-6) and r.mismatch


def test_srm_with_empty_arm(spark):
    m = mart(spark, {"control": (10, 0, 0)})
    r = one(ev.srm_test(m, experiments(spark, [{}])))
    assert r.n_treatment == 0 and r.chi2 == pytest.approx(10.0)


def test_balance_with_yates(spark):
    m = mart(spark, {"control": (500, 0, 0), "treatment": (500, 0, 0)},
             attr={"control": (200, 300), "treatment": (240, 260)})
    rows = {r.attribute: r for r in ev.balance_test(m, experiments(spark, [{}])).collect()}
    assert rows["region"].chi2 == pytest.approx(6.172890, abs=1e-6) and rows["region"].dof == 1
    assert rows["region"].p_value == pytest.approx(0.012972, abs=1e-6) and not rows["region"].balanced
    assert rows["device_type"].dof == 0 and rows["device_type"].p_value == 1.0 and rows["device_type"].balanced


def test_ztest_and_wald(spark):
    m = mart(spark, {"control": (500, 200, 0), "treatment": (500, 240, 0)})
    x = experiments(spark, [{}])
    r = one(ev.proportion_ztest(m, x).where(F.col("metric") == "had_click"))
    assert r.lift == pytest.approx(0.2) and r.z == pytest.approx(2.548236, abs=1e-6)
    assert r.p_value == pytest.approx(0.010827, abs=1e-6) and r.significant
    w = one(ev.wald_diff_interval(m, x).where(F.col("metric") == "had_click"))
    assert (w.ci_low, w.ci_high) == (pytest.approx(0.018668, abs=1e-6), pytest.approx(0.141332, abs=1e-6))


def test_swapping_arms_negates_z(spark):
    a = one(ev.proportion_ztest(mart(spark, {"control": (300, 90, 0), "treatment": (280, 110, 0)}),
                                experiments(spark, [{}])).where(F.col("metric") == "had_click"))
    b = one(ev.proportion_ztest(mart(spark, {"treatment": (300, 90, 0), "control": (280, 110, 0)}),
                                experiments(spark, [{}])).where(F.col("metric") == "had_click"))
    assert a.z == pytest.approx(-b.z) and a.p_value == pytest.approx(b.p_value)


def test_ztest_undefined_is_null(spark):
    m = mart(spark, {"control": (10, 10, 0), "treatment": (10, 10, 0)})
    r = one(ev.proportion_ztest(m, experiments(spark, [{}])).where(F.col("metric") == "had_click"))
    assert r.z is None and r.p_value is None and not r.significant


def test_guardrail_violation(spark):
    m = mart(spark, {"control": (500, 200, 50), "treatment": (500, 240, 36)})
    r = one(ev.guardrail_test(m, experiments(spark, [{}])))
    assert r.z == pytest.approx(-2.633881, abs=1e-6) and r.p_value == pytest.approx(0.008442, abs=1e-6)
    assert r.violated


def test_wilson(spark):
    m = mart(spark, {"control": (500, 200, 0), "treatment": (10, 0, 0)})
    rows = {r.experiment_group: r for r in
            ev.wilson_intervals(m, experiments(spark, [{}])).where(F.col("metric") == "had_click").collect()}
    assert rows["control"].low == pytest.approx(0.357979, abs=1e-6)
    assert rows["control"].high == pytest.approx(0.443546, abs=1e-6)
    assert rows["treatment"].low == pytest.approx(0.0, abs=1e-12)
    assert rows["treatment"].high == pytest.approx(0.277533, abs=1e-6)


@pytest.mark.parametrize("contacts,decision", [((50, 36), "guardrail_violated"), ((50, 60), "ship")])
def test_launch_decision(spark, contacts, decision):
    m = mart(spark, {"control": (500, 200, contacts[0]), "treatment": (500, 240, contacts[1])})
    assert one(ev.ab_test_readout(m, experiments(spark, [{}]))).decision == decision


def test_invalid_srm_wins(spark):
    m = mart(spark, {"control": (700, 200, 50), "treatment": (400, 240, 60)})
    assert one(ev.ab_test_readout(m, experiments(spark, [{}]))).decision == "invalid_srm"


def test_power_and_mde(spark):
    m = mart(spark, {"control": (15620, 5467, 0), "treatment": (15620, 5467, 0)})
    r = one(ev.power_and_mde(m, experiments(spark, [{}])))
    nd = NormalDist()
    za, zb, rc = nd.inv_cdf(0.975), nd.inv_cdf(0.9), 0.35
    se = math.sqrt(rc * (1 - rc) * (2 / 15620))
    assert r.mde_abs == pytest.approx((za + zb) * se, rel=1e-9)
    assert r.power == pytest.approx(nd.cdf(rc * 0.05 / se - za), rel=1e-9)


def test_experiment_without_users_still_reports(spark):
    m = mart(spark, {"control": (20, 5, 1), "treatment": (20, 8, 2)})
    x = experiments(spark, [{}, dict(experiment_id="Y")])
    assert {r.experiment_id for r in ev.ab_test_readout(m, x).collect()} == {"X", "Y"}
    y = [r for r in ev.proportion_ztest(m, x).collect() if r.experiment_id == "Y"]
    assert len(y) == 2 and all(r.n_control == 0 and r.z is None and not r.significant for r in y)
    assert {r.experiment_id for r in ev.guardrail_test(m, x).collect()} == {"X", "Y"}
    assert len([r for r in ev.aa_test(m, x).collect() if r.experiment_id == "Y"]) == 20
