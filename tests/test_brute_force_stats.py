"""Experiment statistics on the sf0.01 tables against plain-Python recomputation from the
collected user mart."""

from __future__ import annotations

import hashlib
import math

import pandas as pd
import pytest

from clickmart.operators import experiments as ev
from clickmart.operators.experiment_mart import experiment_user_mart
from clickmart.plans.common import Tables
from tests import brute as B


@pytest.fixture(scope="module")
def setup(spark, sf001):
    t = Tables(spark, sf001)
    mart = experiment_user_mart(t.raw_events, t.experiments, t.experiment_assignments).cache()
    reg = {r.experiment_id: r.asDict() for r in t.experiments.collect()}
    return mart, t.experiments, mart.toPandas(), reg


def close(a, b, tol=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def arm_counts(df, x, metric):
    c, t = x["arms"][0], x["arms"][1]
    dc, dt = df[df.experiment_group == c], df[df.experiment_group == t]
    return int(dt[metric].sum()), len(dt), int(dc[metric].sum()), len(dc)


def test_srm(setup):
    mart, reg_df, pdf, reg = setup
    got = {r.experiment_id: r for r in ev.srm_test(mart, reg_df).collect()}
    assert got.keys() == reg.keys()
    for e, x in reg.items():
        d = pdf[pdf.experiment_id == e]
        obs = [int((d.experiment_group == a).sum()) for a in x["arms"]]
        n = sum(obs)
        chi2 = sum((o - n * w) ** 2 / (n * w) for o, w in zip(obs, x["weights"])) if n else None
        assert (got[e].n_control, got[e].n_treatment) == tuple(obs[:2])
        assert close(got[e].chi2, chi2) and close(got[e].p_value, B.chi2_sf(chi2, len(obs) - 1))


def test_balance(setup):
    mart, reg_df, pdf, reg = setup
    got = {(r.experiment_id, r.attribute): r for r in ev.balance_test(mart, reg_df).collect()}
    for e, x in reg.items():
        d = pdf[pdf.experiment_id == e]
        for attr in ("is_registered", "user_type", "device_type", "os", "region"):
            vals = d[attr].astype(object).where(d[attr].notna(), None)
            keys = sorted({str(v) if v is not None else "\x00" for v in vals})
            table = [[int(((vals.map(lambda v: str(v) if v is not None else "\x00") == k) &
                           (d.experiment_group == a)).sum()) for k in keys] for a in x["arms"]]
            n = sum(map(sum, table))
            rows, cols = len(table), len(keys)
            dof = (rows - 1) * (cols - 1)
            chi2 = 0.0
            for i in range(rows):
                for j in range(cols):
                    exp = sum(table[i]) * sum(table[r][j] for r in range(rows)) / n
                    if exp > 0:
                        dev = abs(table[i][j] - exp)
                        dev = max(dev - 0.5, 0.0) if dof == 1 else dev
                        chi2 += dev * dev / exp
            r = got[(e, attr)]
            assert r.dof == dof
            assert close(r.chi2, 0.0 if dof == 0 else chi2) and close(r.p_value, 1.0 if dof == 0 else B.chi2_sf(chi2, dof))


@pytest.mark.parametrize("metric", ["had_click", "had_contact"])
def test_ztest_and_intervals(setup, metric):
    mart, reg_df, pdf, reg = setup
    z = {r.experiment_id: r for r in ev.proportion_ztest(mart, reg_df).collect() if r.metric == metric}
    w = {r.experiment_id: r for r in ev.wald_diff_interval(mart, reg_df).collect() if r.metric == metric}
    wil = {(r.experiment_id, r.experiment_group): r for r in ev.wilson_intervals(mart, reg_df).collect() if r.metric == metric}
    for e, x in reg.items():
        k_t, n_t, k_c, n_c = arm_counts(pdf[pdf.experiment_id == e], x, metric)
        want = B.ztest(k_t, n_t, k_c, n_c)
        for k, v in want.items():
            assert close(getattr(z[e], k), v), (e, k)
        za = B.zq(1 - x["alpha"] / 2)
        r_t, r_c = B.div(k_t, n_t), B.div(k_c, n_c)
        if r_t is not None and r_c is not None:
            half = za * math.sqrt(r_t * (1 - r_t) / n_t + r_c * (1 - r_c) / n_c)
            assert close(w[e].ci_low, r_t - r_c - half) and close(w[e].ci_high, r_t - r_c + half)
        for arm, k, n in ((x["arms"][0], k_c, n_c), (x["arms"][1], k_t, n_t)):
            if n:
                r = k / n
                centre, spread = r + za * za / (2 * n), za * math.sqrt(r * (1 - r) / n + za * za / (4 * n * n))
                assert close(wil[(e, arm)].low, (centre - spread) / (1 + za * za / n))
                assert close(wil[(e, arm)].high, (centre + spread) / (1 + za * za / n))


def test_readout_and_decision(setup):
    mart, reg_df, pdf, reg = setup
    got = {r.experiment_id: r for r in ev.ab_test_readout(mart, reg_df).collect()}
    for e, x in reg.items():
        d = pdf[pdf.experiment_id == e]
        k_t, n_t, k_c, n_c = arm_counts(d, x, x["primary_metric"])
        prim = B.ztest(k_t, n_t, k_c, n_c)
        obs = [int((d.experiment_group == a).sum()) for a in x["arms"]]
        n = sum(obs)
        srm_p = B.chi2_sf(sum((o - n * wt) ** 2 / (n * wt) for o, wt in zip(obs, x["weights"])), len(obs) - 1) if n else None
        gp, g_drop = None, None
        if x["guardrail_metric"]:
            sub = d[d[x["primary_metric"]] == 1]
            g = B.ztest(*arm_counts(sub, x, x["guardrail_metric"]))
            gp = g["p_value"]
            g_drop = g["rate_treatment"] is not None and g["rate_control"] is not None and g["rate_treatment"] < g["rate_control"]
        if srm_p is not None and srm_p < x["alpha"]:
            decision = "invalid_srm"
        elif gp is not None and gp < x["alpha"] and g_drop:
            decision = "guardrail_violated"
        elif prim["p_value"] is not None and prim["p_value"] < x["alpha"] and prim["lift"] >= x["mde"]:
            decision = "ship"
        else:
            decision = "do_not_ship"
        r = got[e]
        assert close(r.srm_p, srm_p) and close(r.p_value, prim["p_value"]) and close(r.guardrail_p, gp)
        assert r.decision == decision


def test_aa_test(setup):
    mart, reg_df, pdf, reg = setup
    got = {(r.experiment_id, r.salt): r for r in ev.aa_test(mart, reg_df).collect()}
    for e, x in reg.items():
        d = pdf[(pdf.experiment_id == e) & (pdf.experiment_group == x["arms"][0])]
        for i in range(1, 21):
            salt = f"aa-{i}"
            half_a = d.analysis_id.map(lambda a: int(hashlib.md5(f"{salt}:{a}".encode()).hexdigest()[:8], 16) < 2 ** 31)
            a, b = d[half_a], d[~half_a]
            want = B.ztest(int(b.had_click.sum()), len(b), int(a.had_click.sum()), len(a))
            r = got[(e, salt)]
            assert (r.n_a, r.n_b) == (len(a), len(b)) and close(r.z, want["z"]) and close(r.p_value, want["p_value"])


def test_bucketed_ttest(setup):
    mart, reg_df, pdf, reg = setup
    got = {r.experiment_id: r for r in ev.bucketed_ttest(mart, reg_df).collect()}
    for e, x in reg.items():
        d = pdf[pdf.experiment_id == e].copy()
        d["bucket"] = d.analysis_id.map(lambda a: int(100 * int(hashlib.md5(f"bucket:{a}".encode()).hexdigest()[:8], 16) / 2 ** 32))
        stats = {}
        for arm in x["arms"][:2]:
            g = d[d.experiment_group == arm].groupby("bucket")[["n_clicks", "n_page_views"]].sum()
            g = g[g.n_page_views > 0]
            stats[arm] = (g.n_clicks / g.n_page_views).tolist()
        vc, vt = stats[x["arms"][0]], stats[x["arms"][1]]
        bc, bt = len(vc), len(vt)
        r = got[e]
        assert (r.buckets_control, r.buckets_treatment) == (bc, bt)
        if bc < 2 or bt < 2:  # no variance in one arm
            assert r.t is None and r.p_value is None
        else:
            mc, mt = sum(vc) / bc, sum(vt) / bt
            ssc = sum((v - mc) ** 2 for v in vc)
            sst = sum((v - mt) ** 2 for v in vt)
            sp2 = (ssc + sst) / (bc + bt - 2)
            t = (mt - mc) / math.sqrt(sp2 * (1 / bc + 1 / bt))
            assert close(r.t, t) and close(r.p_value, B.t_sf2(t, bc + bt - 2), 1e-8)


def test_power_and_mde(setup):
    mart, reg_df, pdf, reg = setup
    got = {r.experiment_id: r for r in ev.power_and_mde(mart, reg_df).collect()}
    for e, x in reg.items():
        k_t, n_t, k_c, n_c = arm_counts(pdf[pdf.experiment_id == e], x, x["primary_metric"])
        rc = k_c / n_c
        se = math.sqrt(rc * (1 - rc) * (1 / n_t + 1 / n_c)) if n_t and n_c else None
        r = got[e]
        if se:
            za, zb = B.zq(1 - x["alpha"] / 2), B.zq(x["power"])
            assert close(r.mde_abs, (za + zb) * se) and close(r.power, B.NormalDist().cdf(rc * x["mde"] / se - za))


def test_segment_tests(setup):
    mart, reg_df, pdf, reg = setup
    got = {(r.experiment_id, r.segment, r.segment_value): r for r in ev.segment_lift_tests(mart, reg_df).collect()}
    dec = {(r.experiment_id, r.segment, r.segment_value): r for r in ev.launch_decisions_by_segment(mart, reg_df).collect()}
    guard = {(r.experiment_id, r.segment, r.segment_value): r for r in ev.guardrail_by_segment(mart, reg_df).collect()}
    count = 0
    for e, x in reg.items():
        d = pdf[pdf.experiment_id == e]
        for seg in ("device_type", "region", "user_type"):
            values = d[seg].map(lambda v: None if pd.isna(v) else v)
            for value in set(values):
                sub = d[values.map(lambda v: v == value if value is not None else v is None)]
                key = (e, seg, value)
                want = B.ztest(*arm_counts(sub, x, "had_click"))
                assert close(got[key].z, want["z"]) and close(got[key].p_value, want["p_value"])
                assert dec[key].n_users == len(sub)
                if x["guardrail_metric"]:
                    g = B.ztest(*arm_counts(sub[sub[x["primary_metric"]] == 1], x, x["guardrail_metric"]))
                    assert close(guard[key].z, g["z"]) and close(guard[key].p_value, g["p_value"])
                else:
                    assert key not in guard
                count += 1
    assert count == len(got) == len(dec)
