"""Experiment evaluation over the per-user mart.

Every operator aggregates the mart on the cluster (map-side partial aggregation, one small
shuffle) and applies the test formulas as column expressions on the aggregated rows; no
user row reaches the driver. ``by`` adds grouping columns so that one job evaluates many
segments at once. Control is the first arm of the registry, treatment the second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.hashing import TWO_POW_32, h32, salted_unit
from clickmart.functions.stats import chi2_sf, norm_cdf, ratio, t_sf_two_sided, two_proportion_ztest
from clickmart.operators.common import join_null_safe
from clickmart.operators.experiment_mart import ATTRIBUTES
from clickmart.operators.registry import experiment_arms, small, with_quantiles

USER_METRICS = ("had_click", "had_contact")
SEGMENTS = ("device_type", "region", "user_type")


def metric_value(name: str) -> Column:
    """The mart's 0/1 metric named by a column (a registry field such as primary_metric)."""
    return F.expr("CASE " + " ".join(f"WHEN {name} = '{m}' THEN {m}" for m in USER_METRICS) + " END")


def _control() -> Column:
    return F.expr("experiment_group = try_element_at(_x_arms, 1)")


def _treatment() -> Column:
    return F.expr("experiment_group = try_element_at(_x_arms, 2)")


def _with_registry(mart: DataFrame, experiments: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    reg = experiments.select("experiment_id", F.col("arms").alias("_x_arms"), *cols)
    return mart.join(small(reg), "experiment_id")


def unpivot_segments(mart: DataFrame, segments: Sequence[str] = SEGMENTS,
                     name: str = "segment", value: str = "segment_value") -> DataFrame:
    """One row per user and segment column, with the value as text (NULL kept as NULL)."""
    items = F.array(*[F.struct(F.lit(s).alias("n"), F.col(s).cast("string").alias("v")) for s in segments])
    return mart.withColumn("_seg", F.explode(items)).withColumn(name, F.col("_seg.n")) \
        .withColumn(value, F.col("_seg.v")).drop("_seg")


# --------------------------------------------------------------------------- summaries


def arm_summary(mart: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment, metric and arm: users, successes and rate.

    Metrics are had_click, had_contact and had_contact_given_click (contacts among users who
    clicked). Every arm of the registry appears, with zeros when it has no users.
    """
    per_arm = mart.groupBy("experiment_id", "experiment_group").agg(
        F.count("*").alias("n"),
        F.sum("had_click").alias("k_click"),
        F.sum("had_contact").alias("k_contact"),
        F.sum(F.when(F.col("had_click") == 1, F.col("had_contact")).otherwise(0)).alias("k_cc"),
    )
    grid = small(experiment_arms(experiments).select("experiment_id", "experiment_group"))
    full = grid.join(per_arm, ["experiment_id", "experiment_group"], "left").na.fill(0, ["n", "k_click", "k_contact", "k_cc"])
    metrics = F.array(
        F.struct(F.lit("had_click").alias("metric"), F.col("n").alias("u"), F.col("k_click").alias("s")),
        F.struct(F.lit("had_contact").alias("metric"), F.col("n").alias("u"), F.col("k_contact").alias("s")),
        F.struct(F.lit("had_contact_given_click").alias("metric"), F.col("k_click").alias("u"), F.col("k_cc").alias("s")),
    )
    return full.select("experiment_id", "experiment_group", F.inline(metrics)).select(
        "experiment_id", "metric", "experiment_group",
        F.col("u").cast("bigint").alias("n_users"),
        F.col("s").cast("bigint").alias("n_success"),
        ratio("s", "u").alias("rate"),
    )


def _attribute_cells(mart: DataFrame, attrs: Sequence[str]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attrs])
    return (mart.select("experiment_id", "experiment_group", F.inline(items))
            .groupBy("experiment_id", "attribute", "value", "experiment_group").agg(F.count("*").alias("n_users")))


def balance_crosstab(mart: DataFrame, experiments: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Arm-by-value user counts and within-arm shares for each attribute, zero cells included.

    Values are the attribute as text; NULL is a value of its own. Every value present in the
    experiment is crossed with every registry arm.
    """
    cells = _attribute_cells(mart, attrs)
    values = cells.select("experiment_id", "attribute", "value").distinct()
    arms = small(experiment_arms(experiments).select("experiment_id", "experiment_group"))
    grid = values.join(arms, "experiment_id")
    full = join_null_safe(grid, cells, ["experiment_id", "attribute", "value", "experiment_group"], "left") \
        .withColumn("n_users", F.coalesce(F.col("n_users"), F.lit(0)).cast("bigint"))
    arm_total = F.sum("n_users").over(Window.partitionBy("experiment_id", "attribute", "experiment_group"))
    return full.select("experiment_id", "attribute", "value", "experiment_group", "n_users",
                       ratio(F.col("n_users"), arm_total).alias("share"))


def segment_rates(mart: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Descriptive click rate and user count per segment value and arm (no test is made)."""
    long = unpivot_segments(mart, segments)
    return long.groupBy("experiment_id", "segment", "segment_value", "experiment_group").agg(
        F.count("*").alias("n"), F.avg("had_click").alias("ctr"))


def ratio_metrics(mart: DataFrame) -> DataFrame:
    """Event-level clicks per view and contacts per click per arm; descriptive only."""
    agg = mart.groupBy("experiment_id", "experiment_group").agg(
        F.sum("n_page_views").cast("bigint").alias("page_views"),
        F.sum("n_clicks").cast("bigint").alias("clicks"),
        F.sum("n_contacts").cast("bigint").alias("contacts"),
    )
    return agg.withColumn("clicks_per_view", ratio("clicks", "page_views")) \
        .withColumn("contacts_per_click", ratio("contacts", "clicks"))


# --------------------------------------------------------------------------- tests


def srm_chi2(mart: DataFrame, experiments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sample-ratio chi-square per (experiment_id, *by) against the planned weights.

    Returns n per arm position 0 and 1, expected counts, chi2, dof and p_value; an arm
    without users counts 0 and N = 0 gives NULL statistics.
    """
    counts = mart.groupBy("experiment_id", *by, "experiment_group").agg(F.count("*").alias("o"))
    arms = small(experiment_arms(experiments))
    if by:
        keys = counts.select("experiment_id", *by).distinct()
        grid = keys.join(arms, "experiment_id")
    else:
        grid = arms
    full = join_null_safe(grid, counts, ["experiment_id", *by, "experiment_group"], "left") \
        .withColumn("o", F.coalesce("o", F.lit(0)).cast("double"))
    total = F.sum("o").over(Window.partitionBy("experiment_id", *by))
    full = full.withColumn("e", total * F.col("weight"))
    term = F.try_divide((F.col("o") - F.col("e")) * (F.col("o") - F.col("e")), F.col("e"))
    agg = full.groupBy("experiment_id", *by).agg(
        F.sum(F.when(F.col("arm_pos") == 0, F.col("o"))).cast("bigint").alias("n_control"),
        F.sum(F.when(F.col("arm_pos") == 1, F.col("o"))).cast("bigint").alias("n_treatment"),
        F.sum(F.when(F.col("arm_pos") == 0, F.col("e"))).alias("expected_control"),
        F.sum(F.when(F.col("arm_pos") == 1, F.col("e"))).alias("expected_treatment"),
        F.sum("o").alias("n_total"),
        F.sum(term).alias("_chi2"),
        (F.count("*") - 1).cast("int").alias("dof"),
    )
    keep = [c for c in agg.columns if c != "_chi2"]
    return agg.select(*keep, F.when(F.col("n_total") > 0, F.col("_chi2")).alias("chi2"),
                      chi2_sf("CASE WHEN n_total > 0 THEN _chi2 END", "dof").alias("p_value"))


def srm_test(mart: DataFrame, experiments: DataFrame) -> DataFrame:
    """Sample-ratio mismatch: do the arm sizes fit the planned split? One row per experiment."""
    reg = experiments.select("experiment_id", "alpha")
    out = srm_chi2(mart, experiments).join(small(reg), "experiment_id")
    return out.select(
        "experiment_id",
        F.coalesce("n_control", F.lit(0)).cast("bigint").alias("n_control"),
        F.coalesce("n_treatment", F.lit(0)).cast("bigint").alias("n_treatment"),
        "expected_control", "expected_treatment", "chi2", "dof", "p_value",
        F.coalesce(F.col("p_value") < F.col("alpha"), F.lit(False)).alias("mismatch"),
    )


def balance_test(mart: DataFrame, experiments: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Chi-square independence of arm and each attribute, with Yates' correction when dof = 1."""
    cells = balance_crosstab(mart, experiments, attrs).select(
        "experiment_id", "attribute", "value", "experiment_group", F.col("n_users").cast("double").alias("o"))
    key = ["experiment_id", "attribute"]
    w_all = Window.partitionBy(*key)
    row_total = F.sum("o").over(Window.partitionBy(*key, "experiment_group"))
    col_total = F.sum("o").over(Window.partitionBy(*key, "value"))
    n = F.sum("o").over(w_all)
    cells = cells.withColumn("e", F.try_divide(row_total * col_total, n)) \
        .withColumn("n_rows", F.size(F.collect_set("experiment_group").over(w_all))) \
        .withColumn("n_cols", F.size(F.collect_set(F.coalesce(F.col("value"), F.lit("\u0000null"))).over(w_all)))
    cells = cells.withColumn("dof", ((F.col("n_rows") - 1) * (F.col("n_cols") - 1)).cast("int"))
    dev = F.abs(F.col("o") - F.col("e"))
    adj = F.when(F.col("dof") == 1, F.greatest(dev - 0.5, F.lit(0.0))).otherwise(dev)
    term = F.when(F.col("e") > 0, adj * adj / F.col("e")).otherwise(F.lit(0.0))
    agg = cells.groupBy(*key).agg(F.sum(term).alias("chi2"), F.first("dof").alias("dof"))
    reg = experiments.select("experiment_id", "alpha")
    out = agg.join(small(reg), "experiment_id")
    p = F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_sf("chi2", "dof"))
    chi2 = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("chi2"))
    return out.select("experiment_id", "attribute", chi2.alias("chi2"), "dof", p.alias("p_value"),
                      F.coalesce(p > F.col("alpha"), F.lit(False)).alias("balanced"))


def _metric_totals(mart: DataFrame, experiments: DataFrame, by: Sequence[str] = (),
                   metrics: Sequence[str] = USER_METRICS) -> DataFrame:
    m = _with_registry(mart, experiments)
    aggs = [F.count_if(_control()).alias("n_c"), F.count_if(_treatment()).alias("n_t")]
    for name in metrics:
        aggs += [F.sum(F.when(_control(), F.col(name)).otherwise(0)).alias(f"k_c_{name}"),
                 F.sum(F.when(_treatment(), F.col(name)).otherwise(0)).alias(f"k_t_{name}")]
    return _every_experiment(m.groupBy("experiment_id", *by).agg(*aggs), experiments, by)


def _every_experiment(totals: DataFrame, experiments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-experiment totals with a zero row for registered experiments without users.

    With ``by`` only groups that have users exist, so the totals are returned unchanged.
    """
    if by:
        return totals
    counts = [c for c in totals.columns if c != "experiment_id"]
    return small(experiments.select("experiment_id")).join(totals, "experiment_id", "left").na.fill(0, counts)


def _long_metrics(totals: DataFrame, by: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(f"k_c_{name}").alias("k_c"),
                               F.col(f"k_t_{name}").alias("k_t")) for name in metrics])
    return totals.select("experiment_id", *by, "n_c", "n_t", F.inline(items))


def proportion_ztest(mart: DataFrame, experiments: DataFrame, metrics: Sequence[str] = USER_METRICS) -> DataFrame:
    """Pooled two-sided z-test of treatment against control per experiment and metric."""
    long = _long_metrics(_metric_totals(mart, experiments, (), metrics), (), metrics)
    long = long.join(small(experiments.select("experiment_id", "alpha")), "experiment_id")
    t = two_proportion_ztest("k_t", "n_t", "k_c", "n_c")
    return long.select(
        "experiment_id", "metric",
        F.col("n_c").cast("bigint").alias("n_control"), F.col("n_t").cast("bigint").alias("n_treatment"),
        t["rate_control"].alias("rate_control"), t["rate_treatment"].alias("rate_treatment"),
        t["lift"].alias("lift"), t["z"].alias("z"), t["p_value"].alias("p_value"),
        F.coalesce(t["p_value"] < F.col("alpha"), F.lit(False)).alias("significant"),
    )


def _wald(r_t: Column, n_t: Column, r_c: Column, n_c: Column, z: Column) -> dict[str, Column]:
    half = z * F.sqrt(F.try_divide(r_t * (F.lit(1.0) - r_t), n_t.cast("double"))
                      + F.try_divide(r_c * (F.lit(1.0) - r_c), n_c.cast("double")))
    diff = r_t - r_c
    return {"diff": diff, "ci_low": diff - half, "ci_high": diff + half}


def wald_diff_interval(mart: DataFrame, experiments: DataFrame, metrics: Sequence[str] = USER_METRICS) -> DataFrame:
    """Unpooled Wald interval for treatment minus control, per experiment and metric."""
    long = _long_metrics(_metric_totals(mart, experiments, (), metrics), (), metrics)
    long = long.join(small(with_quantiles(experiments).select("experiment_id", "alpha", "_za")), "experiment_id")
    r_t, r_c = ratio("k_t", "n_t"), ratio("k_c", "n_c")
    w = _wald(r_t, F.col("n_t"), r_c, F.col("n_c"), F.col("_za"))
    return long.select("experiment_id", "metric", w["diff"].alias("diff"), w["ci_low"].alias("ci_low"),
                       w["ci_high"].alias("ci_high"), (F.lit(1.0) - F.col("alpha")).alias("confidence"))


def _decision_totals(mart: DataFrame, experiments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (experiment_id, *by): arm sizes and successes on the primary and guardrail metrics."""
    m = _with_registry(mart, experiments, ["primary_metric", "guardrail_metric"])
    prim = metric_value("primary_metric")
    guard = metric_value("guardrail_metric")
    p1 = prim == 1
    return m.groupBy("experiment_id", *by).agg(
        F.count("*").alias("n_users"),
        F.count_if(_control()).alias("n_c"),
        F.count_if(_treatment()).alias("n_t"),
        F.count_if(_control() & p1).alias("kp_c"),
        F.count_if(_treatment() & p1).alias("kp_t"),
        F.count_if(_control() & p1 & (guard == 1)).alias("kg_c"),
        F.count_if(_treatment() & p1 & (guard == 1)).alias("kg_t"),
    ).transform(lambda t: _every_experiment(t, experiments, by))


def guardrail_test(mart: DataFrame, experiments: DataFrame) -> DataFrame:
    """z-test of the guardrail metric among users whose primary metric is 1.

    Violated only by a significant drop in treatment. Users with the guardrail but not the
    primary metric are left out, so this is a warning sign rather than a causal estimate.
    """
    totals = _decision_totals(mart, experiments)
    reg = experiments.where(F.col("guardrail_metric").isNotNull()).select("experiment_id", "alpha")
    out = totals.join(small(reg), "experiment_id")
    t = two_proportion_ztest("kg_t", "kp_t", "kg_c", "kp_c")
    violated = (t["p_value"] < F.col("alpha")) & (t["rate_treatment"] < t["rate_control"])
    return out.select(
        "experiment_id",
        F.col("kp_c").cast("bigint").alias("n_control"), F.col("kp_t").cast("bigint").alias("n_treatment"),
        t["rate_control"].alias("rate_control"), t["rate_treatment"].alias("rate_treatment"),
        t["z"].alias("z"), t["p_value"].alias("p_value"),
        F.coalesce(violated, F.lit(False)).alias("violated"),
    )


def wilson_intervals(mart: DataFrame, experiments: DataFrame, metrics: Sequence[str] = USER_METRICS) -> DataFrame:
    """Wilson score interval per experiment, metric and registry arm, with error-bar lengths."""
    per_arm = mart.groupBy("experiment_id", "experiment_group").agg(
        F.count("*").alias("n"), *[F.sum(m).alias(f"k_{m}") for m in metrics])
    grid = small(experiment_arms(experiments).select("experiment_id", "experiment_group"))
    full = grid.join(per_arm, ["experiment_id", "experiment_group"], "left")
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"k_{m}").alias("k")) for m in metrics])
    long = full.select("experiment_id", "experiment_group", F.coalesce("n", F.lit(0)).alias("n"), F.inline(items))
    long = long.join(small(with_quantiles(experiments).select("experiment_id", "_za")), "experiment_id")
    z = F.col("_za")
    n = F.when(F.col("n") > 0, F.col("n").cast("double"))
    r = ratio(F.coalesce("k", F.lit(0)), n)
    centre = r + z * z / (n * 2)
    spread = z * F.sqrt(r * (F.lit(1.0) - r) / n + z * z / (n * n * 4))
    denom = F.lit(1.0) + z * z / n
    # At rates of 0 and 1 rounding would put a bound just outside.
    low = F.when(r.isNotNull(), F.greatest(F.lit(0.0), F.least(r, (centre - spread) / denom)))
    high = F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(r, (centre + spread) / denom)))
    return long.select(
        "experiment_id", "metric", "experiment_group", F.col("n").cast("bigint").alias("n"),
        r.alias("rate"), low.alias("low"), high.alias("high"),
        (r - low).alias("err_low"), (high - r).alias("err_high"),
    )


def launch_decision_columns(t: DataFrame) -> DataFrame:
    """Adds the primary and guardrail tests and the decision to decision totals with srm_p.

    First match wins: invalid_srm, guardrail_violated, ship (significant and lift >= mde),
    else do_not_ship. Undefined statistics count as not significant.
    """
    prim = two_proportion_ztest("kp_t", "n_t", "kp_c", "n_c")
    guard = two_proportion_ztest("kg_t", "kp_t", "kg_c", "kp_c")
    has_guard = F.col("guardrail_metric").isNotNull()
    out = t.select("*", *[prim[k].alias(k) for k in ("rate_control", "rate_treatment", "lift", "z", "p_value")],
                   F.when(has_guard, guard["p_value"]).alias("guardrail_p"),
                   F.when(has_guard, guard["rate_treatment"] < guard["rate_control"]).alias("_g_drop"))
    decision = (F.when(F.col("srm_p") < F.col("alpha"), "invalid_srm")
                .when((F.col("guardrail_p") < F.col("alpha")) & F.col("_g_drop"), "guardrail_violated")
                .when((F.col("p_value") < F.col("alpha")) & (F.col("lift") >= F.col("mde")), "ship")
                .otherwise("do_not_ship"))
    return out.select(*[c for c in out.columns if c != "_g_drop"], decision.alias("decision"))


def _decisions(mart: DataFrame, experiments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    totals = _decision_totals(mart, experiments, by)
    srm = srm_chi2(mart, experiments, by).select("experiment_id", *by, F.col("p_value").alias("srm_p"))
    reg = with_quantiles(experiments).select("experiment_id", "alpha", "mde", "guardrail_metric", "_za")
    t = join_null_safe(totals, srm, ["experiment_id", *by], "left").join(small(reg), "experiment_id")
    return launch_decision_columns(t)


def ab_test_readout(mart: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per experiment: SRM, primary test, Wald interval, guardrail and the decision."""
    d = _decisions(mart, experiments)
    w = _wald(F.col("rate_treatment"), F.col("n_t"), F.col("rate_control"), F.col("n_c"), F.col("_za"))
    return d.select(
        "experiment_id",
        F.col("n_c").cast("bigint").alias("n_control"), F.col("n_t").cast("bigint").alias("n_treatment"),
        "srm_p", "rate_control", "rate_treatment", "lift", "z", "p_value",
        w["ci_low"].alias("ci_low"), w["ci_high"].alias("ci_high"), "guardrail_p", "decision",
    )


def launch_decisions_by_segment(mart: DataFrame, experiments: DataFrame,
                                segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """The launch rule applied inside each segment value; descriptive, never the decision."""
    long = unpivot_segments(mart, segments)
    d = _decisions(long, experiments, ["segment", "segment_value"])
    return d.select("experiment_id", "segment", "segment_value",
                    F.col("n_users").cast("bigint").alias("n_users"), "lift", "decision")


def guardrail_by_segment(mart: DataFrame, experiments: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """The guardrail z-test inside each segment value, for experiments with a guardrail.

    Population and rule are those of :func:`guardrail_test`; no correction for the number
    of segments, and segments never change the launch decision.
    """
    long = unpivot_segments(mart, segments)
    totals = _decision_totals(long, experiments, ["segment", "segment_value"])
    reg = experiments.where(F.col("guardrail_metric").isNotNull()).select("experiment_id", "alpha")
    out = totals.join(small(reg), "experiment_id")
    t = two_proportion_ztest("kg_t", "kp_t", "kg_c", "kp_c")
    violated = (t["p_value"] < F.col("alpha")) & (t["rate_treatment"] < t["rate_control"])
    return out.select(
        "experiment_id", "segment", "segment_value",
        F.col("kp_c").cast("bigint").alias("n_control"), F.col("kp_t").cast("bigint").alias("n_treatment"),
        t["rate_control"].alias("rate_control"), t["rate_treatment"].alias("rate_treatment"),
        t["z"].alias("z"), t["p_value"].alias("p_value"),
        F.coalesce(violated, F.lit(False)).alias("violated"),
    )


def segment_lift_tests(mart: DataFrame, experiments: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Click-rate z-test inside each segment value, with no multiple-test correction."""
    long = unpivot_segments(mart, segments)
    totals = _metric_totals(long, experiments, ["segment", "segment_value"], ["had_click"])
    totals = totals.join(small(experiments.select("experiment_id", "alpha")), "experiment_id")
    t = two_proportion_ztest("k_t_had_click", "n_t", "k_c_had_click", "n_c")
    return totals.select(
        "experiment_id", "segment", "segment_value",
        F.col("n_c").cast("bigint").alias("n_control"), F.col("n_t").cast("bigint").alias("n_treatment"),
        t["rate_control"].alias("rate_control"), t["rate_treatment"].alias("rate_treatment"),
        t["lift"].alias("lift"), t["z"].alias("z"), t["p_value"].alias("p_value"),
        F.coalesce(t["p_value"] < F.col("alpha"), F.lit(False)).alias("significant"),
    )


def power_and_mde(mart: DataFrame, experiments: DataFrame) -> DataFrame:
    """Detectable effect and power at the observed arm sizes (the sample-size formula inverted)."""
    t = _decision_totals(mart, experiments)
    reg = with_quantiles(experiments).select("experiment_id", "mde", "_za", "_zb")
    t = t.join(small(reg), "experiment_id")
    t = t.withColumn("_rc", ratio("kp_c", "n_c"))
    rc = F.col("_rc")
    t = t.withColumn("_se", F.sqrt(rc * (F.lit(1.0) - rc) * (ratio(F.lit(1.0), "n_t") + ratio(F.lit(1.0), "n_c"))))
    se = F.when(F.col("_se") > 0, F.col("_se"))
    za, zb = F.col("_za"), F.col("_zb")
    mde_abs = (za + zb) * se
    power = norm_cdf("try_divide(_rc * mde, CASE WHEN _se > 0 THEN _se END) - _za")
    return t.select(
        "experiment_id",
        F.col("n_c").cast("bigint").alias("n_control"), F.col("n_t").cast("bigint").alias("n_treatment"),
        rc.alias("rate_control"), mde_abs.alias("mde_abs"), ratio(mde_abs, rc).alias("mde_rel"),
        power.alias("power"),
    )


# --------------------------------------------------------------------------- robustness checks


def aa_test(mart: DataFrame, experiments: DataFrame, salts: Sequence[str] | None = None) -> DataFrame:
    """A/A check: split each experiment's control users in halves under many salts and z-test them.

    Each user row is repeated once per salt inside its task (no shuffle), and the halves
    are counted with partial aggregation.
    """
    salts = list(salts) if salts is not None else [f"aa-{i}" for i in range(1, 21)]
    m = _with_registry(mart, experiments).where(_control())
    m = m.withColumn("salt", F.explode(F.array(*[F.lit(s) for s in salts])))
    in_a = salted_unit(F.col("salt"), F.col("analysis_id")) < 0.5
    agg = m.groupBy("experiment_id", "salt").agg(
        F.count_if(in_a).alias("n_a"), F.count_if(~in_a).alias("n_b"),
        F.sum(F.when(in_a, F.col("had_click")).otherwise(0)).alias("k_a"),
        F.sum(F.when(~in_a, F.col("had_click")).otherwise(0)).alias("k_b"),
    )
    grid = small(experiments.select("experiment_id", "alpha",
                                    F.explode(F.array(*[F.lit(s) for s in salts])).alias("salt")))
    agg = grid.join(agg, ["experiment_id", "salt"], "left").na.fill(0, ["n_a", "n_b", "k_a", "k_b"])
    t = two_proportion_ztest("k_b", "n_b", "k_a", "n_a")
    return agg.select(
        "experiment_id", "salt", F.col("n_a").cast("bigint").alias("n_a"), F.col("n_b").cast("bigint").alias("n_b"),
        t["rate_control"].alias("rate_a"), t["rate_treatment"].alias("rate_b"),
        t["z"].alias("z"), t["p_value"].alias("p_value"),
        F.coalesce(t["p_value"] < F.col("alpha"), F.lit(False)).alias("significant"),
    )


def bucketed_ttest(mart: DataFrame, experiments: DataFrame, n_buckets: int = 100, salt: str = "bucket") -> DataFrame:
    """Clicks per view compared between arms on hashed user buckets with a pooled Student t-test.

    The bucket salt differs from the assignment salt, so buckets cut across the arms' hash
    ranges.
    """
    m = _with_registry(mart, experiments)
    bucket = F.floor(F.lit(float(n_buckets)) * h32(F.concat(F.lit(salt + ":"), F.col("analysis_id")))
                     / F.lit(TWO_POW_32)).cast("int")
    arm = F.when(_control(), "c").when(_treatment(), "t")
    per_bucket = (m.withColumn("_arm", arm).where(F.col("_arm").isNotNull())
                  .groupBy("experiment_id", "_arm", bucket.alias("bucket"))
                  .agg(F.sum("n_clicks").alias("clicks"), F.sum("n_page_views").alias("views"))
                  .where(F.col("views") > 0)
                  .withColumn("value", ratio("clicks", "views")))
    per_arm = per_bucket.groupBy("experiment_id").agg(
        F.count_if(F.col("_arm") == "c").cast("int").alias("b_c"),
        F.count_if(F.col("_arm") == "t").cast("int").alias("b_t"),
        F.avg(F.when(F.col("_arm") == "c", F.col("value"))).alias("mean_c"),
        F.avg(F.when(F.col("_arm") == "t", F.col("value"))).alias("mean_t"),
        F.var_samp(F.when(F.col("_arm") == "c", F.col("value"))).alias("s_c"),
        F.var_samp(F.when(F.col("_arm") == "t", F.col("value"))).alias("s_t"),
    )
    reg = experiments.select("experiment_id", "alpha")
    out = small(reg).join(per_arm, "experiment_id", "left")
    b_c = F.coalesce("b_c", F.lit(0))
    b_t = F.coalesce("b_t", F.lit(0))
    dof = b_c + b_t - 2
    # An arm with a single bucket has no variance, so the test is undefined.
    sp2 = F.when((b_c > 1) & (b_t > 1), ((b_c - 1) * F.col("s_c") + (b_t - 1) * F.col("s_t")) / dof)
    se = F.sqrt(sp2 * (ratio(F.lit(1.0), b_c) + ratio(F.lit(1.0), b_t)))
    t = F.try_divide(F.col("mean_t") - F.col("mean_c"), F.when(se > 0, se))
    out = out.select(
        "experiment_id", "alpha", b_c.cast("int").alias("buckets_control"), b_t.cast("int").alias("buckets_treatment"),
        F.col("mean_c").alias("mean_control"), F.col("mean_t").alias("mean_treatment"),
        t.alias("t"), F.when(dof > 0, dof).cast("int").alias("dof"))
    p = t_sf_two_sided("t", "dof")
    return out.select("experiment_id", "buckets_control", "buckets_treatment", "mean_control", "mean_treatment",
                      "t", "dof", p.alias("p_value"), F.coalesce(p < F.col("alpha"), F.lit(False)).alias("significant"))


#: Buckets of users that the bootstrap draws; thousands make the interval as wide as single users do.
BOOTSTRAP_BUCKETS = 4096


def bootstrap_lift_interval(mart: DataFrame, experiments: DataFrame, n_replicates: int = 200,
                            seed: int = 7, confidence: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval of the relative click-rate lift, resampling users.

    Users are hashed into ``BOOTSTRAP_BUCKETS`` buckets, whose totals are summed once. In each
    replicate every bucket gets an independent Poisson(1) weight from a hash of (seed,
    replicate, bucket), the standard distributed stand-in for drawing with replacement. So the
    replicates multiply a fixed number of rows, however many users there are.
    """
    import math

    # Cumulative Poisson(1) probabilities P(W <= k) for k = 0..19; a weight is the first k
    # whose cumulative probability exceeds a uniform draw (a CASE chain, so it compiles).
    cdf, term, acc = [], math.exp(-1.0), 0.0
    for k in range(20):
        acc += term
        cdf.append(acc)
        term /= (k + 1)
    draw = f"(xxhash64({int(seed)}, b, bucket) & {0x1FFFFFFFFFFFFF}) / {float(2 ** 53)!r}"
    weight = F.expr("CASE " + " ".join(f"WHEN {draw} < {c!r} THEN {k}" for k, c in enumerate(cdf)) + " ELSE 20 END")
    m = _with_registry(mart, experiments)
    arm = F.when(_control(), "c").when(_treatment(), "t")
    m = m.withColumn("_arm", arm).where(F.col("_arm").isNotNull())
    totals = (m.groupBy("experiment_id", "_arm", F.pmod(F.xxhash64(F.lit(int(seed)), "analysis_id"), F.lit(BOOTSTRAP_BUCKETS)).alias("bucket"))
              .agg(F.count("*").alias("users"), F.sum("had_click").alias("clicks")))
    m = totals.withColumn("b", F.explode(F.sequence(F.lit(1), F.lit(n_replicates))))
    reps = m.withColumn("w", weight).groupBy("experiment_id", "b").agg(
        F.sum(F.when(F.col("_arm") == "c", F.col("w") * F.col("users"))).alias("w_c"),
        F.sum(F.when(F.col("_arm") == "c", F.col("w") * F.col("clicks"))).alias("k_c"),
        F.sum(F.when(F.col("_arm") == "t", F.col("w") * F.col("users"))).alias("w_t"),
        F.sum(F.when(F.col("_arm") == "t", F.col("w") * F.col("clicks"))).alias("k_t"),
    ).withColumn("lift", ratio(ratio("k_t", "w_t"), ratio("k_c", "w_c")) - 1)
    point = _metric_totals(mart, experiments, (), ["had_click"]).select(
        "experiment_id", (ratio(ratio("k_t_had_click", "n_t"), ratio("k_c_had_click", "n_c")) - 1).alias("lift"))
    ci = reps.groupBy("experiment_id").agg(
        F.count("lift").cast("int").alias("n_replicates"),
        F.percentile(F.col("lift"), F.array(F.lit((1 - confidence) / 2), F.lit((1 + confidence) / 2))).alias("_q"),
    )
    out = point.join(ci, "experiment_id", "left")
    return out.select("experiment_id", "lift", F.col("_q")[0].alias("ci_low"), F.col("_q")[1].alias("ci_high"),
                      "n_replicates", F.lit(float(confidence)).alias("confidence"))
