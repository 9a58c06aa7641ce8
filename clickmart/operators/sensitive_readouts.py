"""Readouts that get more out of an experiment: adjusted for earlier behaviour, safe to check
every day, compared between segments, and in money.

As in the other readouts, users are counted on the cluster and formulas run on the few rows that
are left, one for each experiment, date or segment value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.calendar import seconds_between
from clickmart.functions.identity import analysis_id
from clickmart.functions.stats import chi2_sf, norm_sf_two_sided, ratio
from clickmart.operators.experiment_mart import ATTRIBUTES, kept_pairs, visitor_pairs, window_rows
from clickmart.operators.experiment_timeline import test_dates
from clickmart.operators.experiments import metric_value, unpivot_segments
from clickmart.operators.registry import small, with_quantiles

#: The event that makes a user-level metric 1.
METRIC_EVENTS = {"had_click": "listing_click", "had_contact": "contact_seller"}
#: The standard deviation of true differences that always-valid tests expect.
EXPECTED_DIFFERENCE = 0.0175


def _case(column: str, values: dict[str, str]) -> Column:
    return F.expr(f"CASE {' '.join(f'WHEN {column} = {k!r} THEN {v}' for k, v in values.items())} END")


def _with_arm(users: DataFrame, experiments: DataFrame, *columns: str) -> DataFrame:
    """Users of the first two arms, with arm 'c' (control) or 't' and columns of the registry."""
    arm = F.when(F.col("experiment_group") == F.try_element_at("_arms", F.lit(1)), "c").when(
        F.col("experiment_group") == F.try_element_at("_arms", F.lit(2)), "t")
    registry = small(experiments.select("experiment_id", F.col("arms").alias("_arms"), *columns))
    return users.join(registry, "experiment_id").withColumn("arm", arm).where(F.col("arm").isNotNull()).drop("_arms")


def _per_arm(**sums: Column) -> list[Column]:
    """Each sum for the control users (``name_c``) and the treatment users (``name_t``)."""
    return [F.coalesce(F.sum(F.when(F.col("arm") == arm, value)), F.lit(0)).cast("double").alias(f"{name}_{arm}")
            for name, value in sums.items() for arm in "ct"]


def _interval(rows: DataFrame, *columns: str) -> DataFrame:
    """Adds se, ci_low, ci_high and p_value to rows with diff, the variances s_c and s_t and _za."""
    rows = rows.withColumn("se", F.sqrt(ratio("s_t", "n_t") + ratio("s_c", "n_c"))).withColumn("_z", ratio("diff", "se"))
    return rows.select(*columns, (F.col("diff") - F.col("se") * F.col("_za")).alias("ci_low"),
                       (F.col("diff") + F.col("se") * F.col("_za")).alias("ci_high"), norm_sf_two_sided("_z").alias("p_value"))


def _counts(*names: str) -> list[Column]:
    return [F.col(f"n_{arm}").cast("bigint").alias(name) for arm, name in zip("ct", names)]


def earlier_actors(events: DataFrame, experiments: DataFrame, days: int = 28) -> DataFrame:
    """(experiment_id, analysis_id) of the visitors who did what the experiment's primary metric
    asks for in the ``days`` before it started."""
    before = experiments.withColumn("_from", F.col("start_at") - F.make_dt_interval(F.lit(days)))
    acts = window_rows(events.where(F.col("event_type").isin(*METRIC_EVENTS.values())), before, "_from", "start_at", closed_end=False)
    wanted = small(experiments.select("experiment_id", _case("primary_metric", {k: repr(v) for k, v in METRIC_EVENTS.items()}).alias("_act")))
    return (acts.join(wanted, "experiment_id").where(F.col("event_type") == F.col("_act"))
            .select("experiment_id", analysis_id().alias("analysis_id")).where(F.col("analysis_id").isNotNull()).distinct())


def covariate_adjusted_readout(mart: DataFrame, experiments: DataFrame, earlier: DataFrame) -> DataFrame:
    """The difference in the primary metric, adjusted for whether users were ``earlier`` actors.

    With y the metric and x the earlier act, both 0 or 1, y - theta * (x - mean x) is compared
    between the arms, theta being the slope of y on x over all users. Assignment is random and x
    lies before the test, so the difference stays unbiased, and its interval narrows by the
    variance that x explains. Sums of x, y and xy for each arm are all that is needed.
    """
    x = F.coalesce("_x", F.lit(0))
    users = _with_arm(mart, experiments, "primary_metric").withColumn("y", metric_value("primary_metric"))
    users = users.join(earlier.select("experiment_id", "analysis_id", F.lit(1).alias("_x")), ["experiment_id", "analysis_id"], "left")
    sums = users.groupBy("experiment_id").agg(*_per_arm(n=F.lit(1), x=x, y=F.col("y"), xy=x * F.col("y")))
    registry = small(with_quantiles(experiments).select("experiment_id", "_za"))
    sums = registry.join(sums, "experiment_id", "left").na.fill(0)

    def spread(n: str, a: str, b: str, ab: str) -> str:
        """The sum of products of deviations of two 0/1 columns."""
        return f"({ab} - try_divide({a} * {b}, {n}))"

    total = sums.selectExpr("*", *[f"{v}_c + {v}_t AS {v}" for v in ("n", "x", "y", "xy")])
    total = total.selectExpr("*", f"CASE WHEN n = 0 THEN NULL WHEN x = 0 OR x = n THEN 0D ELSE {spread('n', 'x', 'y', 'xy')} / {spread('n', 'x', 'x', 'x')} END AS theta",
                             f"try_divide(power({spread('n', 'x', 'y', 'xy')}, 2), CASE WHEN x < n AND y < n THEN {spread('n', 'x', 'x', 'x')} * {spread('n', 'y', 'y', 'y')} END) AS variance_reduction")
    own = [f"try_divide(y_{a}, n_{a}) - theta * (try_divide(x_{a}, n_{a}) - try_divide(x, n)) AS adj_{a}" for a in "ct"]
    variances = [f"try_divide(greatest(0D, {spread(f'n_{a}', f'y_{a}', f'y_{a}', f'y_{a}')} - 2 * theta * {spread(f'n_{a}', f'x_{a}', f'y_{a}', f'xy_{a}')}"
                 f" + theta * theta * {spread(f'n_{a}', f'x_{a}', f'x_{a}', f'x_{a}')}), n_{a} - 1) AS s_{a}" for a in "ct"]
    found = total.selectExpr("*", *own, *variances).withColumn("diff", F.col("adj_t") - F.col("adj_c"))
    out = _interval(found, "experiment_id", "n_c", "n_t", "theta", "adj_c", "adj_t", "diff", "variance_reduction")
    return out.select("experiment_id", *_counts("n_control", "n_treatment"), "theta", F.col("adj_c").alias("adj_control"),
                      F.col("adj_t").alias("adj_treatment"), "diff", "ci_low", "ci_high", "p_value", "variance_reduction")


def always_valid_readout(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """The readout at the end of each test day, with intervals that hold for all days together.

    A user counts from the day they are first seen, as a success if they did what the primary
    metric asks for on that day, so no past number ever changes. The test is a mixture
    sequential probability ratio test with normally distributed true differences: however often
    it is looked at, the chance of a false alarm stays at alpha. ``users`` is the mart with the
    times of first events.
    """
    acted = _case("primary_metric", {"had_click": "first_click_at", "had_contact": "first_contact_at"})
    users = _with_arm(users, experiments, "primary_metric").withColumn("as_of_date", F.to_date("first_seen_at"))
    success = F.coalesce((F.to_date(acted) == F.col("as_of_date")).cast("int"), F.lit(0))
    daily = users.groupBy("experiment_id", "as_of_date").agg(*_per_arm(n=F.lit(1), k=success))
    days = small(test_dates(experiments)).join(daily, ["experiment_id", "as_of_date"], "left").na.fill(0)
    so_far = Window.partitionBy("experiment_id").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = days.select("experiment_id", "as_of_date", *[F.sum(c).over(so_far).alias(c) for c in ("n_c", "n_t", "k_c", "k_t")])
    rows = rows.join(small(experiments.select("experiment_id", "alpha")), "experiment_id")
    rows = rows.selectExpr("*", "try_divide(k_c, n_c) AS r_c", "try_divide(k_t, n_t) AS r_t", "try_divide(k_c + k_t, n_c + n_t) AS r")
    rows = rows.selectExpr("*", "r_t - r_c AS diff", "nullif(r * (1 - r) * (try_divide(1D, n_t) + try_divide(1D, n_c)), 0D) AS v",
                           f"power({EXPECTED_DIFFERENCE}D, 2) AS t")
    rows = rows.selectExpr("*", "sqrt(v * (v + t) / t * (ln((v + t) / v) - 2 * ln(alpha))) AS half",
                           "least(1D, coalesce(sqrt((v + t) / v) * exp(-t * diff * diff / (2 * v * (v + t))), 1D)) AS p")
    p = F.min("p").over(so_far)
    return rows.select("experiment_id", "as_of_date", *_counts("n_control", "n_treatment"), F.col("r_c").alias("rate_control"),
                       F.col("r_t").alias("rate_treatment"), "diff", (F.col("diff") - F.col("half")).alias("ci_low"),
                       (F.col("diff") + F.col("half")).alias("ci_high"), p.alias("p_value"), (p < F.col("alpha")).alias("significant"))


def segment_effect_differences(mart: DataFrame, experiments: DataFrame, declared: DataFrame,
                               allowed: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Whether an experiment's effect differs between the values of its ``declared`` segments.

    One row per experiment and declared segment among ``allowed``. The differences of the values
    are compared with their mean, weighted by precision; Cochran's q of their spread follows a
    chi-square distribution if the effect is the same everywhere. Values with an empty arm or
    without any variance are left out.
    """
    known = experiments.select("experiment_id", "alpha")
    wanted = declared.where(F.col("segment").isin(*allowed)).select("experiment_id", "segment").distinct().join(small(known), "experiment_id")
    users = unpivot_segments(_with_arm(mart, experiments, "primary_metric"), allowed)
    users = users.join(small(wanted.drop("alpha")), ["experiment_id", "segment"], "left_semi").withColumn("y", metric_value("primary_metric"))
    values = users.groupBy("experiment_id", "segment", "segment_value").agg(*_per_arm(n=F.lit(1), k=F.col("y")))
    values = values.where("n_c > 0 AND n_t > 0").selectExpr("*", "k_t / n_t - k_c / n_c AS d", "(k_c + k_t) / (n_c + n_t) AS r")
    values = values.selectExpr("*", "r * (1 - r) * (1 / n_t + 1 / n_c) AS v").where("v > 0")
    segment = Window.partitionBy("experiment_id", "segment")
    values = values.withColumn("common", F.sum(F.col("d") / F.col("v")).over(segment) / F.sum(1 / F.col("v")).over(segment))
    tests = values.groupBy("experiment_id", "segment").agg(
        F.count("*").alias("n"), F.first("common").alias("common_diff"), F.min("d").alias("min_diff"), F.max("d").alias("max_diff"),
        F.sum((F.col("d") - F.col("common")) ** 2 / F.col("v")).alias("_q"))
    rows = wanted.join(tests, ["experiment_id", "segment"], "left").selectExpr(
        "*", "coalesce(n, 0) AS n_values", "CASE WHEN n > 1 THEN _q END AS q", "CASE WHEN n > 1 THEN cast(n - 1 AS int) END AS _dof")
    rows = rows.withColumn("p_value", chi2_sf("q", "_dof"))
    return rows.select("experiment_id", "segment", F.col("n_values").cast("bigint").alias("n_values"), "common_diff", "min_diff", "max_diff",
                       "q", "p_value", F.coalesce(F.col("p_value") < F.col("alpha"), F.lit(False)).alias("differs"))


def contact_revenue(events: DataFrame, experiments: DataFrame, assignments: DataFrame, charges: DataFrame) -> DataFrame:
    """(experiment_id, analysis_id, revenue): what sellers paid, in roubles and less refunds, for
    the contacts that users made in the test window. Each charge counts once."""
    contacts = window_rows(events.where(F.col("event_type") == "contact_seller"), experiments)
    contacts = kept_pairs(visitor_pairs(contacts, ["event_id"]), experiments, assignments).select("experiment_id", "analysis_id", "event_id").distinct()
    billed = charges.where(F.col("event_id").isNotNull()).dropDuplicates(["charge_id"]).groupBy("event_id").agg(F.sum("amount_kopecks").alias("_kopecks"))
    return (contacts.join(billed, "event_id").groupBy("experiment_id", "analysis_id")
            .agg((F.coalesce(F.sum("_kopecks"), F.lit(0)) / 100).alias("revenue")))


def revenue_payback(mart: DataFrame, experiments: DataFrame, revenue: DataFrame, cost: float = 600_000, days: float = 90) -> DataFrame:
    """What the treatment earns for each user, and the days until a full launch has earned
    ``cost`` roubles; acceptable if that takes at most ``days``. Users without revenue count 0."""
    users = _with_arm(mart, experiments).join(revenue, ["experiment_id", "analysis_id"], "left").withColumn("y", F.coalesce("revenue", F.lit(0.0)))
    y = {arm: F.when(F.col("arm") == arm, F.col("y")) for arm in "ct"}
    found = users.groupBy("experiment_id").agg(*_per_arm(n=F.lit(1)), *[F.avg(y[a]).alias(f"m_{a}") for a in "ct"],
                                               *[F.var_samp(y[a]).alias(f"s_{a}") for a in "ct"])
    length = seconds_between(F.col("start_at"), F.col("end_at")).cast("double") / 86_400
    registry = small(with_quantiles(experiments).select("experiment_id", "_za", length.alias("_days")))
    found = registry.join(found, "experiment_id", "left").na.fill(0, ["n_c", "n_t"]).withColumn("diff", F.col("m_t") - F.col("m_c"))
    found = _interval(found, "experiment_id", "n_c", "n_t", "m_c", "m_t", "diff", "_days")
    found = found.selectExpr("*", "try_divide(diff * (n_c + n_t), _days) AS daily_gain")
    found = found.selectExpr("*", f"CASE WHEN daily_gain > 0 THEN {float(cost)}D / daily_gain END AS payback_days")
    return found.select("experiment_id", *_counts("n_control", "n_treatment"), F.col("m_c").alias("revenue_control"),
                        F.col("m_t").alias("revenue_treatment"), "diff", "ci_low", "ci_high", "daily_gain", "payback_days",
                        F.coalesce(F.col("payback_days") <= days, F.lit(False)).alias("acceptable"))
