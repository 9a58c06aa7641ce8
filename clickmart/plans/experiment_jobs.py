"""Experiment jobs: staging, the user mart, evaluation, readouts and audits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import assignments as asg
from clickmart.operators import experiment_timeline as tl
from clickmart.operators import experiments as ev
from clickmart.operators import persons
from clickmart.operators import sensitive_readouts as sens
from clickmart.operators.experiment_mart import MART_COLUMNS, experiment_users
from clickmart import schemas
from clickmart.functions import identity
from clickmart.operators import experiment_mart, registry, staging
from clickmart.operators.registry import small
from clickmart.operators.staging import attribute_experiment, stage_section
from clickmart.plans.common import Tables, write_named
from clickmart.schemas import EXPERIMENTS, RAW_EVENT_COLUMNS
from clickmart.sources.materialize import materialized
from clickmart.sources.tables import define_view, scan_source

# The experiment whose arms the auto-parts staging table carries.
STAGED_EXPERIMENT = "parts_tile_layout"


def stage_realty_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real-estate events without the section column, written and readable by name."""
    t = Tables(spark, base_dir)
    return write_named(stage_section(t.raw_events, "realty"), "stg_realty_events")


def stage_autoparts_events(spark: SparkSession, base_dir: str,
                           experiment_name: str = STAGED_EXPERIMENT) -> DataFrame:
    """Auto-parts events with their arm in one experiment (account match, then cookie)."""
    t = Tables(spark, base_dir)
    x = small(t.experiments.where(F.col("experiment_name") == experiment_name).select("experiment_id"))
    enrolments = t.experiment_assignments.join(x, "experiment_id", "left_semi")
    staged = attribute_experiment(stage_section(t.raw_events, "autoparts"), enrolments)
    cols = [c for c in RAW_EVENT_COLUMNS if c != "section"] + ["experiment_group", "experiment_id"]
    return write_named(staged.select(*cols), "stg_autoparts_events")


MART_TABLES = ("raw_events", "experiments", "experiment_assignments")


def _users(t: Tables, registry_path: str | None = None) -> DataFrame:
    """The user mart with first-seen and first-click times, materialized once per version of
    inputs and code. ``registry_path`` replaces the folder's experiments table when given."""
    inputs = [os.path.join(t.base_dir, f"{n}.parquet") for n in MART_TABLES if not (registry_path and n == "experiments")]
    experiments = scan_source(t.spark, registry_path, EXPERIMENTS) if registry_path else t.experiments
    return materialized(
        t.spark, "experiment_users", inputs + ([registry_path] if registry_path else []),
        [experiment_mart, staging, registry, identity, schemas],
        lambda: experiment_users(t.raw_events, experiments, t.experiment_assignments),
        sort_by=["analysis_id", "experiment_id"])


def _mart(t: Tables, registry_path: str | None = None) -> DataFrame:
    """The per-user experiment mart read from the materialized users table."""
    return _users(t, registry_path).select(*MART_COLUMNS)


def build_ab_test_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-user experiment mart, written sorted by analysis_id.

    The mart is computed through the shared materialization, so the readouts that follow
    read it instead of computing it again.
    """
    return define_view(_mart(Tables(spark, base_dir)), "mart_ab_test")


def ab_test_readout(spark: SparkSession, base_dir: str, registry: str | None = None) -> DataFrame:
    """The end-to-end readout of every experiment in the registry.

    ``registry`` is the path of an experiments table to evaluate (default: the one in
    ``base_dir``). The user mart is built and kept as a stored table (reused while inputs
    and code are unchanged), every test reads the stored copy, and the readout table is
    written too.
    """
    t = Tables(spark, base_dir)
    experiments = scan_source(spark, registry, EXPERIMENTS) if registry else t.experiments
    mart = define_view(_mart(t, registry), "mart_ab_test")
    return write_named(ev.ab_test_readout(mart, experiments), "ab_test_readout", sort_by=["experiment_id"])


def _on_mart(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        t = Tables(spark, base_dir)
        return fn(_mart(t), t.experiments)
    job.__doc__ = fn.__doc__
    job.__name__ = fn.__name__
    return job


arm_summary = _on_mart(ev.arm_summary)
balance_crosstab = _on_mart(ev.balance_crosstab)
srm_test = _on_mart(ev.srm_test)
balance_test = _on_mart(ev.balance_test)
proportion_ztest = _on_mart(ev.proportion_ztest)
wald_diff_interval = _on_mart(ev.wald_diff_interval)
guardrail_test = _on_mart(ev.guardrail_test)
guardrail_by_segment = _on_mart(ev.guardrail_by_segment)
wilson_intervals = _on_mart(ev.wilson_intervals)
aa_test = _on_mart(ev.aa_test)
bucketed_ttest = _on_mart(ev.bucketed_ttest)
segment_lift_tests = _on_mart(ev.segment_lift_tests)
launch_decisions_by_segment = _on_mart(ev.launch_decisions_by_segment)
power_and_mde = _on_mart(ev.power_and_mde)
bootstrap_lift_interval = _on_mart(ev.bootstrap_lift_interval)


def segment_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive click rate per segment value and arm."""
    return ev.segment_rates(_mart(Tables(spark, base_dir)))


def ratio_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-level clicks per view and contacts per click per arm."""
    return ev.ratio_metrics(_mart(Tables(spark, base_dir)))


def novelty_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lift per complete test week and its change from the first to the last week."""
    t = Tables(spark, base_dir)
    return tl.novelty_check(t.raw_events, t.experiments, t.experiment_assignments, _mart(t))


def cumulative_daily_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click-rate test as it stood at the end of each test day."""
    t = Tables(spark, base_dir)
    return tl.cumulative_daily_readout(_users(t), t.experiments)


def daily_experiment_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """New and cumulative exposed users per experiment, day and arm."""
    t = Tables(spark, base_dir)
    return tl.daily_experiment_exposure(_users(t), t.experiments)


def daily_srm_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample-ratio check of the arms as of the end of each test day."""
    t = Tables(spark, base_dir)
    return tl.daily_srm_monitor(_users(t), t.experiments)


def pre_period_aa_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arm click rates in the four weeks before each experiment started."""
    t = Tables(spark, base_dir)
    return tl.pre_period_aa_check(tl.pre_period_users(t.raw_events, t.experiments, t.experiment_assignments),
                                  t.experiments)


def assignment_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids enrolled in more than one arm of an experiment."""
    return asg.assignment_conflicts(Tables(spark, base_dir).experiment_assignments)


def assignment_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate, re-enrolled, unknown-arm and out-of-window assignment rows per experiment."""
    t = Tables(spark, base_dir)
    return asg.assignment_quality_report(t.experiment_assignments, t.experiments)


def cross_id_arm_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window events whose account and cookie point to different arms."""
    t = Tables(spark, base_dir)
    return asg.cross_id_arm_conflicts(t.raw_events, t.experiments, t.experiment_assignments)


def load_experiment_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrol every exposed trackable visitor and replace the assignments table."""
    t = Tables(spark, base_dir)
    return write_named(asg.assign_variants(t.raw_events, t.experiments), "experiment_assignments_loaded",
                       sort_by=["experiment_id", "assigned_at"])


def covariate_adjusted_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readout of the primary metric, adjusted for what users did in the four weeks before."""
    t = Tables(spark, base_dir)
    return sens.covariate_adjusted_readout(_mart(t), t.experiments, sens.earlier_actors(t.raw_events, t.experiments))


def always_valid_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily readout that may be checked every day and acted on at once."""
    t = Tables(spark, base_dir)
    return sens.always_valid_readout(_users(t), t.experiments)


def segment_effect_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether effects differ between the values of the segments that experiments declare."""
    t = Tables(spark, base_dir)
    return sens.segment_effect_differences(_mart(t), t.experiments, t.experiment_segments)


def experiment_revenue_payback(spark: SparkSession, base_dir: str) -> DataFrame:
    """What treatments earn per user from billed contacts, and how soon a launch pays back."""
    t = Tables(spark, base_dir)
    revenue = sens.contact_revenue(t.raw_events, t.experiments, t.experiment_assignments, t.contact_charges)
    return sens.revenue_payback(_mart(t), t.experiments, revenue)


def person_level_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readout per person instead of per id, with those who saw both arms left out."""
    t = Tables(spark, base_dir)
    return persons.person_level_readout(t.raw_events, t.experiments, t.experiment_assignments, _mart(t))
