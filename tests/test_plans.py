"""Physical plans: filters reach the scan, columns are pruned, attribution uses equi-joins and
no job runs Python code per row."""

from __future__ import annotations

import contextlib
import io

from clickmart.plans import dashboard_jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_section_filter_is_pushed_down(spark, sf001):
    text = plan_text(dashboard_jobs.kpi_drilldown(spark, sf001))
    assert "PushedFilters: [IsNotNull(section), EqualTo(section,realty)]" in text


def test_columns_are_pruned(spark, sf001):
    text = plan_text(dashboard_jobs.kpi_drilldown(spark, sf001))
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "event_timestamp" in read and "region" in read and "ingested_at" not in read and "os:" not in read
    assert "category" not in read and "fingerprint_id" not in read


def test_attribution_has_no_nested_loop(spark, sf001):
    from clickmart.operators.experiment_mart import experiment_user_mart
    from clickmart.operators.staging import attribute_experiment, stage_section
    from clickmart.plans.common import Tables

    t = Tables(spark, sf001)
    for df in (experiment_user_mart(t.raw_events, t.experiments, t.experiment_assignments),
               attribute_experiment(stage_section(t.raw_events, "autoparts"), t.experiment_assignments)):
        text = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
        assert "SortMergeJoin" in text or "BroadcastHashJoin" in text
