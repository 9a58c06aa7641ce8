"""Results at the edges of their definitions: empty inputs, rates of 0 and 1, single buckets
and session time zones with a clock change."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickmart.operators import experiments as ev
from clickmart.operators.quality import late_arrival_report
from clickmart.plans.common import Tables


def _user_mart(spark, rows):
    """A user mart of (user, arm, clicks) in the first experiment, with one view each."""
    table = spark.createDataFrame([("x", u, arm, c) for u, arm, c in rows], "experiment_id string, analysis_id string, experiment_group string, n_clicks long")
    return table.select("*", F.lit(1).cast("long").alias("n_page_views"), F.lit(0).cast("long").alias("n_contacts"),
                        (F.col("n_clicks") > 0).cast("int").alias("had_click"), F.lit(0).alias("had_contact"))


def _registry(spark, sf0001):
    return Tables(spark, sf0001).experiments.limit(1).withColumn("experiment_id", F.lit("x"))


def test_delays_over_a_clock_change(spark, sf0001):
    events = Tables(spark, sf0001).raw_events.limit(1)
    at = lambda t: F.lit(t).cast("timestamp_ntz")
    events = events.withColumns({"event_timestamp": at("2026-03-29 02:30:00"), "ingested_at": at("2026-03-29 04:00:00")})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert late_arrival_report(events).first().max_delay_seconds == 5400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_wilson_bounds_hold_the_rate(spark, sf0001):
    registry = _registry(spark, sf0001)
    for size in (3, 7, 30):
        rows = [(f"{arm}{n}", arm, int(arm == "treatment")) for arm in ("control", "treatment") for n in range(size)]
        for r in ev.wilson_intervals(_user_mart(spark, rows), registry).where("metric = 'had_click'").collect():
            assert 0 <= r.low <= r.rate <= r.high <= 1


def test_no_bucket_test_with_a_single_bucket(spark, sf0001):
    rows = [("one", "control", 1), *((f"t{n}", "treatment", n % 3) for n in range(40))]
    found = ev.bucketed_ttest(_user_mart(spark, rows), _registry(spark, sf0001)).first()
    assert found.buckets_control == 1 and found.t is None and found.p_value is None and not found.significant
