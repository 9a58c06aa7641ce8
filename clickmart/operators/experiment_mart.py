"""The per-user experiment mart and the rows it is built from.

Events are first reduced to one row per (experiment, account id, cookie id) with map-side
partial aggregation, so the hot crawler cookie or a heavy visitor collapses to a single row
per task before anything is shuffled. Arms are attached to those pairs, which are far fewer
than events, and the pairs are then rolled up to one row per analysis_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.identity import analysis_id
from clickmart.operators.registry import small
from clickmart.operators.staging import attach_arms

ATTRIBUTES = ("is_registered", "user_type", "device_type", "os", "region")

MART_COLUMNS = (
    "experiment_id", "analysis_id", "experiment_group", *ATTRIBUTES,
    "had_click", "had_contact", "n_page_views", "n_clicks", "n_contacts",
)


def window_rows(events: DataFrame, experiments: DataFrame, start_col: str = "start_at",
                end_col: str = "end_at", closed_end: bool = True) -> DataFrame:
    """Events inside each experiment's window and section, tagged with experiment_id.

    The registry is broadcast (its size checked), so the event side is never shuffled for
    this join; an event in two overlapping experiments yields one row for each. The span
    from the earliest window start to the latest window end is also applied as a literal
    range on event_timestamp, which Parquet pushes down to skip row groups (and which prunes
    date partitions of a table laid out by event date).
    """
    reg = experiments.select("experiment_id", F.col("section").alias("_x_section"),
                             F.col(start_col).alias("_x_start"), F.col(end_col).alias("_x_end"))
    ts = F.col("event_timestamp")
    lo, hi = reg.agg(F.min("_x_start"), F.max("_x_end")).first() or (None, None)
    if lo is not None and hi is not None:
        events = events.where((ts >= _ntz(lo)) & ((ts <= _ntz(hi)) if closed_end else (ts < _ntz(hi))))
    end_ok = ts <= F.col("_x_end") if closed_end else ts < F.col("_x_end")
    cond = (F.col("section") == F.col("_x_section")) & (ts >= F.col("_x_start")) & end_ok
    return events.join(small(reg), cond, "inner").drop("_x_section", "_x_start", "_x_end")


def _ntz(value) -> Column:
    """A timestamp_ntz literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def visitor_pairs(rows: DataFrame, grain: Sequence[str | Column] = ()) -> DataFrame:
    """One row per (experiment_id, user_id, cookie_id, *grain) with counts and the earliest row."""
    first = F.min(F.struct("event_timestamp", "event_id", *ATTRIBUTES)).alias("_first")
    et = F.col("event_type")
    return rows.groupBy("experiment_id", "user_id", "cookie_id", *grain).agg(
        first,
        F.count_if(et == "page_view").alias("n_page_views"),
        F.count_if(et == "listing_click").alias("n_clicks"),
        F.count_if(et == "contact_seller").alias("n_contacts"),
        F.min(F.when(et == "listing_click", F.col("event_timestamp"))).alias("_first_click_at"),
        F.min(F.when(et == "contact_seller", F.col("event_timestamp"))).alias("_first_contact_at"),
    )


def kept_pairs(pairs: DataFrame, experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Attach arms to visitor pairs and keep those whose arm is one of the experiment's arms."""
    arms = small(experiments.select("experiment_id", F.col("arms").alias("_x_arms")))
    attributed = attach_arms(pairs, assignments).join(arms, "experiment_id")
    return (attributed.where(F.array_contains(F.col("_x_arms"), F.col("experiment_group")))
            .withColumn("analysis_id", analysis_id("user_id", "cookie_id"))
            .drop("_x_arms", "user_group", "cookie_group"))


def user_rollup(kept: DataFrame, grain: Sequence[str] = ()) -> DataFrame:
    """Roll attributed pairs up to one row per (experiment_id, analysis_id, *grain).

    The arm and attributes come from the user's earliest kept row by (event_timestamp,
    event_id). Also returns ``first_seen_at``, ``first_click_at`` and ``first_contact_at`` for
    exposure and cumulative readouts.
    """
    first = F.min(F.struct(F.col("_first.event_timestamp").alias("ts"), F.col("_first.event_id").alias("id"),
                           F.col("experiment_group").alias("grp"),
                           *[F.col(f"_first.{a}").alias(a) for a in ATTRIBUTES])).alias("_u")
    agg = kept.groupBy("experiment_id", "analysis_id", *grain).agg(
        first,
        F.sum("n_page_views").alias("n_page_views"),
        F.sum("n_clicks").alias("n_clicks"),
        F.sum("n_contacts").alias("n_contacts"),
        F.min("_first_click_at").alias("first_click_at"),
        F.min("_first_contact_at").alias("first_contact_at"),
    )
    return agg.select(
        "experiment_id", "analysis_id", *grain,
        F.col("_u.grp").alias("experiment_group"),
        *[F.col(f"_u.{a}").alias(a) for a in ATTRIBUTES],
        F.when(F.col("n_clicks") > 0, 1).otherwise(0).alias("had_click"),
        F.when(F.col("n_contacts") > 0, 1).otherwise(0).alias("had_contact"),
        F.col("n_page_views").cast("bigint").alias("n_page_views"),
        F.col("n_clicks").cast("bigint").alias("n_clicks"),
        F.col("n_contacts").cast("bigint").alias("n_contacts"),
        F.col("_u.ts").alias("first_seen_at"),
        "first_click_at",
        "first_contact_at",
    )


def experiment_users(events: DataFrame, experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """The mart with its timing columns, for readouts that need when users arrived."""
    pairs = visitor_pairs(window_rows(events, experiments))
    return user_rollup(kept_pairs(pairs, experiments, assignments))


def experiment_user_mart(events: DataFrame, experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row per (experiment_id, analysis_id) of users with a kept row in the window.

    A row is kept when it lies in the experiment's section and closed window and its
    visitor is enrolled (account match first, then cookie, earliest enrolment per id) in
    one of the experiment's arms. Counts include repeated rows; had_click and had_contact
    are 0/1 flags of the counts. Assignment time is ignored, so events before enrolment
    count, and users never seen in the window have no row.
    """
    return experiment_users(events, experiments, assignments).select(*MART_COLUMNS)
