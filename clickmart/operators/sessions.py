"""Client sessions rebuilt from their events, and how far they get in the funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.stats import ratio
from clickmart.operators.staging import SESSION_FLAGS
from clickmart.schemas import SECTIONS, SESSIONS, ZERO_ID

SESSION_KEY = ("section", "session_id")


def sessions_from_events(events: DataFrame, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """One row per (section, session_id) in the columns of the sessions table.

    Attributes are those of the session's earliest event by (event_timestamp, event_id), listings
    those of its earliest click and publication, ZERO if there is none. All are picked in one
    aggregation. ``events`` hold one row per event.
    """
    order = F.struct("event_timestamp", "event_id")
    own = [f.name for f in SESSIONS.fields if f.name in events.columns and f.name not in (*SESSION_KEY, "listing_id")]
    kind = lambda event_type: F.col("event_type") == event_type
    listing = lambda event_type: F.coalesce(F.min_by("listing_id", F.when(kind(event_type), order)), F.lit(ZERO_ID))
    found = events.where(F.col("section").isin(*sections)).groupBy(*SESSION_KEY).agg(
        F.min_by(F.struct(*own), order).alias("_first"), *[F.coalesce(F.bool_or(kind(t)), F.lit(False)).alias(flag) for flag, t in SESSION_FLAGS],
        listing("listing_click").alias("listing_id"), listing("listing_publish").alias("publish_listing_id"))
    return found.select(*[F.col(f"_first.{f.name}" if f.name in own else f.name).alias(f.name) for f in SESSIONS.fields])


def ordered_session_funnel(events: DataFrame, sections: Sequence[str] = SECTIONS, seconds: int = 300) -> DataFrame:
    """Sessions per section and date that view, then click, then contact a seller, each step at
    most ``seconds`` after one before it.

    The latest view up to a click decides whether the click counts, and the latest click that
    counts decides about a contact, so two running maxima over the session's events suffice.
    ``events`` hold one row per event.
    """
    at = F.col("event_timestamp")
    so_far = Window.partitionBy(*SESSION_KEY).orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    kind = lambda event_type: F.col("event_type") == event_type

    def follows(event_type: str, step: Column) -> Column:
        """When the event happened, if soon after ``step``."""
        return F.when(kind(event_type) & (F.max(step).over(so_far) >= at - F.make_dt_interval(secs=F.lit(seconds))), at)

    steps = events.where(F.col("section").isin(*sections)).select(*SESSION_KEY, "event_timestamp", "event_type", F.when(kind("page_view"), at).alias("view"))
    steps = steps.withColumn("click", follows("listing_click", F.col("view")))
    steps = steps.withColumn("contact", follows("contact_seller", F.col("click")))
    reached = steps.groupBy(*SESSION_KEY).agg(F.to_date(F.min(at)).alias("session_date"), *[F.count(c).alias(c) for c in ("view", "click", "contact")])
    sums = reached.groupBy("section", "session_date").agg(
        F.count("*").alias("n_sessions"), *[F.count_if(F.col(c) > 0).alias(n) for c, n in (("view", "n_viewed"), ("click", "n_clicked"), ("contact", "n_contacted"))])
    return sums.withColumns({"view_to_click": ratio("n_clicked", "n_viewed"), "click_to_contact": ratio("n_contacted", "n_clicked")})
