"""Data-quality checks and cleaning of the raw clickstream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.calendar import seconds_between
from clickmart.functions.identity import is_missing
from clickmart.functions.stats import ratio
from clickmart.schemas import EVENT_COUNTERS, EVENT_TYPES, SECTIONS, USER_TYPES


def check_unique(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL key values that occur in two or more rows, per table.

    ``tables`` maps a table name to (DataFrame, key column).
    """
    parts = []
    for name, (df, key) in tables.items():
        parts.append(df.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("key_value"))
                     .agg(F.count("*").cast("bigint").alias("n_rows")).where(F.col("n_rows") > 1)
                     .select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), "key_value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every table, in one scan per table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count("*").alias("_n"),
                        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)])
        items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_nulls"))
                          for i, c in enumerate(df.columns)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("_n").cast("bigint").alias("n_rows"),
                                   F.inline(items)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "n_rows", F.col("n_nulls").cast("bigint").alias("n_nulls"),
                      (F.col("n_nulls") == 0).alias("passed"))


def identity_tier_fits(events: DataFrame) -> Column:
    """True when a row's ids and registration flag fit its user type."""
    uid, cid, reg = F.col("user_id"), F.col("cookie_id"), F.col("is_registered")
    ut = F.col("user_type")
    return F.coalesce(
        F.when(ut == "registered", ~is_missing(uid) & ~is_missing(cid) & (reg == 1))
        .when(ut == "cookie", is_missing(uid) & ~is_missing(cid) & (reg == 0))
        .when(ut == "anonymous", is_missing(uid) & is_missing(cid) & (reg == 0)),
        F.lit(False))


def identity_tier_check(events: DataFrame) -> DataFrame:
    """Rows per (section, user_type) and how many break the identity tiers."""
    agg = events.groupBy("section", "user_type").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.count_if(~identity_tier_fits(events)).cast("bigint").alias("n_bad"))
    return agg.withColumn("bad_share", ratio("n_bad", "n_rows"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy that arrived first.

    Ties on ingested_at go to the least (event_timestamp, session_id, event_type), and any
    remaining tie to the least of the other columns in table order (NULL first), so the
    choice never depends on task order. Only duplicates are removed; invalid values and
    NULLs stay. The minimum is combined map-side, so a key's copies meet in one task only once.
    The ordering holds all columns, so the least one is the row, which is shuffled only once.
    """
    first = ["ingested_at", "event_timestamp", "session_id", "event_type"]
    order = F.struct(*first, *[c for c in events.columns if c not in first and c != "event_id"])
    least = events.groupBy("event_id").agg(F.min(order).alias("_row"))
    return least.select(*[F.col(c if c == "event_id" else f"_row.{c}").alias(c) for c in events.columns])


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per section and event date: rows arriving over one and seven days late and the worst delay."""
    delay = seconds_between(F.col("event_timestamp"), F.col("ingested_at"))
    day = 86_400
    agg = events.groupBy("section", F.to_date("event_timestamp").alias("event_date")).agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.count_if(delay > day).cast("bigint").alias("n_late_1d"),
        F.count_if(delay > 7 * day).cast("bigint").alias("n_late_7d"),
        F.floor(F.max(delay)).cast("bigint").alias("max_delay_seconds"))
    return agg.withColumn("share_final_after_1d", F.lit(1.0) - ratio("n_late_1d", "n_rows"))


def dashboard_reconciliation(events: DataFrame, mart: DataFrame) -> DataFrame:
    """Raw event counts per type against the sums of the dashboard mart's counters."""
    raw = events.groupBy("event_type").agg(F.count("*").alias("n_raw"))
    sums = mart.agg(*[F.sum(c).alias(c) for c in EVENT_COUNTERS.values()])
    items = F.array(*[F.struct(F.lit(t).alias("event_type"), F.col(c).alias("n_mart")) for t, c in EVENT_COUNTERS.items()])
    long = sums.select(F.inline(items))
    out = long.join(raw, "event_type", "left")
    return out.select("event_type", F.coalesce("n_raw", F.lit(0)).cast("bigint").alias("n_raw"),
                      F.coalesce("n_mart", F.lit(0)).cast("bigint").alias("n_mart")) \
        .withColumn("matches", F.col("n_raw") == F.col("n_mart"))


def session_conversion_rates(sessions: DataFrame) -> DataFrame:
    """Session click and contact conversion per section and device (NULL flags count as false)."""
    click = F.coalesce("had_click", F.lit(False))
    contact = F.coalesce("had_contact", F.lit(False))
    agg = sessions.groupBy("section", "device_type").agg(
        F.count("*").cast("bigint").alias("n_sessions"),
        F.count_if(click).cast("bigint").alias("n_click"),
        F.count_if(contact).cast("bigint").alias("n_contact"),
        F.count_if(click & contact).alias("_both"))
    return agg.select("section", "device_type", "n_sessions", "n_click", "n_contact",
                      ratio("n_click", "n_sessions").alias("click_rate"),
                      ratio("_both", "n_click").alias("contact_rate"))


def rejection_reason(sections: Sequence[str] = SECTIONS, event_types: Sequence[str] = EVENT_TYPES,
                     user_types: Sequence[str] = USER_TYPES) -> Column:
    """Why a raw row fails validation, or NULL when it is valid. Nothing is trimmed or case-folded."""
    return (F.when(F.col("event_id").isNull(), "event_id is null")
            .when(F.col("event_timestamp").isNull(), "event_timestamp is null")
            .when(F.col("ingested_at").isNull(), "ingested_at is null")
            .when(~F.coalesce(F.col("section").isin(*sections), F.lit(False)), "unknown section")
            .when(~F.coalesce(F.col("event_type").isin(*event_types), F.lit(False)), "unknown event_type")
            .when(~F.coalesce(F.col("user_type").isin(*user_types), F.lit(False)), "unknown user_type"))

