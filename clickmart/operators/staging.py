"""Staging: section filters, identity, windows, calendar features, session expansion and
experiment attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.identity import is_missing, spread_key
from clickmart.schemas import EVENT_COLUMNS, ZERO_ID


def stage_section(events: DataFrame, section: str) -> DataFrame:
    """Rows of one section (compared exactly), with every other column unchanged.

    Nothing is deduplicated, trimmed or re-typed; repeated rows stay.
    """
    return events.where(F.col("section") == F.lit(section)).drop("section")


# Session flags and the event type each one produces, in the order events are emitted.
SESSION_FLAGS = (
    ("had_click", "listing_click"),
    ("had_contact", "contact_seller"),
    ("had_search", "search"),
    ("had_filter", "filter_apply"),
    ("had_favorite", "favorite_add"),
    ("had_publish", "listing_publish"),
)


def sessions_to_events(sessions: DataFrame) -> DataFrame:
    """Turn flagged session rows into event rows.

    Every session yields one page_view, plus one event per true flag (a NULL flag is false).
    listing_id is ZERO for page_view, search and filter_apply, the published listing for
    listing_publish and the session's listing otherwise. event_id is derived from
    (session_id, event_type), so a retried task produces the same ids. No delays are added.
    Runs row by row inside each task: no shuffle.
    """
    items = [F.struct(F.lit("page_view").alias("event_type"), F.lit(True).alias("on"))]
    items += [F.struct(F.lit(t).alias("event_type"), F.coalesce(F.col(flag), F.lit(False)).alias("on"))
              for flag, t in SESSION_FLAGS if flag in sessions.columns]
    exploded = sessions.withColumn("_ev", F.explode(F.filter(F.array(*items), lambda x: x["on"])))
    et = F.col("_ev.event_type")
    listing = (F.when(et.isin("page_view", "search", "filter_apply"), F.lit(ZERO_ID))
               .when(et == "listing_publish", F.col("publish_listing_id"))
               .otherwise(F.col("listing_id")))
    event_id = F.concat(F.lit("ev-"), F.sha2(F.concat_ws("\u0001", F.col("session_id"), et), 256))
    cols = {
        "event_id": event_id,
        "event_type": et,
        "listing_id": listing,
    }
    return exploded.select(*[cols.get(c, F.col(c)).alias(c) for c in EVENT_COLUMNS])


def earliest_assignments(assignments: DataFrame, id_col: str) -> DataFrame:
    """Per experiment and non-missing ``id_col``: the earliest enrolment by (assigned_at, assignment_id).

    Returns (experiment_id, <id_col>, experiment_group, assignment_id). Repeated or later
    enrolments of the same id are ignored, so each id has exactly one arm.
    """
    first = F.min_by(F.struct("experiment_group", "assignment_id"), F.struct("assigned_at", "assignment_id"))
    return (assignments.where(~is_missing(id_col))
            .groupBy("experiment_id", id_col)
            .agg(first.alias("_a"))
            .select("experiment_id", id_col,
                    F.col("_a.experiment_group").alias("experiment_group"),
                    F.col("_a.assignment_id").alias("assignment_id")))


def arm_lookups(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The earliest enrolment per account id and per cookie id, as the two join sides of
    :func:`attach_arms`."""
    by_user = earliest_assignments(assignments, "user_id").select(
        F.col("experiment_id").alias("_uexp"), F.col("user_id").alias("_ukey"),
        F.col("experiment_group").alias("user_group"))
    by_cookie = earliest_assignments(assignments, "cookie_id").select(
        F.col("experiment_id").alias("_cexp"), F.col("cookie_id").alias("_ckey"),
        F.col("experiment_group").alias("cookie_group"))
    return by_user, by_cookie


def attach_arms(rows: DataFrame, assignments: DataFrame, salt_col: str | None = None,
                per_experiment: bool = True) -> DataFrame:
    """Attribute each row to an arm: account match first, then cookie.

    With ``per_experiment`` the rows carry ``experiment_id`` and match only that
    experiment's enrolments; otherwise ``assignments`` must already be one experiment's and
    the experiment id comes from the matching enrolment. Two equi-joins (an OR condition
    would become a nested loop). Missing ids never match: on the row side they are replaced
    by a spread-out key that no id can equal, so the many rows without an account do not
    pile into one shuffle partition. Adds ``user_group``, ``cookie_group``,
    ``experiment_group`` (NULL when neither id matches) and, without ``per_experiment``,
    ``experiment_id``; arm and experiment always come from the same enrolment.
    """
    by_user, by_cookie = arm_lookups(assignments)
    keyed = rows.select("*", spread_key("user_id", salt_col or "cookie_id").alias("_ukey"),
                        spread_key("cookie_id", salt_col or "user_id").alias("_ckey"))
    if per_experiment:
        u_on = [keyed["experiment_id"] == by_user["_uexp"], keyed["_ukey"] == by_user["_ukey"]]
        joined = keyed.join(by_user, u_on, "left").drop(by_user["_ukey"])
        c_on = [joined["experiment_id"] == by_cookie["_cexp"], joined["_ckey"] == by_cookie["_ckey"]]
        joined = joined.join(by_cookie, c_on, "left").drop(by_cookie["_ckey"])
    else:
        joined = keyed.join(by_user, "_ukey", "left").join(by_cookie, "_ckey", "left")
        joined = joined.withColumn(
            "experiment_id",
            F.when(F.col("user_group").isNotNull(), F.col("_uexp")).otherwise(F.col("_cexp")))
    return (joined.withColumn("experiment_group", F.coalesce("user_group", "cookie_group"))
            .drop("_ukey", "_ckey", "_uexp", "_cexp"))


def _pair_key(user_id: Column, cookie_id: Column) -> Column:
    """One NULL-free join key for an exact (user_id, cookie_id) pair of raw values."""
    def part(c: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), c), F.lit("\u0000"))
    return F.concat(part(user_id), F.lit("\u0001"), part(cookie_id))


def attribute_experiment(events: DataFrame, experiment_assignments: DataFrame) -> DataFrame:
    """Give every event its arm in one experiment, or 'none' with a ZERO experiment id.

    ``experiment_assignments`` holds the enrolments of that one experiment. Arms are
    resolved once per distinct (user_id, cookie_id) pair, far fewer than events, and each
    event then meets its pair's arm in a single join. Rows without any id cannot match and
    get a spread-out key, so anonymous traffic does not land in one partition. One output
    row per input row.
    """
    uid, cid = F.col("user_id"), F.col("cookie_id")
    pairs = (events.where(~(is_missing("user_id") & is_missing("cookie_id")))
             .select("user_id", "cookie_id").distinct())
    arms = attach_arms(pairs, experiment_assignments, per_experiment=False) \
        .where(F.col("experiment_group").isNotNull()) \
        .select(_pair_key(uid, cid).alias("_pk"), F.col("experiment_group").alias("_grp"),
                F.col("experiment_id").alias("_exp"))
    no_ids = is_missing("user_id") & is_missing("cookie_id")
    keyed = events.withColumn("_pk", F.when(no_ids, F.concat(F.lit("\u0002"), F.col("event_id").cast("string")))
                              .otherwise(_pair_key(uid, cid)))
    out = keyed.join(arms, "_pk", "left").drop("_pk")
    cols = [c for c in events.columns if c not in ("experiment_group", "experiment_id")]
    return out.select(*cols, F.coalesce("_grp", F.lit("none")).alias("experiment_group"),
                      F.coalesce("_exp", F.lit(ZERO_ID)).alias("experiment_id"))
