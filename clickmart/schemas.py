"""Declared schemas of the clickstream tables and the constants they rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# The id written where a visitor has no account, cookie or fingerprint.
ZERO_ID = "00000000-0000-0000-0000-000000000000"

# The seven event types of the clickstream, in the order the dashboard mart counts them.
EVENT_TYPES = (
    "page_view",
    "listing_click",
    "contact_seller",
    "favorite_add",
    "search",
    "filter_apply",
    "listing_publish",
)

# Dashboard counter column for each event type.
EVENT_COUNTERS = {
    "page_view": "n_page_views",
    "listing_click": "n_listing_clicks",
    "contact_seller": "n_contacts",
    "favorite_add": "n_favorites",
    "search": "n_searches",
    "filter_apply": "n_filters",
    "listing_publish": "n_publishes",
}

SECTIONS = ("autoparts", "realty")
USER_TYPES = ("registered", "cookie", "anonymous")
TRACKABLE_USER_TYPES = ("registered", "cookie")


def _f(name: str, dtype: T.DataType, comment: str, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable, metadata={"comment": comment})


_S = T.StringType()
_TS = T.TimestampNTZType()

RAW_EVENTS = T.StructType(
    [
        _f("event_id", _S, "event UUID"),
        _f("event_timestamp", _TS, "when the event happened, UTC wall clock"),
        _f("section", _S, "site section: autoparts or realty"),
        _f("event_type", _S, "one of the seven event types"),
        _f("user_type", _S, "registered, cookie or anonymous"),
        _f("is_registered", T.IntegerType(), "1 if registered, else 0"),
        _f("user_id", _S, "account id; ZERO unless registered"),
        _f("cookie_id", _S, "browser cookie; ZERO if anonymous"),
        _f("fingerprint_id", _S, "device fingerprint; carried, not used for identity"),
        _f("session_id", _S, "session UUID given by the client"),
        _f("category", _S, "listing category"),
        _f("listing_id", _S, "listing UUID; ZERO for page_view, search and filter_apply"),
        _f("device_type", _S, "desktop or mobile"),
        _f("os", _S, "operating system"),
        _f("region", _S, "region name"),
        _f("ingested_at", _TS, "when the row reached the landing table"),
    ]
)

RAW_EVENT_COLUMNS = tuple(f.name for f in RAW_EVENTS.fields)

# Event columns without section and ingested_at: the columns a generated event carries.
EVENT_COLUMNS = tuple(c for c in RAW_EVENT_COLUMNS if c != "ingested_at")

ASSIGNMENTS = T.StructType(
    [
        _f("assignment_id", _S, "enrolment UUID"),
        _f("experiment_id", _S, "experiment the visitor is enrolled in"),
        _f("user_id", _S, "account id, ZERO for cookie visitors"),
        _f("cookie_id", _S, "cookie id"),
        _f("experiment_group", _S, "arm"),
        _f("assigned_at", _TS, "first exposure"),
    ]
)

SESSIONS = T.StructType(
    [
        _f("session_id", _S, "session UUID"),
        _f("event_timestamp", _TS, "session start"),
        _f("section", _S, "site section"),
        _f("user_type", _S, "registered, cookie or anonymous"),
        _f("is_registered", T.IntegerType(), "1 if registered, else 0"),
        _f("user_id", _S, "account id"),
        _f("cookie_id", _S, "cookie id"),
        _f("fingerprint_id", _S, "device fingerprint"),
        _f("category", _S, "listing category"),
        _f("listing_id", _S, "clicked listing, ZERO if no click"),
        _f("device_type", _S, "desktop or mobile"),
        _f("os", _S, "operating system"),
        _f("region", _S, "region name"),
        _f("had_click", T.BooleanType(), "a listing was clicked"),
        _f("had_contact", T.BooleanType(), "a seller was contacted"),
        _f("had_favorite", T.BooleanType(), "a listing was saved"),
        _f("had_search", T.BooleanType(), "a search was run"),
        _f("had_filter", T.BooleanType(), "a filter was applied"),
        _f("had_publish", T.BooleanType(), "a listing was published"),
        _f("publish_listing_id", _S, "published listing, ZERO unless one was published"),
    ]
)

EXPERIMENTS = T.StructType(
    [
        _f("experiment_id", _S, "experiment UUID"),
        _f("experiment_name", _S, "short name"),
        _f("section", _S, "section it runs in"),
        _f("start_at", _TS, "first moment of the test window, inclusive"),
        _f("end_at", _TS, "last moment of the test window, inclusive"),
        _f("arms", T.ArrayType(_S), "arm names, control first"),
        _f("weights", T.ArrayType(T.DoubleType()), "planned share per arm"),
        _f("mde", T.DoubleType(), "relative minimum detectable effect"),
        _f("alpha", T.DoubleType(), "significance level"),
        _f("power", T.DoubleType(), "planned power"),
        _f("primary_metric", _S, "user-level 0/1 decision metric"),
        _f("guardrail_metric", _S, "metric that must not drop among primary = 1 users"),
    ]
)

TEST_WINDOWS = T.StructType(
    [
        _f("window_id", T.LongType(), "window number"),
        _f("start_date", T.DateType(), "first date"),
        _f("end_date", T.DateType(), "last date, as proposed"),
        _f("note", _S, "free text"),
    ]
)

CONTACT_CHARGES = T.StructType(
    [
        _f("charge_id", _S, "charge UUID"),
        _f("event_id", _S, "contact event that is charged for"),
        _f("charged_at", _TS, "when it was billed"),
        _f("amount_kopecks", T.LongType(), "amount in kopecks, negative for a refund"),
    ]
)

EXPERIMENT_SEGMENTS = T.StructType(
    [
        _f("segment_id", T.LongType(), "declaration number"),
        _f("experiment_id", _S, "experiment that declares the segment"),
        _f("segment", _S, "visitor attribute to split by"),
    ]
)

TABLES = {
    "raw_events": RAW_EVENTS,
    "experiment_assignments": ASSIGNMENTS,
    "sessions": SESSIONS,
    "experiments": EXPERIMENTS,
    "test_windows": TEST_WINDOWS,
    "contact_charges": CONTACT_CHARGES,
    "experiment_segments": EXPERIMENT_SEGMENTS,
}

#: What the columns of the stored marts hold.
COLUMN_COMMENTS = {
    "analysis_id": "Account id if present, else cookie id: the unit of analysis",
    "experiment_id": "Experiment that the row belongs to",
    "experiment_group": "Arm: control or treatment",
    "had_click": "1 if the user clicked a listing in the test window",
    "had_contact": "1 if the user contacted a seller in the test window",
    "n_page_views": "Page views",
    "n_clicks": "Listing clicks",
    "n_contacts": "Contacts with sellers",
    "event_date": "Calendar date of the events (UTC)",
    "n_unique_users": "Distinct accounts or cookies of the slice",
    "cohort_date": "Date of the users' first visit",
    "days_since_cohort": "Days between the first visit and this one",
    "active_users": "Users of the cohort active on that day",
    "cohort_size": "Users of the cohort",
    "retention_rate": "Active users over cohort size",
    "section": "Site section",
    "share": "Share of all rows of the section",
    "users": "Sketch of the distinct users, to be united or intersected with others",
}
