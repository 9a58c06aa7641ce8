"""Small hand-built tables for edge cases and known answers.

All ids, timestamps and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickmart.schemas import ASSIGNMENTS, EXPERIMENTS, RAW_EVENTS, ZERO_ID

Z = ZERO_ID


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def raw_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """raw_events rows with defaults for the columns a test does not care about."""
    defaults = dict(section="autoparts", user_type="cookie", is_registered=0, fingerprint_id=Z,
                    session_id="s", category="cat", listing_id=Z, device_type="mobile", os="Android",
                    region="r1", ingested_at=None, user_id=Z, cookie_id=Z)
    out = []
    for i, r in enumerate(rows):
        d = {**defaults, **r}
        d.setdefault("event_id", f"e{i}")
        d["event_timestamp"] = ts(d["event_timestamp"]) if isinstance(d["event_timestamp"], str) else d["event_timestamp"]
        d["ingested_at"] = d["ingested_at"] or d["event_timestamp"]
        out.append(tuple(d[f.name] for f in RAW_EVENTS.fields))
    return spark.createDataFrame(out, RAW_EVENTS)


def assignments(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(user_id, cookie_id, experiment_group, assigned_at[, experiment_id])."""
    out = []
    for i, r in enumerate(rows):
        exp = r[4] if len(r) > 4 else "X"
        out.append((f"a{i}", exp, r[0], r[1], r[2], ts(r[3])))
    return spark.createDataFrame(out, ASSIGNMENTS)


def experiments(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = dict(experiment_id="X", experiment_name="parts_tile_layout", section="autoparts",
                    start_at=ts("2026-03-30 00:00:00"), end_at=ts("2026-04-27 00:00:00"),
                    arms=["control", "treatment"], weights=[0.5, 0.5], mde=0.05, alpha=0.05, power=0.9,
                    primary_metric="had_click", guardrail_metric="had_contact")
    return spark.createDataFrame([tuple({**defaults, **r}[f.name] for f in EXPERIMENTS.fields) for r in rows],
                                 EXPERIMENTS)


def mart(spark: SparkSession, arms: dict[str, tuple[int, int, int]], experiment_id: str = "X",
         attr: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """A user mart with, per arm, n users, k of them clicked and c of the clickers contacted.

    ``attr`` optionally splits each arm's users into region 'a' (first count) and 'b'.
    """
    rows = []
    for arm, (n, k, c) in arms.items():
        split = attr[arm][0] if attr else n
        for i in range(n):
            click = 1 if i < k else 0
            contact = 1 if i < c else 0
            rows.append((experiment_id, f"{arm}-{i}", arm, 0, "cookie", "mobile", "Android",
                         "a" if i < split else "b", click, contact, 1, click, contact))
    schema = ("experiment_id string, analysis_id string, experiment_group string, is_registered int, "
              "user_type string, device_type string, os string, region string, had_click int, had_contact int, "
              "n_page_views bigint, n_clicks bigint, n_contacts bigint")
    return spark.createDataFrame(rows, schema)
