"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<job>.sql`` reads the tables as views named after them (raw_events,
experiment_assignments, sessions, experiments, test_windows, contact_charges and
experiment_segments). ``{job}`` stands for another job's query, in brackets.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference query."""
    folder = resources.files("clickmart.plans") / "sql"
    texts = {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
    return {name: re.sub(r"\{(\w+)\}", lambda m: f"(\n{texts[m[1]]})", text) for name, text in texts.items()}
