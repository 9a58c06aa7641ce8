"""Identity columns: which ids are present and which one stands for the visitor.

Builders take column names (or Columns) and emit SQL text parsed in one call, so a job
that uses them many times does not pay a JVM round trip per expression node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.schemas import ZERO_ID


def _sql(col: str) -> str:
    return f"`{col}`" if col.isidentifier() else col


def is_missing_sql(col: str) -> str:
    c = _sql(col)
    return f"({c} IS NULL OR {c} = '' OR {c} = '{ZERO_ID}')"


def is_missing(col: str | Column) -> Column:
    """True when an id is absent: NULL, the empty string or the ZERO sentinel."""
    if isinstance(col, str):
        return F.expr(is_missing_sql(col))
    return col.isNull() | (col == F.lit("")) | (col == F.lit(ZERO_ID))


def present(col: str) -> Column:
    """The id itself, or NULL when it is missing."""
    return F.expr(f"CASE WHEN NOT {is_missing_sql(col)} THEN {_sql(col)} END")


def analysis_id_sql(user_id: str = "user_id", cookie_id: str = "cookie_id", fallback: str | None = None) -> str:
    tail = f"'{fallback}'" if fallback is not None else "CAST(NULL AS STRING)"
    return (f"CASE WHEN NOT {is_missing_sql(user_id)} THEN {_sql(user_id)} "
            f"WHEN NOT {is_missing_sql(cookie_id)} THEN {_sql(cookie_id)} ELSE {tail} END")


def analysis_id(user_id: str = "user_id", cookie_id: str = "cookie_id", fallback: str | None = None) -> Column:
    """The unit of analysis: the account id if present, else the cookie id.

    Rows with neither get ``fallback`` (NULL by default; the dashboard mart uses ZERO so that
    all anonymous rows of a slice count as one visitor).
    """
    return F.expr(analysis_id_sql(user_id, cookie_id, fallback))


def spread_key(col: str, salt_col: str) -> Column:
    """A join key that never matches when the id is missing and spreads missing ids out.

    Missing ids (a large share of all events) would otherwise hash to a single shuffle
    partition. They are replaced by a unique value derived from ``salt_col`` that no real
    id can equal, because real ids never start with a control character.
    """
    return F.expr(f"CASE WHEN NOT {is_missing_sql(col)} THEN {_sql(col)} "
                  f"ELSE concat('\\u0001', coalesce(CAST({_sql(salt_col)} AS STRING), '')) END")
