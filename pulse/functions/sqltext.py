"""Assembly of the reference SQL that tests compare the operators with.

Each operator module states its result as DuckDB SQL over the input tables
registered under their own names.  Queries are built from named common
table expressions so that composite results reuse the definitions of their
parts; ``{as_of}`` marks the run date.
"""

from __future__ import annotations

import datetime as dt


def with_ctes(*ctes: str, select: str) -> str:
    """``WITH cte, cte, ... select`` from ``name AS (...)`` fragments."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + select.strip() + "\n"


def render(sql: str, as_of: dt.date | str | None = None) -> str:
    """``sql`` with the run date filled in."""
    if as_of is None:
        return sql
    day = as_of.isoformat() if isinstance(as_of, dt.date) else str(as_of)
    return sql.replace("{as_of}", day)


#: The default run date in SQL: the day after the latest event of either table.
LATEST_RUN_DATE_SQL = (
    "(SELECT CAST(max(time) AS DATE) + 1 FROM "
    "(SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions) AS all_times)"
)


def render_latest(sql: str, days_back: int = 0) -> str:
    """``sql`` for the default run date, ``days_back`` days before it if given."""
    latest = LATEST_RUN_DATE_SQL if not days_back else f"({LATEST_RUN_DATE_SQL} - {int(days_back)})"
    return sql.replace("DATE '{as_of}'", latest)
