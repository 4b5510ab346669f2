"""The audience and activity text digests of a run date.

Every figure is formatted where it is computed, gathered into one small
name-to-text map, and the fixed line templates are filled from that map.
A figure whose row is missing, or whose value is null, prints as ``n/a``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.functions.sqltext import with_ctes
from pulse.functions.text import MISSING, count_text, day_text, figure_text
from pulse.operators.comparisons import REPORT_CTES

#: Lines of the audience digest; ``{name}`` marks a figure.
AUDIENCE_LINES = (
    "Audience",
    "",
    "News feed",
    "DAU {feed.d1}: {feed.u1}",
    "DAU {feed.d0}: {feed.u0}",
    "Change: {feed.c}%",
    "",
    "Messenger",
    "DAU {message.d1}: {message.u1}",
    "DAU {message.d0}: {message.u0}",
    "Change: {message.c}%",
    "",
    "New users",
    "From {new.f1} to {new.t1}: {new.n1}",
    "From {new.f0} to {new.t0}: {new.n0}",
    "Change: {new.c}%",
    "",
    "Retention",
    "Day 1: {retention.1}%",
    "Day 7: {retention.7}%",
    "Day 14: {retention.14}%",
)

#: Lines of the activity digest; ``{name}`` marks a figure.
ACTIVITY_LINES = (
    "Activity",
    "",
    "Likes on {like.d1}: {like.t1} ({like.p1} per user)",
    "Likes on {like.d0}: {like.t0} ({like.p0} per user)",
    "Change: {like.c}%",
    "",
    "Views on {view.d1}: {view.t1} ({view.p1} per user)",
    "Views on {view.d0}: {view.t0} ({view.p0} per user)",
    "Change: {view.c}%",
    "",
    "Messages on {message.d1}: {message.t1} ({message.p1} per user)",
    "Messages on {message.d0}: {message.t0} ({message.p0} per user)",
    "Change: {message.c}%",
)

_FIGURE = re.compile(r"\{([^{}]+)\}")


def _figures(df: DataFrame, key: Column, texts: dict[str, Column], by: list[str]) -> DataFrame:
    """``(name, text)`` rows: one per figure of each row, named ``key.suffix``."""
    entries = [
        F.struct(F.concat(key, F.lit("." + suffix)).alias("name"), text.alias("text"))
        for suffix, text in texts.items()
    ]
    return df.select(*by, F.inline(F.array(*entries)))


def _fill(figures: DataFrame, lines: tuple[str, ...], groups: DataFrame | None) -> DataFrame:
    """The digest rows ``(line_no, text)`` with figures filled in, for each of ``groups``."""
    by = groups.columns if groups is not None else []
    if groups is not None:
        # A group without figures has a digest too.
        none = F.lit(None).cast("string")
        figures = figures.unionByName(groups.select(*by, none.alias("name"), none.alias("text")))
    entry = F.when(F.col("name").isNotNull(), F.struct("name", "text"))
    gathered = figures.groupBy(*by).agg(F.map_from_entries(F.collect_list(entry)).alias("figures"))
    rendered = []
    for number, template in enumerate(lines, start=1):
        parts: list[Column] = []
        position = 0
        for match in _FIGURE.finditer(template):
            parts.append(F.lit(template[position : match.start()]))
            value = F.try_element_at(F.col("figures"), F.lit(match.group(1)))
            parts.append(F.coalesce(value, F.lit(MISSING)))
            position = match.end()
        parts.append(F.lit(template[position:]))
        rendered.append(F.struct(F.lit(number).alias("line_no"), F.concat(*parts).alias("text")))
    return gathered.select(*by, F.inline(F.array(*rendered)))


def audience_digest(
    dau_wow: DataFrame,
    new_users_wow: DataFrame,
    checkpoints: DataFrame,
    groups: DataFrame | None = None,
) -> DataFrame:
    """The 21 lines of the audience digest: DAU per app, new users, retention.

    With ``groups``, such as a table of run dates, there is a digest for each of its rows,
    from the inputs' rows with the same values in its columns.
    """
    by = groups.columns if groups is not None else []
    dau = _figures(
        dau_wow,
        F.col("app"),
        {
            "d1": day_text(F.col("last_day")),
            "d0": day_text(F.col("week_ago")),
            "u1": count_text(F.col("users")),
            "u0": count_text(F.col("users_week_ago")),
            "c": figure_text(F.col("change_pct"), 1),
        },
        by,
    )
    new = _figures(
        new_users_wow,
        F.lit("new"),
        {
            "f1": day_text(F.col("current_from")),
            "t1": day_text(F.col("current_to")),
            "n1": count_text(F.col("new_users")),
            "f0": day_text(F.col("previous_from")),
            "t0": day_text(F.col("previous_to")),
            "n0": count_text(F.col("new_users_previous")),
            "c": figure_text(F.col("change_pct"), 2),
        },
        by,
    )
    retention = checkpoints.select(
        *by,
        F.concat(F.lit("retention."), F.col("day").cast("string")).alias("name"),
        figure_text(F.col("retention_pct"), 1).alias("text"),
    )
    return _fill(dau.unionByName(new).unionByName(retention), AUDIENCE_LINES, groups)


def activity_digest(actions_wow: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """The 13 lines of the activity digest: likes, views and messages."""
    by = groups.columns if groups is not None else []
    figures = _figures(
        actions_wow,
        F.col("action"),
        {
            "d1": day_text(F.col("last_day")),
            "d0": day_text(F.col("week_ago")),
            "t1": count_text(F.col("total")),
            "t0": count_text(F.col("total_week_ago")),
            "p1": figure_text(F.col("per_user"), 1),
            "p0": figure_text(F.col("per_user_week_ago"), 1),
            "c": figure_text(F.col("change_pct"), 1),
        },
        by,
    )
    return _fill(figures, ACTIVITY_LINES, groups)


# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.


def _figure_sql(value: str, places: int) -> str:
    shortest = (
        f"regexp_replace(regexp_replace(printf('%.{places}f', {value} + 0.0), '0+$', ''),"
        " '\\.$', '.0')"
    )
    return f"CASE WHEN {value} IS NULL THEN 'n/a' ELSE replace({shortest}, '-0.0', '0.0') END"


def _day_sql(value: str) -> str:
    return f"coalesce(strftime({value}, '%d-%m-%Y'), 'n/a')"


def _count_sql(value: str) -> str:
    return f"coalesce(CAST({value} AS VARCHAR), 'n/a')"


def _fill_sql(lines: tuple[str, ...], figures: str) -> str:
    selects = []
    for number, template in enumerate(lines, start=1):
        parts, position = [], 0
        for match in _FIGURE.finditer(template):
            parts.append("'" + template[position : match.start()].replace("'", "''") + "'")
            parts.append(
                f"coalesce((SELECT text FROM {figures} WHERE name = '{match.group(1)}'), 'n/a')"
            )
            position = match.end()
        parts.append("'" + template[position:].replace("'", "''") + "'")
        selects.append(f"SELECT {number} AS line_no, {' || '.join(parts)} AS text")
    return "\nUNION ALL\n".join(selects)


AUDIENCE_FIGURES_CTE = f"""
audience_figures AS (
    SELECT app || '.d1' AS name, {_day_sql("last_day")} AS text FROM dau_week_over_week
    UNION ALL SELECT app || '.d0', {_day_sql("week_ago")} FROM dau_week_over_week
    UNION ALL SELECT app || '.u1', {_count_sql("users")} FROM dau_week_over_week
    UNION ALL SELECT app || '.u0', {_count_sql("users_week_ago")} FROM dau_week_over_week
    UNION ALL SELECT app || '.c', {_figure_sql("change_pct", 1)} FROM dau_week_over_week
    UNION ALL SELECT 'new.f1', {_day_sql("current_from")} FROM new_users_week_over_week
    UNION ALL SELECT 'new.t1', {_day_sql("current_to")} FROM new_users_week_over_week
    UNION ALL SELECT 'new.n1', {_count_sql("new_users")} FROM new_users_week_over_week
    UNION ALL SELECT 'new.f0', {_day_sql("previous_from")} FROM new_users_week_over_week
    UNION ALL SELECT 'new.t0', {_day_sql("previous_to")} FROM new_users_week_over_week
    UNION ALL SELECT 'new.n0', {_count_sql("new_users_previous")} FROM new_users_week_over_week
    UNION ALL SELECT 'new.c', {_figure_sql("change_pct", 2)} FROM new_users_week_over_week
    UNION ALL SELECT 'retention.' || CAST(day AS VARCHAR), {_figure_sql("retention_pct", 1)}
        FROM retention_checkpoints
)"""

AUDIENCE_DIGEST_CTE = f"""
audience_digest AS (
{_fill_sql(AUDIENCE_LINES, "audience_figures")}
)"""

ACTIVITY_FIGURES_CTE = f"""
activity_figures AS (
    SELECT action || '.d1' AS name, {_day_sql("last_day")} AS text FROM actions_week_over_week
    UNION ALL SELECT action || '.d0', {_day_sql("week_ago")} FROM actions_week_over_week
    UNION ALL SELECT action || '.t1', {_count_sql("total")} FROM actions_week_over_week
    UNION ALL SELECT action || '.t0', {_count_sql("total_week_ago")} FROM actions_week_over_week
    UNION ALL SELECT action || '.p1', {_figure_sql("per_user", 1)} FROM actions_week_over_week
    UNION ALL SELECT action || '.p0', {_figure_sql("per_user_week_ago", 1)}
        FROM actions_week_over_week
    UNION ALL SELECT action || '.c', {_figure_sql("change_pct", 1)} FROM actions_week_over_week
)"""

ACTIVITY_DIGEST_CTE = f"""
activity_digest AS (
{_fill_sql(ACTIVITY_LINES, "activity_figures")}
)"""


#: The audience digest lines of the run date.
AUDIENCE_DIGEST_SQL = with_ctes(
    *REPORT_CTES, AUDIENCE_FIGURES_CTE, AUDIENCE_DIGEST_CTE, select="SELECT * FROM audience_digest"
)
#: The activity digest lines of the run date.
ACTIVITY_DIGEST_SQL = with_ctes(
    *REPORT_CTES, ACTIVITY_FIGURES_CTE, ACTIVITY_DIGEST_CTE, select="SELECT * FROM activity_digest"
)
