"""Week-over-week comparisons and the long KPI table.

Each comparison anchors on ``last_day``, the latest date of its input, and
compares it with the same weekday a week earlier.  The inputs are daily
results of one report window, so they have at most a few dozen rows; each
comparison reduces its input to a single row holding those points and reads
values from it with array functions.  That needs neither a join nor a second
pass, and a missing day simply yields null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.functions.dates import as_date
from pulse.functions.numbers import percent_change, round_half_even
from pulse.functions.sqltext import with_ctes
from pulse.operators.activity import ACTIONS_PER_USER_CTES, DAILY_ACTIONS_CTE
from pulse.operators.audience import DAILY_ACTIVE_USERS_CTE, NEW_USERS_CTE, REG_DATES_CTE
from pulse.operators.events import USER_EVENTS_SQL
from pulse.operators.retention import COHORT_CTES, RETENTION_CHECKPOINTS_CTE

APPS = ("feed", "message")
ACTIONS = ("like", "view", "message")
RATE_COLUMNS = {"like": "likes_per_user", "view": "views_per_user", "message": "messages_per_user"}


def _pick(points: Column, field: str, match) -> Column:
    """``field`` of the point matching ``match``; null if there is none."""
    return F.array_max(F.transform(F.filter(points, match), lambda p: p[field]))


def dau_week_over_week(dau: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each app's DAU on the latest day against a week earlier, with the change.

    No rows if ``dau`` is empty; otherwise one row per app, with nulls where
    the app has no value on a day.  ``change_pct`` has one decimal.  With
    ``by`` (such as ``["as_of"]``) each group is compared on its own.
    """
    by = list(by)
    summary = dau.groupBy(*by).agg(
        F.max("date").alias("last_day"),
        F.collect_list(F.struct("date", "app", "users")).alias("points"),
    ).where(F.col("last_day").isNotNull())
    rows = summary.select(
        *by,
        F.explode(F.array(*[F.lit(a) for a in APPS])).alias("app"),
        "last_day",
        F.date_sub("last_day", 7).alias("week_ago"),
        "points",
    )
    app, last_day, week_ago = F.col("app"), F.col("last_day"), F.col("week_ago")
    users = _pick(F.col("points"), "users", lambda p: (p["date"] == last_day) & (p["app"] == app))
    before = _pick(F.col("points"), "users", lambda p: (p["date"] == week_ago) & (p["app"] == app))
    return rows.select(
        *by,
        "app",
        "last_day",
        "week_ago",
        users.cast("long").alias("users"),
        before.cast("long").alias("users_week_ago"),
        percent_change(users, before, 1).alias("change_pct"),
    )


def new_users_week_over_week(
    new_users: DataFrame, dau: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """New users of the last seven report days against the seven days before.

    ``last_day`` is the latest date of ``dau``.  The periods are closed date
    ranges, summed over all sources; an empty range sums to 0.  No row if
    ``dau`` is empty.  ``change_pct`` has two decimals.  With ``by`` each
    group is compared on its own.
    """
    by = list(by)
    anchors = dau.select(
        *by,
        F.col("date").alias("date"),
        F.lit(None).cast("date").alias("reg_date"),
        F.lit(None).cast("long").alias("new_users"),
    )
    counts = new_users.select(
        *by,
        F.lit(None).cast("date").alias("date"),
        F.col("reg_date"),
        F.col("new_users").cast("long").alias("new_users"),
    )
    summary = (
        anchors.unionByName(counts)
        .groupBy(*by)
        .agg(
            F.max("date").alias("last_day"),
            F.collect_list(
                F.when(F.col("reg_date").isNotNull(), F.struct("reg_date", "new_users"))
            ).alias("points"),
        )
        .where(F.col("last_day").isNotNull())
    )
    last_day = F.col("last_day")

    def period_sum(first_back: int, last_back: int) -> Column:
        lo, hi = F.date_sub(last_day, first_back), F.date_sub(last_day, last_back)
        inside = F.filter("points", lambda p: (p["reg_date"] >= lo) & (p["reg_date"] <= hi))
        return F.aggregate(inside, F.lit(0).cast("long"), lambda acc, p: acc + p["new_users"])

    current, previous = period_sum(6, 0), period_sum(13, 7)
    return summary.select(
        *by,
        F.date_sub(last_day, 6).alias("current_from"),
        last_day.alias("current_to"),
        F.date_sub(last_day, 13).alias("previous_from"),
        F.date_sub(last_day, 7).alias("previous_to"),
        current.alias("new_users"),
        previous.alias("new_users_previous"),
        percent_change(current, previous, 2).alias("change_pct"),
    )


def actions_week_over_week(
    actions: DataFrame, per_user: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Likes, views and messages on the latest day against a week earlier.

    ``last_day`` is the latest date of ``actions``.  Totals come from
    ``actions``, per-user rates from ``per_user`` rounded to one decimal;
    ``change_pct`` compares the totals.  No rows if ``actions`` is empty.
    With ``by`` each group is compared on its own.
    """
    by = list(by)
    totals = actions.select(
        *by,
        F.col("date"),
        F.col("action"),
        F.col("total_actions").cast("double").alias("value"),
        F.lit("total").alias("kind"),
    )
    rates = per_user.select(
        *by,
        "date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("action"), F.col(c).cast("double").alias("value"))
                    for a, c in RATE_COLUMNS.items()
                ]
            )
        ).alias("r"),
    ).select(
        *by,
        "date",
        F.col("r.action").alias("action"),
        F.col("r.value").alias("value"),
        F.lit("rate").alias("kind"),
    )
    summary = (
        totals.unionByName(rates)
        .groupBy(*by)
        .agg(
            F.max(F.when(F.col("kind") == F.lit("total"), F.col("date"))).alias("last_day"),
            F.collect_list(F.struct("date", "action", "value", "kind")).alias("points"),
        )
        .where(F.col("last_day").isNotNull())
    )
    rows = summary.select(
        *by,
        F.explode(F.array(*[F.lit(a) for a in ACTIONS])).alias("action"),
        "last_day",
        F.date_sub("last_day", 7).alias("week_ago"),
        "points",
    )
    action, last_day, week_ago = F.col("action"), F.col("last_day"), F.col("week_ago")

    def value(kind: str, day: Column) -> Column:
        return _pick(
            F.col("points"),
            "value",
            lambda p: (p["kind"] == F.lit(kind)) & (p["date"] == day) & (p["action"] == action),
        )

    total, total_before = value("total", last_day), value("total", week_ago)
    return rows.select(
        *by,
        "action",
        "last_day",
        "week_ago",
        total.cast("long").alias("total"),
        total_before.cast("long").alias("total_week_ago"),
        round_half_even(value("rate", last_day), 1).alias("per_user"),
        round_half_even(value("rate", week_ago), 1).alias("per_user_week_ago"),
        percent_change(total, total_before, 1).alias("change_pct"),
    )


def report_kpis(
    dau_wow: DataFrame,
    new_users_wow: DataFrame,
    checkpoints: DataFrame,
    actions_wow: DataFrame,
    as_of: dt.date | None,
) -> DataFrame:
    """The day's headline figures as one long table of doubles.

    One row per row of each comparison: ``dau`` per app, ``new_users`` for
    ``'all'``, ``retention_pct`` per checkpoint day, and ``actions`` and
    ``actions_per_user`` per action.  Nulls stay null.  With ``as_of=None``
    the inputs carry their own ``as_of`` column, one group per run date.
    """
    day = F.lit(as_date(as_of)) if as_of is not None else F.col("as_of")

    def rows(df: DataFrame, metric: str, dimension: Column, current, previous, change) -> DataFrame:
        return df.select(
            day.alias("as_of"),
            F.lit(metric).alias("metric"),
            dimension.cast("string").alias("dimension"),
            F.col(current).cast("double").alias("current"),
            (F.col(previous) if previous else F.lit(None)).cast("double").alias("previous"),
            (F.col(change) if change else F.lit(None)).cast("double").alias("change_pct"),
        )

    parts = [
        rows(dau_wow, "dau", F.col("app"), "users", "users_week_ago", "change_pct"),
        rows(new_users_wow, "new_users", F.lit("all"), "new_users", "new_users_previous", "change_pct"),
        rows(checkpoints, "retention_pct", F.col("day"), "retention_pct", None, None),
        rows(actions_wow, "actions", F.col("action"), "total", "total_week_ago", "change_pct"),
        rows(actions_wow, "actions_per_user", F.col("action"), "per_user", "per_user_week_ago", None),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.


def _change_sql(current: str, previous: str, places: int) -> str:
    scale = 10**places
    return (
        f"round_even(((CAST({current} AS DOUBLE) / NULLIF({previous}, 0)) - 1) * 100 * {scale}, 0)"
        f" / {scale} + 0.0"
    )


#: DAU on the latest day against a week earlier, per app; needs the DAU CTE.
DAU_WEEK_OVER_WEEK_CTE = f"""
dau_week_over_week AS (
    SELECT a.app, l.last_day, l.last_day - 7 AS week_ago,
           c.users, p.users AS users_week_ago,
           {_change_sql("c.users", "p.users", 1)} AS change_pct
    FROM (SELECT max(date) AS last_day FROM daily_active_users) AS l
    CROSS JOIN (VALUES ('feed'), ('message')) AS a(app)
    LEFT JOIN daily_active_users AS c ON c.app = a.app AND c.date = l.last_day
    LEFT JOIN daily_active_users AS p ON p.app = a.app AND p.date = l.last_day - 7
    WHERE l.last_day IS NOT NULL
)"""

#: New users of the last seven report days against the seven before.
NEW_USERS_WEEK_OVER_WEEK_CTE = f"""
new_users_week_over_week AS (
    SELECT current_from, current_to, previous_from, previous_to, new_users, new_users_previous,
           {_change_sql("new_users", "new_users_previous", 2)} AS change_pct
    FROM (
        SELECT l.last_day - 6 AS current_from, l.last_day AS current_to,
               l.last_day - 13 AS previous_from, l.last_day - 7 AS previous_to,
               CAST(coalesce(sum(n.new_users) FILTER (
                   WHERE n.reg_date BETWEEN l.last_day - 6 AND l.last_day), 0) AS BIGINT)
                   AS new_users,
               CAST(coalesce(sum(n.new_users) FILTER (
                   WHERE n.reg_date BETWEEN l.last_day - 13 AND l.last_day - 7), 0) AS BIGINT)
                   AS new_users_previous
        FROM (SELECT max(date) AS last_day FROM daily_active_users) AS l
        LEFT JOIN new_users AS n ON TRUE
        WHERE l.last_day IS NOT NULL
        GROUP BY l.last_day
    ) AS t
)"""


def _rate_sql(alias: str) -> str:
    return (
        f"round_even(CASE a.action WHEN 'like' THEN {alias}.likes_per_user "
        f"WHEN 'view' THEN {alias}.views_per_user ELSE {alias}.messages_per_user END * 10, 0)"
        " / 10 + 0.0"
    )


#: Totals and per-user rates of each action on the latest day against a week earlier.
ACTIONS_WEEK_OVER_WEEK_CTE = f"""
actions_week_over_week AS (
    SELECT a.action, l.last_day, l.last_day - 7 AS week_ago,
           c.total_actions AS total, p.total_actions AS total_week_ago,
           {_rate_sql("u1")} AS per_user,
           {_rate_sql("u0")} AS per_user_week_ago,
           {_change_sql("c.total_actions", "p.total_actions", 1)} AS change_pct
    FROM (SELECT max(date) AS last_day FROM daily_actions) AS l
    CROSS JOIN (VALUES ('like'), ('view'), ('message')) AS a(action)
    LEFT JOIN daily_actions AS c ON c.action = a.action AND c.date = l.last_day
    LEFT JOIN daily_actions AS p ON p.action = a.action AND p.date = l.last_day - 7
    LEFT JOIN actions_per_user AS u1 ON u1.date = l.last_day
    LEFT JOIN actions_per_user AS u0 ON u0.date = l.last_day - 7
    WHERE l.last_day IS NOT NULL
)"""

#: The long KPI table of the run date.
REPORT_KPIS_CTE = """
report_kpis AS (
    SELECT DATE '{as_of}' AS as_of, 'dau' AS metric, app AS dimension,
           CAST(users AS DOUBLE) AS current, CAST(users_week_ago AS DOUBLE) AS previous,
           change_pct
    FROM dau_week_over_week
    UNION ALL
    SELECT DATE '{as_of}', 'new_users', 'all', CAST(new_users AS DOUBLE),
           CAST(new_users_previous AS DOUBLE), change_pct
    FROM new_users_week_over_week
    UNION ALL
    SELECT DATE '{as_of}', 'retention_pct', CAST(day AS VARCHAR), retention_pct,
           CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
    FROM retention_checkpoints
    UNION ALL
    SELECT DATE '{as_of}', 'actions', action, CAST(total AS DOUBLE),
           CAST(total_week_ago AS DOUBLE), change_pct
    FROM actions_week_over_week
    UNION ALL
    SELECT DATE '{as_of}', 'actions_per_user', action, per_user, per_user_week_ago,
           CAST(NULL AS DOUBLE)
    FROM actions_week_over_week
)"""

#: Every CTE the comparisons and the KPI table build on.
REPORT_CTES = [
    USER_EVENTS_SQL,
    DAILY_ACTIVE_USERS_CTE,
    REG_DATES_CTE,
    NEW_USERS_CTE,
    *COHORT_CTES[2:],
    RETENTION_CHECKPOINTS_CTE,
    DAILY_ACTIONS_CTE,
    *ACTIONS_PER_USER_CTES,
    DAU_WEEK_OVER_WEEK_CTE,
    NEW_USERS_WEEK_OVER_WEEK_CTE,
    ACTIONS_WEEK_OVER_WEEK_CTE,
    REPORT_KPIS_CTE,
]

DAU_WEEK_OVER_WEEK_SQL = with_ctes(*REPORT_CTES, select="SELECT * FROM dau_week_over_week")
NEW_USERS_WEEK_OVER_WEEK_SQL = with_ctes(
    *REPORT_CTES, select="SELECT * FROM new_users_week_over_week"
)
ACTIONS_WEEK_OVER_WEEK_SQL = with_ctes(*REPORT_CTES, select="SELECT * FROM actions_week_over_week")
REPORT_KPIS_SQL = with_ctes(*REPORT_CTES, select="SELECT * FROM report_kpis")
