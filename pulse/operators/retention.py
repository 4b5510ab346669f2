"""Cohort retention, the retention curve and its headline checkpoints.

Retention is reported in basis points rounded half to even at three levels:
per cohort and day, per point of the curve (an unweighted mean over
cohorts) and per checkpoint (an unweighted mean over sources).  Holding the
intermediate values as integer basis points keeps the means exact, so their
rounding does not depend on summation order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.dates import COHORT_DAYS, as_date
from pulse.functions.numbers import basis_points
from pulse.functions.sqltext import with_ctes
from pulse.operators.audience import REG_DATES_CTE
from pulse.operators.events import USER_EVENTS_SQL
from pulse.operators.events import user_events, user_profiles

#: Cohort ages reported as headline retention figures.
CHECKPOINT_DAYS = (1, 7, 14)


def cohort_retention_from_profiles(
    profiles: DataFrame,
    as_of: dt.date,
    cohort_days: int = COHORT_DAYS,
    distinct_users: bool = False,
) -> DataFrame:
    """Cohort activity relative to each cohort's busiest day.

    Cohorts are ``(reg_date, source)`` with ``reg_date >= as_of -
    cohort_days``.  With ``distinct_users=False`` a user active in both
    apps on a day counts twice, once per app; with ``True`` once.
    """
    as_of = as_date(as_of)
    cohort_start = as_of - dt.timedelta(days=cohort_days)
    recent = profiles.where(F.col("reg_date") >= F.lit(cohort_start))
    days = F.col("recent")
    if distinct_users:
        days = F.array_distinct(
            F.transform(days, lambda d: F.struct(d["date"].alias("date"), d["source"].alias("source")))
        )
    counts = (
        recent.select("reg_date", F.explode(days).alias("d"))
        .groupBy("reg_date", F.col("d.source").alias("source"), F.col("d.date").alias("date"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohort = Window.partitionBy("reg_date", "source")
    return (
        counts.withColumn("max_users", F.max("active_users").over(cohort))
        .select(
            "reg_date",
            "source",
            "date",
            F.datediff("date", "reg_date").alias("day"),
            "active_users",
            "max_users",
            (basis_points(F.col("active_users"), F.col("max_users")) / F.lit(10000.0)).alias(
                "cohort_retention"
            ),
        )
    )


def cohort_retention(
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.date,
    cohort_days: int = COHORT_DAYS,
    distinct_users: bool = False,
) -> DataFrame:
    """Retention of the cohorts of the last ``cohort_days`` days, run day included.

    ``active_users`` counts activity rows ``(app, date, user_id, source)``
    of the cohort on a date; ``max_users`` is the cohort's largest count,
    so the ratio reaches 1 on the busiest day and day 0 can be below 1.
    First days come from all history up to ``as_of``.  The per-user
    aggregation yields the first day and the recent activity days at once,
    and the cohort window runs over the small per-cohort counts only.
    """
    profiles = user_profiles(user_events(feed, messages, last=as_of), as_of, cohort_days)
    return cohort_retention_from_profiles(profiles, as_of, cohort_days, distinct_users)


def cohort_retention_distinct_users(
    feed: DataFrame, messages: DataFrame, as_of: dt.date, cohort_days: int = COHORT_DAYS
) -> DataFrame:
    """Cohort retention in which a user of both apps on one day counts once."""
    return cohort_retention(feed, messages, as_of, cohort_days, distinct_users=True)


def retention_curve(cohorts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean cohort retention per cohort age and source.

    A cohort with nobody active at an age has no row there and is left out
    of that mean.  The mean is taken over integer basis points and rounded
    half to even.  With ``by`` (such as ``["as_of"]``) each group has its own curve.
    """
    bp = F.rint(F.col("cohort_retention") * F.lit(10000.0)).cast("long")
    return (
        cohorts.groupBy(*by, "day", "source")
        .agg(F.sum(bp).alias("bp_sum"), F.count(bp).alias("bp_count"))
        .select(
            *by,
            "day",
            "source",
            (
                F.rint(F.col("bp_sum").cast("double") / F.col("bp_count").cast("double"))
                / F.lit(10000.0)
            ).alias("retention"),
        )
    )


def retention_checkpoints(curve: DataFrame, days: Sequence[int] = CHECKPOINT_DAYS) -> DataFrame:
    """Headline retention percentages for the requested cohort ages.

    One row per requested day, always: the unweighted mean of the curve over
    sources, as a percentage with one decimal, or null if the curve has no
    point at that age.  The curve is reduced to one row holding the few
    points of the requested ages, so no join is needed.
    """
    wanted = [int(d) for d in days]
    bp = F.rint(F.col("retention") * F.lit(10000.0)).cast("long")
    points = curve.where(F.col("day").isin(wanted)).agg(
        F.collect_list(F.struct(F.col("day").alias("day"), bp.alias("bp"))).alias("points")
    )
    day = F.col("d")
    matching = F.filter("points", lambda p: p["day"] == day)
    total = F.aggregate(matching, F.lit(0).cast("long"), lambda acc, p: acc + p["bp"])
    count = F.size(matching)
    mean_bp = F.when(count > 0, total.cast("double") / count.cast("double"))
    return points.select(F.explode(F.array(*[F.lit(d) for d in wanted])).alias("d"), "points").select(
        day.cast("int").alias("day"),
        (F.rint(mean_bp / F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)).alias("retention_pct"),
    )



# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.


def _cohort_ctes(distinct_users: bool) -> list[str]:
    days = "date, user_id, source" if distinct_users else "app, date, user_id, source"
    return [
        f"""
cohort_counts AS (
    SELECT r.reg_date, d.source, d.date, count(*) AS active_users
    FROM (SELECT DISTINCT {days} FROM user_events) AS d
    JOIN reg_dates AS r ON r.user_id = d.user_id
    WHERE r.reg_date >= DATE '{{as_of}}' - 20
    GROUP BY r.reg_date, d.source, d.date
)""",
        f"""
cohorts AS (
    SELECT reg_date, source, date, CAST(date - reg_date AS INTEGER) AS day,
           CAST(active_users AS BIGINT) AS active_users,
           CAST(max(active_users) OVER (PARTITION BY reg_date, source) AS BIGINT) AS max_users,
           round_even(CAST(active_users AS DOUBLE) * 10000
                      / max(active_users) OVER (PARTITION BY reg_date, source), 0) AS bp
    FROM cohort_counts
)""",
        f"""
curve AS (
    SELECT day, source, round_even(CAST(sum(bp) AS DOUBLE) / count(*), 0) AS curve_bp
    FROM cohorts GROUP BY day, source
)""",
    ]


#: Cohorts of the last 21 days, their retention curve; a user of both apps counts twice.
COHORT_CTES = [USER_EVENTS_SQL, REG_DATES_CTE, *_cohort_ctes(False)]
#: The same with a user of both apps on a day counted once.
COHORT_DISTINCT_USERS_CTES = [USER_EVENTS_SQL, REG_DATES_CTE, *_cohort_ctes(True)]

_COHORT_SELECT = """
SELECT reg_date, source, date, day, active_users, max_users, bp / 10000 AS cohort_retention
FROM cohorts
"""
_CURVE_SELECT = "SELECT day, source, curve_bp / 10000 AS retention FROM curve"

COHORT_RETENTION_SQL = with_ctes(*COHORT_CTES, select=_COHORT_SELECT)
COHORT_RETENTION_DISTINCT_USERS_SQL = with_ctes(*COHORT_DISTINCT_USERS_CTES, select=_COHORT_SELECT)
RETENTION_CURVE_SQL = with_ctes(*COHORT_CTES, select=_CURVE_SELECT)
RETENTION_CURVE_DISTINCT_USERS_SQL = with_ctes(*COHORT_DISTINCT_USERS_CTES, select=_CURVE_SELECT)

#: Headline retention at cohort days 1, 7 and 14, as percentages; needs COHORT_CTES.
RETENTION_CHECKPOINTS_CTE = """
retention_checkpoints AS (
    SELECT CAST(d.day AS INTEGER) AS day,
           round_even(CAST(sum(c.curve_bp) AS DOUBLE) / count(c.curve_bp) / 10, 0) / 10 + 0.0
               AS retention_pct
    FROM (VALUES (1), (7), (14)) AS d(day)
    LEFT JOIN curve AS c ON c.day = d.day
    GROUP BY d.day
)"""
RETENTION_CHECKPOINTS_SQL = with_ctes(
    *COHORT_CTES, RETENTION_CHECKPOINTS_CTE, select="SELECT * FROM retention_checkpoints"
)
