"""The user table that events imply: every user's attributes, with the time in which they held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.dates import event_date, time_between
from pulse.functions.storage import store
from pulse.operators.segments import TEXT_SEGMENTS, plain_text

ATTRIBUTES = ("source", "exp_group", "gender", "age", "country", "city", "os")
#: Events that a task sorts at a time, on average; more events make more tasks, not larger ones.
TASK_EVENTS = 250_000
#: Spellings that are sent to all tasks; more of them are joined by a shuffle.
MOST_BROADCAST = 100_000


def user_profile_history(feed: DataFrame, messages: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per user and period in which no attribute changed, up to and with ``as_of``.

    An attribute holds from an event that carries it until an event with another value; an
    event where it is null leaves it alone.  Of different values at the same time the greatest
    counts.  Spellings that differ in case, outer blanks or Unicode composition are one value.
    The last period of a user has no ``valid_to``.
    """
    events = _events(feed, messages, as_of)
    spellings = store(_spellings(events))
    found = spellings.agg(F.count("*").alias("spellings"), F.sum("events").alias("events")).first()
    parts = (found.events or 0) // TASK_EVENTS + 1
    plain = F.broadcast(spellings) if found.spellings <= MOST_BROADCAST else spellings
    known = _one_row_per_moment(_in_one_spelling(events, plain), parts)
    # A user's days are worked on side by side: what held at their start comes from the days'
    # last values, so that even the busiest user is never a single task's work.
    ends = (
        known.groupBy("user_id", "date")
        .agg(*(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("time"))).alias(name) for name in ATTRIBUTES))
        .repartition(parts, "user_id")
    )
    earlier_days = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(
        "user_id",
        "date",
        (F.count(F.lit(1)).over(earlier_days) > 0).alias("seen_before"),
        F.struct(*(F.last(name, ignorenulls=True).over(earlier_days).alias(name) for name in ATTRIBUTES)).alias(
            "at_start"
        ),
    )
    in_day = Window.partitionBy("user_id", "date").orderBy("time")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)

    def held(name: str) -> Column:
        return F.coalesce(F.last(name, ignorenulls=True).over(so_far), F.col("at_start")[name])

    states = known.join(starts, ["user_id", "date"]).select(
        "user_id",
        "date",
        "time",
        "seen_before",
        "at_start",
        F.struct(*(held(name).alias(name) for name in ATTRIBUTES)).alias("now"),
    )
    before = F.coalesce(F.lag("now").over(in_day), F.when(F.col("seen_before"), F.col("at_start")))
    changes = states.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    by_user = Window.partitionBy("user_id").orderBy("time")
    return changes.repartition(parts, "user_id").select(
        "user_id",
        F.col("time").alias("valid_from"),
        F.lead("time").over(by_user).alias("valid_to"),
        "now.*",
    )


def _events(feed: DataFrame, messages: DataFrame, as_of: dt.date) -> DataFrame:
    columns = ("user_id", "time", *ATTRIBUTES)
    events = feed.select(*columns).unionByName(messages.select(*columns))
    return events.where(time_between(F.col("time"), None, as_of) & F.col("user_id").isNotNull())


def _spellings(events: DataFrame) -> DataFrame:
    """Each combination of the text attributes, its plain form and its number of events."""
    found = events.groupBy(*(F.col(name).alias(f"raw_{name}") for name in TEXT_SEGMENTS)).agg(
        F.count("*").alias("events")
    )
    return found.select("*", *(plain_text(f"raw_{name}").alias(f"plain_{name}") for name in TEXT_SEGMENTS))


def _in_one_spelling(events: DataFrame, spellings: DataFrame) -> DataFrame:
    """Put the text attributes in plain form, worked out once for each combination of them."""
    same = F.lit(True)
    for name in TEXT_SEGMENTS:
        same = same & F.col(name).eqNullSafe(F.col(f"raw_{name}"))
    return events.join(spellings, same).select(
        "user_id",
        "time",
        *(F.col(f"plain_{name}" if name in TEXT_SEGMENTS else name).alias(name) for name in ATTRIBUTES),
    )


def _one_row_per_moment(events: DataFrame, parts: int) -> DataFrame:
    """The greatest value of each attribute per user and time, dealt out by user and day."""
    return (
        events.withColumn("date", event_date("time"))
        .repartition(parts, "user_id", "date")
        .groupBy("user_id", "date", "time")
        .agg(*(F.max(name).alias(name) for name in ATTRIBUTES))
    )


# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.  The dotted capital I
# (304) keeps its dot (775) when lowered, as in Unicode's full mapping.

_PLAIN = ", ".join(
    f"nfc_normalize(lower(replace(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'),"
    f" chr(304), 'i' || chr(775)))) AS {name}"
    if name in TEXT_SEGMENTS
    else name
    for name in ATTRIBUTES
)
_GREATEST = ", ".join(f"max({name}) AS {name}" for name in ATTRIBUTES)
_HELD = ", ".join(f"last_value({name} IGNORE NULLS) OVER so_far AS {name}" for name in ATTRIBUTES)
_STATE = "{" + ", ".join(f"'{name}': {name}" for name in ATTRIBUTES) + "}"

USER_PROFILE_HISTORY_SQL = f"""
WITH events AS (
    SELECT user_id, time, {_PLAIN} FROM feed_actions
    UNION ALL
    SELECT user_id, time, {_PLAIN} FROM message_actions
),
moments AS (
    SELECT user_id, time, {_GREATEST} FROM events
    WHERE user_id IS NOT NULL AND CAST(time AS DATE) <= DATE '{{as_of}}'
    GROUP BY user_id, time
),
states AS (
    SELECT user_id, time, {_HELD} FROM moments
    WINDOW so_far AS (PARTITION BY user_id ORDER BY time ROWS UNBOUNDED PRECEDING)
),
changes AS (
    SELECT * FROM states
    WINDOW by_user AS (PARTITION BY user_id ORDER BY time)
    QUALIFY row_number() OVER by_user = 1 OR {_STATE} IS DISTINCT FROM lag({_STATE}) OVER by_user
)
SELECT user_id, time AS valid_from, lead(time) OVER (PARTITION BY user_id ORDER BY time) AS valid_to,
       {", ".join(ATTRIBUTES)}
FROM changes
"""
