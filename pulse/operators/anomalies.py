"""Days on which a headline metric leaves its weekly pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.dates import WINDOW_DAYS, as_date, event_date, report_window
from pulse.functions.numbers import ratio
from pulse.operators.events import FEED, MESSAGE, MESSAGE_ACTION, bounded, user_events

#: Days that a day's level is compared with.
BASELINE_DAYS = 28
#: Typical distances from the typical level that are still usual.
TOLERANCE = 5.0
SERIES = (
    ("dau", FEED),
    ("dau", MESSAGE),
    ("actions", "like"),
    ("actions", "view"),
    ("actions", MESSAGE_ACTION),
)


def median(values: Column, size: int) -> Column:
    """Median of an array of ``size`` numbers; null if it has fewer, as lists leave out nulls."""
    ordered = F.array_sort(values)
    middle = (F.get(ordered, F.lit((size - 1) // 2)) + F.get(ordered, F.lit(size // 2))) / 2
    return F.when(F.size(values) == size, middle)


def unusual_days(feed: DataFrame, messages: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Each window day's audience and actions against the same weekday of the four weeks before.

    ``level`` is the value over the median of those four days.  It is unusual if it is further
    from the median level of the last 28 days than five times their median distance.  Medians
    keep an outlier from hiding the next one.  Whatever needs a day before the first event,
    or a level over 0, is null.
    """
    first, last = report_window(as_of, days)
    start = first - dt.timedelta(days=2 * BASELINE_DAYS)
    times = [table.where("user_id IS NOT NULL").select("time") for table in (feed, messages)]
    earliest = times[0].unionByName(times[1]).agg(event_date(F.min("time")).alias("earliest"))
    rows = bounded(user_events(feed, messages, start, last), start, last)
    users = rows.groupBy("date", F.lit("dau").alias("metric"), F.col("app").alias("dimension"))
    counts = users.agg(F.count_distinct("user_id").alias("n"))
    in_app = F.when(F.col("app") == FEED, F.col("action").isin("like", "view")).otherwise(True)
    actions = rows.where(in_app).groupBy("date", F.lit("actions").alias("metric"), F.col("action").alias("dimension"))
    counts = counts.unionByName(actions.agg(F.sum("events").alias("n")))

    # From here on there are five series with a row for each day of about three months.
    series = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(d).alias("dimension")) for m, d in SERIES])
    calendar = earliest.select("earliest", F.inline(series)).withColumn(
        "date", F.explode(F.sequence(F.lit(start), F.lit(last)))
    )
    value = F.when(F.col("date") >= F.col("earliest"), F.coalesce("n", F.lit(0).cast("long")))
    filled = calendar.join(counts, ["date", "metric", "dimension"], "left").withColumn("value", value)

    by_day = Window.partitionBy("metric", "dimension").orderBy("date")
    before = by_day.rowsBetween(-BASELINE_DAYS, -1)
    weekdays = F.array_compact(F.array(*[F.lag("value", 7 * week).over(by_day) for week in (1, 2, 3, 4)]))
    expected = filled.withColumn("expected", median(weekdays, 4))
    levels = expected.withColumn("level", ratio(F.col("value"), F.col("expected")))
    levels = levels.withColumn("levels", F.collect_list("level").over(before))
    levels = levels.withColumn("typical", median(F.col("levels"), BASELINE_DAYS))
    distances = F.transform("levels", lambda level: F.abs(level - F.col("typical")))
    spread = F.when(F.col("typical").isNotNull(), median(distances, BASELINE_DAYS)) * TOLERANCE
    judged = levels.withColumn("low", F.col("typical") - spread).withColumn("high", F.col("typical") + spread)
    unusual = (F.col("level") < F.col("low")) | (F.col("level") > F.col("high"))
    return judged.where(F.col("date") >= F.lit(as_date(first))).select(
        "date", "metric", "dimension", "value", "expected", "level", "low", "high", unusual.alias("unusual")
    )


#: Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.
UNUSUAL_DAYS_SQL = """
WITH events AS (
    SELECT CAST(time AS DATE) AS date, user_id, 'feed' AS app, action FROM feed_actions
    WHERE time IS NOT NULL AND user_id IS NOT NULL
    UNION ALL
    SELECT CAST(time AS DATE), user_id, 'message', 'message' FROM message_actions
    WHERE time IS NOT NULL AND user_id IS NOT NULL
),
series AS (
    SELECT * FROM (VALUES ('dau', 'feed'), ('dau', 'message'), ('actions', 'like'), ('actions', 'view'),
                          ('actions', 'message')) AS s(metric, dimension)
),
counts AS (
    SELECT date, 'dau' AS metric, app AS dimension, count(DISTINCT user_id) AS n FROM events GROUP BY date, app
    UNION ALL
    SELECT date, 'actions', action, count(*) FROM events
    WHERE (app = 'message') = (action = 'message') GROUP BY date, action
),
days AS (
    SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(DATE '{as_of}' - 1 AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS date FROM events
),
filled AS (
    SELECT d.date, s.metric, s.dimension, coalesce(c.n, 0) AS value
    FROM days AS d CROSS JOIN series AS s
    LEFT JOIN counts AS c ON c.date = d.date AND c.metric = s.metric AND c.dimension = s.dimension
),
expected AS (
    SELECT f.date, f.metric, f.dimension, f.value,
           CASE WHEN count(p.value) = 4 THEN median(p.value) END AS expected
    FROM filled AS f LEFT JOIN filled AS p ON p.metric = f.metric AND p.dimension = f.dimension
         AND f.date - p.date IN (7, 14, 21, 28)
    GROUP BY ALL
),
levels AS (SELECT *, value / nullif(expected, 0) AS level FROM expected),
typical AS (
    SELECT f.date, f.metric, f.dimension, f.value, f.expected, f.level,
           CASE WHEN count(p.level) = 28 THEN median(p.level) END AS typical
    FROM levels AS f LEFT JOIN levels AS p ON p.metric = f.metric AND p.dimension = f.dimension
         AND f.date - p.date BETWEEN 1 AND 28
    GROUP BY ALL
),
spread AS (
    SELECT f.date, f.metric, f.dimension, f.value, f.expected, f.level, f.typical,
           5 * median(abs(p.level - f.typical)) AS spread
    FROM typical AS f LEFT JOIN levels AS p ON p.metric = f.metric AND p.dimension = f.dimension
         AND f.date - p.date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT date, metric, dimension, value, expected, level, typical - spread AS low, typical + spread AS high,
       level < typical - spread OR level > typical + spread AS unusual
FROM spread WHERE date >= DATE '{as_of}' - 31
"""
