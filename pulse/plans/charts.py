"""Long-form chart series with display labels.

Each chart point is ``(panel, kind, x, series, label, y)``.  The label is
the current label of the point's series, or else that of the panel's
default series, the one the charts fall back to for unknown categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.functions.sqltext import with_ctes
from pulse.operators.activity import POST_FRESHNESS_CTES, POST_FRESHNESS_PIVOT_CTE
from pulse.operators.comparisons import REPORT_CTES
from pulse.operators.labels import CURRENT_REPORT_LABELS_SQL
from pulse.operators.lifecycle import FEED_LIFECYCLE_CTES, LIFECYCLE_PIVOT_CTE, MESSAGE_LIFECYCLE_CTES

#: Series whose label a panel shows for a series without a label of its own.
DEFAULT_SERIES = {
    "dau_by_app": "message",
    "new_users_by_source": "organic",
    "feed_lifecycle": "retained",
    "messenger_lifecycle": "retained",
    "actions_by_type": "view",
    "actions_per_user": "messages_per_user",
    "posts_by_freshness": "old",
}


def _points(
    df: DataFrame, panel: str, kind: str, x: Column, series: Column, y: Column, by: Sequence[str]
) -> DataFrame:
    return df.select(
        *by,
        F.lit(panel).alias("panel"),
        F.lit(kind).alias("kind"),
        x.cast("date").alias("x"),
        series.cast("string").alias("series"),
        y.cast("double").alias("y"),
    )


def _wide_points(
    df: DataFrame, panel: str, kind: str, x: Column, series: list[str], by: Sequence[str]
) -> DataFrame:
    """One point per listed column of each row, the column name as series."""
    exploded = df.select(
        *by,
        x.alias("_x"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("_series"), F.col(s).cast("double").alias("_y"))
                    for s in series
                ]
            )
        ),
    )
    return _points(exploded, panel, kind, F.col("_x"), F.col("_series"), F.col("_y"), by)


def label_points(points: DataFrame, labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach labels from ``current_report_labels`` rows to chart points."""
    default = F.lit(None).cast("string")
    for panel, series in DEFAULT_SERIES.items():
        default = F.when(F.col("panel") == F.lit(panel), F.lit(series)).otherwise(default)
    own = labels.select("panel", "series", F.col("label").alias("own_label"))
    fallback = labels.select(
        "panel", F.col("series").alias("default_series"), F.col("label").alias("default_label")
    )
    return (
        points.withColumn("default_series", default)
        .join(own, ["panel", "series"], "left")
        .join(fallback, ["panel", "default_series"], "left")
        .select(
            *by,
            "panel",
            "kind",
            "x",
            "series",
            F.coalesce(F.col("own_label"), F.col("default_label")).alias("label"),
            "y",
        )
    )


def audience_chart_series(
    dau: DataFrame,
    new_users: DataFrame,
    lifecycle_pivot: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Points of the DAU, new-user and the two lifecycle panels.

    With ``by`` (such as ``["as_of"]``) the inputs and the result carry these columns too.
    """
    statuses = ["gone", "new", "retained"]
    points = (
        _points(dau, "dau_by_app", "line", F.col("date"), F.col("app"), F.col("users"), by)
        .unionByName(
            _points(
                new_users,
                "new_users_by_source",
                "line",
                F.col("reg_date"),
                F.col("source"),
                F.col("new_users"),
                by,
            )
        )
        .unionByName(
            _wide_points(
                lifecycle_pivot.where(F.col("app") == F.lit("feed")),
                "feed_lifecycle",
                "stacked_bar",
                F.to_date("current_week"),
                statuses,
                by,
            )
        )
        .unionByName(
            _wide_points(
                lifecycle_pivot.where(F.col("app") == F.lit("message")),
                "messenger_lifecycle",
                "stacked_bar",
                F.to_date("current_week"),
                statuses,
                by,
            )
        )
    )
    return label_points(points, labels, by)


def activity_chart_series(
    actions: DataFrame,
    per_user: DataFrame,
    posts_pivot: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Points of the actions, per-user rates and post freshness panels."""
    points = (
        _points(
            actions, "actions_by_type", "line", F.col("date"), F.col("action"), F.col("total_actions"), by
        )
        .unionByName(
            _wide_points(
                per_user,
                "actions_per_user",
                "line",
                F.col("date"),
                ["likes_per_user", "views_per_user", "messages_per_user"],
                by,
            )
        )
        .unionByName(
            _wide_points(
                posts_pivot, "posts_by_freshness", "stacked_bar", F.to_date("date"), ["new", "old"], by
            )
        )
    )
    return label_points(points, labels, by)


# Reference SQL (DuckDB dialect); ``{as_of}`` stands for the run date.


def _label_sql(points: str) -> str:
    return f"""
SELECT p.panel, p.kind, p.x, p.series, coalesce(o.label, d.label) AS label, p.y
FROM {points} AS p
LEFT JOIN current_labels AS o ON o.panel = p.panel AND o.series = p.series
LEFT JOIN current_labels AS d ON d.panel = p.panel AND d.series = p.default_series
"""


CURRENT_LABELS_CTE = f"current_labels AS ({CURRENT_REPORT_LABELS_SQL})"

AUDIENCE_POINTS_CTE = """
audience_points AS (
    SELECT 'dau_by_app' AS panel, 'line' AS kind, date AS x, app AS series,
           CAST(users AS DOUBLE) AS y, 'message' AS default_series
    FROM daily_active_users
    UNION ALL
    SELECT 'new_users_by_source', 'line', reg_date, source, CAST(new_users AS DOUBLE), 'organic'
    FROM new_users
    UNION ALL
    SELECT CASE app WHEN 'feed' THEN 'feed_lifecycle' ELSE 'messenger_lifecycle' END,
           'stacked_bar', CAST(current_week AS DATE), s.series,
           CAST(CASE s.series WHEN 'gone' THEN gone WHEN 'new' THEN new ELSE retained END
                AS DOUBLE),
           'retained'
    FROM lifecycle_pivot CROSS JOIN (VALUES ('gone'), ('new'), ('retained')) AS s(series)
    WHERE app IN ('feed', 'message')
)"""

ACTIVITY_POINTS_CTE = """
activity_points AS (
    SELECT 'actions_by_type' AS panel, 'line' AS kind, date AS x, action AS series,
           CAST(total_actions AS DOUBLE) AS y, 'view' AS default_series
    FROM daily_actions
    UNION ALL
    SELECT 'actions_per_user', 'line', date, s.series,
           CASE s.series WHEN 'likes_per_user' THEN likes_per_user
                         WHEN 'views_per_user' THEN views_per_user ELSE messages_per_user END,
           'messages_per_user'
    FROM actions_per_user
    CROSS JOIN (VALUES ('likes_per_user'), ('views_per_user'), ('messages_per_user')) AS s(series)
    UNION ALL
    SELECT 'posts_by_freshness', 'stacked_bar', CAST(date AS DATE), s.series,
           CAST(CASE s.series WHEN 'new' THEN new ELSE old END AS DOUBLE), 'old'
    FROM post_freshness_pivot CROSS JOIN (VALUES ('new'), ('old')) AS s(series)
)"""

#: The four audience panels' points with labels.
AUDIENCE_CHART_SERIES_SQL = with_ctes(
    *REPORT_CTES,
    *FEED_LIFECYCLE_CTES,
    *MESSAGE_LIFECYCLE_CTES,
    LIFECYCLE_PIVOT_CTE,
    CURRENT_LABELS_CTE,
    AUDIENCE_POINTS_CTE,
    select=_label_sql("audience_points"),
)
#: The three activity panels' points with labels.
ACTIVITY_CHART_SERIES_SQL = with_ctes(
    *REPORT_CTES,
    *POST_FRESHNESS_CTES,
    POST_FRESHNESS_PIVOT_CTE,
    CURRENT_LABELS_CTE,
    ACTIVITY_POINTS_CTE,
    select=_label_sql("activity_points"),
)
