"""Current display labels of chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_report_labels(labels: DataFrame) -> DataFrame:
    """The latest label of each ``(panel, series)``, compared exactly as stored.

    Rows with a null panel, series or edit time are ignored.  Keys never
    share an edit time, so the latest edit is unique.
    """
    return (
        labels.where(
            F.col("panel").isNotNull() & F.col("series").isNotNull() & F.col("updated_at").isNotNull()
        )
        .groupBy("panel", "series")
        .agg(
            F.max_by("label", "updated_at").alias("label"),
            F.max("updated_at").alias("updated_at"),
        )
    )


#: Reference SQL (DuckDB dialect): the latest label of each panel and series.
CURRENT_REPORT_LABELS_SQL = """
SELECT panel, series, arg_max(label, updated_at) AS label, max(updated_at) AS updated_at
FROM report_labels
WHERE panel IS NOT NULL AND series IS NOT NULL AND updated_at IS NOT NULL
GROUP BY panel, series
"""
