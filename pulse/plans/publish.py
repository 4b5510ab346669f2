"""Publishing report tables under their run date.

A report table ``name`` lives at ``<root>/<name>/as_of=<yyyy-MM-dd>/``, one
folder per run date, so the stored table reads back as a table partitioned
by ``as_of``.  Publishing a run date overwrites exactly its folder: a rerun
replaces that date's rows, also with an empty result, and leaves every
other date alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulse.functions.dates import as_date
from pulse.functions.sqltext import with_ctes
from pulse.operators.comparisons import REPORT_CTES


def partition_path(root: str, name: str, as_of: dt.date) -> str:
    return f"{root.rstrip('/')}/{name}/as_of={as_date(as_of).isoformat()}"


def publish_dates(df: DataFrame, root: str, name: str, dates: Sequence[dt.date]) -> None:
    """Write the rows of several run dates, which ``as_of`` tells apart.

    Each date's stored rows are replaced once all new ones are written, so a run that stops
    midway leaves the published table as it was.  Dates without rows end up without any.
    """
    # Rows are counted while they are written, at no second pass over the data.
    counts = Observation()
    dates = [as_date(day) for day in dates]
    rows = df.observe(counts, *[F.count_if(F.col("as_of") == F.lit(d)).alias(str(d)) for d in dates])
    writer = rows.write.partitionBy("as_of").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(f"{root.rstrip('/')}/{name}")
    for day in (day for day in dates if not counts.get.get(str(day))):
        none = df.sparkSession.createDataFrame([], T.StructType([f for f in df.schema if f.name != "as_of"]))
        none.write.mode("overwrite").parquet(partition_path(root, name, day))


def publish_table(df: DataFrame, root: str, name: str, as_of: dt.date) -> str:
    """Write one table's rows for ``as_of``, replacing what was stored for that date."""
    publish_dates(df.withColumn("as_of", F.lit(as_date(as_of))), root, name, [as_of])
    return partition_path(root, name, as_of)


def read_report(
    spark: SparkSession,
    root: str,
    name: str,
    as_of: dt.date | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A published table, for one run date or all of them, with its ``as_of`` column.

    With the table's ``schema`` (without ``as_of``) the files' footers are
    not read to discover it.
    """
    base = f"{root.rstrip('/')}/{name}"
    path = partition_path(root, name, as_of) if as_of is not None else base
    reader = spark.read.option("basePath", base)
    if schema is not None:
        fields = [f for f in schema.fields if f.name != "as_of"]
        reader = reader.schema(T.StructType([*fields, T.StructField("as_of", T.DateType())]))
    df = reader.parquet(path)
    return df.withColumn("as_of", F.col("as_of").cast("date"))


def write_report(tables: Mapping[str, DataFrame], root: str, as_of: dt.date) -> DataFrame:
    """Publish every table for ``as_of`` and report how many rows each now holds.

    Returns ``(table, as_of, rows)``, counted from the stored rows.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        publish_table(df, root, name, as_of)
        counts.append(
            read_report(spark, root, name, as_of).agg(
                F.lit(name).alias("table"),
                F.lit(as_date(as_of)).alias("as_of"),
                F.count(F.lit(1)).alias("rows"),
            )
        )
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


#: Reference SQL (DuckDB dialect) of the rows the tables publish for ``{as_of}``.
WRITE_REPORT_SQL = with_ctes(
    *REPORT_CTES,
    select="""
SELECT 'daily_active_users' AS "table", DATE '{as_of}' AS as_of,
       CAST(count(*) AS BIGINT) AS rows FROM daily_active_users
UNION ALL
SELECT 'daily_actions', DATE '{as_of}', CAST(count(*) AS BIGINT) FROM daily_actions
UNION ALL
SELECT 'actions_per_user', DATE '{as_of}', CAST(count(*) AS BIGINT) FROM actions_per_user
""",
)
