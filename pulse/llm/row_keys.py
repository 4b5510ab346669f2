"""Keys that tell rows apart where ids are missing or repeated, and names for added columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(rows: DataFrame, id_column: str = "doc_id") -> Column:
    """Struct of a row's id and two hashes of all its columns but maps.

    Keys order by id, null last.  Only rows with the same contents have the same key.
    """
    parts = []
    for field in rows.schema:
        if "map<" not in field.dataType.simpleString():
            column = F.col(f"`{field.name}`")
            # Hashes skip nulls, so where they are is hashed as well.
            parts += [column, column.isNull()]
    found = F.col(id_column)
    return F.struct(
        found.isNull().alias("no_id"),
        found.alias("id"),
        F.xxhash64(*parts).alias("hash"),
        F.xxhash64(F.lit(1), *parts).alias("other_hash"),
    )


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes to clash with no column of ``rows``."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
