"""Looking at tables: a bounded preview and a schema description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 10, columns: list[str] | None = None,
            order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, optionally of some columns and in a stable order.

    Without ``order_by`` the rows are whichever come first; with it, Spark
    keeps only the top ``n`` per task before merging (no full sort).
    """
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: its position, name, type and whether it may be NULL."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column string, type string, nullable boolean").orderBy(F.col("position"))
