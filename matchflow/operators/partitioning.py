"""Keeping every core busy on CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.session import work_root


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``minimum`` partitions (default: the
    cluster's default parallelism) when the input arrives in fewer.

    A small table stored as one file with one row group scans as a single
    task; before a CPU-heavy step (parsing pages in Python, fitting a model)
    that would leave all other cores idle.  A large input already has more
    scan splits than the cluster has cores, so nothing is added and no
    shuffle happens.
    """
    if df.isStreaming:
        return df
    target = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def _slices(df: DataFrame, order: list, partitions: int | None) -> DataFrame:
    """``df`` range-partitioned on ``order`` with each row's slice number kept in
    ``_slice``, checkpointed to the shared checkpoint folder so that every later
    pass sees the same slices."""
    spark = df.sparkSession
    work_root(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    return (df.repartitionByRange(n, *order)
            .withColumn("_slice", F.spark_partition_id())
            .checkpoint())


def dense_index(df: DataFrame, group: str, order: list, name: str = "index",
                partitions: int | None = None) -> DataFrame:
    """Number the rows of each ``group`` from 0 in ``order``, without putting a
    whole group in one task.

    Rows are range-partitioned on ``(group, *order)`` so every task gets an
    even slice of the sorted order however large or lopsided a group is.  The
    slice sizes form a table with at most two rows per partition; prefix
    sums over it give each slice its starting number, and a row number within
    each slice finishes the job.
    """
    sliced = _slices(df, [F.col(group), *order], partitions)
    sizes = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_slice",
                          F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_slice").orderBy(*order)
    return (sliced.join(F.broadcast(starts), [group, "_slice"])
            .withColumn(name, (F.col("_start") + F.row_number().over(within) - 1).cast("double"))
            .drop("_slice", "_start"))


def running_min(df: DataFrame, order: list, value: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the minimum of ``value`` over this row and every row before
    it in ``order`` (NULLs ignored), without a single-task sort.

    Each slice of the range-partitioned rows contributes its own minimum to a
    table with one row per partition; the minimum of the earlier slices
    combines with a running minimum inside the slice.
    """
    sliced = _slices(df, order, partitions)
    per_slice = sliced.groupBy("_slice").agg(F.min(value).alias("_slice_min"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = per_slice.select("_slice", F.min("_slice_min").over(earlier).alias("_before"))
    within = Window.partitionBy("_slice").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sliced.join(F.broadcast(before), "_slice")
            .withColumn(name, F.least(F.col("_before"), F.min(value).over(within)))
            .drop("_slice", "_before"))
