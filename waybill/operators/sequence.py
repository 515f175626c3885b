"""Gap-free numbering of rows in a total order, without a single-partition window.

Arrival offsets and batch numbers must be consecutive integers in a given
order.  A global ``row_number()`` would pull every row into one task, so
instead rows are range-partitioned on the order key and sorted within each
partition, the frame is checkpointed (range bounds are sampled, so the
partitioning must be frozen before rows are counted), every partition is
counted, and a broadcast table of per-partition prefix counts turns each
row's position inside its partition into its global number.  The prefix table
has one row per partition, so its size is bounded by the partition count,
not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.session import checkpoint_root


def dense_number(
    df: DataFrame,
    order_by: list[Column],
    out: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... over all rows in ``order_by`` order.

    ``order_by`` must be a total order (ties are broken arbitrarily but
    consistently, as the frame is checkpointed).  The broadcast prefix table
    has exactly one row per partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or max(spark.sparkContext.defaultParallelism, 1)
    order = F.struct(*order_by)
    ranged = (
        df.withColumn("_order", order)
        .repartitionByRange(n, "_order")
        .sortWithinPartitions("_order")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .drop("_order")
    ).checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    numbered = ranged.join(F.broadcast(prefix), "_pid")
    return numbered.withColumn(out, F.col("_base") + (F.col("_mid") - F.col("_first")) + 1).drop(
        "_pid", "_mid", "_first", "_base"
    )


def max_before(
    df: DataFrame,
    group_by: list[str],
    order_col: str,
    value_col: str,
    out: str = "max_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among earlier rows of the same group.

    Earlier means a smaller ``order_col`` (which must be unique within a
    group).  Rows are range-partitioned on (group, order), so even a group
    holding a large share of all rows is spread over many tasks.  Within
    each (group, partition) slice a window gives the running maximum; a
    broadcast table of the maxima of preceding slices, kept only for groups
    that span partitions (fewer than 2n rows however many groups there
    are), supplies the rest.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or max(spark.sparkContext.defaultParallelism, 1)
    ranged = (
        df.repartitionByRange(n, *[F.col(g) for g in group_by], F.col(order_col))
        .withColumn("_pid", F.spark_partition_id())
    ).checkpoint(eager=True)
    slice_max = ranged.groupBy(*group_by, "_pid").agg(F.max(value_col).alias("_slice_max"))
    # Only a group that straddles a partition boundary has earlier slices.
    # Ranges do not overlap, so at most n - 1 groups do, and the prefix
    # table has fewer than 2n rows however many groups there are.
    spanning = slice_max.groupBy(*group_by).agg(F.count(F.lit(1)).alias("_slices")).filter(F.col("_slices") > 1).drop("_slices")
    earlier_slices = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = slice_max.join(F.broadcast(spanning), group_by, "left_semi").select(
        *group_by, "_pid", F.max("_slice_max").over(earlier_slices).alias("_prev_slices")
    )
    within = Window.partitionBy(*group_by, "_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_prev_local", F.max(value_col).over(within))
    joined = local.join(F.broadcast(prefix), [*group_by, "_pid"], "left")
    best = F.greatest(F.col("_prev_local"), F.col("_prev_slices"))
    return joined.withColumn(out, best).drop("_pid", "_prev_local", "_prev_slices")
