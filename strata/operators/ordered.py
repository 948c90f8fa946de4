"""Running aggregates over one global order, without a single-task window.

A window with no partition key moves every row into one task.  Here the order
column is cut into contiguous ranges at approximate quantiles (a few hundred
boundary values reach the driver, bounded by the number of ranges), each range
is handled by its own window, and a tiny table of per-range maxima carries the
running value from one range into the next.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def _range_buckets(df: DataFrame, order_col: str, ranges: int) -> DataFrame:
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 0.1 / ranges))) if probs else []
    splits = [float("-inf")] + [float(c) for c in cuts] + [float("inf")]
    if not cuts:
        return df.withColumn("_range", F.lit(0.0))
    keyed = df.withColumn("_order_d", F.col(order_col).cast("double"))
    return (Bucketizer(splits=splits, inputCol="_order_d", outputCol="_range")
            .transform(keyed).drop("_order_d"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       range_rows: int = 250_000) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows earlier in ``order_col``.

    The first row gets NULL.  ``order_col`` must not repeat.  Ranges come from
    quantiles, so each window holds about ``range_rows`` rows, and a value
    of the order column that is converted to double keeps its order (ties of the
    double land in one range).
    """
    keyed = _range_buckets(df, order_col, max(8, -(-df.count() // range_rows)))
    per_range = keyed.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    # One row per range: a single ordered window over them is cheap.
    carried = per_range.select(
        "_range",
        F.max("_range_max").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.join(F.broadcast(carried), "_range")
            .withColumn(out_col, F.greatest(F.col("_carried"), F.max(value_col).over(within)))
            .drop("_range", "_carried"))


def numbered_within(df: DataFrame, group: str, order: list[Column], out_col: str) -> DataFrame:
    """Add ``out_col``: each row's place within its group, from 1, with no group in a single task.

    The rows are sorted as a whole into ranges, so a large group spans several
    partitions; the counts per partition and group give each its first place.
    """
    checkpoint_root(df.sparkSession)
    placed = (df.orderBy(group, *order)
              .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
              .checkpoint())
    # One row per partition and group: a window over them is cheap.
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_in"), "_first",
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
            .withColumn(out_col, F.col("_before") + F.col("_row") - F.col("_first") + 1)
            .drop("_part", "_row", "_group", "_in", "_first", "_before"))
