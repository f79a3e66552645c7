"""Dense row positions (0, 1, 2, ...) in a given order, computed in parallel.

A window ``row_number()`` without ``PARTITION BY`` sorts everything in one task.
Instead the rows are range-partitioned and sorted by the ordering key, saved
to the checkpoint folder so every later step sees the same partitioning, and
each row's position is its index inside its partition plus the number of rows
in all earlier partitions.  Only one small row per partition goes through the
offset computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                total_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``pos`` = 0-based rank of each row in ``order`` (which must be unique).

    With ``total_col`` the total row count is added too.  Requires a checkpoint
    folder (``spark.checkpoint.dir``).
    """
    spark = df.sparkSession
    from clickpulse.session import work_root
    work_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    # Reliable checkpoint: pins the range boundaries and per-partition order,
    # and survives executor loss.
    ranged = ranged.checkpoint(eager=True)
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # One row per partition: these windows run over a table bounded by the
    # partition count, so a single task is fine here.
    offsets = (per_part
               .withColumn("_offset", F.sum("_n").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy())))
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        pos_col, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mono") - F.col("_first"))
    keep = [F.col(c) for c in df.columns] + [F.col(pos_col)]
    if total_col:
        keep.append(F.col("_total").alias(total_col))
    return out.select(*keep)


def zip_by_position(left: DataFrame, right: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (both numbered).

    Fails if one side has more rows, as nothing would pair with them.  An
    equi-join on the unique position: no key is hot, so the shuffle is even.
    """
    both = left.withColumn("_left", F.lit(True)).join(right.withColumn("_right", F.lit(True)), pos_col, "full")
    alone = F.col("_left").isNull() | F.col("_right").isNull()
    unequal = F.raise_error(F.lit("the two sides have different numbers of rows")).cast("boolean")
    return both.where(F.when(alone, unequal).otherwise(F.lit(True))).drop("_left", "_right")


def even_slices(numbered: DataFrame, k: int, total: Column, pos_col: str = "pos",
                slice_col: str = "slice") -> DataFrame:
    """Cut numbered rows into ``k`` contiguous, near-equal slices.

    ``slice = ((pos + 1) * k - 1) div n``, which matches how a collection of
    ``n`` items is spread over ``k`` partitions.
    """
    return numbered.withColumn(
        slice_col, F.call_function("div", (F.col(pos_col) + 1) * k - 1, total).cast("int"))
