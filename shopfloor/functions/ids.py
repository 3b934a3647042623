"""Consecutive numbering and running sums without funnelling rows (or one
hot key) through one partition.

``monotonically_increasing_id`` leaves gaps and a global window puts every
row in one task.  Instead rows are range-partitioned on the order key and
sorted within partitions, the result is checkpointed (so a lost executor
cannot re-sample different range bounds), each partition's row count is
taken, and a row's number is the count of all earlier partitions plus its
position in its own partition.  Only the per-partition counts, one row per
partition, are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import checkpoint_root, checkpointed

_LOCAL_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str,
    start: Column | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ``order``.

    ``order`` must be a total order over the rows (ties are numbered in an
    arbitrary but stable way).  ``start`` may be a Column of a one-row
    aggregate's value or an int.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).transform(checkpointed)
    mono = F.monotonically_increasing_id()
    located = ordered.select(
        "*",
        F.shiftright(mono, _LOCAL_BITS).alias("_part"),
        (mono.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        located.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (start_col + F.col("_before") + F.col("_local") + F.lit(1)).cast("long"))
        .drop("_part", "_local", "_before")
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same ``keys`` up to
    and including this one in ``order`` (a total order within a key).

    A window partitioned by the key would put a hot key in one task.  Here
    rows are range-partitioned on (keys, order), so a hot key is cut into
    contiguous pieces across tasks; the pieces are checkpointed (stable
    bounds if an executor is lost), each piece's sum per key is taken, and a
    row's total is the sum of the key's earlier pieces plus its running sum
    within its own piece.  The per-piece table has one row per (piece, key).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *keys, *order).transform(checkpointed)
    parted = ordered.withColumn("_piece", F.spark_partition_id())
    sums = parted.groupBy("_piece", *keys).agg(F.sum(value).alias("_piece_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_piece", *keys, F.coalesce(F.sum("_piece_sum").over(earlier), F.lit(0)).alias("_before"))
    within = (
        Window.partitionBy("_piece", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        parted.withColumn("_within", F.sum(value).over(within))
        .join(offsets, ["_piece", *keys])
        .withColumn(out, F.col("_before") + F.col("_within"))
        .drop("_piece", "_before", "_within")
    )
