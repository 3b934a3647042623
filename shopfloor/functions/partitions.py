"""Shuffle partitions of bounded row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks give each some ``ROWS_PER_TASK`` rows of ``df``; at least one a core.
    Rows of files are counted from the footers.

    Also at least the session's shuffle partitions: a join shuffles a side with fewer
    again, into partitions that adaptive execution merges."""
    spark = df.sparkSession
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    initial = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or shuffled
    return max(spark.sparkContext.defaultParallelism, int(shuffled), int(initial), -(-df.count() // ROWS_PER_TASK))


def dealt_by(df: DataFrame, *keys: str, beside: DataFrame | None = None) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` in as many tasks as its rows need, or those of
    ``beside``, a larger table that it is joined with after an aggregation.

    Adaptive execution merges shuffle partitions up to a size in compressed bytes.
    Rows of a few ids compress so well that a task then gets millions of them, and the
    hash tables and sorts behind the shuffle need gigabytes.  A given number of
    partitions is kept."""
    return df.repartition(tasks_for(df if beside is None else beside), *keys)
