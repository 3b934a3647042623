"""Intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.ids import number_rows
from shopfloor.session import saved

#: 64-bit words of the filter that spares rows a shuffle: 8 MB.
FILTER_WORDS = 1 << 20


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or the like, if ``docs`` has a column of that name."""
    while name in docs.columns:
        name += "_"
    return name


def with_row_ids(docs: DataFrame, key: str, text: str, row: str) -> DataFrame:
    """``docs`` with a column ``row`` that tells rows apart, however the files are
    split when they are read again.  Whole-number keys serve as they are if each
    stands on one row.  Otherwise rows are numbered by key (none first) and text, and
    written once with their numbers."""
    if dict(docs.dtypes)[key] in ("bigint", "int") and not docs.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull()).limit(1).count():
        return docs.withColumn(row, F.col(key).cast("long"))
    return saved(number_rows(docs, [F.col(key).asc_nulls_first(), F.col(text).asc_nulls_first()], row), "numbered")


def key_filter(keys: DataFrame, key: str) -> tuple[Callable[[str], Column], Callable[[pa.Array], pa.Array]]:
    """A Bloom filter of fixed size over ``key``, as two functions: the spots of a
    column's values in the filter, and, for use in a task, which of these spots
    may belong to a key.  It holds for every key, and for few other values.  With
    more keys than the filter can tell apart it lets more values through."""

    def spots(column: str) -> Column:
        return F.array(*[F.pmod(F.xxhash64(F.col(column), F.lit(k)), F.lit(FILTER_WORDS * 64)) for k in range(3)])

    bits = keys.select(F.explode(spots(key)).alias("spot")).groupBy(F.floor(F.col("spot") / 64).alias("word"))
    words = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("bits")).toArrow()
    data = np.zeros(FILTER_WORDS, np.int64)
    data[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(data)

    def held(column: pa.Array) -> pa.Array:
        spot = column.flatten().to_numpy()
        found = shared.value[spot >> 6] >> (spot & 63) & 1
        return pa.array(found.reshape(-1, 3).all(axis=1))

    return spots, held


def maybe_among(row: str, keys: DataFrame, key: str) -> Column:
    """A condition that holds for every ``row`` that occurs as a ``key``, and for
    few others.  It keeps wide rows out of a shuffle before the exact join."""
    spots, held = key_filter(keys, key)

    @F.arrow_udf("boolean")
    def among(column: pa.Array) -> pa.Array:
        return held(column)

    return among(spots(row))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long), where root is the
    smallest node that can be reached.

    Each round hangs the neighbours of every node onto their smallest one,
    first the larger neighbours and then the smaller, until nothing changes.
    The edges never leave the cluster; the driver sees two numbers a round."""
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        hung = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e")).select("e.*")
        links = saved(hung.where("a != b").distinct(), "edges")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
