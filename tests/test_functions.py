"""Distributed numbering and running sums equal their serial versions, also
when one key holds most rows and spans every range piece."""

import random

from pyspark.sql import functions as F

from shopfloor.functions.ids import number_rows, running_sum


def rows_with_a_hot_key(n=5000, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if rng.random() < 0.7 else rng.randint(2, 40)
        out.append((key, i * 3 + rng.randint(0, 2), rng.randint(-3, 9)))
    return out


def test_running_sum_with_hot_key(spark):
    data = rows_with_a_hot_key()
    df = spark.createDataFrame(data, "k long, o long, v long")
    got = {(r["k"], r["o"]): r["s"] for r in running_sum(df, ["k"], ["o"], "v", "s", partitions=8).collect()}
    want, totals = {}, {}
    for k, o, v in sorted(data, key=lambda r: (r[0], r[1])):
        totals[k] = totals.get(k, 0) + v
        want[(k, o)] = totals[k]
    assert got == want


def test_number_rows_is_consecutive_after_start(spark):
    data = rows_with_a_hot_key(3000, seed=11)
    df = spark.createDataFrame(data, "k long, o long, v long")
    got = number_rows(df, [F.col("o").asc()], "n", start=41, partitions=8).orderBy("o").collect()
    assert [r["n"] for r in got] == list(range(42, 42 + len(data)))
    assert [r["o"] for r in got] == sorted(o for _, o, _ in data)
