"""Quality rules for documents: plain limits, then robust outliers among peers.

Plain statistics of the whole text come first, and two limits on them.  The
documents within the limits are compared with their peers of the same language
and source.  A minimum-covariance-determinant estimate describes the peers: from
medians and median deviations, it goes on to the mean and covariance of the 75 %
nearest documents until these settle.  Documents at a large Mahalanobis distance
from it are rejected.

Peers' sums are aggregated where the rows are, so a source with a large part of
all documents is no burden for one task.  Languages and sources with few
documents are pooled.  Null texts count as empty.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import saved
from shopfloor.llm.texts import words

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
#: For each transformed statistic the least spread that peers are taken to have:
#: letters per word, symbols per 100 letters, repeated lines per 100 words,
#: repeated words per 100 words.
FEATURE_SPREAD = (0.4, 1.0, 1.0, 5.0)
_SIZE = len(FEATURE_SPREAD)
#: Median of the chi-square distribution with four degrees of freedom.
_CHI2_MEDIAN = 3.3567


def text_stats(text: str) -> dict[str, int]:
    """The plain statistics of one text."""
    own = words(text.encode("utf-8"))
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line.strip(_SPACES):
            repeated += line in seen
            seen.add(line)
    return {
        "n_words": len(own),
        "word_chars": len(text) - sum(map(text.count, _SPACES)),
        "n_symbols": sum(map(text.count, _SYMBOLS)),
        "n_dup_lines": repeated,
        "n_repeat_words": repeated_words(own),
    }


def repeated_words(own: list[bytes], window: int = 3) -> int:
    """Words inside windows that occur twice or more."""
    if len(own) <= window:
        return 0
    index = {w: k for k, w in enumerate(dict.fromkeys(own))}
    word = np.fromiter(map(index.__getitem__, own), np.int64, len(own))
    code = word[:-2]
    for k in (1, 2):
        code = np.unique(code * len(index) + word[k : len(word) - 2 + k], return_inverse=True)[1]
    twice = np.bincount(code)[code] > 1
    covered = np.zeros(len(own), bool)
    for k in range(window):
        covered[k : len(own) - window + 1 + k] |= twice
    return int(covered.sum())


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the plain statistics, which replace columns of their names."""
    kind = pa.struct([(c, pa.int64()) for c in STATS])

    @F.arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in STATS) + ">")
    def measured(column: pa.Array) -> pa.Array:
        return pa.array([text_stats(t.as_py() or "") for t in column], kind)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in STATS]
    return docs.withColumn("_stats", measured(F.col(text))).select(*kept, "_stats.*")


def _estimate(moments: pa.Array) -> pa.Array:
    """Mean and inverse covariance from count, sums and sums of products."""
    out = []
    for row in moments:
        m = np.array(row.as_py(), float)
        center = m[1 : 1 + _SIZE] / m[0]
        spread = m[1 + _SIZE :].reshape(_SIZE, _SIZE) / m[0] - np.outer(center, center)
        inverse = np.linalg.inv(spread + np.diag(np.square(FEATURE_SPREAD)))
        out.append({"center": center.tolist(), "inverse": inverse.ravel().tolist()})
    return pa.array(out, pa.struct([("center", pa.list_(pa.float64())), ("inverse", pa.list_(pa.float64()))]))


def _distance(center: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance of the row's features."""
    gap = [F.col(f"f{i}") - center[i] for i in range(_SIZE)]
    return reduce(add, [gap[i] * gap[j] * inverse[i * _SIZE + j] for i in range(_SIZE) for j in range(_SIZE)])


def judge(measured: DataFrame, lang: str = "lang", source: str = "source", least_words: int = 50, most_repeated: int = 50, cutoff: float = 60.0, peers: int = 100, steps: int = 3) -> DataFrame:
    """``measured`` (from :func:`measure_texts`) with ``base_failed``,
    ``distance`` (squared, null if the limits failed) and ``kept``."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    letters, count = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    features = (F.col("word_chars") / count, 100 * F.col("n_symbols") / letters, 100 * F.col("n_dup_lines") / count, 100 * F.col("n_repeat_words") / count)
    rows = saved(measured.withColumn("base_failed", failed).withColumns({f"f{i}": f for i, f in enumerate(features)}), "measured")

    keys = ["_lang", "_source"]
    named = rows.withColumns({"_lang": F.coalesce(lang, F.lit("")), "_source": F.coalesce(source, F.lit(""))})
    groups = named.where("NOT base_failed").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    spoken = groups.groupBy("_lang").agg(F.sum(F.when(F.col("n") < peers, F.col("n")).otherwise(0)).alias("rest"))
    alone, together = F.col("n") >= peers, F.col("rest") >= peers
    pools = groups.join(spoken, "_lang").select(*keys, F.when(alone | together, F.col("_lang")).otherwise("").alias("pool_lang"), F.when(alone, F.col("_source")).otherwise("").alias("pool_source"))
    pool = ["pool_lang", "pool_source"]
    placed = saved(named.where("NOT base_failed").join(pools, keys).select(*pool, *[f"f{i}" for i in range(_SIZE)]), "peers")

    middle = placed.groupBy(*pool).agg(F.array(*[F.percentile_approx(f"f{i}", 0.5) for i in range(_SIZE)]).alias("center"))
    spread = [F.percentile_approx(F.abs(F.col(f"f{i}") - F.col("center")[i]), 0.5) * 1.4826 for i in range(_SIZE)]
    scale = placed.join(middle, pool).groupBy(*pool).agg(F.first("center").alias("center"), F.array(*spread).alias("spread"))
    inverse = F.array(*[1 / (F.col("spread")[i] * F.col("spread")[i] + FEATURE_SPREAD[i] ** 2) if i == j else F.lit(0.0) for i in range(_SIZE) for j in range(_SIZE)])
    model = saved(scale.select(*pool, "center", inverse.alias("inverse")), "scatter")
    estimate = F.arrow_udf(_estimate, "struct<center:array<double>,inverse:array<double>>")
    for _ in range(steps):
        near = placed.join(model, pool).withColumn("d", _distance(F.col("center"), F.col("inverse")))
        limit = near.groupBy(*pool).agg(F.percentile_approx("d", 0.75).alias("limit"))
        own = [F.sum(f"f{i}") for i in range(_SIZE)] + [F.sum(F.col(f"f{i}") * F.col(f"f{j}")) for i in range(_SIZE) for j in range(_SIZE)]
        moments = near.join(limit, pool).where("d <= limit").groupBy(*pool).agg(F.array(F.count(F.lit(1)).cast("double"), *own).alias("m"))
        model = saved(moments.select(*pool, estimate("m").alias("e")).select(*pool, "e.*"), "scatter")
    usual = placed.join(model, pool).groupBy(*pool).agg(F.percentile_approx(_distance(F.col("center"), F.col("inverse")), 0.5).alias("usual"))
    described = pools.join(model, pool).join(usual, pool).select(*keys, "center", "inverse", F.greatest(F.col("usual") / _CHI2_MEDIAN, F.lit(1.0)).alias("unit"))
    judged = named.join(described, keys, "left").withColumn("distance", F.when(~F.col("base_failed"), _distance(F.col("center"), F.col("inverse")) / F.col("unit")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff)).select(*measured.columns, "base_failed", "distance", "kept")
