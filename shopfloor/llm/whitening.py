"""Embedding whitening with exact covariances (the polarisation identity).

Entries become whole numbers (64 steps a unit), so every sum below is exact.  One
pass finds the mean.  A second adds up the squares of centred values, for each
dimension and for the sum of each pair of dimensions.  A pair's covariance is half
of what the variance of its sum exceeds the two single variances by.  Workers send
only these sums, whose number depends on the dimensions and not on the rows.

Rows without a vector, with a null or non-finite entry, with an entry of 2^40 or
more, or with another number of dimensions than most rows (the longest, if equally
many) are left out.  Repeated rows count each time.  A table without vectors gives
no rows.  Components without variance have no whitened form and are left out too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64
OFFSET = 1_000_000
_LARGEST = 2.0**40
_SUM = pa.decimal128(38, 0)
#: Centred values up to this size can be squared and added as 64-bit numbers.
_SMALL = 1 << 22


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of ``size`` entries, and their entries as
    whole numbers."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    values = flat[np.repeat(lengths == size, lengths)].reshape(-1, size)
    usable = (np.abs(values) < _LARGEST).all(axis=1)
    return np.flatnonzero(lengths == size)[usable], np.floor(STEPS * values[usable]).astype(np.int64) + OFFSET


@dataclass
class Whitening:
    """What the fit found: ``count`` vectors of ``size`` entries, with their exact
    ``sums``, and unit ``components`` (columns) by falling ``variances``."""

    count: int
    size: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @cached_property
    def middle(self) -> np.ndarray:
        """The mean, rounded down."""
        return np.array([s // self.count for s in self.sums], np.int64)

    @cached_property
    def rest(self) -> list[int]:
        """What the rounding left of the sums."""
        return [s % self.count for s in self.sums]

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Whole vectors in units of their spread along each component."""
        centred = (vectors - self.middle) - np.array([r / self.count for r in self.rest])
        return centred @ (self.components / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Each vector's squared distance from the mean, times the square of
        ``count``: exact, or null if it has more than 38 digits."""
        centred = vectors - self.middle
        largest = int(np.abs(centred).max(initial=0)) + 1
        if self.size * (self.count * largest) ** 2 < 2**63:
            gaps = centred * self.count - np.array(self.rest, np.int64)
            return pa.array(np.einsum("ij,ij->i", gaps, gaps)).cast(_SUM)
        gaps = centred.astype(object) * self.count - np.array(self.rest, object)
        return pa.array([Decimal(v) if v < 10**38 else None for v in (gaps * gaps).sum(axis=1)], _SUM)


def vector_sums(vectors: DataFrame, column: str) -> tuple[int, list[int]]:
    """Number of usable vectors of the most frequent length, and their sum."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in filter(None, pc.unique(pc.list_value_length(batch[0])).to_pylist()):
                own = whole_vectors(batch[0], size)[1]
                if len(own):
                    sums = [len(own), *map(int, own.sum(axis=0))]
                    yield pa.RecordBatch.from_pydict({"size": pa.array([size] * (size + 1), pa.int32()), "at": pa.array(range(size + 1), pa.int32()), "total": pa.array(map(Decimal, sums), _SUM)})

    sums = vectors.select(column).mapInArrow(added, "size int, at int, total decimal(38,0)").groupBy("size", "at").agg(F.sum("total").alias("total"))
    most = sums.where("at = 0").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return 0, []
    return int(most["total"]), [int(r["total"]) for r in sums.where((F.col("size") == most["size"]) & (F.col("at") > 0)).orderBy("at").collect()]


def pair_squares(vectors: DataFrame, column: str, middle: np.ndarray) -> list[int]:
    """Sums of squares of centred values, for every pair of dimensions i <= j: of
    the dimension itself if i = j, else of the sum of both."""
    size = len(middle)

    def squared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size * (size + 1) // 2, object)
        for batch in batches:
            own = whole_vectors(batch[0], size)[1] - middle
            for part in np.array_split(own, len(own) // 4096 + 1):
                if np.abs(part).max(initial=0) > _SMALL:
                    part = part.astype(object)
                at = 0
                for i in range(size):
                    sums = part[:, i:] + part[:, i : i + 1]
                    sums[:, 0] = part[:, i]
                    totals[at : at + size - i] += (sums * sums).sum(axis=0).astype(object)
                    at += size - i
        yield pa.RecordBatch.from_pydict({"pair": pa.array(range(len(totals)), pa.int32()), "total": pa.array(map(Decimal, map(int, totals)), _SUM)})

    sums = vectors.select(column).mapInArrow(squared, "pair int, total decimal(38,0)").groupBy("pair").agg(F.sum("total").alias("total"))
    return [int(r["total"]) for r in sums.orderBy("pair").collect()]


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """Mean and leading ``components`` of the vectors; nothing without vectors."""
    count, sums = vector_sums(vectors, column)
    if not count:
        return None
    size = len(sums)
    fit = Whitening(count, size, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    squares = pair_squares(vectors, column, fit.middle)
    first, second = np.triu_indices(size)
    # Variances times the square of the count, as exact whole numbers.
    spread = {}
    for i, j, total in zip(first.tolist(), second.tolist(), squares):
        rest = fit.rest[i] if i == j else fit.rest[i] + fit.rest[j]
        spread[i, j] = count * total - rest * rest
    covariance = np.zeros((size, size))
    for (i, j), both in spread.items():
        exact = both if i == j else (both - spread[i, i] - spread[j, j]) // 2
        covariance[i, j] = covariance[j, i] = exact / count**2
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > variances.max() * size * np.finfo(float).eps]
    fit.components, fit.variances = axes[:, order], variances[order]
    fit.total_variance = sum(spread[i, i] for i in range(size)) / count**2
    return fit


def identity_error(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the
    largest difference of an entry, measured over all vectors."""
    width = len(fit.variances)

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            white = fit.whiten(whole_vectors(batch[0], fit.size)[1])
            total += white.T @ white
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(width * width), pa.int32()), "total": pa.array(total.ravel())})

    sums = vectors.select(column).mapInArrow(multiplied, "cell int, total double").groupBy("cell").agg((F.sum("total") / fit.count).alias("value"))
    gap = F.abs(F.col("value") - F.when(F.col("cell") % (width + 1) == 0, 1.0).otherwise(0.0))
    return sums.agg(F.max(gap)).first()[0] or 0.0


def whiten(vectors: DataFrame, fit: Whitening | None, column: str = "embedding", out: str = "whitened") -> DataFrame:
    """The usable rows with a column ``out`` (replaced if there is one): a struct of
    ``deviation``, see :meth:`Whitening.deviations`, and the whitened ``values``."""
    kind = pa.struct([("deviation", _SUM), ("values", pa.list_(pa.float64()))])

    @F.arrow_udf("struct<deviation: decimal(38,0), values: array<double>>")
    def whitened(entries: pa.Array) -> pa.Array:
        if fit is None:
            return pa.nulls(len(entries), kind)
        rows, own = whole_vectors(entries, fit.size)
        width = len(fit.variances)
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * width), pa.array(fit.whiten(own).ravel()))
        found = pa.StructArray.from_arrays([fit.deviations(own), values], ["deviation", "values"])
        place = np.full(len(entries), -1)
        place[rows] = np.arange(len(rows))
        return found.take(pa.array(place, mask=place < 0))

    return vectors.withColumn(out, whitened(F.col(f"`{column}`"))).where(F.col(f"`{out}`").isNotNull())
