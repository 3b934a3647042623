"""Remove passages that repeat, within a document or across documents.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in
a document with a smaller id, or further ahead in the same one.  Such strings are
found by sorting suffixes.  A suffix for every byte would be hundreds of times the
text, so they are sorted in two steps:

* Texts are cut into blocks of neighbouring starts whose strings hold the same
  anchor, the half-length string with the smallest hash in it.  Equal strings hold
  equal anchors, wherever they lie.  Each block gives one suffix, whose leading
  token is its anchor's hash and whose next one is the hash of the whole block.
* Repeated blocks are thereby decided.  Blocks that share only the anchor hold the
  edges of a repeat.  Their bytes are fetched, and all their suffixes are sorted by
  two tokens of half the length each.

In each step, sampled splitters deal the suffixes to buckets by leading token, and a
bucket sorts its own by multikey quicksort and compares neighbours.  A token with more
suffixes than one bucket should hold is dealt to several.  What is the first of its
kind in one of these is compared again across them, so every repeat is found.

Null texts count as empty.  Rows that share an id, or have none, count as documents
of their own, in the order of id (none first) and text; of equal rows one stays
whole.  An empty table gives no rows.  The documents are read several times: save
them first if they are costly to compute.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.tables import free_name, maybe_among, saved, with_row_ids
from shopfloor.llm.texts import small_batches, spread

#: Text whose blocks one bucket sorts, and blocks whose suffixes one bucket sorts.
BUCKET_BYTES = 1 << 26
BUCKET_BLOCKS = 50_000
_SLICE = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(12).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_RANGE = "doc long, start int, starts int"


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Hashes:
    """Hashes of all substrings of some bytes, or of each row of a matrix."""

    up = _powers(int(_BASE), _SLICE + 4096)
    down = _powers(pow(int(_BASE), -1, 1 << 64), _SLICE + 4096)

    def __init__(self, data: np.ndarray):
        size = data.shape[-1]
        self.sums = np.zeros((*data.shape[:-1], size + 1), np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.up[:size], axis=-1, out=self.sums[..., 1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes from ``starts`` up to ``ends``, as unsigned longs."""
        code = (self.sums[..., ends] - self.sums[..., starts]) * self.down[starts]
        code = (code ^ code >> np.uint64(32)) * _BASE
        return code ^ code >> np.uint64(29)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def blocks(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of a text of at least ``length`` bytes: hash of the anchor, hash of the
    block, first start and number of starts.  No block holds equal strings."""
    anchor = length // 2
    found = []
    for at in range(0, len(data) - length + 1, _SLICE):
        part = data[at : at + _SLICE + length - 1]
        code = Hashes(part)
        grams = code.of(slice(len(part) - anchor + 1), slice(anchor, None))
        least = sliding_least(grams, length - anchor + 1)
        # A new block starts where the smallest value changes or its place is left behind.
        first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])))
        end = np.append(first[1:], len(least))
        found.append((least[first], code.of(first, end + length - 1), first + at, end - first))
    return tuple(map(np.concatenate, zip(*found)))


def multikey_quicksort(keys: list[np.ndarray], small: int = 1 << 14) -> np.ndarray:
    """The order of rows by several keys: split in three by a pivot of one key, and
    go on with the next key only where rows equal the pivot."""
    order = np.arange(len(keys[0]))
    parts = [(0, len(order), 0)]
    while parts:
        low, high, depth = parts.pop()
        rows = order[low:high]
        if high - low < 2 or depth == len(keys):
            continue
        if high - low <= small:
            order[low:high] = rows[np.lexsort([k[rows] for k in keys[depth:][::-1]])]
            continue
        key = keys[depth][rows]
        sample = np.sort(key[:: len(key) // 99 + 1])
        pivot = sample[len(sample) // 2]
        less, more = key < pivot, key > pivot
        order[low:high] = np.concatenate([rows[less], rows[~(less | more)], rows[more]])
        first, last = low + np.count_nonzero(less), high - np.count_nonzero(more)
        parts += [(low, first, depth), (first, last, depth + 1), (last, high, depth)]
    return order


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the one before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new


class Deal:
    """Which bucket sorts a suffix, by splitters from a sample of leading tokens.  The
    data would fill ``full`` buckets; a token that would fill several by itself is
    ``common`` and goes to that many, by document."""

    def __init__(self, sample: DataFrame, buckets: int, full: float):
        tokens = np.sort(sample.select("token").toArrow()["token"].to_numpy())
        self.buckets = buckets
        self.bounds = np.unique(tokens[np.arange(1, buckets) * len(tokens) // buckets]) if len(tokens) else tokens
        values, counts = np.unique(tokens, return_counts=True)
        parts = np.ceil(counts / max(len(tokens), 1) * full).astype(np.int64)
        self.common, self.parts = values[parts > 1], parts[parts > 1]

    def bucket(self, tokens: np.ndarray, docs: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.bounds, tokens)
        hot = np.flatnonzero(np.isin(tokens, self.common))
        part = (docs[hot].astype(np.uint64) * _BASE >> np.uint64(33)).astype(np.int64)
        place[hot] += part % self.parts[np.searchsorted(self.common, tokens[hot])]
        return (place % self.buckets).astype(np.int32)


def _columns(batches: Iterator[pa.RecordBatch], *names: str) -> list[np.ndarray]:
    held = [[b[n].to_numpy() for n in names] for b in batches]
    return [np.concatenate(c) for c in zip(*held)] if held else [np.zeros(0, np.int64)] * len(names)


def sort_blocks(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Ranges of starts whose strings all start earlier (token null), and blocks that
    may hold more such starts (with their anchor's token)."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    schema = "bucket int, token long, code long, doc long, start int, starts int"

    def suffixes(rows: DataFrame, deal: Deal | None = None) -> DataFrame:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def batch(found: list) -> pa.RecordBatch:
                token, code, start, starts = (np.concatenate(c) for c in list(zip(*found))[1:])
                doc = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                token = token.view(np.int64)
                arrays = [deal.bucket(token, doc) if deal else np.zeros(len(doc), np.int32), token, code.view(np.int64), doc, start.astype(np.int32), starts.astype(np.int32)]
                return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["bucket", "token", "code", "doc", "start", "starts"])

            found, held = [], 0
            for rows in batches:
                for doc, value in zip(rows[0].to_pylist(), rows[1]):
                    data = np.frombuffer(value.as_buffer() if value.is_valid else b"", np.uint8)
                    if len(data) >= length:
                        found.append((doc, *blocks(data, length)))
                        held += len(data)
                    if held > 1 << 22:
                        yield batch(found)
                        found, held = [], 0
            if found:
                yield batch(found)

        return rows.select(key, text).mapInArrow(cut, schema)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _columns(batches, "token", "code", "doc", "start", "starts")
        token, code, doc, start, starts = (c[order] for order in [multikey_quicksort(columns[:4])] for c in columns)
        if not len(token):
            return
        first, group = _changes(token, code), np.cumsum(_changes(token)) - 1
        unsure = first & ((np.bincount(group, first)[group] > 1) | np.isin(token, deal.common))
        out = unsure | ~first
        yield pa.RecordBatch.from_arrays([pa.array(doc[out]), pa.array(start[out]), pa.array(starts[out]), pa.array(token[out], mask=~unsure[out])], ["doc", "start", "starts", "token"])

    share = min(1.0, max(buckets * 2000, 1 << 22) / max(size, 1))
    deal = Deal(suffixes(docs.sample(share, seed=12)), buckets, size / BUCKET_BYTES)
    return saved(suffixes(docs, deal).repartitionById(buckets, "bucket").mapInArrow(compared, _RANGE + ", token long"), "blocks")


def sort_edges(edges: DataFrame, length: int) -> DataFrame:
    """Ranges of starts whose strings start earlier, given blocks with their
    ``data``."""
    half = length // 2
    count = edges.count()
    buckets = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // BUCKET_BLOCKS)
    deal = Deal(edges.sample(min(1.0, max(buckets * 50, 10_000) / max(count, 1)), seed=12), buckets, count / BUCKET_BLOCKS)

    @F.arrow_udf("int")
    def bucket(token: pa.Array, doc: pa.Array) -> pa.Array:
        return pa.array(deal.bucket(token.to_numpy(), doc.to_numpy()))

    def suffixes(batch: pa.RecordBatch) -> list[np.ndarray]:
        """Both tokens, document and start of all suffixes, and whether their
        anchor is dealt to several buckets."""
        starts = batch["starts"].to_numpy()
        sizes = starts + length - 1
        matrix = np.zeros((len(batch), sizes.max(initial=length)), np.uint8)
        matrix[np.repeat(np.arange(len(batch)), sizes), spread(np.zeros(len(batch), np.int64), sizes)] = np.frombuffer(b"".join(batch["data"].to_pylist()), np.uint8)
        grams = Hashes(matrix).of(slice(matrix.shape[1] - half + 1), slice(half, None)).view(np.int64)
        row, at = np.repeat(np.arange(len(batch)), starts), spread(np.zeros(len(batch), np.int64), starts)
        common = np.isin(batch["token"].to_numpy(), deal.common)
        return [grams[row, at], grams[row, at + length - half], batch["doc"].to_numpy()[row], batch["start"].to_numpy()[row] + at, common[row]]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [suffixes(part) for b in batches for part in (b.slice(k, 2000) for k in range(0, len(b), 2000))]
        if not held:
            return
        columns = [np.concatenate(c) for c in zip(*held)]
        order = multikey_quicksort(columns[:4])
        one, two, doc, start, common = (c[order] for c in columns)
        first = _changes(one, two)
        again = np.flatnonzero(~first)
        again = again[np.lexsort([start[again], doc[again]])]
        opens = np.flatnonzero(_changes(doc[again], start[again] - np.arange(len(again))))
        again, starts = again[opens], np.diff(np.append(opens, len(again)))
        rows = np.concatenate([again, np.flatnonzero(first & common)])
        starts = np.concatenate([starts, np.ones(len(rows) - len(again), np.int64)]).astype(np.int32)
        decided = np.arange(len(rows)) < len(again)
        arrays = [pa.array(doc[rows]), pa.array(start[rows].astype(np.int32)), pa.array(starts), pa.array(one[rows], mask=decided), pa.array(two[rows], mask=decided)]
        yield pa.RecordBatch.from_arrays(arrays, ["doc", "start", "starts", "one", "two"])

    sorted_ = saved(edges.withColumn("bucket", bucket("token", "doc")).repartitionById(buckets, "bucket").mapInArrow(compared, _RANGE + ", one long, two long"), "edges")
    # Each bucket gives a string at most once, so these groups are no larger than the number of buckets.
    place = F.struct("doc", "start")
    across = sorted_.where("one IS NOT NULL").withColumn("first", F.min(place).over(Window.partitionBy("one", "two")))
    columns = ["doc", "start", "starts"]
    return sorted_.where("one IS NULL").select(columns).union(across.where(place != F.col("first")).select(columns))


def repeated_ranges(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """(doc, start, starts): ranges of starts whose strings also start earlier.  The
    ``key`` must be unique."""
    found = sort_blocks(docs, key, text, length)
    unsure = found.where("token IS NOT NULL")
    data = docs.where(maybe_among(key, unsure, "doc")).select(F.col(key).alias("doc"), F.col(text).cast("binary").alias("data"))
    piece = F.substring("data", F.col("start") + 1, F.col("starts") + length - 1)
    edges = saved(unsure.join(data, "doc").select("token", "doc", "start", "starts", piece.alias("data")), "edge-bytes")
    return found.where("token IS NULL").drop("token").union(sort_edges(edges, length))


def without(data: bytes, start: np.ndarray, end: np.ndarray) -> tuple[bytes, int]:
    """``data`` without the ranges, and how many separate runs that removes."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    opens = np.append(True, start[1:] > end[:-1])
    start, end = start[opens].tolist(), end[np.append(opens[1:], True)].tolist()
    return b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)])), len(start)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, out: str = "kept") -> DataFrame:
    """``docs`` with a column ``out`` (replaced if there is one): a struct of the
    remaining ``data``, in UTF-8 but for characters that a cut may split, and the
    number of ``spans`` removed."""
    small_batches(docs)
    columns = [F.col(f"`{c}`") for c in docs.columns if c != out]
    row, ranges = free_name(docs, "row"), free_name(docs, "ranges")
    keyed = with_row_ids(docs, key, text, row)
    found = repeated_ranges(keyed, row, text, length)
    found = saved(found.groupBy(F.col("doc").alias(row)).agg(F.collect_list(F.struct("start", "starts")).alias(ranges)), "repeats")
    touched = maybe_among(row, found, row)

    @F.arrow_udf("struct<data: binary, spans: int>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept = []
        for value, own in zip(texts, ranges):
            data, spans = value.as_buffer().to_pybytes() if value.is_valid else b"", 0
            if own.is_valid:
                start, starts = (own.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                data, spans = without(data, start, start + starts + length - 1)
            kept.append((data, spans))
        return pa.StructArray.from_arrays([pa.array([k[0] for k in kept], pa.binary()), pa.array([k[1] for k in kept], pa.int32())], ["data", "spans"])

    joined = keyed.where(touched).join(found, row, "left").unionByName(keyed.where(~touched), allowMissingColumns=True)
    return joined.select(*columns, cut(text, ranges).alias(out))
