"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document is the set of its distinct runs of ``shingle`` words.  Two documents
link when their sets reach the similarity; linked documents form components.

1. *Candidates.*  A set of n tokens that links can lack only a few of them in the
   other set.  Of its rarest tokens, one more than that, at least one is then
   among the rarest of the other set too.  Documents that have such a token in
   common meet.  Passages that many documents repeat are never rare, so they do
   not bring unlike documents together.  What counts as rare comes from a table of
   token counts (see :func:`token_levels`).  Any order of the tokens finds every
   link; a good one keeps the meetings few.
2. *Count vectors.*  The token counts of 64 groups make each set a point.  The summed
   coordinate minima of two points bound the overlap.  Where documents meet, only
   their points are sent; those that may link by this bound form clusters.  In a
   cluster, points are packed into the leaves of an R-tree, whose upper corners bound
   the overlap of all their points at once.
3. *Verification.*  Surviving pairs are compared token by token.

Pairs stay inside the tasks: what leaves one is a row per document with the
smallest document it hangs together with and its number of links.  A cluster too
large for one task is cut by size and hash, and the pieces meet two at a time.
Equal sets are compared once and counted as copies.

A text with fewer words than a shingle is one token; without words, or null, it
is empty and links with nothing.  Repeated rows and ids are documents of their
own.  ``docs`` is read several times: save it first if it is costly to compute.
An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import connected_components, free_name, key_filter, maybe_among, saved, with_row_ids
from shopfloor.llm.texts import run_hashes, small_batches, spread, text_slices, word_hashes

POINT_GROUPS = 64
LEAF_POINTS = 32
TASK_TOKENS = 1_000_000
MEETING = 50_000
#: The table of token counts has at most ``2 ** COUNTER_BITS`` bytes, in pages.  When some
#: twenty tokens share a counter, rare ones can't be told from common ones: long unlike texts
#: then meet, and the work on their cluster grows with its square.
COUNTER_BITS = 28
PAGE_BITS = 16
_MIX = np.uint64(0xD6E8FEB86659FD93)


def token_set(text: str | None, shingle: int) -> np.ndarray:
    """The sorted 64-bit tokens of a text."""
    words = word_hashes(text or "")
    return np.unique(run_hashes(words, min(shingle, len(words)))) if len(words) else words


def _mixed(x: np.ndarray) -> np.ndarray:
    return ((x ^ (x >> np.uint64(29))) * _MIX) ^ (x >> np.uint64(7))


def set_code(tokens: np.ndarray) -> int:
    """A code for the whole set, as a signed long."""
    return int(_mixed(_mixed(tokens).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def point(tokens: np.ndarray) -> np.ndarray:
    """How many tokens each of the groups holds."""
    return np.bincount((tokens & np.uint64(POINT_GROUPS - 1)).astype(np.int64), minlength=POINT_GROUPS).astype(np.int32)


def counter_bits(tokens: int) -> int:
    """The size of a table for so many tokens: two to four share a counter."""
    return min(max(tokens.bit_length() - 2, PAGE_BITS), COUNTER_BITS)


def counter_spots(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Where the tokens are counted in a table of ``2 ** bits`` counters."""
    return (tokens >> np.uint64(64 - bits)).astype(np.int64)


def token_levels(texts: DataFrame, held: Callable[[pa.Array], pa.Array], shingle: int, bits: int) -> np.ndarray:
    """How common tokens are: for each of ``2 ** bits`` counters, which tokens
    share by hash, the logarithm of the number of sets that hold them, as a byte.

    ``texts`` has the columns text and spots; ``held`` tells from the spots which
    rows count (see :func:`key_filter`), so that copies count once.  Two bytes a token are shuffled, by page of
    the table.  A page is counted as a stream, so memory does not follow the data."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.filter(held(batch["spots"]))["text"]):
                spots = np.sort(counter_spots(np.concatenate([token_set(t, shingle) for t in part]), bits))
                page = spots >> PAGE_BITS
                starts = np.flatnonzero(np.diff(page, prepend=-1))
                ends = pa.py_buffer(np.append(starts, len(page)).astype(np.int32) * np.int32(2))
                inside = pa.py_buffer((spots & ((1 << PAGE_BITS) - 1)).astype(np.uint16))
                yield pa.RecordBatch.from_arrays([pa.array(page[starts]), pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, inside])], ["page", "spots"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, counts = None, np.zeros(1 << PAGE_BITS, np.int64)

        def level() -> pa.RecordBatch:
            levels = np.minimum(16 * np.log2(1 + counts), 255).astype(np.uint8)
            return pa.RecordBatch.from_pydict({"page": pa.array([page], pa.int64()), "levels": pa.array([levels.tobytes()], pa.binary())})

        for batch in batches:
            for at, spots in zip(batch["page"].to_pylist(), batch["spots"]):
                if at != page:
                    if page is not None:
                        yield level()
                    page, counts = at, np.zeros(1 << PAGE_BITS, np.int64)
                np.add.at(counts, np.frombuffer(spots.as_buffer(), np.uint16), 1)
        if page is not None:
            yield level()

    pages = texts.mapInArrow(placed, "page long, spots binary").repartition("page").sortWithinPartitions("page")
    found = pages.mapInArrow(counted, "page long, levels binary").toArrow()
    table = np.zeros((1 << (bits - PAGE_BITS), 1 << PAGE_BITS), np.uint8)
    for page, levels in zip(found["page"].to_pylist(), found["levels"]):
        table[page] = np.frombuffer(levels.as_buffer(), np.uint8)
    return table.reshape(-1)


def rarest_tokens(tokens: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The rarest tokens of a set, one more than a set that links with it can
    lack.  Equally common ones go by their own value, so all sets agree."""
    bits = len(levels).bit_length() - 1
    order = np.argsort(levels[counter_spots(tokens, bits)], kind="stable")
    return tokens[order[: len(tokens) - -(-len(tokens) * percent // 100) + 1]]


def may_link(size: np.ndarray, points: np.ndarray, a: np.ndarray | int, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets ``a`` and ``b`` can link, by their sizes and points."""
    overlap = np.minimum(points[a], points[b]).sum(axis=-1)
    return overlap * (100 + percent) >= percent * (size[a] + size[b])


def group_by_points(size: np.ndarray, points: np.ndarray, percent: int) -> np.ndarray:
    """For each of some sets the first one it may hang together with."""
    every = np.arange(len(size))
    label = np.where(may_link(size, points, 0, every, percent), 0, every)
    for k in np.flatnonzero(label).tolist():
        near = np.flatnonzero((size * 100 >= size[k] * percent) & (size[k] * 100 >= size * percent))
        own = np.unique(label[near[may_link(size, points, k, near, percent)]])
        if len(own) > 1:
            label[np.isin(label, own)] = own[0]
    return label


def _clusters(signs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root): sets that may link, given their rarest tokens (row, sign).

    Each token brings its sets to the smallest of them.  There they are compared by
    their points.  More than ``MEETING`` sets at one place are not; they stay together."""
    met = signs.select("row", F.expr("min(row) OVER (PARTITION BY sign)").alias("least"), F.expr("max(row) OVER (PARTITION BY sign)").alias("most"))
    meetings = met.where("least < most").select("least", "row").distinct()
    placed = meetings.join(sets.select(F.col("node").alias("row"), "n_shingles", "point"), "row").repartition("least").sortWithinPartitions("least", "row")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(least: np.ndarray, row: np.ndarray, size: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.diff(least, prepend=least[0] - 1))
            first = np.repeat(starts, np.diff(np.append(starts, len(least))))
            near = may_link(size, points, first, np.arange(len(least)), percent)
            # A set that cannot link with the first may with others.
            apart = np.flatnonzero(np.add.reduceat(~near, starts))
            to = np.where(near, first, np.arange(len(least)))
            for low, high in zip(starts[apart].tolist(), np.append(starts, len(least))[apart + 1].tolist()):
                if high - low > 2:
                    to[low:high] = low + group_by_points(size[low:high], points[low:high], percent)
            return pa.RecordBatch.from_arrays([pa.array(row), pa.array(row[to])], ["a", "b"])

        held: list[np.ndarray] = []
        crowd = None
        for batch in batches:
            points = np.frombuffer(b"".join(batch["point"].to_pylist()), np.int32).reshape(-1, POINT_GROUPS)
            rows = [*(batch[c].to_numpy() for c in ("least", "row", "n_shingles")), points]
            if crowd is not None:
                same = rows[0] == crowd
                yield pa.RecordBatch.from_arrays([pa.array(rows[1][same]), pa.array(rows[0][same])], ["a", "b"])
                rows = [r[~same] for r in rows]
                crowd = crowd if same.all() else None
            held = [np.concatenate(c) for c in zip(held, rows)] if held else rows
            if not len(held[0]):
                continue
            last = int(np.searchsorted(held[0], held[0][-1]))
            if last:
                yield edges(*(h[:last] for h in held))
                held = [h[last:] for h in held]
            if len(held[0]) > MEETING:
                crowd = held[0][0]
                yield pa.RecordBatch.from_arrays([pa.array(held[1]), pa.array(held[0])], ["a", "b"])
                held = []
        if held and len(held[0]):
            yield edges(*held)

    return connected_components(placed.select("least", "row", "n_shingles", "point").mapInArrow(compared, "a long, b long"))


class CountTree:
    """Token sets as points of group counts, packed into leaves."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.size = np.array([len(s) for s in sets], np.int64)
        flat = np.concatenate(sets)
        self.tokens, self.flat = np.unique(flat, return_inverse=True)
        self.start = np.cumsum(self.size) - self.size
        cell = np.repeat(np.arange(len(sets)), self.size) * POINT_GROUPS + (flat & np.uint64(POINT_GROUPS - 1)).astype(np.int64)
        self.points = np.bincount(cell, minlength=len(sets) * POINT_GROUPS).reshape(-1, POINT_GROUPS).astype(np.int32)
        self.order = np.lexsort((self.points[:, 1], self.points[:, 0], self.size))
        cuts = np.arange(0, len(sets), LEAF_POINTS)
        self.corner = np.maximum.reduceat(self.points[self.order], cuts)
        self.least = np.minimum.reduceat(self.size[self.order], cuts)
        self.most = np.maximum.reduceat(self.size[self.order], cuts)

    def _needed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The least overlap with which sets of these sizes link, times
        100 + percent."""
        return self.percent * (a + b)

    def links(self):
        """(set, linked sets) such that every link appears once."""
        marked = np.zeros(len(self.tokens), bool)
        whole = 100 + self.percent
        for leaf in range(len(self.corner)):
            bound = np.minimum(self.corner[leaf], self.corner[leaf:]).sum(axis=1) * whole
            near = (bound >= self._needed(self.least[leaf], self.least[leaf:])) & (self.most[leaf] * 100 >= self.least[leaf:] * self.percent)
            leaves = leaf + np.flatnonzero(near)
            lengths = np.minimum(LEAF_POINTS, len(self.order) - leaves * LEAF_POINTS)
            spots = spread(leaves * LEAF_POINTS, lengths)
            for at in range(leaf * LEAF_POINTS, min(len(self.order), (leaf + 1) * LEAF_POINTS)):
                a, others = self.order[at], self.order[spots[np.searchsorted(spots, at + 1) :]]
                others = others[self.size[a] * 100 >= self.size[others] * self.percent]
                bound = np.minimum(self.points[a], self.points[others]).sum(axis=1) * whole
                others = others[bound >= self._needed(self.size[a], self.size[others])]
                if not len(others):
                    continue
                own = self.flat[self.start[a] : self.start[a] + self.size[a]]
                marked[own] = True
                hits = marked[self.flat[spread(self.start[others], self.size[others])]]
                shared = np.add.reduceat(hits.astype(np.int64), np.cumsum(self.size[others]) - self.size[others])
                marked[own] = False
                others = others[shared * whole >= self._needed(self.size[a], self.size[others])]
                if len(others):
                    yield a, others


def match_sets(sets: list[np.ndarray], copies: np.ndarray, piece: np.ndarray, across: bool, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set the first one it hangs together with, and its links with
    copies counted.  ``across``: only links between different pieces count."""
    parent, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for a, others in CountTree(sets, percent).links():
        if across:
            others = others[piece[others] != piece[a]]
        links[a] += copies[others].sum()
        links[others] += copies[a]
        for b in others.tolist():
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
    return np.array([root(k) for k in range(len(sets))]), links


def _pieces(clustered: DataFrame, percent: int) -> DataFrame:
    """Each document with the tasks in which it meets others.  A cluster of up
    to ``TASK_TOKENS`` tokens is one task.  A larger one is cut into bands of
    sizes, of which only neighbours can link, and a band into pieces by hash."""
    total = clustered.groupBy("root").agg(F.sum("n_shingles").alias("tokens"))
    band = F.when(F.col("tokens") > TASK_TOKENS, F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9)).otherwise(0)
    banded = clustered.join(total, "root").withColumn("band", band.cast("int")).drop("tokens")
    cuts = banded.groupBy("root", "band").agg(F.ceil(F.sum("n_shingles") / (TASK_TOKENS / 2)).cast("int").alias("cuts"))
    step = lambda by: cuts.select("root", (F.col("band") + by).alias("band"), F.col("cuts").alias("below" if by > 0 else "above"))  # noqa
    known = cuts.join(step(1), ["root", "band"], "left").join(step(-1), ["root", "band"], "left").fillna(0, ["below", "above"])
    own = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int")

    def tasks(count: str, make) -> F.Column:
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.greatest(F.col(count) - 1, F.lit(0))), make)).otherwise(F.array().cast("array<struct<band:int,across:boolean,i:int,j:int>>"))

    def task(at, across, i, j) -> F.Column:
        return F.struct(at.alias("band"), across.alias("across"), i.alias("i"), j.alias("j"))

    piece, at = F.col("piece"), F.col("band")
    inside = tasks("cuts", lambda j: task(at, piece != j, F.least(piece, j), F.greatest(piece, j)))
    up = tasks("above", lambda j: task(at, F.lit(True), piece, -1 - j))
    down = tasks("below", lambda j: task(at - 1, F.lit(True), j, -1 - piece))
    placed = banded.join(known, ["root", "band"]).withColumn("piece", own).withColumn("task", F.explode(F.concat(inside, up, down)))
    return placed.withColumn("piece", at.cast("long") * 1_000_000 + piece).select("node", "root", "copies", "piece", "task")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest key of its component) and ``n_links``, besides
    ``row``, which tells the rows apart, and ``stays``, true for one document of
    each component."""
    row = free_name(docs, "row")
    return _grouped(with_row_ids(docs, key, text, row), row, key, text, shingle, percent)


def _grouped(docs: DataFrame, row: str, key: str, text: str, shingle: int, percent: int) -> DataFrame:
    small_batches(docs)
    rows = docs.select(F.col(row).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    shape = pa.struct([("n_shingles", pa.int64()), ("code", pa.int64()), ("point", pa.binary())])

    @F.arrow_udf("struct<n_shingles:bigint,code:bigint,point:binary>")
    def measured(column: pa.Array) -> pa.Array:
        sets = (token_set(t.as_py(), shingle) for t in column)
        return pa.array([{"n_shingles": len(s), "code": set_code(s), "point": point(s).tobytes()} for s in sets], shape)

    sizes = saved(rows.select("row", "key", measured("text").alias("m")).select("row", "key", "m.*"), "shingles")
    sets = saved(sizes.where("n_shingles > 0").groupBy("code", "n_shingles").agg(F.min("row").alias("node"), F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "row")).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("point").alias("point")), "sets")

    tokens = sets.agg(F.sum("n_shingles")).first()[0] or 0
    bits = counter_bits(tokens)
    spots, held = key_filter(sets, "node")
    distinct = rows.select("row", "text", spots("row").alias("spots"))
    levels = docs.sparkSession.sparkContext.broadcast(token_levels(distinct, held, shingle, bits))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(held(batch["spots"]))
            own, done = batch["row"].to_numpy(), 0
            for texts in text_slices(batch["text"]):
                signs = [rarest_tokens(s, levels.value, percent) if len(s) else s for s in (token_set(t, shingle) for t in texts)]
                row = np.repeat(own[done : done + len(texts)], [len(x) for x in signs])
                done += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(np.concatenate(signs).view(np.int64))], ["row", "sign"])

    clusters = _clusters(distinct.mapInArrow(signed, "row long, sign long"), sets, percent)
    clustered = saved(_pieces(sets.drop("point").join(clusters, "node"), percent), "clusters")

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        own = [token_set(t.as_py(), shingle) for t in table["text"]]
        node, copies, piece = (table[c].to_numpy() for c in ("node", "copies", "piece"))
        first, links = match_sets(own, copies, piece, table["task"][0].as_py()["across"], percent)
        return pa.table({"a": node, "b": node[first], "links": links})

    texts = rows.select(F.col("row").alias("node"), "text")
    members = clustered.join(texts.where(maybe_among("node", clustered, "node")), "node")
    found = saved(members.groupBy("root", "task").applyInArrow(verify, "a long, b long, links long"), "links")
    joined = connected_components(found.select("a", "b"))
    linked = sets.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left").join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    components = linked.groupBy("root").agg(F.min("first").alias("head"))
    described = linked.join(components, "root").select("code", "n_shingles", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return sizes.join(described, ["code", "n_shingles"], "left").select(
        F.col("key").alias(key),
        "n_shingles",
        F.coalesce("head.key", "key").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        "row",
        (F.col("head").isNull() | (F.col("head.row") == F.col("row"))).alias("stays"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one of the smallest
    key.  Documents without words all stay."""
    row = free_name(docs, "row")
    rows = with_row_ids(docs, key, text, row)
    gone = saved(_grouped(rows, row, key, text, shingle, percent).where(~F.col("stays")).select(F.col("row").alias(row)), "copies")
    open_rows = maybe_among(row, gone, row)
    return rows.where(~open_rows).union(rows.where(open_rows).join(gone, row, "left_anti").select(*rows.columns)).drop(row)
