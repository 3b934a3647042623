"""Spelling variants: rare words one edit away from a much more frequent one.

Words are runs of Latin letters, with A-Z in lower case.  Two are near if one
inserted, deleted or replaced letter tells them apart, so their common prefix and
suffix together reach the longer one's length less one.  This is tested densely:
words become rows of padded matrices of code points, and each tile of rows is
compared with itself, column by column.

The edit lies in one third of the longer word, so near words agree in the letters
outside it.  Words that do so form a group, and tiles are made of whole groups.  A
group of more than ``TILE`` words is split into parts, and each pair of parts is
compared in a place of its own, so no task gets more than two parts at once.

Null texts have no words.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import saved
from shopfloor.llm.texts import spread, text_slices

LETTERS = "A-Za-zÀ-ÿ"
TILE = 512
#: Groups are put together until a tile has this many rows.
_ROWS = 128
_LOWER = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 7) -> DataFrame:
    """(word, n): how often each word of at least ``least_letters`` occurs."""
    runs = regex.compile(f"[{LETTERS}]{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch[0]):
                found = pa.array(runs.findall("\n".join(part).translate(_LOWER)), pa.string()).dictionary_encode()
                yield pa.RecordBatch.from_arrays([found.dictionary, pa.array(np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary)))], ["word", "n"])

    return docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _matrix(data: np.ndarray, sizes: np.ndarray, right: bool) -> np.ndarray:
    """Words as rows, padded with zeros after or before them."""
    matrix = np.zeros((len(sizes), sizes.max()), np.uint8)
    matrix[np.repeat(np.arange(len(sizes)), sizes), spread(matrix.shape[1] - sizes if right else np.zeros_like(sizes), sizes)] = data
    return matrix


def _common(columns: np.ndarray) -> np.ndarray:
    """For all pairs of rows, how many leading entries agree.  Takes columns."""
    alive = np.ones((columns.shape[1], columns.shape[1]), bool)
    length = np.zeros(alive.shape, np.min_scalar_type(len(columns)))
    for column in columns:
        alive &= column[:, None] == column
        length += alive
    return length


def near_in_tile(words: list[bytes], counts: np.ndarray, longer: int, third: int, group: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a tile (in Latin-1), the number of near words and the row of
    the most frequent one.  Pairs count if their longer word has ``longer`` letters,
    the edit lies in its given ``third``, and they are of one group and, where a
    group is split (``side`` is not negative), of different parts."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    before = _common(np.ascontiguousarray(_matrix(data, sizes, right=False).T))
    after = _common(np.ascontiguousarray(_matrix(data, sizes, right=True).T[::-1]))
    near = before.astype(np.int64) + after >= longer - 1
    near &= (before >= third * longer // 3) & (before < (third + 1) * longer // 3)
    near &= (group[:, None] == group) & ((sizes == longer)[:, None] | (sizes == longer))
    near &= (side[:, None] != side) | (side < 0)
    np.fill_diagonal(near, False)
    order = np.lexsort([np.array(words), -counts])
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return near.sum(axis=1), order[np.where(near, rank, len(order) - 1).min(axis=1)]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole groups of sorted rows, of one length and third, put together."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        kind = np.stack([held[c].to_numpy() for c in ("longer", "third", "key", "low", "high")])
        opens = np.append(0, np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(axis=0)) + 1)
        start = 0
        for at, last in zip(opens[1:].tolist(), opens[:-1].tolist()):
            if at - start >= _ROWS or (kind[:2, at] != kind[:2, last]).any():
                yield held.slice(start, at - start).combine_chunks().to_batches()[0]
                start = at
        held = held.slice(start)
    if held:
        yield held.combine_chunks().to_batches()[0]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) for each of the ``words`` (word, n) that has near
    words: their number, and the most frequent one (the first, if equally frequent)."""
    third = "transform(sequence(0, 2), k -> struct(longer, k AS third, xxhash64(longer, k, left(word, k * longer div 3), right(word, longer - (k + 1) * longer div 3)) AS key))"
    keyed = words.withColumn("longer", F.explode(F.array(F.length("word"), F.length("word") + 1))).select("word", "n", F.expr(f"inline({third})"))
    large = keyed.groupBy("key").count().where(F.col("count") > TILE).select("key", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    placed = keyed.join(large, "key", "left").withColumn("side", F.when(F.col("parts").isNull(), -1).otherwise(F.pmod(F.xxhash64("word"), "parts")).cast("int"))
    other = placed.withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
    low, high = F.least("side", "other"), F.greatest("side", "other")
    columns = ["longer", "third", "key", "low", "high"]
    tiled = other.select("word", "n", "longer", "third", "key", low.alias("low"), high.alias("high"), F.when(low == high, -1).otherwise(F.col("side")).alias("side"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            kind = np.stack([tile[c].to_numpy() for c in ("key", "low", "high")])
            group = np.cumsum(np.append(False, (kind[:, 1:] != kind[:, :-1]).any(axis=0)))
            counts = tile["n"].to_numpy()
            words = [w.encode("latin-1") for w in tile["word"].to_pylist()]
            near, best = near_in_tile(words, counts, tile["longer"][0].as_py(), tile["third"][0].as_py(), group, tile["side"].to_numpy())
            rows = np.flatnonzero(near)
            yield pa.RecordBatch.from_arrays([tile["word"].take(pa.array(rows)), pa.array(near[rows]), pa.array(counts[best[rows]]), tile["word"].take(pa.array(best[rows]))], ["word", "n_near", "form_n", "form"])

    found = tiled.repartition("key", "low", "high").sortWithinPartitions(*columns).mapInArrow(compared, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.order")).alias("form_n"), "best.form")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's chain of forms (word, form) ends.  Each round
    doubles the steps taken; forms grow ever more frequent, so chains are short."""
    roots, left = saved(forms.select("word", F.col("form").alias("root")), "roots"), 1
    while left:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        left = roots.where("moved").limit(1).count()
        roots = roots.drop("moved")
    return roots


def group_spellings(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word with enough letters and
    occurrences.  Its form is the near word that occurs most, if ``times`` as often
    as itself; its root is where following the forms ends."""
    words = saved(count_words(docs, text, least_letters).where(F.col("n") >= least_count), "words")
    own = F.col("form_n") >= times * F.col("n")
    near = words.join(near_words(words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(own, F.col("form")).alias("form"), F.when(own, F.col("form_n")).alias("form_n"))
    near = saved(near, "near-words")
    roots = follow_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
