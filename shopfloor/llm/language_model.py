"""Log-probabilities of texts under an n-gram model in a Bloom filter.

Word and word-pair counts are gathered over the whole training corpus.  Counts
are quantised to powers of two, and a word or pair with level k is entered k
times into a Bloom filter that grows with the number of entries.  A count is
read back by probing level after level until one is missing.  The probability of
a word mixes its share among the words that followed the one before with its own
share in the corpus.

Every word and pair is entered, with ten bits a level, so the filter grows with the
corpus and is never held in one place.  It is cut into segments by code.  Texts are cut
into slices; a slice sends its codes to their segments' tasks, gets their levels back
and is scored with them.  Beside the model's score stands an exact add-one unigram score.
Frequent words' counts are broadcast, up to a fixed number, and the rest are joined.

Words are split at ASCII white space with A-Z in lower case; each text ends with
one end token.  Null texts count as empty: they consist of that token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from shopfloor.llm.tables import saved
from shopfloor.llm.texts import run_hashes, text_slices, word_hashes

END = np.uint64(0x5851F42D4C957F2D)
LEVEL_BITS = 10
SCORE_TYPE = "struct<n_tokens:bigint,n_known:bigint,logs:double,score:double,rest:array<bigint>>"
SCORE_ARROW = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()), ("score", pa.float64()), ("rest", pa.list_(pa.int64()))])
FREQUENT_WORDS = 1 << 18
SEGMENT_CODES = 4_000_000
_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts in one array, and the number of each text's."""
    parts = [np.append(word_hashes(t), END) for t in texts]
    return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)


def word_codes(tokens: np.ndarray) -> np.ndarray:
    """A code for each token by itself."""
    return run_hashes(tokens, 1)


def pair_codes(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A code for each token with the one before it; a text starts after an end."""
    before = np.roll(tokens, 1)
    before[np.cumsum(lengths) - lengths] = END
    return run_hashes(run_hashes(before, 1) ^ tokens, 1)


def slice_codes(tokens: np.ndarray, lengths: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of a slice in order, cut to ``bits`` and 32 more, and which of
    them each word, then each pair, has."""
    codes = np.concatenate([word_codes(tokens), pair_codes(tokens, lengths)])
    return np.unique(codes >> np.uint64(32 - bits), return_inverse=True)


def pack(values: np.ndarray) -> bytes:
    """32-bit numbers, all first bytes before all second ones and so on: the zeros of
    small numbers lie side by side, and the shuffle's compression removes them."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def level(counts: np.ndarray) -> np.ndarray:
    """Quantised counts: 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(float))[1]


class CountFilter:
    """A Bloom filter over (code, level) with room for ``entries``."""

    #: With fewer bits the levels of a code would share theirs.
    LEAST_BITS = 1 << 16

    def __init__(self, entries: int):
        bits = max(self.LEAST_BITS, 1 << (LEVEL_BITS * entries).bit_length())
        self.mask, self.data = np.uint64(bits - 1), np.zeros(bits // 8, np.uint8)

    def _probes(self, codes: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Byte positions and bits of a code at a level."""
        for odd in _ODD:
            x = (codes + np.uint64(k << 40)) * np.uint64(odd)
            spot = (x ^ (x >> np.uint64(32))) & self.mask
            yield (spot >> np.uint64(3)).astype(np.int64), np.uint8(1) << (spot & np.uint64(7)).astype(np.uint8)

    def enter(self, codes: np.ndarray, levels: np.ndarray) -> None:
        for k in range(1, int(levels.max(initial=0)) + 1):
            for at, bit in self._probes(codes[levels >= k], k):
                np.bitwise_or.at(self.data, at, bit)

    def read(self, codes: np.ndarray) -> np.ndarray:
        """The highest level up to which each code is entered."""
        found = np.zeros(len(codes), np.uint8)
        live, k = np.arange(len(codes)), 0
        while len(live):
            k += 1
            held = np.ones(len(live), bool)
            for at, bit in self._probes(codes[live], k):
                held &= (self.data[at] & bit) > 0
            live = live[held]
            found[live] = k
        return found


class NgramModel:
    """What a worker needs to score texts, besides the counts."""

    def __init__(self, bits: int, total: int, distinct: int, frequent: np.ndarray, frequent_counts: np.ndarray, pair_weight: float = 0.5):
        order = np.argsort(frequent)
        self.bits, self.space, self.pair_weight = bits, total + distinct + 1, pair_weight
        self.frequent, self.frequent_logs = frequent[order], np.log10(frequent_counts[order] + 1.0)

    def score(self, texts: list[str], levels: np.ndarray) -> list[dict]:
        """Model score of each text, the part of its unigram score that comes
        from frequent words, and the hashes of its other words.  ``levels`` are
        those of the slice's codes, in order."""
        tokens, lengths = token_hashes(texts)
        starts = np.cumsum(lengths) - lengths
        _, kind = slice_codes(tokens, lengths, self.bits)
        # A count is taken as the middle of its level.
        counts = np.where(levels > 1, 1.5 * 2.0 ** (levels.astype(np.int64) - 1), levels)[kind]
        word, pair = counts[: len(tokens)], counts[len(tokens) :]
        before = np.roll(word, 1)
        before[starts] = word[-1]  # the last token is an end
        alone = (word + 1) / self.space
        follows = np.minimum(1.0, pair / np.maximum(before, 1.0))
        share = np.where(before > 0, self.pair_weight, 0.0)
        scores = np.add.reduceat(np.log10(share * follows + (1 - share) * alone), starts)
        at = np.minimum(np.searchsorted(self.frequent, tokens), max(0, len(self.frequent) - 1))
        known = self.frequent[at] == tokens if len(self.frequent) else np.zeros(len(tokens), bool)
        logs = np.add.reduceat(np.where(known, self.frequent_logs[at], 0.0) if len(self.frequent) else np.zeros(len(tokens)), starts)
        n_known = np.add.reduceat(known.astype(np.int64), starts)
        rest = np.split(tokens[~known].view(np.int64), np.cumsum(lengths - n_known)[:-1])
        rows = zip(lengths.tolist(), n_known.tolist(), logs.tolist(), scores.tolist(), rest, strict=True)
        return [dict(zip(("n_tokens", "n_known", "logs", "score", "rest"), row, strict=True)) for row in rows]


def _by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a slice of the corpus."""
    for batch in batches:
        for texts in text_slices(batch.column(0), 8_000_000):
            word, count = np.unique(token_hashes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count)], ["word", "count"])


def _least_level(sizes: dict[int, int], capacity: int) -> int:
    """The lowest level from which on all entries fit."""
    used, least = 0, 65
    for k in sorted(sizes, reverse=True):
        used += sizes[k]
        if used > capacity:
            break
        least = k
    return least


def _cut(docs: DataFrame) -> DataFrame:
    """``docs`` (doc, text) as slices of texts, written once with their numbers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"]):
                ends = pa.array([0, len(texts)], pa.int32())
                own = pa.ListArray.from_arrays(ends, batch["doc"].slice(done, len(texts)))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([own, pa.array([texts], pa.list_(pa.string())), pa.array([sum(map(len, texts))])], ["docs", "texts", "chars"])

    packed = docs.mapInArrow(cut, StructType().add("docs", ArrayType(docs.schema["doc"].dataType)).add("texts", ArrayType(StringType())).add("chars", "long"))
    return saved(packed.select(F.monotonically_increasing_id().alias("slice"), "*"), "slices")


def _find_levels(slices: DataFrame, bits: int) -> DataFrame:
    """(slice, segment, levels): the levels of each slice's codes, in order.

    A slice sends its codes once, each with its count in the slice's training texts.
    The task of a segment adds the counts up, fills the segment's filter and probes it
    for every slice.  The filter grows with the corpus, but no task holds more of it.
    ``bits`` of a code name its segment."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, aside, texts in zip(batch["slice"], batch["aside"], batch["texts"], strict=True):
                tokens, lengths = token_hashes(texts.as_py())
                codes, kind = slice_codes(tokens, lengths, bits)
                learnt = np.repeat(~np.array(aside.as_py(), bool), lengths)
                counts = np.bincount(kind, np.concatenate([learnt, learnt]), len(codes)).astype(np.int32)
                segment = (codes >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
                parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(codes)], strict=True)]
                # Codes are sorted, so their steps are smaller numbers than they are.
                steps = [pack(np.diff(codes[p].astype(np.uint32), prepend=np.uint32(0))) for p in parts]
                columns = [steps, [pack(counts[p]) for p in parts]]
                yield pa.RecordBatch.from_arrays([pa.array(segment[starts]), pa.array(np.full(len(starts), key.as_py())), *[pa.array(c, pa.binary()) for c in columns]], ["segment", "slice", "steps", "counts"])

    def probe(table: pa.Table) -> pa.Table:
        codes = [np.cumsum(unpack(x), dtype=np.uint32) for x in table["steps"].to_pylist()]
        counts = np.concatenate([unpack(x) for x in table["counts"].to_pylist()])
        kinds, kind = np.unique(np.concatenate(codes), return_inverse=True)
        levels = level(np.bincount(kind, counts, len(kinds)))
        kinds = kinds.astype(np.uint64)
        own = CountFilter(int(levels.sum()))
        own.enter(kinds, levels)
        ends = np.cumsum([len(x) for x in codes])
        found = own.read(kinds)[kind].tobytes()
        answers = pa.array([found[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.binary())
        return pa.table({"slice": table["slice"], "segment": table["segment"], "levels": answers})

    sent = slices.select("slice", F.col("docs.held_out").alias("aside"), "texts").mapInArrow(send, "segment long, slice long, steps binary, counts binary")
    return sent.groupBy("segment").applyInArrow(probe, "slice long, segment long, levels binary")


def _score_slices(slices: DataFrame, levels: DataFrame, model: Broadcast) -> DataFrame:
    """(doc, s) for every document of the slices."""

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        levels = np.frombuffer(b"".join(found.sort_by("segment")["levels"].to_pylist()), np.uint8)
        rows = model.value.score(texts["texts"][0].as_py(), levels)
        return pa.table({"doc": texts["docs"].combine_chunks().flatten(), "s": pa.array(rows, SCORE_ARROW)})

    doc = slices.schema["docs"].dataType.elementType
    return slices.select("slice", "docs", "texts").groupBy("slice").cogroup(levels.groupBy("slice")).applyInArrow(score, StructType().add("doc", doc).add("s", DataType.fromDDL(SCORE_TYPE)))


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", segment_codes: int = SEGMENT_CODES) -> DataFrame:
    """``docs`` with the scores of a model that learns from the rows where
    ``held_out`` is not true: ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (add-one unigrams) and
    ``score`` (the model).  These replace columns of their names.  A
    task gets about ``segment_codes`` codes at most."""
    aside = F.coalesce(held_out, F.lit(False))
    train = docs.where(~aside).select(F.col(text).alias("text"))
    words = saved(train.mapInArrow(_by_word, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "words")
    by_level = words.groupBy(F.floor(F.log2("count") + 1e-12).cast("int").alias("level")).agg(F.count(F.lit(1)).alias("n"), F.sum("count").alias("total")).collect()
    total, distinct = sum(r["total"] for r in by_level), sum(r["n"] for r in by_level)
    least = _least_level({r["level"]: r["n"] for r in by_level}, FREQUENT_WORDS)
    frequent = words.where(F.floor(F.log2("count") + 1e-12) >= least).toArrow()

    made = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*made, text)]
    slices = _cut(docs.select(F.struct(*others, aside.alias("held_out")).alias("doc"), F.col(text).alias("text")))
    # A word has about six characters, and two codes.
    codes = (slices.agg(F.sum("chars")).first()[0] or 0) // 3
    bits = max(8, (codes // segment_codes).bit_length())
    model = docs.sparkSession.sparkContext.broadcast(NgramModel(bits, total, distinct, frequent["word"].to_numpy().view(np.uint64), frequent["count"].to_numpy()))

    scored = _score_slices(slices, _find_levels(slices, bits), model)
    first = saved(scored.select("doc", F.monotonically_increasing_id().alias("row"), "s"), "scores")
    rest = first.select("row", F.explode("s.rest").alias("word")).join(words, "word").groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    space = float(np.log10(total + distinct + 1))
    return first.join(rest, "row", "left").select(
        "doc.*",
        F.col("s.n_tokens").alias("n_tokens"),
        (F.col("s.n_known") + more).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("s.logs") + logs - F.col("s.n_tokens") * space).alias("base_score"),
        F.col("s.score").alias("score"),
    )
