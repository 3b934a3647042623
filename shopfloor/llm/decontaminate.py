"""Benchmark items inside training documents.

The test items form a BM25 inverted index; the training documents are the
queries.  A document is read in overlapping passages, long enough that every
item lies whole in one.  A passage's score for an item is the share of the
item's own BM25 weight that its words cover.  Retrieval returns every item above
a threshold and skips what cannot reach it, as block-max WAND does: each posting
list is cut into blocks of items with their highest weight, and a block is scored
only if these maxima can add up to the threshold.  Common words have long lists;
for them a block keeps the most that they give any one of its items together.
Retrieved items are verified by their five-word shingles, which must occur in
the document for the question and for the answer alike.  One changed word takes
up to five shingles away, often all of a short answer.  So an item also counts if
one stretch of the document repeats enough of its words, each in its place.

An item's last line or sentence counts as its answer and the rest as its
question, unless the items come with ``question`` and ``answer`` columns.  Words
are compared in lower case.  Null or empty texts and items match nothing; equal
items are reported each under its own id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.texts import run_hashes, small_batches, spread, word_hashes

SHINGLE = 5
ITEM_BLOCK = 8
COMMON_SHARE = 0.05
LEAK_TYPE = "array<struct<item_id:bigint,score:double,overlap:double>>"
_LAST_SENTENCE = re.compile(r"(?s)(.*(?:\n|[.!?]\s))(\s*\S.*)")


class ItemIndex:
    """Inverted index over some test items, given as (id, question, answer)."""

    def __init__(self, items: list[tuple[int, str, str]], share: float = 0.7, overlap: float = 0.8, k1: float = 1.2, b: float = 0.75):
        self.share, self.overlap = share, overlap
        parts = [(i, word_hashes(q), word_hashes(a)) for i, q, a in items]
        parts = [(i, np.concatenate([q, a]), len(q)) for i, q, a in parts if len(q) + len(a)]
        self.ids = [i for i, *_ in parts]
        self.step = max([SHINGLE, *(len(w) for _, w, _ in parts)])
        self.checks = [self._shingles(w, cut) for _, w, cut in parts]
        self.words = [(w, cut) for _, w, cut in parts]
        if not parts:
            return
        item = np.repeat(np.arange(len(parts)), [len(w) for _, w, _ in parts])
        self.terms, term = np.unique(np.concatenate([w for _, w, _ in parts]), return_inverse=True)
        pair, count = np.unique(term.astype(np.int64) * len(parts) + item, return_counts=True)
        term, item = pair // len(parts), pair % len(parts)
        documents = np.bincount(term)
        idf = np.log1p((len(parts) - documents + 0.5) / (documents + 0.5))
        length = np.bincount(item, count)
        weight = idf[term] * count * (k1 + 1) / (count + k1 * (1 - b + b * (length / length.mean())[item]))
        weight /= np.bincount(item, weight)[item]
        self.item, self.weight = item, weight
        self.blocks = -(-len(parts) // ITEM_BLOCK)
        lists, starts = np.unique(term * self.blocks + item // ITEM_BLOCK, return_index=True)
        self.list_start, self.list_size = starts, np.diff(np.append(starts, len(term)))
        list_term, self.list_block = lists // self.blocks, lists % self.blocks
        self.list_best = np.maximum.reduceat(weight, starts)
        self.term_lists = np.searchsorted(list_term, np.arange(len(self.terms) + 1))
        self.rare = documents <= max(1, COMMON_SHARE * len(parts))
        common = np.bincount(item, weight * ~self.rare[term])
        self.common_best = np.maximum.reduceat(common, np.arange(0, len(parts), ITEM_BLOCK))

    @staticmethod
    def _shingles(words: np.ndarray, cut: int) -> tuple[int, list[np.ndarray]]:
        """Shingle length, and the shingles that start in each of both parts."""
        length = min(SHINGLE, len(words))
        codes = run_hashes(words, length)
        return length, [np.unique(x) for x in (codes[:cut], codes[cut:]) if len(x)]

    def aligned(self, item: int, words: np.ndarray) -> float:
        """The largest share of an item's words that one stretch of a text has in
        the same places: the lower share of question and answer, or that of the
        whole item if one of them is shorter than a shingle."""
        own, cut = self.words[item]
        cut = cut if min(cut, len(own) - cut) >= SHINGLE else 0
        order = np.argsort(own)
        first, last = (np.searchsorted(own[order], words, side) for side in ("left", "right"))
        spots = order[spread(first, last - first)]
        starts, start = np.unique(np.repeat(np.arange(len(words)), last - first) - spots, return_inverse=True)
        sides = [(spots >= cut, len(own) - cut)] + [(spots < cut, cut)] * (cut > 0)
        shares = [np.bincount(start[side], minlength=len(starts)) / size for side, size in sides]
        return float(np.minimum.reduce(shares).max(initial=0.0))

    def search(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Items of a block for which the distinct ``terms`` reach the threshold."""
        lists = spread(self.term_lists[terms], self.term_lists[terms + 1] - self.term_lists[terms])
        lists = lists[self.list_block[lists] == block]
        rows = spread(self.list_start[lists], self.list_size[lists])
        score = np.bincount(self.item[rows], self.weight[rows])
        for i in np.flatnonzero(score >= self.share):
            yield int(i), float(score[i])

    def leaks(self, text: str) -> list[dict]:
        """Verified items of one text, by id, with their best passage score."""
        if not self.ids:
            return []
        words = word_hashes(text)
        at = np.searchsorted(self.terms, words)
        at[at == len(self.terms)] = 0
        spots = np.flatnonzero(self.terms[at] == words)
        halves = len(words) // self.step + 2
        half, term = spots // self.step, at[spots]
        rare = self.rare[term]
        pairs = np.unique(half[rare] * len(self.terms) + term[rare])
        own = pairs % len(self.terms)
        sizes = self.term_lists[own + 1] - self.term_lists[own]
        lists = spread(self.term_lists[own], sizes)
        cell = np.repeat(pairs // len(self.terms), sizes) * self.blocks + self.list_block[lists]
        bound = np.bincount(cell, self.list_best[lists], halves * self.blocks).reshape(halves, -1)
        best: dict[int, float] = {}
        for k, block in np.argwhere(bound[:-1] + bound[1:] + self.common_best >= self.share):
            first, last = np.searchsorted(half, (k, k + 2))
            for i, score in self.search(np.unique(term[first:last]), block):
                best[i] = max(score, best.get(i, 0.0))
        own_shingles: dict[int, np.ndarray] = {}
        out = []
        for i, score in best.items():
            length, parts = self.checks[i]
            if length not in own_shingles:
                own_shingles[length] = run_hashes(words, length)
            shares = [np.isin(p, own_shingles[length]).mean() for p in parts]
            overlap = float(min(shares))
            if overlap < self.overlap:
                overlap = self.aligned(i, words)
            if overlap >= self.overlap:
                out.append({"item_id": self.ids[i], "score": score, "overlap": overlap})
        return sorted(out, key=lambda x: x["item_id"])


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item that is one text."""
    found = _LAST_SENTENCE.fullmatch(text.rstrip())
    return (found[1], found[2]) if found else (text, "")


def item_blocks(items: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[int, str, str]]]:
    """The test items in lists that hold about ``limit`` characters, so that
    the driver and the broadcast index stay small however many there are."""
    both = {"question", "answer"} <= set(items.columns)
    chosen = items.select(F.col(item_id), *(["question", "answer"] if both else [text])).where(F.col(item_id).isNotNull())
    block: list[tuple[int, str, str]] = []
    size = 0
    for key, *parts in chosen.toLocalIterator():
        block.append((key, parts[0] or "", parts[1] or "") if both else (key, *split_item(parts[0] or "")))
        size += sum(len(x or "") for x in parts)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def _matcher(index: Broadcast):
    """An Arrow function that looks texts up in one broadcast index."""

    @F.arrow_udf(LEAK_TYPE)
    def match(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64())]))
        return pa.array([index.value.leaks(t.as_py() or "") for t in column], kind)

    return match


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", leaks: str = "leaks", block_chars: int = 8_000_000) -> DataFrame:
    """``docs`` with the test items that each whole text contains in column
    ``leaks``, which replaces a column of that name.  The items are indexed in
    blocks of ``block_chars``; each block is matched with all documents."""
    small_batches(docs)
    spark = docs.sparkSession.sparkContext
    found = [_matcher(spark.broadcast(ItemIndex(block)))(F.col(text)) for block in item_blocks(items, item_id, item_text, block_chars)]
    return docs.withColumn(leaks, F.concat(*found) if found else F.array().cast(LEAK_TYPE))
