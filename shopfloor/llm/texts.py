"""Helpers shared by the text operators: Arrow columns to Python strings in
slices of bounded size, and words split at ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

SLICE_CHARS = 2_000_000
BATCH_BYTES = "4m"


def small_batches(docs: DataFrame) -> None:
    """Let Spark hand texts to Python in batches of a few megabytes.  By default a
    batch holds up to 64 MB, of which each running task keeps several copies.
    This sets ``spark.sql.execution.arrow.maxBytesPerBatch`` for the session."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_slices(column: pa.Array, limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The column's texts (null: empty) in order, in lists that stop growing
    once they hold ``limit`` characters, so working memory follows the size of
    the texts and not their number.  A longer text gets a list of its own."""
    batch: list[str] = []
    size = 0
    for value in column:
        text = value.as_py() or ""
        if batch and size + len(text) > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def lower_ascii(text: str) -> bytes:
    """UTF-8 bytes with A-Z in lower case; other letters stay as they are."""
    return text.encode("utf-8").lower()


def words(data: bytes) -> list[bytes]:
    """Words of UTF-8 data: runs without space, tab, newline, vertical tab,
    form feed or carriage return.  ``bytes.split`` cuts at exactly those."""
    return data.split()


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of the text, with A-Z in lower case."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words(lower_ascii(text))), np.uint64)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of many slices, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit code for each run of ``length`` words, given their hashes."""
    code = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        code = (code ^ words[k : len(words) - length + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(32)
    return code
