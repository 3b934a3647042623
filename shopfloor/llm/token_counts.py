"""Token counts of whole texts, for planning context lengths and budgets.

Only lengths come back from the Python workers.  A long text is split where a
word is followed by white space: byte-level pre-tokenizers never join the two
sides of such a boundary, so the pieces' counts add up to the text's.  Pieces
repeat a lot, so each worker encodes a piece once, in batches of about equal
size in bytes, and keeps its count.

Null texts count as empty and have no tokens.  Special strings inside a text
are treated as the tokenizer file says.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm.texts import text_slices

BATCH_BYTES = 64_000
CACHED_PIECES = 1_000_000
# Python counts the separators 1C to 1F as white space, tokenizers do not.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_PIECE = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")


def byte_batches(pieces: list[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Pieces in batches that close once they hold ``limit`` bytes."""
    batch: list[str] = []
    size = 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece.encode("utf-8"))
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class TokenCounter:
    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = self.tokenizer.to_str()
        self.splits = '"type":"ByteLevel","add_prefix_space":false' in spec.replace(" ", "") and '"normalizer":null' in spec.replace(" ", "")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        parts = [_PIECE.findall(t) if self.splits else [t] for t in texts]
        for batch in byte_batches(list(set().union(*parts).difference(self.known))):
            codes = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.known.update(zip(batch, map(len, codes), strict=True))
        return np.array([sum(map(self.known.__getitem__, p)) for p in parts], np.int64)


@lru_cache(maxsize=2)
def load_counter(tokenizer_file: str) -> TokenCounter:
    """One counter for each worker process and tokenizer.  Spark already runs
    a worker on every core, so the library gets no threads of its own."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of every whole text in column ``count``,
    which replaces a column of that name."""

    @F.arrow_udf("long")
    def lengths(column: pa.Array) -> pa.Array:
        counter = load_counter(tokenizer_file)
        return pa.array(np.concatenate([np.empty(0, np.int64), *map(counter.count, text_slices(column))]))

    return docs.withColumn(count, lengths(F.col(text)))
