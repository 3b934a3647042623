"""SentencePiece encoding and decoding with vectorised merge rounds.

A text becomes words that no merge can cross: the vocabulary has no piece with
a space mark after another character, and characters that occur in no longer
piece always stand alone.  Words not seen before are merged together in flat
numpy arrays.  Each round finds the best-ranked adjacent pair of every word,
merges its occurrences from the left, and drops the words without a pair left.

Merging several occurrences at once gives the library's result because a merge
normally only opens pairs of lower priority.  For the pieces where that does
not hold, and for pieces that share a score, a round merges one occurrence.

Null texts count as empty; an empty text has no ids and decodes to itself.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.texts import small_batches, spread, text_slices

SPACE = "▁"
CACHED_WORDS = 200_000
#: Working memory is about a hundred bytes for each of these characters.
ENCODED_CHARS = 500_000
_NONE = np.iinfo(np.int32).max


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback and no text
    normalisation besides space marks."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib, size = self.library, self.library.get_piece_size()
        if lib.encode("  Ａ ", out_type=str) != lib.encode("  Ａ ", out_type=str, add_bos=False) or lib.decode(lib.encode("  Ａ ")) != "  Ａ ":
            raise ValueError(f"{model_file} changes texts before encoding them")
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        pieces = {lib.id_to_piece(i): i for i in range(size) if i not in special}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{model_file} has pieces that span words")
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self._symbols(pieces, size)
        self._surfaces(size, special)
        self._forget()

    def _symbols(self, pieces: dict[str, int], size: int) -> None:
        """Symbols are piece ids; characters without a piece follow them."""
        joined = [p for p in pieces if len(p) > 1]
        letters = sorted({c for p in joined for c in p})
        self.known = size
        symbol = pieces | {c: size + k for k, c in enumerate(c for c in letters if c not in pieces)}
        self.first_char = size + len(letters)
        self.chars = np.arange(self.first_char, self.first_char + 0x110000, dtype=np.int32)
        for c, s in symbol.items():
            if len(c) == 1:
                self.chars[ord(c)] = s
        self.plain_chars = {s: c for c, s in symbol.items() if s >= size}
        scores = np.array([self.library.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        rows = [(symbol[p[:k]], symbol[p[k:]], pieces[p]) for p in joined for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol]
        left, right, into = np.array(rows, np.int64).reshape(-1, 3).T
        keys = left * self.first_char + right
        order = np.argsort(keys)
        self.keys, self.into = keys[order], into[order].astype(np.int32)
        joined_ids = np.array([pieces[p] for p in joined], np.int64)
        shared = np.bincount(self.rank[joined_ids], minlength=size)[self.rank] > 1
        self.one_at_a_time = shared.copy()
        for part in (left, right):
            early = (part < size) & (self.rank[into] <= self.rank[np.minimum(part, size - 1)])
            self.one_at_a_time[part[early]] = True
        inner = re.escape("".join(c for c in letters if c != SPACE))
        self.word = re.compile(f"{SPACE}*[{inner}]+|{SPACE}+|[^{SPACE}{inner}]")

    def _surfaces(self, size: int, special: set[int]) -> None:
        surfaces = [b"" if i in special else self.library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([b])
        self.surface_length = np.array([len(s) for s in surfaces], np.int64)
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.starts_text = np.array([i not in special for i in range(size)])

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.flat = np.empty(0, np.int32)
        self.length = np.empty(0, np.int64)
        self.start = np.empty(0, np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        keys = left.astype(np.int64) * self.first_char + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.into[at], -1)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each."""
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self.chars[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        last = np.append(word[1:] != word[:-1], True)
        into = np.where(last, -1, self._pairs(symbol, np.roll(symbol, -1)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            rank = np.where(into < 0, _NONE, self.rank[into])
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            live = best < _NONE
            if not live.all():
                done.append((word[~live], symbol[~live]))
                word, symbol, into, rank, best = (x[live] for x in (word, symbol, into, rank, best))
                if not len(word):
                    break
            hit = rank == best
            at = np.arange(len(word))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), at, 0))
            hit &= (at - run) % 2 == 0
            spots = np.flatnonzero(hit)
            leftmost = np.append(True, word[spots[1:]] != word[spots[:-1]])
            spots = spots[leftmost | ~self.one_at_a_time[into[spots]]]
            symbol[spots] = into[spots]
            keep = np.ones(len(word), bool)
            keep[spots + 1] = False
            moved = np.zeros(len(word), bool)
            moved[spots] = True
            word, symbol, into, moved = word[keep], symbol[keep], into[keep], moved[keep]
            redo = np.flatnonzero(moved | np.append(moved[1:], False))
            after = np.minimum(redo + 1, len(word) - 1)
            inside = (after > redo) & (word[after] == word[redo])
            into[redo] = np.where(inside, self._pairs(symbol[redo], symbol[after]), -1)
        word, symbol = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (word, symbol)
        order = np.argsort(word, kind="stable")
        return self._ids(word[order], symbol[order], len(words))

    def _ids(self, word: np.ndarray, symbol: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols as ids; a character without a piece becomes its bytes."""
        strange = np.flatnonzero(symbol >= self.known)
        if len(strange):
            kinds, kind = np.unique(symbol[strange], return_inverse=True)
            raw = [(self.plain_chars.get(int(s)) or chr(int(s) - self.first_char)).encode() for s in kinds]
            sizes = np.ones(len(symbol), np.int64)
            sizes[strange] = np.array([len(b) for b in raw])[kind]
            starts = np.cumsum(sizes) - sizes
            symbol, word, old = np.repeat(symbol, sizes), np.repeat(word, sizes), strange
            for k, data in enumerate(raw):
                spots = starts[old[kind == k]]
                for j, b in enumerate(data):
                    symbol[spots + j] = self.byte_ids[b]
        return symbol.astype(np.int32), np.bincount(word, minlength=count)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each."""
        if len(self.index) > CACHED_WORDS:
            self._forget()
        parts = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set().union(*parts).difference(self.index))
        if new:
            ids, lengths = self.merge_words(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(lengths) - lengths])
            self.length = np.concatenate([self.length, lengths])
            self.flat = np.concatenate([self.flat, ids])
        counts = [len(p) for p in parts]
        found = np.fromiter(map(self.index.__getitem__, chain.from_iterable(parts)), np.int64, sum(counts))
        ids = self.flat[spread(self.start[found], self.length[found])]
        ends = np.append(0, np.cumsum(self.length[found]))[np.cumsum([0, *counts])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Texts of many id sequences that stand one after the other."""
        sizes = self.surface_length[ids]
        data = self.surface_bytes[spread(self.surface_start[ids], sizes)].tobytes()
        id_ends = np.append(0, np.cumsum(lengths))
        ends = np.append(0, np.cumsum(sizes))[id_ends]
        out = []
        for k, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
            own = ids[id_ends[k] : id_ends[k + 1]]
            try:
                if len(own) and (not self.starts_text[own[0]] or (own == self.library.unk_id()).any()):
                    raise ValueError("special ids")
                out.append(data[a + (data[a : a + 1] == b" ") : b].decode("utf-8"))
            except ValueError:
                out.append(self.library.decode(own.tolist()))
        return out


@lru_cache(maxsize=2)
def load_codec(model_file: str) -> PieceCodec:
    """One codec for each worker process and model."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the ids of every whole text in column ``ids`` and, if a name
    is given, what these ids decode to in column ``decoded``.  Both replace
    columns of their names."""
    small_batches(docs)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(column: pa.Array) -> pa.Array:
        codec = load_codec(model_file)
        lists, back = [], []
        for texts in text_slices(column, ENCODED_CHARS):
            flat, lengths = codec.encode(texts)
            lists.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(flat)))
            back.append(pa.array(codec.decode(flat, lengths) if decoded else [None] * len(texts), pa.string()))
        lists, back = pa.chunked_array(lists, pa.list_(pa.int32())), pa.chunked_array(back, pa.string())
        return pa.StructArray.from_arrays([lists.combine_chunks(), back.combine_chunks()], ["ids", "decoded"])

    made = {ids: "_pieces.ids"} | ({decoded: "_pieces.decoded"} if decoded else {})
    coded = docs.withColumn("_pieces", encode(F.col(text)))
    return coded.select(*[F.col(f"`{c}`") for c in docs.columns if c not in made], *[F.col(x).alias(c) for c, x in made.items()])


def decode_ids(docs: DataFrame, model_file: str, ids: str = "token_ids", text: str = "decoded", batch: int = 1_000_000) -> DataFrame:
    """``docs`` with the text of every id sequence (null: empty) in column
    ``text``, which replaces a column of that name.  About ``batch`` ids are
    decoded at a time."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(lengths))
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + batch, batch)).clip(max=len(lengths)))
        parts = [load_codec(model_file).decode(flat[ends[a] : ends[b]], lengths[a:b]) for a, b in pairwise([*cuts, len(lengths)])]
        return pa.array([t for part in parts for t in part], pa.string())

    return docs.withColumn(text, decode(F.col(ids)))
