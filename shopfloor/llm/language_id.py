"""Language identification by averaged hashed subword embeddings.

A text is the mean of the embeddings of its character n-grams (one to three
letters, hashed into a fixed number of rows); a linear layer with softmax picks
the language.  Both are trained by stochastic gradient descent in numpy on a
bounded sample of labelled texts.  A held-back part of that sample calibrates
the probabilities and sets the score under which a text is rejected.

Texts that are null or have no letter get ``und`` with score 0 and are
rejected.  Without labelled texts every text gets that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.texts import small_batches, text_slices

UNKNOWN = "und"
BUCKETS = 1 << 12
_GRAM_LENGTHS = (1, 2, 3)


def subword_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of the whole text occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for length in _GRAM_LENGTHS:
        if len(points) >= length:
            code = np.full(len(points) - length + 1, length, np.uint32)
            for k in range(length):
                code = (code ^ points[k : len(points) - length + 1 + k]) * np.uint32(0x9E3779B1)
                code ^= code >> np.uint32(15)
            counts += np.bincount(code & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights of every n-gram for every language: embedding times output."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def logits(self, shares: np.ndarray) -> np.ndarray:
        return shares @ self.weights + self.bias

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its calibrated probability, and whether to reject it."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        counts = subword_counts(text)
        p = _softmax(self.sharpness * self.logits((counts / counts.sum())[None]))[0]
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.least_score)


def train(counts: np.ndarray, labels: list[str], dims: int = 16, epochs: int = 20, rate: float = 0.5, reject: float = 0.001) -> LanguageModel:
    """Fit on n-gram counts.  One row in five is held back for calibration;
    ``reject`` is the share of right predictions there that may be rejected,
    and no text with an even chance or better is.

    Counts become shares a few rows at a time: all shares at once would take
    several times the memory of the counts."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    totals = np.maximum(1, counts.sum(axis=1, keepdims=True))

    def shares(at: np.ndarray) -> np.ndarray:
        return counts[at] / totals[at]

    wanted = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(7)
    order = rng.permutation(len(wanted))
    held, rows = (order[::5], np.delete(order, np.s_[::5])) if len(order) >= 50 else (order, order)
    embedding = rng.normal(0, 0.1, (BUCKETS, dims))
    output, bias = rng.normal(0, 0.1, (dims, len(languages))), np.zeros(len(languages))
    mean = sum(shares(k) for k in rows) / len(rows)
    scale = 1 / np.maximum(mean, 1e-5) ** 0.5
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
            x = shares(batch) * scale
            hidden = x @ embedding
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(batch)), wanted[batch]] -= 1
            error /= len(batch)
            change = x.T @ (error @ output.T)
            output -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embedding -= step * change
    model = LanguageModel(languages, scale[:, None] * (embedding @ output), bias)
    logits, rows = model.logits(shares(held)), np.arange(len(held))
    loss = {s: -np.log(_softmax(s * logits)[rows, wanted[held]] + 1e-12).mean() for s in np.geomspace(0.1, 10, 21)}
    model.sharpness = float(min(loss, key=loss.get))
    p = _softmax(model.sharpness * logits)
    right = p.max(axis=1)[p.argmax(axis=1) == wanted[held]]
    model.least_score = float(min(0.5, np.quantile(right, reject))) if len(right) else 0.0
    return model


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: Column | None = None, sample: int = 3000) -> LanguageModel:
    """Train on about ``sample`` of the labelled rows, chosen by a hash of
    ``key`` (default: the text) and shared evenly between the languages.  The
    driver gets one n-gram vector of fixed size for each of them."""
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.pmod(F.xxhash64(key if key is not None else F.col(text)), F.lit(1_000_000)).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample).collect()}
    if not sizes:
        return train(np.zeros((0, BUCKETS), np.int32), [])
    each = sample / len(sizes)
    drawn = F.lit(False)
    for name, size in sizes.items():
        drawn |= (F.col("lang") == name) & (F.col("draw") < int(min(1.0, each / size) * 1_000_000))

    @F.arrow_udf("binary")
    def counted(column: pa.Array) -> pa.Array:
        return pa.array([subword_counts(t.as_py()).astype(np.int32).tobytes() for t in column], pa.binary())

    rows = labelled.where(drawn).select("lang", "draw", counted("text").alias("counts")).limit(2 * sample).collect()
    rows.sort(key=lambda r: (r["draw"], r["lang"], bytes(r["counts"])))
    labels = [r["lang"] for r in rows]
    counts = np.empty((len(rows), BUCKETS), np.int32)
    for k in reversed(range(len(rows))):
        counts[k] = np.frombuffer(rows.pop()["counts"], np.int32)
    return train(counts, labels)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` for every whole
    text.  They replace columns of those names."""
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("struct<lang_pred:string,score:double,rejected:boolean>")
    def predict(column: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for texts in text_slices(column) for t in texts]
        return pa.array([dict(zip(kind.names, row, strict=True)) for row in found], kind)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in kind.names]
    return docs.withColumn("_language", predict(F.col(text))).select(*kept, "_language.*")
