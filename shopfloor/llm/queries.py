"""The text operators applied to whole tables of a folder (``<table>.parquet``),
with the columns that reports and comparisons need."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.decontaminate import find_leaks
from shopfloor.llm.language_id import fit_languages, identify_languages
from shopfloor.llm.language_model import score_texts
from shopfloor.llm.main_text import extract_main_text
from shopfloor.llm.near_duplicates import near_duplicates
from shopfloor.llm.piece_codec import encode_texts
from shopfloor.llm.quality_rules import STATS, judge, measure_texts
from shopfloor.llm.repeated_passages import remove_repeats
from shopfloor.llm.secret_scan import find_secrets
from shopfloor.llm.token_counts import count_tokens
from shopfloor.llm.whitening import fit_whitening, identity_error, whiten


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """True for the held-out fold of rows, chosen by a checksum of their key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 2, F.lit(False))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents by component of near duplicates: three-word shingles, 90 %."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and what they decode to, as digests."""
    model_file = model_file or tokenizer_path("piece_bpe_32k.model")
    coded = encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), model_file, decoded="decoded")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_main_text(_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is too long."""
    counted = count_tokens(_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file or tokenizer_path("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all spans."""
    found = find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "novel")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.expr(f"size(filter(secrets, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(measure_texts(docs).drop("text")).select("doc_id", *STATS, "base_failed", "kept", "distance")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; one in seven is held out."""
    return score_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), _fold("doc_id", 7))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; one in four is held out from training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~_fold("doc_id", 4)))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _fold("doc_id", 4).alias("held_out"), "lang_pred", "score", "rejected")


def embedding_components(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Whitened embeddings, one row for each vector and component.  ``deviation``
    is null where it exceeds a long, from some ten million vectors on."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(vectors, components=components)
    error = identity_error(vectors, fit) if fit else 0.0
    explained = F.array(*[F.lit(float(v) / fit.total_variance) for v in fit.variances]) if fit else F.array().cast("array<double>")
    white = whiten(vectors, fit).select("vec_id", F.expr("try_cast(whitened.deviation AS long)").alias("deviation"), F.posexplode("whitened.values").alias("at", "whitened"))
    return white.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.count if fit else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages of 100 bytes leave of every document, as digests."""
    found = remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept.data")).alias("n_removed"),
        F.col("kept.spans").cast("long").alias("n_spans"), F.sha2("kept.data", 256).alias("kept_sha256"),
    )
