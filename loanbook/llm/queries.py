"""Queries that run the corpus operators with production settings on the full tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.decontamination import find_contamination
from loanbook.llm.jaccard import JaccardJoin
from loanbook.llm.language_model import score_texts, train_language_model
from loanbook.llm.licenses import scan_licenses
from loanbook.llm.mixing import SourceMix, cyclic_weights
from loanbook.llm.sharding import assign_shards
from loanbook.llm.tables import (
    SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    stored_size,
    text_key,
)
from loanbook.llm.token_counts import count_tokens
from loanbook.llm.token_files import compute_checksums, read_tokens, write_tokens
from loanbook.llm.top_k import quantize, top_inner_products
from loanbook.llm.toxicity import score_toxicity, train_toxicity
from loanbook.storage.scratch import materialize, scratch_folder


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, maximum match coverage and match locations."""
    return scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        "matches",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a weighted source mix the same size as the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    return SourceMix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model and a raw-count baseline.

    One of seven folds is held out from training.
    """
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every hundredth embedding, excluding self-matches."""
    vectors = quantize(read_corpus_table(spark, folder, "embeddings"))
    return top_inner_products(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token ids to scratch storage, read them back, and return each document's location and checksum."""
    store_uri = scratch_folder(spark, "tokens").uri
    tokenizer = _tokenizer_file(tokenizer_folder, "word_bpe_49k.json")
    write_tokens(
        read_corpus_table(spark, folder, "documents"), store_uri, tokenizer, end_id=2
    )
    return compute_checksums(read_tokens(spark, store_uri))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    model_path = _tokenizer_file(tokenizer_folder, "piece_bpe_32k.model")
    counts_df = count_tokens(read_corpus_table(spark, folder, "documents"), model_path)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages, and a digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity(
        docs, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return JaccardJoin().classes(read_corpus_table(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    docs = read_corpus_table(spark, folder, "documents")
    sizes_df = materialize(
        docs.select(
            "doc_id", stored_size().alias("size"), checksum, text_key().alias("key")
        )
    )
    return (
        assign_shards(sizes_df, SHARDS, F.col("key"), F.col("size"))
        .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold, using CRC32 for portability. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
