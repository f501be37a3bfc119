"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources and shard.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve their
input columns, regardless of name. Texts are evaluated without truncation, rows with a null id are processed normally,
and empty input produces empty output. Duplicate rows pass or fail a filter together, except that near-duplicate removal
keeps only one of them.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.decontamination import find_contamination
from loanbook.llm.jaccard import JaccardJoin
from loanbook.llm.mixing import SourceMix, cyclic_weights
from loanbook.llm.sharding import assign_shards
from loanbook.llm.tables import (
    SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    stored_size,
    text_key,
)
from loanbook.llm.toxicity import score_toxicity, train_toxicity
from loanbook.storage.scratch import materialize, materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents in ``sf_dir`` and drop texts predicted toxic. Null and empty texts are kept."""
    model = train_toxicity(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return (
        score_toxicity(_select_text_and_row(docs), model)
        .where(F.col("predicted") == 0)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and blank texts form a single cluster."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``, since the text around a match may leak the answer.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    flagged_df = find_contamination(
        _select_text_and_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~F.col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to approximate the target source weights.

    Texts with no words are dropped, null counts as its own source, and duplicate rows are sampled independently.
    """
    return SourceMix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, balancing shards by size in bytes.

    Every row gets a unique slot. Identical texts go to the same shard, and null text is treated as empty.
    """
    return assign_shards(docs, SHARDS, text_key(), stored_size())


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Each output is deleted once the next is written, so at most two copies of the corpus are stored at a time.
    """
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for stage in intermediate_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(spark, stage(spark, docs, sf_dir))
                )
        return materialize(final_stage(spark, docs, sf_dir))


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select the text and the full row as a struct, so that output columns cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))
