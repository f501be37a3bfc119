"""Tests for the pipeline stages on a synthetic corpus with toxic, duplicate and benchmark-contaminated documents."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanbook.session import create_local_dataframe
from loanbook.storage.files import Location
from loanbook.storage.scratch import materialize
from tests.llm.corpora import random_text, with_conflicting_columns

BENCHMARK_PASSAGE = random_text(9_000, 25)
CLEAN_DOCS = {
    **{n: random_text(n, 60) for n in range(300)},
    300: None,
    301: random_text(301, 20_000),
    None: random_text(302, 60),
}
TOXIC_DOCS = {
    n: f"{random_text(n, 30)} grobnik {random_text(n + 100, 30)}"
    for n in range(400, 430)
}
DUPLICATE_DOCS = {
    600: CLEAN_DOCS[0],
    601: f"{CLEAN_DOCS[1]} more",
    602: CLEAN_DOCS[2].upper(),
    603: "",
}
CONTAMINATED_DOCS = {700: f"{random_text(700, 40)} {BENCHMARK_PASSAGE}"}


def write_corpus(
    spark, folder: Path, texts: list[tuple[int | None, str | None]]
) -> str:
    rows = [(n, text, ["web", "web", "books", None][(n or 0) % 4]) for n, text in texts]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )
    tables = {
        "documents": with_conflicting_columns(
            docs, "predicted", "contaminated", "row", "size", "key"
        ),
        "labels": create_local_dataframe(
            spark,
            [(n, int(n in TOXIC_DOCS)) for n, _ in texts[::2]],
            "doc_id bigint, toxic int",
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_PASSAGE)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict:
    texts = [
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        (5, CLEAN_DOCS[5]),
    ]
    folder = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {"reading": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, folder))
    return stage_outputs


def ids(docs) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_filter_removes_only_its_target_documents(after):
    assert ids(after["toxicity"]) == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, 5]
    )
    assert ids(after["jaccard_join"]) == Counter([*CLEAN_DOCS, *CONTAMINATED_DOCS])
    assert ids(after["decontamination"]) == Counter([*CLEAN_DOCS])


def test_mixing_approximates_source_weights_and_sharding_preserves_rows(after):
    word_counts = Counter()
    for row in after["mixing"].collect():
        word_counts[row.source] += len(row.text.split())
    assert word_counts["books"] == 3 * 75 * 60 and word_counts[None] == pytest.approx(
        (38_060 - word_counts["books"]) / 3, rel=0.05
    )
    assert ids(after["sharding"]) == ids(after["mixing"])
    assert after["sharding"].select("shard").distinct().count() == 24


def test_stages_preserve_input_columns(after):
    *upstream_dfs, sharded_df = after.values()
    assert all(df.dtypes == upstream_dfs[0].dtypes for df in upstream_dfs)
    assert sharded_df.dtypes == [
        *upstream_dfs[0].dtypes,
        ("shard", "int"),
        ("slot", "bigint"),
    ]
    assert sharded_df.select(
        "predicted", "contaminated", "row", "size", "key"
    ).distinct().collect() == [("own",) * 5]


def test_run_deletes_intermediate_outputs_once_consumed(spark, tmp_path, monkeypatch):
    input_files, exists_by_stage = [], []

    def increment_doc_id(spark, docs, folder):
        input_files.append(Location(spark, docs.inputFiles()[0]))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs.withColumn("doc_id", F.col("doc_id") + 1)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("next_id", increment_doc_id)] * 4)
    assert ids(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [(0, "one")]))
    ) == Counter([4])
    assert exists_by_stage == [
        [True],
        [True, True],
        [True, False, True],
        [True, False, False, True],
    ]
    assert [file.exists() for file in input_files] == [True, False, False, False]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect()
