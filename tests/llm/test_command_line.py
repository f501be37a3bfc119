"""Tests for the corpus query CLI."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from loanbook.llm.__main__ import main
from tests.llm.corpora import documents


def test_writes_output_and_fails_if_path_exists(spark, tmp_path):
    documents(spark, ["Released under the MIT License.", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    arguments = [
        "license_scan",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "licenses"),
    ]
    main(arguments)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments)
    assert dict(
        spark.read.parquet(arguments[-1]).select("doc_id", "licenses").collect()
    ) == {0: "MIT", 1: ""}


def test_rejects_helper_function_as_query_name(capsys):
    with pytest.raises(SystemExit):
        main(["read_corpus_table", "--data", "in", "--output", "out"])
    assert "invalid choice" in capsys.readouterr().err
