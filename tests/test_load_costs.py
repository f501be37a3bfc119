"""Check that loading, auditing and publishing have low per-row overhead. All lines and loans are synthetic."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.quality.audits import lost_rows
from loanbook.schemas import LAYOUTS, PERFORMANCE
from loanbook.session import create_local_dataframe
from loanbook.settings import RUN_DATE
from loanbook.sources.archives import Delivery
from loanbook.sources.delimited import parse_lines
from loanbook.storage.table import Table
from tests.compare import assert_same_rows
from tests.portfolios import download, monthly_reports, report, to_frame, make_zip


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_audit_shuffles_few_rows_per_loan(spark):
    reports = [row for i in range(20) for row in monthly_reports(f"L{i}", "0" * 100)]
    make_df = partial(to_frame, spark, PERFORMANCE.audit_table)
    missing_counts_df = lost_rows(
        make_df(reports[:10]), make_df(reports[1:]), PERFORMANCE, [2021]
    )
    assert 0 < count_shuffled_rows(missing_counts_df) < len(reports) / 10
    assert_same_rows(missing_counts_df, [(2021, 1)])


@pytest.mark.parametrize("copies", [1, 300], ids=["ordinary", "hot"])
@pytest.mark.parametrize("first_loaded", [0, 1])
def test_audit_matches_months_by_exact_string(spark, hot_keys, copies, first_loaded):
    months = [
        f"{year}{month:02d}" for year in range(2015, 2027) for month in range(1, 13)
    ]
    months += [
        None,
        "",
        " 202101",
        "0202101",
        "+202101",
        "202100",
        "202113",
        "189912",
        "190001",
        "999912",
        "x",
        "0",
    ]
    keys = [(loan_num, month) for loan_num in ("A", "B", None) for month in months]
    published_keys = keys + [("A", "202101"), ("A", "202102")] * copies
    loaded_keys = [
        (loan_num, month)
        for loan_num in ("A", None)
        for month in months[first_loaded::2]
    ] * 2
    dfs = (
        to_frame(spark, PERFORMANCE.audit_table, [report(*key) for key in side])
        for side in (published_keys, loaded_keys)
    )
    expected = sum(None in key or key not in loaded_keys for key in published_keys)
    assert_same_rows(lost_rows(*dfs, PERFORMANCE, [2021]), [(2021, expected)])


@pytest.mark.parametrize("layout", LAYOUTS, ids=repr)
def test_block_parsing_matches_line_by_line_parsing(spark, layout):
    values = [
        "",
        " ",
        " 7",
        "7 ",
        "007",
        "-0",
        "+1",
        "0.1",
        "1.",
        "1e3",
        "0x1F",
        "NaN",
        "NULL",
        '"a"',
        "a\\",
        "#",
        "é",
    ]
    values += [
        "9" * 9,
        "9" * 10,
        "9" * 18,
        "9" * 19,
        "9007199254740993",
        "0.123456789012345678",
        "0." + "3" * 40,
    ]
    num_fields = len(layout.fields)
    lines = [
        "|".join(["1"] * i + [value] + ["1"] * (num_fields - i - 1))
        for i in range(num_fields)
        for value in values
    ]
    lines += [f"{line}\r" for line in lines] + [
        "",
        "\r",
        "1|2",
        "|".join(["1"] * (num_fields + 1)),
    ]
    lines.append(
        "|".join(
            "x" * 3_000_000 if name == "loan_num" else "1" for name in layout.fields
        )
    )
    content = make_zip(
        {
            f"{file_layout.file_prefix}2021Q1.txt": "\n".join(lines)
            for file_layout in LAYOUTS
        }
    )
    lines_df = create_local_dataframe(
        spark, [(2021, 1, line) for line in lines], "year int, quarter int, line string"
    )
    delivery = Delivery(
        to_frame(spark, "release_archives", [download(1, 1, "2021Q1", content)])
    )
    with delivery.rows([layout], RUN_DATE) as parsed_dfs:
        parsed_by_block = Counter(map(repr, parsed_dfs[layout].collect()))
    parsed_by_line = Counter(
        map(repr, parse_lines(lines_df, layout, RUN_DATE).collect())
    )
    assert not parsed_by_block - parsed_by_line and not parsed_by_line - parsed_by_block


def test_clustered_write_skips_sort(spark, location, tmp_path):
    table = Table(location / "t").create(
        {"id": "bigint", "year": "int", "month": "string"}, ["year", "month"]
    )

    def repeat_until_file_exists(batches):
        """Repeat the batch until the writer opens a file, which cannot happen while it buffers rows for a sort."""
        [batch] = batches
        for _ in range(1_000):
            yield batch
            if any(tmp_path.rglob("*.parquet")):
                break

    df = spark.range(0, 5_000, 1, 1).select(
        "id", F.lit(2020).alias("year"), F.lit("a").alias("month")
    )
    table.replace_partitions(
        df.mapInArrow(repeat_until_file_exists, df.schema), [2020], clustered=True
    )
    assert 0 < table.read().count() < 1_000 * 5_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
