"""Tests that streaming results match a single batch over all input, regardless of ordering, batching and restarts."""

from __future__ import annotations

from fnmatch import fnmatch
from functools import partial
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanbook.models.portfolio import Portfolio
from loanbook.models.predictions import Scoring
from loanbook.models.staging import stage_origination
from loanbook.plans.publish import audit_and_publish
from loanbook.schemas import LAYOUTS
from loanbook.session import create_local_dataframe
from loanbook.settings import RUN_DATE
from loanbook.sources.tables import stream_table
from loanbook.storage.warehouse import Warehouse
from loanbook.streaming import queries
from loanbook.streaming.loans import DefaultAlerts, DefaultScores, LoanState
from loanbook.streaming.releases import ArchiveLoad, ReleaseWatch
from loanbook.streaming.sinks import BucketedLoanTable
from loanbook.streaming.totals import MonthlyMetrics, StateExposure
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.portfolios import (
    make_archive,
    as_tuples,
    download,
    loan,
    read_rows,
    report,
    to_arrow,
    to_frame,
)
from tests.stops import stopping


@pytest.fixture
def feed(spark, tmp_path):
    """Run each batch in turn with a new job. The second batch fails at a matching rename and is then retried."""

    def run_batches(make_job, table, batches, failure_pattern):
        input_dir = tmp_path / "inbox" / f"{table}.parquet"
        input_dir.mkdir(parents=True)
        stream_df = stream_table(spark, str(input_dir.parent), table)
        for batch_id, rows in enumerate(batches):
            pq.write_table(to_arrow(table, rows), input_dir / f"{batch_id}.parquet")
            job = make_job()
            if batch_id == 1:
                with stopping(partial(fnmatch, pat=failure_pattern)), pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    job.catch_up(stream_df)
            result_df = job.catch_up(stream_df)
        return result_df

    return run_batches


@pytest.mark.parametrize(
    ("name", "job", "stop_at"),
    [
        ("stream_release_watch", ReleaseWatch, "*/state/release_log"),
        ("stream_monthly_metrics", MonthlyMetrics, "*/monthly_metrics/pending.json"),
        ("stream_state_exposure", StateExposure, "*/applied/batch-1.json"),
        ("stream_loan_state", LoanState, "*/state/loan_state/bucket=*"),
        ("stream_default_alerts", DefaultAlerts, "*/applied/batch-1.json"),
        ("stream_default_scores", DefaultScores, "*/default_scores/pending.json"),
    ],
)
def test_out_of_order_batches_with_restart_match_single_batch(
    spark, messy_folder, location, feed, name, job, stop_at
):
    table = "download_pages" if job is ReleaseWatch else "raw_performance"
    static_dfs = (
        [Portfolio(spark, messy_folder).origination]
        if job in (StateExposure, DefaultScores)
        else []
    )
    rows = read_rows(messy_folder, table)
    Random(1).shuffle(rows)
    batches = [rows[2::2], rows[3::2], rows[:2]]
    assert_matches_sql(
        feed(partial(job, location / "state", *static_dfs), table, batches, stop_at),
        messy_folder,
        name,
    )


def test_month_with_only_null_loan_numbers_has_zero_loans(location, feed):
    batches = [
        [report(None, "202101")],
        [report("A", "202102"), report("A", "202113")],
        [report("A", "202102")],
    ]
    result_df = feed(
        partial(MonthlyMetrics, location / "state"),
        "raw_performance",
        batches,
        "*/applied/batch-1.json",
    )
    assert_same_rows(
        result_df.select("total_current_upb", "total_loans"),
        [(90_000.0, 0), (180_000.0, 1)],
    )


@pytest.mark.parametrize(
    "pattern", ["M21Q1{:07d}", "{}"], ids=["one vintage", "short ids"]
)
def test_small_upsert_rewrites_small_fraction_of_table(spark, location, pattern):
    def make_balances_df(loan_count, balance):
        return create_local_dataframe(
            spark,
            [(pattern.format(n), balance) for n in range(loan_count)],
            "loan_num string, balance int",
        )

    columns = {"loan_num": "string", "balance": "int"}
    BucketedLoanTable(location / "loans", columns, buckets=32).upsert(
        make_balances_df(40_000, 9), "first"
    )
    table = BucketedLoanTable(location / "loans", columns)
    original_files = set(table.read().inputFiles())
    table.upsert(make_balances_df(3, 5), "second")
    assert_same_rows(table.read().groupBy("balance").count(), [(5, 3), (9, 39_997)])
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - original_files).count()
        <= 4_000
    )
    with pytest.raises(ValueError, match="has 32 buckets"):
        BucketedLoanTable(location / "loans", columns, buckets=8)


def test_scores_only_loans_in_current_batch(spark, location):
    origination_df = stage_origination(
        to_frame(spark, "raw_origination", [loan("A"), loan("B")])
    )
    job = DefaultScores(location, origination_df, buckets=1)
    scored_loans = []

    def scoring_spy(history, *args):
        scored_loans.append({row.loan_num for row in history.rows.collect()})
        return Scoring(history, *args)

    with patch("loanbook.streaming.loans.Scoring", scoring_spy):
        for loan_num in "AB":
            job.absorb(
                job.prepare(
                    to_frame(spark, "raw_performance", [report(loan_num, "202101")])
                ),
                loan_num,
            )
    assert scored_loans == [{"A"}, {"B"}] and job.result().count() == 2


def test_streaming_partitioned_source_matches_single_file(
    spark, messy_folder, tmp_path
):
    df = spark.read.parquet(f"{messy_folder}/raw_performance.parquet")
    df.write.parquet(
        str(tmp_path / "raw_performance.parquet"), partitionBy=["year", "date"]
    )
    assert_matches_sql(
        queries.stream_loan_state(spark, str(tmp_path)),
        messy_folder,
        "stream_loan_state",
    )


def test_stream_table_rejects_warehouse_and_missing_table(spark, warehouse):
    warehouse.create_tables()
    with pytest.raises(ValueError, match="is a warehouse"):
        stream_table(spark, warehouse.root.uri, "raw_performance")
    with pytest.raises(FileNotFoundError):
        stream_table(spark, warehouse.root.uri, "download_pages")


def test_each_archive_is_loaded_once_from_its_first_valid_download(location, feed):
    def make_loan_archive(loan_num):
        return make_archive(
            "2021Q1",
            [loan(loan_num)],
            [report(loan_num, "202103"), report(loan_num, "")],
        )

    batches = [
        [
            download(5, 1, "2021Q1", make_loan_archive("superseded")),
            download(6, 2, "2021Q1", None),
        ],
        [
            download(7, 2, "2021Q1", make_loan_archive("retried")),
            download(8, 1, "2021Q1", make_loan_archive("repeated")),
        ],
        [
            download(2, 1, "2021Q1", make_loan_archive("late but first")),
            download(1, 1, "2021Q1", b"PK"),
        ],
    ]
    make_job = partial(ArchiveLoad, location / "state", RUN_DATE)
    summary_df = feed(make_job, "release_archives", batches, "*/downloads/pending.json")
    assert_same_rows(summary_df, [(2021, 1, 6, 2, 2, 2, 4, 360_000.0)])
    assert_same_rows(
        make_job().rejected_downloads().select("download_id"), [(1,), (6,)]
    )
    warehouse = Warehouse(location / "state")
    loaded_dfs = {layout: warehouse.audit(layout).read() for layout in LAYOUTS}
    assert audit_and_publish(warehouse, loaded_dfs, [2021]).passed
    for layout in LAYOUTS:
        expected = brute_force.expected_loaded_rows(
            [row for batch in batches for row in batch], layout, RUN_DATE
        )
        assert warehouse.audit(layout).describe().columns == layout.columns
        assert_same_rows(loaded_dfs[layout], as_tuples(expected, layout))
        assert_same_rows(warehouse.production(layout).read(), loaded_dfs[layout])


def test_archive_load_summary_matches_brute_force(spark, sample_folder):
    downloads_by_vintage = brute_force.group_rows(
        read_rows(sample_folder, "release_archives"), brute_force.vintage_of
    )
    expected = []
    for vintage, downloads in downloads_by_vintage.items():
        rejected_count = sum(
            brute_force.verdict(row)[0] != "valid" for row in downloads
        )
        loans, reports = (
            brute_force.expected_loaded_rows(downloads, layout, RUN_DATE)
            for layout in LAYOUTS
        )
        counts = (
            len(downloads),
            rejected_count,
            len(brute_force.first_valid_downloads(downloads)),
            len(loans),
            len(reports),
        )
        expected.append(
            (*vintage, *counts, brute_force.sum_or_none(reports, "current_actual_upb"))
        )
    assert_same_rows(queries.stream_archive_load(spark, sample_folder), expected)
