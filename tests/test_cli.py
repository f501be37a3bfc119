"""End-to-end CLI tests on a synthetic release."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from loanbook.cli import available_queries, main
from loanbook.models.scorecard import STANDARD_SCORECARD
from loanbook.schemas import ORIGINATION, PERFORMANCE
from tests.compare import assert_matches_sql, assert_same_rows
from tests.portfolios import (
    make_archive,
    loan,
    monthly_reports,
    page,
    report,
    to_frame,
    to_line,
    write_tables,
)


def run_cli(*args: object) -> int:
    return main([str(arg) for arg in args])


def test_lists_every_query_with_a_description(capsys):
    assert run_cli("queries") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(available_queries())
        and "None" not in descriptions.values()
    )


def test_ingests_archives_exports_dashboard_and_merges_correction(
    warehouse, tmp_path, capsys
):
    data_dir = tmp_path / "data"
    dashboard_dir = tmp_path / "dashboard"
    warehouse_args = ("--warehouse", warehouse.root)
    write_tables(data_dir, download_pages=[page(1, "2021Q1")])
    (data_dir / "historical_data_2021Q1.zip").write_bytes(
        make_archive("2021Q1", [loan("A")], monthly_reports("A", "00"))
    )
    refresh_args = (
        "refresh",
        *warehouse_args,
        "--data",
        data_dir,
        "--zips",
        "--start-year",
        2021,
        "--to-folder",
        dashboard_dir,
    )
    assert (run_cli(*refresh_args), run_cli(*refresh_args)) == (0, 0)
    assert capsys.readouterr().out.split() == ["exported", "skipped"]
    assert pq.read_table(dashboard_dir / "monthly_loan_count")[
        "total_loans"
    ].to_pylist() == [1, 1]

    assert (
        run_cli(
            "load-year",
            *warehouse_args,
            "--data",
            data_dir,
            "--zips",
            "--year",
            2021,
            "--last-quarter",
            2,
        )
        == 1
    )
    assert run_cli("audit", *warehouse_args, "--years", 2021) == 0
    correction = report("A", "202102", current_actual_upb=5.0)
    (data_dir / "historical_data_time_2021Q1.txt").write_text(
        to_line(correction, PERFORMANCE)
    )
    assert run_cli("load-text", *warehouse_args, "--files", data_dir) == 0
    assert (
        run_cli("audit", *warehouse_args, "--years", 2021)
        == run_cli("publish", *warehouse_args, "--years", 2021)
        == 1
    )
    stdout = capsys.readouterr().out
    assert (
        "2021Q2 has no archive" in stdout
        and "2021 would lose 1 performance row(s)" in stdout
    )

    assert (
        run_cli("merge", *warehouse_args, "--years", 2021)
        == run_cli("vintage-metrics", *warehouse_args, "--years", 2021)
        == 0
    )
    assert_same_rows(
        warehouse.read("vintage_metrics").select("total_current_upb"),
        [(5.0,), (90_000.0,)],
    )
    assert (
        run_cli("build", *warehouse_args)
        == run_cli("export", *warehouse_args, "--to-folder", dashboard_dir)
        == 0
    )
    assert sorted(
        pq.read_table(dashboard_dir / "monthly_principal")[
            "total_current_upb"
        ].to_pylist()
    ) == [5.0, 90_000.0]

    assert (
        run_cli(
            "query",
            "delinquency_buckets",
            "--data",
            warehouse.root,
            "--output",
            tmp_path / "report",
        )
        == 0
    )
    assert pq.read_table(tmp_path / "report").num_rows == 2
    assert (
        run_cli(
            "sql",
            *warehouse_args,
            "SELECT sum(total_current_upb) FROM monthly_principal",
        )
        == 0
    )
    assert "90005.0" in capsys.readouterr().out


def test_training_and_scoring(spark, messy_folder, tmp_path):
    model_args = ("--data", messy_folder, "--model", tmp_path / "model")
    assert (
        run_cli("train", "severity", *model_args)
        == run_cli("score", "severity", *model_args, "--output", tmp_path / "losses")
        == 0
    )
    predictions = pq.read_table(tmp_path / "losses")["prediction"].to_pylist()
    assert predictions and all(0 <= prediction <= 1 for prediction in predictions)

    scorecard_path = str(tmp_path / "scorecard")
    scores_path = str(tmp_path / "scores")
    STANDARD_SCORECARD.to_frame(spark).write.parquet(scorecard_path)
    assert (
        run_cli(
            "score",
            "scorecard",
            "--data",
            messy_folder,
            "--model",
            scorecard_path,
            "--output",
            scores_path,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(scores_path), messy_folder, "default_predictions"
    )


def test_build_uses_trained_scorecard_and_registers_selected_models_in_catalog(
    spark, warehouse, tmp_path
):
    reports = monthly_reports("A", "0" * 26, since=2020) + monthly_reports(
        "B", "0" * 14 + "3", since=2020
    )
    for layout, rows in {
        ORIGINATION: [loan("A"), loan("B")],
        PERFORMANCE: reports,
    }.items():
        warehouse.production(layout).append(
            to_frame(spark, layout.production_table, rows)
        )
    warehouse_args = ("--warehouse", warehouse.root, "--schema", "rollout")
    scorecard_path = tmp_path / "scorecard"
    assert (
        run_cli("quarantine", *warehouse_args, "--to-folder", tmp_path / "dashboard")
        == 0
    )
    assert (
        run_cli(
            "train",
            "scorecard-refit",
            "--data",
            warehouse.root,
            "--model",
            scorecard_path,
        )
        == 0
    )
    scoring_args = ("--scorecard", scorecard_path, "--predict-from", "2020-12-31")
    assert (
        run_cli(
            "build", *warehouse_args, *scoring_args, "--models", "default_predictions"
        )
        == 0
    )
    assert [
        row.prediction for row in spark.table("rollout.default_predictions").collect()
    ] == [pytest.approx(0.5)] * 18


def test_restarted_stream_does_not_double_count_input(spark, messy_folder, tmp_path):
    for _ in range(2):
        assert (
            run_cli(
                "stream", "state-exposure", "--data", messy_folder, "--state", tmp_path
            )
            == 0
        )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "state_exposure")),
        messy_folder,
        "stream_state_exposure",
    )
