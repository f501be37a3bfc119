"""Evaluate trained models on held-out loans, and fitted scorecards against a row-level reference objective."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from loanbook.equivalent_sql import equivalent_sql
from loanbook.learning import queries
from loanbook.learning.events import DEFAULT_MODEL, PREPAYMENT_MODEL
from loanbook.learning.scorecards import search_scorecard
from loanbook.models.history import LoanHistory
from loanbook.models.portfolio import Portfolio
from loanbook.models.scorecard import STANDARD_SCORECARD, Condition, Scorecard, equals
from loanbook.plans.queries import scorecard_rollout
from loanbook.schemas import LOAN_MONTH_KEY
from tests.compare import assert_same_rows, run_sql
from tests.portfolios import (
    loan,
    monthly_reports,
    predictable_tables,
    report,
    write_tables,
)

KEY = list(LOAN_MONTH_KEY)


@pytest.fixture(scope="module", params=["sample", "made up"])
def book_folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("large_folder")
    return write_tables(tmp_path_factory.mktemp("predictable"), **predictable_tables())


def table(folder: str, name: str) -> pd.DataFrame:
    return run_sql(folder, equivalent_sql(name)).to_pandas()


def labelled_loan_months(folder: str, event: str = "false") -> pd.DataFrame:
    """Return panel rows of loans with origination data, labelled by whether the event occurs in the next 12 months."""
    statement = f"""
        WITH panel AS (
            SELECT *, year(month_reporting) * 12 + month(month_reporting) AS number
            FROM ({equivalent_sql("loan_month_panel")})
        ), labelled AS (
            SELECT *,
                if(number + 12 <= max(number) OVER (), (count(*) FILTER ({event}) OVER ahead > 0)::INT, NULL) AS label
            FROM panel
            WINDOW ahead AS (PARTITION BY loan_num ORDER BY number RANGE BETWEEN 1 FOLLOWING AND 12 FOLLOWING)
        )
        SELECT labelled.*, credit_score, loan_num[-1] IN ('0', '1', '2') AS held_out
        FROM labelled JOIN ({equivalent_sql("loan_master")}) USING (loan_num)
    """
    return run_sql(folder, statement).to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def build_design_matrix(
    examples: pd.DataFrame, conditions: list[Condition]
) -> np.ndarray:
    columns = [np.ones(len(examples))]
    for feature, comparison, threshold, category in conditions:
        values = examples[feature]
        mask = (
            values.isna()
            if comparison == "is_null"
            else values == category if category else values <= threshold
        )
        columns.append(mask.to_numpy(float))
    return np.column_stack(columns)


def objective(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    logits = design_matrix @ weights
    return (
        np.logaddexp(0, logits).sum() - labels @ logits + weights[1:] @ weights[1:] / 2
    )


@pytest.mark.parametrize("data", ["large_folder", "messy_folder"])
def test_fitted_scorecards(request, spark, tmp_path, data):
    folder = request.getfixturevalue(data)
    examples = table(folder, "scorecard_features").merge(
        table(folder, "actual_defaults").dropna(), on=KEY
    )
    labels = examples.ever_bad_one_year_default.to_numpy(float)
    design_matrix = build_design_matrix(examples, list(STANDARD_SCORECARD.weights))

    refit_df = (
        queries.scorecard_refit(spark, folder, str(tmp_path / "refit"))
        .toArrow()
        .to_pandas()
        .sort_values("term")
    )
    weights = refit_df.weight.to_numpy()
    assert (list(refit_df.examples), list(refit_df.defaults)) == (
        list(design_matrix.sum(axis=0)),
        list(labels @ design_matrix),
    )
    gradient = (
        1 / (1 + np.exp(-design_matrix @ weights)) - labels
    ) @ design_matrix + np.r_[0, weights[1:]]
    assert np.abs(gradient).max() < 0.01
    saved_scorecard = Scorecard.load(spark, str(tmp_path / "refit"))
    assert saved_scorecard == Scorecard(
        weights[0], dict(zip(STANDARD_SCORECARD.weights, weights[1:], strict=True))
    )

    sparse_model = Scorecard.from_frame(queries.sparse_scorecard_search(spark, folder))
    sparse_design = build_design_matrix(examples, list(sparse_model.weights))
    sparse_weights = np.r_[sparse_model.intercept, *sparse_model.weights.values()]
    assert 1 <= len(sparse_model.weights) <= 14 and all(
        0 < support < 1 for support in sparse_design.mean(axis=0)[1:]
    )
    assert objective(sparse_design, labels, sparse_weights) < objective(
        design_matrix, labels, weights
    )


def test_small_scorecard_selects_rare_predictive_category(spark, tmp_path):
    reports = [
        report(f"L{i}", month) for i in range(8_000) for month in ("202101", "202201")
    ]
    for loan_num in ("L0", "L1", "L2"):
        reports += [
            report(f"bad {loan_num}", "202101", payment_deferral="rare"),
            report(f"bad {loan_num}", "202201", "3"),
        ]
    loans = [loan(loan_num) for loan_num in {row["loan_num"] for row in reports}]
    portfolio = Portfolio(
        spark,
        write_tables(
            tmp_path, raw_origination=loans, raw_performance=[*reports, *reports[:2]]
        ),
    )
    assert (
        equals("payment_deferral", "rare")
        in search_scorecard(portfolio.scoring, size=2).weights
    )


def test_small_scorecard_starts_from_most_important_conditions(spark, tmp_path):
    loans = [
        loan(f"L{n}", prepay_penalty="YN"[n % 2], credit_score=(600, 820)[n % 3 > 0])
        for n in range(120)
    ]
    reports = [report(f"L{n}", "202101", "2" if n < 30 else "0") for n in range(120)]
    reports += [report(f"L{n}", "202201", "3" if n < 24 else "0") for n in range(120)]
    portfolio = Portfolio(
        spark, write_tables(tmp_path, raw_origination=loans, raw_performance=reports)
    )
    assert [
        str(condition) for condition in search_scorecard(portfolio.scoring, 1).weights
    ] == ["delinquency_status <= 1"]


@pytest.fixture(scope="module")
def four_years(tmp_path_factory) -> str:
    """Write synthetic loans with identical features: ten scored each January, with one more default each year."""
    reports = [
        report(f"{year}-{i}", month, status)
        for year in range(2019, 2023)
        for i in range(10)
        for month, status in (
            (f"{year}01", "0"),
            (f"{year}02", "3" if i < year - 2018 else "0"),
        )
    ]
    loans = [loan(loan_num) for loan_num in {row["loan_num"] for row in reports}]
    tables = {
        "raw_origination": loans,
        "raw_performance": [*reports, report("latest", "202312")],
    }
    return write_tables(tmp_path_factory.mktemp("four_years"), **tables)


def test_walk_forward_training_ends_two_years_before_test_year(spark, four_years):
    def log_loss(default_rate, probability):
        return -default_rate * np.log(probability) - (1 - default_rate) * np.log(
            1 - probability
        )

    baseline_probability = 1 / (1 + np.exp(4.941344618314055))
    expected = [
        (2021, 10, 10, 3, log_loss(0.3, baseline_probability), log_loss(0.3, 0.1), 0.1),
        (
            2022,
            20,
            10,
            4,
            log_loss(0.4, baseline_probability),
            log_loss(0.4, 0.15),
            0.15,
        ),
    ]
    assert np.allclose(
        sorted(queries.walk_forward_validation(spark, four_years).collect()), expected
    )


def test_rollout_backfills_dashboard_with_refitted_scorecard(spark, four_years):
    rows = sorted(
        scorecard_rollout(spark, four_years)
        .where("month(month_reporting) = 1")
        .collect()
    )
    assert [row[:3] for row in rows] == [
        (date(year, 1, 31), 0, (year - 2018) / 10) for year in range(2019, 2023)
    ]
    assert [row[3:] for row in rows] == [
        (pytest.approx(0.35, rel=1e-5), "refitted")
    ] * 4


@pytest.mark.parametrize(
    ("query", "event", "yardstick"),
    [
        (
            queries.default_model_training,
            "curr_default = 1",
            lambda df: -df.credit_score.fillna(np.inf),
        ),
        (
            queries.prepayment_model_training,
            "loan_state = 'prepaid'",
            lambda df: df.current_int_rate.fillna(-1),
        ),
    ],
    ids=["default", "prepayment"],
)
def test_event_models_outperform_single_feature_baseline_on_holdout(
    spark, book_folder, query, event, yardstick
):
    panel_df = labelled_loan_months(book_folder, event)
    expected_df = panel_df[
        panel_df.held_out
        & (panel_df.curr_default == 0)
        & panel_df.zero_balance_code.isna()
    ]
    result_df = query(spark, book_folder).toArrow().to_pandas()
    matched_df = expected_df.merge(result_df, on=[*KEY, "label"])
    assert (
        len(matched_df) == len(expected_df) == len(result_df)
        and result_df.prediction.between(0, 1).all()
    )

    labelled_df = matched_df.dropna(subset="label")
    assert area_under_curve(
        labelled_df.prediction, labelled_df.label
    ) > area_under_curve(yardstick(labelled_df), labelled_df.label)
    assert 0.5 < labelled_df.prediction.mean() / labelled_df.label.mean() < 2


def test_severity_model_outperforms_mean_baseline_on_holdout(spark, book_folder):
    panel_df = labelled_loan_months(book_folder)
    liquidated_df = panel_df[
        (panel_df.loan_state == "liquidated")
        & panel_df.actual_loss.notna()
        & (panel_df.zero_bal_removal_upb > 0)
    ]
    liquidated_df = liquidated_df.assign(
        actual=(-liquidated_df.actual_loss / liquidated_df.zero_bal_removal_upb).clip(
            0, 1
        )
    )
    result_df = queries.loss_severity_model(spark, book_folder).toArrow().to_pandas()
    matched_df = liquidated_df[liquidated_df.held_out].merge(result_df, on=KEY)
    assert len(matched_df) == liquidated_df.held_out.sum() == len(
        result_df
    ) and np.allclose(matched_df.severity, matched_df.actual)
    baseline = liquidated_df.actual[~liquidated_df.held_out].mean()
    assert ((matched_df.prediction - matched_df.actual) ** 2).mean() < (
        (baseline - matched_df.actual) ** 2
    ).mean()


@pytest.mark.parametrize(
    "model", [DEFAULT_MODEL, PREPAYMENT_MODEL], ids=["default", "prepayment"]
)
def test_features_do_not_leak_future_data(spark, messy_folder, model):
    portfolio = Portfolio(spark, messy_folder)
    cutoff_filter = "month_reporting < '2021-09-01'"
    full_history_df = model.examples(portfolio.history, portfolio.origination).where(
        cutoff_filter
    )
    point_in_time_df = model.examples(
        LoanHistory(portfolio.performance.where(cutoff_filter)), portfolio.origination
    )
    assert_same_rows(full_history_df.drop("label"), point_in_time_df.drop("label"))


def test_training_with_insufficient_data(spark, tmp_path):
    liquidation = report(
        "held0",
        "202301",
        "9",
        zero_balance_code="09",
        actual_loss=-30.0,
        zero_bal_removal_upb=20.0,
    )
    reports = [
        *monthly_reports("learned9", "0" * 15),
        report("held1", "202101"),
        liquidation,
    ]
    loans = [loan(loan_num) for loan_num in ("learned9", "held0", "held1")]
    folder = write_tables(tmp_path, raw_origination=loans, raw_performance=reports)
    assert queries.scorecard_refit(spark, folder).isEmpty()
    assert queries.sparse_scorecard_search(spark, folder).isEmpty()
    assert_same_rows(
        queries.loss_severity_model(spark, folder).drop("month_reporting"),
        [("held0", 1.0, None)],
    )
    ((_, _, label, prediction),) = queries.default_model_training(
        spark, folder
    ).collect()
    assert label == 0 and 0 < prediction < 0.5


def test_training_on_empty_tables(spark, empty_folder):
    assert queries.prepayment_model_training(spark, empty_folder).isEmpty()
