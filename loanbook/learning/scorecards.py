"""Train scorecards on the portfolio's default history by refitting existing conditions or selecting new ones.

Both approaches produce a `Scorecard`, which can be persisted with `save` and passed to `Scoring`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total
from loanbook.learning.logistic import FitResult, PatternCounts, fit_logistic
from loanbook.models.predictions import FEATURES, Scoring
from loanbook.models.scorecard import Condition, Scorecard, at_most, equals, is_null
from loanbook.session import create_local_dataframe
from loanbook.storage.scratch import materialize

# Bounds the data collected to the driver: k conditions produce counts for up to 2^k patterns.
MAX_CONDITIONS = 16

# Quantiles used as candidate thresholds, computed over all examples and over defaulted examples only.
_QUANTILES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
# The search stops when the best relative improvement in the objective falls below this value.
_MIN_GAIN = 0.001

_WALK_FORWARD_SCHEMA = (
    "test_year int, training_examples bigint, test_examples bigint, test_defaults bigint,"
    "standard_log_loss double, refit_log_loss double, refit_mean_prediction double"
)


class RefitResult(NamedTuple):
    """A refitted scorecard with the example and default counts matching each term, intercept first."""

    scorecard: Scorecard
    examples: list[int]
    defaults: list[int]


def refit_scorecard(scoring: Scoring) -> RefitResult | None:
    """Refit the current scorecard's weights in one pass. Return ``None`` unless both classes are present."""
    conditions = list(scoring.scorecard.weights)
    _, patterns = _count_patterns_by_year(scoring)
    if not patterns.has_both_labels:
        return None
    scorecard = _to_scorecard(conditions, fit_logistic(patterns))
    return RefitResult(
        scorecard,
        *(
            (counts @ patterns.holds).tolist()
            for counts in (patterns.examples, patterns.defaults)
        ),
    )


def walk_forward(scoring: Scoring) -> DataFrame:
    """Compute log loss per calendar year for the current weights and for weights refitted on earlier data only.

    The model for year Y is trained on examples through Y - 2, whose outcomes are known by the start of Y. Years
    whose training data lacks either class are skipped. Counts for all years are computed in a single pass.
    """
    years, patterns = _count_patterns_by_year(scoring)
    base_weights = np.array(
        [scoring.scorecard.intercept, *scoring.scorecard.weights.values()]
    )
    rows = []
    for year in np.unique(years).tolist():
        train, test = patterns.where(years <= year - 2), patterns.where(years == year)
        if train.has_both_labels:
            weights = fit_logistic(train).weights
            counts = (
                int(count.sum())
                for count in (train.examples, test.examples, test.defaults)
            )
            rows.append(
                (
                    year,
                    *counts,
                    test.log_loss(base_weights),
                    test.log_loss(weights),
                    test.mean_chance(weights),
                )
            )
    return create_local_dataframe(
        scoring.history.rows.sparkSession, rows, _WALK_FORWARD_SCHEMA
    )


def search_scorecard(
    scoring: Scoring, size: int = 14, categories: int = 100
) -> Scorecard | None:
    """Fit at most ``size`` conditions by stepwise selection. Return ``None`` unless both classes are present.

    The search starts from the current scorecard's most important conditions, so the result is never worse than
    refitting those. Each step runs one aggregation to get the exact counts for adding any one of the
    `candidate_conditions`, which include the top ``categories`` categorical values. The best candidate is added,
    replacing the least important condition once the scorecard is full.
    """
    _validate_condition_count(size)
    _validate_condition_count(len(scoring.scorecard.weights))
    examples = materialize(scoring.labelled().select(*FEATURES, "examples", "defaults"))
    candidates = list(
        dict.fromkeys(
            [*scoring.scorecard.weights, *candidate_conditions(examples, categories)]
        )
    )
    counts_df = materialize(_aggregate_by_candidates(examples, candidates))

    overall_counts = _CandidateCounts.count(counts_df, [], len(candidates))
    if not overall_counts.patterns().has_both_labels:
        return None
    eligible = overall_counts.varying_candidates()
    selected = [idx for idx in eligible if candidates[idx] in scoring.scorecard.weights]
    if len(selected) > size:
        _, selected = _fit_and_prune(
            _CandidateCounts.count(counts_df, selected, len(candidates)).patterns(),
            selected,
            size,
            None,
        )
    while True:
        counts = _CandidateCounts.count(counts_df, selected, len(candidates))
        fit = fit_logistic(counts.patterns())
        trials = [
            _add_candidate(counts, fit, selected, idx, size)
            for idx in eligible
            if idx not in selected
        ]
        best_fit, best_selection = min(
            trials, key=lambda trial: trial[0].objective, default=(fit, selected)
        )
        if best_selection == selected or (
            selected and best_fit.objective > (1 - _MIN_GAIN) * fit.objective
        ):
            return _to_scorecard([candidates[idx] for idx in selected], fit)
        selected = best_selection


def candidate_conditions(examples: DataFrame, categories: int) -> list[Condition]:
    """Generate candidate conditions: quantile thresholds, the most predictive categorical values and null checks.

    Every categorical value, however rare, is ranked in Spark by the log-likelihood gain of a one-vs-rest split.
    """
    string_cols = [
        name
        for name, dtype in examples.dtypes
        if name in FEATURES and dtype == "string"
    ]
    numeric_cols = [name for name in FEATURES if name not in string_cols]
    quantile_inputs = [
        (name, value)
        for name in numeric_cols
        for value in (name, F.when(F.col("defaults") > 0, F.col(name)))
    ]
    total_examples, total_defaults, *quantiles = examples.agg(
        total("examples"),
        total("defaults"),
        *(
            F.percentile_approx(value, list(_QUANTILES), 1_000)
            for _, value in quantile_inputs
        ),
    ).first()
    category_counts = _count_by(
        examples.unpivot(["examples", "defaults"], string_cols, "feature", "text"),
        "feature",
        "text",
    )
    num_examples = F.col("examples")
    num_defaults = F.col("defaults")
    log_likelihood = _log_likelihood(num_examples, num_defaults) + _log_likelihood(
        total_examples - num_examples, total_defaults - num_defaults
    )
    top_categories = (
        category_counts.dropna()
        .orderBy(log_likelihood.desc(), "feature", "text")
        .limit(categories)
    )
    thresholds = zip((name for name, _ in quantile_inputs), quantiles, strict=True)
    return [
        *(
            at_most(name, cutoff)
            for name, cutoffs in thresholds
            for cutoff in cutoffs or ()
        ),
        *(equals(row.feature, row.text) for row in top_categories.collect()),
        *map(is_null, FEATURES),
    ]


def _log_likelihood(examples: Column, defaults: Column) -> Column:
    """Return the log-likelihood of a group of examples at its observed default rate."""
    class_counts = (defaults, examples - defaults)
    return sum(
        F.when(count > 0, count * F.log(count / examples)).otherwise(0.0)
        for count in class_counts
    )


def _count_patterns_by_year(scoring: Scoring) -> tuple[np.ndarray, PatternCounts]:
    """Count examples and defaults by calendar year and condition pattern. Return each row's year and the counts."""
    conditions = scoring.scorecard.weights
    _validate_condition_count(len(conditions))
    mask = sum(
        F.when(condition.holds(), 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )
    keyed_df = scoring.labelled().withColumns(
        {"year": F.year("month_reporting"), "mask": mask}
    )
    years, masks, examples, defaults = _to_arrays(_count_by(keyed_df, "year", "mask"))
    return years, PatternCounts(
        _unpack_masks(masks, len(conditions)), examples, defaults
    )


class _CandidateCounts(NamedTuple):
    """Example and default counts by pattern of the selected conditions (rows) and matching candidate (columns).

    The last column contains the total for each pattern.
    """

    holds: np.ndarray
    examples: np.ndarray
    defaults: np.ndarray

    @classmethod
    def count(
        cls, counts_df: DataFrame, selected: Sequence[int], num_candidates: int
    ) -> _CandidateCounts:
        bits = F.lit(
            np.array(
                [
                    1 << selected.index(idx) if idx in selected else 0
                    for idx in range(num_candidates)
                ],
                np.int32,
            )
        )
        masks_df = counts_df.withColumn(
            "mask", F.aggregate("holding", F.lit(0), lambda mask, idx: mask + bits[idx])
        )
        exploded_df = masks_df.withColumn(
            "candidate", F.explode(F.array_append("holding", num_candidates))
        )
        masks, columns, *counts = _to_arrays(
            _count_by(exploded_df, "mask", "candidate")
        )
        unique_masks, rows = np.unique(masks, return_inverse=True)
        tables = np.zeros((2, len(unique_masks), num_candidates + 1), np.int64)
        tables[:, rows, columns] = counts
        return cls(_unpack_masks(unique_masks, len(selected)), *tables)

    def varying_candidates(self) -> list[int]:
        """Return the indices of candidates that match some, but not all, examples."""
        *match_counts, total_examples = self.examples.sum(axis=0)
        return [
            idx for idx, count in enumerate(match_counts) if 0 < count < total_examples
        ]

    def patterns(self) -> PatternCounts:
        return PatternCounts(self.holds, self.examples[:, -1], self.defaults[:, -1])

    def patterns_with(self, candidate: int) -> PatternCounts:
        """Split each pattern's counts by whether the candidate condition matches."""
        indicator = np.repeat([1, 0], len(self.holds))
        counts = (
            np.r_[table[:, candidate], table[:, -1] - table[:, candidate]]
            for table in self[1:]
        )
        return PatternCounts(np.c_[np.r_[self.holds, self.holds], indicator], *counts)


def _add_candidate(
    counts: _CandidateCounts,
    current_fit: FitResult,
    selected: list[int],
    candidate: int,
    size: int,
) -> tuple[FitResult, list[int]]:
    return _fit_and_prune(
        counts.patterns_with(candidate),
        [*selected, candidate],
        size,
        np.append(current_fit.weights, 0),
    )


def _fit_and_prune(
    patterns: PatternCounts,
    selected: list[int],
    size: int,
    initial_weights: np.ndarray | None,
) -> tuple[FitResult, list[int]]:
    """Fit the selected conditions, dropping the least important and refitting until at most ``size`` remain."""
    fit = fit_logistic(patterns, initial_weights)
    if len(selected) <= size:
        return fit, selected
    drop_idx = int(np.argmin(fit.importance[1:]))
    remaining = selected[:drop_idx] + selected[drop_idx + 1 :]
    return _fit_and_prune(
        patterns.without(drop_idx + 1),
        remaining,
        size,
        np.delete(fit.weights, drop_idx + 1),
    )


def _aggregate_by_candidates(
    examples: DataFrame, candidates: Sequence[Condition]
) -> DataFrame:
    """Aggregate examples that match the same candidates. ``holding`` lists the indices of those candidates."""
    indices = F.array(
        *(
            F.when(condition.holds(), idx).otherwise(-1)
            for idx, condition in enumerate(candidates)
        )
    )
    return _count_by(
        examples.withColumn("holding", F.array_remove(indices, -1)), "holding"
    )


def _count_by(examples: DataFrame, *keys: str) -> DataFrame:
    return examples.groupBy(*keys).agg(
        F.sum("examples").alias("examples"), F.sum("defaults").alias("defaults")
    )


def _to_arrays(counts_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in counts_df.toArrow().columns]


def _unpack_masks(masks: np.ndarray, num_conditions: int) -> np.ndarray:
    """Unpack bitmasks into a binary design matrix with a leading intercept column."""
    return np.c_[
        np.ones(len(masks), np.int64), masks[:, None] >> np.arange(num_conditions) & 1
    ]


def _to_scorecard(conditions: Sequence[Condition], fit: FitResult) -> Scorecard:
    intercept, *weights = fit.weights.tolist()
    return Scorecard(intercept, dict(zip(conditions, weights, strict=True)))


def _validate_condition_count(num_conditions: int) -> None:
    if not 1 <= num_conditions <= MAX_CONDITIONS:
        raise ValueError(
            f"a scorecard has 1 to {MAX_CONDITIONS} conditions, not {num_conditions}"
        )
