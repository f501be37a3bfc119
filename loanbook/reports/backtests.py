"""Scorecard monitoring: calibration, discrimination and population drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total, weighted_mean
from loanbook.models.predictions import Scoring
from loanbook.operators.rows import COPIES

# The probabilities of default at which a new risk band begins.
RISK_BAND_THRESHOLDS = (0.002, 0.005, 0.01, 0.02, 0.05, 0.1)
# Additive smoothing for the band counts, to avoid log(0) when a band is empty.
_SMOOTHING = 0.5


def risk_band(prediction: Column) -> Column:
    """Return the risk band index: the number of `RISK_BAND_THRESHOLDS` the prediction meets or exceeds."""
    return sum(
        (prediction >= threshold).cast("int") for threshold in RISK_BAND_THRESHOLDS
    )


def scorecard_calibration(scoring: Scoring) -> DataFrame:
    """Compute predicted and actual one-year default rates and the Brier score, per calendar year and risk band."""
    prediction = F.col("prediction")
    examples = F.col("examples")
    defaults = F.col("defaults")
    squared_error = defaults * F.pow(1 - prediction, 2) + (examples - defaults) * F.pow(
        prediction, 2
    )
    return (
        scoring.labelled()
        .groupBy(
            F.year("month_reporting").alias("report_year"),
            risk_band(prediction).alias("risk_band"),
        )
        .agg(
            F.sum(examples).alias("observations"),
            weighted_mean(prediction, examples).alias("mean_prediction"),
            (F.sum(defaults) / F.sum(examples)).alias("actual_rate"),
            (F.sum(squared_error) / F.sum(examples)).alias("brier_score"),
        )
    )


def scorecard_discrimination(scoring: Scoring) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic for each month.

    Both are derived from the counts of bad and good outcomes per distinct score. A scorecard with k conditions has
    at most 2^k scores, so this avoids pairwise loan comparisons and sorting each month's loans.
    """
    bads, goods = F.col("bads"), F.col("goods")
    score_counts = (
        scoring.labelled()
        .groupBy("month_reporting", "prediction")
        .agg(
            F.sum("defaults").alias("bads"),
            F.sum(F.col("examples") - F.col("defaults")).alias("goods"),
        )
        .withColumn("score", F.round("prediction", 9))
    )
    month_window = Window.partitionBy("month_reporting")
    cumulative_window = month_window.orderBy("score")
    tie_window = month_window.orderBy("score").rangeBetween(0, 0)
    bad_cdf, good_cdf = (
        F.try_divide(F.sum(n).over(cumulative_window), F.sum(n).over(month_window))
        for n in (bads, goods)
    )
    goods_ranked_below = (
        F.sum(goods).over(cumulative_window) - F.sum(goods).over(tie_window) / 2
    )
    return (
        score_counts.withColumns(
            {"outranked": goods_ranked_below, "gap": F.abs(bad_cdf - good_cdf)}
        )
        .groupBy("month_reporting")
        .agg(
            F.sum(bads).alias("bads"),
            F.sum(goods).alias("goods"),
            F.try_divide(weighted_mean(F.col("outranked"), bads), F.sum(goods)).alias(
                "auc"
            ),
            F.max("gap").alias("ks"),
        )
    )


def score_stability(scoring: Scoring) -> DataFrame:
    """Compute the population stability index (PSI) of each month's risk bands against the first scored year."""
    bands = range(len(RISK_BAND_THRESHOLDS) + 1)
    in_baseline = F.year("month_reporting") == scoring.since.year
    count_columns = [f"band_{band}" for band in bands]
    monthly_counts = (
        scoring.counted_predictions()
        .withColumn("band", risk_band(F.col("prediction")))
        .groupBy("month_reporting")
        .agg(
            *(
                total(F.when(F.col("band") == band, F.col(COPIES))).alias(
                    count_columns[band]
                )
                for band in bands
            )
        )
    )
    # An unpartitioned window is safe here because the input has only one row per month.
    global_window = Window.partitionBy()
    baseline_counts = [
        F.zeroifnull(F.sum(F.when(in_baseline, F.col(name))).over(global_window))
        for name in count_columns
    ]
    psi_terms = F.zip_with(
        _smoothed_proportions(F.array(*count_columns)),
        _smoothed_proportions(F.col("baseline")),
        lambda a, b: (a - b) * F.log(a / b),
    )
    return (
        monthly_counts.withColumn("baseline", F.array(*baseline_counts))
        .where(~in_baseline)
        .select(
            "month_reporting",
            sum(map(F.col, count_columns)).alias("observations"),
            _array_sum(psi_terms).alias("stability_index"),
        )
    )


def scorecard_contributions(scoring: Scoring) -> DataFrame:
    """Compute each scorecard condition's frequency and contribution to the mean log-odds, per month.

    The intercept and a month's ``mean_log_odds`` values sum to the mean log-odds of its predictions.
    """
    row_count = F.col(COPIES)
    terms = (
        F.struct(
            F.lit(term_index).alias("term"),
            F.lit(str(condition)).alias("condition"),
            F.lit(weight).alias("weight"),
            total(F.when(condition.holds(), row_count)).alias("observations"),
        )
        for term_index, (condition, weight) in enumerate(
            scoring.scorecard.weights.items(), 1
        )
    )
    share = F.col("observations") / F.col("scored")
    return (
        scoring.counted_features()
        .groupBy("month_reporting")
        .agg(F.sum(row_count).alias("scored"), F.array(*terms).alias("terms"))
        .select("month_reporting", "scored", F.inline("terms"))
        .withColumns({"share": share, "mean_log_odds": share * F.col("weight")})
        .drop("scored", "weight")
    )


def _smoothed_proportions(counts: Column) -> Column:
    smoothed_total = _array_sum(counts) + _SMOOTHING * F.size(counts)
    return F.transform(counts, lambda count: (count + _SMOOTHING) / smoothed_total)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
