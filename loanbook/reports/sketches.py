"""Approximate metrics from fixed-size sketches, using one scan and a shuffle size independent of the loan count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.models.history import LoanHistory, default_flag

# A sketch keeps the 2^14 smallest hashes. Counts are exact up to that size, with a 0.8% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 14
# Limits the relative rank error of a quantile to 0.1%.
_QUANTILE_ACCURACY = 1_000

QUANTILE_MEASURES = ("current_actual_upb", "current_int_rate", "eltv")


def approx_loan_counts(history: LoanHistory) -> DataFrame:
    """Estimate distinct counts of loans and defaulted loans per month, per calendar year and overall.

    Yearly and overall counts come from unions of the monthly sketches. Theta sketches are used because their union
    depends only on the set of loans, not on duplicates, order or partitioning.
    """
    loan_hash = F.xxhash64("loan_num")
    month = F.col("month_reporting")
    inputs = {
        "loans": loan_hash,
        "defaulted_loans": F.when(default_flag() == 1, loan_hash),
    }
    periods = F.array(
        F.date_format(month, "yyyy-MM"), F.date_format(month, "yyyy"), F.lit("all")
    )
    return (
        history.rows.groupBy(month)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(column, _SKETCH_LG_NOM_ENTRIES).alias(name)
                for name, column in inputs.items()
            ),
        )
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _SKETCH_LG_NOM_ENTRIES)
                ).alias(name)
                for name in inputs
            ),
        )
    )


def approx_balance_quantiles(
    performance: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate monthly percentiles of balance, interest rate and current loan-to-value for open loans."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("observations"),
            F.percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias("estimate"),
            F.lit(list(percentiles)).alias("pct"),
        )
        for name in QUANTILE_MEASURES
    )
    return (
        performance.where(
            F.col("month_reporting").isNotNull() & F.col("zero_balance_code").isNull()
        )
        .groupBy("month_reporting")
        .agg(F.array(*summaries).alias("summaries"))
        .select("month_reporting", F.inline("summaries"))
        .select(
            "month_reporting",
            "measure",
            "observations",
            F.inline(F.arrays_zip("pct", "estimate")),
        )
        .select("month_reporting", "measure", "pct", "observations", "estimate")
    )
