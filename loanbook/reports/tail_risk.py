"""Monte Carlo simulation of the current portfolio's one-year tail loss under a one-factor Gaussian copula.

A loan defaults if a weighted sum of a systematic and an idiosyncratic factor, both standard normal, falls below the
normal quantile of its probability of default (PD). Loans are independent given the systematic factor, so similar
loans are pooled and their defaults sampled as one binomial count. The cost scales with pools rather than loans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.models.predictions import Scoring
from loanbook.reports.losses import loan_exposures, measured_sales
from loanbook.session import get_shuffle_partitions
from loanbook.storage.scratch import materialize

# Log-scale bucket widths, which bound the relative differences in balance and default odds within a pool.
_BALANCE_STEP, _ODDS_STEP = 0.008, 0.01
# Number of equally likely systematic factor scenarios, and number of simulated years per scenario.
_ECONOMIES, _YEARS_EACH = 5_000, 20


def loss_quantiles(
    scoring: Scoring,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    correlation: float = 0.15,
) -> DataFrame:
    """Return quantiles of the defaulted balance and loss over the year following the latest scored month."""
    exposures = materialize(loan_exposures(scoring))
    latest_month = F.lit(exposures.agg(F.max("month_reporting")).first()[0]).cast(
        "date"
    )
    balance = F.col("current_actual_upb")
    probability = F.col("probability")
    log_odds = F.log(probability) - F.log1p(-probability)
    # Log odds are null for a PD of exactly 0 or 1, so the last key element distinguishes the two.
    pool_key = F.array(
        F.floor(F.log(balance) / _BALANCE_STEP),
        F.floor(log_odds / _ODDS_STEP),
        F.floor(probability),
    )
    pools = materialize(
        exposures.where(F.col("month_reporting") == latest_month)
        .groupBy(pool_key.alias("cell"))
        .agg(
            F.count("*").alias("loans"),
            F.sum(balance).alias("exposure"),
            F.avg(probability).alias("chance"),
        )
    )
    sales = measured_sales(scoring.history).where(
        F.col("month_reporting") <= latest_month
    )
    severity = F.lit(
        sales.agg(-F.sum("actual_loss") / F.sum("zero_bal_removal_upb")).first()[0]
    ).cast("double")
    loan_count, total_exposure = pools.agg(F.sum("loans"), F.sum("exposure")).first()

    trials = _simulate_defaulted_balances(pools, correlation).agg(
        F.sort_array(F.collect_list("defaulted")).alias("sorted")
    )
    default_upb = F.try_element_at(
        "sorted", F.col("per_mille") * (_ECONOMIES * _YEARS_EACH // 1000)
    )
    return (
        trials.where(F.size("sorted") > 0)
        .withColumn("per_mille", F.explode(F.lit(list(per_mille))))
        .select(
            "per_mille",
            latest_month.alias("month_reporting"),
            F.lit(loan_count).cast("bigint").alias("loans"),
            F.lit(total_exposure).cast("double").alias("exposure"),
            severity.alias("severity"),
            default_upb.alias("default_upb"),
            (default_upb * severity).alias("loss"),
        )
    )


def _simulate_defaulted_balances(pools: DataFrame, correlation: float) -> DataFrame:
    """Simulate the ``defaulted`` balance for a fixed number of one-year trials, seeding each pool separately."""

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normal = NormalDist()
        default_upb = np.zeros((_ECONOMIES, _YEARS_EACH))
        has_pools = False
        factors = np.array(
            [normal.inv_cdf((i + 0.5) / _ECONOMIES) for i in range(_ECONOMIES)]
        )
        grid = np.linspace(-9, 9, 18_001)
        cdf = np.array([normal.cdf(point) for point in grid])
        for pool in (pool for batch in batches for pool in batch.to_pylist()):
            threshold = normal.inv_cdf(min(max(pool["chance"], 1e-300), 1 - 1e-16))
            cond_pds = np.interp(
                (threshold - math.sqrt(correlation) * factors)
                / math.sqrt(1 - correlation),
                grid,
                cdf,
            )
            rng = np.random.default_rng(pool["seed"] % 2**64)
            default_counts = rng.binomial(
                pool["loans"], cond_pds[:, np.newaxis], default_upb.shape
            )
            default_upb = default_upb + default_counts * (
                pool["exposure"] / pool["loans"]
            )
            has_pools = True
        if has_pools:
            yield pa.record_batch(
                {"year": np.arange(default_upb.size), "defaulted": default_upb.ravel()}
            )

    seeded = pools.withColumn("seed", F.xxhash64("cell")).repartition(
        get_shuffle_partitions(pools.sparkSession), "seed"
    )
    partial_sums = seeded.mapInArrow(
        simulate_partition, "year bigint, defaulted double"
    )
    return partial_sums.groupBy("year").agg(F.sum("defaulted").alias("defaulted"))
