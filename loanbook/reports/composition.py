"""Portfolio composition reports: originations by vintage, and balances by segment and servicer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total, weighted_mean
from loanbook.models.history import LoanHistory, loan_master
from loanbook.operators.chains import UNKNOWN_PARENT, trace_to_roots
from loanbook.operators.median import aggregate_with_median
from loanbook.storage.scratch import materialize

SEGMENT_DIMENSIONS = (
    "property_state",
    "loan_purpose",
    "occupancy_status",
    "property_type",
    "channel",
    "first_time_home_buyer_flag",
)
_WEIGHTED_AVERAGE_COLUMNS = {
    "weighted_rate": "int_rate",
    "weighted_score": "credit_score",
    "weighted_ltv": "ltv",
    "weighted_dti": "dti",
}


def origination_profile(origination: DataFrame) -> DataFrame:
    """Summarize origination volume and balance-weighted credit quality per vintage quarter, per year and overall."""
    upb = F.col("upb")
    year = F.col("year").cast("string")
    periods = F.array(
        F.concat_ws("Q", year, F.col("quarter").cast("string")), year, F.lit("all")
    )
    loans = materialize(
        loan_master(
            origination, "year", "quarter", "upb", *_WEIGHTED_AVERAGE_COLUMNS.values()
        ).where(upb > 0)
    )
    return aggregate_with_median(
        loans.withColumn("period", F.explode(periods)),
        ["period"],
        "upb",
        "median_upb",
        F.count("*").alias("loans"),
        F.sum(upb).alias("total_upb"),
        *(
            weighted_mean(F.col(source), upb).alias(name)
            for name, source in _WEIGHTED_AVERAGE_COLUMNS.items()
        ),
    ).select("period", "loans", "total_upb", "median_upb", *_WEIGHTED_AVERAGE_COLUMNS)


def segment_metrics(
    history: LoanHistory,
    origination: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Compute monthly loan count, balance, loss and default rate by each origination attribute.

    Loans with a null attribute or no origination row are assigned to the ``unknown`` segment, so that every
    dimension sums to the portfolio total.
    """
    measures = ["current_actual_upb", "actual_loss", "curr_default"]
    return (
        history.panel(*measures)
        .join(loan_master(origination, *dimensions), "loan_num", "left")
        .fillna("unknown", list(dimensions))
        .unpivot(
            ["month_reporting", *measures], list(dimensions), "dimension", "segment"
        )
        .groupBy("month_reporting", "dimension", "segment")
        .agg(
            F.count("*").alias("loans"),
            total("current_actual_upb").alias("total_upb"),
            total("actual_loss").alias("total_loss"),
            F.avg("curr_default").alias("default_rate"),
        )
    )


def servicer_ranking(
    history: LoanHistory, origination: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each month's top servicers by unpaid principal. Names are trimmed and matched case-insensitively."""
    normalized_name = F.nullif(F.trim(F.upper("servicer_name")), F.lit(""))
    servicers = loan_master(origination, "servicer_name").select(
        "loan_num", normalized_name.alias("servicer")
    )
    # Materialized because it is read twice: the monthly total is an aggregate and the ranking a top-k, so that
    # neither shuffles all of a month's servicers into one partition.
    servicer_totals = materialize(
        history.panel("current_actual_upb", "curr_default")
        .where(F.col("current_actual_upb") > 0)
        .join(servicers, "loan_num", "left")
        .fillna({"servicer": "UNKNOWN"})
        .groupBy("month_reporting", "servicer")
        .agg(
            F.count("*").alias("loans"),
            F.round(F.sum("current_actual_upb"), 2).alias("total_upb"),
            F.avg("curr_default").alias("default_rate"),
        )
    )
    market_totals = servicer_totals.groupBy("month_reporting").agg(
        F.sum("total_upb").alias("market_upb")
    )
    rank = F.row_number().over(
        Window.partitionBy("month_reporting").orderBy(F.desc("total_upb"), "servicer")
    )
    share = F.try_divide("total_upb", "market_upb").alias("upb_share")
    return (
        servicer_totals.withColumn("servicer_rank", rank)
        .where(F.col("servicer_rank") <= top_n)
        .join(market_totals, "month_reporting")
        .select(
            "month_reporting",
            "servicer_rank",
            "servicer",
            "loans",
            "total_upb",
            share,
            "default_rate",
        )
    )


def refinance_chains(origination: DataFrame) -> DataFrame:
    """Trace each loan's refinance chain back to its root, the earliest loan on record."""
    edges = loan_master(origination, "pre_ref_loan_num").toDF("node", "parent")
    return (
        trace_to_roots(edges)
        .replace(UNKNOWN_PARENT, "unknown_loan", subset=["ending"])
        .withColumn("depth", F.col("depth").cast("int"))
        .toDF("loan_num", "root_loan_num", "depth", "chain_end")
    )
