"""Data quality checks on a new load in the audit tables, run before it is published."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.months import month_index_of_text
from loanbook.operators.rows import union_all
from loanbook.operators.skew import KeyPart, salted_join, profile_keys
from loanbook.quality.gates import require_all_true, require_no_rows
from loanbook.schemas import Layout

_MONTHS_PER_WORD = 64
_WORD_KEY = ("loan_num", "_period", "_other_text")


def lost_rows(
    production: DataFrame, audit: DataFrame, layout: Layout, years: Collection[int]
) -> DataFrame:
    """Count production rows whose key is missing from the audit table, per vintage year; empty if none are missing.

    A key can match in any year of the audit table. Null keys never match and always count as lost.
    To reduce shuffle size, each loan's loaded months are packed into 64-bit bitmaps that production rows are
    checked against.
    """
    production_keys = _encode_keys_as_bits(
        production.where(F.col("year").isin(*years)), layout, "year"
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))
    bitmaps = (
        _encode_keys_as_bits(audit, layout)
        .groupBy(*_WORD_KEY)
        .agg(F.bit_or(bit_mask).alias("_word"))
    )
    profile = profile_keys(production_keys, _WORD_KEY)

    def join_bitmaps(part: KeyPart) -> DataFrame:
        if part.is_hot:
            return salted_join(
                part.of(production_keys), part.of(bitmaps), _WORD_KEY, "left", profile
            )
        return part.gathered(part.of(production_keys)).join(
            part.of(bitmaps).hint("shuffle_hash"), list(_WORD_KEY), "left"
        )

    missing_rows = profile.by_part(join_bitmaps).where(
        ~F.getbit("_word", "_bit").eqNullSafe(1)
    )
    return missing_rows.groupBy("year").agg(F.count("*").alias("num_exceptions"))


def require_no_lost_rows(
    production: DataFrame, audit: DataFrame, layout: Layout, years: Collection[int]
) -> None:
    """Raise `QualityError` with the counts per year if `lost_rows` finds any missing rows."""
    require_no_rows(
        lost_rows(production, audit, layout, years),
        f"the check for lost {layout.name} rows",
    )


def compare_monthly_loan_counts(
    production: DataFrame, audit: DataFrame, years: Collection[int]
) -> DataFrame:
    """Compare both performance tables' distinct loan counts per vintage year and raw month to find decreases."""
    sources = {"production_loans": production, "audit_loans": audit}
    combined = union_all(
        df.select(
            "year",
            "month_reporting",
            "loan_num",
            F.col("loan_num").isNotNull().alias(name),
        )
        for name, df in sources.items()
    )
    return (
        combined.where(
            F.col("year").isin(*years) & F.col("month_reporting").isNotNull()
        )
        .groupBy("year", "month_reporting", "loan_num")
        .agg(*(F.bool_or(name).alias(name) for name in sources))
        .groupBy("year", "month_reporting")
        .agg(*(F.count_if(name).alias(name) for name in sources))
        .withColumn("passed", F.col("audit_loans") >= F.col("production_loans"))
    )


def vintage_assertions(origination: DataFrame, performance: DataFrame) -> DataFrame:
    """Check that each loaded vintage has both files, no null keys and exactly one origination row per loan."""
    loan_key = ["year", "quarter", "loan_num"]
    combined = union_all(
        [
            origination.select(*loan_key, F.lit(True).alias("originated")),
            performance.select(
                *loan_key, F.col("month_reporting").isNotNull().alias("dated")
            ),
        ]
    )
    loans = combined.groupBy(*loan_key).agg(
        F.count("originated").alias("originations"),
        F.count("dated").alias("reports"),
        F.count_if(~F.col("dated")).alias("undated"),
    )
    loan_num_is_null = F.col("loan_num").isNull()
    origination_count = F.col("originations")
    conditions = {
        "has_both": (F.sum(origination_count) > 0) & (F.sum("reports") > 0),
        "keys_filled": F.bool_and(~loan_num_is_null & (F.col("undated") == 0)),
        "loans_unique": F.bool_and(loan_num_is_null | (origination_count <= 1)),
        "loans_known": F.bool_and(loan_num_is_null | (origination_count >= 1)),
    }
    vintages = loans.groupBy("year", "quarter").agg(
        *(condition.alias(name) for name, condition in conditions.items())
    )
    return vintages.withColumn("passed", F.least(*conditions))


def require_valid_vintages(origination: DataFrame, performance: DataFrame) -> None:
    """Raise `QualityError` if no data was loaded or any check in `vintage_assertions` fails."""
    require_all_true(
        vintage_assertions(origination, performance),
        "the assertions on loaded vintages",
    )


def _encode_keys_as_bits(df: DataFrame, layout: Layout, *extra_cols: str) -> DataFrame:
    """Encode each row's key as `_WORD_KEY` and a ``_bit`` position. Each invalid month string gets its own bitmap."""
    raw_month = (
        F.col("month_reporting") if "month_reporting" in layout.key else F.lit("")
    )
    month_index = F.col("_month")
    return df.withColumn("_month", F.zeroifnull(month_index_of_text(raw_month))).select(
        *extra_cols,
        "loan_num",
        (month_index - month_index % _MONTHS_PER_WORD).alias("_period"),
        F.when(month_index > 0, "").otherwise(raw_month).alias("_other_text"),
        (month_index % _MONTHS_PER_WORD).alias("_bit"),
    )
