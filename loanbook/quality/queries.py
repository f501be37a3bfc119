"""Query entry points that run the data quality checks against a data folder."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from loanbook.models.catalog import SharedScanModels
from loanbook.models.portfolio import Portfolio
from loanbook.quality import audits, changes, model_checks, profiles
from loanbook.quality.column_tests import count_failures, is_even, is_odd
from loanbook.schemas import ORIGINATION, PERFORMANCE
from loanbook.settings import PENDING_YEARS
from loanbook.sources.tables import (
    read_audit_tables,
    read_production_and_audit,
    read_production_tables,
    read_table,
)


def model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Count the failures for each of the 30 column tests on the models."""
    return model_checks.run_model_tests(
        SharedScanModels(*read_production_tables(spark, folder)).counted
    )


def origination_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the origination rows that fail each column test."""
    return model_checks.origination_test_failures(Portfolio(spark, folder).origination)


def parity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans with an odd term and loans with an even number of units, per vintage year."""
    tests = (is_even("loan_term"), is_odd("num_units"))
    return count_failures(Portfolio(spark, folder).origination, tests, by=["year"])


def code_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find undocumented values in the code columns of both staged tables."""
    portfolio = Portfolio(spark, folder)
    return profiles.unknown_codes(portfolio.origination, portfolio.performance)


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null and "not available" values per field and vintage year."""
    return profiles.missing_values(*read_production_tables(spark, folder))


def repeated_loan_months(spark: SparkSession, folder: str) -> DataFrame:
    """Find loan-months with multiple rows, whether exact duplicates or conflicting versions."""
    return profiles.repeated_loan_months(
        read_table(spark, folder, PERFORMANCE.production_table)
    )


def unmatched_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Find loans present in only one of the two production tables."""
    return profiles.unmatched_loans(*read_production_tables(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing months within loan histories."""
    return profiles.reporting_gaps(Portfolio(spark, folder).history)


def loss_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each reported loss against its recoveries, costs and balance."""
    return profiles.loss_reconciliation(Portfolio(spark, folder).performance)


def audit_lost_loans(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Count production loans missing from the new load, per vintage year."""
    return audits.lost_rows(
        *read_production_and_audit(spark, folder, ORIGINATION), ORIGINATION, years
    )


def audit_lost_loan_months(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Count production loan-months missing from the new load, per vintage year."""
    return audits.lost_rows(
        *read_production_and_audit(spark, folder, PERFORMANCE), PERFORMANCE, years
    )


def audit_month_counts(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Compare distinct loan counts per reporting month between production and the new load."""
    return audits.compare_monthly_loan_counts(
        *read_production_and_audit(spark, folder, PERFORMANCE), years
    )


def vintage_assertions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the named assertions for each vintage of the new load."""
    return audits.vintage_assertions(*read_audit_tables(spark, folder))


def release_corrections(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Return the loan-months that the new release added, removed or corrected."""
    return changes.release_corrections(
        *read_production_and_audit(spark, folder, PERFORMANCE), years
    )


def release_impact(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Compute how publishing the new load would change each month's principal, loan count and loss."""
    return changes.release_impact(
        *read_production_and_audit(spark, folder, PERFORMANCE), years
    )


def origination_field_changes(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Count the loans corrected by the new release, per origination field."""
    return changes.origination_field_changes(
        *read_production_and_audit(spark, folder, ORIGINATION), years
    )
