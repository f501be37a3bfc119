"""Publish audited data to production by overwriting vintage year partitions or upserting by key."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.rows import max_row_per_key
from loanbook.operators.skew import salted_join, profile_keys
from loanbook.quality.audits import lost_rows
from loanbook.schemas import LAYOUTS, Layout
from loanbook.session import run_concurrently
from loanbook.storage.scratch import materialize
from loanbook.storage.table import Table
from loanbook.storage.warehouse import Warehouse


@dataclass(frozen=True)
class AuditResult:
    """Counts of the production rows that publishing would lose, by layout and vintage year."""

    lost: dict[Layout, dict[int, int]]

    @property
    def passed(self) -> bool:
        return not any(self.lost.values())

    def lost_rows(self, layout: Layout) -> int:
        return sum(self.lost.get(layout, {}).values())

    def problems(self) -> list[str]:
        """Return a message for each audit failure that blocks publishing."""
        return [
            f"{year} would lose {count} {layout.name} row(s)"
            for layout, counts_by_year in self.lost.items()
            for year, count in sorted(counts_by_year.items())
        ]


def audit_years(
    warehouse: Warehouse, loaded_dfs: Mapping[Layout, DataFrame], years: Collection[int]
) -> AuditResult:
    """Count the production rows of the given years whose keys are missing from the newly loaded rows."""

    def count_lost_rows(layout: Layout) -> dict[int, int]:
        return dict(
            lost_rows(
                warehouse.production(layout).read(years),
                loaded_dfs[layout],
                layout,
                years,
            ).collect()
        )

    return AuditResult(
        dict(
            zip(
                loaded_dfs,
                run_concurrently(warehouse.spark, count_lost_rows, loaded_dfs),
                strict=True,
            )
        )
    )


def publish_years(
    warehouse: Warehouse,
    loaded_dfs: Mapping[Layout, DataFrame],
    years: Collection[int],
    change_id: str | None = None,
    clustered: bool = False,
) -> None:
    """Overwrite the given vintage year partitions in production with the loaded rows, without auditing them.

    Rows and months missing from the load are deleted, and a year with no loaded rows is left empty. Rows read
    from a warehouse's audit tables are already ``clustered`` by partition directory and need no shuffle.
    """

    def publish_layout(layout: Layout) -> None:
        warehouse.production(layout).replace_partitions(
            loaded_dfs[layout], years, change_id, clustered
        )

    run_concurrently(warehouse.spark, publish_layout, loaded_dfs)


def get_unpublished_layouts(warehouse: Warehouse, change_id: str) -> list[Layout]:
    """Return the layouts that a run has not published yet. A restarted run audits and publishes only these."""
    return [
        layout
        for layout in LAYOUTS
        if not warehouse.production(layout).has_applied(change_id)
    ]


def audit_and_publish(
    warehouse: Warehouse, loaded_dfs: Mapping[Layout, DataFrame], years: Collection[int]
) -> AuditResult:
    """Publish the given years to both tables if neither would lose rows. Otherwise leave production unchanged."""
    runs = warehouse.runs("-".join(["publish", *map(str, sorted(years))]))
    run = runs.unfinished() or runs.begin()
    pending_dfs = {
        layout: loaded_dfs[layout]
        for layout in get_unpublished_layouts(warehouse, run.name)
    }
    result = audit_years(warehouse, pending_dfs, years)
    if result.passed:
        publish_years(warehouse, pending_dfs, years, run.name)
    runs.finish(run)
    return result


def merge_corrections(
    production: Table, loaded_df: DataFrame, layout: Layout, years: Collection[int]
) -> list[int]:
    """Upsert the loaded rows of the given years by key, and return the vintage years that were rewritten.

    Unlike publishing, this keeps production rows missing from the load. Updates are deduplicated by latest load
    date, with ties broken by the greatest column values. Each replaces its key's rows across all year partitions.
    """
    value_cols = [name for name in layout.columns if name not in (*layout.key, "date")]
    candidates_df = loaded_df.where(F.col("year").isin(*years)).dropna(
        subset=list(layout.key)
    )
    updates_df = materialize(
        max_row_per_key(candidates_df, layout.key, ["date", *value_cols])
    )
    keys_df = updates_df.select(*layout.key)
    current_df = production.read()
    profile = profile_keys(current_df, layout.key)

    matched_df = salted_join(
        current_df.select("year", *layout.key),
        keys_df,
        layout.key,
        "left_semi",
        profile,
    )
    affected_years_df = (
        matched_df.select("year").union(updates_df.select("year")).distinct()
    )
    affected_years = sorted(row.year for row in affected_years_df.collect())
    unmatched_df = salted_join(
        current_df.where(F.col("year").isin(affected_years)),
        keys_df,
        layout.key,
        "left_anti",
        profile,
    )
    production.replace_partitions(unmatched_df.unionByName(updates_df), affected_years)
    return affected_years
