"""Hierarchy traversal: resolve child-to-parent chains of any length to their roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.rows import union_all
from loanbook.operators.skew import salted_join, profile_keys
from loanbook.storage.scratch import materialize

ORIGIN = "origin"
UNKNOWN_PARENT = "unknown_parent"
CYCLE = "cycle"


def trace_to_roots(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``root``, ``depth`` and ``ending``, given rows of a unique ``node`` and its ``parent``.

    A path terminates at a node with no parent (`ORIGIN`) or one whose parent is not in the input
    (`UNKNOWN_PARENT`). A path that enters a `CYCLE` has a null root and depth.

    Uses pointer jumping: each iteration joins every unresolved path to the path starting at its next ancestor.
    This doubles its length, so a chain of n nodes takes about log2(n) joins. If an iteration resolves no paths,
    all remaining paths lead into cycles.
    """
    initial_df = materialize(
        edges_df.select(
            "node",
            F.col("node").alias("root"),
            F.lit(0).cast("bigint").alias("depth"),
            "parent",
            F.when(F.col("parent").isNull(), ORIGIN).alias("ending"),
        )
    )
    ending = F.col("ending")
    resolved_dfs = []
    paths_df = initial_df
    prev_unresolved_count = None
    while True:
        resolved_dfs.append(paths_df.where(ending.isNotNull()))
        unresolved_df = paths_df.where(ending.isNull())
        profile = profile_keys(unresolved_df, ["parent"])
        if profile.rows in (0, prev_unresolved_count):
            break
        prev_unresolved_count = profile.rows
        parent_paths_df = union_all([*resolved_dfs, unresolved_df]).select(
            F.col("node").alias("parent"),
            F.struct("root", "depth", "parent", "ending").alias("onward"),
        )
        paths_df = materialize(
            _extend_paths(
                salted_join(unresolved_df, parent_paths_df, ["parent"], "left", profile)
            )
        )
    cycles_df = unresolved_df.select("node", F.lit(CYCLE).alias("ending"))
    return union_all([*resolved_dfs, cycles_df]).select(
        "node", "root", "depth", "ending"
    )


def _extend_paths(joined_df: DataFrame) -> DataFrame:
    parent_path = F.col("onward")
    return joined_df.select(
        "node",
        F.coalesce(parent_path["root"], F.col("root")).alias("root"),
        (F.col("depth") + F.coalesce(parent_path["depth"] + 1, F.lit(0))).alias(
            "depth"
        ),
        parent_path["parent"].alias("parent"),
        F.when(parent_path.isNull(), UNKNOWN_PARENT)
        .otherwise(parent_path["ending"])
        .alias("ending"),
    )
