"""Tiled pairwise comparison within groups of any size. A task holds at most two blocks of a group at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.llm.frames import join_lookup
from loanbook.session import get_shuffle_partitions

_TILE_KEY = ["group", "low", "high"]
_TILES_PER_BATCH = 256


def assign_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Hash each ``node`` of a ``group`` into a block and replicate it to every tile that includes that block.

    ``load`` is the fraction of a block that a node occupies. A tile is keyed by its group and two blocks, ``low`` and
    ``high``. Any two members with different ``core`` values are compared in exactly one tile. If a group's largest
    core exceeds one block, it gets dedicated blocks, which are not paired with each other.
    """
    cores = members.groupBy("group", "core").agg(F.sum(load).alias("load"))
    main_core = F.max(F.when(F.col("load") > 1, F.struct("load", "core")))
    main_load = F.coalesce(main_core["load"], F.lit(0.0))
    num_main = F.col("settled")
    num_other = F.col("others")
    block_counts = F.ceil(main_load).alias("settled"), F.ceil(
        F.sum("load") - main_load
    ).alias("others")
    groups = cores.groupBy("group").agg(
        main_core["core"].alias("main"), *block_counts, F.count("*").alias("cores")
    )
    in_main = F.col("core").eqNullSafe(F.col("main"))
    id_hash = F.xxhash64("node")
    return (
        join_lookup(members, groups.where(F.col("cores") > 1), "group")
        .withColumn(
            "block",
            F.when(in_main, F.pmod(id_hash, num_main)).otherwise(
                num_main + F.pmod(id_hash, num_other)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.when(in_main, num_main).otherwise(0), num_main + num_other - 1
                )
            ),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*members.columns, "block", "low", "high")
    )


def assign_single_tile(members: DataFrame, block: Column) -> DataFrame:
    """Like `assign_tiles`, but shuffle-free, for members of a ``group`` that are known to fit in the given block."""
    return members.withColumns(
        dict.fromkeys(["block", "low", "high"], block.cast("bigint"))
    )


def assign_star_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Like `assign_tiles`, but pair each ``node`` only with the centre node, whose id is the ``group`` value."""
    groups = members.groupBy("group").agg(F.ceil(F.sum(load)).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks")
    all_blocks = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    leaves = join_lookup(members, groups, "group").select(
        "node", "group", block.alias("block"), block.alias("high")
    )
    centres = groups.select(
        F.col("group").alias("node"), "group", F.lit(-1), F.explode(all_blocks)
    )
    return leaves.union(centres).withColumns(
        {"low": F.lit(-1).cast("bigint"), "core": F.col("node")}
    )


def map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], list[np.ndarray]], fields: str
) -> DataFrame:
    """Apply ``func`` to each tile's rows, sorted by node. It must return one array per output field.

    Most tiles have only two or three rows, so they are batched for transfer between the JVM and Python.
    """
    schema = StructType.fromDDL(fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = map(func, _split_into_tiles(batches))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                [np.concatenate(arrays) for arrays in zip(*chunk, strict=True)],
                schema.names,
            )

    # A tile's cost is superlinear in its size, so fix the partition count to stop AQE from coalescing by input size.
    partitioned_df = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY
    )
    return partitioned_df.sortWithinPartitions(*_TILE_KEY, "node").mapInArrow(
        process_partition, schema
    )


def sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high blocks, and a boolean mask of the pairs to compare."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    cores = tile["core"].to_numpy()
    return (
        left,
        right,
        ((left[:, np.newaxis] < right) | (low != high))
        & (cores[left, np.newaxis] != cores[right]),
    )


def _split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_keys = np.stack([rows[name].to_numpy() for name in _TILE_KEY])
        starts = [
            0,
            *np.flatnonzero((tile_keys[:, 1:] != tile_keys[:, :-1]).any(axis=0)) + 1,
        ]
        for start, end in pairwise(starts):
            yield rows.slice(start, end - start)
        pending = [rows.slice(starts[-1])]
    yield from filter(len, pending)
