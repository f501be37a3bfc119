"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

The dimensions are split into m slices. Within each task, every slice produces a list of partial scores per query.

1. Take the top entries of each local list. Their k-th best total score is a lower bound for the final results.
2. Broadcast the lower bounds. A total can reach its bound only if some partial score reaches 1/m of it, so only
   entries at or above that uniform threshold need to be considered.
3. Compute exact integer scores for those entries, in the task that holds the vector, and rank the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.frames import with_offsets
from loanbook.llm.ragged import concat_ranges
from loanbook.session import get_shuffle_partitions
from loanbook.storage.scratch import materialize, scratch_folder

_ENTRIES_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
# Per-task limits: queries and candidates per tile of partial scores, and entries per exact-scoring batch.
_TILE_QUERIES = 256
_TILE_ROWS = 4096
_RESOLVED_TOGETHER = 4096
_NO_CUTOFF = -(2.0**64)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x) for each ``embedding``.

    Rows are dropped if the embedding is null or contains a null or non-finite component.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    slices: int = 2,
    block_values: int = 4 << 20,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Self-matches by id are excluded, and ties go to the smaller
    id. Candidates are not shuffled. Queries are broadcast in blocks of ``block_values`` components, with two
    scans of the candidates per block.

    Rows with a null id, vector or component are skipped, and shorter vectors are zero-padded. Queries are
    deduplicated; duplicate candidates are ranked separately. Other columns are ignored. A vector whose norm exceeds
    2^31 fails the job, since its scores could overflow 64 bits.
    """
    spark = candidates.sparkSession
    query_df = materialize(_filter_valid_vectors(queries).distinct())
    num_queries, dimensions = query_df.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    queries_per_block = max(1, block_values // dimensions)
    indexed_df = with_offsets(
        query_df.withColumn("all", F.lit(True)),
        F.lit(1),
        "all",
        query_df.columns,
        get_shuffle_partitions(spark),
    )
    indexed_df = materialize(indexed_df)
    output_dir = scratch_folder(spark, "top-k")
    for start in range(0, num_queries, queries_per_block):
        block = indexed_df.where(
            F.col("offset").between(start, start + queries_per_block - 1)
        ).toArrow()
        _search_block(
            _Vectors.of(block, dimensions),
            _filter_valid_vectors(candidates),
            k,
            slices,
            output_dir.uri,
        )
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_dir.uri)


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> _Vectors:
        """Build a zero-padded matrix. Components beyond the query dimensions are dropped, as they add zero to a score."""
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        values = np.zeros((len(vectors), dimensions), np.int64)
        values[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()[
            concat_ranges(0, lengths) < dimensions
        ]
        if (np.linalg.norm(values, axis=1) > 2.0**31).any():
            raise OverflowError(
                "a vector is too long for exact 64-bit scores; quantize with a smaller scale"
            )
        return cls(table["vec_id"].to_numpy(), values)


def _search_block(
    queries: _Vectors, candidates: DataFrame, k: int, slices: int, output_path: str
) -> None:
    """Run the three phases for one block of queries and append the results to ``output_path``."""
    sc = candidates.sparkSession.sparkContext
    broadcast_queries = sc.broadcast(tuple(queries))

    def is_local_top_k(
        scores: np.ndarray, _query_indices: np.ndarray, _error_bound: np.ndarray
    ) -> np.ndarray:
        kth = max(scores.shape[1] - k, 0)
        return scores >= np.partition(scores, kth, axis=1)[:, kth, None]

    kth_best = (
        _rank_candidates(candidates, broadcast_queries, is_local_top_k, k, slices)
        .where(F.col("rank") == k)
        .toArrow()
    )
    lower_bounds = np.full(len(queries.ids), _NO_CUTOFF)
    lower_bounds[kth_best["query"].to_numpy()] = kth_best["score"].to_numpy()
    thresholds = sc.broadcast((lower_bounds - 1e-15 * np.abs(lower_bounds)) / slices)

    def meets_threshold(
        scores: np.ndarray, query_indices: np.ndarray, error_bound: np.ndarray
    ) -> np.ndarray:
        return scores >= (thresholds.value[query_indices] - error_bound)[:, None]

    top_k = _rank_candidates(candidates, broadcast_queries, meets_threshold, k, slices)
    top_k.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(
        output_path
    )
    broadcast_queries.destroy()
    thresholds.destroy()


def _rank_candidates(
    candidates: DataFrame,
    broadcast_queries: Broadcast,
    predicate: Callable,
    k: int,
    slices: int,
) -> DataFrame:
    """Return the top k per query by exact score, among the entries that satisfy ``predicate`` in any slice."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _Vectors(*broadcast_queries.value)
        tiles = np.split(
            np.arange(len(queries.ids)),
            range(_TILE_QUERIES, len(queries.ids), _TILE_QUERIES),
        )
        top_k = [np.empty((3, 0), np.int64) for _ in tiles]
        for batch in batches:
            for start in range(0, len(batch), _TILE_ROWS):
                vectors = _Vectors.of(
                    pa.table(batch.slice(start, _TILE_ROWS)), queries.values.shape[1]
                )
                for tile_idx, tile in enumerate(tiles):
                    entries = _compute_exact_scores(
                        queries,
                        vectors,
                        *_select_entries(queries, tile, vectors, predicate, slices),
                    )
                    top_k[tile_idx] = _top_k_per_query(
                        np.hstack([top_k[tile_idx], entries]), k
                    )
        query_idx, vec_id, score = np.hstack(top_k)
        yield pa.record_batch(
            {
                "query": query_idx,
                "query_id": queries.ids[query_idx],
                "vec_id": vec_id,
                "score": score,
            }
        )

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.mapInArrow(search_partition, _ENTRIES_SCHEMA)
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
    )


def _select_entries(
    queries: _Vectors,
    query_indices: np.ndarray,
    candidates: _Vectors,
    predicate: Callable,
    slices: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score each slice in floating point with bounded error, and return the matching query and candidate indices."""
    left = queries.values[query_indices].astype(float)
    right = candidates.values.astype(float)
    error_bound = (
        left.shape[1]
        * np.finfo(float).eps
        * np.linalg.norm(left, axis=1)
        * np.linalg.norm(right, axis=1).max()
    )
    is_self_match = queries.ids[query_indices, None] == candidates.ids
    is_selected = np.zeros_like(is_self_match)
    for slice_dims in np.array_split(np.arange(left.shape[1]), slices):
        scores = left[:, slice_dims] @ right[:, slice_dims].T
        scores[is_self_match] = -np.inf
        is_selected |= predicate(scores, query_indices, error_bound)
    local_query_idx, candidate_idx = np.nonzero(is_selected & ~is_self_match)
    return query_indices[local_query_idx], candidate_idx


def _compute_exact_scores(
    queries: _Vectors,
    candidates: _Vectors,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Return a 3 x n array of query indices, candidate ids and exact scores for the given pairs."""
    scores = np.empty(len(query_idx), np.int64)
    for start in range(0, len(query_idx), _RESOLVED_TOGETHER):
        batch = slice(start, start + _RESOLVED_TOGETHER)
        scores[batch] = np.einsum(
            "ed,ed->e",
            queries.values[query_idx[batch]],
            candidates.values[candidate_idx[batch]],
        )
    return np.stack([query_idx, candidates.ids[candidate_idx], scores])


def _top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    query_idx, vec_id, score = entries
    entries = entries[:, np.lexsort([vec_id, -score, query_idx])]
    return entries[
        :, np.arange(len(query_idx)) - np.searchsorted(entries[0], entries[0]) < k
    ]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return df.where(is_valid).select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
