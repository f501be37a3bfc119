"""Jaccard similarity self-join on word shingles, using MinHash LSH and Bayesian candidate pruning.

1. Collapse exact duplicates into a single node with a row count.
2. Assign nodes that match on a band of their MinHash signatures to the same LSH bucket.
3. Compare the nodes of oversized buckets with one central text. Those similar enough form its core. Jaccard distance
   is a metric, so they all link to each other, and a large group of near-duplicates costs one comparison per member.
4. Compare the signatures of all other pairs in a bucket incrementally, pruning a pair once it is too unlikely to
   reach the threshold.
5. Verify the remaining candidates by exact similarity. Sparse candidates are listed as pairs. Dense ones are never
   enumerated: they are merged into neighbourhoods, whose similarities are computed by matrix multiplication.
6. Emit only link counts and spanning edges, whose connected components are the duplicate classes.

Buckets and neighbourhoods of any size are split into blocks. A task processes one tile (a pair of blocks) at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components, spanning_stars
from loanbook.llm.frames import join_lookup, map_texts
from loanbook.llm.shingles import (
    min_matches_by_step,
    prune_candidate_pairs,
    minhash_signatures,
    jaccard_similarities,
)
from loanbook.llm.tiles import (
    assign_single_tile,
    map_tiles,
    assign_star_tiles,
    assign_tiles,
    sides,
)
from loanbook.llm.words import as_bytes
from loanbook.operators.skew import broadcast_if_small
from loanbook.storage.scratch import materialize

# A band is four 16-bit MinHash values, so it can be read as one 64-bit integer.
_BAND_VALUES, _BAND_BYTES = 4, 8
# A node with more candidates than this in one tile after pruning is assigned to a neighbourhood.
_MOST_LISTED = 4
_PRUNE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    There are no false positives. At a similarity of exactly 0.8, the false negative rate is 5e-8 for LSH with 32
    ``bands`` and about ``tolerance`` for pruning; lower thresholds need more bands. A block holds about
    ``block_signatures`` signatures, or ``block_texts`` texts totalling ``block_bytes``. These limits bound task memory
    and do not affect results.

    Matching ignores ASCII case and the type of whitespace. A text shorter than a shingle links only to texts with the
    same words, and null and blank texts link to each other. Duplicate rows count as ordinary exact duplicates, and
    rows with a null id are included. Other columns, regardless of name, are ignored by `classes` and preserved by
    `deduplicate`.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    tolerance: float = 1e-7
    block_signatures: int = 2048
    block_texts: int = 512
    block_bytes: int = 4 << 20

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` (to other rows) for each row of ``docs``.

        A class is a connected component of linked rows, identified by its minimum id.
        """
        rows, nodes = self._join(docs, core_similarity=(1 + self.threshold) / 2 + 1e-12)
        return join_lookup(rows, nodes, "digest").select(
            "doc_id", "class_id", "class_size", "n_links"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row of ``docs`` with the lowest id in each class, breaking ties by the lowest text hash."""
        # Link counts are not needed here, so a core only has to be connected.
        _, nodes = self._join(docs, core_similarity=self.threshold)
        representatives = materialize(nodes.where("is_first").select(_node_key()))
        return _fetch_node_content(docs, representatives, F.struct("*")).select("row.*")

    def _join(
        self, docs: DataFrame, core_similarity: float
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``doc_id`` and ``digest`` of each row, and the class and link count of each digest."""
        sketch_fn = partial(
            _compute_signatures, width=self.width, hashes=self.bands * _BAND_VALUES
        )
        sketch = map_texts(
            sketch_fn, "signature binary, bytes bigint", piece_bytes=1 << 19
        ).alias("sketch")
        rows = materialize(
            docs.select("doc_id", _digest(), sketch).select(
                "doc_id", "digest", "sketch.*"
            )
        )
        nodes = materialize(
            rows.groupBy("digest", "signature", "bytes")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        buckets = self._shared_buckets(nodes)
        cores = materialize(self._cores(docs, nodes, buckets, core_similarity))
        candidates = materialize(self._survivors(nodes, buckets, cores))
        verified = materialize(
            self._verify(docs, nodes, self._tiles_of(candidates, nodes, cores))
        )
        return rows.select("doc_id", "digest"), _with_classes(nodes, cores, verified)

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return ``node``, ``band``, bucket key (``group``) and size (``count``) for members of multi-node buckets."""
        band = F.explode(F.sequence(F.lit(0), F.lit(self.bands - 1))).alias("band")
        bucket = F.xxhash64(
            "band",
            F.substring("signature", F.col("band") * _BAND_BYTES + 1, _BAND_BYTES),
        )
        assignments = nodes.select("node", "signature", band).select(
            "node", "band", bucket.alias("group")
        )
        bucket_sizes = materialize(
            assignments.groupBy("group").count().where(F.col("count") > 1)
        )
        return materialize(
            assignments.join(
                broadcast_if_small(bucket_sizes, bucket_sizes.count()), "group"
            )
        )

    def _cores(
        self, docs: DataFrame, nodes: DataFrame, buckets: DataFrame, similarity: float
    ) -> DataFrame:
        """Map each ``node`` in oversized buckets to its ``core``, the most central node across those buckets.

        Nodes whose similarity to that central node is below ``similarity`` are omitted.
        """
        oversized = buckets.where(F.col("count") > self.block_texts)
        centrality = F.struct(
            F.sum("count").over(Window.partitionBy("node")).alias("company"), "node"
        )
        centres = (
            oversized.withColumn("central", centrality)
            .groupBy("group")
            .agg(F.max("central").alias("leader"))
        )
        members = (
            join_lookup(oversized, centres, "group")
            .groupBy("node")
            .agg(F.max("leader")["node"].alias("group"))
        )
        members = members.where(F.col("node") != F.col("group")).join(
            nodes.select("node", "bytes"), "node"
        )
        tiles = _with_texts(
            assign_star_tiles(materialize(members), self._text_load()), docs, nodes
        )
        return map_tiles(
            tiles,
            partial(_core_tile, width=self.width, least=similarity),
            "node bigint, core bigint",
        )

    def _survivors(
        self, nodes: DataFrame, buckets: DataFrame, cores: DataFrame
    ) -> DataFrame:
        """Return edges from ``node`` to ``other``: candidate pairs to verify or, if ``dense``, their spanning edges."""
        fits_in_block = F.col("count") <= self.block_signatures
        split = assign_tiles(
            _with_core(buckets.where(~fits_in_block), cores),
            F.lit(1 / self.block_signatures),
        ).drop("core")
        tiles = assign_single_tile(buckets.where(fits_in_block), F.lit(0)).unionByName(
            split
        )
        tiles = tiles.join(_with_core(nodes.select("node", "signature"), cores), "node")
        min_matches = min_matches_by_step(
            self.bands * _BAND_VALUES, self.threshold, self.tolerance
        )
        return map_tiles(
            tiles,
            partial(_prune_tile, needed=min_matches),
            "node bigint, other bigint, dense boolean",
        )

    def _tiles_of(
        self, candidates: DataFrame, nodes: DataFrame, cores: DataFrame
    ) -> DataFrame:
        """Build tiles for the neighbourhoods, plus one for each sparse pair not already covered by a neighbourhood."""
        neighbours = connected_components(candidates.where("dense")).withColumnRenamed(
            "component", "group"
        )
        members = _with_core(
            neighbours.join(nodes.select("node", "bytes"), "node"), cores
        )
        pairs = (
            candidates.where(~F.col("dense"))
            .join(neighbours.toDF("other", "group_of_other"), "other", "left")
            .join(neighbours, "node", "left")
            .where(F.coalesce(F.col("group") != F.col("group_of_other"), F.lit(True)))
            .select(
                F.col("node").alias("group"),
                "other",
                F.explode(F.array("node", "other")).alias("node"),
            )
            .withColumn("core", F.col("node"))
        )
        # Negative block ids cannot collide with those of a neighbourhood.
        pair_tiles = assign_single_tile(pairs, -1 - F.col("other")).drop("other")
        return (
            assign_tiles(members, self._text_load())
            .drop("bytes")
            .unionByName(pair_tiles)
        )

    def _verify(self, docs: DataFrame, nodes: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return, per tile and linked ``node``, its linked row count (``links``) and an ``other`` node in its class."""
        verify = partial(_verify_tile, width=self.width, threshold=self.threshold)
        return map_tiles(
            _with_texts(tiles, docs, nodes),
            verify,
            "node bigint, other bigint, links bigint",
        )

    def _text_load(self) -> Column:
        return F.greatest(
            F.lit(1 / self.block_texts), F.col("bytes") / self.block_bytes
        )


def _compute_signatures(texts: list[bytes], width: int, hashes: int) -> dict[str, list]:
    return {
        "signature": [
            row.tobytes() for row in minhash_signatures(texts, width, hashes)
        ],
        "bytes": list(map(len, texts)),
    }


def _core_tile(tile: pa.RecordBatch, width: int, least: float) -> list[np.ndarray]:
    """Compute the output of `JaccardJoin._cores` for one central node and a block of other nodes."""
    nodes, (centre, others, _) = tile["node"].to_numpy(), sides(tile)
    members = others[
        jaccard_similarities(as_bytes(tile["text"]), width, centre, others)[0] >= least
    ]
    return [nodes[members], np.repeat(nodes[centre], len(members))]


def _prune_tile(tile: pa.RecordBatch, needed: dict[int, int]) -> list[np.ndarray]:
    """Compute the output of `JaccardJoin._survivors` for one tile of a bucket."""
    nodes = tile["node"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), "<u2").reshape(
        len(nodes), -1
    )
    earlier_bands = signatures.view("<u8")[:, : tile["band"][0].as_py()]
    left, right, pair_mask = sides(tile)
    chunks = [np.empty((2, 0), np.int64)]

    if len(nodes) > 2 * _MOST_LISTED:
        # The candidates of a high-degree node all join its neighbourhood, so pairs among them can skip pruning.
        hub = prune_candidate_pairs(
            signatures,
            np.zeros(len(nodes) - 1, np.int64),
            np.arange(1, len(nodes)),
            needed,
        )
        if len(hub[1]) > _MOST_LISTED:
            chunks.append(np.stack(hub))
            pair_mask &= ~np.outer(np.isin(left, hub), np.isin(right, hub))

    pairs = np.flatnonzero(pair_mask)
    for start in range(0, len(pairs), _PRUNE_BATCH_SIZE):
        rows, columns = np.divmod(pairs[start : start + _PRUNE_BATCH_SIZE], len(right))
        # Deduplicate across bands: process each pair only in the first band where it collides.
        is_new = (earlier_bands[left[rows]] != earlier_bands[right[columns]]).all(
            axis=1
        )
        if is_new.any():
            chunks.append(
                np.stack(
                    prune_candidate_pairs(
                        signatures, left[rows[is_new]], right[columns[is_new]], needed
                    )
                )
            )

    edges = np.hstack(chunks)
    is_dense = (np.bincount(edges.ravel())[edges] > _MOST_LISTED).any(axis=0)
    stars = np.stack(spanning_stars(*edges[:, is_dense], len(nodes)))
    sparse_edges = edges[:, ~is_dense]
    return [
        *nodes[np.hstack([stars, sparse_edges])],
        np.repeat([True, False], [stars.shape[1], sparse_edges.shape[1]]),
    ]


def _verify_tile(
    tile: pa.RecordBatch, width: int, threshold: float
) -> list[np.ndarray]:
    """Compute the output of `JaccardJoin._verify` for one tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right, pair_mask = sides(tile)
    adjacency = pair_mask & (
        jaccard_similarities(as_bytes(tile["text"]), width, left, right) >= threshold
    )
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    rows, columns = np.nonzero(adjacency)
    leaves, centres = spanning_stars(left[rows], right[columns], len(nodes))
    roots = nodes.copy()
    roots[leaves] = nodes[centres]
    return [
        nodes[link_counts > 0],
        roots[link_counts > 0],
        link_counts[link_counts > 0],
    ]


def _with_core(df: DataFrame, cores: DataFrame) -> DataFrame:
    """Add the ``core`` of each row's node, defaulting to the node itself."""
    joined = df.join(broadcast_if_small(cores, cores.count()), "node", "left")
    return joined.withColumn("core", F.coalesce("core", "node"))


def _with_texts(tiles: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the ``text`` and ``copies`` of each row's node."""
    tiles = materialize(tiles)
    node_keys = materialize(
        nodes.join(tiles, "node", "left_semi").select("node", "copies", _node_key())
    )
    texts = _fetch_node_content(docs, node_keys, F.col("text")).select(
        "node", "copies", F.col("row").alias("text")
    )
    return tiles.join(texts, "node")


def _with_classes(nodes: DataFrame, cores: DataFrame, verified: DataFrame) -> DataFrame:
    """Add ``n_links``, ``class_id``, ``class_size`` and ``is_first``, which flags the representative of each class."""
    nodes = _with_core(nodes.select("node", "digest", "first_id", "copies"), cores)
    linked = materialize(
        join_lookup(
            nodes, nodes.groupBy("core").agg(F.sum("copies").alias("core_size")), "core"
        )
        .join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            connected_components(verified.select("node", "other").union(cores)),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    sort_key = F.struct(
        F.col("first_id").isNull().alias("unnamed"), "first_id", "digest"
    )
    classes = linked.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.sum("copies").alias("class_size")
    )
    return join_lookup(linked, classes, "component").select(
        "digest",
        "first_id",
        "class_size",
        F.col("first.first_id").alias("class_id"),
        (F.col("core_size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        (F.col("first.digest") == F.col("digest")).alias("is_first"),
    )


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def _node_key() -> Column:
    return F.struct(F.col("first_id").alias("doc_id"), "digest").alias("key")


def _fetch_node_content(
    docs: DataFrame, node_keys: DataFrame, content: Column
) -> DataFrame:
    """Add ``content`` from each node's first document to the materialized ``node_keys`` as ``row``, by ``key``."""
    keyed_docs = docs.select(
        F.struct("doc_id", _digest()).alias("key"), content.alias("row")
    )
    return keyed_docs.join(
        broadcast_if_small(node_keys, node_keys.count()), "key"
    ).dropDuplicates(["key"])
