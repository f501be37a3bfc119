"""Weighted sampling of data sources using only DataFrame operations.

Each source's tokens (words here) are packed into fixed-length blocks. Every output shard samples how many of its slots
go to each source. A source's draws are numbered across shards and mapped through a pseudorandom permutation of its
blocks, reseeded every epoch, so blocks are sampled without replacement within an epoch.

Planning shuffles only document sizes, not text. The mix depends on the rows and the seed but not on the partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.frames import row_hash, exclusive_running_sum, with_offsets
from loanbook.operators.skew import broadcast_if_small
from loanbook.session import get_shuffle_partitions
from loanbook.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of buckets for packing a source's rows, and the batch size for generating its draws.
_PACKING_BUCKETS, _DRAWS_TOGETHER = 4096, 4096
_SHUFFLE_ROUNDS = 24
# Columns that identify a row. Rows with the same key are duplicates and are interchangeable.
_ROW_KEY = ["doc_id", "fingerprint"]


@dataclass(frozen=True)
class SourceMix:
    """A mix of ``docs`` (``doc_id``, ``source``, ``text``) sampled by ``weights`` (``source``, ``weight``).

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each source is capped at
    ``max_epochs`` times its own word count, and any excess is redistributed to the others by weight. Each source meets
    its target to the nearest word, so the last block of each epoch may be partial.

    A null source is treated as a regular source, and sources without a positive weight are not sampled. Null and empty
    texts have no words and are never sampled. Long texts span multiple blocks. Duplicate rows and rows with a null id
    are packed like any other. Extra columns, regardless of name, appear only in `documents`.
    """

    docs: DataFrame
    weights: DataFrame
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 16_384
    seed: int = 0

    @cached_property
    def sources(self) -> DataFrame:
        """The per-source sampling plan: ``source_number``, ``source_size``, ``target``, ``words`` and ``draws``."""
        weights = self.weights.groupBy(F.col("source").alias("weighted")).agg(
            F.sum("weight").alias("weight")
        )
        sources = (
            self._sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, F.col("source").eqNullSafe(F.col("weighted")), "left")
            .select(
                "source",
                "source_size",
                F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
            )
        )
        size, words = F.col("source_size"), F.col("words")
        full_epochs = _integer_divide(words, F.greatest(size, F.lit(1)))
        source_window = Window.orderBy(F.asc_nulls_last("source"))
        plan_df = materialize(
            _with_targets(sources, self.budget, self.max_epochs)
            .withColumn("words", F.round("target").cast("bigint"))
            .withColumn(
                "draws",
                full_epochs * self._blocks_for(size)
                + self._blocks_for(words - full_epochs * size),
            )
            .withColumn("source_number", F.row_number().over(source_window))
            .withColumn(
                "first_ticket", exclusive_running_sum(F.col("draws"), source_window)
            )
            .withColumn("tickets", F.sum("draws").over(Window.partitionBy()))
        )
        return broadcast_if_small(plan_df, plan_df.count())

    def source_counts(self) -> DataFrame:
        """Return the number of slots (``count``) per ``shard`` and ``source_number``.

        The counts are multinomial, conditioned on each source's total: every draw gets a global index (its ticket),
        and the permuted indices are split into shards. Independent draws would miss the targets of small sources and
        exceed ``max_epochs``.
        """
        last_draw = F.col("draws") - 1
        batch = F.explode(
            F.sequence(F.lit(0).cast("bigint"), last_draw, F.lit(_DRAWS_TOGETHER))
        )
        draw = F.explode(
            F.sequence(
                "batch", F.least(F.col("batch") + _DRAWS_TOGETHER - 1, last_draw)
            )
        )
        position = permute_index(
            F.col("first_ticket") + F.col("draw"),
            F.col("tickets"),
            F.xxhash64(F.lit(self.seed)),
        )
        return (
            self.sources.where(F.col("draws") > 0)
            .withColumn("batch", batch)
            .repartition(
                get_shuffle_partitions(self.docs.sparkSession), "source_number", "batch"
            )
            .withColumn("draw", draw)
            .groupBy(
                _integer_divide(position, self.shard_blocks).alias("shard"),
                "source_number",
            )
            .count()
        )

    @cached_property
    def slots(self) -> DataFrame:
        """The ``source_number``, ``block`` and block ``length`` assigned to each ``shard`` and ``slot``."""
        count = F.col("count")
        by_shard = Window.partitionBy("shard")
        size = F.col("source_size")
        draw = F.col("draw")
        epoch = F.col("epoch")
        step = F.col("turn")
        full_blocks = _integer_divide(size, self.block_words)
        seed = F.lit(self.seed)
        # A source's partial block stays last in each epoch, so counting the words drawn so far needs no running sum.
        block = F.when(
            step < full_blocks,
            permute_index(step, full_blocks, F.xxhash64(seed, "source", epoch)),
        )
        remaining_words = (
            F.least(size, F.col("words") - epoch * size) - step * self.block_words
        )
        slot = permute_index(
            F.col("first_slot") + F.col("nth"),
            F.col("slots"),
            F.xxhash64(seed, "shard"),
        )
        return materialize(
            self.source_counts()
            .withColumn(
                "first_draw",
                exclusive_running_sum(
                    count, Window.partitionBy("source_number").orderBy("shard")
                ),
            )
            .withColumn(
                "first_slot",
                exclusive_running_sum(count, by_shard.orderBy("source_number")),
            )
            .withColumn("slots", F.sum(count).over(by_shard))
            .join(self.sources, "source_number")
            .repartition(
                get_shuffle_partitions(self.docs.sparkSession), "shard", "source_number"
            )
            .withColumn(
                "nth", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))
            )
            .withColumn("draw", F.col("first_draw") + F.col("nth"))
            .withColumns(
                {
                    "epoch": _integer_divide(draw, self._blocks_for(size)),
                    "turn": draw % self._blocks_for(size),
                }
            )
            .select(
                "shard",
                slot.alias("slot"),
                "source_number",
                block.otherwise(step).alias("block"),
                F.least(remaining_words, F.lit(self.block_words)).alias("length"),
            )
        )

    def spans(self) -> DataFrame:
        """Return all sampled spans: ``n_words`` of a row from ``first_word``, at ``position`` in a shard's slot."""
        start = F.col("offset")
        end = F.col("offset") + F.col("size")
        block_start = F.col("block") * self.block_words
        blocks = F.sequence(
            _integer_divide(start, self.block_words),
            _integer_divide(end - 1, self.block_words),
        )
        span_start = F.greatest(start, block_start)
        return (
            self._packed.where(F.col("size") > 0)
            .withColumn("block", F.explode(blocks))
            .join(self.slots, ["source_number", "block"])
            .withColumns(
                {"position": span_start - block_start, "first_word": span_start - start}
            )
            .withColumn(
                "n_words", F.least(end, block_start + F.col("length")) - span_start
            )
            .where(F.col("n_words") > 0)
            .drop("block", "length")
        )

    def usage(self) -> DataFrame:
        """Return each input row's sampled word count.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``.
        """
        join_keys = ["source_number", "offset", "size"]
        sampled_df = (
            self.spans()
            .groupBy(*join_keys, "doc_id")
            .agg(F.sum("n_words").alias("taken"))
        )
        unsampled_df = self._packed.where(F.col("size") > 0).join(
            sampled_df, join_keys, "left_anti"
        )
        return (
            unsampled_df.unionByName(self._packed.where(F.col("size") == 0))
            .select(*join_keys, "doc_id", F.lit(0).alias("taken"))
            .unionByName(sampled_df)
            .join(self.sources, "source_number")
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return the ``words`` of each ``shard`` and ``slot``, ready for training."""
        words_df = self._joined(
            self.spans(), F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
        )
        span = F.struct(
            "position",
            F.slice("row", F.col("first_word") + 1, F.col("n_words")).alias("words"),
        )
        return words_df.groupBy("shard", "slot").agg(
            F.flatten(F.array_sort(F.collect_list(span)).words).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole rows of ``docs``, emitting a row each time its middle word is sampled."""
        midpoint = _integer_divide(F.col("size"), 2) - F.col("first_word")
        sampled_df = self.spans().where(midpoint.between(0, F.col("n_words") - 1))
        return self._joined(sampled_df, F.struct("*")).select("row.*")

    @cached_property
    def _sizes(self) -> DataFrame:
        size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
            "bigint"
        )
        fingerprint = row_hash(self.docs).alias("fingerprint")
        return materialize(
            self.docs.select("doc_id", "source", fingerprint, size.alias("size"))
        )

    @cached_property
    def _packed(self) -> DataFrame:
        """Each row with its starting word ``offset`` within its source."""
        lookup_df = self.sources.select(
            F.col("source").alias("numbered"), "source_number"
        )
        df = self._sizes.join(
            lookup_df, F.col("source").eqNullSafe(F.col("numbered"))
        ).drop("source", "numbered")
        return materialize(
            with_offsets(df, F.col("size"), "source_number", _ROW_KEY, _PACKING_BUCKETS)
        )

    def _joined(self, spans: DataFrame, content: Column) -> DataFrame:
        """Join spans to their documents, adding ``content`` as the ``row`` column."""
        join_key = F.struct("doc_id", row_hash(self.docs).alias("fingerprint"))
        content_df = self.docs.select(
            join_key.alias("key"), content.alias("row")
        ).dropDuplicates(["key"])
        return spans.withColumn("key", F.struct(*_ROW_KEY)).join(content_df, "key")

    def _blocks_for(self, num_words: Column) -> Column:
        return _integer_divide(num_words + self.block_words - 1, self.block_words)


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map an index through a seeded pseudorandom permutation of 0 to size - 1.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size and needs no sort.
    """

    def apply_round(value: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_num), size) - value, size)
        return F.when(
            F.xxhash64(seed, round_num, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), apply_round
    )


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Assign weights to the sources round-robin, in code point order with null last."""
    index = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(weights))[index])
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, capped at its epoch limit.

    Sources saturate in order of limit per unit weight. Assuming that only the first k saturate never overestimates the
    level and is exact for the true k, so the correct level is the maximum over all k.
    """
    weight = F.col("weight")
    limit = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    global_window = Window.partitionBy()
    by_limit = Window.orderBy(F.try_divide(limit, weight), "source")
    remaining_budget = budget * F.sum("source_size").over(
        global_window
    ) - exclusive_running_sum(limit, by_limit)
    remaining_weight = F.sum(weight).over(
        by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    levels_df = sources.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    return levels_df.withColumn("target", F.least(limit, level * weight)).drop("level")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
