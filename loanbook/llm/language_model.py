"""Text scoring with a language model trained on the full corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated by an end-of-text token. The vocabulary is
unbounded, so the model is class-factored: a log-bilinear network predicts the next token's class from the context, and
add-one smoothed corpus counts distribute that probability over the class's words and one unknown word. The most
frequent words each get their own class, and the rest are bucketed by spelling. Token probabilities sum to one.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.frames import map_texts
from loanbook.llm.log_bilinear import Architecture, LogBilinear
from loanbook.llm.ragged import to_list_array, lengths_to_offsets, concat_ranges, mix64
from loanbook.llm.words import (
    TokenizedTexts,
    vocabulary_buffers,
    pieces,
    lookup_word_indices,
    split_words,
)
from loanbook.storage.scratch import materialize

# Symbol 0 is end-of-text (start-of-text as an input), followed by N frequent words and N spelling buckets.
_OUTPUT_WORDS, _INPUT_WORDS = 128, 2048
# Longer words are excluded from the lexicon sent to every task, which bounds its size in bytes.
_MAX_FREQUENT_WORD_LENGTH = 48
# Per-task network states are pre-aggregated into this many groups, and only the partial sums are collected.
_MERGE_GROUPS = 16


@dataclass(frozen=True)
class Lexicon:
    """The most frequent training words and their counts, in descending order of frequency."""

    words: pa.LargeBinaryArray
    counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: distributed ``counts`` of all words, plus the fixed-size state that every task needs."""

    counts: DataFrame
    lexicon: Lexicon
    class_masses: np.ndarray
    network: LogBilinear
    texts: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    rounds: int = 4,
    lexicon_words: int = 1 << 18,
) -> LanguageModel:
    """Count words and train the network on every token in the ``text`` column.

    Texts are hash-partitioned across ``rounds``, so training is a single epoch regardless of corpus size. In each
    round, every task trains a copy of the network on its partition, and the copies are averaged. The counts do not
    depend on the partitioning; the network does, slightly. The ``lexicon_words`` most frequent words are sent to every
    task and the rest are looked up with a join, so this setting does not affect the counts. Null texts are treated as
    empty, duplicate rows are each counted, and empty input gives a model in which all classes are equally likely.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(
        _count_words, "word binary, spelling int, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word", "spelling").agg(F.sum("count").alias("count"))
    )
    frequent = counts.where(
        F.length("word").between(1, _MAX_FREQUENT_WORD_LENGTH)
    ).orderBy(F.desc("count"), "word")
    top_words = frequent.select("word", "count").limit(lexicon_words).toArrow()
    lexicon = Lexicon(
        top_words["word"].combine_chunks().cast(pa.large_binary()),
        top_words["count"].to_numpy(),
    )

    by_spelling = counts.groupBy("spelling").agg(F.sum("count"), F.count("*")).toArrow()
    buckets, token_counts, distinct_counts = (
        column.to_numpy() for column in by_spelling.columns
    )
    n_texts = int(token_counts[buckets < 0].sum())
    is_word = buckets >= 0
    masses = _class_masses(
        lexicon, n_texts, buckets[is_word], (token_counts + distinct_counts)[is_word]
    )

    network = LogBilinear(architecture, 1 + 2 * _INPUT_WORDS, masses / masses.sum())
    for round_index in range(rounds):
        shard = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_index)
        network.state = _train_and_average(shard, lexicon, network, round_index)
    return LanguageModel(
        counts,
        lexicon,
        masses,
        network,
        n_texts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``doc_id`` and metrics over the full ``text`` for each row of ``docs``, including duplicates.

    The metrics are ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability under an
    add-one unigram model), ``score`` (log10 probability under ``model``) and the model's ``perplexity``. A null text
    is treated as empty and has only the end-of-text token. Null ids are preserved, and other columns are ignored.
    """
    lexicon = model.lexicon
    network = model.network
    log_masses = np.log10(model.class_masses)

    def score_batch(texts: list[bytes]) -> dict[str, np.ndarray | pa.Array]:
        words = split_words(texts)
        ranks = lookup_word_indices(words.vocabulary, lexicon.words)
        inputs, targets, offsets = _build_sequences(words, ranks, network.shape.context)
        per_count = (
            network.log_probabilities(inputs, targets) / math.log(10)
            - (targets >= 0) * log_masses[targets]
        )
        log_counts = np.log10(np.append(lexicon.counts, 0)[ranks] + 1)[words.ids]
        rows = np.repeat(np.arange(words.texts), words.counts)
        is_rare = ranks[words.ids] < 0
        return {
            "n_words": words.counts,
            "per_count": np.add.reduceat(per_count, offsets[:-1]),
            "log_counts": np.bincount(rows, log_counts, words.texts),
            "rare": to_list_array(
                words.vocabulary.cast(pa.binary()).take(words.ids[is_rare]),
                rows[is_rare],
                words.texts,
            ),
        }

    fields = map_texts(
        score_batch,
        "n_words bigint, per_count double, log_counts double, rare array<binary>",
    )
    scored = docs.select("doc_id", fields.alias("text")).select("doc_id", "text.*")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_counts = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("log_counts")
        + F.coalesce("rare_log_counts", F.lit(0.0))
        + math.log10(model.texts + 1)
    )
    n_known = (
        F.col("n_words")
        - F.size("rare")
        + F.coalesce("rare_known", F.lit(0))
        + min(model.texts, 1)
    )
    return scored.join(rare_counts, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        (
            log_counts - n_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_counts + F.col("per_count")).alias("score"),
        F.pow(10.0, -(log_counts + F.col("per_count")) / n_tokens).alias("perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts per chunk. End-of-text tokens are counted as the empty word, in spelling bucket -1."""
    for batch in batches:
        yield pa.record_batch(
            {"word": [b""], "spelling": np.int32([-1]), "count": [len(batch)]}
        )
        for texts in pieces(batch["text"]):
            words = split_words(texts)
            columns = {
                "word": words.vocabulary.cast(pa.binary()),
                "spelling": _spelling_buckets(words.vocabulary),
            }
            yield pa.record_batch({**columns, "count": np.bincount(words.ids)})


def _build_sequences(
    words: TokenizedTexts, ranks: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the network's inputs, targets and per-text offsets, given the lexicon rank of each distinct word."""
    offsets = lengths_to_offsets(padding + words.counts + 1)
    positions = concat_ranges(offsets[:-1] + padding, words.counts)
    buckets = _spelling_buckets(words.vocabulary)
    inputs = np.zeros(offsets[-1], np.int64)
    targets = np.full(offsets[-1], -1)
    inputs[positions] = _symbols(ranks, buckets, _INPUT_WORDS)[words.ids]
    targets[positions] = _symbols(ranks, buckets, _OUTPUT_WORDS)[words.ids]
    targets[offsets[1:] - 1] = 0
    return inputs, targets, offsets


def _spelling_buckets(vocabulary: pa.LargeBinaryArray) -> np.ndarray:
    """Hash words into `_INPUT_WORDS` buckets. The first two bytes set the low bits, and the last byte the high bits."""
    data, offsets = vocabulary_buffers(vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    prefix_hash = mix64(
        data[first].astype(np.int64) << 8 | data[np.minimum(first + 1, last)]
    )
    return ((prefix_hash + mix64(data[last]) * _OUTPUT_WORDS) % _INPUT_WORDS).astype(
        np.int32
    )


def _symbols(ranks: np.ndarray, buckets: np.ndarray, n_frequent: int) -> np.ndarray:
    return 1 + np.where(
        (ranks >= 0) & (ranks < n_frequent), ranks, n_frequent + buckets % n_frequent
    )


def _class_masses(
    lexicon: Lexicon, texts: int, buckets: np.ndarray, masses: np.ndarray
) -> np.ndarray:
    """Sum the add-one smoothed word counts per output class, given their totals per spelling bucket."""
    top_masses = lexicon.counts[:_OUTPUT_WORDS] + 1
    excluded = np.bincount(
        _spelling_buckets(lexicon.words[: len(top_masses)]) % _OUTPUT_WORDS,
        top_masses,
        _OUTPUT_WORDS,
    )
    bucket_masses = (
        np.bincount(buckets % _OUTPUT_WORDS, masses, _OUTPUT_WORDS) - excluded + 1
    )
    # A very small corpus leaves some classes empty; give them near-zero probability.
    return np.concatenate(
        [
            [texts + 1],
            top_masses,
            np.full(_OUTPUT_WORDS - len(top_masses), 1e-12),
            bucket_masses,
        ]
    )


def _train_and_average(
    texts: DataFrame, lexicon: Lexicon, network: LogBilinear, seed: int
) -> np.ndarray:
    """Train a copy of the network on each partition and return the mean state, weighted by token count."""
    schema = "group int, tokens bigint, state binary"

    def serialize_state(group: int, n_tokens: int, state: np.ndarray) -> dict:
        return {
            "group": np.int32([group]),
            "tokens": [n_tokens],
            "state": [state.tobytes()],
        }

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        replica = copy.deepcopy(network)
        rng = np.random.default_rng([seed, partition])
        n_tokens = 0
        for words in (
            split_words(chunk) for batch in batches for chunk in pieces(batch["text"])
        ):
            ranks = lookup_word_indices(words.vocabulary, lexicon.words)
            inputs, targets, _ = _build_sequences(words, ranks, replica.shape.context)
            replica.learn(inputs, targets, rng)
            n_tokens += len(words.ids) + words.texts
        if n_tokens:
            yield pa.record_batch(
                serialize_state(
                    partition % _MERGE_GROUPS,
                    n_tokens,
                    replica.state.astype(np.float64) * n_tokens,
                )
            )

    def sum_states(states: pa.Table) -> tuple[int, np.ndarray]:
        return sum(states["tokens"].to_pylist()), sum(
            np.frombuffer(state.as_buffer()) for state in states["state"]
        )

    def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_tokens, state = 0, 0.0
        for batch_tokens, batch_state in map(sum_states, batches):
            n_tokens = n_tokens + batch_tokens
            state = state + batch_state
        if n_tokens:
            yield pa.record_batch(serialize_state(0, n_tokens, state))

    trained = texts.mapInArrow(train_partition, schema).repartition(
        _MERGE_GROUPS, "group"
    )
    n_tokens, state = sum_states(trained.mapInArrow(merge_states, schema).toArrow())
    return (
        (state / n_tokens).astype(np.float32).reshape(network.state.shape)
        if n_tokens
        else network.state
    )
