"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic text and one on non-toxic text.

Full-vocabulary models would differ on every word due to sampling noise and the mix of languages and topics in the
training data, masking the few informative words. So only n-grams strongly associated with toxicity get per-class
counts. Both models predict all other words from shared counts, so those words cancel out in the likelihood ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.frames import map_texts, expand_struct
from loanbook.llm.ragged import concat_ranges
from loanbook.llm.shingles import minhash_signatures
from loanbook.llm.words import (
    NOT_ALPHANUMERIC,
    pieces,
    lookup_word_indices,
    split_words,
)
from loanbook.operators.rows import max_row_per_key
from loanbook.operators.skew import broadcast_if_small
from loanbook.schemas import to_ddl
from loanbook.storage.scratch import materialized

# Kneser-Ney's absolute discount.
_DISCOUNT = 0.75
# An n-gram is considered toxic if a likelihood-ratio test finds it over this many times as frequent in toxic text.
_LEAN = 3.0
# Minimum G-test statistic for a stem, and for a word or bigram whose stems were not selected.
_STEM_EVIDENCE, _FURTHER_EVIDENCE = 10.0, 16.0
# Rare word forms pool their counts under a byte-prefix stem. Stems end in a marker that never occurs in a word.
_STEM_BYTES, _STEM_MARK = 6, b"-"
# Most toxic n-grams overlap an existing vocabulary entry, so collect this many candidates per allowed entry.
_CANDIDATES_PER_ENTRY = 16
# Prior log odds, in nats, against a text being toxic.
_PRIOR = 2.0
# Target gap in log odds between the scores of an average non-toxic text and an average toxic one.
_CONTRAST = 8.0
# Symbol id shared by all out-of-vocabulary words and the start of a text.
_SHARED = 0

_BANDS = ["band_0", "band_1", "band_2", "band_3"]
_COUNT_FIELDS = {
    "toxic": "int",
    "previous": "binary",
    "word": "binary",
    "count": "bigint",
    "examples": "bigint",
}


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of stems and words, with log P(toxic) - log P(non-toxic) for each symbol bigram."""

    entries: pa.LargeBinaryArray
    log_ratios: np.ndarray
    scale: float

    def scores(self) -> Column:
        """Return a struct of ``log_ratio``, ``score`` and ``predicted`` for the ``text`` column; see `score_toxicity`."""
        return map_texts(self._score, "log_ratio double, score double, predicted int")

    def _score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        words = split_words(texts, NOT_ALPHANUMERIC)
        symbols = _symbols(words.vocabulary, self.entries)[words.ids]
        prev_symbols = np.append(_SHARED, symbols)
        prev_symbols[words.bounds] = _SHARED
        text_indices = np.repeat(np.arange(words.texts), words.counts)
        total_log_ratio = np.bincount(
            text_indices, self.log_ratios[prev_symbols[:-1], symbols], words.texts
        )
        mean_log_ratio = (total_log_ratio - _PRIOR) / np.maximum(words.counts, 1)
        score = 0.5 + 0.5 * np.tanh(0.5 * self.scale * mean_log_ratio)
        return {
            "log_ratio": mean_log_ratio,
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
        }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio``, ``score`` and ``predicted``, computed solely from each row's full ``text``.

    ``log_ratio`` is the toxic minus the non-toxic log-likelihood per word, including the prior. ``score`` maps it to
    [0, 1], and ``predicted`` is 1 if the score is at least 0.5. Null and empty texts score near 0. No shuffle is required.
    All rows are preserved, including duplicates, and existing columns with these three names are overwritten.
    """
    return expand_struct(docs, model.scores())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_entries: int = 1_024,
) -> ToxicityModel:
    """Fit both models on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` ids per class are sampled by hash, and the ``max_entries`` most significant stems and
    words form the vocabulary. Exact duplicates count once, and near-duplicates are approximately deduplicated. Null ids
    and labels are ignored, and an id with both labels is treated as toxic. If either class has no examples, or no
    toxic n-gram is found, the model predicts 0 for every text.
    """
    spark = docs.sparkSession
    with (
        materialized(spark, _sample_examples(docs, labels, max_examples)) as sample,
        materialized(spark, _count_ngrams(_drop_near_duplicates(sample))) as counts,
    ):
        vocabulary = _select_toxic_vocabulary(counts, max_entries)

        @F.arrow_udf("int")
        def encode_words(words: pa.Array) -> pa.Array:
            return pa.array(_symbols(words.cast(pa.large_binary()), vocabulary))

        bigram_stats = (
            counts.dropna(subset="previous")
            .select(
                "toxic",
                encode_words("previous").alias("before"),
                encode_words("word").alias("symbol"),
                "count",
            )
            .groupBy("toxic", "before", "symbol")
            .agg(F.sum("count"), F.count("*"))
            .toArrow()
        )
    label, prev_symbol, symbol, occurrences, continuations = (
        column.to_numpy() for column in bigram_stats.columns
    )
    bigrams = np.zeros((2, len(vocabulary) + 1, len(vocabulary) + 1))
    unigrams = np.zeros((2, len(vocabulary) + 1))
    bigrams[label, prev_symbol, symbol] = occurrences
    np.add.at(unigrams, (label, symbol), continuations)

    non_toxic_model, toxic_model = kneser_ney(bigrams, unigrams)
    log_ratios = np.log(toxic_model / non_toxic_model)
    non_toxic_mean, toxic_mean = (bigrams * log_ratios).sum(axis=(1, 2)) / np.maximum(
        bigrams.sum(axis=(1, 2)), 1
    )
    scale = _CONTRAST / max(toxic_mean - non_toxic_mean, 1e-3)
    return ToxicityModel(vocabulary, log_ratios.astype(np.float32), scale)


def kneser_ney(bigrams: np.ndarray, unigrams: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | class, previous symbol) from per-class bigram counts and unigram continuation counts.

    Each class's bigrams back off to its unigrams, which back off to the unigram counts pooled over both classes.
    """
    pooled_counts = unigrams.sum(axis=0) + 1
    return _interpolate(
        bigrams,
        _interpolate(unigrams, pooled_counts / pooled_counts.sum())[:, np.newaxis],
    )


def _interpolate(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
    """Discount the counts along the last axis and redistribute the freed probability mass by ``lower_order``."""
    discounted = np.maximum(counts - _DISCOUNT, 0) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * lower_order


def _symbols(words: pa.LargeBinaryArray, vocabulary: pa.LargeBinaryArray) -> np.ndarray:
    """Map each word to its 1-based vocabulary id, falling back to its stem's id and then to the shared symbol."""
    stems = pc.binary_replace_slice(words, _STEM_BYTES, 2**62, _STEM_MARK)
    word_indices = lookup_word_indices(words, vocabulary)
    return (
        np.where(
            word_indices >= 0, word_indices, lookup_word_indices(stems, vocabulary)
        )
        + 1
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled rows and add their MinHash bands and an example id, which is stable only once materialized."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    ids_by_class = (
        doc_labels.where(F.col("toxic") == label).orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        for label in (0, 1)
    )
    sampled_ids = reduce(
        DataFrame.union, (ids.limit(max_examples) for ids in ids_by_class)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_ids, 2 * max_examples), "doc_id"
    )

    def compute_bands(texts: list[bytes]) -> dict[str, np.ndarray]:
        return dict(
            zip(
                _BANDS,
                minhash_signatures(texts, 5, 2 * len(_BANDS)).view("<i4").T,
                strict=True,
            )
        )

    with_bands = expand_struct(
        examples, map_texts(compute_bands, ", ".join(f"{band} int" for band in _BANDS))
    )
    return with_bands.withColumn("example", F.monotonically_increasing_id())


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates within each class; otherwise every rare word in a heavily duplicated text would look toxic."""
    deduplicated = sample.drop("text")
    for next_band_idx, band in enumerate(_BANDS, 1):
        deduplicated = max_row_per_key(
            deduplicated,
            ["toxic", band],
            ["doc_id", "example", *_BANDS[next_band_idx:]],
        )
    return sample.join(
        broadcast_if_small(deduplicated, sample.count()), "example", "left_semi"
    ).select("toxic", "text")


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Compute the per-class ``count`` and document frequency (``examples``) of each (``previous``, ``word``) bigram.

    An empty word marks the start of each text. Rows with a null ``previous`` hold unigram counts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, label in ((batch, label) for batch in batches for label in (0, 1)):
            for texts in pieces(batch["text"].filter(pc.equal(batch["toxic"], label))):
                words = split_words(texts, NOT_ALPHANUMERIC)
                id_to_word = pa.concat_arrays(
                    [pa.array([None, b""]), words.vocabulary.cast(pa.binary())]
                )
                ids = words.ids.astype(np.int64) + 2
                text_indices = np.repeat(np.arange(words.texts), words.counts)
                bigram_keys = (
                    np.where(concat_ranges(0, words.counts) > 0, np.roll(ids, 1), 1)
                    << 32
                    | ids
                )
                keys, ngram_ids = np.unique(
                    np.append(ids, bigram_keys), return_inverse=True
                )
                distinct_per_text = (
                    np.unique(
                        ngram_ids << 32 | np.tile(text_indices, 2), return_counts=True
                    )[0]
                    >> 32
                )
                counts = np.bincount(ngram_ids), np.bincount(distinct_per_text)
                word_columns = [
                    id_to_word.take(word_ids) for word_ids in np.divmod(keys, 1 << 32)
                ]
                yield pa.record_batch(
                    [np.full(len(keys), label, np.int32), *word_columns, *counts],
                    list(_COUNT_FIELDS),
                )

    sums = (F.sum(name).alias(name) for name in ("count", "examples"))
    return (
        examples.mapInArrow(count_partition, to_ddl(_COUNT_FIELDS))
        .groupBy("toxic", "previous", "word")
        .agg(*sums)
    )


def _select_toxic_vocabulary(
    counts: DataFrame, max_entries: int
) -> pa.LargeBinaryArray:
    """Select toxic stems, then words, then the words of bigrams, skipping n-grams that overlap an earlier entry."""
    class_totals = dict(counts.groupBy("toxic").sum("count").collect())
    vocabulary: list[bytes] = []
    if len(class_totals) == 2:
        expected_share = (
            _LEAN * class_totals[1] / (_LEAN * class_totals[1] + class_totals[0])
        )
        unigrams = counts.where(F.col("previous").isNull())
        stems = _count_examples_by_ngram(
            unigrams,
            F.concat(F.substring("word", 1, _STEM_BYTES), F.lit(_STEM_MARK)).alias(
                "word"
            ),
        )
        words = _count_examples_by_ngram(unigrams, "word")
        bigrams = _count_examples_by_ngram(
            counts.where(F.length("previous") > 0), "previous", "word"
        )
        tiers = enumerate(
            [
                (stems, _STEM_EVIDENCE),
                (words, _FURTHER_EVIDENCE),
                (bigrams, _FURTHER_EVIDENCE),
            ]
        )
        candidates = (
            _find_toxic_ngrams(df, expected_share, cutoff).withColumn(
                "kind", F.lit(tier)
            )
            for tier, (df, cutoff) in tiers
        )
        ranked = reduce(DataFrame.union, candidates).orderBy(
            "kind", F.desc("evidence"), "words"
        )
        for row in ranked.limit(_CANDIDATES_PER_ENTRY * max_entries).collect():
            forms = {
                form
                for word in row.words
                for form in (word, word[:_STEM_BYTES] + _STEM_MARK)
            }
            if forms.isdisjoint(vocabulary):
                vocabulary += dict.fromkeys(row.words)
    return pa.array(vocabulary[:max_entries], pa.large_binary())


def _count_examples_by_ngram(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum the document frequencies of each n-gram, overall (``examples``) and in the toxic class (``toxic``)."""
    toxic_count = F.sum(F.col("toxic") * F.col("examples")).alias("toxic")
    return counts.groupBy(*group_cols).agg(
        toxic_count, F.sum("examples").alias("examples")
    )


def _find_toxic_ngrams(
    counts: DataFrame, expected_share: float, min_g_statistic: float
) -> DataFrame:
    """Return the n-grams whose share of toxic examples significantly exceeds ``expected_share`` under a G-test."""
    toxic_count = F.col("toxic")
    total_count = F.col("examples")

    def g_test_term(observed: Column, class_share: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / total_count / class_share)
        ).otherwise(0.0)

    g_statistic = g_test_term(toxic_count, expected_share) + g_test_term(
        total_count - toxic_count, 1 - expected_share
    )
    words = F.array(*counts.drop("toxic", "examples").columns)
    is_toxic = (toxic_count > expected_share * total_count) & (
        g_statistic >= min_g_statistic
    )
    return counts.where(is_toxic).select(
        words.alias("words"), g_statistic.alias("evidence")
    )
