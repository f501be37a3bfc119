"""Tests for the log-bilinear model: gradients, normalisation, exact token counts and held-out scores."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from loanbook.llm import language_model
from loanbook.llm.language_model import LanguageModel, score_texts, train_language_model
from loanbook.llm.log_bilinear import Architecture, LogBilinear
from loanbook.llm.queries import language_model_scores
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    spaced_words,
    with_conflicting_columns,
)


def counting(seed: int) -> str:
    """Generate synthetic text in which each word is determined by the previous one."""
    return " ".join(f"n{(7 * seed + step) % 40}" for step in range(100))


TRAINING_TEXTS = [
    *map(counting, range(400)),
    *(random_text(seed, 30) for seed in range(30)),
    *EDGE_CASE_TEXTS,
]


def brute_force_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    counts = Counter(
        token for text in train_texts for token in [*spaced_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    counts_by_text = [
        [counts[token] for token in [*spaced_words(text), None]] for text in texts
    ]
    return [
        (
            len(row),
            sum(map(bool, row)),
            math.fsum(math.log10((n + 1) / smoothed_total) for n in row),
        )
        for row in counts_by_text
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(
        documents(spark, TRAINING_TEXTS).coalesce(2), lexicon_words=200
    )


@pytest.fixture
def network() -> LogBilinear:
    network = LogBilinear(
        Architecture(context=2, dimensions=3, noise_samples=2),
        4,
        np.array([0.5, 0.3, 0.2]),
    )
    network.state[0] = np.random.default_rng(0).normal(0, 0.5, network.state.shape[1])
    return network


def test_nce_gradient_matches_finite_differences(network):
    inputs = [0, 0, 1, 3, 2]
    outputs = [-1, -1, 1, 2, 0]
    noise = [2, 1]

    def nce_objective(weights: np.ndarray) -> float:
        embeddings = weights[:12].reshape(4, 3)
        context_weights = weights[12:30].reshape(2, 3, 3)
        output_weights = weights[30:]
        total = 0.0
        for pos in range(2, 5):
            predicted = (
                embeddings[inputs[pos - 2]] @ context_weights[0]
                + embeddings[inputs[pos - 1]] @ context_weights[1]
            )
            odds = np.exp(output_weights.reshape(3, 4) @ [*predicted, 1]) / len(noise)
            total += (
                np.log(odds[outputs[pos]] / (1 + odds[outputs[pos]]))
                - np.log(1 + odds[noise]).sum()
            )
        return total

    weights = network.state[0].astype(float)
    numerical_grad = [
        (nce_objective(weights + step) - nce_objective(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert np.allclose(
        network.gradient(np.array([inputs]), np.array([outputs]), np.array([noise])),
        numerical_grad,
        atol=1e-4,
    )


def test_class_probabilities_sum_to_one(network):
    log_probs = [
        network.log_probabilities(np.array([1, 3, 0]), np.array([-1, -1, output]))[-1]
        for output in range(3)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-6)


def test_class_masses_include_add_one_smoothing_and_unknown_words(model):
    assert model.class_masses.sum() == pytest.approx(
        model.tokens + model.distinct_tokens + 128
    )


def test_counts_are_exact_for_rare_words_edge_cases_long_texts_and_duplicates(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(3, 30),
        random_text(3, 30),
        random_text(99, 200_000),
        "x" * 100_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "row", "score", "word"
    )
    rows = score_texts(docs_df, model).collect()
    assert_same_rows(
        [(row.n_tokens, row.n_known, row.base_score) for row in rows],
        brute_force_scores(TRAINING_TEXTS, texts),
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_score_is_sensitive_to_word_order(spark, model):
    shuffled_text = " ".join(random.Random(0).sample(counting(1).split(), 100))
    ordered, shuffled = (
        score_texts(documents(spark, [counting(1), shuffled_text]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score < shuffled.base_score and ordered.score > ordered.base_score / 2
    )


@pytest.mark.parametrize("words_per_text", [3, 260_000])
def test_trains_on_each_text_once_regardless_of_corpus_size(
    spark, monkeypatch, words_per_text
):
    seen_counts = Counter()

    def fake_train_and_average(texts, lexicon, network, seed):
        seen_counts.update(
            row[0]
            for row in texts.selectExpr("substring_index(text, ' ', 1)").collect()
        )
        return network.state

    monkeypatch.setattr(language_model, "_train_and_average", fake_train_and_average)
    train_language_model(
        spark.range(40).selectExpr(
            f"concat(id, repeat(' a', {words_per_text})) AS text"
        )
    )
    assert seen_counts == Counter(map(str, range(40)))


def test_handles_empty_training_and_scoring_inputs(spark):
    empty_model = train_language_model(documents(spark, []), rounds=1)
    [row] = score_texts(documents(spark, ["a b"]), empty_model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and row.perplexity == pytest.approx(129, rel=1e-4)
    assert not score_texts(documents(spark, []), empty_model).collect()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_folder, "documents")
    }
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    rows = language_model_scores(spark, sample_folder).collect()
    num_train_tokens = sum(len(spaced_words(text)) + 1 for text in train_texts.values())
    baseline_scores = zip(
        texts,
        brute_force_scores(list(train_texts.values()), list(texts.values())),
        strict=True,
    )
    expected = [
        (
            doc_id,
            doc_id not in train_texts,
            n_tokens,
            n_known,
            num_train_tokens,
            base_score,
        )
        for doc_id, (n_tokens, n_known, base_score) in baseline_scores
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )
