"""Tests that evaluate toxicity models on held-out documents. The toxic terms used here are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.llm.queries import toxicity_scores
from loanbook.llm.toxicity import (
    ToxicityModel,
    kneser_ney,
    score_toxicity,
    train_toxicity,
)
from loanbook.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def wrap_in_random_text(seed: int, phrase: str) -> str:
    return f"{random_text(seed, 20, 300)} {phrase} {random_text(-seed, 20, 300)}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    toxic_terms = ["grobnik", "grobniks", "grobnikish", "sit down"]
    toxic = [
        wrap_in_random_text(seed, toxic_terms[seed % 4]) for seed in range(1, 121)
    ] + [wrap_in_random_text(0, "grobnik teapot")] * 100
    non_toxic = [
        wrap_in_random_text(seed, f"sit w{seed % 300} down")
        for seed in range(1_000, 1_500)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic)))
        for doc_id in range(len(toxic + non_toxic) + 1)
    ]
    dirty_labels = [(0, 0), (1, 1), (None, 1), (300, None), (10**9, 1)]
    return train_toxicity(
        documents(spark, [*toxic, *non_toxic, None]),
        create_local_dataframe(spark, labels + dirty_labels, LABELS_SCHEMA),
    )


def test_kneser_ney_matches_hand_computed_probabilities():
    bigrams = np.array([[[8, 0], [0, 0]], [[3, 1], [1, 0]]])
    unigrams = np.array([[4, 0], [3, 1]])
    probabilities = kneser_ney(bigrams, unigrams)
    assert np.allclose(probabilities.sum(axis=2), 1)
    pooled_prob = 2 / 10
    non_toxic_prob = 0.75 / 4 * pooled_prob
    toxic_prob = 0.25 / 4 + 1.5 / 4 * pooled_prob
    assert np.allclose(
        probabilities[0, :, 1], [0.75 / 8 * non_toxic_prob, non_toxic_prob]
    )
    assert np.allclose(
        probabilities[1, :, 1], [0.25 / 4 + 1.5 / 4 * toxic_prob, 0.75 * toxic_prob]
    )


def test_flags_toxic_words_unseen_variants_and_bigrams_without_overfitting_to_duplicates(
    spark, model
):
    expected = {
        "GROBNIK!": 1,
        "grobnikest": 1,
        "sit down": 1,
        "down sit": 0,
        "sit w1 down": 0,
        "teapot": 0,
        "": 0,
    }
    scored_df = score_toxicity(
        documents(spark, [wrap_in_random_text(5_000, phrase) for phrase in expected]),
        model,
    )
    assert [row.predicted for row in scored_df.collect()] == list(expected.values())


def test_scores_edge_case_long_and_duplicate_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "grobnik",
        "grobnik",
        random_text(1, 300_000) + " w1 grobnik" * 9_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "score", "predicted"
    )
    rows = score_toxicity(docs, model).drop("text").collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1, 1, 1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert not score_toxicity(documents(spark, []), model).collect()


@pytest.mark.parametrize(
    "labels", [[], [(3, 1), (4, 1)]], ids=["no labels", "one class"]
)
def test_model_trained_on_fewer_than_two_classes_flags_nothing(spark, labels):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "toxic", "example"
    )
    scored_df = score_toxicity(
        docs, train_toxicity(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert scored_df.agg(F.count("*"), F.max("predicted")).first() == (
        len(EDGE_CASE_TEXTS),
        0,
    )


def test_low_false_positive_rate_and_high_recall_on_held_out_sample_data(
    spark, large_folder
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(large_folder, "labels")
    }
    held_out_rows = [
        row
        for row in toxicity_scores(spark, large_folder).collect()
        if row.held_out and row.doc_id in labels
    ]
    positive_rates = [
        np.mean([row.predicted for row in held_out_rows if labels[row.doc_id] == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9
