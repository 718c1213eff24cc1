"""Tests for the toxicity classifier on held-out documents."""

import random

import numpy as np
import pytest

from budgetweave.llm.toxicity import (
    FeatureHasher,
    FtrlProximal,
    TrainingConfig,
    drop_toxic,
    train,
)
from tests.llm.corpora import make_edge_case_rows, make_documents_df, generate_text

# Synthetic insults: two unigrams, and a word pair that is toxic only as a bigram or skip-gram.
TOXIC_PHRASES = ["grobnik", "zlurp", "wet sock", "wet old sock"]
NON_TOXIC_PHRASES = ["wet", "sock", "sock wet", "old"]


def _generate_labelled_rows(start_id, count):
    rng = random.Random(start_id)
    for doc_id in range(start_id, start_id + count):
        toxic = doc_id % 4 == 0
        phrase = rng.choice(TOXIC_PHRASES if toxic else NON_TOXIC_PHRASES)
        yield doc_id, f"{generate_text(10, doc_id)} {phrase} {generate_text(10, -doc_id - 10**6)}", int(
            toxic
        )


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = list(_generate_labelled_rows(100, 3000))
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (20, 0), (20, 0), (99_999, 1)]
    docs_df = make_documents_df(
        spark, [row[:2] for row in rows] + make_edge_case_rows()
    )
    return train(
        docs_df,
        _make_labels_df(spark, labels + edge_case_labels),
        training=TrainingConfig(1000),
    )


def test_learns_unigrams_bigrams_and_skip_grams(spark, model):
    rows = list(_generate_labelled_rows(10_000, 400))
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    non_toxic_ids = {doc_id for doc_id, _, toxic in rows if not toxic}
    assert len({row.doc_id for row in filtered_df.collect()} ^ non_toxic_ids) <= 4


def test_model_is_sparse(model):
    assert 0 < len(model.slots) < 200 and np.all(model.weights != 0)


def test_scores_edge_case_rows_without_truncation(spark, model):
    rows = [*make_edge_case_rows(), (50, "filler " * 100_000 + "Grobnik!")]
    scored_rows = (
        make_documents_df(spark, rows).select("doc_id", model.score(spark)).collect()
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[0] == scores[1] < 0.3 < scores[50]


def test_model_without_training_data_predicts_non_toxic(spark):
    untrained_model = train(make_documents_df(spark, []), _make_labels_df(spark, []))
    (score,) = (
        make_documents_df(spark, [(1, "zlurp")])
        .select(untrained_model.score(spark))
        .first()
    )
    assert score == pytest.approx(0.1)
    assert drop_toxic(make_documents_df(spark, []), untrained_model).collect() == []


def test_ftrl_update_matches_manual_calculation():
    learner = FtrlProximal(3, TrainingConfig(alpha=1, beta=1, l1=0.2, l2=0.5))
    learner.learn(np.array([0, 2]), np.array([1.0, 0.25]), True)
    # The gradients are -0.5 and -0.125; only the first exceeds the L1 threshold in magnitude.
    assert learner.weights() == pytest.approx([(0.5 - 0.2) / (1 + 0.5 + 0.5), 0, 0])


def test_hasher_returns_one_index_per_distinct_feature():
    indices, values = FeatureHasher().of("One two, one TWO")
    assert len(set(indices)) == len(indices) and values.tolist() == [1] * (1 + 2) + [
        0.25
    ] * (2 + 2 + 1)
