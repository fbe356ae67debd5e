"""Tests for the toxicity model's gradients, sliding windows and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slipbook.llm import gru
from slipbook.llm.corpus import read_corpus_table
from slipbook.llm.queries import toxicity_scores
from slipbook.llm.toxicity import score_toxicity, train_toxicity_model
from slipbook.llm.word_features import Windows, split_words
from tests.compare import collect_sorted_rows
from tests.llm.made_up import documents, make_edge_case_rows, generate_text

# Fictional insults used as toxic terms in the tests.
INSULTS = ["grumblewort", "snarkwit", "blatherskunk"]


def make_labelled_rows() -> tuple[list[tuple], list[tuple]]:
    rng, rows = random.Random(0), []
    for doc_id in range(100, 400):
        words = generate_text(doc_id, 80).split()
        if doc_id % 4 == 0:
            words.insert(rng.randint(0, 80), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "label", F.lit("extra")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_rows()
    labels += [(1, 0), (2, 1), (4, 0), (4, 0), (5, None), (None, 1), (9999, 1)]
    docs_df = documents(spark, rows + make_edge_case_rows())
    return train_toxicity_model(docs_df, make_labels_df(spark, labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float)
        for name, weight in gru.init_weights(3, 4, rng).items()
    }
    embeddings = rng.normal(size=(5, 2, 3))
    d_logits = np.array([0.7, -1.3])
    word_mask = np.array([[False, True], *[[True, True]] * 3, [True, False]])
    gradients, d_embeddings = gru.backward(
        weights, gru.forward(weights, embeddings, word_mask), d_logits
    )
    weight_grad_pairs = [(weights[name], gradients[name]) for name in weights]
    for values, gradient in [
        *weight_grad_pairs,
        (embeddings, d_embeddings * word_mask[..., None]),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(
                    gru.forward(weights, embeddings, word_mask).logits @ d_logits
                )
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )


def test_each_word_appears_in_two_windows_of_its_document():
    word_counts = [0, 1, 7, 8, 9, 0, 16, 100]
    texts = [
        ", ".join(f"T{text_idx}w{word_idx}" for word_idx in range(n))
        for text_idx, n in enumerate(word_counts)
    ]
    tokenized, _ = split_words(pa.array(texts))
    windows = Windows(tokenized)
    word_ids, word_mask = windows.words(slice(None))
    assert tokenized.lengths.tolist() == word_counts
    assert np.bincount(word_ids[word_mask]).tolist() == [2] * sum(word_counts)
    assert (np.repeat(range(len(word_counts)), word_counts)[word_ids] == windows.text)[
        word_mask
    ].all()


def test_detects_insult_at_any_position_in_long_document(spark, model):
    long_text = generate_text(1000, 60_000)
    texts = [
        long_text,
        f"Snarkwit! {long_text}",
        f"{long_text} SNARKWIT",
        f"{long_text} snarkwit {long_text}",
    ]
    scores_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    assert collect_sorted_rows(scores_df.select("doc_id", "predicted")) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_edge_case_rows(spark, model):
    scores = score_toxicity(
        documents(spark, make_edge_case_rows(), partitions=13), model
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in scores)
    min_score = min(row.score for row in scores)
    assert {row.score for row in scores if row.doc_id in (1, 2, 3)} == {min_score}


@pytest.mark.parametrize("labels, score", [([], 0.25), ([(4, 0), (6, 0)], 0.125)])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels, score):
    docs_df = documents(spark, make_edge_case_rows()[:-1])
    scores_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_labels_df(spark, labels))
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [score] * docs_df.count()
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        score_toxicity(
            docs_df, train_toxicity_model(docs_df, make_labels_df(spark, []))
        ).count()
        == 0
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores_df = toxicity_scores(spark, medium_dir)
    labelled_df = scores_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, labelled_df.where("held_out").select("toxic", "predicted").collect())
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]

    flipped_label = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labelled_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)
