"""Tests for quality filtering.

Counts are checked against SQL, the label model against known accuracies, and predictions against
ground-truth labels.
"""

from collections import Counter

import duckdb
import numpy as np
import pytest

from slipbook.llm.corpus import read_corpus_table
from slipbook.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from slipbook.llm.quality import BASE_COUNTS_SQL, drop_low_quality, score_quality
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import documents, make_edge_case_rows, generate_text


def assert_counts_match_sql(docs) -> None:
    connection = duckdb.connect(config={"memory_limit": "2GB"})
    connection.register("documents", docs.select("doc_id", "text").toArrow())
    expected = connection.sql(BASE_COUNTS_SQL)
    assert_same_rows(
        score_quality(docs).select(*expected.columns).collect(), expected.fetchall()
    )


def test_counts_match_sql_on_edge_case_rows(spark):
    repetition_cases = [
        "a b c d e x a b c d e",
        "a a a a a",
        "a a a a a a",
        "x\n\nx\n \n \nx\r\nx",
        "#<|&",
    ]
    assert_counts_match_sql(
        documents(spark, make_edge_case_rows() + list(enumerate(repetition_cases, 20)))
    )


def test_counts_match_sql_on_sample_corpus(spark, small_dir):
    assert_counts_match_sql(read_corpus_table(spark, small_dir, "documents"))


def test_base_rule_boundary_values(spark):
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        repeat_template.format(generate_text(1, 40)),
        repeat_template.format(generate_text(1, 39)),
    ]
    scored_docs = score_quality(
        documents(spark, list(enumerate(texts))), min_probability=0
    )
    assert collect_sorted_rows(
        scored_docs.select("doc_id", "n_words", "n_repeat_words", "kept")
    ) == [
        (0, 9, 0, False),
        (1, 10, 0, True),
        (2, 50, 10, True),
        (3, 49, 10, False),
    ]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.04)
    assert [rule.on_good for rule in model.accuracies] == pytest.approx(
        accuracies, abs=0.04
    )
    assert [rule.on_bad for rule in model.accuracies] == pytest.approx(
        accuracies, abs=0.1
    )
    assert model.probability((GOOD, GOOD, ABSTAIN, BAD, BAD)) > 0.9
    assert model.probability((BAD, BAD, ABSTAIN, GOOD, GOOD)) < 0.1


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    scored_docs = score_quality(read_corpus_table(spark, medium_dir, "documents"))
    labeled_docs = scored_docs.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    counts = Counter(
        map(tuple, labeled_docs.select("quality", "base_failed", "kept").collect())
    )
    assert counts[1, False, False] <= 0.01 * counts[1, False, True]
    assert counts[0, False, True] <= 0.15 * (
        counts[0, False, False] + counts[0, True, False]
    )


def test_rows_with_duplicate_ids_are_scored_independently(spark):
    # Synthetic, deliberately corrupted text.
    corrupted_text = " ".join(
        f"{word.upper()}$$$!!" for word in generate_text(9, 80).split()
    )
    clean_rows = [(i, generate_text(i, 100)) for i in range(30)] + [
        (None, generate_text(40, 100)),
        (1, generate_text(1, 100)),
    ]
    docs = documents(
        spark, clean_rows + [(1, corrupted_text), (None, corrupted_text), (2, None)]
    )
    filtered_docs = drop_low_quality(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert_same_rows(filtered_docs.select("doc_id", "text").collect(), clean_rows)


def test_empty_table(spark):
    assert score_quality(documents(spark, [])).count() == 0
