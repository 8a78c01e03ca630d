"""Tests for the quality classifier: text statistics, boosted trees and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
from pytest import approx

from streetpulse.llm.quality.boosting import BoostingConfig, fit_forest
from streetpulse.llm.quality.classifier import QualityClassifier
from streetpulse.llm.quality.statistics import document_statistics, statistics_matrix
from streetpulse.llm.queries import quality_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text_df, with_clashing_columns
from tests.support.results import collect_dicts, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_statistics_match_known_values():
    actual = {
        name: values[0]
        for name, values in document_statistics(
            pa.array(["Go go$\n12 go.\nGo go$"])
        ).items()
    }
    expected = {
        "upper_bytes": 2 / 20,
        "digit_bytes": 2 / 20,
        "symbol_bytes": 2 / 20,
        "space_bytes": 5 / 20,
        "words": 6,
        "word_length": 2.5,
        "lines_ending_in_period": 1 / 3,
        "repeated_words": 2 / 6,
        "top_word": 1 / 6,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == approx(expected)


def test_statistics_are_finite_and_independent_of_batching():
    batch_stats = statistics_matrix(pa.array(EDGE_CASE_TEXTS))
    per_row_stats = [
        statistics_matrix(pa.array([text], pa.string()))[0] for text in EDGE_CASE_TEXTS
    ]
    assert (
        np.isfinite(batch_stats).all()
        and (batch_stats == per_row_stats).all()
        and not batch_stats[:2].any()
    )


def test_forest_learns_xor_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)).astype(int)
    forest = fit_forest(
        features[:3000], labels[:3000], BoostingConfig(trees=30, feature_share=1)
    )
    probabilities = forest.probabilities(features[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.98

    def get_leaf_value(tree, row, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + 1
            + (row[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    margins = np.array(
        [
            forest.base + sum(get_leaf_value(tree, row) for tree in range(30))
            for row in features[3000:3050]
        ]
    )
    assert probabilities[:50] == approx(1 / (1 + np.exp(-margins)))


def test_held_out_accuracy_on_sample_corpus(spark, sample, sample_table):
    labels = {row["doc_id"]: row["quality"] for row in sample_table("labels")}
    rows = collect_dicts(quality_scores(spark, sample.data_dir))
    assert len(rows) == len(sample_table("documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    for quality, min_recall in ((0, 0.85), (1, 0.98)):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == quality
        ]
        assert (
            np.mean([row["predicted"] == quality for row in held_out_rows])
            >= min_recall
        )


def test_handles_edge_case_rows_and_rejects_low_quality_text_with_clean_prefix(
    spark, prose
):
    def make_low_quality_text(num_words):
        return " ".join(f"{word.upper()}$$$" for word in prose.words(num_words))

    texts = [
        make_low_quality_text(50 + n) if n % 3 == 0 else prose.text(50 + n)
        for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (None, 1),
        (3, None),
        (3, 1),
        (999, 0),
        (150, 0),
    ]
    train_df = with_clashing_columns(
        make_text_df(spark, [*enumerate(texts + EDGE_CASE_TEXTS), (1, texts[1])])
    )
    classifier = QualityClassifier.fit(
        train_df, spark.createDataFrame(labels, LABEL_SCHEMA), sample_rows=100
    )
    assert all(
        0 <= score <= 1 for (score,) in train_df.select(classifier.score()).collect()
    )

    clean_text = prose.text(90)
    long_text = prose.text(80_000)
    rows = [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
        (2, long_text),
        (3, f"{prose.text(3000)} {make_low_quality_text(60_000)}"),
    ]
    input_df = with_clashing_columns(make_text_df(spark, rows))
    accepted_df = classifier.accepted(input_df)
    assert accepted_df.columns == input_df.columns
    assert collect_sorted_tuples(accepted_df.select("doc_id", "text")) == rows[:4]


def test_accepts_all_documents_when_trained_without_negative_examples(spark):
    classifier = QualityClassifier.fit(
        make_text_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert classifier.accepted(
        make_text_df(spark, enumerate(EDGE_CASE_TEXTS))
    ).count() == len(EDGE_CASE_TEXTS)
    assert classifier.accepted(make_text_df(spark, [])).collect() == []
