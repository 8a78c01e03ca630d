"""Tests for language identification: exact inference, code switching and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest
from pytest import approx

from streetpulse.llm.language import chain
from streetpulse.llm.language.identifier import LanguageIdentifier
from streetpulse.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    make_text_df,
    with_clashing_columns,
)
from tests.support.results import collect_dicts, collect_sorted_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    generator = TextGenerator(1)
    rows = [
        (n, generator.text(60, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 40)
    ]
    rows += [
        (None, generator.text(5000), "en"),
        (1, None, "fr"),
        (2, "123", "fr"),
        (3, "unlabelled", None),
        rows[0],
    ]
    return LanguageIdentifier.fit(
        with_clashing_columns(spark.createDataFrame(rows, LABELLED_SCHEMA)),
        sample_rows=150,
    )


@pytest.mark.parametrize("lane", [2, 128])
def test_forward_backward_matches_brute_force(monkeypatch, lane):
    monkeypatch.setattr(chain, "_LANE", lane)
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 8))
    transitions = rng.normal(size=(3, 3)) + 4 * np.eye(3)
    start_mask = np.isin(np.arange(8), [0, 5, 6])
    marginals = np.zeros((3, 8))
    transition_counts = np.zeros((3, 3))
    total_weight = 0
    for labels in product(range(3), repeat=8):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(
            scores[labels, range(8)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        total_weight += weight
        marginals[labels, range(8)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    posteriors = chain.compute_posteriors(scores, transitions, start_mask)
    assert posteriors[0] == approx(marginals / total_weight) and posteriors[
        1
    ] == approx(transition_counts / total_weight)


def test_detects_language_switches_at_exact_word_boundaries(spark, identifier, prose):
    segments = [
        (lang, " ".join(prose.words(n, lang)))
        for lang, n in (("en", 15), ("ru", 10), ("de", 40), ("es", 15))
    ]
    text = " ".join(segment for _, segment in segments)
    (row,) = collect_dicts(identifier.label(make_text_df(spark, {1: text})))
    spans = [
        (span["lang"], text.encode()[span["start_byte"] : span["end_byte"]].decode())
        for span in row["spans"]
    ]
    assert spans == segments and (row["lang_pred"], row["score"]) == (
        "de",
        approx(0.5, abs=0.02),
    )
    transitions = identifier.tagger.transitions
    assert (transitions.argmax(axis=1) == range(4)).all()
    assert identifier.languages == ("de", "en", "es", "ru")


def test_label_handles_edge_cases_and_uses_full_text(spark, identifier, prose):
    mostly_german = f"{prose.text(3000)} {prose.text(50_000, 'de')}"
    texts = [*EDGE_CASE_TEXTS, "😀 — ½ «»", mostly_german, prose.text(20, "es").upper()]
    rows = collect_dicts(
        identifier.label(
            with_clashing_columns(
                make_text_df(spark, [(None, text) for text in texts * 2])
            )
        )
    )
    assert len(rows) == 2 * len(texts)
    for row in rows:
        has_letters = any(char.isalpha() for char in row["text"] or "")
        assert (
            (row["lang_pred"] != "und")
            == (row["score"] > 0)
            == bool(row["spans"])
            == has_letters
        )
    predictions = {row["text"]: row["lang_pred"] for row in rows}
    assert [predictions[text] for text in texts[-2:]] == ["de", "es"]
    assert collect_sorted_tuples(
        identifier.label(make_text_df(spark, {1: None})).select("lang_pred")
    ) == [("und",)]


def test_held_out_accuracy_on_sample_corpus(spark, sample, sample_table):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_table("documents")}
    rows = collect_dicts(document_languages(spark, sample.data_dir))
    assert len(rows) == len(true_labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_empty_training_set(spark):
    identifier = LanguageIdentifier.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        identifier.label(make_text_df(spark, {1: "words"})).select("lang_pred")
    ) == [("und",)]
    assert identifier.label(make_text_df(spark, [])).collect() == []
