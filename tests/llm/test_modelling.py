"""Tests for the language model: exact counts, normalised probabilities and held-out performance."""

from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from streetpulse.llm.modelling.log_bilinear import LogBilinear
from streetpulse.llm.modelling.scoring import LanguageModel
from streetpulse.llm.modelling.vocabulary import END_TOKEN, Tokens
from streetpulse.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_text_df,
    with_clashing_columns,
    words_of,
)
from tests.support.results import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    drop_columns,
)


@pytest.fixture(scope="module")
def training_texts():
    generator = TextGenerator(2)
    return [
        generator.text(80, lang) for lang in ["en", "de", "ru"] * 50
    ] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark, training_texts):
    documents_df = with_clashing_columns(make_text_df(spark, enumerate(training_texts)))
    return LanguageModel.fit(
        documents_df, word_classes=10, onset_classes=20, broadcast_tokens=200
    )


def get_token_classes(model, text):
    classes = model.scorer.classes
    return classes.ngrams(Tokens.of(pa.array([text], pa.string())), 1).tolist()


def test_contrastive_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in ((5, 3), (2, 3, 3), (5, 3), 5)]
    network = LogBilinear(*parameters)
    contexts = rng.integers(5, size=(7, 2))
    observed_counts = rng.integers(4, size=(7, 5))
    noise_counts = rng.integers(9, size=(7, 5))
    logit_offsets = rng.normal(size=5)

    def compute_objective():
        inputs, positions, outputs, biases = parameters
        logits = (
            np.einsum("cpi,pij,wj->cw", inputs[contexts], positions, outputs)
            + biases
            - logit_offsets
        )
        return -(
            observed_counts * np.logaddexp(0, -logits)
            + noise_counts * np.logaddexp(0, logits)
        ).sum()

    for parameter, gradient in zip(
        parameters,
        network.slopes(contexts, observed_counts, noise_counts, logit_offsets, 0),
    ):
        delta = 1e-7 * rng.normal(size=parameter.shape)
        initial_objective = compute_objective()
        parameter += delta
        assert compute_objective() - initial_objective == approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_model_uses_both_context_tokens():
    ngram_counts = np.ones((4, 4, 4))
    for first_token in range(4):
        ngram_counts[first_token, :, first_token] = 1000
    probs = np.exp(
        LogBilinear.fit(ngram_counts).log_probabilities(np.array([[2, 0], [3, 1]]))
    )
    assert probs.sum(axis=1) == approx(1) and probs[0, 2] > 0.9 and probs[1, 3] > 0.9


def test_probabilities_within_each_class_sum_to_one(model, training_texts):
    counts = Counter(word for text in training_texts for word in words_of(text))
    classes = model.scorer.classes
    masses = np.bincount(
        get_token_classes(model, b" ".join(counts).decode()),
        [*counts.values(), len(training_texts)],
    )
    masses += np.bincount(get_token_classes(model, b" ".join(counts).decode()))
    masses[len(classes.words) :] += 1
    assert masses == approx(classes.masses) and len(model.scorer.common_tokens) <= 200


def test_scores_match_sum_of_token_log_probabilities(
    spark, model, training_texts, prose, as_if_huge
):
    counts = Counter(
        word for text in training_texts for word in [*words_of(text), END_TOKEN]
    )
    rare_word = min(
        (word for word in counts if word != END_TOKEN), key=counts.get
    ).decode()
    texts = [
        *EDGE_CASE_TEXTS,
        prose.text(20_000, "de"),
        prose.text(30, "es"),
        f"{rare_word} " * 500,
        training_texts[0],
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, "same id")]

    def compute_expected_row(doc_id, text):
        tokens = [*words_of(text), END_TOKEN]
        classes = [END_TOKEN, END_TOKEN, *get_token_classes(model, text)]
        log_probs = model.scorer.network.log_probabilities(
            np.array([classes[:-2], classes[1:-1]]).T
        )
        probs = (
            np.exp(log_probs[range(len(tokens)), classes[2:]])
            / model.scorer.classes.masses[classes[2:]]
        )
        return {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "base_score": sum(
                log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            ),
            "score": sum(
                log10((counts[token] + 1) * prob) for token, prob in zip(tokens, probs)
            ),
        }

    scored_df = model.score(with_clashing_columns(make_text_df(spark, rows)))
    assert_same_rows(
        collect_dicts(scored_df), [compute_expected_row(*row) for row in rows]
    )


def test_model_outperforms_baseline_on_held_out_documents(spark, sample):
    rows = collect_dicts(language_model_scores(spark, sample.data_dir))
    assert_same_rows(drop_columns(rows, "score"), sample.rows("unigram_scores"))
    per_token_gains = [
        (row["score"] - row["base_score"]) / row["n_tokens"]
        for row in rows
        if row["held_out"]
    ]
    assert (
        np.mean(per_token_gains) > 0.2 and np.mean(np.array(per_token_gains) > 0) > 0.9
    )


def test_empty_table(spark):
    model = LanguageModel.fit(make_text_df(spark, []))
    assert model.score(make_text_df(spark, [])).collect() == []
    assert collect_sorted_tuples(model.score(make_text_df(spark, {1: "a b"}))) == [
        (1, 3, 0, 0, approx(3 * log10(0.5), abs=0.3))
    ]
