"""Tests for decontamination: distributed vs. dense SVD, and injected quotes and paraphrases."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from streetpulse.llm.contamination.evidence import Item, LeakRules
from streetpulse.llm.contamination.latent import (
    SvdConfig,
    Passages,
    TermWeights,
    compute_idf,
    fit_latent_basis,
)
from streetpulse.llm.contamination.leaks import (
    RetrievalConfig,
    contamination_report,
    drop_contaminated,
)
from streetpulse.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_df,
    make_ngrams,
    plain_words,
    with_clashing_columns,
)
from tests.support.results import collect_dicts, collect_sorted_tuples

WORDS = st.lists(st.integers(0, 5), max_size=80)


@given(WORDS, WORDS)
def test_bit_parallel_lcs_matches_dynamic_programming(item, text):
    lcs_lengths = np.zeros((len(item) + 1, len(text) + 1), dtype=int)
    for i, item_word in enumerate(item):
        for j, text_word in enumerate(text):
            lcs_lengths[i + 1, j + 1] = (
                lcs_lengths[i, j] + 1
                if item_word == text_word
                else max(lcs_lengths[i, j + 1], lcs_lengths[i + 1, j])
            )
    words = np.array(item, dtype=np.uint64)
    assert (
        Item(words, np.ones(len(item)), words, LeakRules()).common_subsequence(
            np.array(text)
        )
        == lcs_lengths[-1, -1]
    )


def test_distributed_svd_finds_top_singular_vectors(spark, prose):
    texts = [prose.text(150, lang) for lang in ["en", "de", "ru"] * 30]
    queries = Passages(
        pa.array([prose.text(30, lang) for lang in ["en", "de", "ru"] * 20])
    )
    corpus_df = make_text_df(spark, enumerate(texts)).repartition(5)
    weights = TermWeights(compute_idf(corpus_df), queries)

    def to_dense_matrix(passages):
        matrix = np.zeros((len(passages.terms), len(weights.column_idf) + 1))
        values = weights.idf[passages.terms]
        np.put_along_axis(matrix, weights.column_of[passages.terms], values, axis=1)
        return (
            matrix[:, :-1]
            / np.linalg.norm(values, axis=1, keepdims=True)
            / len(matrix) ** 0.5
        )

    stacked = np.vstack(
        [to_dense_matrix(Passages(pa.array(texts))), to_dense_matrix(queries)]
    )
    basis = fit_latent_basis(corpus_df, queries, weights, SvdConfig(rank=20, passes=3))
    optimal_energy = (np.linalg.svd(stacked, compute_uv=False)[:20] ** 2).sum()
    assert basis.T @ basis == approx(np.eye(20), abs=1e-4)
    assert ((stacked @ basis) ** 2).sum() > 0.9 * optimal_energy


def test_sample_corpus(spark, sample, sample_table):
    items = [plain_words(row["text"]) for row in sample_table("benchmark")]
    item_texts = [b" ".join(item) for item in items]
    item_ngrams = {ngram for item in items for ngram in make_ngrams(item, 8)}
    contaminated_by_id = {
        row["doc_id"]: row["contaminated"]
        for row in collect_dicts(benchmark_contamination(spark, sample.data_dir))
    }
    for row in sample_table("documents"):
        words = plain_words(row["text"])
        has_full_quote = any(item_text in b" ".join(words) for item_text in item_texts)
        assert (
            has_full_quote
            <= contaminated_by_id[row["doc_id"]]
            <= (not item_ngrams.isdisjoint(make_ngrams(words, 8)))
        )
    assert sum(contaminated_by_id.values()) > 10


@pytest.mark.parametrize(
    "retrieval",
    [RetrievalConfig(), RetrievalConfig(part_chars=40_000)],
    ids=["whole", "in parts"],
)
def test_flags_quotes_and_paraphrases_but_not_clean_texts(spark, prose, retrieval):
    items = {n: prose.text(10 + n % 70, ["en", "de"][n % 2]) for n in range(300)}

    def pad_with_random_text(passage):
        prefix, suffix = (prose.text(prose.random.randrange(40)) for _ in range(2))
        return f"{prefix} {passage} {suffix}"

    def shuffle_words(text):
        return " ".join(prose.random.sample(text.split(), len(text.split())))

    cases = [
        (pad_with_random_text(text.upper().replace(",", " -")), [n])
        for n, text in items.items()
    ]
    cases += [
        (pad_with_random_text(prose.edited(text, len(text.split()) // 5)), [n])
        for n, text in items.items()
        if n % 70 > 5
    ]
    cases += [
        (pad_with_random_text(shuffle_words(items[n])), []) for n in range(30, 70)
    ]
    cases += [(prose.text(500), []) for _ in range(200)] + [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    cases += [(f"{items[5]} {prose.text(60_000)} {items[8]}", [5, 8])]
    documents_df = with_clashing_columns(
        make_text_df(spark, enumerate(text for text, _ in cases))
    )
    benchmark_df = make_text_df(
        spark,
        [*items.items(), (5, items[5]), (900, None), (901, "th er"), (902, "")],
        "item_id",
    )
    report_df = contamination_report(
        documents_df, with_clashing_columns(benchmark_df), retrieval
    )
    actual = collect_sorted_tuples(
        report_df.select("doc_id", "contaminated", "leaks.item_id")
    )
    assert actual == [
        (doc_id, bool(leaked_ids), leaked_ids)
        for doc_id, (_, leaked_ids) in enumerate(cases)
    ]


def test_partial_quotes_at_every_offset_match_brute_force(spark, prose):
    items = [prose.words(48) for _ in range(300)]
    texts = []
    item_ids_by_ngram = {}
    for length in (12, 13, 14, 16):
        for start in range(48 - length + 1):
            for prefix_length in range(32):
                quote = prose.random.choice(items)[start : start + length]
                texts.append(
                    [
                        *prose.words(prefix_length, "de"),
                        *quote,
                        *prose.words(start, "de"),
                    ]
                )
    for item_id, item in enumerate(items):
        for ngram in make_ngrams(item, 13):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for ngram in make_ngrams(text, 13)
        for item_id in item_ids_by_ngram.get(ngram, ())
    }
    report_df = contamination_report(
        make_text_df(spark, enumerate(map(" ".join, texts))),
        make_text_df(spark, enumerate(map(" ".join, items)), "item_id"),
    )
    actual = set(
        collect_sorted_tuples(report_df.selectExpr("doc_id", "explode(leaks.item_id)"))
    )
    assert (
        actual == expected
    ), f"{len(expected - actual)} of {len(expected)} quotes were missed"


def test_loose_paraphrase_is_dropped_only_if_answer_is_present(
    spark, prose, as_if_huge
):
    words = [f"term{n}" for n in range(30)]
    paraphrase = " ".join(word if n % 5 < 3 else "th" for n, word in enumerate(words))
    benchmark_df = spark.createDataFrame(
        [(None, " ".join(words), "forty two")],
        "item_id int, text string, answer string",
    )
    clean_rows = [
        (None, None),
        (1, f"{paraphrase}? Nobody knows."),
        (2, prose.text(900)),
        (3, ""),
        (3, ""),
    ]
    contaminated_rows = [
        (doc_id, f"{paraphrase}? It is Forty-two.") for doc_id in (None, 2, 4, 4)
    ]
    documents_df = with_clashing_columns(
        make_text_df(spark, clean_rows + contaminated_rows)
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert (
        clean_df.columns == documents_df.columns
        and collect_sorted_tuples(clean_df.select("doc_id", "text")) == clean_rows
    )


def test_empty_tables(spark, prose):
    rows = {1: prose.text(30)}
    assert (
        contamination_report(
            make_text_df(spark, []), make_text_df(spark, rows, "item_id")
        ).collect()
        == []
    )
    assert collect_sorted_tuples(
        contamination_report(
            make_text_df(spark, rows), make_text_df(spark, [], "item_id")
        )
    ) == [(1, False, [])]
