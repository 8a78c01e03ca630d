"""Tests for the Jaccard join against a brute-force comparison of all pairs."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from streetpulse.llm.duplicates import jaccard_join as module
from streetpulse.llm.duplicates.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_duplicates,
    jaccard_join,
)
from streetpulse.llm.duplicates.minhash import Banding, intersection_sizes, word_ngrams
from streetpulse.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_df,
    make_ngrams,
    with_clashing_columns,
    words_of,
)
from tests.support.results import collect_sorted_tuples


def brute_force_jaccard_join(texts: dict) -> list[tuple]:
    ngram_sets = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        ngram_sets[doc_id] = {
            hash(ngram) for ngram in make_ngrams(words, min(len(words), 5)) if words
        }

    def is_similar(left, right):
        if not left or 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        return Fraction(
            overlap := len(left & right), len(left) + len(right) - overlap
        ) >= Fraction(4, 5)

    neighbours = {
        a: [
            b for b in ngram_sets if a != b and is_similar(ngram_sets[a], ngram_sets[b])
        ]
        for a in ngram_sets
    }
    cluster_ids = {}
    for root_id in sorted(ngram_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return sorted(
        (doc_id, cluster_ids[doc_id], len(neighbours[doc_id])) for doc_id in ngram_sets
    )


@pytest.fixture
def tangled(prose) -> dict:
    """Many exact duplicates, two large linked clusters, a long chain, ties and edge cases."""
    base_text = prose.text(200)
    long_text = prose.text(60_000)
    numbered_words = [f"w{n}" for n in range(400)]
    variant_text = prose.edited(base_text, 3)
    texts = [
        *[prose.text(80)] * 150,
        *(prose.edited(base_text, n % 5) for n in range(150)),
        *(prose.edited(variant_text, n % 3) for n in range(60)),
        *(" ".join(numbered_words[start : start + 94]) for start in range(0, 300, 10)),
        *(prose.text(30) for _ in range(50)),
        *(long_text, prose.edited(long_text, 100), long_text[: len(long_text) // 2]),
        *("one two three", "One  two\nTHREE", "three two one"),
        *EDGE_CASE_TEXTS * 2,
    ]
    return dict(zip(prose.random.sample(range(-1000, 1000), len(texts)), texts))


def test_banding_reaches_target_recall_at_threshold():
    assert SimilarityConfig().banding == Banding(24, 5)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.999, 8)
    banding = Banding.for_recall(0.8, 0.9, 40)
    words_by_pair = [[f"{pair}-{n}" for n in range(104)] for pair in range(2000)]
    texts = pa.array(
        [
            " ".join(words[start : start + 94])
            for words in words_by_pair
            for start in (0, 10)
        ]
    )
    hashes = banding.band_hashes(*word_ngrams(texts, 5))
    observed_recall = (hashes[0::2] == hashes[1::2]).any(axis=1).mean()
    assert banding.recall(0.8) >= 0.9 and observed_recall == pytest.approx(
        banding.recall(0.8), abs=0.025
    )


def test_intersections_are_exact_for_rare_and_common_ngrams():
    rng = np.random.default_rng(0)
    ngram_sets = [np.unique(rng.zipf(1.1, 30_000)).astype(np.uint64) for _ in range(24)]
    expected = [
        [len(np.intersect1d(a, b)) for b in ngram_sets[10:]] for a in ngram_sets[:10]
    ]
    assert (
        intersection_sizes(ngram_sets, slice(0, 10), slice(10, 24)).tolist() == expected
    )


def test_sample_corpus(spark, sample, sample_table):
    expected = brute_force_jaccard_join(
        {row["doc_id"]: row["text"] for row in sample_table("documents")}
    )
    assert (
        collect_sorted_tuples(near_duplicate_classes(spark, sample.data_dir))
        == expected
    )


def test_hot_groups_in_small_tiles_match_brute_force(spark, tangled, as_if_huge):
    documents_df = with_clashing_columns(make_text_df(spark, tangled))
    joined_df = jaccard_join(
        documents_df, SimilarityConfig(block_texts=16, block_bytes=100_000)
    )
    assert collect_sorted_tuples(joined_df) == brute_force_jaccard_join(tangled)


def test_fully_connected_hot_group_is_counted_without_pairwise_comparison(
    spark, prose, monkeypatch
):
    def fail_if_called(tile, similarity):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(module, "_verify_tile", fail_if_called)
    base_text = prose.text(400)
    texts = {n: f"{base_text} variant{n}" for n in range(600)}
    joined_df = jaccard_join(
        make_text_df(spark, texts), SimilarityConfig(block_texts=64)
    )
    assert collect_sorted_tuples(joined_df) == [(n, 0, 599) for n in range(600)]


def test_cluster_duplicates_matches_brute_force(spark, tangled, as_if_huge):
    documents_df = with_clashing_columns(make_text_df(spark, tangled))
    clusters_df = cluster_duplicates(
        documents_df, SimilarityConfig(block_texts=16, block_bytes=100_000)
    )
    assert collect_sorted_tuples(clusters_df) == [
        row[:2] for row in brute_force_jaccard_join(tangled)
    ]


def test_star_shaped_hot_group_is_clustered_without_pairwise_comparison(
    spark, prose, monkeypatch
):
    def fail_if_called(tile, similarity):
        raise AssertionError("a tile was compared")

    def add_unique_suffix(n: int) -> str:
        return " ".join([base_text, *(f"ending{n}-{i}" for i in range(30))])

    monkeypatch.setattr(module, "_verify_tile", fail_if_called)
    base_text = prose.text(200)
    texts = {n: add_unique_suffix(n) for n in range(600)} | {300: base_text}
    assert brute_force_jaccard_join({n: texts[n] for n in (0, 1, 300)}) == [
        (0, 0, 1),
        (1, 0, 1),
        (300, 0, 2),
    ]
    clusters_df = cluster_duplicates(
        make_text_df(spark, texts), SimilarityConfig(block_texts=64)
    )
    assert collect_sorted_tuples(clusters_df) == [(n, 0) for n in range(600)]


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark, prose):
    text = prose.text(100)
    rows = [
        (5, text),
        (2, prose.edited(text, 1)),
        (7, text),
        (7, text),
        (None, text),
        (8, ""),
        (9, None),
    ]
    documents_df = with_clashing_columns(make_text_df(spark, [*rows, rows[1]]))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        rows[4],
        rows[1],
        (8, ""),
        (9, None),
    ]


def test_empty_table(spark):
    assert jaccard_join(make_text_df(spark, [])).collect() == []
