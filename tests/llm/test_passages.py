"""Tests for passage deduplication against a brute-force sliding-window reference."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from streetpulse.llm.common.arrays import mix64, lengths_to_offsets
from streetpulse.llm.common.words import ngram_hashes
from streetpulse.llm.duplicates.compact_windows import (
    WORD_DTYPE,
    PassageMatchConfig,
    PassageVerifier,
    compact_windows,
)
from streetpulse.llm.duplicates.crowds import ExcerptIndex
from streetpulse.llm.duplicates.passages import remove_repeated_passages
from streetpulse.llm.queries import texts_without_repeats
from streetpulse.settings import ROWS_PER_KEY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_df,
    make_ngrams,
    with_clashing_columns,
    words_of,
)
from tests.support.results import collect_dicts, collect_sorted_tuples


def assert_passages_deduplicated(texts: dict, rows: list[dict]) -> dict:
    """Validate the output and return the removed word positions for each document.

    Every exact duplicate of a passage in an earlier document must be removed. Removed words must
    lie in a window made up mostly of previously seen 5-grams, and the rest must keep their order.
    """
    rows_by_id = {row["doc_id"]: row for row in rows}
    seen_passages = set()
    seen_ngrams = set()
    removed = {}
    assert len(rows) == len(texts)
    for doc_id in sorted(texts):
        words, row = words_of(texts[doc_id]), rows_by_id[doc_id]
        doc_passages, doc_ngrams = (
            list(map(hash, make_ngrams(words, n))) for n in (50, 5)
        )
        exact_positions = {
            start + n
            for start, passage in enumerate(doc_passages)
            if passage in seen_passages
            for n in range(50)
        }
        cumulative_hits = np.cumsum(
            [0, *(ngram in seen_ngrams for ngram in doc_ngrams)]
        )
        removable_positions = {
            start + n
            for start in range(len(doc_passages))
            if cumulative_hits[start + 46] - cumulative_hits[start] >= 36
            for n in range(50)
        }
        removed_positions = [
            span["first_word"] + n
            for span in row["passages"]
            for n in range(span["n_words"])
        ]
        removed[doc_id] = set(removed_positions)
        assert (
            removed_positions == sorted(removed[doc_id])
            and exact_positions <= removed[doc_id] <= removable_positions
        )
        assert all(span["source_id"] < doc_id for span in row["passages"])
        assert words_of(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed[doc_id]
        ]
        assert removed_positions or row["text"] == texts[doc_id]
        seen_passages.update(doc_passages)
        seen_ngrams.update(doc_ngrams)
    return removed


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 25), max_size=60)), st.integers(1, 12))
def test_windows_cover_every_passage_once_with_its_min_hash(texts, width):
    hashes = mix64(np.array(sum(texts, []), dtype=np.uint64))
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], dtype=int))
    actual = [
        (text_index, start, hashes[offsets[text_index] + min_position])
        for text_index, min_position, first, end in compact_windows(
            hashes, offsets, width
        ).T
        for start in range(first, end)
    ]
    assert sorted(actual) == [
        (text_index, start, hashes[offsets[text_index] + start :][:width].min())
        for text_index, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]


def test_window_count_is_bounded_for_distinct_and_repeated_tokens():
    for tokens in (np.arange(100_000), np.ones(100_000)):
        windows = compact_windows(
            mix64(tokens.astype(np.uint64)), np.array([0, 100_000]), 46
        )
        assert windows.shape[1] < 2.2 * 100_000 / 46


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 6), min_size=6, max_size=30)] * 2, st.integers(-8, 8))
def test_verifier_with_pruning_matches_brute_force_jaccard(query, candidate, shift):
    def get_aligned_window(start: int) -> list[int]:
        return excerpt[min(max(start + shift, 0), len(excerpt) - 6) :][:6]

    # The excerpt contains every possible n-gram, so no run is trimmed.
    excerpt = [*candidate, *range(1, 7)]
    starts = range(len(query) - 5)
    verifier = PassageVerifier(
        np.array(query), PassageMatchConfig(words=6, ngram_words=1, threshold=0.5)
    )
    mismatch_mask, runs = verifier.compare(0, len(starts), np.array(excerpt), shift)
    set_pairs = [(set(query[i : i + 6]), set(get_aligned_window(i))) for i in starts]
    expected_starts = [
        i for i, (a, b) in enumerate(set_pairs) if 2 * len(a & b) >= len(a | b)
    ]
    assert [i for first, end in runs for i in range(first, end)] == expected_starts
    assert mismatch_mask.tolist() == [
        i + shift < 0 or query[i : i + 6] != excerpt[i + shift :][:6] for i in starts
    ]


def test_deduplicates_sample_corpus(spark, sample, sample_table):
    texts = {row["doc_id"]: row["text"] for row in sample_table("documents")}
    rows = collect_dicts(texts_without_repeats(spark, sample.data_dir))
    removed = assert_passages_deduplicated(texts, rows)
    assert all(row["removed_words"] == len(removed[row["doc_id"]]) for row in rows)
    assert sum(map(bool, removed.values())) > 50


def test_removes_injected_duplicate_passages(spark, prose, as_if_huge):
    def wrap_in_filler(passage: str) -> str:
        return (
            f"{prose.text(29)} {len(texts)}a {passage} {len(texts)}b {prose.text(40)}"
        )

    def add_document(text: str | None) -> int:
        texts[len(texts)] = text
        return len(texts) - 1

    texts = {}
    frequent_passage, min_length_passage, short_passage, base_passage = (
        " ".join(prose.words(n)) for n in (70, 50, 49, 90)
    )
    # Each 5-gram first occurs in a separate document, so no signature points to the full passage.
    composite_words = prose.words(60)
    for i in range(56):
        add_document(wrap_in_filler(" ".join(composite_words[i : i + 5])))
    for passage in (
        min_length_passage,
        short_passage,
        base_passage,
        " ".join(composite_words),
    ):
        add_document(wrap_in_filler(passage))
    frequent_ids = [add_document(wrap_in_filler(frequent_passage)) for _ in range(120)]
    words = base_passage.split()
    expected = {
        add_document(wrap_in_filler(min_length_passage.upper())): 50,
        add_document(wrap_in_filler(short_passage)): 0,
        add_document(
            wrap_in_filler(" ".join([*words[:45], "changed", *words[46:]]))
        ): 90,
        add_document(wrap_in_filler(" ".join(words[:45] + words[46:]))): 89,
        add_document(wrap_in_filler(" ".join([*words[:45], "added", *words[45:]]))): 91,
        add_document(wrap_in_filler(" ".join(composite_words))): 60,
        add_document(
            wrap_in_filler(
                f"{(intra_doc_passage := prose.text(80))} {intra_doc_passage}"
            )
        ): 0,
        add_document(
            wrap_in_filler(f"{prose.text(50_000)} end {frequent_passage}")
        ): 70,
        add_document("again " * 3000): 0,
        add_document("again " * 2000): 2000,
    }
    for text in EDGE_CASE_TEXTS * 2:
        add_document(text)

    removed = assert_passages_deduplicated(
        texts, collect_dicts(remove_repeated_passages(make_text_df(spark, texts)))
    )
    assert {doc_id: len(removed[doc_id]) for doc_id in expected} == expected
    assert [len(removed[doc_id]) for doc_id in frequent_ids] == [0] + [70] * 119


def test_finds_exact_duplicates_when_source_repeats_phrases(spark, prose):
    texts = []
    for _ in range(40):
        # The source contains each phrase of the passage separately, followed by the full passage.
        words = prose.words(55)
        phrases = [
            " ".join(words[i : i + 9] + prose.words(60, "de")) for i in range(0, 55, 5)
        ]
        texts += [
            " ".join([*phrases, *words]),
            " ".join([*prose.words(20, "es"), *words]),
        ]
    for _ in range(150):
        # The source repeats a few lines in random order; later texts quote 52-word excerpts.
        lines = [prose.words(prose.random.randint(6, 20)) for _ in range(3)]
        words = sum(prose.random.choices(lines, k=20), [])
        starts = prose.random.sample(range(len(words) - 52), 3)
        texts += [" ".join(words), *(" ".join(words[i : i + 52]) for i in starts)]
    for _ in range(150):
        # Texts sampled from the same lines share both exact and near-duplicate passages.
        lines = [prose.words(prose.random.randint(6, 20)) for _ in range(3)]
        texts += [
            " ".join(sum(prose.random.choices(lines, k=12), [])) for _ in range(4)
        ]
    texts = dict(enumerate(texts))
    assert_passages_deduplicated(
        texts, collect_dicts(remove_repeated_passages(make_text_df(spark, texts)))
    )


def test_finds_near_duplicates_despite_earlier_partial_matches(
    spark, prose, as_if_huge
):
    def wrap_in_filler(words: list[str]) -> str:
        return " ".join(
            [*prose.words(30, "es"), f"{len(texts)}a", *words, f"{len(texts)}b"]
        )

    def replace_words(words: list[str], *positions: int) -> list[str]:
        return [
            f"{len(texts)}c" if i in positions else word for i, word in enumerate(words)
        ]

    texts, duplicate_ids = [], []
    for case in range(60):
        words = prose.words(60)
        fragments = [words[i : i + 25] for i in range(0, 40, 5)]
        # Precede the source with distractors: fragments in separate documents, many less similar
        # variants, or fragments in the same document.
        if case % 3 == 0:
            for fragment in fragments:
                texts.append(wrap_in_filler(fragment))
        if case % 3 == 1:
            for _ in range(40):
                texts.append(wrap_in_filler(replace_words(words, 18, 42)))
        texts.append(
            " ".join(
                map(wrap_in_filler, [*fragments, words] if case % 3 == 2 else [words])
            )
        )
        duplicate_ids.append(len(texts))
        texts.append(wrap_in_filler(replace_words(words, 30)))

    texts = dict(enumerate(texts))
    baseline_texts = {
        doc_id: texts[doc_id]
        for duplicate_id in duplicate_ids
        for doc_id in (duplicate_id - 1, duplicate_id)
    }
    baseline_removed, removed = (
        assert_passages_deduplicated(
            corpus, collect_dicts(remove_repeated_passages(make_text_df(spark, corpus)))
        )
        for corpus in (baseline_texts, texts)
    )
    missed_ids = [
        doc_id
        for doc_id in duplicate_ids
        if not baseline_removed[doc_id] <= removed[doc_id]
    ]
    assert (
        not missed_ids
    ), f"other holders hid {len(missed_ids)} of {len(duplicate_ids)} near repeats"
    # Allow false negatives: about 3% of passages right at the threshold share too few min-hashes.
    for scenario in range(3):
        assert (
            sum(len(removed[doc_id]) >= 50 for doc_id in duplicate_ids[scenario::3])
            >= 18
        )


def test_avoids_all_pairs_comparison_for_near_duplicates(spark, prose, compared):
    # Synthetic near-duplicates, each with three word deletions and three substitutions.
    original, texts = prose.words(150), {}
    for doc_id in range(400):
        words = original.copy()
        for edit in range(3):
            del words[prose.random.randrange(len(words))]
            words[prose.random.randrange(len(words))] = f"{doc_id}x{edit}"
        texts[doc_id] = " ".join(words)
    removed = assert_passages_deduplicated(
        texts, collect_dicts(remove_repeated_passages(make_text_df(spark, texts)))
    )
    assert sum(map(bool, removed.values())) > 200
    assert sum(compared[1:]) < 20 * len(texts)


def test_avoids_all_pairs_comparison_for_repeated_words(
    spark, prose, as_if_huge, compared
):
    # Synthetic repetitive text. The n-grams first occur in the short texts, so the long texts
    # need an additional candidate source.
    texts = [f"{prose.text(50)} {'again ' * 5}" for _ in range(3)]
    texts += ["again " * 400 + f"{n}x " + "again " * 60 for n in range(10)]
    line = prose.text(30)
    texts += [f"{prose.text(30)} {line} {n}a" for n in range(3)]
    texts += [f"{line} " * 40 + f"{n}y {line} {line}" for n in range(30)]
    texts = dict(enumerate(texts))
    assert_passages_deduplicated(
        texts, collect_dicts(remove_repeated_passages(make_text_df(spark, texts)))
    )
    assert sum(compared[1:]) < 20 * len(texts)


def test_excerpt_index_matches_brute_force_search():
    def make_variant(num_edits: int) -> np.ndarray:
        words = np.arange(120, dtype=WORD_DTYPE)
        words[rng.choice(np.r_[0:58:3, 65:120:3], num_edits)] += 1_000
        return words

    rng = np.random.default_rng(1)
    config = PassageMatchConfig()
    match_count = 0
    texts = [make_variant(rng.integers(2, 9)) for _ in range(200)]
    ngrams = [ngram_hashes(words, config.ngram_words) for words in texts]
    excerpts = [
        {
            "doc_id": doc_id,
            "place": 60,
            "lead": 60,
            "set_size": 46,
            "words": words.tobytes(),
        }
        for doc_id, words in enumerate(texts)
    ]
    index = ExcerptIndex(pa.RecordBatch.from_pylist(excerpts), config)
    starts = set(range(15, 61))
    for doc_id, words in enumerate(texts):
        verifier = PassageVerifier(ngrams[doc_id], config)
        runs = [
            run
            for candidate in ngrams[:doc_id]
            for run in verifier.compare(5, 71, candidate, 0)[1]
        ]
        expected = starts & {i for run in runs for i in range(*run)}
        matches = index.search(doc_id, words.tobytes(), 60, 15, 61, 46)
        assert starts & {i for match in matches for i in range(*match[2:4])} == expected
        match_count += len(expected)
    assert 0 < match_count < len(texts) * len(starts)


def test_finds_rare_matches_when_candidates_span_many_blocks(spark, prose, configure):
    def make_variant(*replaced_positions: int) -> str:
        return " ".join(
            f"other{i}" if i in replaced_positions else word
            for i, word in enumerate(words)
        )

    configure(ROWS_PER_KEY, 2)
    words = prose.words(50)
    positions = range(5, 46, 5)
    # These variants differ pairwise by at least two words. Each of the 20 texts appended
    # afterwards differs from a few of them by only one word.
    texts = [make_variant(*subset) for subset in combinations(positions, 4)]
    duplicate_ids = range(len(texts), len(texts) + 20)
    texts += [
        make_variant(*subset)
        for subset in prose.random.sample([*combinations(positions, 5)], 20)
    ]
    texts = dict(enumerate(texts))
    removed = assert_passages_deduplicated(
        texts, collect_dicts(remove_repeated_passages(make_text_df(spark, texts)))
    )
    assert {
        doc_id: len(removed_positions)
        for doc_id, removed_positions in removed.items()
        if removed_positions
    } == dict.fromkeys(duplicate_ids, 50)


def test_preserves_whitespace_columns_and_null_id_rows(spark, prose):
    passage = prose.text(60, "de")
    rows = [
        (1, passage),
        (2, passage),
        (3, f"Ä  b\n{passage}\n\nc"),
        (4, f" d\t{passage} "),
        (None, passage),
    ]
    documents_df = with_clashing_columns(make_text_df(spark, [*rows, rows[0], rows[2]]))
    deduplicated_df = remove_repeated_passages(documents_df, report_as="cuts")
    assert deduplicated_df.columns == [*documents_df.columns, "cuts"]
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        rows[4],
        rows[0],
        (2, ""),
        (3, "Ä  b\nc"),
        (4, " d"),
    ]
    assert collect_sorted_tuples(
        deduplicated_df.select("row", "passages", "`a.b c`").distinct()
    ) == [("row", "passages", "a.b c")]


def test_empty_table(spark):
    assert remove_repeated_passages(make_text_df(spark, [])).collect() == []
