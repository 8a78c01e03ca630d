"""Tests for the shared operator helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from streetpulse.llm.common.arrays import find_covered_intervals
from streetpulse.llm.common.corpus import (
    IdSet,
    KeySummary,
    select_id_and_text,
    deduplicate_by_key,
)
from streetpulse.llm.common.tasks import (
    slice_by_size,
    iter_sorted_groups,
    sum_over_texts,
)
from streetpulse.llm.common.words import (
    ALPHANUMERIC,
    NON_SPACE,
    ngrams_by_text,
    split_words,
)
from tests.llm.corpora import (
    make_text_df,
    make_ngrams,
    plain_words,
    with_clashing_columns,
    words_of,
)
from tests.support.results import collect_sorted_tuples

TEXTS = st.lists(
    st.none() | st.text("aAb\0é., \n\t", max_size=60) | st.text(max_size=30)
)


def is_same_grouping(actual, expected):
    return len(actual) == len(expected) and len(set(zip(actual, expected))) == len(
        set(actual)
    ) == len(set(expected))


@settings(deadline=None)
@given(TEXTS, st.sampled_from([(NON_SPACE, words_of), (ALPHANUMERIC, plain_words)]))
def test_hashes_are_equal_iff_words_are_equal(texts, tokenization):
    alphabet, split = tokenization
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:], alphabet)
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert is_same_grouping(
        words.hashes(), [word for text in texts for word in split(text)]
    )
    bigram_hashes, _ = ngrams_by_text(words.hashes(), words.offsets, 2)
    assert is_same_grouping(
        bigram_hashes,
        [bigram for text in texts for bigram in make_ngrams(split(text), 2)],
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert len(set(split_words(variants).hashes())) == len(variants)


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9))), st.integers(1, 4))
def test_find_covered_intervals_matches_brute_force(intervals, min_coverage):
    starts, lengths = np.array(intervals, dtype=int).reshape(-1, 2).T
    actual = list(zip(*find_covered_intervals(starts, starts + lengths, min_coverage)))
    covered_points = [
        i
        for i in range(40)
        if sum(a <= i < a + n for a, n in intervals) >= min_coverage
    ]
    assert [i for start, end in actual for i in range(start, end)] == covered_points
    assert all(end not in covered_points for _, end in actual)


def test_slice_by_size_limits_size_and_preserves_rows():
    texts = pa.array(["x" * 30, None, "y" * 500, *["z" * 30] * 20])
    chunks = [texts[row_slice].to_pylist() for row_slice in slice_by_size(texts, 100)]
    assert sum(chunks, []) == texts.to_pylist() and max(map(len, chunks)) <= 3


def test_groups_are_merged_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [len(group) for group in iter_sorted_groups(batches, ["key"])] == [2, 3, 1]


def test_sum_over_texts_aggregates_all_partitions_and_chunks(spark):
    texts_df = spark.range(1000, numPartitions=7).selectExpr("string(id) AS text")

    def accumulate(totals, batch):
        np.add.at(totals, [int(text) * 40 for text in batch.to_pylist()], 1)
        totals[-1] += len(batch)

    totals = sum_over_texts(texts_df, accumulate, (40_000,))
    assert (totals[::40] == 1).all() and totals[-1] == 1000 and totals.sum() == 2000
    assert not sum_over_texts(texts_df.limit(0), accumulate, (40_000,)).any()


def test_invalid_utf8_bytes_are_replaced(spark):
    df = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert collect_sorted_tuples(select_id_and_text(df)) == [(1, "a�b")]


def test_deduplicate_by_key_keeps_max_text_and_all_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (3, "c"),
        (None, "d"),
        (None, "d"),
    ]
    input_df = with_clashing_columns(make_text_df(spark, rows))
    deduplicated_df = deduplicate_by_key(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(None, "d"), (None, "d"), (1, "b"), (2, None), (3, "c")]
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == expected


def test_hot_key_is_salted_and_large_id_set_is_not_broadcast(
    spark, as_if_huge, configure, capsys
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    joined_df = KeySummary.of(skewed_df, "key", {"least": F.min("id")}).join(
        skewed_df, "id"
    )
    assert joined_df.filter("least = key").count() == 3000
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 800
    )

    filtered_df = IdSet(skewed_df.select("key")).keep(skewed_df, "id")
    filtered_df.explain()
    assert filtered_df.count() == 1001 and "Broadcast" not in capsys.readouterr().out
