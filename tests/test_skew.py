"""Test that skew handling shards hot keys while keeping results exact."""

import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from streetpulse.operators import skew
from streetpulse.operators.skew import SkewAwareGroups, ensure_parallelism
from tests.support.results import collect_sorted_tuples

LIMIT = 200


@pytest.fixture(scope="module")
def values():
    rng = random.Random(5)
    return {
        "even": [rng.lognormvariate(0, 3) for _ in range(6000)],
        "odd": [rng.gauss(0, 1) for _ in range(1001)],
        "two camps": [0.0] * 300 + [10.0] * 300,
        "mostly null": [None] * 400 + [1.0, 2.0],
        "cold": [3.0, 4.0, 9.0],
    }


@pytest.fixture(scope="module")
def rows(spark, values):
    pairs = [(key, value) for key, group in values.items() for value in group]
    indexed_rows = [(n, *pair) for n, pair in enumerate(pairs)]
    return spark.createDataFrame(indexed_rows, ["n", "key", "value"])


def test_hot_keys_are_split_into_balanced_shards(rows):
    sizes = Counter(
        collect_sorted_tuples(
            SkewAwareGroups(rows, ["key"], LIMIT)
            .with_shard(rows)
            .select("key", "shard")
        )
    )
    assert max(sizes.values()) < 1.3 * LIMIT
    assert [key for key, shard in sizes if shard == 0] == ["cold"]


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_salted_join_matches_left_join(spark, rows, monkeypatch, broadcast_limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    tags = [("even", 1), ("even", 2), ("cold", 3), ("unused", 4)]
    lookup_df = spark.createDataFrame(tags, ["key", "tag"])
    salted_df = SkewAwareGroups(rows, ["key"], LIMIT).join(rows, lookup_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        rows.join(lookup_df, "key", "left")
    )


def test_medians_are_exact_with_bounded_distinct_inputs(rows, values):
    groups = SkewAwareGroups(rows, ["key"], LIMIT)
    medians_df = (
        groups.with_median(rows, "value", "middle").select("key", "middle").distinct()
    )
    assert dict(collect_sorted_tuples(medians_df)) == {
        key: median(value for value in group if value is not None)
        for key, group in values.items()
    }
    inputs_by_key = defaultdict(set)
    for row in groups.with_median_input(rows, "value").collect():
        inputs_by_key[row.key].add(row.median_input)
    assert max(map(len, inputs_by_key.values())) <= LIMIT


def test_totals_match_with_and_without_sharding(rows):
    aggregations = {"size": count("*"), "top": F.max("value")}
    sharded_df = SkewAwareGroups(rows, ["key"], LIMIT).with_totals(rows, aggregations)
    unsharded_df = SkewAwareGroups(rows, ["key"]).with_totals(rows, aggregations)
    assert collect_sorted_tuples(
        sharded_df.select(unsharded_df.columns)
    ) == collect_sorted_tuples(unsharded_df)


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, numPartitions=parallelism)
    assert ensure_parallelism(df) is df
    assert ensure_parallelism(df.coalesce(1)).rdd.getNumPartitions() == parallelism
