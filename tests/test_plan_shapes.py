"""Tests for physical plan properties that cannot be verified from query results."""

import re
from types import SimpleNamespace

import pytest

from streetpulse import plans
from streetpulse.feeds import FEEDS, STATIONS
from streetpulse.sources.history import current, read_decoded_messages, keyed_records
from streetpulse.workspace import get_shared_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_documents_plan_has_no_shuffle_or_python_udf(spark, sample, plan_of, feed):
    messages_df = spark.read.parquet(f"{sample.data_dir}/{feed.table}.parquet")
    plan = plan_of(feed.documents(feed.decode(messages_df)))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "ReadSchema: struct<message_id:bigint,payload:string>" in plan


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_filters_do_not_repeat_parsing_or_reprojection(spark, sample, plan_of, feed):
    unfiltered_df = feed.locate(
        feed.with_fields(read_decoded_messages(spark, sample.data_dir, feed))
    )
    keyed_df = feed.locate(keyed_records(spark, sample.data_dir, feed))
    unfiltered_plan = plan_of(unfiltered_df)
    filtered_plan = plan_of(keyed_df.filter("lat > 0 AND value > 0"))
    for expensive_call in ("from_json(", "RLIKE(", "ASIN(", "md5("):
        assert filtered_plan.count(expensive_call) == unfiltered_plan.count(
            expensive_call
        )


def test_latest_record_uses_partial_window_limit_before_shuffle(spark, sample, plan_of):
    plan_lines = plan_of(
        current(spark, sample.data_dir, STATIONS).select("free_bikes")
    ).splitlines()
    shuffle_index = next(
        n for n, line in enumerate(plan_lines) if "hashpartitioning(entity_id" in line
    )
    assert (
        "WindowGroupLimit" in plan_lines[shuffle_index + 1]
        and "Partial" in plan_lines[shuffle_index + 1]
    )


@pytest.mark.parametrize("job", [plans.congestion_episodes, plans.station_stockouts])
def test_entity_history_is_not_shuffled_into_one_partition(spark, sample, plan_of, job):
    plan = plan_of(job(spark, sample.data_dir))
    assert not re.search(
        r"hashpartitioning\(entity_id#\d+, \d+\)|SinglePartition|Join", plan
    )
    assert plan.count("FileScan") == 1


def test_snapshot_reconcile_scans_snapshots_once(spark, sample, plan_of):
    plan = plan_of(plans.snapshot_reconcile(spark, sample.data_dir))
    assert plan.count("FileScan parquet [snapshot_id") == 1


@pytest.mark.parametrize(
    ("master", "setting", "expected"),
    [
        ("yarn", "hdfs://shared", "hdfs://shared"),
        ("local[2]", None, "streetpulse-"),
        ("yarn", None, None),
    ],
)
def test_checkpoint_dir_is_required_outside_local_mode(master, setting, expected):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": setting}
    )
    if expected:
        assert expected in get_shared_folder(session)
    else:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_shared_folder(session)
