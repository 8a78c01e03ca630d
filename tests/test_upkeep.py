"""Test that table maintenance jobs tolerate reruns, out-of-order loads and failures."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from streetpulse import plans
from streetpulse.feeds import FEEDS, PARKING, STATIONS, TRAFFIC
from streetpulse.functions.times import DAY, HOUR, utc_day
from streetpulse.plans.records.documents import valid_deliveries
from streetpulse.plans.upkeep.backfill import DocumentHistory
from streetpulse.plans.upkeep.dead_letters import replay_failures_table
from streetpulse.plans.upkeep.inventories import RackInventory
from streetpulse.plans.upkeep.retention import CounterHistory
from streetpulse.plans.upkeep.station_history import StationHistory
from streetpulse.sinks.indexes import index_table
from streetpulse.sinks.versioned_table import read_table
from streetpulse.sources.archive import archive_messages
from streetpulse.sources.history import keyed_records
from streetpulse.sources.tables import read_messages
from tests.support.failures import fail_commits
from tests.support.messages import (
    NOON,
    counter,
    iso,
    messages,
    parking_payload,
    station_payload,
    write_tables,
)
from tests.support.results import assert_same_rows, collect_dicts, collect_sorted_tuples


def test_station_upsert_handles_out_of_order_duplicate_and_failed_loads(
    spark, awkward, tmp_path, monkeypatch
):
    messages_df = read_messages(spark, awkward.data_dir, STATIONS)
    odd_df = messages_df.filter("message_id % 2 = 1")
    even_df = messages_df.filter("message_id % 2 = 0")
    history = StationHistory(spark, str(tmp_path))
    history.upsert(odd_df)
    rows_before = collect_sorted_tuples(history.table.read())

    fail_commits(monkeypatch, 2)
    with pytest.raises(OSError):
        history.upsert(even_df)
    assert collect_sorted_tuples(history.table.read()) == rows_before

    history.upsert(even_df)
    history.upsert(odd_df)
    assert_same_rows(
        collect_dicts(history.table.read()), awkward.rows("observation_upsert")
    )
    expected_quarantined = awkward.rows(
        "judged_payloads",
        "DISTINCT feed, message_id, payload, coalesce(reason, 'no_key') AS reason",
        """origin = 'delivered' AND feed = 'stations'
           AND (reason IS NOT NULL OR entity_id IS NULL OR event_time IS NULL)""",
    )
    assert_same_rows(
        collect_dicts(history.quarantine.read().drop("publish_day")),
        expected_quarantined,
    )


def test_rack_inventory_merge_handles_late_and_duplicate_listings(
    spark, awkward, tmp_path
):
    inventory = RackInventory(spark, str(tmp_path))
    listings_df = inventory.listings(keyed_records(spark, awkward.data_dir, PARKING))
    for day in (24, 27, 23, 26, 24):
        inventory.merge(listings_df.filter(col("listing_day") == date(2024, 10, day)))
    assert_same_rows(
        collect_dicts(inventory.read()), awkward.rows("rack_inventory_merge")
    )


def test_retention_recovers_from_failure_and_advances_incrementally(
    spark, awkward, tmp_path, monkeypatch
):
    def run_retention(**kwargs):
        return collect_dicts(
            plans.history_retention(spark, awkward.data_dir, str(tmp_path), **kwargs)
        )

    fail_commits(monkeypatch, 2)
    with pytest.raises(OSError):
        run_retention()
    readings_df = (
        CounterHistory(spark, str(tmp_path)).table.read().filter("tier = 'raw'")
    )
    assert readings_df.count() == len(
        awkward.rows("observed_records", "1", "feed = 'intensity'")
    )

    run_retention(cutoff=datetime(2024, 10, 27, 11, tzinfo=UTC))
    for _ in range(2):
        assert_same_rows(run_retention(), awkward.rows("history_retention"))


def test_retention_ingests_new_readings_once_and_applies_corrections(spark, tmp_path):
    def make_reading(message_id, hours, value):
        payload = counter(modified=iso(NOON + hours * HOUR), intensidad=str(value))
        return message_id, NOON + DAY, None, payload

    def run_retention(*rows):
        data_dir = write_tables(tmp_path / "in", intensity_messages=rows)
        return [
            row[2:]
            for row in collect_sorted_tuples(
                plans.history_retention(spark, data_dir, str(tmp_path))
            )
        ]

    initial_rows = [make_reading(1, 0, 10), make_reading(2, 24, 1)]
    assert run_retention(*initial_rows) == [
        ("daily", 1, 10, 10, 10),
        ("raw", 1, 1, 1, 1),
    ]
    extended_rows = [
        *initial_rows,
        make_reading(3, 0, 20),
        make_reading(4, 1, 40),
        make_reading(5, 24, 2),
        make_reading(6, 25, 3),
    ]
    expected_raw = [("raw", 1, 2, 2, 2), ("raw", 1, 3, 3, 3)]
    assert run_retention(*extended_rows) == [("daily", 2, 20, 40, 30), *expected_raw]

    table = CounterHistory(spark, str(tmp_path)).table
    version = table.version
    assert (
        run_retention(*extended_rows) == [("daily", 2, 20, 40, 30), *expected_raw]
        and table.version == version
    )
    assert run_retention(make_reading(7, 1, 40), make_reading(8, 2, 60)) == [
        ("daily", 3, 20, 60, 40),
        *expected_raw,
    ]


def test_document_sink_appends_new_rows_exactly_once(spark, tmp_path, monkeypatch):
    def run_sink(rows):
        plans.document_sink(
            spark, write_tables(tmp_path / "in", parking_messages=rows), str(tmp_path)
        )
        stored_df = spark.read.json(f"{tmp_path}/documents/{PARKING.index}")
        return "".join(
            rack_id for (rack_id,) in collect_sorted_tuples(stored_df.select("id"))
        )

    a, b, c, d = messages(parking_payload(id=rack_id) for rack_id in "abcd")
    fail_commits(monkeypatch, *range(6, 11))
    with pytest.raises(OSError):
        run_sink([a, b])
    monkeypatch.undo()
    assert run_sink([a, b, b]) == "abb"
    assert (
        run_sink([c, a, a, b, b, d, d]) == run_sink([a, a, b, b, c, d, d]) == "aabbcdd"
    )


def test_each_upsert_load_pushes_down_publish_time_filters(
    spark, tmp_path, monkeypatch, capsys, configure
):
    configure("spark.sql.maxMetadataStringLength", 500)
    monkeypatch.setattr(StationHistory, "upsert", lambda self, df: df.explain())
    plans.observation_upsert(
        spark, write_tables(tmp_path, station_messages=messages([station_payload()]))
    )
    plan = capsys.readouterr().out
    assert (
        plan.count("GreaterThanOrEqual(publish_time")
        == plan.count("LessThan(publish_time")
        == 3
    )


def test_dead_letter_replay_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        outcomes = collect_dicts(
            plans.dead_letter_replay(spark, awkward.data_dir, str(tmp_path))
        )
    for feed in FEEDS:
        feed_outcomes = [row for row in outcomes if row["feed"] == feed.name]
        recovered_ids = sorted(
            (row["message_id"],)
            for row in feed_outcomes
            if row["outcome"] == "recovered"
        )
        indexed_df = index_table(spark, str(tmp_path), feed).read().select("message_id")
        assert recovered_ids and collect_sorted_tuples(indexed_df) == recovered_ids

    failures = collect_dicts(replay_failures_table(spark, str(tmp_path)).read())
    reason_counts = Counter(row["outcome"] for row in outcomes)
    del reason_counts["recovered"], reason_counts["already_delivered"]
    assert Counter(row["reason"] for row in failures) == reason_counts
    assert all(
        b"Pla\xe7a" in row["payload_bytes"]
        for row in failures
        if row["message_id"] == -2
    )


def test_backfill_overwrites_only_requested_days(spark, awkward, tmp_path):
    messages_df = read_messages(spark, awkward.data_dir, TRAFFIC)
    first_day, middle_day, last_day = (date(2024, 10, day) for day in (26, 27, 28))
    history = DocumentHistory(spark, TRAFFIC, str(tmp_path))
    archive_messages(messages_df, str(tmp_path / "full"), TRAFFIC)
    without_middle_day_df = messages_df.filter(utc_day("publish_time") != middle_day)
    archive_messages(without_middle_day_df, str(tmp_path / "cut"), TRAFFIC)

    history.backfill(str(tmp_path / "full"), first_day, last_day)
    counts = collect_sorted_tuples(history.daily_counts())
    assert (
        sum(documents + rejects for _, _, documents, rejects, _ in counts)
        == messages_df.count()
    )
    history.backfill(str(tmp_path / "cut"), middle_day, last_day)
    assert collect_sorted_tuples(history.daily_counts()) == [counts[0], counts[2]]
    history.backfill(str(tmp_path / "full"), first_day, middle_day)
    assert collect_sorted_tuples(history.daily_counts()) == counts
    documents_df = history.documents.read().drop("publish_day", "entity_id")
    assert_same_rows(collect_dicts(documents_df), awkward.rows("traffic_status"))


def test_quarantine_writes_valid_rows_to_separate_partition(spark, awkward, tmp_path):
    plans.quarantine(spark, awkward.data_dir, str(tmp_path))
    valid_df = read_table(spark, f"{tmp_path}/sorted_deliveries", {"valid"})
    columns = ["feed", "message_id", "publish_time"]
    expected = awkward.rows("valid_deliveries", ", ".join(columns))
    assert_same_rows(collect_dicts(valid_df.select(columns)), expected)
    assert valid_df.filter("payload IS NOT NULL").isEmpty()

    for feed in FEEDS:
        stored_df = valid_deliveries(spark, str(tmp_path), feed)
        parsed_df = feed.decode(read_messages(spark, awkward.data_dir, feed))
        timestamped_dfs = (
            df.withColumn("ingested_at", col("publish_time"))
            for df in (stored_df, parsed_df)
        )
        assert_same_rows(*(collect_dicts(feed.documents(df)) for df in timestamped_dfs))
