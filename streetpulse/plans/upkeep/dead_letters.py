"""Replay messages from the broker's dead-letter queue."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from streetpulse.feeds import FEEDS, MapFeed
from streetpulse.operators.unions import union_all, parallel_union
from streetpulse.sinks.append_table import AppendTable
from streetpulse.sinks.indexes import index_table
from streetpulse.sources.tables import read_dead_letters, read_messages
from streetpulse.workspace import materialise, new_scratch_path

_KEY = ["feed", "message_id"]
_OUTCOME_COLUMNS = [*_KEY, "outcome", "entity_id", "event_time", "value"]


def replay_failures_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of dead letters that failed replay, with their raw payload and reason."""
    schema = "feed string, message_id bigint, payload_bytes binary, reason string"
    return AppendTable(spark, f"{output_dir}/quarantine/dead_letters", schema)


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index valid, undelivered dead letters and return an outcome for every message.

    Writes to the indexes that the feed jobs maintain under the same ``output_dir``. Messages that
    are already indexed are skipped, so replays are idempotent.
    """
    output_dir = output_dir or new_scratch_path(spark, "replay")
    load = f"replay-{uuid.uuid4().hex}"
    dead_letters = materialise(_prepare_dead_letters(spark, data_dir))
    pending = dead_letters.filter("outcome IS NULL").withColumn(
        "payload", col("payload_bytes")
    )

    def replay_feed(feed: MapFeed) -> DataFrame:
        decoded = feed.decode(pending.filter(col("feed") == feed.name))
        index = index_table(spark, output_dir, feed)
        index.append(
            feed.documents(decoded).join(index.read(), "message_id", "left_anti"), load
        )
        return feed.with_fields(decoded).selectExpr(
            *_KEY,
            "payload_bytes",
            "coalesce(reason, 'recovered') AS outcome",
            *(
                f"if(reason IS NULL, {name}, NULL) AS {name}"
                for name in _OUTCOME_COLUMNS[3:]
            ),
        )

    replayed = parallel_union(spark, FEEDS, replay_feed)
    skipped = dead_letters.filter("outcome IS NOT NULL")
    outcomes = materialise(replayed.unionByName(skipped, allowMissingColumns=True))

    failures_table = replay_failures_table(spark, output_dir)
    failed = outcomes.filter("outcome NOT IN ('recovered', 'already_delivered')")
    new_failures = failed.join(failures_table.read(), _KEY, "left_anti")
    failures_table.append(new_failures.withColumnRenamed("outcome", "reason"), load)
    return outcomes.select(_OUTCOME_COLUMNS)


def _prepare_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dead letters and set ``outcome`` for unknown feeds and delivered messages."""
    dead_letters = read_dead_letters(spark, data_dir)
    message_keys = union_all(
        read_messages(spark, data_dir, feed).select(
            lit(feed.name).alias("feed"), "message_id"
        )
        for feed in FEEDS
    )
    delivered = (
        message_keys.join(dead_letters, _KEY, "left_semi")
        .distinct()
        .withColumn("seen", lit(True))
    )
    outcome = when(
        ~col("feed").isin([feed.name for feed in FEEDS]), "unknown_feed"
    ).when(col("seen"), "already_delivered")
    deduplicated = dead_letters.dropDuplicates(_KEY).join(delivered, _KEY, "left")
    return deduplicated.withColumn("outcome", outcome).drop("seen")
