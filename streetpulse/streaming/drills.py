"""Recovery drills that inject a failure into a feed to show that its tables are unaffected.

They verify the feed jobs' guarantees on a deployment's own storage.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from streetpulse.feeds import INTENSITY, Feed
from streetpulse.operators.unions import union_all
from streetpulse.sinks.append_table import AppendTable
from streetpulse.sinks.console import MetricsTap
from streetpulse.sinks.folders import Folder
from streetpulse.sinks.indexes import copy_index
from streetpulse.sources.subscriptions import read_message_stream
from streetpulse.streaming.feed_jobs import FeedJob
from streetpulse.workspace import new_scratch_path

_COUNTER_STATS_SCHEMA = "punto_medida string, records bigint, max_intensidad double"


class _FailOnceStorage(Folder):
    """Storage that fails once, after a load's files are written but before they are committed."""

    has_failed = False

    def publish(self, staging_name: str, name: str) -> None:
        if not self.has_failed:
            self.has_failed = True
            raise OSError("storage failure staged by a recovery drill")
        super().publish(staging_name, name)


def fan_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream counter readings to the console and an index that fails once, and compare the two.

    Returns the record count and maximum reading per ``consumer`` and counter. Console metrics
    cover everything that sink received, while index metrics are computed from the stored rows.
    """
    output_dir = output_dir or new_scratch_path(spark, "fan-out")
    metrics = AppendTable(
        spark, f"{output_dir}/console/{INTENSITY.name}", _COUNTER_STATS_SCHEMA
    )
    job = FeedJob(
        spark,
        INTENSITY,
        output_dir,
        [MetricsTap(summarise=_aggregate_counter_stats, tallies=metrics)],
    )
    index_stats = _aggregate_counter_stats(
        _drain_with_restart(job, read_message_stream(spark, data_dir, INTENSITY))
    )
    console_stats = (
        metrics.read()
        .groupBy("punto_medida")
        .agg(
            F.sum("records").alias("records"),
            F.max("max_intensidad").alias("max_intensidad"),
        )
    )
    return console_stats.selectExpr("'console' AS consumer", "*").union(
        index_stats.selectExpr("'index'", "*")
    )


def run_restart_drill(
    feed: Feed,
    stream: DataFrame,
    on_stopped: Callable[[], None],
    output_dir: str | None = None,
) -> DataFrame:
    """Drain a feed, let a backlog build up, then restart it with an injected failure.

    For each ``message_id``, returns the run that stored it (1 or 2) and its document and reject
    counts.
    """
    first_run = FeedJob(stream.sparkSession, feed, output_dir)
    first_run.drain(stream)
    run_no = when(col("load").isin(first_run.index.loads()), 1).otherwise(2)

    on_stopped()
    second_run = FeedJob(stream.sparkSession, feed, first_run.output_dir)
    _drain_with_restart(second_run, stream)
    return (
        second_run.deliveries()
        .groupBy("message_id")
        .agg(
            F.max(run_no).alias("run_no"),
            expr("count_if(indexed) AS documents"),
            expr("count_if(NOT indexed) AS rejects"),
        )
    )


def run_migration_drill(
    feed: Feed,
    stream: DataFrame,
    source: str,
    target: str,
    on_stopped: Callable[[], None],
    output_dir: str | None = None,
) -> DataFrame:
    """Drain a feed into the ``source`` index, copy it to ``target``, and resume writing there.

    Returns the final documents of both indexes, each labelled with its ``index_name``.
    """
    source_job = FeedJob(stream.sparkSession, replace(feed, index=source), output_dir)
    source_job.drain(stream)
    copy_index(source_job.spark, source_job.output_dir, feed, source, target)
    on_stopped()
    target_job = FeedJob(
        source_job.spark, replace(feed, index=target), source_job.output_dir
    )
    target_job.drain(stream)
    return union_all(
        job.result().withColumn("index_name", lit(job.feed.index))
        for job in (source_job, target_job)
    )


def _drain_with_restart(job: FeedJob, stream: DataFrame) -> DataFrame:
    job.index.folder = _FailOnceStorage(job.spark, job.index.folder.path)
    return job.drain(stream, restarts=1)


def _aggregate_counter_stats(documents: DataFrame) -> DataFrame:
    return documents.groupBy("punto_medida").agg(
        count("*").alias("records"), F.max("intensidad").alias("max_intensidad")
    )
