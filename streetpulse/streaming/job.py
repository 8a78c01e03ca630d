"""Checkpointing, restart handling and supervision shared by all streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from threading import Event

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from streetpulse.operators.skew import ensure_parallelism
from streetpulse.sinks.change_table import ChangeTable, Span
from streetpulse.workspace import new_scratch_path

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2


class JobGroupError(RuntimeError):
    """Raised when any job in a group fails. ``failures`` maps job names to their exceptions."""

    def __init__(self, failures: Mapping[str, Exception]) -> None:
        super().__init__(f"failed jobs: {', '.join(failures)}")
        self.failures = dict(failures)


class StreamJob(ABC):
    """Base class for jobs that update tables under ``output_dir`` one micro-batch at a time.

    Progress is checkpointed alongside the tables. After a stop or a crash, a job with the same
    ``output_dir`` resumes from the first unfinished batch. That batch is replayed with the same
    rows, ingestion timestamp and load ID, so tables that already committed it can skip it.

    ``output_dir`` defaults to a new directory under the shared checkpoint directory.
    """

    name: str

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark, self.name)

    def table(
        self,
        name: str,
        schema: str,
        cluster_by: Span,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> ChangeTable:
        """Open a change table owned by this job."""
        return ChangeTable(
            self.spark,
            f"{self.output_dir}/{self.name}/{name}",
            schema,
            cluster_by,
            combine,
        )

    @abstractmethod
    def process(self, batch: DataFrame, load_id: str) -> None:
        """Apply one micro-batch to the tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        stream: DataFrame,
        *,
        interval: str = "0 seconds",
        until_drained: bool = False,
    ) -> StreamingQuery:
        """Start a background query that triggers every ``interval`` or runs until drained."""
        timestamped = stream.withColumn("ingested_at", current_timestamp())
        trigger = (
            {"availableNow": True} if until_drained else {"processingTime": interval}
        )
        return (
            timestamped.writeStream.queryName(f"{self.name} into {self.output_dir}")
            .option("checkpointLocation", f"{self.output_dir}/checkpoints/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def drain(self, stream: DataFrame, restarts: int = 0) -> DataFrame:
        """Process all available input, retrying up to ``restarts`` times, and return the result."""
        for restarts_left in range(restarts, -1, -1):
            query = self.start(stream, until_drained=True)
            try:
                query.awaitTermination()
                break
            except StreamingQueryException:
                if not restarts_left:
                    raise
                log.warning("%s failed and is restarted from its checkpoint", self.name)
            finally:
                query.stop()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep load IDs unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.process(
            ensure_parallelism(batch), f"{self.name}-{query_id}-{batch_id:08d}"
        )


def run_concurrently(
    streams: Mapping[StreamJob, DataFrame],
    *,
    interval: str = "0 seconds",
    until_drained: bool = False,
    stop: Event | None = None,
) -> None:
    """Start each job on its stream, and wait until all have terminated or ``stop`` is set.

    A failure is logged immediately and does not stop the other jobs. If any job failed, a
    ``JobGroupError`` listing the failed jobs is raised at the end.
    """
    stop = stop or Event()
    running, failures = {}, {}

    def record_failure(job: StreamJob, failure: Exception) -> None:
        log.error("%s failed: %s", job.name, failure)
        failures[job.name] = failure

    try:
        for job, stream in streams.items():
            try:
                running[job] = job.start(
                    stream, interval=interval, until_drained=until_drained
                )
            except (PySparkException, Py4JJavaError) as start_error:
                record_failure(job, start_error)
        while running and not stop.wait(_POLL_SECONDS):
            for job in [job for job, query in running.items() if not query.isActive]:
                if (failure := running.pop(job).exception()) is not None:
                    record_failure(job, failure)
    finally:
        for query in running.values():
            query.stop()
    if failures:
        raise JobGroupError(failures) from next(iter(failures.values()))
