"""Streaming sources for feed messages and API snapshots."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, xxhash64

from streetpulse.feeds import Feed, MapFeed
from streetpulse.operators.unions import union_all
from streetpulse.sources.tables import MESSAGE_SCHEMA, SNAPSHOT_SCHEMA, SNAPSHOT_TABLE

# Micro-batch size limit, in bytes per core, when processing a backlog of files.
_BATCH_BYTES_PER_CORE = 32 * 2**20

_FILE_FORMATS = frozenset({"avro", "csv", "json", "orc", "parquet", "xml"})

# Maps each message column to an expression over Spark's Kafka source columns.
KAFKA_COLUMNS = {
    "message_id": "shiftleft(bigint(partition), 48) + offset",
    "publish_time": "timestamp",
    "message_key": "key",
    "payload": "value",
}


@dataclass(frozen=True)
class Subscription:
    """Streaming source configuration for a feed's messages.

    Attributes:
        location: A directory, a topic for ``kafka``, or a connector-specific path. May be
            empty if ``options`` fully configures the source.
        format: The name of any installed streaming source. With ``text``, files hold one payload
            per line, and line order is treated as publish order.
        options: Spark source options, such as ``maxFilesPerTrigger``.
        columns: For a source with a custom schema, SQL expressions for ``message_id``,
            ``publish_time``, ``payload`` (string or binary) and optionally ``message_key``.
        schema: The file schema, if it differs from the message schema. Non-file sources provide
            their own.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read a stream of ``message_id``, ``publish_time``, ``message_key`` and ``payload``."""
        if self.format == "kafka":
            reader = spark.readStream.format("kafka").option("subscribe", self.location)
            return map_connector_records(
                reader.options(**self.options).load(),
                KAFKA_COLUMNS | dict(self.columns),
            )
        if self.format == "text":
            records = _lines_to_messages(self.files(spark, "value string"))
        elif self.format in _FILE_FORMATS:
            records = self.files(spark, self.schema or MESSAGE_SCHEMA)
        else:
            records = spark.readStream.load(
                self.location or None, self.format, self.schema, **self.options
            )
        return map_connector_records(records, self.columns) if self.columns else records

    def files(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source directory and its subdirectories as a file stream."""
        options = {"recursiveFileLookup": "true", **self.options}
        if "maxFilesPerTrigger" not in options:
            batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
            options.setdefault("maxBytesPerTrigger", str(batch_bytes))
        return spark.readStream.load(self.location, self.format, schema, **options)


def map_connector_records(
    records: DataFrame, columns: Mapping[str, str] = KAFKA_COLUMNS
) -> DataFrame:
    """Map connector records to the message schema. Unmapped columns are selected by name."""
    key_expr = "message_key" if "message_key" in records.columns else "NULL"
    defaults = {
        "message_id": "message_id",
        "publish_time": "publish_time",
        "message_key": key_expr,
        "payload": "payload",
    }
    if unknown_columns := columns.keys() - defaults.keys():
        raise ValueError(
            f"a message has no column {', '.join(sorted(unknown_columns))}"
        )
    mapped = records.select(
        *(expr(sql).alias(name) for name, sql in {**defaults, **columns}.items())
    )
    return mapped.selectExpr(
        "bigint(message_id) AS message_id",
        "timestamp(publish_time) AS publish_time",
        "string(message_key) AS message_key",
        "payload",
    )


def union_streams(streams: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the message streams of several feeds, adding a ``feed`` column to identify each."""
    return union_all(
        df.withColumn("feed", lit(feed.name)) for feed, df in streams.items()
    )


def read_message_stream(spark: SparkSession, data_dir: str, feed: MapFeed) -> DataFrame:
    """Read a feed's message table as a stream."""
    return _table_subscription(data_dir, feed.table).messages(spark)


def read_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API snapshot table as a stream."""
    return _table_subscription(data_dir, SNAPSHOT_TABLE).files(spark, SNAPSHOT_SCHEMA)


def _table_subscription(data_dir: str, table: str) -> Subscription:
    # The file stream source rejects a single-file path, but accepts a glob that matches one.
    return Subscription(f"{data_dir}/{{{table}.parquet}}")


def _lines_to_messages(lines: DataFrame) -> DataFrame:
    """Wrap raw lines as messages, using the file's modification time and ids in line order."""
    file_base_id = shiftrightunsigned(xxhash64("_metadata.file_path"), 2)
    messages = lines.select(
        (file_base_id + col("_metadata.file_block_start")).alias("message_id"),
        col("_metadata.file_modification_time").alias("publish_time"),
        lit(None).cast("string").alias("message_key"),
        col("value").cast("binary").alias("payload"),
    )
    return messages.mapInArrow(_assign_line_ids, messages.schema.toNullable())


def _assign_line_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign sequential line ids, starting from each file block's base id.

    A block has fewer lines than bytes, so the id ranges of a file's blocks do not overlap.
    """
    block_offsets: dict[int, int] = {}
    for batch in batches:
        block_ids = batch["message_id"].to_numpy()
        ids = block_ids.copy()
        for block_id, line_count in zip(*np.unique(block_ids, return_counts=True)):
            offset = block_offsets.get(block_id, 0)
            ids[block_ids == block_id] += np.arange(offset, offset + line_count)
            block_offsets[block_id] = offset + line_count
        yield batch.set_column(0, "message_id", pa.array(ids))
