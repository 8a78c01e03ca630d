"""Feed documents and rejected messages, computed in batch from the message tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from streetpulse.feeds import (
    FEEDS,
    INTENSITY,
    LANES,
    PARKING,
    STATIONS,
    TRAFFIC,
    MapFeed,
)
from streetpulse.feeds.base import drop_valid_payloads
from streetpulse.operators.unions import union_all, parallel_union
from streetpulse.parallel import parallel_map
from streetpulse.sinks.folders import Folder
from streetpulse.sinks.indexes import search_index_sink
from streetpulse.sinks.transports import FolderTransport
from streetpulse.sinks.versioned_table import read_table, refresh_table
from streetpulse.sources.history import read_decoded_messages
from streetpulse.sources.increments import IncrementalLoadPlan
from streetpulse.sources.tables import read_messages
from streetpulse.workspace import new_scratch_path

_ENVELOPE_COLUMNS = ("message_id", "publish_time", "message_key")


def traffic_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document per valid traffic delivery, with numeric status and lat/lon geometry."""
    return TRAFFIC.documents(read_decoded_messages(spark, data_dir, TRAFFIC))


def bike_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document per valid parking delivery, with flattened rack fields and location."""
    return PARKING.documents(read_decoded_messages(spark, data_dir, PARKING))


def vehicle_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document per valid counter delivery, with numeric reading and location."""
    return INTENSITY.documents(read_decoded_messages(spark, data_dir, INTENSITY))


def bike_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document per valid lane delivery, stamped with publish time for reproducibility."""
    messages = read_decoded_messages(spark, data_dir, LANES)
    return LANES.documents(messages.withColumn("ingested_at", col("publish_time")))


def bike_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document per valid station delivery, with flattened availability and location."""
    return STATIONS.documents(read_decoded_messages(spark, data_dir, STATIONS))


def quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all deliveries into valid and rejected, and return the rejects with their reason.

    A single pass writes both, with their envelope columns, to the ``valid`` and ``rejected``
    partitions of the ``sorted_deliveries`` table. Rejected rows keep their raw payload. Valid rows
    are stored parsed, in a column named after the feed, so ``valid_deliveries`` does not need
    to parse them again.
    """

    def classify_deliveries(feed: MapFeed) -> DataFrame:
        messages = drop_valid_payloads(read_decoded_messages(spark, data_dir, feed))
        parsed = struct("body", *(conversion.name for conversion in feed.conversions()))
        return messages.withColumn(
            feed.name, when(isnull("reason"), parsed)
        ).selectExpr(
            f"'{feed.name}' AS feed",
            *_ENVELOPE_COLUMNS,
            "payload",
            "reason",
            "if(reason IS NULL, 'valid', 'rejected') AS outcome",
            feed.name,
        )

    deliveries = union_all(
        parallel_map(spark, classify_deliveries, FEEDS), fill_missing=True
    )
    table = refresh_table(
        deliveries, output_dir, "sorted_deliveries", divided_by="outcome"
    )
    return table.read({"rejected"}).select("feed", "message_id", "payload", "reason")


def valid_deliveries(spark: SparkSession, output_dir: str, feed: MapFeed) -> DataFrame:
    """Read a feed's deliveries that passed ``quarantine``, ready to build documents or records."""
    valid = read_table(spark, f"{output_dir}/sorted_deliveries", {"valid"})
    return valid.filter(col("feed") == feed.name).select(
        *_ENVELOPE_COLUMNS, "reason", f"{feed.name}.*"
    )


def document_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bulk-load every feed's documents into a folder index and profile the indexed fields.

    Loads are incremental: a rerun with the same ``output_dir`` sends exactly the rows added since
    the previous run.
    """
    output = Folder(spark, output_dir or new_scratch_path(spark, "documents"))
    transport = FolderTransport(f"{output.uri}/documents")

    def index_feed(feed: MapFeed) -> DataFrame:
        output.make(f"documents/{feed.index}")
        sink = search_index_sink(spark, output.path, feed, transport)
        load_plan = IncrementalLoadPlan(spark, output / f"increments/{feed.index}")
        messages = read_messages(spark, data_dir, feed)
        for load_id, batch in load_plan.pending(
            messages, finished=sink.refusals.loads()
        ):
            sink.append(feed.documents(feed.decode(batch)), load_id)
        indexed_documents = spark.read.text(output / f"documents/{feed.index}")
        return indexed_documents.withColumn("feed", lit(feed.name))

    return _profile_fields(parallel_union(spark, FEEDS, index_feed))


def _profile_fields(documents: DataFrame) -> DataFrame:
    """Compute each field's position, document count and null count per feed.

    Documents are pre-aggregated by field layout. Values are parsed only if the JSON text contains
    ``null``.
    """
    null_keys = "map_keys(map_filter(from_json(value, 'map<string, string>'), (k, v) -> v IS NULL))"
    layouts = documents.selectExpr(
        "feed",
        "json_object_keys(value) AS fields",
        f"if(contains(value, 'null'), {null_keys}, array()) AS null_fields",
    )
    layout_counts = layouts.groupBy(*layouts.columns).count()
    return (
        layout_counts.selectExpr("*", "posexplode_outer(fields) AS (place, field)")
        .groupBy("feed", "field")
        .agg(
            expr("min(place) + 1 AS field_no"),
            expr("sum(count) AS documents"),
            expr(
                "sum(if(array_contains(null_fields, field), count, 0)) AS null_values"
            ),
        )
    )
