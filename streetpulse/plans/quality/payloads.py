"""Audits of raw feed payloads for schema drift and type coercion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    schema_of_variant,
    try_parse_json,
    xxhash64,
)

from streetpulse.feeds import FEEDS, LANES, TRAFFIC
from streetpulse.functions.numbers import is_digits
from streetpulse.operators.skew import ensure_parallelism
from streetpulse.operators.unions import union_all
from streetpulse.sources.history import records
from streetpulse.sources.tables import read_messages
from streetpulse.workspace import materialise, write_scratch_table

_JSON_TYPE = """
    CASE substring_index(schema_of_variant(value), '<', 1)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number'
    END
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message counts and publish time ranges per feed, key path and JSON type.

    Key paths go two levels deep. Payloads with the same inferred schema share their keys and
    types, so messages are counted per schema and only one sample of each is flattened.
    """
    messages = union_all(
        ensure_parallelism(read_messages(spark, data_dir, feed)).withColumn(
            "feed", lit(feed.name)
        )
        for feed in FEEDS
    )
    schema_hash = xxhash64(schema_of_variant(try_parse_json("payload"))).alias("shape")
    schema_stats = write_scratch_table(
        messages.select("feed", "message_id", "publish_time", schema_hash)
        .distinct()
        .groupBy("feed", "shape")
        .agg(
            count("*").alias("messages"),
            F.min("publish_time").alias("first_published"),
            F.max("publish_time").alias("last_published"),
            F.min("message_id").alias("message_id"),
        )
    )
    payloads = union_all(
        read_messages(spark, data_dir, feed).withColumn("feed", lit(feed.name))
        for feed in FEEDS
    )
    samples = schema_stats.join(payloads, ["feed", "message_id"]).dropDuplicates(
        ["feed", "shape"]
    )
    return (
        _extract_key_paths(samples)
        .selectExpr("* EXCEPT (value)", f"{_JSON_TYPE} AS json_type")
        .distinct()
        .groupBy("feed", "path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_published").alias("first_published"),
            F.max("last_published").alias("last_published"),
        )
    )


def status_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per raw and coerced status, exposing zeros from invalid or blank strings."""
    status_columns = ["feed", "raw_estado", "estado"]
    messages = union_all(
        records(spark, data_dir, feed).select(
            *status_columns, "entity_id", "message_id"
        )
        for feed in (TRAFFIC, LANES)
    ).distinct()
    status_counts = materialise(
        messages.groupBy(*status_columns).agg(
            (~is_digits(col("raw_estado"))).alias("defaulted"),
            count("*").alias("messages"),
            count_distinct("entity_id").alias("entities"),
        )
    )
    feed_totals = status_counts.groupBy("feed").agg(
        F.sum("messages").alias("feed_messages")
    )
    return status_counts.join(broadcast(feed_totals), "feed").selectExpr(
        "* EXCEPT (feed_messages)", "messages / feed_messages AS share"
    )


def _extract_key_paths(samples: DataFrame) -> DataFrame:
    """Flatten payloads two levels deep into one row per key, with ``path`` and variant ``value``."""
    map_template = "try_variant_get({}, '$', 'map<string, variant>')"
    top_level = samples.selectExpr(
        "* EXCEPT (payload)",
        f"explode({map_template.format('try_parse_json(payload)')}) AS (key, held)",
    )
    path_lambda = (
        "child -> struct(key || '.' || child.key AS path, child.value AS value)"
    )
    children_expr = (
        f"transform(map_entries({map_template.format('held')}), {path_lambda})"
    )
    return top_level.selectExpr(
        "* EXCEPT (key, held)",
        f"inline(array(struct(key AS path, held AS value)) || coalesce({children_expr}, array()))",
    )
