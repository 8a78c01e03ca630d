"""Split API snapshots, each a page or a full dataset, into one message per entity."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    schema_of_variant,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, VariantType

from streetpulse.feeds import FEEDS
from streetpulse.functions.evaluation import add_pushdown_barrier, let
from streetpulse.functions.strict_json import (
    KeyPath,
    build_nested_type,
    quote_lossy_numbers,
    unquote_fragile_numbers,
    extract_value,
    parse_single_value,
)

UNKNOWN_FEED = "unknown_feed"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"

INVALID_SNAPSHOT_SCHEMA = (
    "snapshot_id bigint, feed string, fetched_at timestamp, http_status int, body string, "
    "reason string"
)

# A message id packs the snapshot id with a 24-bit array index. If either overflows its bits,
# the id is negative: a 62-bit hash of the snapshot id plus the index, with the sign bit set.
_MESSAGE_ID = """
    if(shiftright(snapshot_id, 39) = 0 AND shiftright(element_no, 24) = 0,
       shiftleft(snapshot_id, 24),
       shiftleft(1L, 63) + shiftrightunsigned(xxhash64(snapshot_id), 2)) + element_no
"""

# Matches a JSON string that starts with a literal or escaped opening brace.
_QUOTED_BRACE = r'"(?:\{|\\u007[bB])'


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's parsed ``elements``, or a rejection ``reason`` if it is invalid.

    An element is the JSON text of an object, or null for any other value. Only invalid
    snapshots keep their ``body``.
    """
    reason = (
        when(~col("feed").isin([feed.name for feed in FEEDS]), UNKNOWN_FEED)
        .when(~col("http_status").eqNullSafe(200), HTTP_ERROR)
        .when(isnull("elements"), BAD_BODY)
    )
    parsed_df = add_pushdown_barrier(
        snapshots.withColumn("elements", _parse_elements()), "elements"
    )
    return parsed_df.withColumn("reason", reason).withColumn(
        "body", expr("if(reason IS NULL, NULL, body)")
    )


def filter_invalid_snapshots(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid snapshots with their body and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").drop("elements")


def extract_snapshot_messages(parsed_df: DataFrame) -> DataFrame:
    """Return one message per entity, with its ``feed``, ``snapshot_id`` and ``element_no``."""
    elements = parsed_df.filter("reason IS NULL").selectExpr(
        "* EXCEPT (http_status, body, elements, reason)",
        "posexplode(elements) AS (element_no, payload)",
    )
    return (
        elements.filter("payload IS NOT NULL")
        .withColumnRenamed("fetched_at", "publish_time")
        .withColumns(
            {"message_id": expr(_MESSAGE_ID), "message_key": _extract_entity_id()}
        )
    )


@cache
def _parse_elements() -> Column:
    branches = []
    for path in dict.fromkeys(feed.response_path for feed in FEEDS):
        feed_names = [feed.name for feed in FEEDS if feed.response_path == path]
        branches.append(when(col("feed").isin(feed_names), _extract_json_objects(path)))
    return when(col("http_status") == 200, coalesce(*branches))


def _extract_json_objects(path: KeyPath) -> Column:
    """Extract objects as JSON text, checking types only if a string could be mistaken for one."""
    texts = transform(_extract_json_array(path, StringType()), unquote_fragile_numbers)
    by_type = zip_with(
        texts,
        _extract_json_array(path, VariantType()),
        lambda text, value: when(schema_of_variant(value).startswith("OBJECT"), text),
    )
    by_prefix = transform(texts, lambda text: when(text.startswith("{"), text))
    return coalesce(when(col("body").rlike(_QUOTED_BRACE), by_type), by_prefix)


def _extract_json_array(path: KeyPath, element_type: DataType) -> Column:
    schema = build_nested_type(path, ArrayType(element_type))
    parsed = let(
        quote_lossy_numbers(col("body")), lambda body: parse_single_value(body, schema)
    )
    for key in path:
        parsed = parsed[key]
    return parsed


@cache
def _extract_entity_id() -> Column:
    payload = col("payload")
    return coalesce(
        *(
            when(
                col("feed") == feed.name,
                extract_value(payload, feed.id_path, StringType()),
            )
            for feed in FEEDS
            if feed.id_path
        )
    )
