"""Base feed classes for parsing, validating and transforming messages into records."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import BinaryType, StructType

from streetpulse.functions.evaluation import add_pushdown_barrier
from streetpulse.functions.strict_json import KeyPath, get_reject_reason, parse_object

BAD_GEOMETRY = "bad_geometry"
BAD_NUMBER = "bad_number"
BAD_STATUS = "bad_status"

# Sort key for publish order: the message with the greater values was published later.
PUBLISH_ORDER = ("publish_time", "message_id")

REJECT_SCHEMA = "feed string, message_id bigint, payload string, reason string"


class Conversion(NamedTuple):
    """A column derived from ``body``. Messages failing ``is_sound`` are rejected with ``fault``."""

    name: str
    value: Column
    fault: str
    is_sound: Callable[[Column], Column] = isnotnull


@dataclass(frozen=True, kw_only=True)
class Feed:
    """A stream of JSON messages and the target index for its documents.

    Works on both batch and streaming DataFrames, without a shuffle or a Python task.

    Attributes:
        name: Feed name used in quarantine tables, checkpoints and reports.
        index: Name of the target index.
        schema: The required keys as Spark DDL. Other keys are ignored.
        transform: Maps each valid message to zero or more documents. It reads ``body``, the
            conversion columns and the ``ingested_at`` timestamp, and passes through the columns
            named in its second argument.
        conversions: Returns the feed-specific conversions and checks, most severe failure first.
    """

    name: str
    index: str
    schema: str
    transform: Callable[[DataFrame, Sequence[str]], DataFrame]
    conversions: Callable[[], Sequence[Conversion]] = tuple

    def decode(self, messages: DataFrame) -> DataFrame:
        """Parse ``payload``, adding ``body``, conversion columns and ``reason`` (null if valid).

        A binary payload must be valid UTF-8; malformed bytes are never replaced.
        """
        text = col("payload")
        if messages.schema["payload"].dataType == BinaryType():
            text = try_validate_utf8(text.cast("string"))
        body, conversions, reason = self._decoding
        parsed = messages.withColumn("_json", text).withColumn("body", body)
        validated = (
            parsed.withColumns(conversions).withColumn("reason", reason).drop("_json")
        )
        return add_pushdown_barrier(validated, "body", *conversions, "reason")

    def documents(
        self, decoded: DataFrame, keep: Sequence[str] = ("message_id",)
    ) -> DataFrame:
        """Transform valid messages into documents, with the ``keep`` columns first."""
        if "ingested_at" not in decoded.columns:
            decoded = decoded.withColumn("ingested_at", current_timestamp())
        return self.transform(decoded.filter("reason IS NULL"), keep)

    def rejects(self, decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return quarantine rows for invalid messages, with the ``keep`` columns last."""
        return decoded.filter("reason IS NOT NULL").select(
            lit(self.name).alias("feed"), "message_id", "payload", "reason", *keep
        )

    @cached_property
    def _decoding(self) -> tuple[Column, dict[str, Column], Column]:
        """Column expressions for ``decode``, cached because every micro-batch needs them."""
        schema = StructType.fromDDL(self.schema)
        text = col("_json")
        conversions = self.conversions()
        reason = coalesce(
            get_reject_reason(text, col("body"), schema),
            *(
                when(c.is_sound(col(c.name)), None).otherwise(c.fault)
                for c in conversions
            ),
        )
        return (
            parse_object(text, schema),
            {c.name: c.value for c in conversions},
            reason,
        )


@dataclass(frozen=True, kw_only=True)
class MapFeed(Feed):
    """A feed of geolocated entities with one primary metric.

    Attributes:
        table: Name of the message history table.
        response_path: Key path to the entity array in a source response.
        id_path: Key path to the entity id in a payload, if it has one.
        timed: Whether messages carry an event time. Feeds without one are inventories.
        metric: The record column displayed on the map.
        fields: Returns a record's typed columns, including ``entity_id`` and ``event_time``.
        locate: Adds ``lat`` and ``lon`` to records. This is a separate step so that a report can
            filter or aggregate first and reproject only the remaining rows.
    """

    table: str
    response_path: KeyPath
    id_path: KeyPath | None
    timed: bool
    metric: str
    fields: Callable[[], dict[str, Column]]
    locate: Callable[[DataFrame], DataFrame]

    def with_fields(self, decoded: DataFrame) -> DataFrame:
        """Add typed fields, ``feed``, ``metric`` and ``value``, meaningful only for valid rows."""
        return decoded.withColumns(self._fields)

    def records(self, decoded: DataFrame) -> DataFrame:
        """Return one typed record per valid message."""
        return self.with_fields(decoded.filter("reason IS NULL"))

    def keyed_records(self, decoded: DataFrame) -> DataFrame:
        """Return records with a non-null ``entity_id`` and, for timed feeds, ``event_time``."""
        key_cols = ("entity_id", "event_time") if self.timed else ("entity_id",)
        records = add_pushdown_barrier(self.records(decoded), *key_cols)
        return records.filter(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))

    @property
    def recency(self) -> tuple[str, ...]:
        """Columns that sort an entity's records from oldest to newest."""
        return ("event_time", *PUBLISH_ORDER) if self.timed else PUBLISH_ORDER

    @cached_property
    def _fields(self) -> dict[str, Column]:
        fields = self.fields()
        value = fields.get(self.metric, col(self.metric)).cast("double")
        return {
            **fields,
            "feed": lit(self.name),
            "metric": lit(self.metric),
            "value": value,
        }


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out ``payload`` except in quarantined rows, which halves the size of a cached batch."""
    return decoded.withColumn("payload", expr("if(reason IS NULL, NULL, payload)"))
