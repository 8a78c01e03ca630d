"""Inventory jobs for the feeds that publish a full daily snapshot: racks and lanes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lead, struct

from streetpulse.feeds import LANES, PARKING
from streetpulse.feeds.base import PUBLISH_ORDER, drop_valid_payloads
from streetpulse.functions.times import utc_day
from streetpulse.operators.ranking import latest
from streetpulse.sinks.indexes import partitioned_quarantine_table
from streetpulse.sinks.versioned_table import VersionedTable
from streetpulse.sources.history import read_decoded_messages, keyed_records
from streetpulse.workspace import (
    cached,
    materialise,
    new_scratch_path,
    write_scratch_table,
)

_RACK_SCHEMA = """
    id string, plazas double, tipo string, lat double, lon double,
    first_published timestamp, last_published timestamp, message_id bigint, listed boolean
"""


class RackInventory:
    """The latest record of every rack ever seen. ``listed`` flags those in the latest snapshot."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = f"{output_dir}/rack_inventory"
        self.table = VersionedTable(spark, path, _RACK_SCHEMA, col("listed"))
        self.quarantine = partitioned_quarantine_table(spark, path, PARKING)

    @staticmethod
    def listings(records: DataFrame) -> DataFrame:
        """Aggregate keyed parking records to one row per rack and ``listing_day``."""
        racks = PARKING.locate(records).select(
            utc_day("publish_time").alias("listing_day"),
            col("entity_id").alias("id"),
            "plazas",
            "tipo",
            "lat",
            "lon",
            col("publish_time").alias("first_published"),
            col("publish_time").alias("last_published"),
            "message_id",
        )
        return _combine_racks(racks, "listing_day", "id")

    def merge(self, snapshot: DataFrame) -> None:
        """Upsert rows from ``listings``. Older or replayed snapshots never overwrite newer data."""
        combined = (
            self.table.read().drop("listed").unionByName(snapshot.drop("listing_day"))
        )
        day = utc_day("last_published")
        latest_day = combined.agg(F.max(day)).scalar()
        merged = _combine_racks(combined, "id").withColumn("listed", day == latest_day)
        self.table.replace(self.table.partitions, merged, regroup=False)

    def read(self) -> DataFrame:
        return self.table.read().drop("message_id")


def rack_inventory_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the daily rack snapshots into the inventory table in date order."""
    inventory = RackInventory(spark, output_dir or new_scratch_path(spark, "inventory"))
    with cached(
        drop_valid_payloads(read_decoded_messages(spark, data_dir, PARKING))
    ) as messages:
        dated_messages = messages.withColumn("publish_day", utc_day("publish_time"))
        rejects = PARKING.rejects(dated_messages, ["publish_day"])
        days = sorted(inventory.quarantine.partitions_of(dated_messages))
        inventory.quarantine.replace(days, rejects)
        snapshots = inventory.listings(PARKING.keyed_records(messages))
        snapshots = write_scratch_table(snapshots, "listing_day")
    for day in days:
        inventory.merge(snapshots.filter(col("listing_day") == day))
    return inventory.read()


def inventory_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the racks and lanes added, removed or changed between consecutive daily snapshots."""
    columns = ("feed", "entity_id", *PUBLISH_ORDER, "value")
    racks = keyed_records(spark, data_dir, PARKING).selectExpr(
        *columns, "tipo", "slice(point, 1, 2) AS point"
    )
    lanes = keyed_records(spark, data_dir, LANES).select(*columns, "estado")
    records = racks.unionByName(lanes, allowMissingColumns=True).withColumns(
        {
            "day": utc_day("publish_time"),
            "entry": struct("value", "tipo", "point", "estado"),
        }
    )
    snapshots = materialise(
        latest(records, ["feed", "day", "entity_id"], PUBLISH_ORDER).select(
            "feed", "day", "entity_id", "entry"
        )
    )

    # At most one row per feed and calendar day, so it is safe to sort in one task and broadcast.
    feed_window = Window.partitionBy("feed").orderBy("day")
    calendar = (
        snapshots.select("feed", "day")
        .distinct()
        .withColumns(
            {
                "day_before": lag("day").over(feed_window),
                "day_after": lead("day").over(feed_window),
            }
        )
    )
    with_adjacent_days = snapshots.join(broadcast(calendar), ["feed", "day"])
    old = with_adjacent_days.filter("day_after IS NOT NULL").selectExpr(
        "feed", "day_after AS listing_day", "entity_id", "entry AS old"
    )
    new = with_adjacent_days.filter("day_before IS NOT NULL").selectExpr(
        "feed", "day AS listing_day", "entity_id", "entry AS new"
    )
    changes = old.join(new, ["feed", "listing_day", "entity_id"], "full").filter(
        "NOT old <=> new"
    )
    return changes.selectExpr(
        "feed",
        "listing_day",
        "entity_id",
        "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change",
        "old.value AS old_value",
        "new.value AS new_value",
    )


def _combine_racks(racks: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record for each key, keeping the earliest ``first_published``."""
    record = struct("last_published", "message_id", "plazas", "tipo", "lat", "lon")
    aggregated = racks.groupBy(*keys).agg(
        F.min("first_published").alias("first_published"), F.max(record).alias("last")
    )
    return aggregated.select(*keys, "first_published", "last.*")
