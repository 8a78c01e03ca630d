"""Latest station availability, per station and per map cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streetpulse.feeds import STATIONS
from streetpulse.functions.points import MAP_CELL_DEGREES, map_cell
from streetpulse.operators.ranking import latest
from streetpulse.sinks.change_table import key_hash_bucket, latest_version
from streetpulse.sources.subscriptions import read_message_stream
from streetpulse.streaming.job import StreamJob
from streetpulse.workspace import cached

_BOARD_SCHEMA = """
    id string, event_time timestamp, message_id bigint, name string, status string,
    free_bikes bigint, empty_slots bigint, publish_time timestamp, lat double, lon double
"""

# Each sum has a count of stations with a non-null value, to distinguish no data from zero.
_CELL_SCHEMA = """
    cell_y bigint, cell_x bigint, stations bigint,
    free_bikes decimal(38), free_bikes_known bigint,
    empty_slots decimal(38), empty_slots_known bigint
"""
_MEASURES = ("free_bikes", "empty_slots")


class StationBoard(StreamJob):
    """Maintains the latest record per station. Batches append without reading existing state."""

    name = "stream_current_state"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.board = self.table(
            "board", _BOARD_SCHEMA, key_hash_bucket("id"), _get_latest_records
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        self.board.append(self.records(batch), load_id)

    def records(self, batch: DataFrame) -> DataFrame:
        """Return the batch's valid messages in the ``board`` table's schema."""
        records = STATIONS.locate(STATIONS.keyed_records(STATIONS.decode(batch)))
        return records.withColumnRenamed("entity_id", "id").select(self.board.columns)

    def result(self) -> DataFrame:
        return self.board.read().drop("publish_time", "lat", "lon")


class LiveGrid(StationBoard):
    """Maintains totals per map cell by retracting a station's old record and adding its new one."""

    name = "stream_live_grid"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        cell_degrees: float = MAP_CELL_DEGREES,
    ) -> None:
        super().__init__(spark, output_dir)
        self.cell = map_cell(cell_degrees)
        self.cells = self.table("cells", _CELL_SCHEMA, col("cell_y"), _sum_cell_deltas)

    def process(self, batch: DataFrame, load_id: str) -> None:
        with cached(_get_latest_records(self.records(batch))) as updates:
            before = self.board.near(updates).join(updates, "id", "left_semi")
            after = _get_latest_records(before.union(updates))
            # Write cells first, because their deltas depend on the previous state of ``board``.
            self.cells.append(
                self._shares(before, -1).union(self._shares(after, 1)), load_id
            )
            self.board.append(updates, load_id)

    def result(self) -> DataFrame:
        sums = (
            f"if({name}_known > 0, try_cast({name} AS bigint), NULL) AS {name}"
            for name in _MEASURES
        )
        return self.cells.read().selectExpr("cell_y", "cell_x", "stations", *sums)

    def _shares(self, stations: DataFrame, sign: int) -> DataFrame:
        return (
            stations.filter("lat IS NOT NULL")
            .withColumns(self.cell)
            .selectExpr(
                "cell_y",
                "cell_x",
                f"{sign} AS stations",
                *(
                    f"{sign} * cast(nvl({name}, 0) AS decimal(20)) AS {name}"
                    for name in _MEASURES
                ),
                *(f"nvl2({name}, {sign}, 0) AS {name}_known" for name in _MEASURES),
            )
        )


def stream_current_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream station messages into a table of each station's latest availability."""
    return StationBoard(spark, output_dir).drain(
        read_message_stream(spark, data_dir, STATIONS)
    )


def stream_live_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream station messages into totals of available bikes and docks per map cell."""
    return LiveGrid(spark, output_dir).drain(
        read_message_stream(spark, data_dir, STATIONS)
    )


def _sum_cell_deltas(shares: DataFrame) -> DataFrame:
    """Sum the deltas per cell, dropping cells whose totals are all zero."""
    metric_cols = shares.drop("cell_y", "cell_x", "version").columns
    sums = (F.sum(name).alias(name) for name in metric_cols)
    totals = shares.groupBy("cell_y", "cell_x").agg(*sums, latest_version())
    return totals.filter(" OR ".join(f"{name} != 0" for name in metric_cols))


def _get_latest_records(records: DataFrame) -> DataFrame:
    return latest(records, ["id"], STATIONS.recency)
