"""Counts of congested and closed road segments in user-drawn dashboard areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, md5, shiftleft

from streetpulse.feeds import TRAFFIC
from streetpulse.feeds.traffic import CLOSED, CONGESTED, with_line
from streetpulse.functions.times import HOUR, period_index, truncate_timestamp
from streetpulse.functions.utm import with_lat_lon_from_utm
from streetpulse.operators.polygons import OutlineGrid, filter_valid_areas
from streetpulse.sinks.change_table import key_hash_bucket, latest_version
from streetpulse.sources.subscriptions import read_message_stream
from streetpulse.sources.tables import read_map_areas
from streetpulse.streaming.job import StreamJob
from streetpulse.workspace import cached, write_scratch_table

_COUNTED_SEGMENT_SCHEMA = (
    "outline_id string, hour_start timestamp, entity_id string, estado bigint"
)
_COUNT_SCHEMA = """
    area_id bigint, hour_start timestamp, congested_segments bigint, closed_segments bigint
"""


class AreaCongestion(StreamJob):
    """Counts congested and closed segments with a vertex inside each area, per hour.

    The job tracks the segments already counted for each polygon and adds only new ones.
    The areas are snapshotted when the job is created.
    """

    name = "stream_area_congestion"

    def __init__(
        self, spark: SparkSession, areas: DataFrame, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self.areas = write_scratch_table(filter_valid_areas(areas))
        self.grid = OutlineGrid.of(self.areas)
        hour_index = period_index("hour_start", HOUR)
        hour_segment_key = shiftleft(hour_index, 32) + key_hash_bucket("entity_id")
        self.touches = self.table("touches", _COUNTED_SEGMENT_SCHEMA, hour_segment_key)
        self.counts = self.table("counts", _COUNT_SCHEMA, hour_index, _sum_counts)

    def process(self, batch: DataFrame, load_id: str) -> None:
        records = TRAFFIC.keyed_records(TRAFFIC.decode(batch))
        affected = records.filter(col("estado").isin(CONGESTED, CLOSED)).select(
            "entity_id",
            "estado",
            "coordinates",
            truncate_timestamp("event_time", HOUR).alias("hour_start"),
        )
        columns = self.touches.columns
        with cached(
            affected.distinct().withColumn("line_id", md5("coordinates"))
        ) as reports:
            matches = reports.join(self._outlines_by_line(reports), "line_id").select(
                columns
            )
            new_matches = self.touches.add_new(matches.distinct(), columns, load_id)
        count_deltas = new_matches.groupBy("outline_id", "hour_start").agg(
            count_if(col("estado") == CONGESTED).alias("congested_segments"),
            count_if(col("estado") == CLOSED).alias("closed_segments"),
        )
        self.counts.append(count_deltas.join(self.areas, "outline_id"), load_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _outlines_by_line(self, reports: DataFrame) -> DataFrame:
        """Spatially join each distinct line to polygons once, since reports repeat geometry."""
        lines = with_line(reports.select("line_id", "coordinates").distinct())
        vertices = lines.select("line_id", explode_outer("line").alias("vertex"))
        points = with_lat_lon_from_utm(vertices, col("vertex")).drop("vertex")
        return self.grid.locate(points).select("line_id", "outline_id").distinct()


def stream_area_congestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream traffic messages into hourly counts of affected segments per user-drawn area."""
    job = AreaCongestion(spark, read_map_areas(spark, data_dir), output_dir)
    return job.drain(read_message_stream(spark, data_dir, TRAFFIC))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("area_id", "hour_start").agg(
        F.sum("congested_segments").alias("congested_segments"),
        F.sum("closed_segments").alias("closed_segments"),
        latest_version(),
    )
