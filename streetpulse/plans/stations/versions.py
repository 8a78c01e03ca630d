"""Station attribute history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession

from streetpulse.feeds import STATIONS
from streetpulse.operators.sequences import runs, with_row_number
from streetpulse.sinks.versioned_table import refresh_table
from streetpulse.sources.history import read_observations

_ATTRIBUTES = ("name", "address", "banking", "bonus", "latitude", "longitude")


def station_attribute_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD type 2 history of each station's name, address, services and position.

    Each version is valid until the next one starts. The current version has a null ``valid_to``.
    """
    versions = runs(read_observations(spark, data_dir, STATIONS), _ATTRIBUTES)
    history = with_row_number(versions, "version_no", "first_time").selectExpr(
        "entity_id AS id",
        "int(version_no) AS version_no",
        "first_time AS valid_from",
        "next_time AS valid_to",
        *_ATTRIBUTES,
    )
    return refresh_table(history, output_dir, "station_attribute_history").read()
