"""Tuning settings that limit the work per task. They do not change report semantics."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting, at least 2, read from the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 2:
            raise ValueError(f"{self.key} must be at least 2, not {value}")
        return value


# A key with more rows than this is treated as a hot key and sharded across tasks.
ROWS_PER_KEY = Setting("spark.streetpulse.rowsPerKey", 250_000)

# An entity's history is sorted within time slices of this length, one task per slice.
SLICE_SECONDS = Setting("spark.streetpulse.sliceSeconds", 300)

# A grid cell that would produce more candidate pairs than this is subdivided first.
PAIRS_PER_CELL = Setting("spark.streetpulse.pairsPerCell", 250_000)

# The number of sites matched against each other in one block. It does not affect trip flows. In
# areas with many stations, it determines which of the complete rebalancing plans is returned.
SITES_PER_BLOCK = Setting("spark.streetpulse.sitesPerBlock", 2_000)
