"""Console sinks for monitoring a running feed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from streetpulse.sinks.append_table import AppendTable


@dataclass(frozen=True, kw_only=True)
class ConsoleTap:
    """Prints the first ``shown`` rows of each load, truncating long values to ``width``."""

    shown: int = 5
    width: int = 40

    def append(self, df: DataFrame, load: str) -> None:
        print(f"Load {load}")
        df.show(self.shown, truncate=self.width)


@dataclass(frozen=True, kw_only=True)
class MetricsTap(ConsoleTap):
    """A console sink that also records metrics for all rows, including those it does not print.

    Attributes:
        summarise: Aggregates all rows of a load into metrics.
        tallies: Stores each load's metrics, so that a retried load is not printed or counted again.
    """

    summarise: Callable[[DataFrame], DataFrame]
    tallies: AppendTable

    def append(self, df: DataFrame, load: str) -> None:
        if not self.tallies.holds(load):
            super().append(df, load)
            self.tallies.append(self.summarise(df), load)
