"""Run a feed from a broker connector that has its own schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from streetpulse.feeds import Feed
from streetpulse.operators.skew import SkewAwareGroups
from streetpulse.sinks.append_table import AppendTable
from streetpulse.sources.subscriptions import Subscription
from streetpulse.streaming.feed_jobs import FeedJob

INDEXED = "indexed"


class ReceiptedFeedJob(FeedJob):
    """A feed job that also stores each message's publish time, which the broker does not retain."""

    def __init__(
        self, spark: SparkSession, feed: Feed, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, feed, output_dir)
        path = f"{self.output_dir}/receipts/{feed.name}"
        self.receipts = AppendTable(
            spark, path, "message_id bigint, publish_time timestamp"
        )

    def store(self, decoded: DataFrame, load_id: str) -> None:
        self.receipts.append(decoded, load_id)
        super().store(decoded, load_id)

    def result(self) -> DataFrame:
        """Return one row per stored delivery with its envelope, ``outcome`` and document, if any."""
        rejects = self.quarantine.read().selectExpr("message_id", "reason AS outcome")
        documents = self.index.read().withColumn("outcome", lit(INDEXED))
        deliveries = rejects.unionByName(documents, allowMissingColumns=True)
        joined = SkewAwareGroups(deliveries, ["message_id"]).join(
            deliveries, self.receipts.read().distinct()
        )
        return joined.select("message_id", "publish_time", *deliveries.columns[1:])


def run_from_connector(
    spark: SparkSession,
    feed: Feed,
    connector: Subscription,
    output_dir: str | None = None,
) -> DataFrame:
    """Index the available messages from any connector and return each record's outcome.

    ``connector`` defines the source, its options and its column mapping. ``outcome`` is ``indexed``
    or the rejection reason. Reusing an ``output_dir`` resumes where the last run stopped.
    """
    return ReceiptedFeedJob(spark, feed, output_dir).drain(connector.messages(spark))
