"""Output location, checkpoint and trigger handling shared by all live tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from epochlab.sinks.tables import AppendOnlyTable, KeyedTable


@dataclass(frozen=True)
class StreamTarget:
    """The output folder of a live table. A query restarted on it resumes from its checkpoint.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running. Without one it
    processes all available data and stops.
    """

    spark: SparkSession
    out_dir: str
    interval: str | None = None

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.out_dir}/{name}", schema, combine)

    def batch_table(self, name: str, schema: StructType | str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.out_dir}/{name}", schema)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpointed = writer.option("checkpointLocation", f"{self.out_dir}/checkpoint")
        return checkpointed.trigger(**trigger).start()

    def keep_merging(self, stream: DataFrame, table: KeyedTable) -> StreamingQuery:
        return self.start(stream.writeStream.foreachBatch(table.merge))


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function to ``read`` its result as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()
