"""Streaming sink that upserts results into a keyed table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandloom.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class LiveView:
    """A streaming DataFrame with its key columns and the date column and grain used to partition its table."""

    rows: DataFrame
    keys: Sequence[str]
    dated_by: str | None = None
    grain: str = "month"

    def table(self, path: str) -> KeyedTable:
        """Return the keyed table that stores this view at ``path``."""
        return KeyedTable(
            self.rows.sparkSession, path, self.keys, self.dated_by, self.grain
        )

    def start(self, path: str, trigger_interval: str | None = None) -> StreamingQuery:
        """Start a query that upserts each micro-batch's updated rows into the table at ``path``.

        The query processes all available data and stops, unless ``trigger_interval`` is set, e.g. to ``"5 minutes"``.
        Offsets and state are checkpointed with the table, so a restart resumes where the query stopped. Batches
        contain totals rather than increments, so replaying one after a failure is idempotent.
        """
        table = self.table(path)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: table.upsert(batch_df))
            .option("checkpointLocation", f"{path}/_stream")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, path: str) -> DataFrame:
        """Process all available data and return the contents of the updated table."""
        self.start(path).awaitTermination()
        return self.table(path).read()
