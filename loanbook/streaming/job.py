"""Base class for streaming jobs, providing a checkpoint and table directory and exactly-once writes.

No job sets a watermark. Releases restate old months, so late data must never be dropped, and every result is
independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanbook.storage.files import Location
from loanbook.storage.table import recover_tables


class StreamJob(ABC):
    """Maintains tables in ``folder``. Resumes from its checkpoint when restarted with the same ``folder``."""

    output_mode = "append"

    def __init__(self, folder: Location) -> None:
        self.spark = folder.spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch is passed to `absorb`."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, change: str) -> None:
        """Write one micro-batch to the tables. ``change`` is an idempotency key that is stable across replays."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without one, process the available input and stop."""
        recover_tables(self.folder)
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "_checkpoint").uri)
            .foreachBatch(
                lambda batch_df, batch_id: self.absorb(batch_df, f"batch-{batch_id}")
            )
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
