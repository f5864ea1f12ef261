"""Base class for streaming jobs with a job directory, checkpointing and exactly-once output."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources.files import Folder
from holdfast.workspace import temporary_steps

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them on restart.

    After a failure, Spark replays the unfinished micro-batch with the same batch ID. Table writes
    are idempotent per batch ID, so no output is lost or duplicated.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations before ``foreachBatch``, where Spark can push them down to the source."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or with ``availableNow`` if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._run_batch)
            .outputMode("update")
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(self.folder.spark):
            self.store(batch_df, batch_id)
        _log.info(
            "%s stored batch %d in %s", type(self).__name__, batch_id, self.folder.path
        )
