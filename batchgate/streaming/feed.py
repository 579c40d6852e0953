"""A streaming file source over an inbox directory of Parquet files."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchgate.schema import SCHEMAS
from batchgate.session import session_settings
from batchgate.sources.locations import Location

# Late data is always accepted, so there is no watermark to evict state. It must be stored on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count metric would cost an extra read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state partition would otherwise preallocate megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Each state partition keeps a RocksDB instance open, so limit how many an executor holds.
_MAX_PARTITIONS_PER_CORE = 8


@dataclass(frozen=True)
class InboxStream:
    """One job's stream over an inbox. Restarting with the same ``checkpoint`` resumes where it stopped."""

    spark: SparkSession
    inbox: str
    checkpoint: str

    interval: str | None = None
    """Trigger interval, such as '1 minute'. By default, the job processes all available files and stops."""

    state_partitions: int | None = None
    """Number of state partitions, fixed after the first run. Defaults to the session's shuffle partitions."""

    max_bytes_per_portion: int = 64 << 30

    def spread(self, bytes_per_partition: int) -> InboxStream:
        """Return a copy limited to ``bytes_per_partition`` of input per state partition in each micro-batch.

        A new job uses more partitions than ``state_partitions`` if the backlog requires it. Input over
        the limit is processed in several micro-batches, but a single file is never split between them.
        """
        n_partitions = self._existing_parts() or self._parts_for_waiting_files(
            bytes_per_partition
        )
        micro_batch_bytes = min(
            self.max_bytes_per_portion, n_partitions * bytes_per_partition
        )
        return replace(
            self, state_partitions=n_partitions, max_bytes_per_portion=micro_batch_bytes
        )

    def _existing_parts(self) -> int:
        return sum(
            name.isdigit()
            for name in (Location(self.spark, self.checkpoint) / "state/0").names()
        )

    def _parts_for_waiting_files(self, bytes_per_partition: int) -> int:
        files_df = self.spark.read.load(
            self.inbox, format="binaryFile", recursiveFileLookup=True
        )
        n_bytes = files_df.agg(F.zeroifnull(F.sum("length"))).first()[0]
        # Target half-full partitions to leave headroom for larger micro-batches.
        target_partitions = math.ceil(2 * n_bytes / bytes_per_partition)
        min_partitions = self.state_partitions or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return max(
            min_partitions,
            min(
                target_partitions,
                _MAX_PARTITIONS_PER_CORE * self.spark.sparkContext.defaultParallelism,
            ),
        )

    def read(self, table: str) -> DataFrame:
        """Read the inbox as a streaming DataFrame with the named table's declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxBytesPerTrigger", self.max_bytes_per_portion
        )
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def start(
        self, stream_df: DataFrame, write_changes: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``write_changes`` with each micro-batch's new or updated rows and its ID.

        The last micro-batch may be replayed after a restart, so the callback must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_changes)
            .trigger(**trigger)
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session configuration when it starts.
        with session_settings(self.spark, settings):
            return writer.start(checkpointLocation=self.checkpoint)
