"""A persisted table with one row per key, maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.sources.store import Store

_ROWS = "rows"
_MICRO_BATCH_COLUMN = "_portion"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table: micro-batches append only changed rows, and reads return the latest row per key.

    Replaying a micro-batch is therefore idempotent. Appends are compacted into one once their
    number exceeds ``max_appends``.
    """

    store: Store
    key: Sequence[str]
    max_appends: int = 16

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self._latest(self.store.snapshot()[_ROWS]).drop(_MICRO_BATCH_COLUMN)

    def create_if_absent(self, initial_df: DataFrame) -> None:
        """Create the table with the schema and rows of ``initial_df`` if it does not exist."""
        snapshot = self.store.snapshot()
        if _ROWS not in snapshot:
            self.store.publish(
                snapshot, append={_ROWS: _add_micro_batch_id(initial_df, -1)}
            )

    def upsert(self, df: DataFrame, micro_batch_id: int) -> None:
        """Insert the rows, replacing those with the same key from earlier micro-batches."""
        snapshot = self.store.publish(
            self.store.snapshot(),
            append={_ROWS: _add_micro_batch_id(df, micro_batch_id)},
        )
        if len(snapshot.paths[_ROWS]) > self.max_appends:
            self.store.publish(snapshot, replace={_ROWS: self._latest(snapshot[_ROWS])})

    def insert_new(self, df: DataFrame, micro_batch_id: int) -> None:
        """Insert only the rows whose key is not already in the table."""
        self.upsert(
            df.join(self.store.snapshot()[_ROWS], list(self.key), "left_anti"),
            micro_batch_id,
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(column for column in df.columns if column not in self.key))
        return (
            df.groupBy(*self.key)
            .agg(F.max_by(values, _MICRO_BATCH_COLUMN).alias("latest"))
            .select(*self.key, "latest.*")
        )


def _add_micro_batch_id(df: DataFrame, micro_batch_id: int) -> DataFrame:
    return df.withColumn(_MICRO_BATCH_COLUMN, F.lit(micro_batch_id).cast("bigint"))
