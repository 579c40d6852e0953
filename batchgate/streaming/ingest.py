"""Ingest batches as their arrival notifications are received."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchgate.plans.ingest import ingest_waiting
from batchgate.sources.scratch import scratch_path, scratch_scope
from batchgate.sources.store import Store
from batchgate.sources.tables import Tables
from batchgate.streaming.feed import InboxStream


def start_ingest_stream(
    source: InboxStream,
    store: Store,
    pending: Tables,
    today: Callable[[], date] = date.today,
) -> StreamingQuery:
    """Ingest each batch exactly once. ``source`` supplies ``batches`` rows in arrival order.

    A batch's data must be in ``pending`` by the time its notification arrives. Each micro-batch is
    validated against the store's current state. Receipts are committed with the data, so a micro-batch
    replayed after a restart produces no duplicate loads, log entries or rejections.
    """

    def ingest_micro_batch(notifications_df: DataFrame, _: int) -> None:
        with scratch_scope(store.spark):
            # Read back through the store's session: the streaming session has adaptive query execution disabled.
            staging = Tables(store.spark, scratch_path(store.spark, "announced"))
            staging.write(
                {
                    "batches": notifications_df.groupBy("batch_id").agg(
                        F.min("received_at").alias("received_at")
                    )
                }
            )
            ingest_waiting(
                store,
                staging["batches"],
                pending["manifest_rows"],
                pending["result_rows"],
                today(),
            )

    return source.start(source.read("batches"), ingest_micro_batch)
