"""Continuous order sync over landed feed files (Structured Streaming).

Feed files are read as a file stream with the declared nested schema; each
micro-batch runs ``sync_orders`` against the tables left by the previous
batch (``BatchState``). The feed is not de-duplicated by order number: a
document rejected in one batch is tried again when it lands again, so a
corrected order can pass, while a re-delivered accepted order finds its
number in the sales log and ends ``already_processed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serialstock.operators.sync import sync_orders
from serialstock.plans import defaults
from serialstock.session import new_output_dir
from serialstock.sources.feed import with_ship_times
from serialstock.sources.schemas import ORDER_FEED_SCHEMA
from serialstock.streaming.state import BatchState

CHANGED = ("inventory_units", "untracked_serial_sales")
APPENDED = ("inventory_log", "manual_review")


def start_order_sync_stream(spark: SparkSession, root: str, source: str, state_root: str,
                            now: str | None = None, trigger: dict | None = None):
    """Start the stream; ``trigger`` defaults to one micro-batch per minute.

    Each batch is judged at the instant it is first tried, or at ``now`` if given.
    """
    state = BatchState(spark, root, state_root, CHANGED, APPENDED)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if state.is_committed(batch_id):
            return
        before = state.tables_before(batch_id)
        result = sync_orders(with_ship_times(batch), before, now or state.batch_time(batch_id))
        state.write_batch(batch_id, before, result.tables, result.statuses)

    feed = spark.readStream.schema(ORDER_FEED_SCHEMA).parquet(source)
    return (feed.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", f"{state_root}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()), state


def run_order_sync_stream(spark: SparkSession, root: str, source: str | None = None,
                          state_root: str | None = None, now: str = defaults.AS_OF
                          ) -> DataFrame:
    """Process every feed file available now, then return all statuses so far."""
    source = source or f"{root}/order_feed*.parquet"
    state_root = state_root or new_output_dir(spark, "order_sync_stream")
    query, state = start_order_sync_stream(spark, root, source, state_root, now,
                                           {"availableNow": True})
    query.awaitTermination()
    return state.outputs()
