"""Continuous application of raw scanner requests as request files land.

Each micro-batch applies its requests in ``request_seq`` order with
``scan_intake`` against the unit and return tables left by the previous
batch; batch state and commit flags make every batch take effect once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from serialstock.functions.time import local_wall
from serialstock.operators.lifecycle import scan_intake
from serialstock.plans import defaults
from serialstock.session import new_output_dir
from serialstock.sources.schemas import UNIT_SCANS_SCHEMA
from serialstock.streaming.state import BatchState

CHANGED = ("inventory_units",)
APPENDED = ("unit_returns",)


def start_scan_intake_stream(spark: SparkSession, root: str, source: str, state_root: str,
                             now: datetime | None = None, trigger: dict | None = None):
    """Start the stream; each batch is stamped with the business time of its first try.

    ``now`` replaces that time for all batches.
    """
    state = BatchState(spark, root, state_root, CHANGED, APPENDED)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if state.is_committed(batch_id):
            return
        before = state.tables_before(batch_id)
        at = now or local_wall(state.batch_time(batch_id), before.rules.business_zone)
        outcome = scan_intake(before, batch, at)
        state.write_batch(batch_id, before, outcome.tables, outcome.status)

    scans = spark.readStream.schema(UNIT_SCANS_SCHEMA).parquet(source)
    return (scans.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", f"{state_root}/checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start()), state


def run_scan_intake_stream(spark: SparkSession, root: str, source: str | None = None,
                           state_root: str | None = None,
                           now: datetime = defaults.BATCH_TIME) -> DataFrame:
    """Apply every request file available now, then return all statuses so far."""
    source = source or f"{root}/unit_scans*.parquet"
    state_root = state_root or new_output_dir(spark, "scan_intake_stream")
    query, state = start_scan_intake_stream(spark, root, source, state_root, now,
                                            {"availableNow": True})
    query.awaitTermination()
    return state.outputs()
