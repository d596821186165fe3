"""Cutting lineage at reused or iterated stages.

A reliable checkpoint writes the rows to the shared checkpoint folder, so a
lost executor never forces the whole upstream plan to run again. The rows are
persisted first: otherwise Spark computes them once for the action and once
more for the checkpoint write.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from serialstock.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and return the checkpointed frame."""
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
