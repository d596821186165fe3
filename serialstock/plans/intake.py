"""Ready-made scanner jobs over the table of raw scanner requests (``unit_scans``).

Each job validates the requests against the tables at the start of the
batch, applies them in ``request_seq`` order and returns a status per
request; the changed tables are written to a new folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.operators import lifecycle
from serialstock.plans import defaults
from serialstock.plans.fulfilment import commit, write_tables
from serialstock.session import new_output_dir
from serialstock.sources.schemas import UNIT_SCANS_SCHEMA
from serialstock.sources.tables import load_tables


def read_scans(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(UNIT_SCANS_SCHEMA).parquet(f"{root}/unit_scans.parquet")


def assign_serials(spark: SparkSession, root: str, now: datetime = defaults.BATCH_TIME,
                   out: str | None = None) -> DataFrame:
    """Treat every scan as a serial assignment."""
    done = lifecycle.assign_serials(load_tables(spark, root), read_scans(spark, root), now)
    return commit(done.status, done.tables, out or new_output_dir(spark, "assign_serials"))


def process_returns(spark: SparkSession, root: str, now: datetime = defaults.BATCH_TIME,
                    out: str | None = None) -> DataFrame:
    """Treat every confirmed scan as a return onto the scanned placeholder."""
    scans = read_scans(spark, root).filter(F.col("confirm_return") == F.lit(True))
    done = lifecycle.process_returns(load_tables(spark, root), scans, now)
    return commit(done.status, done.tables, out or new_output_dir(spark, "process_returns"))


def run_scan_intake(spark: SparkSession, root: str, now: datetime = defaults.BATCH_TIME,
                    out: str | None = None):
    """Apply the scans and write the changed tables; returns (outcome, output folder)."""
    outcome = lifecycle.scan_intake(load_tables(spark, root), read_scans(spark, root), now)
    out = out or new_output_dir(spark, "scan_intake")
    names = ("inventory_units", "unit_returns")
    write_tables({n: outcome.tables[n] for n in names}, out)
    return outcome, out


def scan_intake(spark: SparkSession, root: str, now: datetime = defaults.BATCH_TIME,
                out: str | None = None) -> DataFrame:
    outcome, _ = run_scan_intake(spark, root, now, out)
    return outcome.status
