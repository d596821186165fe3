"""Ready-made export jobs: the monthly report file and the daily snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from serialstock.operators.stock import monthly_report
from serialstock.plans import defaults
from serialstock.session import new_output_dir
from serialstock.sources.export import export_report_csv, snapshot_export
from serialstock.sources.tables import load_tables


def monthly_report_export(spark: SparkSession, root: str,
                          cutoff: datetime = defaults.REPORT_CUTOFF,
                          out: str | None = None) -> DataFrame:
    """Write the monthly report CSV under ``out``; returns the rows read back from the file."""
    out = out or new_output_dir(spark, "monthly_report")
    return export_report_csv(monthly_report(load_tables(spark, root), cutoff), out)


def daily_snapshot(spark: SparkSession, root: str, now: datetime = defaults.SNAPSHOT_TIME,
                   out: str | None = None) -> DataFrame:
    """Write the daily (or month-end) CSV backup under ``out``; returns rows per table."""
    out = out or new_output_dir(spark, "snapshot")
    return snapshot_export(load_tables(spark, root), out, now)
