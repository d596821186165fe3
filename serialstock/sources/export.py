"""CSV sinks: the monthly report file and the daily snapshot of the stock tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstock.functions.time import is_month_end, month_bounds, ts_literal
from serialstock.operators.stock import MONTHLY_REPORT_COLUMNS
from serialstock.sources.csv_format import CSV_OPTIONS, CSV_READ_OPTIONS
from serialstock.sources.tables import Tables

MONTHLY_REPORT_SCHEMA = T.StructType(
    [T.StructField("master_sku", T.StringType()), T.StructField("description", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in MONTHLY_REPORT_COLUMNS[2:]])


def export_report_csv(report: DataFrame, path: str) -> DataFrame:
    """Write the monthly report as one CSV file with a header, sorted by master SKU.

    The report has one row per master SKU, so a single output file is small.
    ``path`` must not exist yet. Returns the file read back with the report's schema.
    """
    (report.select(*MONTHLY_REPORT_COLUMNS).repartition(1).sortWithinPartitions("master_sku")
     .write.mode("errorifexists").options(**CSV_OPTIONS).csv(path))
    spark = report.sparkSession
    return spark.read.schema(MONTHLY_REPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def snapshot_folder(now: datetime) -> str:
    """``monthly/YYYY-MM`` on a month's last day, else ``YYYY-MM-DD``."""
    if is_month_end(now):
        return f"monthly/{now:%Y-%m}"
    return f"{now:%Y-%m-%d}"


def snapshot_export(t: Tables, root: str, now: datetime) -> DataFrame:
    """Back up units, log and reviews as CSV folders under ``root/<snapshot_folder(now)>``.

    On a month's last day only that month's log rows are written
    (``[month start, next month start)``; rows without a time are left out).
    Returns table_name, folder and the rows written.
    """
    spark: SparkSession = t.spark
    folder = snapshot_folder(now)
    log = t.inventory_log
    if is_month_end(now):
        start, nxt = month_bounds(now)
        log = log.filter((F.col("event_time") >= ts_literal(start))
                         & (F.col("event_time") < ts_literal(nxt)))
    parts = {"inventory_units": t.inventory_units, "inventory_log": log,
             "manual_review": t.manual_review}
    counts = []
    for name, df in parts.items():
        path = f"{root}/{folder}/{name}"
        written = Observation()
        (df.observe(written, F.count(F.lit(1)).alias("rows"))
         .write.mode("errorifexists").options(**CSV_OPTIONS).csv(path))
        counts.append((name, folder, written.get.get("rows", 0)))
    return spark.createDataFrame(counts, "table_name string, folder string, rows bigint")
