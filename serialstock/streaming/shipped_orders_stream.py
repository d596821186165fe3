"""The dashboard's per-order shipping summary kept current over the sales log as a stream.

A checkpointed streaming aggregate (counts, latest time and serial lists per
order, combined map-side per micro-batch) in complete mode; each batch
replaces the published summary, so a restart from the checkpoint or a
replayed batch gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.session import new_output_dir
from serialstock.sources.schemas import TABLE_SCHEMAS


def order_summary_stream(log: DataFrame) -> DataFrame:
    """Streaming aggregate: per order id (null as 'unknown') rows, latest time, serials."""
    return (log.groupBy(F.coalesce("order_id", F.lit("unknown")).alias("order_id"))
            .agg(F.count(F.lit(1)).alias("items"), F.max("event_time").alias("latest"),
                 F.collect_list("serial_number").alias("serials")))


def start_shipped_orders_stream(spark: SparkSession, source: str, out: str,
                                trigger: dict | None = None, max_files: int | None = None):
    reader = spark.readStream.schema(TABLE_SCHEMAS["inventory_log"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    summary = order_summary_stream(reader.parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("serials", F.sort_array("serials"))
         .write.mode("overwrite").parquet(f"{out}/summary"))

    return (summary.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", f"{out}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def run_shipped_orders_stream(spark: SparkSession, root: str, source: str | None = None,
                              out: str | None = None) -> DataFrame:
    """Fold every log file available now into the summary and return it."""
    source = source or f"{root}/inventory_log*.parquet"
    out = out or new_output_dir(spark, "shipped_orders_stream")
    query = start_shipped_orders_stream(spark, source, out, {"availableNow": True})
    query.awaitTermination()
    return spark.read.parquet(f"{out}/summary")
