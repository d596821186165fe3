"""Ready-made order-feed jobs: ``job(spark, root, **params) -> DataFrame``.

``root`` holds the stock tables and the landed feed (``order_feed``).
``order_sync`` writes the changed tables of its batch to a new folder (under
the session's shared checkpoint folder unless ``out`` is given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.functions.lineage import cut_lineage
from serialstock.operators import fulfilment as ff
from serialstock.operators import planning, sync
from serialstock.plans import defaults
from serialstock.session import new_output_dir
from serialstock.sources.feed import parse_documents, read_order_feed, with_order_shape
from serialstock.sources.schemas import ORDER_FEED_SCHEMA
from serialstock.sources.tables import Tables, load_tables


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_order_feed(spark, f"{root}/order_feed.parquet")


def write_tables(tables: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Write each table as Parquet under ``out/<name>``; returns the paths.

    Existing paths are never replaced: writing into one fails.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{out}/{name}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def commit(rows: DataFrame, tables: Tables, out: str, **extra: DataFrame) -> DataFrame:
    """Write a batch's changed tables, its result rows and ``extra`` under ``out``.

    Returns the stored result rows, so that reading them doesn't apply the batch again.
    """
    paths = write_tables({**tables.changed(), **extra, "result": rows}, out)
    return rows.sparkSession.read.schema(rows.schema).parquet(paths["result"])


def land_order_json(texts: DataFrame, out: str | None = None) -> DataFrame:
    """Land raw JSON order documents, one text a row, and keep each unreadable one to be repaired.

    Readable documents go to ``out/order_feed``, the texts of the others to
    ``out/unreadable``. Returns per document its number, ship time as sent, note and line
    counts, and ``broken_text``.
    """
    docs = parse_documents(texts)
    out = out or new_output_dir(texts.sparkSession, "land_order_json")
    readable = F.col("broken_text").isNull()
    paths = write_tables({"order_feed": docs.filter(readable).drop("broken_text"),
                          "unreadable": docs.filter(~readable).select("broken_text")}, out)
    spark = texts.sparkSession
    landed = with_order_shape(spark.read.schema(ORDER_FEED_SCHEMA).parquet(paths["order_feed"]))
    return (landed.select("number", "shipped_at", "n_notes", "n_lines")
            .unionByName(spark.read.schema("broken_text string").parquet(paths["unreadable"]),
                         allowMissingColumns=True))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed documents with parsed ship times, note and line counts, and ``usable``."""
    shaped = ff.prepare_feed(_feed(spark, root), load_tables(spark, root).rules)
    return shaped.select("number", "shipped_utc", "shipped_local", "n_notes", "n_lines",
                         "usable")


def select_shipped(spark: SparkSession, root: str, now: str = defaults.AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return ff.select_shipped(_feed(spark, root), now, t.rules).select(
        "number", "shipped_local", "outcome")


def skip_processed(spark: SparkSession, root: str) -> DataFrame:
    return ff.skip_processed(_feed(spark, root), load_tables(spark, root))


def extract_serials(spark: SparkSession, root: str) -> DataFrame:
    return ff.extract_serials(ff.prepare_feed(_feed(spark, root), load_tables(spark, root).rules))


def serial_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Likely units behind the feed's scanned serials that match none."""
    return planning.serial_corrections(_feed(spark, root), load_tables(spark, root))


def expand_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return ff.expand_order_lines(
        ff.prepare_feed(_feed(spark, root), load_tables(spark, root).rules))


def check_serial_counts(spark: SparkSession, root: str) -> DataFrame:
    return ff.check_serial_counts(
        ff.prepare_feed(_feed(spark, root), load_tables(spark, root).rules))


def match_serials_to_lines(spark: SparkSession, root: str) -> DataFrame:
    shaped = ff.prepare_feed(_feed(spark, root), load_tables(spark, root).rules)
    ready = shaped.filter(~F.col("has_null_sku") & (F.col("n_serials") == F.col("expected")))
    return ff.deal_serials(ready)


def validate_serials(spark: SparkSession, root: str, now: str = defaults.AS_OF) -> DataFrame:
    return ff.validate_serials(_feed(spark, root), load_tables(spark, root), now)


def flag_return_orders(spark: SparkSession, root: str) -> DataFrame:
    return ff.flag_return_orders(load_tables(spark, root))


def component_demand(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    docs = ff.prepare_feed(_feed(spark, root), t.rules)
    return ff.component_demand(docs, t).select("number", "needed", "logged", "is_return",
                                               "demand")


def run_order_sync(spark: SparkSession, root: str, now: str = defaults.AS_OF,
                   out: str | None = None):
    """Run one batch and write the changed tables; returns (result, output folder)."""
    result = sync.sync_orders(_feed(spark, root), load_tables(spark, root), now)
    out = out or new_output_dir(spark, "order_sync")
    write_tables(result.changed(), out)
    return result, out


def order_sync(spark: SparkSession, root: str, now: str = defaults.AS_OF,
               out: str | None = None) -> DataFrame:
    """Status of every feed document after applying the batch (tables written to ``out``)."""
    result, _ = run_order_sync(spark, root, now, out)
    return result.statuses


def _decided(spark: SparkSession, root: str, now: str) -> tuple[DataFrame, Tables]:
    """Statuses of the feed's documents, stored once for the stages after them."""
    t = load_tables(spark, root)
    return cut_lineage(ff.order_statuses(_feed(spark, root), t, now)), t


def post_sales(spark: SparkSession, root: str, now: str = defaults.AS_OF,
               out: str | None = None) -> DataFrame:
    """Post accepted documents' serials: returns the new log rows, writes log and units."""
    statuses, t = _decided(spark, root, now)
    posted, done = ff.post_sales(statuses.filter(F.col("status") == F.lit("accepted")), t)
    return commit(posted.select("order_id", "serial_number", "sku", "event_time"), done,
                  out or new_output_dir(spark, "post_sales"))


def enqueue_reviews(spark: SparkSession, root: str, now: str = defaults.AS_OF,
                    out: str | None = None) -> DataFrame:
    """Queue reviews of rejected documents: returns the new ones, writes the review table."""
    statuses, t = _decided(spark, root, now)
    rejected = statuses.filter(F.col("status").isin(*ff.REJECTED_FOR_REVIEW))
    queued, done = ff.enqueue_reviews(rejected, t)
    return commit(queued.select("order_id", "sku", "created_at", "resolved"), done,
                  out or new_output_dir(spark, "enqueue_reviews"))


def half_serial_fallback(spark: SparkSession, root: str, now: str = defaults.AS_OF) -> DataFrame:
    return sync.half_serial_fallback(_feed(spark, root), load_tables(spark, root), now)
