"""Landed shipped-order documents.

The feed is read with its declared nested schema (never inferred). Documents
whose ship time cannot be parsed are flagged ``usable = false`` and can be
split off with ``split_usable``; nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstock.functions.text import is_1tb_bundle, is_512_bundle, strip_ws
from serialstock.functions.time import parse_instant, utc_wall, wall_time
from serialstock.rules import DEFAULT_RULES, Rules
from serialstock.sources.schemas import ORDER_FEED_SCHEMA


def read_order_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Read feed documents from Parquet or JSON lines and add parsed ship times.

    A JSON line that can't be read comes back with its original text in ``broken_text``, an
    additional column of that format.
    """
    if fmt == "json":
        raw = parse_documents(spark.read.text(path).filter(F.trim("value") != F.lit("")))
    elif fmt == "parquet":
        raw = spark.read.schema(ORDER_FEED_SCHEMA).parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt}")
    return with_ship_times(raw, rules)


def parse_documents(texts: DataFrame) -> DataFrame:
    """Feed documents from the JSON texts in the first column, one document a row.

    ``broken_text`` is null for a readable document. For any other it is the whole original
    text, and all other columns are null.
    """
    text = F.col(texts.columns[0])
    schema = T.StructType([*ORDER_FEED_SCHEMA, T.StructField("broken_text", T.StringType())])
    parsed = F.from_json(text, schema, {"columnNameOfCorruptRecord": "broken_text"})
    broken = F.col("document").isNull() | F.col("document.broken_text").isNotNull()
    return texts.select(text.alias("text"), parsed.alias("document")).select(
        *[F.when(~broken, F.col(f"document.{name}")).alias(name) for name in ORDER_FEED_SCHEMA.names],
        F.when(broken, F.col("text")).alias("broken_text"))


def with_ship_times(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ship instant, its UTC and business-zone wall times, and ``usable``."""
    instant = parse_instant(F.col("shipped_at"))
    return (feed.withColumn("shipped_instant", instant)
                .withColumn("shipped_utc", utc_wall(F.col("shipped_instant")))
                .withColumn("shipped_local", wall_time(F.col("shipped_instant"),
                                                       rules.business_zone))
                .withColumn("usable", F.col("shipped_instant").isNotNull()))


def split_usable(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents with a usable ship time, documents kept aside)."""
    return feed.filter(F.col("usable")), feed.filter(~F.col("usable"))


def _filled_notes() -> Column:
    notes = F.coalesce(F.col("employee_notes"),
                       F.array().cast(ORDER_FEED_SCHEMA["employee_notes"].dataType))
    return F.filter(notes, lambda n: n["text"].isNotNull() & (n["text"] != F.lit("")))


def note_serials(rules: Rules = DEFAULT_RULES) -> Column:
    """Scanned serials of a document: non-empty note texts, stripped, in scan order.

    A note of only white space passes the emptiness test and yields ''.
    """
    return F.transform(_filled_notes(), lambda n: strip_ws(n["text"]))


def _items() -> Column:
    allocations = F.coalesce(F.col("allocations"), F.array())
    return F.flatten(F.transform(allocations, lambda a: F.coalesce(a["line_items"], F.array())))


def order_lines(rules: Rules = DEFAULT_RULES) -> Column:
    """Line items across all allocations, in order, with bundle flags and serials expected."""

    def line(item: Column) -> Column:
        sku = item["sellable"]["sku_code"]
        qty = F.coalesce(item["quantity"], F.lit(0)).cast("bigint")
        b512 = is_512_bundle(sku, rules)
        return F.struct(
            sku.alias("sku_code"), qty.alias("quantity"), b512.alias("is_512"),
            is_1tb_bundle(sku, rules).alias("is_1tb"),
            F.when(b512, qty * 2).otherwise(qty).alias("expected"))
    return F.transform(_items(), line)


def with_counts(feed: DataFrame) -> DataFrame:
    """Add ``n_serials`` and ``n_lines`` alone, where the rest of the shape isn't needed yet."""
    return (feed.withColumn("n_serials", F.size(_filled_notes()).cast("bigint"))
                .withColumn("n_lines", F.size(_items()).cast("bigint")))


def with_order_shape(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``serials``, ``lines`` and per-document counts used by every feed stage."""
    return (feed.withColumn("serials", note_serials(rules))
                .withColumn("lines", order_lines(rules))
                .withColumn("n_serials", F.size("serials").cast("bigint"))
                .withColumn("expected", F.aggregate("lines", F.lit(0).cast("bigint"),
                                                    lambda acc, x: acc + x["expected"]))
                .withColumn("has_null_sku", F.exists("lines",
                                                     lambda x: x["sku_code"].isNull()))
                .withColumn("n_notes", F.coalesce(F.size("employee_notes"), F.lit(0))
                            .cast("bigint"))
                .withColumn("n_lines", F.size("lines").cast("bigint")))
