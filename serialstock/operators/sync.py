"""One batch of the shipped-order feed against stock.

``sync_orders`` composes the fulfilment stages: statuses (with claim rounds
for documents competing for serials or order numbers), posting of accepted
serials, reviews of rejected documents, then automatic 1 TB SSD allocation:
first-in-first-out from physical units, then soft allocation of any
remainder, and a review for any shortfall. Scanned serials of the whole
batch are posted before any automatic allocation, so an SSD allocated
automatically never makes a later document of the same batch fail.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialstock.operators.allocation import (
    allocate_fifo, allocate_soft, oldest_unit_supply, spread_over_supply, ssd_supply,
)
from serialstock.operators.fulfilment import (
    REJECTED_FOR_REVIEW, SyncResult, component_demand, enqueue_reviews,
    mark_sold_by_serial, mark_sold_once, order_statuses, post_sales,
)
from serialstock.functions.lineage import cut_lineage
from serialstock.sources.tables import Tables


FIFO_ROWS = ("demand_id long, order_id string, unit_id long, serial_number string, seq long, "
             "event_time timestamp_ntz")
SOFT_ROWS = "demand_id long, order_id string, product_id long, quantity long"


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _supply_after(t: Tables, posted: DataFrame) -> DataFrame:
    """1 TB SSD units left in ``t`` once the ``posted`` serials are sold.

    Only units of SSD products are matched with the serials, not the whole unit table.
    """
    products = t.products.filter(F.col("ssd_id") == F.lit(t.rules.ssd_1tb_id)).select("product_id")
    ssds = t.with_tables(inventory_units=t.inventory_units.join(products, "product_id", "left_semi")
                         .select(t.inventory_units.columns))
    sold = mark_sold_by_serial(ssds, posted.select("serial_number"))
    return ssd_supply(ssds.with_tables(inventory_units=sold), t.rules.ssd_1tb_id)


def sync_orders(feed: DataFrame, t: Tables, now: str | datetime,
                half_serial: bool = False) -> SyncResult:
    """Apply one batch of feed documents; every document gets a status.

    With ``half_serial``, 512 GB bundle orders scanned once per item (see
    ``mark_half_serial``) are validated and posted with that count, and each
    accepted one gets one 512 GB SSD per item as a soft allocation afterwards.
    """
    shape = mark_half_serial if half_serial else None
    statuses = cut_lineage(order_statuses(feed, t, now, shape))
    accepted = statuses.filter(F.col("status") == F.lit("accepted"))
    posted, t1 = post_sales(accepted, t)
    rejected = statuses.filter(F.col("status").isin(*REJECTED_FOR_REVIEW))
    reviews, t2 = enqueue_reviews(rejected, t1)
    demand = (component_demand(accepted, t2).filter(F.col("demand") > 0)
              .select(F.col("_ord").alias("demand_id"), F.col("number").alias("order_id"),
                      F.col("demand").alias("quantity"), "_ord",
                      F.col("shipped_local").alias("event_time")))
    demand = cut_lineage(demand)
    spark = t.spark
    if demand.isEmpty():
        fifo_rows, soft_rows, final = _empty(spark, FIFO_ROWS), _empty(spark, SOFT_ROWS), t2
    else:
        fifo = allocate_fifo(demand, t2, supply=_supply_after(t, posted))
        after = fifo.tables.with_tables(inventory_units=mark_sold_once(
            t, posted.select("serial_number"), fifo.allocations))
        rest = cut_lineage(fifo.remaining.filter(F.col("remaining") > 0)
                           .select("demand_id", "order_id", F.col("remaining").alias("quantity"),
                                   "_ord", "event_time"))
        fifo_rows, final = fifo.allocations, after
        if rest.isEmpty():
            soft_rows = _empty(spark, SOFT_ROWS)
        else:
            soft = allocate_soft(rest, after)
            soft_rows, final = soft.allocations, soft.tables
    if half_serial:
        halves = (accepted.filter(F.col("half_serial"))
                  .select(F.col("_ord").alias("demand_id"), F.col("number").alias("order_id"),
                          F.col("expected").alias("quantity"), "_ord",
                          F.col("shipped_local").alias("event_time")))
        if not halves.isEmpty():
            ssd_512 = t.rules.ssd_512_id
            label = dict(t.rules.ssd_labels)[ssd_512]
            extra = allocate_soft(halves, final, ssd_512, oldest_unit_supply(final, ssd_512),
                                  review_sku=f"SSD-{label}")
            soft_rows, final = soft_rows.unionByName(extra.allocations), extra.tables
    out = statuses.select("number", "shipped_utc", "n_serials", "status")
    return SyncResult(out, posted, reviews, fifo_rows, soft_rows, final)


def mark_half_serial(docs: DataFrame) -> DataFrame:
    """Flag 512 GB bundle orders scanned with one serial per item and expect that many.

    Eligible: at least one line, every line a 512 GB bundle, a positive item
    count equal to the serial count, where the usual count (two per item)
    would not match. Their lines then expect their quantity, not twice it.
    """
    items = F.aggregate("lines", F.lit(0).cast("bigint"), lambda acc, x: acc + x["quantity"])
    half = ((F.size("lines") > 0) & F.forall("lines", lambda x: x["is_512"])
            & (items > 0) & (F.col("n_serials") == items)
            & (F.col("n_serials") != F.col("expected")))
    return (docs.withColumn("half_serial", F.coalesce(half, F.lit(False)))
            .withColumn("lines", F.when(F.col("half_serial"), F.transform(
                "lines", lambda x: x.withField("expected", x["quantity"])))
                .otherwise(F.col("lines")))
            .withColumn("expected", F.when(F.col("half_serial"), items)
                        .otherwise(F.col("expected"))))


def half_serial_fallback(feed: DataFrame, t: Tables, now: str | datetime) -> DataFrame:
    """Opt-in rescue of 512 GB bundle orders scanned with one serial per item.

    Eligible documents (see ``mark_half_serial``) that are accepted, with all
    their serials known and unsold and each order once, get one 512 GB SSD per
    item as a soft allocation, taken from products ordered by their oldest good
    unit, skipping products without net stock. Returns number, product_id (null
    for a shortfall), quantity. ``sync_orders(..., half_serial=True)`` applies the
    same rule inside a batch.
    """
    statuses = cut_lineage(order_statuses(feed, t, now, mark_half_serial))
    demand = (statuses.filter((F.col("status") == F.lit("accepted")) & F.col("half_serial"))
              .select(F.col("_ord").alias("demand_id"), F.col("number").alias("order_id"),
                      F.col("expected").alias("quantity"), "_ord"))
    spread = spread_over_supply(demand, oldest_unit_supply(t, t.rules.ssd_512_id))
    return spread.select(F.col("order_id").alias("number"), "product_id", "quantity")
