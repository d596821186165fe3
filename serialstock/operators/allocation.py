"""Quantity allocation of SSD components to orders.

Both allocators lay demand and supply out end to end on a number line, in
their own orders, using distributed running sums (``prefix_scan``):

* ``allocate_fifo`` gives each demand the next physical units, oldest first.
  Demand is expanded into unit slots only up to the total supply, so the
  expansion is bounded by the units that exist, and slots meet units on an
  equi-join of their position.
* ``allocate_soft`` spreads a remainder over products with net stock. Every
  overlapping (demand, product) pair has one interval starting inside the
  other, so one forward fill over all interval starts finds every pair: no
  range join, no pairs within a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialstock.functions.ordinals import (
    flag_first, global_rank, numbered_copies, prefix_scan, with_fresh_ids, with_slot_ids,
)
from serialstock.functions.joins import flag_by_key
from serialstock.operators.stock import component_availability
from serialstock.sources.tables import Tables


@dataclass
class FifoResult:
    allocations: DataFrame   # demand_id, order_id, unit_id, serial_number, seq, event_time
    remaining: DataFrame     # demand_id, order_id, event_time, quantity, allocated, remaining
    tables: Tables


def ssd_supply(t: Tables, ssd_id: int) -> DataFrame:
    """Unsold, scanned units of one SSD type (damaged included), oldest first, numbered."""
    products = t.products.filter(F.col("ssd_id") == F.lit(ssd_id)).select("product_id")
    units = (t.inventory_units.join(products, "product_id", "left_semi")
             .filter((F.col("sold") == F.lit(False))
                     & (F.col("serial_number") != F.lit(t.rules.placeholder_serial)))
             .select("unit_id", "serial_number", "serial_assigned_at"))
    return global_rank(units, [F.col("serial_assigned_at").asc_nulls_last(),
                               F.col("unit_id").asc()], "seq")


def _intervals(demand: DataFrame) -> DataFrame:
    """Demand rows with positive quantity laid end to end in ``_ord`` order."""
    d = demand.filter(F.col("quantity") > 0)
    d = prefix_scan(d, [F.col("_ord").asc()], sums={"_end": F.col("quantity")})
    return d.withColumn("_start", F.col("_end") - F.col("quantity"))


def allocate_fifo(demand: DataFrame, t: Tables, ssd_id: int | None = None,
                  log_sku: str | None = None, supply: DataFrame | None = None) -> FifoResult:
    """Give each demand the oldest unsold SSD units, in demand order; fill may be partial.

    ``demand``: demand_id, order_id, quantity, _ord (unique order), event_time.
    Allocated units are logged under ``log_sku`` at the demand's time and sold.
    ``supply`` replaces what ``ssd_supply`` finds in ``t``.
    """
    rules = t.rules
    ssd_id = rules.ssd_1tb_id if ssd_id is None else ssd_id
    log_sku = log_sku or rules.ssd_log_sku
    supply = ssd_supply(t, ssd_id) if supply is None else supply
    total = supply.count()
    d = _intervals(demand)
    filled = F.least(F.col("_end"), F.lit(total)) - F.col("_start")
    slots = (numbered_copies(d.select("demand_id", "order_id", "event_time", "_ord", "_start",
                                      filled.alias("_filled")), "_filled", "_i")
             .withColumn("seq", F.col("_start") + F.col("_i")))
    alloc = slots.join(supply, "seq").select(
        "demand_id", "order_id", "unit_id", "serial_number", "seq", "event_time")
    got = alloc.groupBy("demand_id").agg(F.count(F.lit(1)).alias("allocated"))
    remaining = (demand.select("demand_id", "order_id", "event_time", "quantity", "_ord")
                 .join(got, "demand_id", "left")
                 .withColumn("allocated", F.coalesce("allocated", F.lit(0)).cast("bigint"))
                 .withColumn("remaining", F.greatest(F.col("quantity") - F.col("allocated"),
                                                     F.lit(0)).cast("bigint")))
    log_new = with_slot_ids(
        alloc.select(F.lit(log_sku).alias("sku"), "serial_number", "order_id", "event_time",
                     "seq"),
        F.col("seq"), t.inventory_log, "log_id").drop("seq")
    log = t.inventory_log.unionByName(log_new.select(t.inventory_log.columns))
    units = (flag_by_key(t.inventory_units, F.col("unit_id"),
                         alloc.select(F.col("unit_id").alias("_hit")), "_alloc")
             .withColumn("sold", F.when(F.col("_alloc"), F.lit(True)).otherwise(F.col("sold")))
             .drop("_alloc"))
    return FifoResult(alloc, remaining, t.with_tables(inventory_log=log, inventory_units=units))


@dataclass
class SoftResult:
    allocations: DataFrame   # demand_id, order_id, product_id (null = shortfall), quantity
    shortfalls: DataFrame    # demand_id, order_id, event_time, requested, allocated, unallocated
    tables: Tables


def spread_over_supply(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Overlap of demand intervals with supply intervals, in their orders.

    ``demand``: demand_id, order_id, quantity, _ord. ``supply``: product_id,
    available, rank. Returns demand_id, order_id, product_id, quantity for
    every positive overlap, plus one row with product_id null and the short
    quantity for demand beyond total supply.
    """
    d = _intervals(demand)
    s = prefix_scan(supply.filter(F.col("available") > 0), [F.col("rank").asc()],
                    sums={"_send": F.col("available")})
    s = s.withColumn("_sstart", F.col("_send") - F.col("available"))
    d_struct = F.struct("demand_id", "order_id", F.col("_start").alias("start"),
                        F.col("_end").alias("end"))
    s_struct = F.struct("product_id", F.col("_sstart").alias("start"),
                        F.col("_send").alias("end"))
    points = (d.select(F.col("_start").alias("pos"), F.lit(0).alias("kind"),
                       F.col("_ord").alias("tie"), d_struct.alias("d"),
                       F.lit(None).cast(s.select(s_struct).schema[0].dataType).alias("s"))
              .unionByName(
                  s.select(F.col("_sstart").alias("pos"), F.lit(1).alias("kind"),
                           F.col("rank").alias("tie"),
                           F.lit(None).cast(d.select(d_struct).schema[0].dataType).alias("d"),
                           s_struct.alias("s"))))
    filled = prefix_scan(points, [F.col("pos").asc(), F.col("kind").asc(), F.col("tie").asc()],
                         fills={"cd": F.col("d"), "cs": F.col("s")})
    pairs = (filled.filter(F.col("cd").isNotNull() & F.col("cs").isNotNull())
             .select("cd", "cs").dropDuplicates(["cd", "cs"])
             .select(F.col("cd.demand_id").alias("demand_id"),
                     F.col("cd.order_id").alias("order_id"),
                     F.col("cs.product_id").alias("product_id"),
                     (F.least("cd.end", "cs.end") - F.greatest("cd.start", "cs.start"))
                     .cast("bigint").alias("quantity"))
             .filter(F.col("quantity") > 0))
    total = s.agg(F.coalesce(F.max("_send"), F.lit(0)).alias("_total")).first()["_total"]
    short = (d.filter(F.col("_end") > F.lit(total))
             .select("demand_id", "order_id", F.lit(None).cast("bigint").alias("product_id"),
                     (F.col("_end") - F.greatest(F.col("_start"), F.lit(total)))
                     .cast("bigint").alias("quantity")))
    return pairs.unionByName(short)


def add_soft_quantities(t: Tables, adds: DataFrame, created_at: Column) -> DataFrame:
    """Add quantities to the untracked sale row of (product_id, order_id), creating it if absent.

    ``adds``: product_id, order_id, quantity (summed per pair first). An
    existing pair gets the sum on its lowest-id row.
    """
    totals = adds.groupBy("product_id", "order_id").agg(F.sum("quantity").alias("_add"),
                                                         F.min(created_at).alias("_at"))
    existing = flag_first(t.untracked_serial_sales, ["product_id", "order_id"], "id", "_first")
    hit = existing.join(totals, ["product_id", "order_id"], "left")
    updated = (hit.withColumn("quantity", F.when(F.col("_first") & F.col("_add").isNotNull(),
                                                 F.col("quantity") + F.col("_add"))
                              .otherwise(F.col("quantity")))
               .select(t.untracked_serial_sales.columns))
    fresh = totals.join(t.untracked_serial_sales.select("product_id", "order_id").distinct(),
                        ["product_id", "order_id"], "left_anti")
    fresh = with_fresh_ids(fresh, [F.col("order_id"), F.col("product_id")],
                           t.untracked_serial_sales, "id")
    fresh = fresh.select("id", "product_id", "order_id", F.col("_add").cast("bigint")
                         .alias("quantity"), F.col("_at").alias("created_at"))
    return updated.unionByName(fresh, allowMissingColumns=True)


def soft_failure_metadata(ssd_id: Column, requested: Column, allocated: Column,
                          unallocated: Column) -> Column:
    """JSON object of a failed soft allocation, in the stored text layout."""
    return F.format_string(
        '{"ssd_id": %d, "requested": %d, "allocated": %d, "unallocated": %d}',
        ssd_id, requested, allocated, unallocated)


def oldest_unit_supply(t: Tables, ssd_id: int) -> DataFrame:
    """Products of one SSD type with net stock, ranked by their oldest good unit.

    Good units are unsold, undamaged and scanned; available = those units less
    the product's soft allocations; products without net stock are skipped.
    """
    rules = t.rules
    products = t.products.filter(F.col("ssd_id") == F.lit(ssd_id)).select("product_id")
    good = (t.inventory_units.join(products, "product_id", "left_semi")
            .filter((F.col("sold") == F.lit(False)) & (F.col("is_damaged") == F.lit(False))
                    & (F.col("serial_number") != F.lit(rules.placeholder_serial)))
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("n"),
                                       F.min("serial_assigned_at").alias("oldest")))
    soft = t.untracked_serial_sales.groupBy("product_id").agg(F.sum("quantity").alias("soft"))
    supply = (good.join(soft, "product_id", "left")
              .withColumn("available", (F.col("n") - F.coalesce("soft", F.lit(0)))
                          .cast("bigint"))
              .filter(F.col("available") > 0))
    return global_rank(supply, [F.col("oldest").asc_nulls_last(), F.col("product_id").asc()],
                       "rank").select("product_id", "available", "rank")


def allocate_soft(demand: DataFrame, t: Tables, ssd_id: int | None = None,
                  supply: DataFrame | None = None, review_sku: str | None = None) -> SoftResult:
    """Spread demand over products with net stock, largest first; review any shortfall.

    ``demand``: demand_id, order_id, quantity, _ord, event_time. Availability
    is ranked once for the batch; ``supply`` (product_id, available, rank)
    replaces the default ranking by net stock.
    """
    rules = t.rules
    ssd_id = rules.ssd_1tb_id if ssd_id is None else ssd_id
    supply = component_availability(t, ssd_id) if supply is None else supply
    spread = spread_over_supply(demand, supply)
    times = demand.select("demand_id", "event_time", F.col("quantity").alias("requested"))
    placed = spread.filter(F.col("product_id").isNotNull()).join(times, "demand_id")
    untracked = add_soft_quantities(t, placed, F.col("event_time"))
    short = (spread.filter(F.col("product_id").isNull())
             .select("demand_id", F.col("quantity").alias("unallocated"))
             .join(times, "demand_id")
             .join(demand.select("demand_id", "order_id"), "demand_id")
             .withColumn("allocated", F.col("requested") - F.col("unallocated")))
    review_sku = review_sku or rules.ssd_log_sku
    reviews = short.select(
        "order_id", F.lit(review_sku).alias("sku"),
        F.col("event_time").alias("created_at"), F.lit(False).alias("resolved"),
        F.lit(None).cast("bigint").alias("resolved_by_user_id"),
        F.lit(rules.soft_failure_reason).alias("reason"),
        soft_failure_metadata(F.lit(ssd_id), F.col("requested"), F.col("allocated"),
                              F.col("unallocated")).alias("metadata"),
        F.col("demand_id").alias("_d"))
    reviews = with_slot_ids(reviews, F.col("_d"), t.manual_review, "review_id").drop("_d")
    review_table = t.manual_review.unionByName(reviews.select(t.manual_review.columns))
    return SoftResult(spread, short, t.with_tables(untracked_serial_sales=untracked,
                                                   manual_review=review_table))

