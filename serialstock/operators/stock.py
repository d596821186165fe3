"""Stock reports: on-hand stock, breakdowns, component availability, monthly movement.

Four stock figures coexist and differ on purpose (damaged units, placeholders
and soft allocations are treated differently); each function documents its
own. Every report aggregates the unit fact table first (partial aggregation
on the executors) and only then joins the product-sized results to the
dimensions, so no join fans out and a product holding many units costs one
partial row per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialstock.functions.ordinals import global_rank
from serialstock.functions.text import natural_key, serial_key, strip_ws
from serialstock.functions.time import month_bounds, ts_literal
from serialstock.sources.tables import Tables


def _is_false(col: str) -> Column:
    # A NULL flag is neither true nor false.
    return F.col(col) == F.lit(False)


def _is_true(col: str) -> Column:
    return F.col(col) == F.lit(True)


def scanned_unsold(t: Tables) -> Column:
    """Unsold unit that carries a real serial (damaged or not)."""
    return _is_false("sold") & (F.col("serial_number") != F.lit(t.rules.placeholder_serial))


def soft_allocated(t: Tables) -> DataFrame:
    """Total soft-allocated (serial-less) quantity per product."""
    return (t.untracked_serial_sales.groupBy("product_id")
             .agg(F.sum("quantity").alias("soft")))


def stock_on_hand(t: Tables) -> DataFrame:
    """Per product: unsold scanned units (damaged included) minus soft allocations, if > 0."""
    counts = (t.inventory_units.filter(scanned_unsold(t))
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("units")))
    masters = t.master_skus.select("master_sku_id", "description")
    return (t.products.select("product_id", "master_sku_id", "product_name", "part_number",
                              "brand")
            .join(masters, "master_sku_id")
            .join(counts, "product_id", "left")
            .join(soft_allocated(t), "product_id", "left")
            .withColumn("quantity", (F.coalesce("units", F.lit(0))
                                     - F.coalesce("soft", F.lit(0))).cast("bigint"))
            .filter(F.col("quantity") > 0)
            .select("master_sku_id", "description", "product_id", "product_name",
                    "part_number", "brand", "quantity"))


STOCK_ON_HAND_SQL = """
SELECT m.master_sku_id, m.description, p.product_id, p.product_name, p.part_number, p.brand,
       CAST(COALESCE(u.n, 0) - COALESCE(s.q, 0) AS BIGINT) AS quantity
FROM products p
JOIN master_skus m ON m.master_sku_id = p.master_sku_id
LEFT JOIN (SELECT product_id, COUNT(*) n FROM inventory_units
           WHERE sold = FALSE AND serial_number <> 'NOSER' GROUP BY product_id) u
       ON u.product_id = p.product_id
LEFT JOIN (SELECT product_id, SUM(quantity) q FROM untracked_serial_sales GROUP BY product_id) s
       ON s.product_id = p.product_id
WHERE COALESCE(u.n, 0) - COALESCE(s.q, 0) > 0
"""


def master_sku_stock(t: Tables) -> DataFrame:
    """Stock on hand rolled up to trimmed master ids, with the display id and natural order."""
    rows = stock_on_hand(t).withColumn("master_sku_id", strip_ws(F.col("master_sku_id")))
    rolled = (rows.groupBy("master_sku_id")
              .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                   F.min_by("description", "product_id").alias("description"))
              .withColumn("display_id", F.regexp_replace(
                  "master_sku_id", "^" + t.rules.master_prefix, "")))
    ranked = global_rank(rolled.withColumn("_nat", natural_key(F.col("display_id"))),
                         [F.col("_nat").asc(), F.col("master_sku_id").asc()], "position")
    return ranked.select("master_sku_id", "display_id", "description", "quantity", "position")


def sku_breakdown(t: Tables, master_sku_id: str | None = None) -> DataFrame:
    """Per product a good row (its part number) and a 'Damaged' row, each net of soft stock.

    The soft quantity is subtracted in full from both rows, so the two need not
    add up to ``stock_on_hand``.
    """
    counts = (t.inventory_units.filter(scanned_unsold(t))
              .groupBy("product_id",
                       F.coalesce(_is_true("is_damaged"), F.lit(False)).alias("_damaged"))
              .agg(F.count(F.lit(1)).alias("n")))
    products = t.products.select("product_id", "master_sku_id", "part_number", "price")
    if master_sku_id is not None:
        products = products.filter(F.col("master_sku_id") == F.lit(master_sku_id))
    return (counts.join(products, "product_id")
            .join(soft_allocated(t), "product_id", "left")
            .withColumn("sku", F.when(F.col("_damaged"), F.lit(t.rules.damaged_sku))
                        .otherwise(F.col("part_number")))
            .withColumn("qty", F.greatest(F.col("n") - F.coalesce("soft", F.lit(0)),
                                          F.lit(0)).cast("bigint"))
            .filter(F.col("qty") > 0)
            .select("master_sku_id", "sku", "product_id", "qty", "price"))


SKU_BREAKDOWN_SQL = """
WITH c AS (
  SELECT product_id, COALESCE(is_damaged = TRUE, FALSE) AS dmg, COUNT(*) n
  FROM inventory_units WHERE sold = FALSE AND serial_number <> 'NOSER' GROUP BY 1, 2),
s AS (SELECT product_id, SUM(quantity) q FROM untracked_serial_sales GROUP BY 1)
SELECT p.master_sku_id, CASE WHEN c.dmg THEN 'Damaged' ELSE p.part_number END AS sku,
       p.product_id, CAST(GREATEST(c.n - COALESCE(s.q, 0), 0) AS BIGINT) AS qty, p.price
FROM c JOIN products p ON p.product_id = c.product_id
LEFT JOIN s ON s.product_id = c.product_id
WHERE GREATEST(c.n - COALESCE(s.q, 0), 0) > 0
"""


def component_availability(t: Tables, ssd_id: int | None = None) -> DataFrame:
    """Net stock of each product of one SSD type (damaged included), > 0, largest first."""
    ssd_id = t.rules.ssd_1tb_id if ssd_id is None else ssd_id
    products = t.products.filter(F.col("ssd_id") == F.lit(ssd_id)).select("product_id")
    counts = (t.inventory_units.filter(scanned_unsold(t))
              .join(products, "product_id", "left_semi")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    available = (counts.join(soft_allocated(t), "product_id", "left")
                 .withColumn("available", (F.col("n") - F.coalesce("soft", F.lit(0)))
                             .cast("bigint"))
                 .filter(F.col("available") > 0)
                 .select("product_id", "available"))
    return global_rank(available, [F.col("available").desc(), F.col("product_id").asc()],
                       "rank").select("product_id", "available", "rank")


COMPONENT_AVAILABILITY_SQL = """
WITH c AS (
  SELECT u.product_id, COUNT(*) n FROM inventory_units u
  WHERE u.sold = FALSE AND u.serial_number <> 'NOSER'
    AND u.product_id IN (SELECT product_id FROM products WHERE ssd_id = 2)
  GROUP BY 1),
a AS (
  SELECT c.product_id, CAST(c.n - COALESCE(s.q, 0) AS BIGINT) AS available
  FROM c LEFT JOIN (SELECT product_id, SUM(quantity) q FROM untracked_serial_sales
                    GROUP BY 1) s ON s.product_id = c.product_id)
SELECT product_id, available,
       CAST(ROW_NUMBER() OVER (ORDER BY available DESC, product_id) AS BIGINT) AS rank
FROM a WHERE available > 0
"""


def monthly_report(t: Tables, cutoff: datetime) -> DataFrame:
    """Stock movement per master SKU for the month of ``cutoff`` up to ``cutoff``.

    Only received and sold use the period; the other measures are current
    state. A return counts as received twice (its archived row and the reset
    unit time), and synthetic serials never count as sold.
    """
    rules = t.rules
    start, _ = month_bounds(cutoff)
    lo, hi = ts_literal(start), ts_literal(cutoff)

    def in_period(col: str) -> Column:
        return (F.col(col) >= lo) & (F.col(col) < hi)

    placeholder = F.lit(rules.placeholder_serial)
    unit_measures = (
        t.inventory_units.groupBy("product_id").agg(
            F.count_if(_is_false("sold") & _is_false("is_damaged")
                       & (F.col("serial_number") != placeholder)).alias("good"),
            F.count_if(_is_false("sold") & _is_true("is_damaged")).alias("damaged"),
            F.count_if(in_period("serial_assigned_at")).alias("recv_units")))
    returns_in = (t.unit_returns.filter(in_period("return_date"))
                  .groupBy("product_id").agg(F.count(F.lit(1)).alias("recv_returns")))
    reconciled = (t.reconciled_items.groupBy("product_id")
                  .agg(F.count(F.lit(1)).alias("reconciled")))
    # Log rows are counted per serial first, so the join meets one row per serial sold.
    sold_log = (t.inventory_log.filter(in_period("event_time"))
                .select(serial_key(F.col("serial_number"), rules).alias("_serial"))
                .filter(F.col("_serial").isNotNull())
                .groupBy("_serial").agg(F.count(F.lit(1)).alias("_rows")))
    unit_serials = (t.inventory_units
                    .select(serial_key(F.col("serial_number"), rules).alias("_serial"),
                            "product_id")
                    .filter(F.col("_serial").isNotNull()))
    sold = (sold_log.join(unit_serials, "_serial")
            .groupBy("product_id").agg(F.sum("_rows").alias("sold")))
    per_product = (
        t.products.select("product_id", "master_sku_id")
        .join(t.master_skus.select("master_sku_id", "description"), "master_sku_id")
        .join(unit_measures, "product_id", "left")
        .join(soft_allocated(t), "product_id", "left")
        .join(returns_in, "product_id", "left")
        .join(reconciled, "product_id", "left")
        .join(sold, "product_id", "left")
        .select(
            F.regexp_replace("master_sku_id", rules.master_prefix, "").alias("master_sku"),
            "description",
            (F.coalesce("good", F.lit(0)) - F.coalesce("soft", F.lit(0))).alias("qty"),
            F.coalesce("damaged", F.lit(0)).alias("damaged"),
            F.coalesce("reconciled", F.lit(0)).alias("reconciled"),
            (F.coalesce("recv_units", F.lit(0))
             + F.coalesce("recv_returns", F.lit(0))).alias("received"),
            F.coalesce("sold", F.lit(0)).alias("sold")))
    grouped = per_product.groupBy("master_sku").agg(
        F.max("description").alias("description"),
        *[F.sum(c).cast("bigint").alias(c)
          for c in ("qty", "damaged", "reconciled", "received", "sold")])
    return (grouped
            .filter(F.col("qty") + F.col("damaged") + F.col("reconciled")
                    + F.col("received") + F.col("sold") > 0)
            .select("master_sku", "description",
                    F.greatest(F.lit(0), F.col("qty") + F.col("sold") - F.col("received"))
                    .cast("bigint").alias("quantity_last_month"),
                    F.col("received").alias("quantity_received"),
                    F.col("sold").alias("quantity_sold"),
                    "qty", "damaged", "reconciled",
                    (F.col("qty") + F.col("damaged") + F.col("reconciled"))
                    .cast("bigint").alias("total")))


MONTHLY_REPORT_COLUMNS = ("master_sku", "description", "quantity_last_month",
                          "quantity_received", "quantity_sold", "qty", "damaged",
                          "reconciled", "total")

MONTHLY_REPORT_SQL = """
WITH u AS (
  SELECT product_id,
    COUNT(*) FILTER (WHERE sold = FALSE AND is_damaged = FALSE AND serial_number <> 'NOSER') good,
    COUNT(*) FILTER (WHERE sold = FALSE AND is_damaged = TRUE) damaged,
    COUNT(*) FILTER (WHERE serial_assigned_at >= TIMESTAMP '2025-06-01 00:00:00'
                       AND serial_assigned_at < TIMESTAMP '2025-06-20 00:00:00') recv_units
  FROM inventory_units GROUP BY 1),
s AS (SELECT product_id, SUM(quantity) q FROM untracked_serial_sales GROUP BY 1),
r AS (SELECT product_id, COUNT(*) n FROM unit_returns
      WHERE return_date >= TIMESTAMP '2025-06-01 00:00:00'
        AND return_date < TIMESTAMP '2025-06-20 00:00:00' GROUP BY 1),
rc AS (SELECT product_id, COUNT(*) n FROM reconciled_items GROUP BY 1),
sd AS (SELECT u.product_id, COUNT(*) n FROM inventory_log l
       JOIN inventory_units u ON u.serial_number = l.serial_number AND u.serial_number <> 'NOSER'
       WHERE l.event_time >= TIMESTAMP '2025-06-01 00:00:00'
         AND l.event_time < TIMESTAMP '2025-06-20 00:00:00' GROUP BY 1),
pp AS (
  SELECT replace(p.master_sku_id, 'MSKU-', '') AS master_sku, m.description,
    COALESCE(u.good, 0) - COALESCE(s.q, 0) AS qty, COALESCE(u.damaged, 0) AS damaged,
    COALESCE(rc.n, 0) AS reconciled, COALESCE(u.recv_units, 0) + COALESCE(r.n, 0) AS received,
    COALESCE(sd.n, 0) AS sold
  FROM products p JOIN master_skus m ON m.master_sku_id = p.master_sku_id
  LEFT JOIN u ON u.product_id = p.product_id LEFT JOIN s ON s.product_id = p.product_id
  LEFT JOIN r ON r.product_id = p.product_id LEFT JOIN rc ON rc.product_id = p.product_id
  LEFT JOIN sd ON sd.product_id = p.product_id),
g AS (
  SELECT master_sku, MAX(description) description, CAST(SUM(qty) AS BIGINT) qty,
    CAST(SUM(damaged) AS BIGINT) damaged, CAST(SUM(reconciled) AS BIGINT) reconciled,
    CAST(SUM(received) AS BIGINT) received, CAST(SUM(sold) AS BIGINT) sold
  FROM pp GROUP BY 1)
SELECT master_sku, description,
  CAST(GREATEST(0, qty + sold - received) AS BIGINT) AS quantity_last_month,
  received AS quantity_received, sold AS quantity_sold, qty, damaged, reconciled,
  CAST(qty + damaged + reconciled AS BIGINT) AS total
FROM g WHERE qty + damaged + reconciled + received + sold > 0
"""


def product_stock_summary(t: Tables) -> DataFrame:
    """Unit counts per product by state; products without units show zeros."""
    counts = t.inventory_units.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is_true("sold")).alias("sold"),
        F.count_if(_is_false("sold")).alias("unsold"),
        F.count_if(_is_true("is_damaged")).alias("damaged"),
        F.count_if(F.col("serial_number") == F.lit(t.rules.placeholder_serial))
        .alias("placeholders"))
    measures = ("total", "sold", "unsold", "damaged", "placeholders")
    return (t.products.select("product_id", "part_number", "product_name")
            .join(counts, "product_id", "left")
            .select("product_id", "part_number", "product_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in measures]))


PRODUCT_STOCK_SUMMARY_SQL = """
SELECT p.product_id, p.part_number, p.product_name,
  CAST(COALESCE(u.total, 0) AS BIGINT) total, CAST(COALESCE(u.sold, 0) AS BIGINT) sold,
  CAST(COALESCE(u.unsold, 0) AS BIGINT) unsold, CAST(COALESCE(u.damaged, 0) AS BIGINT) damaged,
  CAST(COALESCE(u.placeholders, 0) AS BIGINT) placeholders
FROM products p LEFT JOIN (
  SELECT product_id, COUNT(*) total, COUNT(*) FILTER (WHERE sold = TRUE) sold,
    COUNT(*) FILTER (WHERE sold = FALSE) unsold, COUNT(*) FILTER (WHERE is_damaged = TRUE) damaged,
    COUNT(*) FILTER (WHERE serial_number = 'NOSER') placeholders
  FROM inventory_units GROUP BY 1) u ON u.product_id = p.product_id
"""


def master_sku_summary(t: Tables) -> DataFrame:
    """Per master SKU: number of product variants and of physical units they hold."""
    units = t.inventory_units.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    per_master = (t.products.select("product_id", "master_sku_id")
                  .join(units, "product_id", "left")
                  .groupBy("master_sku_id")
                  .agg(F.count(F.lit(1)).alias("variants"),
                       F.coalesce(F.sum("n"), F.lit(0)).alias("units")))
    return (t.master_skus.select("master_sku_id", "description")
            .join(per_master, "master_sku_id", "left")
            .select("master_sku_id", "description",
                    F.coalesce("variants", F.lit(0)).cast("bigint").alias("variants"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))


MASTER_SKU_SUMMARY_SQL = """
SELECT m.master_sku_id, m.description,
  CAST((SELECT COUNT(*) FROM products p WHERE p.master_sku_id = m.master_sku_id) AS BIGINT) variants,
  CAST((SELECT COUNT(*) FROM products p JOIN inventory_units u ON u.product_id = p.product_id
        WHERE p.master_sku_id = m.master_sku_id) AS BIGINT) units
FROM master_skus m
"""


AGE_BUCKETS = ((0, 30, "d0_30"), (31, 90, "d31_90"), (91, 180, "d91_180"),
               (181, 365, "d181_365"))


def stock_aging(t: Tables, as_of: datetime) -> DataFrame:
    """Unsold scanned units per product by whole days since receipt, to spot slow stock.

    Buckets: 0-30, 31-90, 91-180, 181-365 and over 365 days; units without a
    receipt time are counted apart. One aggregate pass over the units.
    """
    age = F.datediff(ts_literal(as_of), F.col("serial_assigned_at"))
    measures = [F.count_if((age >= lo) & (age <= hi)).alias(name) for lo, hi, name in AGE_BUCKETS]
    measures += [F.count_if(age > 365).alias("over_365"),
                 F.count_if(F.col("serial_assigned_at").isNull()).alias("unknown_age"),
                 F.min("serial_assigned_at").alias("oldest_receipt")]
    counts = (t.inventory_units.filter(scanned_unsold(t)).groupBy("product_id").agg(*measures))
    names = [name for _, _, name in AGE_BUCKETS] + ["over_365", "unknown_age"]
    return (counts.join(t.products.select("product_id", "part_number"), "product_id")
            .select("product_id", "part_number", *[F.col(n).cast("bigint").alias(n) for n in names],
                    "oldest_receipt"))


STOCK_AGING_SQL = """
WITH u AS (
  SELECT product_id, serial_assigned_at,
         datediff('day', CAST(serial_assigned_at AS DATE), DATE '2025-07-11') AS age
  FROM inventory_units WHERE sold = FALSE AND serial_number <> 'NOSER')
SELECT u.product_id, p.part_number,
  CAST(COUNT(*) FILTER (WHERE age BETWEEN 0 AND 30) AS BIGINT) AS d0_30,
  CAST(COUNT(*) FILTER (WHERE age BETWEEN 31 AND 90) AS BIGINT) AS d31_90,
  CAST(COUNT(*) FILTER (WHERE age BETWEEN 91 AND 180) AS BIGINT) AS d91_180,
  CAST(COUNT(*) FILTER (WHERE age BETWEEN 181 AND 365) AS BIGINT) AS d181_365,
  CAST(COUNT(*) FILTER (WHERE age > 365) AS BIGINT) AS over_365,
  CAST(COUNT(*) FILTER (WHERE serial_assigned_at IS NULL) AS BIGINT) AS unknown_age,
  MIN(serial_assigned_at) AS oldest_receipt
FROM u JOIN products p ON p.product_id = u.product_id
GROUP BY 1, 2
"""


def sales_velocity(t: Tables) -> DataFrame:
    """Units sold per product and week (weeks start on Monday), for reorder planning.

    A log row counts once per unit holding its serial, credited to that unit's
    product, like the monthly report's sold figure; synthetic serials and rows
    without a time count nowhere. The log is aggregated per (serial, week)
    before meeting the units, so the join sees one row per serial and week.
    """
    weekly = (t.inventory_log.filter(F.col("event_time").isNotNull())
              .select(serial_key(F.col("serial_number"), t.rules).alias("_serial"),
                      F.to_date(F.date_trunc("week", "event_time")).alias("week_start"))
              .filter(F.col("_serial").isNotNull())
              .groupBy("_serial", "week_start").agg(F.count(F.lit(1)).alias("n")))
    units = (t.inventory_units
             .select(serial_key(F.col("serial_number"), t.rules).alias("_serial"), "product_id")
             .filter(F.col("_serial").isNotNull()))
    sold = (weekly.join(units, "_serial").groupBy("product_id", "week_start")
            .agg(F.sum("n").cast("bigint").alias("units_sold")))
    return (sold.join(t.products.select("product_id", "part_number"), "product_id")
            .select("product_id", "part_number", "week_start", "units_sold"))


SALES_VELOCITY_SQL = """
WITH s AS (
  SELECT u.product_id, CAST(date_trunc('week', l.event_time) AS DATE) AS week_start,
         COUNT(*) AS n
  FROM inventory_log l
  JOIN inventory_units u ON u.serial_number = l.serial_number AND u.serial_number <> 'NOSER'
  WHERE l.event_time IS NOT NULL GROUP BY 1, 2)
SELECT s.product_id, p.part_number, s.week_start, CAST(s.n AS BIGINT) AS units_sold
FROM s JOIN products p ON p.product_id = s.product_id
"""
