"""Listings, search and serial / purchase-order traceability.

Joins on serial numbers never carry the shared placeholder serial or nulls
(``serial_key`` turns both into null before the join), because the
placeholder alone is about a tenth of all units and would put that many rows
on one join key.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serialstock.functions.ordinals import global_rank
from serialstock.functions.text import search_match, serial_key, strip_ws
from serialstock.functions.time import ts_literal
from serialstock.sources.tables import Tables


def product_catalog(t: Tables) -> DataFrame:
    """Products with category, brand and master description (inner matches only)."""
    return (t.products
            .join(t.categories.select("category_id", F.col("name").alias("category_name")),
                  "category_id")
            .join(t.brands.select(F.col("brand_id").alias("brand"), "brand_name"), "brand")
            .join(t.master_skus.select("master_sku_id",
                                       F.col("description").alias("master_description")),
                  "master_sku_id")
            .select("product_id", "part_number", "product_name", "master_sku_id",
                    "master_description", "category_name", "brand_name", "ssd_id", "price"))


PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.part_number, p.product_name, p.master_sku_id,
       m.description AS master_description, c.name AS category_name, b.brand_name,
       p.ssd_id, p.price
FROM products p JOIN categories c ON c.category_id = p.category_id
JOIN brands b ON b.brand_id = p.brand JOIN master_skus m ON m.master_sku_id = p.master_sku_id
"""


def dimension_list(t: Tables) -> DataFrame:
    """Id and label of categories, brands, master SKUs and SSD types, numbered per list."""
    spark = t.spark
    ssd = spark.createDataFrame([(str(i), label) for i, label in t.rules.ssd_labels],
                                "id string, label string")
    parts = [
        ("category", t.categories.select(F.col("category_id").cast("string").alias("id"),
                                          F.col("name").alias("label")), "label"),
        ("brand", t.brands.select(F.col("brand_id").cast("string").alias("id"),
                                  F.col("brand_name").alias("label")), "label"),
        ("master_sku", t.master_skus.select(F.col("master_sku_id").alias("id"),
                                            F.col("description").alias("label")), "id"),
        ("ssd", ssd, "id"),
    ]
    out = None
    for name, df, key in parts:
        other = "id" if key == "label" else "label"
        ranked = global_rank(df, [F.col(key).asc(), F.col(other).asc()], "position")
        ranked = ranked.select(F.lit(name).alias("dimension"), "id", "label", "position")
        out = ranked if out is None else out.unionByName(ranked)
    return out


DIMENSION_LIST_SQL = """
SELECT 'category' AS dimension, CAST(category_id AS VARCHAR) AS id, name AS label,
       CAST(ROW_NUMBER() OVER (ORDER BY name, CAST(category_id AS VARCHAR)) AS BIGINT) AS position
FROM categories
UNION ALL
SELECT 'brand', CAST(brand_id AS VARCHAR), brand_name,
       CAST(ROW_NUMBER() OVER (ORDER BY brand_name, CAST(brand_id AS VARCHAR)) AS BIGINT)
FROM brands
UNION ALL
SELECT 'master_sku', master_sku_id, description,
       CAST(ROW_NUMBER() OVER (ORDER BY master_sku_id, description) AS BIGINT)
FROM master_skus
UNION ALL
SELECT 'ssd', id, label, CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT)
FROM (VALUES ('1', '512GB'), ('2', '1TB')) v(id, label)
"""


def search_products(t: Tables, text: str) -> DataFrame:
    """Products whose part number or name contains ``text`` (trimmed, any case)."""
    return (t.products
            .filter(search_match([F.col("part_number"), F.col("product_name")], text))
            .select("product_id", "part_number", "product_name",
                    F.concat(F.col("part_number"), F.lit(" – "), F.col("product_name"),
                             F.lit(" (ID "), F.col("product_id").cast("string"), F.lit(")"))
                    .alias("label")))


def search_master_skus(t: Tables, text: str) -> DataFrame:
    """Master SKUs whose id or description contains ``text`` (trimmed, any case)."""
    return (t.master_skus
            .filter(search_match([F.col("master_sku_id"), F.col("description")], text))
            .select("master_sku_id", "description"))


def pending_serial_units(t: Tables) -> DataFrame:
    """Placeholder units with product, category and master, numbered as the worklist shows them."""
    units = (t.inventory_units
             .filter(F.col("serial_number") == F.lit(t.rules.placeholder_serial))
             .select("unit_id", "product_id", "po_number", "sn_prefix"))
    rows = (units
            .join(t.products.select("product_id", "part_number", "product_name", "brand",
                                    "category_id", "master_sku_id"), "product_id")
            .join(t.categories.select("category_id", F.col("name").alias("category")),
                  "category_id")
            .join(t.master_skus.select("master_sku_id",
                                       F.col("description").alias("master_description")),
                  "master_sku_id"))
    ranked = global_rank(rows, [F.col("master_sku_id").asc(), F.col("unit_id").desc()],
                         "row_no")
    return ranked.select("unit_id", "po_number", "sn_prefix", "part_number", "product_name",
                         "brand", "category", "master_sku_id", "master_description", "row_no")


PENDING_SERIAL_UNITS_SQL = """
SELECT u.unit_id, u.po_number, u.sn_prefix, p.part_number, p.product_name, p.brand,
       c.name AS category, m.master_sku_id, m.description AS master_description,
       CAST(ROW_NUMBER() OVER (ORDER BY m.master_sku_id, u.unit_id DESC) AS BIGINT) AS row_no
FROM inventory_units u JOIN products p ON p.product_id = u.product_id
JOIN categories c ON c.category_id = p.category_id
JOIN master_skus m ON m.master_sku_id = p.master_sku_id
WHERE u.serial_number = 'NOSER'
"""


def damaged_units(t: Tables) -> DataFrame:
    """Damaged units still in stock (placeholders included) with part number and name."""
    return (t.inventory_units
            .filter((F.col("is_damaged") == F.lit(True)) & (F.col("sold") == F.lit(False)))
            .select("unit_id", "serial_number", "product_id")
            .join(t.products.select("product_id", "part_number", "product_name"), "product_id")
            .select("unit_id", "serial_number", "product_id", "part_number", "product_name"))


DAMAGED_UNITS_SQL = """
SELECT u.unit_id, u.serial_number, u.product_id, p.part_number, p.product_name
FROM inventory_units u JOIN products p ON p.product_id = u.product_id
WHERE u.is_damaged = TRUE AND u.sold = FALSE
"""


def open_reconciliations(t: Tables) -> DataFrame:
    """Write-offs whose reconciliation is still open, with the product's part number."""
    return (t.reconciled_items.filter(F.col("resolved") == F.lit(False))
            .join(t.products.select("product_id", "part_number"), "product_id")
            .select("reconciled_id", "serial_number", "part_number", "memo_number",
                    "reconciled_at"))


OPEN_RECONCILIATIONS_SQL = """
SELECT r.reconciled_id, r.serial_number, p.part_number, r.memo_number, r.reconciled_at
FROM reconciled_items r JOIN products p ON p.product_id = r.product_id
WHERE r.resolved = FALSE
"""


def review_queue(t: Tables, resolved: bool = False, limit: int | None = None) -> DataFrame:
    """Reviews with the given resolved flag, ranked newest first (null times first)."""
    rows = (t.manual_review.filter(F.col("resolved") == F.lit(resolved))
            .select("review_id", "order_id", "sku", "created_at"))
    order = [F.col("created_at").desc_nulls_first(), F.col("review_id").desc()]
    if limit is not None:
        top = rows.orderBy(*order).limit(limit)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))
                              .cast("bigint"))
    return global_rank(rows, order, "rank")


REVIEW_QUEUE_SQL = """
SELECT review_id, order_id, sku, created_at,
  CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, review_id DESC) AS BIGINT) AS rank
FROM manual_review WHERE resolved = FALSE
"""


def recent_log(t: Tables, n: int = 100) -> DataFrame:
    """The latest ``n`` log rows (null times first, then newest), ranked 1..n.

    A top-k: each task keeps its best ``n`` rows, so only ``n`` rows per task
    reach the final ranking.
    """
    order = [F.col("event_time").desc_nulls_first(), F.col("log_id").desc()]
    top = (t.inventory_log.select("log_id", "sku", "serial_number", "order_id", "event_time")
           .orderBy(*order).limit(n))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


RECENT_LOG_SQL = """
SELECT * FROM (
  SELECT log_id, sku, serial_number, order_id, event_time,
    CAST(ROW_NUMBER() OVER (ORDER BY event_time DESC NULLS FIRST, log_id DESC) AS BIGINT) AS rank
  FROM inventory_log) WHERE rank <= 100
"""


def summarize_orders(log_rows: DataFrame) -> DataFrame:
    """Per order (null order as 'unknown'): rows, latest time and sorted serials."""
    return (log_rows.groupBy(F.coalesce("order_id", F.lit("unknown")).alias("order_id"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.max("event_time").alias("latest"),
                 F.sort_array(F.collect_list("serial_number")).alias("serials")))


def shipped_orders(t: Tables, now: datetime, days: int = 7, n: int = 100) -> DataFrame:
    """Dashboard order summary: of the latest ``n`` log rows, those of the last ``days`` days."""
    since = ts_literal(now - timedelta(days=days))
    recent = recent_log(t, n).filter(F.col("event_time") >= since)
    return summarize_orders(recent)


SHIPPED_ORDERS_SQL = """
WITH r AS (
  SELECT * FROM inventory_log
  ORDER BY event_time DESC NULLS FIRST, log_id DESC LIMIT 100)
SELECT COALESCE(order_id, 'unknown') AS order_id, CAST(COUNT(*) AS BIGINT) AS items,
       MAX(event_time) AS latest,
       list_sort(list(serial_number) FILTER (WHERE serial_number IS NOT NULL)) AS serials
FROM r WHERE event_time >= TIMESTAMP '2025-07-04 00:00:00'
GROUP BY 1
"""


def _po_rows(t: Tables) -> DataFrame:
    cols = ["product_id", "po_number", "serial_number", "serial_assigned_at"]
    return (t.inventory_units.select(*cols)
            .unionByName(t.unit_returns.select(*cols))
            .filter(F.col("po_number").isNotNull()))


def po_details(t: Tables, po_number: str | None = None) -> DataFrame:
    """Live and returned units per (PO, part number, name, receipt date) with their serials."""
    rows = _po_rows(t)
    if po_number is not None:
        rows = rows.filter(F.col("po_number") == F.lit(po_number))
    grouped = (rows.join(t.products.select("product_id", F.col("part_number").alias("sku"),
                                           "product_name"), "product_id")
               .groupBy("po_number", "sku", "product_name",
                        F.to_date("serial_assigned_at").alias("received_date"))
               # Wrapping keeps null serials in the list; array_sort puts them last.
               .agg(F.array_sort(F.transform(
                   F.collect_list(F.struct(F.col("serial_number").alias("s"))),
                   lambda x: x["s"])).alias("serials")))
    return grouped.withColumn("n_serials", F.size("serials").cast("bigint"))


PO_DETAILS_SQL = """
WITH rows AS (
  SELECT product_id, po_number, serial_number, serial_assigned_at FROM inventory_units
  UNION ALL
  SELECT product_id, po_number, serial_number, serial_assigned_at FROM unit_returns)
SELECT r.po_number, p.part_number AS sku, p.product_name,
       CAST(r.serial_assigned_at AS DATE) AS received_date,
       list_sort(list(r.serial_number), 'ASC', 'NULLS LAST') AS serials,
       CAST(COUNT(*) AS BIGINT) AS n_serials
FROM rows r JOIN products p ON p.product_id = r.product_id
WHERE r.po_number IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def _unit_by_serial(t: Tables, wanted: DataFrame | None = None) -> DataFrame:
    """Per real serial (of ``wanted``'s ``serial_number`` if given), the lowest-id unit
    holding it whose product exists."""
    units = (t.inventory_units
             .withColumn("_serial", serial_key(F.col("serial_number"), t.rules))
             .filter(F.col("_serial").isNotNull()))
    if wanted is not None:
        units = units.join(wanted.select(F.col("serial_number").alias("_serial")), "_serial",
                           "left_semi")
    units = (units
             .join(t.products.select("product_id", F.col("part_number").alias("sku"),
                                     "product_name"), "product_id"))
    best = F.min_by(F.struct("unit_id", "sku", "product_name",
                             F.to_date("serial_assigned_at").alias("received_date"),
                             "sold", "is_damaged", "po_number"), "unit_id")
    return (units.groupBy(F.col("_serial").alias("serial_number")).agg(best.alias("_u"))
            .select("serial_number", "_u.*"))


def unit_details(t: Tables, serials: DataFrame) -> DataFrame:
    """Look up serials (column ``serial_number``): the unit holding each, misses flagged."""
    wanted = serials.select("serial_number").filter(F.col("serial_number").isNotNull()).distinct()
    found = _unit_by_serial(t, wanted)
    return (wanted.join(found, "serial_number", "left")
            .select("serial_number", F.col("unit_id").isNotNull().alias("found"),
                    "unit_id", "sku", "product_name", "received_date", "sold", "is_damaged",
                    "po_number"))


def logged_serials(t: Tables) -> DataFrame:
    """Every distinct serial the sales log mentions, as look-up terms."""
    return t.inventory_log.select("serial_number")


UNIT_DETAILS_SQL = """
WITH w AS (SELECT DISTINCT serial_number FROM inventory_log WHERE serial_number IS NOT NULL),
f AS (
  SELECT u.serial_number, u.unit_id, p.part_number AS sku, p.product_name,
         CAST(u.serial_assigned_at AS DATE) AS received_date, u.sold, u.is_damaged, u.po_number,
         ROW_NUMBER() OVER (PARTITION BY u.serial_number ORDER BY u.unit_id) rn
  FROM inventory_units u JOIN products p ON p.product_id = u.product_id
  WHERE u.serial_number <> 'NOSER')
SELECT w.serial_number, f.unit_id IS NOT NULL AS found, f.unit_id, f.sku, f.product_name,
       f.received_date, f.sold, f.is_damaged, f.po_number
FROM w LEFT JOIN (SELECT * FROM f WHERE rn = 1) f ON f.serial_number = w.serial_number
"""


def lookup(t: Tables, terms: DataFrame) -> DataFrame:
    """Resolve search terms (column ``term``): as a PO first, then a serial, else not found."""
    terms = (terms.select("term").filter(F.col("term").isNotNull())
             .filter(F.length(strip_ws(F.col("term"))) > 0).distinct())
    # Groups are counted before they meet the terms: a PO such as that of all returns holds very
    # many units, which a join by PO would sort in one task.
    po_groups = (_po_rows(t).select("po_number", "product_id",
                                    F.to_date("serial_assigned_at").alias("_d")).distinct()
                 .join(t.products.select("product_id", "part_number", "product_name"), "product_id")
                 .select("po_number", "part_number", "product_name", "_d").distinct()
                 .groupBy(F.col("po_number").alias("term"))
                 .agg(F.count(F.lit(1)).alias("_groups")))
    # Whether a unit holds the term is all that is asked, so no unit's details are carried along.
    serials = (t.inventory_units.select(serial_key(F.col("serial_number"), t.rules).alias("term"),
                                        "product_id")
               .filter(F.col("term").isNotNull())
               .join(terms, "term", "left_semi")
               .join(t.products.select("product_id"), "product_id", "left_semi")
               .select("term").distinct().withColumn("_serial", F.lit(True)))
    return (terms.join(po_groups, "term", "left").join(serials, "term", "left")
            .select("term",
                    F.when(F.col("_groups").isNotNull(), F.lit("po"))
                    .when(F.col("_serial"), F.lit("serial"))
                    .otherwise(F.lit("not_found")).alias("match_type"),
                    F.when(F.col("_groups").isNotNull(), F.col("_groups"))
                    .when(F.col("_serial"), F.lit(1))
                    .otherwise(F.lit(0)).cast("bigint").alias("groups")))


def insight_terms(t: Tables) -> DataFrame:
    """Search terms of the stored history: written-off serials and returned units' POs."""
    return (t.reconciled_items.select(F.col("serial_number").alias("term"))
            .unionByName(t.unit_returns.select(F.col("po_number").alias("term"))))


def product_summary(t: Tables) -> DataFrame:
    return t.products.select("product_id", "part_number", "product_name")


PRODUCT_SUMMARY_SQL = "SELECT product_id, part_number, product_name FROM products"


def serial_summary(t: Tables) -> DataFrame:
    """Every unit's serial and PO with its product's part number (null if none)."""
    return (t.inventory_units.select("product_id", "serial_number", "po_number")
            .join(t.products.select("product_id", "part_number"), "product_id", "left")
            .select("serial_number", "po_number", "part_number"))


SERIAL_SUMMARY_SQL = """
SELECT u.serial_number, u.po_number, p.part_number
FROM inventory_units u LEFT JOIN products p ON p.product_id = u.product_id
"""


def _count_by_serial(df: DataFrame, name: str) -> DataFrame:
    return (df.filter(F.col("serial_number").isNotNull())
            .groupBy("serial_number").agg(F.count(F.lit(1)).alias(name)))


def serial_history(t: Tables) -> DataFrame:
    """One row per real serial: units, returns, sales, orders, write-offs and first sale."""
    units = (t.inventory_units
             .filter(F.col("serial_number") != F.lit(t.rules.placeholder_serial))
             .groupBy("serial_number").agg(F.count(F.lit(1)).alias("units")))
    sales = (t.inventory_log.filter(F.col("serial_number").isNotNull())
             .groupBy("serial_number")
             .agg(F.count(F.lit(1)).alias("sales"),
                  F.array_sort(F.collect_set("order_id")).alias("orders"),
                  F.min("event_time").alias("first_sale")))
    out = (units.join(_count_by_serial(t.unit_returns, "returns"), "serial_number", "left")
           .join(sales, "serial_number", "left")
           .join(_count_by_serial(t.reconciled_items, "write_offs"), "serial_number", "left"))
    zero = F.lit(0)
    return out.select(
        "serial_number", F.col("units").cast("bigint"),
        F.coalesce("returns", zero).cast("bigint").alias("returns"),
        F.coalesce("sales", zero).cast("bigint").alias("sales"),
        F.coalesce("orders", F.array().cast("array<string>")).alias("orders"),
        F.coalesce("write_offs", zero).cast("bigint").alias("write_offs"),
        "first_sale")


SERIAL_HISTORY_SQL = """
WITH u AS (SELECT serial_number, COUNT(*) n FROM inventory_units
           WHERE serial_number <> 'NOSER' GROUP BY 1),
r AS (SELECT serial_number, COUNT(*) n FROM unit_returns WHERE serial_number IS NOT NULL GROUP BY 1),
l AS (SELECT serial_number, COUNT(*) n,
             list_sort(list(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL)) orders,
             MIN(event_time) first_sale
      FROM inventory_log WHERE serial_number IS NOT NULL GROUP BY 1),
w AS (SELECT serial_number, COUNT(*) n FROM reconciled_items WHERE serial_number IS NOT NULL GROUP BY 1)
SELECT u.serial_number, CAST(u.n AS BIGINT) units, CAST(COALESCE(r.n, 0) AS BIGINT) returns,
       CAST(COALESCE(l.n, 0) AS BIGINT) sales, COALESCE(l.orders, []) orders,
       CAST(COALESCE(w.n, 0) AS BIGINT) write_offs, l.first_sale
FROM u LEFT JOIN r USING (serial_number) LEFT JOIN l USING (serial_number)
LEFT JOIN w USING (serial_number)
"""



LOOKUP_SQL = """
WITH t AS (
  SELECT DISTINCT term FROM (
    SELECT serial_number AS term FROM reconciled_items
    UNION ALL SELECT po_number FROM unit_returns) x
  WHERE term IS NOT NULL AND trim(term) <> ''),
r AS (SELECT product_id, po_number, serial_assigned_at FROM inventory_units
      UNION ALL SELECT product_id, po_number, serial_assigned_at FROM unit_returns),
g AS (SELECT po_number, COUNT(*) AS n FROM (
        SELECT DISTINCT r.po_number, p.part_number, p.product_name,
               CAST(r.serial_assigned_at AS DATE) AS d
        FROM r JOIN products p ON p.product_id = r.product_id
        WHERE r.po_number IS NOT NULL) x GROUP BY 1),
s AS (SELECT DISTINCT u.serial_number FROM inventory_units u
      JOIN products p ON p.product_id = u.product_id WHERE u.serial_number <> 'NOSER')
SELECT t.term,
       CASE WHEN g.n IS NOT NULL THEN 'po' WHEN s.serial_number IS NOT NULL THEN 'serial'
            ELSE 'not_found' END AS match_type,
       CAST(CASE WHEN g.n IS NOT NULL THEN g.n WHEN s.serial_number IS NOT NULL THEN 1
                 ELSE 0 END AS BIGINT) AS groups
FROM t LEFT JOIN g ON g.po_number = t.term LEFT JOIN s ON s.serial_number = t.term
"""

SEARCH_PRODUCTS_SQL = """
SELECT product_id, part_number, product_name,
       part_number || ' – ' || product_name || ' (ID ' || CAST(product_id AS VARCHAR) || ')'
         AS label
FROM products
WHERE contains(lower(part_number), 'c7') OR contains(lower(product_name), 'c7')
"""

SEARCH_MASTER_SKUS_SQL = """
SELECT master_sku_id, description FROM master_skus
WHERE contains(lower(master_sku_id), 'ssd') OR contains(lower(description), 'ssd')
"""
