"""Purchase planning, dated stock levels and searches for records that contradict each other.

Each report first reduces a fact table to one row per serial, unit or product,
then joins, so repeated log rows and products holding many units stay cheap.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialstock.functions.lineage import cut_lineage
from serialstock.functions.text import serial_key, strip_ws
from serialstock.functions.time import ts_literal
from serialstock.operators.fulfilment import extract_serials, prepare_feed
from serialstock.sources.tables import Tables

MAX_EDITS = 2
MIN_SCAN_LENGTH = 5
FORM_BITS = 1 << 29  # 64 MB, however many texts are compared


def reorder_plan(t: Tables, as_of: datetime, weeks: int = 12) -> DataFrame:
    """Per product: units sold in the last ``weeks``, stock at hand, weeks of cover, units to reorder.

    A serial sold twice to one order counts once, at its earliest time. Sales
    without serials count by quantity. ``reorder`` is what is missing to cover
    another period as long; ``weeks_of_cover`` is null without sales.
    """
    def in_period(time: str) -> Column:
        return ((F.col(time) >= ts_literal(as_of - timedelta(weeks=weeks)))
                & (F.col(time) < ts_literal(as_of)))

    serial = serial_key(F.col("serial_number"), t.rules).alias("serial")
    sales = (t.inventory_log.select(serial, "order_id", "event_time")
             .filter(F.col("serial").isNotNull())
             .groupBy("serial", "order_id").agg(F.min("event_time").alias("sold_at"))
             .filter(in_period("sold_at"))
             .groupBy("serial").agg(F.count(F.lit(1)).alias("n")))
    owners = (t.inventory_units.select(serial, "unit_id", "product_id")
              .join(sales.select("serial"), "serial", "left_semi")
              .groupBy("serial").agg(F.min(F.struct("unit_id", "product_id")).alias("unit")))
    scanned = (sales.join(owners, "serial").groupBy(F.col("unit.product_id").alias("product_id"))
               .agg(F.sum("n").alias("scanned")))
    stock = (t.inventory_units.filter(~F.col("sold") & ~F.col("is_damaged"))
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("units")))
    soft = (t.untracked_serial_sales.groupBy("product_id")
            .agg(F.sum("quantity").alias("soft"),
                 F.sum(F.when(in_period("created_at"), F.col("quantity"))).alias("soft_recent")))

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    return (t.products.select("product_id")
            .join(scanned, "product_id", "left").join(stock, "product_id", "left")
            .join(soft, "product_id", "left")
            .select("product_id", (total("scanned") + total("soft_recent")).alias("sold"),
                    (total("units") - total("soft")).alias("available"))
            .select("product_id", "sold", "available",
                    F.when(F.col("sold") > 0, F.col("available") / (F.col("sold") / weeks))
                    .alias("weeks_of_cover"),
                    F.greatest(F.col("sold") - F.col("available"), F.lit(0)).cast("bigint")
                    .alias("reorder")))


REORDER_PLAN_SQL = """
WITH first_sale AS (
  SELECT serial_number, order_id, MIN(event_time) AS sold_at FROM inventory_log
  WHERE serial_number <> 'NOSER' GROUP BY ALL),
scanned AS (
  SELECT (SELECT arg_min(u.product_id, u.unit_id) FROM inventory_units u
          WHERE u.serial_number = s.serial_number) AS product_id, 1 AS quantity
  FROM first_sale s WHERE sold_at >= TIMESTAMP '2025-04-18' AND sold_at < TIMESTAMP '2025-07-11'),
sales AS (
  SELECT product_id, SUM(quantity) AS n FROM (
    SELECT * FROM scanned UNION ALL
    SELECT product_id, quantity FROM untracked_serial_sales
    WHERE created_at >= TIMESTAMP '2025-04-18' AND created_at < TIMESTAMP '2025-07-11') GROUP BY 1),
figures AS (
  SELECT p.product_id,
    CAST(COALESCE((SELECT n FROM sales s WHERE s.product_id = p.product_id), 0) AS BIGINT) AS sold,
    CAST((SELECT COUNT(*) FROM inventory_units u WHERE u.product_id = p.product_id
          AND u.sold = FALSE AND u.is_damaged = FALSE)
      - COALESCE((SELECT SUM(quantity) FROM untracked_serial_sales x
                  WHERE x.product_id = p.product_id), 0) AS BIGINT) AS available
  FROM products p)
SELECT product_id, sold, available,
       CASE WHEN sold > 0 THEN available / (sold / 12) END AS weeks_of_cover,
       GREATEST(sold - available, 0) AS reorder
FROM figures
"""


def stock_history(t: Tables) -> DataFrame:
    """Physical stock per product and day on which it changed, rebuilt from the units' events.

    A unit enters at its first receipt and at each return, and departs when its
    serial is sold; what counts is where it is at the day's end. Events are
    reduced to one per unit and day first, so each window holds at most one row
    per calendar day.
    """
    returns = t.unit_returns.select(F.col("original_unit_id").alias("unit_id"),
                                    "serial_assigned_at", "return_date")
    first_receipt = returns.groupBy("unit_id").agg(
        F.min("serial_assigned_at").alias("first_at"), F.lit(True).alias("returned"))
    units = t.inventory_units.select(
        "unit_id", "product_id", "serial_assigned_at",
        serial_key(F.col("serial_number"), t.rules).alias("serial"))
    receipts = (units.join(first_receipt, "unit_id", "left")
                .select("product_id", "unit_id",
                        F.when(F.col("returned"), F.col("first_at"))
                        .otherwise(F.col("serial_assigned_at")).alias("at"),
                        F.lit(False).alias("sale")))
    came_back = (returns.join(units.select("unit_id", "product_id"), "unit_id")
                 .select("product_id", "unit_id", F.col("return_date").alias("at"),
                         F.lit(False).alias("sale")))
    last_sales = (t.inventory_log.select(
        serial_key(F.col("serial_number"), t.rules).alias("serial"), "event_time")
        .filter("serial is not null and event_time is not null")
        .groupBy("serial", F.to_date("event_time")).agg(F.max("event_time").alias("at")))
    sales = (last_sales.join(units.filter("serial is not null"), "serial")
             .select("product_id", "unit_id", "at", F.lit(True).alias("sale")))
    day_ends = (receipts.union(came_back).union(sales).filter("at is not null")
                .groupBy("product_id", "unit_id", F.to_date("at").alias("day"))
                .agg((~F.max(F.struct("at", "sale"))["sale"]).alias("present")))
    before = F.lag("present", 1, False).over(
        Window.partitionBy("product_id", "unit_id").orderBy("day"))
    moves = (day_ends.withColumn("before", before).filter("present != before")
             .groupBy("product_id", "day")
             .agg(F.count_if("present").alias("entered"),
                  F.count_if(~F.col("present")).alias("departed")))
    running = Window.partitionBy("product_id").orderBy("day")
    return moves.withColumn("on_hand", F.sum(F.col("entered") - F.col("departed")).over(running))


STOCK_HISTORY_SQL = """
WITH events AS (
  SELECT u.unit_id, u.product_id, 0 AS sale,
         CASE WHEN u.unit_id IN (SELECT original_unit_id FROM unit_returns
                                 WHERE original_unit_id IS NOT NULL)
              THEN (SELECT MIN(r.serial_assigned_at) FROM unit_returns r
                    WHERE r.original_unit_id = u.unit_id)
              ELSE u.serial_assigned_at END AS moment
  FROM inventory_units u
  UNION ALL SELECT u.unit_id, u.product_id, 0, r.return_date
  FROM inventory_units u JOIN unit_returns r ON r.original_unit_id = u.unit_id
  UNION ALL SELECT u.unit_id, u.product_id, 1, l.event_time
  FROM inventory_units u JOIN inventory_log l ON l.serial_number = u.serial_number
  WHERE u.serial_number <> 'NOSER'),
spans AS (
  SELECT product_id, unit_id, sale, CAST(moment AS DATE) AS since,
         CAST(LEAD(moment) OVER (PARTITION BY product_id, unit_id ORDER BY moment, sale) AS DATE) AS until
  FROM events WHERE moment IS NOT NULL),
held AS (SELECT * FROM spans WHERE sale = 0 AND since IS DISTINCT FROM until),
days AS (SELECT product_id, since AS day FROM held
         UNION SELECT product_id, until FROM held WHERE until IS NOT NULL),
levels AS (
  SELECT d.product_id, d.day,
    (SELECT list(DISTINCT h.unit_id) FROM held h WHERE h.product_id = d.product_id
      AND h.since <= d.day AND (h.until IS NULL OR h.until > d.day)) AS now,
    (SELECT list(DISTINCT h.unit_id) FROM held h WHERE h.product_id = d.product_id
      AND h.since < d.day AND (h.until IS NULL OR h.until >= d.day)) AS earlier
  FROM days d),
counts AS (
  SELECT product_id, day, COALESCE(len(now), 0) AS n_now, COALESCE(len(earlier), 0) AS n_earlier,
         COALESCE(len(list_intersect(now, earlier)), 0) AS n_both
  FROM levels)
SELECT product_id, day, n_now - n_both AS entered, n_earlier - n_both AS departed, n_now AS on_hand
FROM counts WHERE n_now > n_both OR n_earlier > n_both
"""


def _shortened(texts: DataFrame, name: str) -> DataFrame:
    """Each text of column ``name`` with a ``form`` for every choice of up to two characters left out."""
    def without(value: str, place: str) -> Column:
        return F.concat(F.substring(value, F.lit(1), F.col(place) - 1),
                        F.substring(value, F.col(place) + 1, F.length(value)))

    once = (texts.select(name, F.explode(F.sequence(F.lit(0), F.length(name))).alias("_i"))
            .select(name, "_i", without(name, "_i").alias("_once")))
    return (once.select(name, "_once", F.explode(F.sequence(
                F.lit(0), F.greatest(F.col("_i") - 1, F.lit(0)))).alias("_j"))
            .select(name, F.xxhash64(without("_once", "_j")).alias("form")))


def _shared_forms(forms: DataFrame, asked: DataFrame) -> DataFrame:
    """Rows of ``forms`` whose ``form`` may be in ``asked``; few others pass, none is lost.

    Every asked form sets one of ``FORM_BITS`` bits, which every task gets to read, so most of
    the other forms are dropped where they are made, before they are moved or sorted.
    """
    bit = F.pmod(F.col("form"), F.lit(FORM_BITS))
    bits = (asked.select(bit.alias("_bit")).withColumn("_block", F.bitmap_bucket_number("_bit"))
            .repartition("_block").groupBy("_block")
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits")))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (forms.withColumn("_block", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "_block")
            .filter(F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1)
            .select(*forms.columns))


def similar_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (a, b, edits) of ``left.a`` and ``right.b`` at most two edits apart.

    Two such texts become equal when each loses at most two characters, so both
    sides are joined on their shortened forms and the pairs found are measured.
    Forms grow with the square of a text's length; texts with no partner of
    about their length, such as remarks among serials, are left out first. The
    forms are many times larger than the texts, so they are joined by sorting
    and never sent whole to every task. ``left`` is best the smaller side.
    """
    lengths = right.select(F.length("b").alias("size")).distinct()
    near = F.explode(F.sequence(F.length("a") - MAX_EDITS, F.length("a") + MAX_EDITS))
    fitting = left.select("a", near.alias("size")).join(lengths, "size", "left_semi")
    a = _shortened(cut_lineage(fitting.select("a").distinct()), "a")
    b = _shared_forms(_shortened(right.distinct(), "b"), a)
    return (a.join(b.hint("merge"), "form")
            .select("a", "b", F.levenshtein("a", "b").cast("bigint").alias("edits"))
            .filter(F.col("edits") <= MAX_EDITS).distinct())


def serial_corrections(feed: DataFrame, t: Tables) -> DataFrame:
    """Unsold units that may have been meant by scanned serials matching no unit.

    One row per order, scanned text and unit whose serial is at most two edits
    away (case and outer white space ignored); a text without candidates gives
    one row with a null unit.
    """
    scans = (extract_serials(prepare_feed(feed, t.rules))
             .select("number", F.col("serial").alias("scanned"))
             .filter(F.length("scanned") >= MIN_SCAN_LENGTH).distinct())
    known = t.inventory_units.select(F.col("serial_number").alias("scanned")).distinct()
    unknown = (scans.join(known, "scanned", "left_anti")
               .withColumn("a", F.lower("scanned")))
    units = (t.inventory_units
             .filter(~F.col("sold") & (F.col("serial_number") != t.rules.placeholder_serial))
             .select("unit_id", "serial_number", F.lower(strip_ws(F.col("serial_number"))).alias("b")))
    meant = similar_texts(unknown.select("a"), units.select("b")).join(units, "b")
    return (unknown.join(meant, "a", "left")
            .select("number", "scanned", "unit_id", "serial_number", "edits").distinct())


SERIAL_CORRECTIONS_SQL = r"""
WITH notes AS (SELECT number, unnest(employee_notes).text AS note FROM order_feed),
scans AS (
  SELECT DISTINCT number, regexp_replace(note, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS scanned
  FROM notes),
unknown AS (SELECT * FROM scans WHERE length(scanned) > 4
            AND scanned NOT IN (SELECT serial_number FROM inventory_units
                                WHERE serial_number IS NOT NULL)),
units AS (
  SELECT unit_id, serial_number,
         lower(regexp_replace(serial_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS plain
  FROM inventory_units WHERE sold = FALSE AND serial_number <> 'NOSER'),
texts AS (SELECT DISTINCT scanned FROM unknown),
meant AS (
  SELECT * FROM (SELECT scanned, unit_id, serial_number, levenshtein(lower(scanned), plain) AS edits
                 FROM texts, units) WHERE edits <= 2)
SELECT DISTINCT number, scanned, unit_id, serial_number, edits
FROM unknown LEFT JOIN meant USING (scanned)
"""


def sold_flag_audit(t: Tables) -> DataFrame:
    """Units whose sold flag contradicts their records.

    A sale or write-off is current unless the unit came back after it.
    ``logged_but_unsold``: in stock, yet its sale is current.
    ``sold_without_record``: gone, with neither a current sale nor write-off.
    """
    def latest(df: DataFrame, key: str, time: str, key_name: str, name: str) -> DataFrame:
        return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(key_name))
                .agg(F.max(time).alias(name)))

    def current(time: str) -> Column:
        return F.coalesce(F.col(time) >= F.coalesce("last_return", time), F.lit(False))

    unsold = ~F.col("sold") & current("last_sale")
    unrecorded = F.col("sold") & ~current("last_sale") & ~current("last_write_off")
    units = t.inventory_units.select("unit_id", "serial_number", "sold").filter(
        F.col("sold").isNotNull()
        & ~F.col("serial_number").eqNullSafe(F.lit(t.rules.placeholder_serial)))
    return (units
            .join(latest(t.unit_returns, "original_unit_id", "return_date", "unit_id",
                         "last_return"), "unit_id", "left")
            .join(latest(t.inventory_log, "serial_number", "event_time", "serial_number",
                         "last_sale"), "serial_number", "left")
            .join(latest(t.reconciled_items, "serial_number", "reconciled_at", "serial_number",
                         "last_write_off"), "serial_number", "left")
            .withColumn("finding", F.when(unsold, "logged_but_unsold")
                        .when(unrecorded, "sold_without_record"))
            .filter(F.col("finding").isNotNull())
            .select("unit_id", "serial_number", "finding", "last_sale", "last_write_off",
                    "last_return"))


SOLD_FLAG_AUDIT_SQL = """
WITH dated AS (
  SELECT unit_id, serial_number, sold,
    (SELECT MAX(event_time) FROM inventory_log l WHERE l.serial_number = u.serial_number) last_sale,
    (SELECT MAX(reconciled_at) FROM reconciled_items w
     WHERE w.serial_number = u.serial_number) last_write_off,
    (SELECT MAX(return_date) FROM unit_returns r WHERE r.original_unit_id = u.unit_id) last_return
  FROM inventory_units u WHERE serial_number IS DISTINCT FROM 'NOSER' AND sold IS NOT NULL),
judged AS (
  SELECT *, last_sale IS NOT NULL AND (last_return IS NULL OR last_sale >= last_return) AS sale,
         last_write_off IS NOT NULL AND (last_return IS NULL OR last_write_off >= last_return) AS loss
  FROM dated)
SELECT unit_id, serial_number,
       CASE WHEN sold THEN 'sold_without_record' ELSE 'logged_but_unsold' END AS finding,
       last_sale, last_write_off, last_return
FROM judged WHERE CASE WHEN sold THEN NOT sale AND NOT loss ELSE sale END
"""


def delivery_quality(t: Tables) -> DataFrame:
    """Per purchase order, how many of its units were damaged or came back.

    A return overwrites the unit's purchase order, so the original one is read from the
    earliest archived return that still names it. A unit counts once however often it came back.
    """
    named = F.when(F.col("po_number") != F.lit("RETURN"),
                   F.struct(F.col("return_date").isNull(), "return_date", "return_id"))
    returns = (t.unit_returns.filter(F.col("original_unit_id").isNotNull())
               .groupBy(F.col("original_unit_id").alias("unit_id"))
               .agg(F.min_by("po_number", named).alias("first_po"), F.lit(True).alias("came_back")))
    damaged = F.coalesce("is_damaged", F.lit(False))
    came_back = F.coalesce("came_back", F.lit(False))
    return (t.inventory_units.select("unit_id", "po_number", "is_damaged")
            .join(returns, "unit_id", "left")
            .groupBy(F.coalesce("first_po", "po_number").alias("po_number"))
            .agg(F.count(F.lit(1)).alias("received"), F.count_if(damaged).alias("damaged"),
                 F.count_if(came_back).alias("returned"),
                 F.count_if(damaged | came_back).alias("affected"))
            .withColumn("affected_share", F.col("affected") / F.col("received")))


DELIVERY_QUALITY_SQL = """
WITH named AS (
  SELECT original_unit_id AS unit_id, po_number,
         ROW_NUMBER() OVER (PARTITION BY original_unit_id
                            ORDER BY return_date NULLS LAST, return_id) AS n
  FROM unit_returns WHERE po_number <> 'RETURN'),
traced AS (
  SELECT COALESCE(n.po_number, u.po_number) AS po_number, COALESCE(u.is_damaged, FALSE) AS bad,
         u.unit_id IN (SELECT original_unit_id FROM unit_returns
                       WHERE original_unit_id IS NOT NULL) AS back
  FROM inventory_units u LEFT JOIN named n ON n.unit_id = u.unit_id AND n.n = 1)
SELECT po_number, COUNT(*) AS received, COUNT(*) FILTER (bad) AS damaged,
       COUNT(*) FILTER (back) AS returned, COUNT(*) FILTER (bad OR back) AS affected,
       COUNT(*) FILTER (bad OR back) / COUNT(*) AS affected_share
FROM traced GROUP BY 1
"""


def demand_forecast(t: Tables, as_of: datetime) -> DataFrame:
    """Units of each product expected to sell in the four weeks from ``as_of``.

    How far a product's next four weeks follow its average of the twelve weeks before is
    learned over all products from the last four weeks before ``as_of``. Products that
    sold much or little by chance are thereby drawn towards the others, and a common
    trend is carried on. Later log rows have no influence. A sale is a logged serial of a
    unit, once per order; one row is returned per product row, also without sales.
    """
    owners = (t.inventory_units.filter(F.col("serial_number") != F.lit(t.rules.placeholder_serial))
              .groupBy("serial_number").agg(F.min_by("product_id", "unit_id").alias("product_id")))
    sales = (t.inventory_log.filter(F.col("event_time") < ts_literal(as_of))
             .groupBy("serial_number", "order_id").agg(F.min("event_time").alias("sold_at"))
             .filter(F.col("sold_at") >= ts_literal(as_of - timedelta(days=112)))
             .join(owners, "serial_number"))
    last, before = (F.col("sold_at") >= ts_literal(as_of - timedelta(days=days)) for days in (28, 84))
    sold = sales.groupBy("product_id").agg(
        F.count_if(last).alias("last"), (F.count_if(~last) / 3).alias("earlier"),
        (F.count_if(before) / 3).alias("recent"))
    products = cut_lineage(t.products.select("product_id").join(sold, "product_id", "left")
                           .na.fill(0, ["last", "earlier", "recent"]))
    slope, level = products.agg(F.regr_slope("last", "earlier"),
                                F.regr_intercept("last", "earlier")).first()
    if slope is None:  # nothing to learn from
        slope, level = 1.0, 0.0
    return products.select("product_id", F.greatest(
        F.lit(0.0), F.lit(level) + F.lit(slope) * F.col("recent")).alias("forecast"))
