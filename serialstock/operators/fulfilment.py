"""Order fulfilment: screen shipped orders, post their serials, queue reviews.

The stages can be used alone or through ``sync_orders``, which applies a
whole batch of feed documents as if they were taken one at a time in order
(ship instant, number, notes, allocations): each document sees the sales
posted by the documents before it. Statuses, first match wins: ``not_shipped``, ``late``,
``already_processed``, ``malformed``, ``count_mismatch``, ``serial_not_found``
or ``serial_sold`` (whichever the first bad serial is), ``accepted``.

Instead of a loop over documents, competing documents are settled with claim
rounds (``serialstock.functions.claims``): a document claims its serials and
its order number, and is accepted when valid on its own and no earlier
accepted document holds one of its claims.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialstock.functions.claims import settle_claims
from serialstock.functions.joins import flag_by_key
from serialstock.functions.lineage import cut_lineage
from serialstock.functions.ordinals import prefix_scan, with_slot_ids
from serialstock.functions.text import serial_key
from serialstock.functions.time import day_start_instant, local_to_instant, ts_literal
from serialstock.rules import Rules
from serialstock.sources.feed import with_counts, with_order_shape, with_ship_times
from serialstock.sources.tables import Tables

REJECTED_FOR_REVIEW = ("count_mismatch", "serial_not_found", "serial_sold")


# --- single-document stages -------------------------------------------------------------

def prepare_feed(feed: DataFrame, rules: Rules) -> DataFrame:
    """Feed documents with parsed ship times, serials, lines, counts and landing order.

    ``landed_seq`` numbers documents in the order they were landed (file and
    row order of the scan); it only tells equal documents apart. Apply this right
    after reading.
    """
    return with_order_shape(_landed(feed, rules), rules)


def _landed(feed: DataFrame, rules: Rules) -> DataFrame:
    if "landed_seq" not in feed.columns:
        feed = feed.withColumn("landed_seq", F.monotonically_increasing_id())
    return feed if "shipped_instant" in feed.columns else with_ship_times(feed, rules)


def select_shipped(feed: DataFrame, now: str | datetime, rules: Rules) -> DataFrame:
    """Outcome per document: ``not_shipped``, ``late`` (before today's business-day start) or ``kept``."""
    start = ts_literal(day_start_instant(now, rules.business_zone))
    docs = feed if "shipped_instant" in feed.columns else with_ship_times(feed, rules)
    return docs.withColumn(
        "outcome",
        F.when(F.col("shipped_instant").isNull(), F.lit("not_shipped"))
         .when(F.col("shipped_instant") < start, F.lit("late"))
         .otherwise(F.lit("kept")))


def skip_processed(feed: DataFrame, t: Tables) -> DataFrame:
    """Per distinct order number: whether the sales log already has rows for it."""
    numbers = feed.select("number").filter(F.col("number").isNotNull()).distinct()
    # The log is cut down to the batch's numbers before de-duplication.
    logged = (t.inventory_log.select(F.col("order_id").alias("number"))
              .join(numbers, "number", "left_semi").distinct()
              .withColumn("processed", F.lit(True)))
    return (numbers.join(logged, "number", "left")
            .select("number", F.coalesce("processed", F.lit(False)).alias("processed")))


def extract_serials(shaped: DataFrame) -> DataFrame:
    """One row per scanned serial: number, 1-based position, serial."""
    return (shaped.select("number", F.posexplode("serials").alias("pos", "serial"))
            .select("number", (F.col("pos") + 1).cast("bigint").alias("position"), "serial"))


def expand_order_lines(shaped: DataFrame) -> DataFrame:
    """One row per line item with bundle flags and serials expected."""
    return (shaped.select("number", F.posexplode("lines").alias("pos", "line"))
            .select("number", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                    "line.sku_code", "line.quantity", "line.is_512", "line.is_1tb",
                    "line.expected"))


def check_serial_counts(shaped: DataFrame) -> DataFrame:
    return shaped.select("number", "n_serials", "expected",
                         (F.col("n_serials") != F.col("expected")).alias("mismatch"),
                         "has_null_sku")


def deal_serials(shaped: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Deal each document's serials to its lines by position.

    Line k takes the next ``expected`` serials after those of the lines before
    it. Returns one row per (line, serial): number, line_no, sku_code,
    position, serial (plus the ``keep`` columns).
    """
    keep = keep or []
    starts = F.transform(
        "lines",
        lambda line, i: F.struct(
            line["sku_code"].alias("sku_code"),
            F.greatest(line["expected"], F.lit(0)).alias("take"),
            F.aggregate(F.slice("lines", 1, i), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.greatest(x["expected"], F.lit(0)))
            .alias("start")))
    lines = shaped.select("number", "serials", *keep,
                          F.posexplode(starts).alias("pos", "line"))
    dealt = lines.select(
        "number", *keep, (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.col("line.sku_code").alias("sku_code"), F.col("line.start").alias("start"),
        F.slice("serials", F.col("line.start") + 1, F.col("line.take")).alias("taken"))
    return (dealt.select("number", *keep, "line_no", "sku_code", "start",
                         F.posexplode("taken").alias("j", "serial"))
            .select("number", *keep, "line_no", "sku_code",
                    (F.col("start") + F.col("j") + 1).cast("bigint").alias("position"),
                    "serial"))


def serial_states(t: Tables, serials: DataFrame) -> DataFrame:
    """For the distinct ``serial`` values given: whether a unit holds it and whether one is sold.

    The unit table is first cut down to the serials asked about (a semi join
    whose small side the planner may broadcast), then aggregated.
    """
    wanted = serials.select("serial").distinct()
    units = (t.inventory_units
             .select(serial_key(F.col("serial_number"), t.rules).alias("serial"), "sold")
             .filter(F.col("serial").isNotNull())
             .join(wanted, "serial", "left_semi"))
    return units.groupBy("serial").agg(
        F.lit(True).alias("exists"),
        F.bool_or(F.coalesce(F.col("sold") == F.lit(True), F.lit(False))).alias("sold_any"))


# --- batch screening ----------------------------------------------------------------------

def _ordered(docs: DataFrame) -> DataFrame:
    """Number documents in application order: ship instant, number, notes, allocations.

    Lists compare item by item, nulls first and a list before its extensions, so the order
    is the same however the documents landed.
    """
    ranked = prefix_scan(
        docs, [F.col("shipped_instant").asc_nulls_last(), F.col("number").asc_nulls_last(),
               F.col("employee_notes").asc_nulls_first(), F.col("allocations").asc_nulls_first(),
               F.col("landed_seq").asc()],
        rank="_ord", sums={"_slot_end": F.col("n_serials") + F.col("n_lines")})
    # Each document owns the id slots (_slot_end - width, _slot_end]: one per serial
    # position, then one per line, so rows it posts can be numbered without ranking.
    return ranked.withColumn("_slot_start", F.col("_slot_end") - F.col("n_serials")
                             - F.col("n_lines"))


def screen_orders(candidates: DataFrame, t: Tables) -> DataFrame:
    """Settle candidate documents in order against stock and each other.

    ``candidates`` carry ``_ord``, ``number`` and ``serials``. Returns per
    ``_ord``: ``number_taken`` (an earlier accepted document holds the number),
    ``fail_reason`` / ``bad_serial`` of the first failing serial, ``accepted``.
    A document claims its number only if it posts serials: only then does the
    number show in the sales log.
    """
    exploded = (candidates.select("_ord", "number",
                                  F.posexplode("serials").alias("pos", "serial")))
    states = serial_states(t, exploded)
    checked = cut_lineage(exploded.join(states, "serial", "left")
               .withColumn("_static", F.when(F.col("exists").isNull(),
                                             F.lit("serial_not_found"))
                           .when(F.col("sold_any"), F.lit("serial_sold"))))
    static_fail = (checked.filter(F.col("_static").isNotNull())
                   .groupBy("_ord").agg(F.min("pos").alias("_static_pos")))
    valid = candidates.join(static_fail, "_ord", "left_anti")
    number_claims = valid.filter(F.col("n_serials") > 0)
    claims = (valid.select("_ord", F.explode(F.array_distinct("serials")).alias("s"))
              .select("_ord", F.concat(F.lit("S:"), F.col("s")).alias("key"))
              .unionByName(number_claims.select(
                  "_ord", F.concat(F.lit("N:"), F.col("number")).alias("key"))))
    settled = settle_claims(claims.withColumn("_cid", F.col("_ord")))
    # Documents without serials claim nothing and are decided below.
    accepted = settled.filter("accepted").select(F.col("_cid").alias("_ord"))
    acc_docs = valid.join(accepted, "_ord", "left_semi")
    num_first = acc_docs.filter(F.col("n_serials") > 0).groupBy("number").agg(F.min("_ord").alias("_num_ord"))
    serial_holder = (acc_docs.select("_ord", F.explode("serials").alias("serial"))
                     .groupBy("serial").agg(F.min("_ord").alias("_ser_ord")))
    taken = (checked.join(serial_holder, "serial", "left")
             .withColumn("_reason", F.coalesce(
                 F.col("_static"),
                 F.when(F.col("_ser_ord") < F.col("_ord"), F.lit("serial_sold"))))
             .filter(F.col("_reason").isNotNull())
             .groupBy("_ord").agg(F.min_by(F.struct("_reason", "serial"), "pos").alias("_f")))
    return (candidates.select("_ord", "number")
            .join(num_first, "number", "left")
            .join(taken, "_ord", "left")
            .select("_ord",
                    F.coalesce(F.col("_num_ord") < F.col("_ord"), F.lit(False))
                    .alias("number_taken"),
                    F.col("_f._reason").alias("fail_reason"),
                    F.col("_f.serial").alias("bad_serial")))


def validate_serials(feed: DataFrame, t: Tables, now: str | datetime) -> DataFrame:
    """Screen kept, unprocessed, well-formed documents whose counts match.

    Status per screened document: ``already_processed`` (an earlier document
    of the batch with the number was accepted and posted serials),
    ``serial_not_found``, ``serial_sold`` or ``accepted``; ``bad_serial`` is the
    deciding serial.
    """
    rules = t.rules
    docs = select_shipped(prepare_feed(feed, rules), now, rules)
    logged = skip_processed(docs, t).filter("processed").select("number")
    screened = (docs.filter(F.col("outcome") == F.lit("kept"))
                .join(logged, "number", "left_anti")
                .filter(~F.col("has_null_sku"))
                .filter(F.col("n_serials") == F.col("expected"))
                .select("number", "shipped_instant", "employee_notes", "allocations", "landed_seq",
                        "serials", "n_serials", "n_lines"))
    # Every step of the screening reads the numbered documents, so they are stored once.
    ordered = cut_lineage(_ordered(screened).select("_ord", "number", "serials", "n_serials"))
    verdict = cut_lineage(screen_orders(ordered, t))
    return (ordered.join(verdict, "_ord")
            .select("number",
                    F.when(F.col("number_taken"), F.lit("already_processed"))
                     .when(F.col("fail_reason").isNotNull(), F.col("fail_reason"))
                     .otherwise(F.lit("accepted")).alias("status"),
                    F.when(~F.col("number_taken"), F.col("bad_serial")).alias("bad_serial")))


# --- the whole batch --------------------------------------------------------------------

@dataclass
class SyncResult:
    """Outcome of one order batch: statuses, new rows and the changed tables."""
    statuses: DataFrame        # per feed document: number, shipped_utc, n_serials, status
    posted: DataFrame          # new sales-log rows of scanned serials
    reviews: DataFrame         # new manual reviews of rejected documents
    fifo: DataFrame            # 1 TB SSD units allocated first-in-first-out
    soft: DataFrame            # soft allocations and shortfalls
    tables: Tables             # the state after the batch

    def changed(self) -> dict[str, DataFrame]:
        names = ("inventory_log", "inventory_units", "manual_review", "untracked_serial_sales")
        return {name: self.tables[name] for name in names}


def order_statuses(feed: DataFrame, t: Tables, now: str | datetime,
                   reshape=None) -> DataFrame:
    """Status of every feed document (copies included), with ``_ord`` and shape columns.

    ``reshape`` may adjust the prepared documents (their lines and expected
    serial counts) before screening.
    """
    rules = t.rules
    # Documents are put in order as they landed, and only then get their serials and lines.
    docs = with_order_shape(_ordered(with_counts(_landed(feed, rules))), rules)
    docs = select_shipped(docs, now, rules)
    if reshape is not None:
        docs = reshape(docs)
    logged = skip_processed(feed, t).filter("processed").select(
        "number", F.lit(True).alias("_logged"))
    # The numbered documents are stored once. All decisions are made on a few short columns,
    # and only the finished status is joined to the whole documents.
    docs = cut_lineage(docs.drop("employee_notes", "allocations"))
    kept = F.col("outcome") == F.lit("kept")
    brief = docs.select("_ord", "number", "outcome", "n_serials", "expected", "has_null_sku").join(
        logged, "number", "left")
    candidates = cut_lineage(
        docs.filter(kept & ~F.col("has_null_sku") & (F.col("n_serials") == F.col("expected")))
        .select("_ord", "number", "serials", "n_serials").join(logged, "number", "left_anti"))
    # Documents that only need the number check also take part in it.
    in_play = brief.filter(kept & F.col("_logged").isNull())
    verdict = cut_lineage(screen_orders(candidates, t))
    holders = (candidates.join(verdict.filter(~F.col("number_taken")
                                              & F.col("fail_reason").isNull()), "_ord")
               .filter(F.col("n_serials") > 0)
               .groupBy("number").agg(F.min("_ord").alias("_holder")))
    late_taken = (in_play.join(holders, "number")
                  .filter(F.col("_holder") < F.col("_ord"))
                  .select("_ord", F.lit(True).alias("_taken_late")))
    status = (F.when(F.col("outcome") == F.lit("not_shipped"), F.lit("not_shipped"))
              .when(F.col("outcome") == F.lit("late"), F.lit("late"))
              .when(F.col("_logged") | F.coalesce(F.col("_taken_late"), F.lit(False)),
                    F.lit("already_processed"))
              .when(F.col("has_null_sku"), F.lit("malformed"))
              .when(F.col("n_serials") != F.col("expected"), F.lit("count_mismatch"))
              .when(F.col("fail_reason").isNotNull(), F.col("fail_reason"))
              .otherwise(F.lit("accepted")))
    decided = (brief.join(verdict.select("_ord", "fail_reason"), "_ord", "left")
               .join(late_taken, "_ord", "left")
               .select("_ord", status.alias("status")))
    return docs.join(decided, "_ord")


def post_sales(accepted: DataFrame, t: Tables) -> tuple[DataFrame, Tables]:
    """Append one log row per new (serial, order) of accepted documents; mark units sold.

    ``accepted`` carries ``_ord``, ``number``, ``serials``, ``lines`` and
    ``shipped_local``. When a pair repeats, the SKU of its first line wins.
    """
    dealt = deal_serials(accepted.filter(F.col("n_serials") > 0),
                         keep=["_ord", "shipped_local", "_slot_start"])
    firsts = (dealt.groupBy(F.col("serial").alias("serial_number"),
                            F.col("number").alias("order_id"))
              .agg(F.min_by(F.struct("sku_code", "shipped_local", "_ord", "line_no",
                                     "position", "_slot_start"),
                            F.struct("_ord", "line_no", "position")).alias("_f")))
    existing = (t.inventory_log.filter(F.col("serial_number").isNotNull())
                .join(firsts.select("order_id").distinct(), "order_id", "left_semi")
                .select("serial_number", "order_id").distinct())
    new = (firsts.join(existing, ["serial_number", "order_id"], "left_anti")
           .select("order_id", "serial_number", F.col("_f.sku_code").alias("sku"),
                   F.col("_f.shipped_local").alias("event_time"),
                   (F.col("_f._slot_start") + F.col("_f.position")).alias("_slot")))
    # The new rows go to the log, the units and the result, so they are found once.
    new = cut_lineage(with_slot_ids(new, F.col("_slot"), t.inventory_log, "log_id"))
    log_rows = new.select("log_id", "sku", "serial_number", "order_id", "event_time")
    log = t.inventory_log.unionByName(log_rows)
    units = mark_sold_by_serial(t, new.select("serial_number"))
    posted = new.select("order_id", "serial_number", "sku", "event_time", "log_id")
    return posted, t.with_tables(inventory_log=log, inventory_units=units)


def mark_sold_by_serial(t: Tables, serials: DataFrame) -> DataFrame:
    """Units with one of the given real serials (column ``serial_number``) become sold."""
    hits = serials.select(serial_key(F.col("serial_number"), t.rules).alias("_hit"))
    return (flag_by_key(t.inventory_units, serial_key(F.col("serial_number"), t.rules), hits,
                        "_sold_now")
            .withColumn("sold", F.when(F.col("_sold_now"), F.lit(True))
                        .otherwise(F.col("sold")))
            .drop("_sold_now"))


def mark_sold_once(t: Tables, serials: DataFrame, units: DataFrame) -> DataFrame:
    """Units with one of the ``serials`` and the given ``units`` (unit_id, serial_number) become sold.

    Both are matched by serial, so the unit table is moved once. Far fewer serials than units are
    given, so these are looked up in memory and the units need not be sorted.
    """
    def key() -> Column:
        return serial_key(F.col("serial_number"), t.rules)

    hits = (serials.select(key().alias("_hit"), F.lit(None).cast("bigint").alias("_unit"))
            .unionByName(units.select(key().alias("_hit"), F.col("unit_id").alias("_unit")))
            .filter(F.col("_hit").isNotNull()).groupBy("_hit")
            .agg(F.bool_or(F.col("_unit").isNull()).alias("_any"),
                 F.collect_set("_unit").alias("_units")))
    columns = t.inventory_units.columns
    named = t.inventory_units.filter(key().isNotNull()).withColumn("_key", key())
    sold_now = F.col("_any") | F.array_contains("_units", F.col("unit_id"))
    return (named.join(hits.hint("shuffle_hash"), F.col("_key") == F.col("_hit"), "left")
            .withColumn("sold", F.when(sold_now, F.lit(True)).otherwise(F.col("sold")))
            .select(columns)
            .unionByName(t.inventory_units.filter(key().isNull())))


def enqueue_reviews(rejected: DataFrame, t: Tables) -> tuple[DataFrame, Tables]:
    """One review per distinct (order, lower-cased SKU) of rejected documents, unless present.

    ``rejected`` carries ``number``, ``lines``, ``n_serials``, ``shipped_local``
    and the document id slots of ``_ordered``; the review is dated at the
    earliest ship time of its documents.
    """
    lines = rejected.select("number", "shipped_local",
                            (F.col("_slot_start") + F.col("n_serials")).alias("_base"),
                            F.posexplode("lines").alias("_k", "line"))
    wanted = (lines.select(F.col("number").alias("order_id"),
                           F.lower(F.col("line.sku_code")).alias("sku"), "shipped_local",
                           (F.col("_base") + F.col("_k") + 1).alias("_slot"))
              .groupBy("order_id", "sku").agg(F.min("shipped_local").alias("created_at"),
                                              F.min("_slot").alias("_slot")))
    present = (t.manual_review.join(wanted.select("order_id").distinct(), "order_id",
                                    "left_semi")
               .select("order_id", "sku").distinct())
    new = (wanted.join(present, ["order_id", "sku"], "left_anti")
           .withColumn("resolved", F.lit(False)))
    new = with_slot_ids(new, F.col("_slot"), t.manual_review, "review_id")
    rows = new.select("review_id", "order_id", "sku", "created_at", "resolved",
                      F.lit(None).cast("bigint").alias("resolved_by_user_id"),
                      F.lit(None).cast("string").alias("reason"),
                      F.lit(None).cast("string").alias("metadata"))
    return (new.select("order_id", "sku", "created_at", "resolved", "review_id"),
            t.with_tables(manual_review=t.manual_review.unionByName(rows)))


# --- returns and SSD demand -------------------------------------------------------------

def returned_serials(t: Tables) -> DataFrame:
    """Real serials of units that were ever returned (column ``serial_number``)."""
    returned_ids = (t.unit_returns.filter(F.col("original_unit_id").isNotNull())
                    .select(F.col("original_unit_id").alias("unit_id")).distinct())
    return (t.inventory_units.join(returned_ids, "unit_id", "left_semi")
            .select(serial_key(F.col("serial_number"), t.rules).alias("serial_number"))
            .filter(F.col("serial_number").isNotNull()).distinct())


def flag_return_orders(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Per order id of the log (or of ``orders``): whether it holds a unit ever returned."""
    log = t.inventory_log.filter(F.col("order_id").isNotNull())
    if orders is not None:
        log = log.join(orders.select("order_id").distinct(), "order_id", "left_semi")
    returned = (log.join(returned_serials(t), "serial_number", "left_semi")
                .select("order_id").distinct().withColumn("is_return", F.lit(True)))
    ids = (orders if orders is not None else log).select("order_id").distinct()
    return (ids.join(returned, "order_id", "left")
            .select("order_id", F.coalesce("is_return", F.lit(False)).alias("is_return")))


def component_demand(docs: DataFrame, t: Tables) -> DataFrame:
    """1 TB SSDs still needed per document shipped on or after the SSD cut-off.

    ``docs`` are prepared feed documents. needed = quantity of 1 TB bundle
    lines; logged = the order's log rows whose serial is held by a 1 TB SSD
    unit (one per unit); orders holding a returned unit need none.
    """
    rules = t.rules
    cutoff = ts_literal(local_to_instant(rules.ssd_cutoff_local, rules.business_zone))
    wanted = (docs.filter(F.col("shipped_instant") >= cutoff)
              .withColumn("needed", F.aggregate(
                  F.filter("lines", lambda x: x["is_1tb"]), F.lit(0).cast("bigint"),
                  lambda acc, x: acc + x["quantity"]))
              .filter(F.exists("lines", lambda x: x["is_1tb"])))
    orders = wanted.select(F.col("number").alias("order_id")).distinct()
    ssd_products = t.products.filter(F.col("ssd_id") == F.lit(rules.ssd_1tb_id)).select(
        "product_id")
    ssd_serials = (t.inventory_units.join(ssd_products, "product_id", "left_semi")
                   .select(serial_key(F.col("serial_number"), rules).alias("serial_number"))
                   .filter(F.col("serial_number").isNotNull()))
    logged = (t.inventory_log.join(orders, "order_id", "left_semi")
              .join(ssd_serials, "serial_number")
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("logged")))
    flags = flag_return_orders(t, orders)
    return (wanted.join(logged, wanted["number"] == logged["order_id"], "left").drop("order_id")
            .join(flags, wanted["number"] == flags["order_id"], "left").drop("order_id")
            .withColumn("logged", F.coalesce("logged", F.lit(0)).cast("bigint"))
            .withColumn("is_return", F.coalesce("is_return", F.lit(False)))
            .withColumn("demand", F.when(~F.col("is_return"), F.greatest(
                F.col("needed") - F.col("logged"), F.lit(0))).otherwise(F.lit(0))
                .cast("bigint")))



# DuckDB statements of the single-document stages, as tests of the Spark plans.
_LINES_SQL = ("flatten(list_transform(COALESCE(allocations, []), "
              "lambda a: COALESCE(a.line_items, [])))")
_IS_512_SQL = ("(contains(lower(x.sellable.sku_code), '+512gb') "
               "OR contains(lower(x.sellable.sku_code), '--512gb'))")
_IS_1TB_SQL = ("(contains(lower(x.sellable.sku_code), '+1tb') "
               "OR contains(lower(x.sellable.sku_code), '--1tb') "
               "OR contains(lower(x.sellable.sku_code), 'b0d1d5j1j1'))")

READ_ORDER_FEED_SQL = f"""
WITH f AS (SELECT *, TRY_CAST(shipped_at AS TIMESTAMPTZ) AS ts FROM order_feed)
SELECT number, timezone('UTC', ts) AS shipped_utc,
       timezone('America/Los_Angeles', ts) AS shipped_local,
       CAST(COALESCE(len(employee_notes), 0) AS BIGINT) AS n_notes,
       CAST(len({_LINES_SQL}) AS BIGINT) AS n_lines,
       ts IS NOT NULL AS usable
FROM f
"""

SELECT_SHIPPED_SQL = """
WITH f AS (SELECT *, TRY_CAST(shipped_at AS TIMESTAMPTZ) AS ts FROM order_feed)
SELECT number, timezone('America/Los_Angeles', ts) AS shipped_local,
       CASE WHEN ts IS NULL THEN 'not_shipped'
            WHEN ts < TIMESTAMPTZ '2025-07-11 07:00:00+00' THEN 'late' ELSE 'kept' END AS outcome
FROM f
"""

SKIP_PROCESSED_SQL = """
SELECT DISTINCT number,
       number IN (SELECT order_id FROM inventory_log WHERE order_id IS NOT NULL) AS processed
FROM order_feed WHERE number IS NOT NULL
"""

CHECK_SERIAL_COUNTS_SQL = f"""
WITH f AS (
  SELECT number,
    CAST(COALESCE(len(list_filter(employee_notes,
         lambda n: n.text IS NOT NULL AND n.text <> '')), 0) AS BIGINT) AS n_serials,
    {_LINES_SQL} AS lines
  FROM order_feed),
g AS (
  SELECT number, n_serials,
    CAST(COALESCE(list_sum(list_transform(lines, lambda x: COALESCE(x.quantity, 0)
         * CASE WHEN {_IS_512_SQL} THEN 2 ELSE 1 END)), 0) AS BIGINT) AS expected,
    COALESCE(list_bool_or(list_transform(lines, lambda x: x.sellable.sku_code IS NULL)), FALSE)
      AS has_null_sku
  FROM f)
SELECT number, n_serials, expected, n_serials <> expected AS mismatch, has_null_sku FROM g
"""

_RETURN_ORDERS_SQL = """
returned AS (
  SELECT DISTINCT serial_number FROM inventory_units
  WHERE serial_number <> 'NOSER'
    AND unit_id IN (SELECT original_unit_id FROM unit_returns WHERE original_unit_id IS NOT NULL)),
ret_orders AS (
  SELECT DISTINCT order_id FROM inventory_log
  WHERE order_id IS NOT NULL AND serial_number IN (SELECT serial_number FROM returned))"""

FLAG_RETURN_ORDERS_SQL = f"""
WITH {_RETURN_ORDERS_SQL}
SELECT DISTINCT order_id, order_id IN (SELECT order_id FROM ret_orders) AS is_return
FROM inventory_log WHERE order_id IS NOT NULL
"""

COMPONENT_DEMAND_SQL = f"""
WITH {_RETURN_ORDERS_SQL},
f AS (SELECT number, TRY_CAST(shipped_at AS TIMESTAMPTZ) AS ts, {_LINES_SQL} AS lines
      FROM order_feed),
w AS (
  SELECT number,
    CAST(COALESCE(list_sum(list_transform(list_filter(lines, lambda x: {_IS_1TB_SQL}),
         lambda x: COALESCE(x.quantity, 0))), 0) AS BIGINT) AS needed
  FROM f
  WHERE ts >= TIMESTAMPTZ '2025-07-11 07:00:00+00'
    AND len(list_filter(lines, lambda x: COALESCE({_IS_1TB_SQL}, FALSE))) > 0),
lg AS (
  SELECT l.order_id, COUNT(*) AS n FROM inventory_log l
  JOIN inventory_units u ON u.serial_number = l.serial_number AND u.serial_number <> 'NOSER'
  WHERE u.product_id IN (SELECT product_id FROM products WHERE ssd_id = 2) GROUP BY 1)
SELECT w.number, w.needed, CAST(COALESCE(lg.n, 0) AS BIGINT) AS logged,
       w.number IN (SELECT order_id FROM ret_orders) AS is_return,
       CAST(CASE WHEN w.number IN (SELECT order_id FROM ret_orders) THEN 0
                 ELSE GREATEST(w.needed - COALESCE(lg.n, 0), 0) END AS BIGINT) AS demand
FROM w LEFT JOIN lg ON lg.order_id = w.number
"""
