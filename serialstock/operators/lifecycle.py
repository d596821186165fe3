"""Bulk state changes over a unit's life, applied to a table of requests.

Every operator has the form ``op(t, req, now) -> Outcome``: a status row per
request (accepted, or rejected with a reason) and the new state of the
tables it changes. Requests carry ``request_seq``, their order of
application. They are validated against the state at the start of the
batch, and what was decided is stored once, as several tables are changed by
it; where requests compete for a key (a unit, a serial, an order), the
first valid request in ``request_seq`` order wins, and chains of competing
multi-key requests are settled with claim rounds. An update is a join plus
``when``; a delete is an anti-join; an append is a union with fresh ids.
``now`` is the batch time as business-zone wall time.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialstock.functions.claims import settle_claims
from serialstock.functions.joins import flag_by_key
from serialstock.functions.lineage import cut_lineage
from serialstock.functions.ordinals import (
    flag_first, numbered_copies, prefix_scan, with_fresh_ids,
)
from serialstock.functions.text import bundle_ssd_type, serial_key, strip_ws
from serialstock.functions.time import ts_literal
from serialstock.operators.allocation import add_soft_quantities
from serialstock.sources.tables import Tables


@dataclass
class Outcome:
    status: DataFrame
    tables: Tables
    extra: dict = field(default_factory=dict)


# --- shared pieces -------------------------------------------------------------------------

def _blank(col: Column) -> Column:
    return col.isNull() | (strip_ws(col) == F.lit(""))


def po_problem(po: Column) -> Column:
    """Why a purchase order is refused, or null: under 3 characters; '11-' or two hyphens."""
    hyphens = F.length(po) - F.length(F.replace(po, F.lit("-"), F.lit("")))
    return (F.when(po.isNull() | (F.length(po) < 3), F.lit("po_too_short"))
             .when(po.startswith("11-") | (hyphens >= 2), F.lit("po_format")))


def prefix_problem(prefix: Column) -> Column:
    """'bad_prefix' for a non-empty prefix that is not two ASCII letters or digits."""
    return F.when(prefix.isNotNull() & (prefix != F.lit(""))
                  & ~prefix.rlike(r"^[A-Za-z0-9]{2}$"), F.lit("bad_prefix"))


def serial_holders(t: Tables, serials: DataFrame, col: str = "serial_number") -> DataFrame:
    """Per requested real serial: units holding it, the lowest such unit, its product, any sold.

    The units are first cut down to the serials requested (semi join), so the
    aggregate touches only the units concerned.
    """
    wanted = (serials.select(serial_key(F.col(col), t.rules).alias("_s"))
              .filter(F.col("_s").isNotNull()).distinct())
    units = (t.inventory_units.withColumn("_s", serial_key(F.col("serial_number"), t.rules))
             .filter(F.col("_s").isNotNull())
             .join(wanted, "_s", "left_semi"))
    return units.groupBy(F.col("_s").alias(col)).agg(
        F.count(F.lit(1)).alias("_units"),
        F.min("unit_id").alias("_unit_id"),
        F.min_by("product_id", "unit_id").alias("_product_id"),
        F.bool_or(F.coalesce(F.col("sold") == F.lit(True), F.lit(False))).alias("_any_sold"))


def _set_on_units(t: Tables, key: Column, hits: DataFrame, **updates: Column) -> DataFrame:
    """Set columns on units whose ``key`` is in ``hits`` (column ``_hit``)."""
    flagged = flag_by_key(t.inventory_units, key, hits, "_upd")
    for name, value in updates.items():
        flagged = flagged.withColumn(name, F.when(F.col("_upd"), value).otherwise(F.col(name)))
    return flagged.drop("_upd").select(t.inventory_units.columns)


def _mark_units_by_serial(t: Tables, serials: DataFrame, **updates: Column) -> DataFrame:
    hits = serials.select(serial_key(F.col("serial_number"), t.rules).alias("_hit"))
    return _set_on_units(t, serial_key(F.col("serial_number"), t.rules), hits, **updates)


def _part_numbers(t: Tables) -> DataFrame:
    return t.products.select("product_id", F.col("part_number").alias("_part"))


def epoch_seconds(now: datetime, zone: str) -> int:
    """Unix seconds of a business-zone wall time."""
    return int(now.replace(tzinfo=ZoneInfo(zone)).astimezone(timezone.utc).timestamp())


# --- deliveries, serials, returns --------------------------------------------------------

def receive_deliveries(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Create ``quantity`` placeholder units per valid delivery request.

    Rejects, first match wins: bad_quantity, po_too_short, po_format, bad_prefix.
    """
    rules = t.rules
    status = F.coalesce(
        F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity")),
        po_problem(F.col("po_number")), prefix_problem(F.col("sn_prefix")),
        F.lit("accepted"))
    checked = req.withColumn("status", status).withColumn(
        "created", F.when(F.col("status") == F.lit("accepted"), F.col("quantity"))
        .otherwise(F.lit(0)).cast("bigint"))
    accepted = checked.filter(F.col("status") == F.lit("accepted"))
    laid = prefix_scan(accepted, [F.col("request_seq").asc()], sums={"_end": F.col("quantity")})
    base = t.inventory_units.agg(F.coalesce(F.max("unit_id"), F.lit(0))).first()[0]
    new_units = numbered_copies(laid.select(
        (F.lit(base) + F.col("_end") - F.col("quantity")).alias("_first"),
        "product_id", "po_number", "sn_prefix", "is_damaged", "quantity"), "quantity", "_i")
    new_units = new_units.select(
        (F.col("_first") + F.col("_i")).cast("bigint").alias("unit_id"), "product_id",
        F.lit(rules.placeholder_serial).alias("serial_number"),
        ts_literal(now).alias("serial_assigned_at"),
        F.lit(None).cast("bigint").alias("assigned_by_user_id"), "po_number",
        F.when(F.col("sn_prefix") != F.lit(""), F.col("sn_prefix")).alias("sn_prefix"),
        F.lit(False).alias("sold"),
        F.coalesce(F.col("is_damaged"), F.lit(False)).alias("is_damaged"))
    units = t.inventory_units.unionByName(new_units)
    return Outcome(checked.select("request_seq", "po_number", "product_id", "status",
                                  "created"),
                   t.with_tables(inventory_units=units), {"new_units": new_units})


def _decide_in_batch(valid: DataFrame, keys: list[Column]) -> DataFrame:
    """``_ord`` of valid requests accepted when competing for ``keys`` in order."""
    claims = None
    for key in keys:
        part = valid.select(F.col("_ord"), key.alias("key")).filter(F.col("key").isNotNull())
        claims = part if claims is None else claims.unionByName(part)
    settled = settle_claims(claims.withColumn("_cid", F.col("_ord")))
    return settled.filter("accepted").select(F.col("_cid").alias("_ord"))


def _assign_checks(t: Tables, req: DataFrame) -> DataFrame:
    """Static checks of serial assignment: too short, serial exists, unit, prefix."""
    rules = t.rules
    r = req.withColumn("s", strip_ws(F.col("serial")))
    # The placeholder stands on very many units: it is known to exist without a join.
    existing = (t.inventory_units.select(F.col("serial_number").alias("s"))
                .filter(F.col("s") != F.lit(rules.placeholder_serial))
                .join(r.select("s").distinct(), "s", "left_semi").distinct()
                .withColumn("_exists", F.lit(True)))
    units = (t.inventory_units.join(r.select("unit_id").distinct(), "unit_id", "left_semi")
             .select("unit_id", F.col("sn_prefix").alias("_prefix"), F.lit(True).alias("_unit")))
    r = (r.join(existing, "s", "left").join(units, "unit_id", "left")
         .withColumn("_exists", F.coalesce("_exists", F.col("s") == rules.placeholder_serial)))
    mismatch = (F.col("_prefix").isNotNull() & (F.col("_prefix") != F.lit(""))
                & ~F.upper(F.col("s")).startswith(F.upper(F.col("_prefix"))))
    r = r.withColumn("_mismatch", F.coalesce(mismatch, F.lit(False)))
    return r.withColumn("_static", F.when(F.length("s") <= rules.min_serial_length - 1,
                                          F.lit("too_short"))
                        .when(F.col("_exists"), F.lit("serial_exists"))
                        .when(F.col("_unit").isNull(), F.lit("unit_not_found"))
                        .when(F.col("_mismatch"), F.lit("prefix_mismatch")))


def _apply_assignments(t: Tables, assigned: DataFrame, now: datetime) -> DataFrame:
    """Assigned units (unit_id, s, user_id) get the serial, the user and the batch time."""
    upd = assigned.select("unit_id", F.col("s").alias("_new_serial"),
                          F.col("user_id").alias("_new_user"))
    joined = t.inventory_units.join(upd, "unit_id", "left")
    hit = F.col("_new_serial").isNotNull()
    return (joined
            .withColumn("serial_number", F.when(hit, F.col("_new_serial"))
                        .otherwise(F.col("serial_number")))
            .withColumn("assigned_by_user_id", F.when(hit, F.col("_new_user"))
                        .otherwise(F.col("assigned_by_user_id")))
            .withColumn("serial_assigned_at", F.when(hit, ts_literal(now))
                        .otherwise(F.col("serial_assigned_at")))
            .select(t.inventory_units.columns))


def assign_serials(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Assign scanned serials (unit_id, serial, user_id) to units.

    Statuses: too_short, serial_exists, unit_not_found, prefix_mismatch,
    conflict_in_batch (an earlier request was assigned the unit or serial), assigned.
    """
    checked = _assign_checks(t, req).withColumn("_ord", F.col("request_seq"))
    valid = checked.filter(F.col("_static").isNull())
    won = _decide_in_batch(valid, [F.concat(F.lit("U:"), F.col("unit_id").cast("string")),
                                   F.concat(F.lit("S:"), F.col("s"))])
    out = (checked.join(won.withColumn("_won", F.lit(True)), "_ord", "left")
           .withColumn("status", F.coalesce(F.col("_static"),
                                            F.when(F.col("_won"), F.lit("assigned")),
                                            F.lit("conflict_in_batch"))))
    assigned = out.filter(F.col("status") == F.lit("assigned"))
    units = _apply_assignments(t, assigned, now)
    return Outcome(out.select("request_seq", "unit_id", "serial", "status"),
                   t.with_tables(inventory_units=units))


def _return_checks(t: Tables, req: DataFrame) -> DataFrame:
    """Static checks of a return: serial known, placeholder live, same master SKU."""
    rules = t.rules
    r = req.withColumn("s", strip_ws(F.col("serial")))
    holders = serial_holders(t, r, "s").select("s", F.col("_unit_id").alias("_ret_unit"),
                                               F.col("_product_id").alias("_ret_product"))
    placeholders = (t.inventory_units
                    .join(r.select("unit_id").distinct(), "unit_id", "left_semi")
                    .filter(F.col("serial_number") == F.lit(rules.placeholder_serial))
                    .select("unit_id", F.col("product_id").alias("_ph_product"),
                            F.lit(True).alias("_ph")))
    masters = t.products.select("product_id", "master_sku_id")
    r = (r.join(holders, "s", "left").join(placeholders, "unit_id", "left")
         .join(masters.select(F.col("product_id").alias("_ret_product"),
                              F.col("master_sku_id").alias("_ret_master")), "_ret_product", "left")
         .join(masters.select(F.col("product_id").alias("_ph_product"),
                              F.col("master_sku_id").alias("_ph_master")), "_ph_product", "left"))
    return r


def _apply_returns(t: Tables, returned: DataFrame, now: datetime,
                   before: Tables | None = None) -> Tables:
    """Archive returned units, reset them to stock, delete the placeholders used.

    The archive holds the units as they were in ``before``, the state at the
    start of the batch, where that isn't ``t``.
    """
    rules = t.rules
    ret = returned.select(F.col("_ret_unit").alias("unit_id"), "request_seq",
                          F.col("unit_id").alias("_placeholder"))
    archived = ((before or t).inventory_units.join(ret.select("unit_id", "request_seq"), "unit_id")
                .select(F.col("unit_id").alias("original_unit_id"), "product_id",
                        "serial_number", "serial_assigned_at", "assigned_by_user_id",
                        "po_number", "sn_prefix", "sold",
                        ts_literal(now).alias("return_date"), "request_seq"))
    archived = with_fresh_ids(archived, [F.col("request_seq")], t.unit_returns, "return_id")
    returns = t.unit_returns.unionByName(archived.select(t.unit_returns.columns))
    hits = ret.select(F.col("unit_id").alias("_hit"))
    units = _set_on_units(t, F.col("unit_id"), hits, sold=F.lit(False),
                          po_number=F.lit(rules.return_po),
                          serial_assigned_at=ts_literal(now))
    return (t.with_tables(inventory_units=units, unit_returns=returns)
            .without_rows("inventory_units", ret.select(F.col("_placeholder").alias("unit_id"))))


def process_returns(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Take known serials back onto waiting placeholders of the same master SKU.

    ``req``: request_seq, serial, unit_id (the placeholder). Statuses:
    serial_not_found, placeholder_not_found, master_mismatch, conflict_in_batch,
    returned.
    """
    checked = _return_checks(t, req).withColumn("_ord", F.col("request_seq"))
    checked = checked.withColumn(
        "_static",
        F.when(F.col("_ret_unit").isNull(), F.lit("serial_not_found"))
         .when(F.col("_ph").isNull(), F.lit("placeholder_not_found"))
         .when(~F.col("_ret_master").eqNullSafe(F.col("_ph_master")), F.lit("master_mismatch")))
    checked = cut_lineage(checked)
    valid = checked.filter(F.col("_static").isNull())
    won = _decide_in_batch(valid, [F.concat(F.lit("S:"), F.col("s")),
                                   F.concat(F.lit("U:"), F.col("unit_id").cast("string"))])
    out = (checked.join(won.withColumn("_won", F.lit(True)), "_ord", "left")
           .withColumn("status", F.coalesce(F.col("_static"),
                                            F.when(F.col("_won"), F.lit("returned")),
                                            F.lit("conflict_in_batch"))))
    out = cut_lineage(out.select("request_seq", "unit_id", "_ret_unit", "status"))
    returned = out.filter(F.col("status") == F.lit("returned"))
    tables = _apply_returns(t, returned, now)
    return Outcome(out.select("request_seq", F.when(F.col("status") == F.lit("returned"),
                                                    F.col("_ret_unit"))
                              .alias("returned_unit_id"), "status"), tables)


def scan_intake(t: Tables, scans: DataFrame, now: datetime) -> Outcome:
    """Route raw scans: new serials are assigned, confirmed known serials are returned.

    ``scans``: request_seq, unit_id, serial, user_id, confirm_return.
    Statuses: too_short; for a new serial unit_not_found, prefix_mismatch,
    conflict_in_batch, assigned; for a known serial return_not_confirmed,
    return_rejected, conflict_in_batch, returned.
    """
    a = _assign_checks(t, scans).drop("_exists")
    r = _return_checks(t, scans)
    r = r.select("request_seq", "_ret_unit", "_ph", "_ret_master", "_ph_master")
    c = a.join(r, "request_seq", "left").withColumn("_ord", F.col("request_seq"))
    known = F.col("_ret_unit").isNotNull()
    c = c.withColumn(
        "_static",
        F.when(F.length("s") <= t.rules.min_serial_length - 1, F.lit("too_short"))
         .when(~known & F.col("_unit").isNull(), F.lit("unit_not_found"))
         .when(~known & F.col("_mismatch"), F.lit("prefix_mismatch"))
         .when(known & ~F.coalesce(F.col("confirm_return") == F.lit(True), F.lit(False)),
               F.lit("return_not_confirmed"))
         .when(known & (F.col("_ph").isNull()
                        | ~F.col("_ret_master").eqNullSafe(F.col("_ph_master"))),
               F.lit("return_rejected")))
    c = cut_lineage(c)
    valid = c.filter(F.col("_static").isNull())
    # A return also claims the unit that it takes back, so that no assignment renames it meanwhile.
    won = _decide_in_batch(valid, [F.concat(F.lit("U:"), F.col("unit_id").cast("string")),
                                   F.concat(F.lit("U:"), F.col("_ret_unit").cast("string")),
                                   F.concat(F.lit("S:"), F.col("s"))])
    out = (c.join(won.withColumn("_won", F.lit(True)), "_ord", "left")
           .withColumn("status", F.coalesce(
               F.col("_static"),
               F.when(F.col("_won") & known, F.lit("returned")),
               F.when(F.col("_won"), F.lit("assigned")),
               F.lit("conflict_in_batch"))))
    out = cut_lineage(out.select("request_seq", "unit_id", "serial", "s", "user_id", "_ret_unit",
                                 "status"))
    assigned = out.filter(F.col("status") == F.lit("assigned"))
    returned = out.filter(F.col("status") == F.lit("returned"))
    # All changes are made on the few units concerned. The others pass by as they were read.
    ids = (out.filter(F.col("status").isin("assigned", "returned"))
           .select(F.explode(F.array("unit_id", "_ret_unit")).alias("unit_id"))
           .filter(F.col("unit_id").isNotNull()).distinct())
    concerned = t.with_tables(inventory_units=cut_lineage(
        t.inventory_units.join(ids.hint("shuffle_hash"), "unit_id", "left_semi")))
    t1 = concerned.with_tables(inventory_units=_apply_assignments(concerned, assigned, now))
    t2 = _apply_returns(t1, returned, now, before=concerned)
    others = t.inventory_units.join(ids.hint("shuffle_hash"), "unit_id", "left_anti")
    t2 = t2.with_tables(inventory_units=others.unionByName(t2.inventory_units))
    return Outcome(out.select("request_seq", "unit_id", "serial", "status"), t2)


# --- damage, repair, disposal, patches ----------------------------------------------------

def mark_damaged(t: Tables, req: DataFrame) -> Outcome:
    """Mark units damaged by serial; reject unknown serials and serials with a sold unit."""
    holders = serial_holders(t, req)
    out = (req.join(holders, "serial_number", "left")
           .withColumn("status", F.when(F.col("_units").isNull(), F.lit("not_found"))
                       .when(F.col("_any_sold"), F.lit("sold")).otherwise(F.lit("marked")))
           .withColumn("units", F.coalesce("_units", F.lit(0)).cast("bigint")))
    marked = out.filter(F.col("status") == F.lit("marked"))
    units = _mark_units_by_serial(t, marked, is_damaged=F.lit(True))
    return Outcome(out.select("request_seq", "serial_number", "status", "units"),
                   t.with_tables(inventory_units=units))


def repair_units(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Clear damage, optionally move units to another product, and log each repair.

    ``req``: request_seq, unit_id, new_product_id (null or 0 keeps the product).
    Repeated requests for a unit apply in order.
    """
    units = (t.inventory_units.join(req.select("unit_id").distinct(), "unit_id", "left_semi")
             .select("unit_id", F.col("product_id").alias("_orig")))
    r = req.join(units, "unit_id", "left")
    move = F.when(F.col("new_product_id").isNotNull() & (F.col("new_product_id") != 0),
                  F.col("new_product_id"))
    # Repeated requests for one unit chain: a forward fill over (unit, request order)
    # carries the last move, and each request reads its predecessor by position, so a
    # unit with very many requests is still spread over range partitions.
    r = prefix_scan(r.withColumn("_move", move),
                    [F.col("unit_id").asc(), F.col("request_seq").asc()], rank="_r",
                    fills={"_last": F.when(F.col("_move").isNotNull(),
                                           F.struct(F.col("unit_id").alias("u"),
                                                    F.col("_move").alias("m")))})
    r = r.withColumn("product_after", F.coalesce(
        F.when(F.col("_last.u") == F.col("unit_id"), F.col("_last.m")), F.col("_orig")))
    prev = r.select((F.col("_r") + 1).alias("_r"), F.col("unit_id").alias("_prev_unit"),
                    F.col("product_after").alias("_prev_after"))
    r = (r.join(prev, "_r", "left")
         .withColumn("old_product_id", F.when(F.col("_prev_unit") == F.col("unit_id"),
                                              F.col("_prev_after")).otherwise(F.col("_orig")))
         .withColumn("status", F.when(F.col("_orig").isNull(), F.lit("unit_not_found"))
                     .otherwise(F.lit("repaired"))))
    done = r.filter(F.col("status") == F.lit("repaired"))
    final = (done.groupBy("unit_id").agg(F.max_by("product_after", "request_seq")
                                         .alias("_after"))
             .withColumn("_hit", F.col("unit_id")))
    new_units = (t.inventory_units.join(final.select("unit_id", "_after"), "unit_id", "left")
                 .withColumn("product_id", F.coalesce("_after", "product_id"))
                 .withColumn("is_damaged", F.when(F.col("_after").isNotNull(), F.lit(False))
                             .otherwise(F.col("is_damaged")))
                 .select(t.inventory_units.columns))
    records = with_fresh_ids(
        done.select("unit_id", "old_product_id", "new_product_id",
                    ts_literal(now).alias("repaired_at"), "request_seq"),
        [F.col("request_seq")], t.repairs, "repair_id")
    repairs = t.repairs.unionByName(records.select(t.repairs.columns))
    return Outcome(r.select("request_seq", "unit_id", "old_product_id", "new_product_id",
                            "product_after", "status"),
                   t.with_tables(inventory_units=new_units, repairs=repairs))


def dispose_units(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Mark units as left stock and record disposals; a unit is disposed once."""
    prior = t.disposals.select("unit_id").distinct().withColumn("_prior", F.lit(True))
    r = flag_first(req.join(prior, "unit_id", "left"), ["unit_id"], "request_seq", "_first")
    out = r.withColumn("status", F.when(F.col("_prior") | ~F.col("_first"),
                                        F.lit("already_disposed")).otherwise(F.lit("disposed")))
    done = out.filter(F.col("status") == F.lit("disposed"))
    units = _set_on_units(t, F.col("unit_id"), done.select(F.col("unit_id").alias("_hit")),
                          sold=F.lit(True))
    records = with_fresh_ids(
        done.select("unit_id", "original_product_id", ts_literal(now).alias("disposed_at"),
                    "request_seq"),
        [F.col("request_seq")], t.disposals, "disposal_id")
    disposals = t.disposals.unionByName(records.select(t.disposals.columns))
    return Outcome(out.select("request_seq", "unit_id", "status"),
                   t.with_tables(inventory_units=units, disposals=disposals))


def update_unit_meta(t: Tables, req: DataFrame) -> Outcome:
    """Patch units' prefix and PO: null keeps a field, '' clears the prefix, last value wins.

    Rejected requests (``empty``, ``unit_not_found``) are in ``extra['rejects']``;
    the status frame has one row per patched unit with its final fields.
    """
    # There are far fewer requests than units: they are looked up in memory, so that no task has
    # to hold and sort its share of the unit table.
    units = (t.inventory_units.select("unit_id")
             .join(req.select("unit_id").distinct().hint("shuffle_hash"), "unit_id", "left_semi")
             .withColumn("_known", F.lit(True)))
    r = (req.join(units, "unit_id", "left")
         .withColumn("status", F.when(F.col("sn_prefix").isNull() & F.col("po_number").isNull(),
                                      F.lit("empty"))
                     .when(F.col("_known").isNull(), F.lit("unit_not_found"))
                     .otherwise(F.lit("accepted"))))
    r = cut_lineage(r.select("request_seq", "unit_id", "sn_prefix", "po_number", "status"))
    ok = r.filter(F.col("status") == F.lit("accepted"))
    patch = ok.groupBy("unit_id").agg(
        F.max_by("sn_prefix", F.when(F.col("sn_prefix").isNotNull(), F.col("request_seq")))
        .alias("_prefix"),
        F.max_by("po_number", F.when(F.col("po_number").isNotNull(), F.col("request_seq")))
        .alias("_po"),
        F.lit(True).alias("_patched"))
    joined = t.inventory_units.join(patch.hint("shuffle_hash"), "unit_id", "left")
    new_units = (joined
                 .withColumn("sn_prefix", F.when(F.col("_prefix") == F.lit(""), F.lit(None))
                             .when(F.col("_prefix").isNotNull(), F.col("_prefix"))
                             .otherwise(F.col("sn_prefix")))
                 .withColumn("po_number", F.coalesce("_po", "po_number")))
    patched = new_units.filter(F.col("_patched")).select("unit_id", "sn_prefix", "po_number")
    rejects = r.filter(F.col("status") != F.lit("accepted")).select(
        "request_seq", "unit_id", F.col("status").alias("reason"))
    return Outcome(patched, t.with_tables(inventory_units=new_units
                                          .select(t.inventory_units.columns)),
                   {"rejects": rejects})


def bulk_update_pending(t: Tables, sn_prefix: str | None, po_number: str | None) -> Outcome:
    """Set the prefix and/or PO on every placeholder unit; one status row with the count."""
    spark = t.spark
    given = [v for v in (sn_prefix, po_number) if v not in (None, "")]
    params = spark.createDataFrame([(sn_prefix, po_number)], "sn_prefix string, po_number string")
    problem = params.select(F.coalesce(
        F.when(F.col("po_number").isNotNull(), po_problem(F.col("po_number"))),
        prefix_problem(F.col("sn_prefix"))).alias("p")).first()["p"]
    if not given or problem is not None:
        return Outcome(spark.createDataFrame([("rejected", 0)], "status string, updated bigint"),
                       t)
    placeholder = F.col("serial_number") == F.lit(t.rules.placeholder_serial)
    units = t.inventory_units
    if sn_prefix is not None:
        units = units.withColumn("sn_prefix", F.when(placeholder, F.lit(sn_prefix))
                                 .otherwise(F.col("sn_prefix")))
    if po_number is not None:
        units = units.withColumn("po_number", F.when(placeholder, F.lit(po_number))
                                 .otherwise(F.col("po_number")))
    status = (t.inventory_units.agg(F.count_if(placeholder).cast("bigint").alias("updated"))
              .select(F.lit("updated").alias("status"), "updated"))
    return Outcome(status, t.with_tables(inventory_units=units))


# --- sales log ----------------------------------------------------------------------------

def mark_sold(t: Tables, req: DataFrame) -> Outcome:
    """Force units to sold by serial (even if sold already); reject unknown serials."""
    holders = serial_holders(t, req)
    out = (req.join(holders, "serial_number", "left")
           .withColumn("status", F.when(F.col("_units").isNull(), F.lit("not_found"))
                       .otherwise(F.lit("marked")))
           .withColumn("units", F.coalesce("_units", F.lit(0)).cast("bigint")))
    out = cut_lineage(out)
    units = _mark_units_by_serial(t, out.filter(F.col("status") == F.lit("marked")),
                                  sold=F.lit(True))
    return Outcome(out.select("request_seq", "serial_number", "status", "units"),
                   t.with_tables(inventory_units=units))


def log_sales(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Append log rows (serial, order) under each unit's own part number; sold is left alone.

    Statuses: not_found, duplicate (pair already logged, or logged by an
    earlier request), logged.
    """
    holders = serial_holders(t, req).join(
        _part_numbers(t).withColumnRenamed("product_id", "_product_id"), "_product_id", "left")
    present = (t.inventory_log.join(req.select("serial_number").distinct(), "serial_number",
                                    "left_semi")
               .select("serial_number", "order_id").distinct()
               .withColumn("_present", F.lit(True)))
    r = (req.join(holders, "serial_number", "left")
         .join(present, ["serial_number", "order_id"], "left"))
    firsts = (r.filter(F.col("_units").isNotNull() & F.col("_present").isNull())
              .groupBy("serial_number", "order_id")
              .agg(F.min("request_seq").alias("_first_seq")))
    out = (r.join(firsts, ["serial_number", "order_id"], "left")
           .withColumn("status", F.when(F.col("_units").isNull(), F.lit("not_found"))
                       .when(F.col("_present") | (F.col("_first_seq") < F.col("request_seq")),
                             F.lit("duplicate"))
                       .otherwise(F.lit("logged"))))
    out = cut_lineage(out.withColumn("sku", F.when(F.col("status") == F.lit("logged"),
                                                   F.col("_part"))))
    logged = out.filter(F.col("status") == F.lit("logged"))
    rows = with_fresh_ids(logged.select("sku", "serial_number", "order_id",
                                        ts_literal(now).alias("event_time"), "request_seq"),
                          [F.col("request_seq")], t.inventory_log, "log_id")
    log = t.inventory_log.unionByName(rows.select(t.inventory_log.columns))
    return Outcome(out.select("request_seq", "serial_number", "order_id", "status", "sku"),
                   t.with_tables(inventory_log=log))


def reverse_orders(t: Tables, req: DataFrame) -> Outcome:
    """Delete the orders' log rows and return their serials' units to stock."""
    orders = req.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    orders = cut_lineage(orders)
    rows = cut_lineage(t.inventory_log.join(orders, "order_id", "left_semi")
                       .select("order_id", "serial_number"))
    deleted = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("deleted"))
    pairs = (rows.select("order_id", serial_key(F.col("serial_number"), t.rules).alias("_s"))
             .filter(F.col("_s").isNotNull()).distinct())
    unit_serials = (t.inventory_units.select("unit_id", serial_key(F.col("serial_number"),
                                                                    t.rules).alias("_s"))
                    .filter(F.col("_s").isNotNull())
                    .join(pairs.select("_s").distinct(), "_s", "left_semi"))
    unsold = (pairs.join(unit_serials, "_s").groupBy("order_id")
              .agg(F.countDistinct("unit_id").alias("unsold")))
    out = (orders.join(deleted, "order_id", "left").join(unsold, "order_id", "left")
           .select("order_id", F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"),
                   F.coalesce("unsold", F.lit(0)).cast("bigint").alias("unsold")))
    units = _set_on_units(t, serial_key(F.col("serial_number"), t.rules),
                          pairs.select(F.col("_s").alias("_hit")), sold=F.lit(False))
    log = t.inventory_log.join(orders, "order_id", "left_anti")
    return Outcome(out, t.with_tables(inventory_log=log, inventory_units=units))


# --- soft allocations and manual orders ---------------------------------------------------

def log_untracked_sales(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Add serial-less sales to the (product, order) soft allocation; no log rows.

    The status frame has one row per (product, order) touched: its total after the batch.
    """
    r = req.withColumn("status", F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0),
                                        F.lit("rejected")).otherwise(F.lit("accepted")))
    ok = r.filter(F.col("status") == F.lit("accepted"))
    untracked = add_soft_quantities(t, ok.select("product_id", "order_id", "quantity"),
                                    ts_literal(now))
    touched = ok.select("product_id", "order_id").distinct()
    totals = (untracked.join(touched, ["product_id", "order_id"], "left_semi")
              .groupBy("product_id", "order_id")
              .agg(F.sum("quantity").cast("bigint").alias("quantity")))
    return Outcome(totals, t.with_tables(untracked_serial_sales=untracked),
                   {"requests": r.select("request_seq", "status")})


def manual_orders_serialized(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Manual orders with scanned serials, all or nothing per order.

    ``req``: request_seq, order_id, product_id, serials (array). Statuses:
    order_logged, bad_serial (unknown, sold, repeated within the request, or
    taken by an earlier accepted request), accepted. Accepted serials are
    logged under the requested product's part number and their units sold.
    """
    r = req.withColumn("_ord", F.col("request_seq"))
    logged = (t.inventory_log.select("order_id")
              .join(r.select("order_id").distinct(), "order_id", "left_semi")
              .distinct().withColumn("_logged", F.lit(True)))
    exploded = r.select("_ord", F.posexplode("serials").alias("pos", "serial_number"))
    holders = serial_holders(t, exploded)
    bad = (exploded.join(holders, "serial_number", "left")
           .filter(F.col("_units").isNull() | F.col("_any_sold"))
           .select("_ord").distinct().withColumn("_bad", F.lit(True)))
    r = (r.join(logged, "order_id", "left").join(bad, "_ord", "left")
         .withColumn("_repeat", F.size(F.array_distinct("serials")) != F.size("serials"))
         .withColumn("_static", F.when(F.col("_logged"), F.lit("order_logged"))
                     .when(F.col("_bad") | F.col("_repeat"), F.lit("bad_serial"))))
    r = cut_lineage(r)
    valid = r.filter(F.col("_static").isNull())
    claims = (valid.select("_ord", F.explode("serials").alias("s"))
              .select("_ord", F.concat(F.lit("S:"), F.col("s")).alias("key"))
              .unionByName(valid.select("_ord", F.concat(F.lit("N:"), F.col("order_id"))
                                        .alias("key"))))
    won = (settle_claims(claims.withColumn("_cid", F.col("_ord"))).filter("accepted")
           .select(F.col("_cid").alias("_ord"), F.lit(True).alias("_won")))
    accepted_orders = (valid.join(won, "_ord").groupBy("order_id")
                       .agg(F.min("_ord").alias("_order_holder")))
    out = (r.join(won, "_ord", "left").join(accepted_orders, "order_id", "left")
           .withColumn("status", F.when(F.col("_order_holder") < F.col("_ord"),
                                        F.lit("order_logged"))
                       .otherwise(F.coalesce(F.col("_static"),
                                             F.when(F.col("_won"), F.lit("accepted")),
                                             F.lit("bad_serial"))))
           .withColumn("n_serials", F.size("serials").cast("bigint")))
    out = cut_lineage(out)
    ok = out.filter(F.col("status") == F.lit("accepted"))
    rows = (ok.select("_ord", "order_id", "product_id",
                      F.posexplode("serials").alias("pos", "serial_number"))
            .join(_part_numbers(t), "product_id", "left")
            .select(F.col("_part").alias("sku"), "serial_number", "order_id",
                    ts_literal(now).alias("event_time"), "_ord", "pos"))
    rows = with_fresh_ids(rows, [F.col("_ord"), F.col("pos")], t.inventory_log, "log_id")
    log = t.inventory_log.unionByName(rows.select(t.inventory_log.columns))
    units = _mark_units_by_serial(t, rows.select("serial_number"), sold=F.lit(True))
    return Outcome(out.select("request_seq", "order_id", "n_serials", "status"),
                   t.with_tables(inventory_log=log, inventory_units=units))


def manual_orders_unserialized(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Manual orders without serials: a made-up order id, a soft allocation, numbered log rows.

    ``req``: request_seq, product_id, quantity. The order id is the soft-order
    prefix, the batch's epoch second and the request_seq; log serials are
    SOFTALL{allocation id}-1..quantity under the product's part number.
    """
    rules = t.rules
    epoch = epoch_seconds(now, rules.business_zone)
    r = req.withColumn("status", F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0),
                                        F.lit("rejected")).otherwise(F.lit("accepted")))
    r = r.withColumn("order_id", F.when(
        F.col("status") == F.lit("accepted"),
        F.concat(F.lit(f"{rules.soft_order_prefix}{epoch}-"), F.col("request_seq").cast("string"))))
    ok = r.filter(F.col("status") == F.lit("accepted"))
    alloc = with_fresh_ids(ok.select("product_id", "order_id", "quantity",
                                     ts_literal(now).alias("created_at"), "request_seq"),
                           [F.col("request_seq")], t.untracked_serial_sales, "id")
    untracked = t.untracked_serial_sales.unionByName(alloc.select(t.untracked_serial_sales.columns))
    rows = alloc.join(_part_numbers(t), "product_id", "left").select(
        "id", "order_id", "_part", "request_seq", "quantity")
    rows = (numbered_copies(rows, "quantity", "_i")
            .select(F.col("_part").alias("sku"),
                    F.concat(F.lit(rules.soft_serial_prefix), F.col("id").cast("string"),
                             F.lit("-"), F.col("_i").cast("string")).alias("serial_number"),
                    "order_id", ts_literal(now).alias("event_time"), "request_seq", "_i"))
    rows = with_fresh_ids(rows, [F.col("request_seq"), F.col("_i")], t.inventory_log, "log_id")
    log = t.inventory_log.unionByName(rows.select(t.inventory_log.columns))
    out = r.select("request_seq", "status", "order_id",
                   F.when(F.col("status") == F.lit("accepted"), F.col("quantity"))
                   .otherwise(F.lit(0)).cast("bigint").alias("log_rows"))
    return Outcome(out, t.with_tables(inventory_log=log, untracked_serial_sales=untracked))


def resolve_reviews(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Resolve reviews; for bundle SKUs soft-allocate the missing SSDs and log numbered serials.

    ``req``: request_seq, order_id, sku, user_id, quantity. A 1 TB bundle
    SKU wins over 512 GB; the SSD product is the lowest product id of that
    type. Numbering continues from the (product, order) soft total, earlier
    requests of the batch included. Negative quantities are rejected.
    """
    rules = t.rules
    r = (req.withColumn("status", F.when(F.col("quantity") < 0, F.lit("rejected"))
                        .otherwise(F.lit("resolved")))
         .withColumn("_type", bundle_ssd_type(F.col("sku"), rules)))
    ssd_product = (t.products.filter(F.col("ssd_id").isNotNull())
                   .groupBy(F.col("ssd_id").alias("_type"))
                   .agg(F.min("product_id").alias("product_id")))
    r = r.join(ssd_product, "_type", "left").withColumn(
        "product_id", F.when((F.col("status") == F.lit("resolved"))
                             & (F.col("quantity") != 0), F.col("product_id")))
    base = (t.untracked_serial_sales.groupBy("product_id", "order_id")
            .agg(F.sum("quantity").alias("_old_total")))
    # Running soft totals per (product, order): one global running sum in (product,
    # order, request) order, less the running sum where each pair's requests begin.
    alloc = prefix_scan(r.filter(F.col("product_id").isNotNull()),
                        [F.col("product_id").asc(), F.col("order_id").asc(),
                         F.col("request_seq").asc()], sums={"_cum": F.col("quantity")})
    starts = (alloc.groupBy("product_id", "order_id")
              .agg(F.min(F.col("_cum") - F.col("quantity")).alias("_pair_start")))
    alloc = (alloc.join(starts, ["product_id", "order_id"])
             .join(base, ["product_id", "order_id"], "left")
             .withColumn("_before", F.coalesce("_old_total", F.lit(0))
                         + F.col("_cum") - F.col("quantity") - F.col("_pair_start"))
             .withColumn("first_no", (F.col("_before") + 1).cast("bigint"))
             .withColumn("last_no", (F.col("_before") + F.col("quantity")).cast("bigint")))
    alloc = cut_lineage(alloc)
    out = (r.join(alloc.select("request_seq", "first_no", "last_no"), "request_seq", "left")
           .select("request_seq", "order_id", "sku", "status", "product_id", "first_no",
                   "last_no"))
    resolved = (r.filter(F.col("status") == F.lit("resolved")).groupBy("order_id", "sku")
                .agg(F.max_by("user_id", "request_seq").alias("_user"))
                .withColumn("_m", F.lit(True)))
    reviews = (t.manual_review.join(resolved, ["order_id", "sku"], "left")
               .withColumn("resolved", F.when(F.col("_m"), F.lit(True))
                           .otherwise(F.col("resolved")))
               .withColumn("resolved_by_user_id", F.when(F.col("_m"), F.col("_user"))
                           .otherwise(F.col("resolved_by_user_id")))
               .select(t.manual_review.columns))
    untracked = add_soft_quantities(t, alloc.select("product_id", "order_id", "quantity"),
                                    ts_literal(now))
    rows = alloc.join(_part_numbers(t), "product_id", "left").select(
        "_part", "order_id", "request_seq", "_before", "quantity")
    rows = (numbered_copies(rows, "quantity", "_i")
            .withColumn("_n", (F.col("_before") + F.col("_i")).cast("bigint"))
            .select(F.col("_part").alias("sku"),
                    F.concat(F.lit(rules.review_serial_prefix), F.col("order_id"), F.lit("-"),
                             F.col("_n").cast("string")).alias("serial_number"),
                    "order_id", ts_literal(now).alias("event_time"), "request_seq", "_n"))
    rows = with_fresh_ids(rows, [F.col("request_seq"), F.col("_n")], t.inventory_log, "log_id")
    log = t.inventory_log.unionByName(rows.select(t.inventory_log.columns))
    return Outcome(out, t.with_tables(manual_review=reviews, untracked_serial_sales=untracked,
                                      inventory_log=log))


# --- write-offs -----------------------------------------------------------------------------

def add_reconciled(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Record write-offs (product, serial, memo); units holding the serial become sold first."""
    holders = serial_holders(t, req)
    r = (req.join(holders, "serial_number", "left")
         .withColumn("status", F.when(F.col("product_id").isNull() | _blank(F.col("serial_number"))
                                      | _blank(F.col("memo_number")), F.lit("missing_field"))
                     .otherwise(F.lit("recorded")))
         .withColumn("marked", F.when(F.col("status") == F.lit("recorded"),
                                      F.coalesce("_units", F.lit(0))).otherwise(F.lit(0))
                     .cast("bigint"))
         .withColumn("resolved", F.lit(False)))
    ok = r.filter(F.col("status") == F.lit("recorded"))
    rows = with_fresh_ids(ok.select("product_id", "serial_number", "memo_number",
                                    ts_literal(now).alias("reconciled_at"), "resolved",
                                    "request_seq"),
                          [F.col("request_seq")], t.reconciled_items, "reconciled_id")
    items = t.reconciled_items.unionByName(rows.select(t.reconciled_items.columns))
    units = _mark_units_by_serial(t, ok, sold=F.lit(True))
    return Outcome(r.select("request_seq", "product_id", "serial_number", "memo_number",
                            "resolved", "marked", "status"),
                   t.with_tables(reconciled_items=items, inventory_units=units))


def reconcile_from_existing(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Record write-offs by serial under the product of the (lowest-id) unit holding it."""
    holders = serial_holders(t, req)
    r = (req.join(holders, "serial_number", "left")
         .withColumn("status", F.when(F.col("_units").isNull(), F.lit("not_found"))
                     .otherwise(F.lit("recorded")))
         .withColumn("product_id", F.when(F.col("status") == F.lit("recorded"),
                                          F.col("_product_id"))))
    ok = r.filter(F.col("status") == F.lit("recorded"))
    rows = with_fresh_ids(ok.select("product_id", "serial_number", "memo_number",
                                    ts_literal(now).alias("reconciled_at"),
                                    F.lit(False).alias("resolved"), "request_seq"),
                          [F.col("request_seq")], t.reconciled_items, "reconciled_id")
    items = t.reconciled_items.unionByName(rows.select(t.reconciled_items.columns))
    return Outcome(r.select("request_seq", "serial_number", "memo_number", "status",
                            "product_id"), t.with_tables(reconciled_items=items))


def resolve_reconciled(t: Tables, req: DataFrame) -> Outcome:
    """Close write-offs by id; stock is not restored. Unknown ids are not_found."""
    known = t.reconciled_items.select("reconciled_id").distinct().withColumn("_k", F.lit(True))
    out = (req.select("reconciled_id").distinct().join(known, "reconciled_id", "left")
           .select("reconciled_id", F.when(F.col("_k"), F.lit("resolved"))
                   .otherwise(F.lit("not_found")).alias("status")))
    hits = out.filter(F.col("status") == F.lit("resolved")).select(
        "reconciled_id", F.lit(True).alias("_hit"))
    items = (t.reconciled_items.join(hits, "reconciled_id", "left")
             .withColumn("resolved", F.when(F.col("_hit"), F.lit(True))
                         .otherwise(F.col("resolved")))
             .select(t.reconciled_items.columns))
    return Outcome(out, t.with_tables(reconciled_items=items))


# --- catalogue ------------------------------------------------------------------------------

def add_master_skus(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Insert master SKUs; existing ids are ``exists``, repeats in the batch ``duplicate``."""
    present = t.master_skus.select("master_sku_id").distinct().withColumn("_e", F.lit(True))
    r = req.join(present, "master_sku_id", "left")
    fresh = flag_first(r.filter(F.col("_e").isNull()), ["master_sku_id"], "request_seq", "_first")
    r = r.join(fresh.select("request_seq", "_first"), "request_seq", "left")
    out = r.withColumn("status", F.when(F.col("_e"), F.lit("exists"))
                       .when(~F.col("_first"), F.lit("duplicate")).otherwise(F.lit("inserted")))
    new = out.filter(F.col("status") == F.lit("inserted")).select(
        "master_sku_id", "description", ts_literal(now).alias("created_at"))
    extra = [c for c in req.columns if c not in ("master_sku_id", "description")]
    return Outcome(out.select(*extra, "master_sku_id", "status"),
                   t.with_tables(master_skus=t.master_skus.unionByName(new)))


def add_products(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Insert products; a master of ``DOESNOTEXIST`` creates ``MSKU-{part}`` named after the product.

    Statuses, first match wins: blank_field, part_exists (existing or inserted
    earlier in the batch), master_exists, master_missing, inserted.
    """
    rules = t.rules
    parts = t.products.select(F.col("part_number")).distinct().withColumn("_pe", F.lit(True))
    masters = t.master_skus.select("master_sku_id").distinct()
    create = F.col("master_sku_id") == F.lit(rules.create_master_marker)
    r = (req.withColumn("_new_master", F.concat(F.lit(rules.master_prefix), F.col("part_number")))
         .join(parts, "part_number", "left")
         .join(masters.withColumn("_me", F.lit(True)), "master_sku_id", "left")
         .join(masters.select(F.col("master_sku_id").alias("_new_master"))
               .withColumn("_ne", F.lit(True)), "_new_master", "left"))
    blank = (_blank(F.col("part_number")) | _blank(F.col("product_name"))
             | _blank(F.col("master_sku_id")))
    r = r.withColumn("_static", F.when(blank, F.lit("blank_field"))
                     .when(F.col("_pe"), F.lit("part_exists"))
                     .when(create & F.col("_ne"), F.lit("master_exists"))
                     .when(~create & F.col("_me").isNull(), F.lit("master_missing")))
    earlier = (r.filter(F.col("_static").isNull()).groupBy("part_number")
               .agg(F.min("request_seq").alias("_winner")))
    out = (r.join(earlier, "part_number", "left")
           .withColumn("status", F.when(F.col("_static") == F.lit("blank_field"),
                                        F.col("_static"))
                       .when(F.col("_static") == F.lit("part_exists"), F.col("_static"))
                       .when(F.col("_winner") < F.col("request_seq"), F.lit("part_exists"))
                       .when(F.col("_static").isNotNull(), F.col("_static"))
                       .otherwise(F.lit("inserted")))
           .withColumn("master_used", F.when(F.col("status") == F.lit("inserted"),
                                             F.when(create, F.col("_new_master"))
                                             .otherwise(F.col("master_sku_id")))))
    ok = out.filter(F.col("status") == F.lit("inserted"))
    new_products = with_fresh_ids(
        ok.select(F.col("master_used").alias("master_sku_id"), "part_number", "product_name",
                  "category_id", "brand", "ssd_id", F.lit(None).cast("decimal(12,2)")
                  .alias("price"), "request_seq"),
        [F.col("request_seq")], t.products, "product_id")
    products = t.products.unionByName(new_products.select(t.products.columns))
    new_masters = ok.filter(create).select(F.col("_new_master").alias("master_sku_id"),
                                           F.col("product_name").alias("description"),
                                           ts_literal(now).alias("created_at"))
    return Outcome(out.select("request_seq", "part_number", "status", "master_used"),
                   t.with_tables(products=products,
                                 master_skus=t.master_skus.unionByName(new_masters)))


def update_prices(t: Tables, req: DataFrame) -> Outcome:
    """Set prices; null and NaN are skipped, the last valid request per product wins."""
    valid = req.filter(F.col("price").isNotNull() & ~F.isnan(F.col("price").cast("double")))
    latest = (valid.groupBy("product_id")
              .agg(F.max_by("price", "request_seq").cast("decimal(12,2)").alias("_price")))
    products = (t.products.join(latest, "product_id", "left")
                .withColumn("price", F.coalesce("_price", "price"))
                .select(t.products.columns))
    return Outcome(latest.select("product_id", F.col("_price").alias("price")),
                   t.with_tables(products=products))


# --- composite repairs ------------------------------------------------------------------

def _missed_scan_checks(t: Tables, req: DataFrame) -> DataFrame:
    """Why a repair is refused (``_static``), or null: nothing may be undone for a bad request."""
    given = req.select("request_seq", F.explode("serials").alias("serial_number"))
    unknown = (given.join(serial_holders(t, given), "serial_number", "left")
               .filter(F.col("_units").isNull())
               .select("request_seq").distinct().withColumn("_unknown", F.lit(True)))
    products = t.products.select("product_id", F.lit(True).alias("_product"))
    serials = F.coalesce(F.size("serials"), F.lit(0))
    return (req.join(unknown, "request_seq", "left").join(products, "product_id", "left")
            .withColumn("_static", F.when(F.col("_unknown"), F.lit("bad_serial"))
                        .when(F.coalesce(F.col("quantity"), F.lit(0)) <= 0, F.lit("bad_quantity"))
                        .when((serials > 0)
                              & ((serials != F.col("quantity"))
                                 | (F.size(F.array_distinct("serials")) != serials)),
                              F.lit("bad_quantity"))
                        .when((serials <= 0) & F.col("_product").isNull(),
                              F.lit("product_missing")))
            .drop("_unknown", "_product"))


def fix_missed_scans(t: Tables, req: DataFrame, now: datetime) -> Outcome:
    """Repair orders whose serials were missed, then resolve their reviews.

    ``req``: request_seq, order_id, sku, user_id, quantity, serials (may be
    null) and product_id (may be null). With serials, the order's log rows
    are deleted and its units returned to stock, the serials are marked sold
    and logged again under the order, and the review is resolved with the
    quantity. Without serials, the quantity is recorded as a soft sale of the
    product and the review is resolved with quantity 0.

    A request with an unknown serial, a quantity that isn't its number of
    different serials, or neither serials nor a known product is refused with
    that reason, and the log and the review stay as they are.
    """
    req = cut_lineage(_missed_scan_checks(t, req))
    has_serials = F.coalesce(F.size("serials") > 0, F.lit(False))
    sound = req.filter(F.col("_static").isNull())
    with_s = sound.filter(has_serials)
    without = sound.filter(~has_serials)
    t1 = reverse_orders(t, with_s.select("order_id")).tables
    pairs = (with_s.select("request_seq", "order_id",
                           F.explode(F.array_distinct("serials")).alias("serial_number")))
    pairs = prefix_scan(pairs, [F.col("request_seq").asc(), F.col("serial_number").asc()],
                        rank="_seq").withColumn("request_seq", F.col("_seq")).drop("_seq")
    t2 = mark_sold(t1, pairs.select("request_seq", "serial_number")).tables
    logged = log_sales(t2, pairs, now)
    t3 = logged.tables
    soft_req = without.select(
        "request_seq", "product_id", "order_id", "quantity")
    t4 = log_untracked_sales(t3, soft_req, now).tables
    resolve_req = (with_s.select("request_seq", "order_id", "sku", "user_id", "quantity")
                   .unionByName(without.select("request_seq", "order_id", "sku", "user_id",
                                               F.lit(0).cast("bigint").alias("quantity"))))
    resolved = resolve_reviews(t4, resolve_req, now)
    posted = (logged.status.filter(F.col("status") == F.lit("logged"))
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("_logged")))
    status = (req.select("request_seq", "order_id", "sku", "_static", has_serials.alias("_s"))
              .join(resolved.status.select("request_seq", F.col("status").alias("_resolved")),
                    "request_seq", "left")
              .join(posted, "order_id", "left")
              .select("request_seq", "order_id", "sku",
                      F.when(F.col("_s"), F.lit("reposted")).otherwise(F.lit("soft_sale"))
                      .alias("path"),
                      F.coalesce("_static", "_resolved").alias("status"),
                      F.when(F.col("_s") & F.col("_static").isNull(),
                             F.coalesce("_logged", F.lit(0))).otherwise(F.lit(0))
                      .cast("bigint").alias("logged")))
    return Outcome(status, resolved.tables)
