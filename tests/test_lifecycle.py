"""Bulk state changes on tiny hand-built tables, one case per reject reason.

All rows here are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from serialstock.operators import fulfilment
from serialstock.operators import lifecycle as lc
from serialstock.sources.schemas import TABLE_SCHEMAS
from serialstock.sources.tables import Tables

NOW = datetime(2025, 7, 11, 12, 0, 0)
T0 = datetime(2025, 1, 1, 9, 0, 0)


def unit(uid, pid, serial, sold=False, damaged=False, prefix=None, po="4500000001"):
    return (uid, pid, serial, T0, 3, po, prefix, sold, damaged)


@pytest.fixture()
def tables(spark):
    rows = {
        "brands": [(1, "Acme")],
        "categories": [(1, "Laptops")],
        "master_skus": [("MSKU-A", "family A", T0), ("MSKU-B", "family B", T0)],
        "products": [(1, "MSKU-A", "A-1", "A one", 1, 1, None, None),
                     (2, "MSKU-A", "A-2+1TB", "A two", 1, 1, None, None),
                     (3, "MSKU-B", "B-1", "B one", 1, 1, None, None),
                     (10, "MSKU-B", "SSD-1T", "ssd 1tb", 1, 1, 2, None),
                     (11, "MSKU-B", "SSD-512", "ssd 512", 1, 1, 1, None)],
        "inventory_units": [unit(1, 1, "AB0000001", prefix="AB"),
                            unit(2, 1, "AB0000002", sold=True),
                            unit(3, 1, "NOSER", prefix="AB"),
                            unit(4, 3, "NOSER"),
                            unit(5, 1, "NOSER"),
                            unit(6, 3, "CD0000006", damaged=True),
                            unit(7, 10, "SS0000007"),
                            unit(8, 10, "SS0000008")],
        "inventory_log": [(1, "A-1", "AB0000002", "WEB-1", T0)],
        "untracked_serial_sales": [(1, 10, "WEB-9", 1, T0)],
        "manual_review": [(1, "WEB-5", "a-2+1tb", T0, False, None, None, None)],
        "reconciled_items": [(1, 1, "AB0000001", "M1", T0, False)],
    }
    frames = {name: spark.createDataFrame(data, TABLE_SCHEMAS[name])
              for name, data in rows.items()}
    return Tables(spark, frames)


def statuses(outcome, key="request_seq"):
    return {r[key]: r["status"] for r in outcome.status.collect()}


def test_receive_deliveries_reasons_and_ids(spark, tables):
    req = spark.createDataFrame(
        [(1, 1, 0, "4500000009", None, False), (2, 1, 2, "45", None, False),
         (3, 1, 2, "11-2024", None, False), (4, 1, 2, "PO-1-2", None, False),
         (5, 1, 2, "4500000009", "A", False), (6, 1, 2, "4500000009", "A1", True),
         (7, 3, 3, "4500000010", "", False)],
        "request_seq long, product_id long, quantity long, po_number string, "
        "sn_prefix string, is_damaged boolean")
    out = lc.receive_deliveries(tables, req, NOW)
    assert statuses(out) == {1: "bad_quantity", 2: "po_too_short", 3: "po_format",
                             4: "po_format", 5: "bad_prefix", 6: "accepted", 7: "accepted"}
    new = out.tables.inventory_units.filter(F.col("unit_id") > 8).orderBy("unit_id").collect()
    assert [r["unit_id"] for r in new] == [9, 10, 11, 12, 13]
    assert {r["serial_number"] for r in new} == {"NOSER"}
    assert [r["sn_prefix"] for r in new] == ["A1", "A1", None, None, None]


def test_assign_serials_reasons_and_conflicts(spark, tables):
    req = spark.createDataFrame(
        [(1, 3, " ab12 ", 5), (2, 3, "AB0000001", 5), (3, 99, "ZZ1234567", 5),
         (4, 3, "XY1234567", 5), (5, 3, " ab7654321 ", 5), (6, 5, "AB7654321", 5),
         (7, 3, "AB9999999", 5), (8, 5, "QQ5555555", 6)],
        "request_seq long, unit_id long, serial string, user_id long")
    out = lc.assign_serials(tables, req, NOW)
    assert statuses(out) == {1: "too_short", 2: "serial_exists", 3: "unit_not_found",
                             4: "prefix_mismatch", 5: "assigned", 6: "assigned",
                             7: "conflict_in_batch", 8: "conflict_in_batch"}
    got = {r["unit_id"]: (r["serial_number"], r["assigned_by_user_id"])
           for r in out.tables.inventory_units.collect()}
    # Serials compare exactly: a case variant is another serial.
    assert got[3] == ("ab7654321", 5) and got[5] == ("AB7654321", 5)


def test_process_returns(spark, tables):
    req = spark.createDataFrame(
        [(1, "NOPE0000", 3), (2, "AB0000002", 1), (3, "AB0000002", 4),
         (4, " AB0000002 ", 3), (5, "AB0000001", 3), (6, "AB0000001", 5)],
        "request_seq long, serial string, unit_id long")
    out = lc.process_returns(tables, req, NOW)
    assert statuses(out) == {1: "serial_not_found", 2: "placeholder_not_found",
                             3: "master_mismatch", 4: "returned", 5: "conflict_in_batch",
                             6: "returned"}
    units = {r["unit_id"]: r for r in out.tables.inventory_units.collect()}
    assert 3 not in units and 5 not in units
    assert units[2]["po_number"] == "RETURN" and units[2]["sold"] is False
    assert out.tables.unit_returns.count() == 2


def test_mark_damaged_sold_and_unknown(spark, tables):
    req = spark.createDataFrame([(1, "AB0000001"), (2, "AB0000002"), (3, "NOSER")],
                                "request_seq long, serial_number string")
    out = lc.mark_damaged(tables, req)
    assert statuses(out) == {1: "marked", 2: "sold", 3: "not_found"}


def test_update_unit_meta_patch_rules(spark, tables):
    req = spark.createDataFrame(
        [(1, 1, None, None), (2, 99, "ZZ", None), (3, 1, "", "PO-X"), (4, 1, None, "PO-Y"),
         (5, 6, "QQ", None)],
        "request_seq long, unit_id long, sn_prefix string, po_number string")
    out = lc.update_unit_meta(tables, req)
    got = {r["unit_id"]: (r["sn_prefix"], r["po_number"]) for r in out.status.collect()}
    assert got == {1: (None, "PO-Y"), 6: ("QQ", "4500000001")}
    rejects = {r["request_seq"]: r["reason"] for r in out.extra["rejects"].collect()}
    assert rejects == {1: "empty", 2: "unit_not_found"}


def test_manual_orders_serialized_all_or_nothing(spark, tables):
    req = spark.createDataFrame(
        [(1, "WEB-1", 1, ["AB0000001"]), (2, "MK-2", 1, ["AB0000001", "AB0000001"]),
         (3, "MK-3", 1, ["AB0000002"]), (4, "MK-4", 3, ["AB0000001", "CD0000006"]),
         (5, "MK-5", 3, ["CD0000006"]), (6, "MK-6", 1, ["NOSER"])],
        "request_seq long, order_id string, product_id long, serials array<string>")
    out = lc.manual_orders_serialized(tables, req, NOW)
    assert statuses(out) == {1: "order_logged", 2: "bad_serial", 3: "bad_serial",
                             4: "accepted", 5: "bad_serial", 6: "bad_serial"}
    logged = out.tables.inventory_log.filter("order_id = 'MK-4'").collect()
    assert sorted(r["sku"] for r in logged) == ["B-1", "B-1"]


def test_resolve_reviews_numbers_soft_serials(spark, tables):
    req = spark.createDataFrame(
        [(1, "WEB-5", "a-2+1tb", 7, 2), (2, "WEB-5", "a-2+1tb", 7, 1),
         (3, "WEB-6", "x+512gb", 7, 1), (4, "WEB-7", "plain", 7, 3), (5, "WEB-8", "x", 7, -1)],
        "request_seq long, order_id string, sku string, user_id long, quantity long")
    out = lc.resolve_reviews(tables, req, NOW)
    got = {r["request_seq"]: (r["status"], r["product_id"], r["first_no"], r["last_no"])
           for r in out.status.collect()}
    assert got == {1: ("resolved", 10, 1, 2), 2: ("resolved", 10, 3, 3),
                   3: ("resolved", 11, 1, 1), 4: ("resolved", None, None, None),
                   5: ("rejected", None, None, None)}
    review = out.tables.manual_review.collect()[0]
    assert review["resolved"] is True and review["resolved_by_user_id"] == 7
    serials = {r["serial_number"] for r in out.tables.inventory_log.collect()}
    assert {"SSD-SOFT-WEB-5-1", "SSD-SOFT-WEB-5-3", "SSD-SOFT-WEB-6-1"} <= serials


def test_log_sales_duplicates(spark, tables):
    req = spark.createDataFrame(
        [(1, "AB0000002", "WEB-1"), (2, "AB0000001", "MK-1"), (3, "AB0000001", "MK-1"),
         (4, "ZZ", "MK-1")], "request_seq long, serial_number string, order_id string")
    out = lc.log_sales(tables, req, NOW)
    assert statuses(out) == {1: "duplicate", 2: "logged", 3: "duplicate", 4: "not_found"}


def test_reverse_orders_counts(spark, tables):
    req = spark.createDataFrame([("WEB-1",), ("NONE",)], "order_id string")
    out = lc.reverse_orders(tables, req)
    assert {r["order_id"]: (r["deleted"], r["unsold"]) for r in out.status.collect()} == \
        {"WEB-1": (1, 1), "NONE": (0, 0)}
    assert out.tables.inventory_log.count() == 0


def test_untracked_and_unserialized_orders(spark, tables):
    req = spark.createDataFrame([(1, 10, "WEB-9", 2), (2, 10, "WEB-9", 0), (3, 1, "N-1", 4)],
                                "request_seq long, product_id long, order_id string, quantity long")
    out = lc.log_untracked_sales(tables, req, NOW)
    assert {(r["product_id"], r["order_id"]): r["quantity"] for r in out.status.collect()} == \
        {(10, "WEB-9"): 3, (1, "N-1"): 4}
    req2 = spark.createDataFrame([(5, 1, 2), (6, 1, 0)],
                                 "request_seq long, product_id long, quantity long")
    out2 = lc.manual_orders_unserialized(tables, req2, NOW)
    rows = {r["request_seq"]: r for r in out2.status.collect()}
    assert rows[5]["order_id"] == "SA-ORDER-1752260400-5" and rows[5]["log_rows"] == 2
    assert rows[6]["status"] == "rejected" and rows[6]["order_id"] is None
    assert {r["serial_number"] for r in out2.tables.inventory_log.collect()} >= \
        {"SOFTALL2-1", "SOFTALL2-2"}


def test_dispose_repair_and_catalogue(spark, tables):
    disp = spark.createDataFrame([(1, 6, 3), (2, 6, 3), (3, 1, 1)],
                                 "request_seq long, unit_id long, original_product_id long")
    assert statuses(lc.dispose_units(tables, disp, NOW)) == \
        {1: "disposed", 2: "already_disposed", 3: "disposed"}
    rep = spark.createDataFrame([(1, 6, 0), (2, 6, 1), (3, 99, None)],
                                "request_seq long, unit_id long, new_product_id long")
    got = {r["request_seq"]: (r["old_product_id"], r["product_after"], r["status"])
           for r in lc.repair_units(tables, rep, NOW).status.collect()}
    assert got == {1: (3, 3, "repaired"), 2: (3, 1, "repaired"), 3: (None, None, "unit_not_found")}
    prods = spark.createDataFrame(
        [(1, "A-1", "x", 1, "MSKU-A", 1, None), (2, "NEW-1", "new", 1, "DOESNOTEXIST", 1, None),
         (3, "NEW-2", "new2", 1, "MSKU-Q", 1, None), (4, " ", "blank", 1, "MSKU-A", 1, None),
         (5, "NEW-3", "n3", 1, "MSKU-A", 1, None), (6, "NEW-3", "n3", 1, "MSKU-A", 1, None)],
        "request_seq long, part_number string, product_name string, brand long, "
        "master_sku_id string, category_id long, ssd_id long")
    out = lc.add_products(tables, prods, NOW)
    assert statuses(out) == {1: "part_exists", 2: "inserted", 3: "master_missing",
                             4: "blank_field", 5: "inserted", 6: "part_exists"}
    assert out.tables.master_skus.filter("master_sku_id = 'MSKU-NEW-1'").count() == 1


def test_scan_intake_routes(spark, tables):
    scans = spark.createDataFrame(
        [(1, 3, "AB1111111", 4, None), (2, 5, "AB0000002", 4, False),
         (3, 5, "AB0000002", 4, True), (4, 4, "CD0000006", 4, True), (5, 3, "ab", 4, None)],
        "request_seq long, unit_id long, serial string, user_id long, confirm_return boolean")
    out = lc.scan_intake(tables, scans, NOW)
    assert statuses(out) == {1: "assigned", 2: "return_not_confirmed", 3: "returned",
                             4: "returned", 5: "too_short"}


def test_fix_missed_scans_reposts_or_records_soft_sale(spark, tables):
    req = spark.createDataFrame(
        [(1, "WEB-1", "a-1", 9, 1, ["AB0000001"], None),
         (2, "WEB-5", "a-2+1tb", 9, 2, None, 3)],
        "request_seq long, order_id string, sku string, user_id long, quantity long, "
        "serials array<string>, product_id long")
    out = lc.fix_missed_scans(tables, req, NOW)
    got = {r["request_seq"]: (r["path"], r["status"], r["logged"]) for r in out.status.collect()}
    assert got == {1: ("reposted", "resolved", 1), 2: ("soft_sale", "resolved", 0)}
    log = {(r["order_id"], r["serial_number"]) for r in out.tables.inventory_log.collect()}
    assert ("WEB-1", "AB0000001") in log and ("WEB-1", "AB0000002") not in log
    units = {r["unit_id"]: r["sold"] for r in out.tables.inventory_units.collect()}
    assert units[1] is True and units[2] is False
    soft = {(r["product_id"], r["order_id"]): r["quantity"]
            for r in out.tables.untracked_serial_sales.collect()}
    assert soft[(3, "WEB-5")] == 2
    assert out.tables.manual_review.collect()[0]["resolved"] is True


def test_half_serial_fallback_places_one_ssd_per_item(spark, tables, tmp_path):
    from serialstock.operators.sync import half_serial_fallback
    # Made-up feed documents: one 512 GB bundle order scanned once per item, one normal order.
    docs = spark.createDataFrame(
        [("WEB-20", "2025-07-11T18:00:00Z", [("AB0000001",)], [([(1, ("A-1+512GB",))],)]),
         ("WEB-21", "2025-07-11T18:00:00Z", [("AB0000001",)], [([(1, ("A-1",))],)])],
        "number string, shipped_at string, employee_notes array<struct<text:string>>, "
        "allocations array<struct<line_items:array<struct<quantity:bigint,"
        "sellable:struct<sku_code:string>>>>>")
    units = tables.inventory_units.unionByName(spark.createDataFrame(
        [(20, 11, "SS0000020", None, 3, "4500000001", None, False, False)],
        tables.inventory_units.schema))
    out = half_serial_fallback(docs, tables.with_tables(inventory_units=units),
                               "2025-07-11T19:00:00Z")
    assert [tuple(r) for r in out.collect()] == [("WEB-20", 11, 1)]


def test_selling_a_unit_leaves_others_with_its_serial(spark, tables):
    from serialstock.operators.fulfilment import mark_sold_once
    units = spark.createDataFrame(
        [(31, 11, "TW0000031", None, 3, "4500000001", None, False, False),
         (32, 11, "TW0000031", None, 3, "4500000001", None, False, False),
         (33, 11, "TW0000033", None, 3, "4500000001", None, False, False),
         (34, 11, "TW0000033", None, 3, "4500000001", None, False, False),
         (35, 11, "NOSER", None, 3, "4500000001", None, False, False)],
        tables.inventory_units.schema)
    serials = spark.createDataFrame([("TW0000033",), ("NOSER",)], "serial_number string")
    named = spark.createDataFrame([(31, "TW0000031")], "unit_id long, serial_number string")
    out = mark_sold_once(tables.with_tables(inventory_units=units), serials, named)
    assert {r["unit_id"]: r["sold"] for r in out.collect()} == {
        31: True, 32: False, 33: True, 34: True, 35: False}


def test_soft_shortfall_becomes_a_review_with_metadata(spark, tables):
    from serialstock.operators.allocation import allocate_soft
    demand = spark.createDataFrame([(1, "WEB-7", 5, 1, T0)],
                                   "demand_id long, order_id string, quantity long, _ord long, "
                                   "event_time timestamp_ntz")
    out = allocate_soft(demand, tables)
    rows = {(r["product_id"], r["quantity"]) for r in out.allocations.collect()}
    assert rows == {(10, 1), (None, 4)}
    review = out.tables.manual_review.filter("order_id = 'WEB-7'").collect()[0]
    assert review["sku"] == "SSD-1TB" and review["reason"] == "Soft allocation failed"
    assert review["metadata"] == \
        '{"ssd_id": 2, "requested": 5, "allocated": 1, "unallocated": 4}'


def test_half_serial_orders_pass_inside_a_batch_when_enabled(spark, tables):
    from serialstock.operators.sync import sync_orders
    # Made-up feed document: a 512 GB bundle order scanned once for its one item.
    docs = spark.createDataFrame(
        [("WEB-30", "2025-07-11T18:00:00Z", [("AB0000001",)], [([(1, ("A-1+512GB",))],)])],
        "number string, shipped_at string, employee_notes array<struct<text:string>>, "
        "allocations array<struct<line_items:array<struct<quantity:bigint,"
        "sellable:struct<sku_code:string>>>>>")
    units = tables.inventory_units.unionByName(spark.createDataFrame(
        [(20, 11, "SS0000020", None, 3, "4500000001", None, False, False)],
        tables.inventory_units.schema))
    t = tables.with_tables(inventory_units=units)
    off = sync_orders(docs, t, "2025-07-11T19:00:00Z")
    assert [r["status"] for r in off.statuses.collect()] == ["count_mismatch"]
    on = sync_orders(docs, t, "2025-07-11T19:00:00Z", half_serial=True)
    assert [r["status"] for r in on.statuses.collect()] == ["accepted"]
    assert {(r["product_id"], r["quantity"]) for r in on.soft.collect()} == {(11, 1)}
    soft = {(r["product_id"], r["order_id"]): r["quantity"]
            for r in on.tables.untracked_serial_sales.collect()}
    assert soft[(11, "WEB-30")] == 1
    assert on.posted.count() == 1


def test_bulk_update_pending_validates_and_counts(spark, tables):
    assert [tuple(r) for r in lc.bulk_update_pending(tables, None, "").status.collect()] == \
        [("rejected", 0)]
    assert [tuple(r) for r in lc.bulk_update_pending(tables, "A-", None).status.collect()] == \
        [("rejected", 0)]
    out = lc.bulk_update_pending(tables, "QX", "4500000077")
    assert [tuple(r) for r in out.status.collect()] == [("updated", 3)]
    placeholders = out.tables.inventory_units.filter("serial_number = 'NOSER'").collect()
    assert {(r["sn_prefix"], r["po_number"]) for r in placeholders} == {("QX", "4500000077")}


def test_master_inserts_prices_and_write_off_ids(spark, tables):
    req = spark.createDataFrame([(1, "MSKU-A", "again"), (2, "MSKU-C", "new"),
                                 (3, "MSKU-C", "again new")],
                                "request_seq long, master_sku_id string, description string")
    assert statuses(lc.add_master_skus(tables, req, NOW)) == \
        {1: "exists", 2: "inserted", 3: "duplicate"}
    prices = spark.createDataFrame([(1, 1, 5.0), (2, 1, float("nan")), (3, 3, None)],
                                   "request_seq long, product_id long, price double")
    out = lc.update_prices(tables, prices)
    assert {r["product_id"]: str(r["price"]) for r in out.status.collect()} == {1: "5.00"}
    ids = spark.createDataFrame([(1,), (99,)], "reconciled_id long")
    assert statuses(lc.resolve_reconciled(tables, ids), "reconciled_id") == \
        {1: "resolved", 99: "not_found"}


def test_refused_missed_scan_repairs_leave_log_and_reviews_alone(spark, tables):
    req = spark.createDataFrame(
        [(1, "WEB-1", "a-1", 9, 1, ["ZZ-UNKNOWN"], None), (2, "WEB-1", "a-1", 9, 3, ["AB0000001"], None),
         (3, "WEB-5", "a-2+1tb", 9, 2, None, None)],
        "request_seq long, order_id string, sku string, user_id long, quantity long, "
        "serials array<string>, product_id long")
    out = lc.fix_missed_scans(tables, req, NOW)
    assert {r["request_seq"]: r["status"] for r in out.status.collect()} == {
        1: "bad_serial", 2: "bad_quantity", 3: "product_missing"}
    for name in ("inventory_log", "manual_review"):
        columns = tables[name].columns
        assert (sorted(out.tables[name].select(columns).collect(), key=repr)
                == sorted(tables[name].collect(), key=repr))


def assert_stored(frame, capsys):
    """The rows are read back from where they were stored, not worked out again by each user."""
    frame.explain()
    plan = capsys.readouterr().out
    assert "ExistingRDD" in plan and "Join" not in plan


def test_decided_sales_are_stored(spark, tables, capsys):
    req = spark.createDataFrame([(1, "AB0000001", "WEB-7")],
                                "request_seq long, serial_number string, order_id string")
    assert_stored(lc.mark_sold(tables, req).status, capsys)
    assert_stored(lc.log_sales(tables, req, NOW).status, capsys)


def test_posted_sales_are_stored(spark, tables, capsys):
    accepted = spark.createDataFrame(
        [(1, "WEB-7", 1, ["AB0000001"], [("A-1", 1)], T0, 0)],
        "_ord long, number string, n_serials long, serials array<string>, "
        "lines array<struct<sku_code: string, expected: long>>, shipped_local timestamp_ntz, "
        "_slot_start long")
    posted, _ = fulfilment.post_sales(accepted, tables)
    assert_stored(posted, capsys)
    assert [r.serial_number for r in posted.collect()] == ["AB0000001"]


def test_decided_scans_are_stored(spark, tables, capsys):
    scans = spark.createDataFrame([(1, 3, "AB0000009", 3, False)], "request_seq long, unit_id long, "
                                  "serial string, user_id long, confirm_return boolean")
    assert_stored(lc.scan_intake(tables, scans, NOW).status, capsys)


def test_decided_returns_are_stored(spark, tables, capsys):
    req = spark.createDataFrame([(1, "AB0000002", 5)], "request_seq long, serial string, unit_id long")
    assert_stored(lc.process_returns(tables, req, NOW).status, capsys)


def test_decided_manual_orders_are_stored(spark, tables, capsys):
    req = spark.createDataFrame([(1, "MAN-1", 1, ["AB0000001"])], "request_seq long, order_id string, "
                                "product_id long, serials array<string>")
    assert_stored(lc.manual_orders_serialized(tables, req, NOW).status, capsys)
