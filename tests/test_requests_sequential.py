"""Scanner and manual-order batches against one-request-at-a-time models over the same files."""

import collections
from datetime import datetime

import duckdb
import pytest

import sequential_model as m
from serialstock.plans import fulfilment as feed_jobs
from serialstock.plans import intake
from serialstock.operators import lifecycle
from serialstock.operators.fulfilment import prepare_feed
from serialstock.sources.feed import read_order_feed
from serialstock.sources.tables import load_tables
from pyspark.sql import Window
from pyspark.sql import functions as F

NOW = datetime(2025, 7, 11, 12, 0, 0)


def units(folder):
    return duckdb.connect().execute(
        f"SELECT unit_id, product_id, serial_number, sn_prefix, sold "
        f"FROM '{folder}/inventory_units.parquet'").fetchall()


def scans(folder):
    return duckdb.connect().execute(
        f"SELECT request_seq, unit_id, serial, user_id, confirm_return "
        f"FROM '{folder}/unit_scans.parquet' ORDER BY request_seq").fetchall()


def masters(folder):
    return dict(duckdb.connect().execute(
        f"SELECT product_id, master_sku_id FROM '{folder}/products.parquet'").fetchall())


def model_scan_intake(folder, mode):
    rows = units(folder)
    serials = {r[2] for r in rows}
    holder = {}
    for uid, pid, serial, _, _ in sorted(rows):
        if serial != "NOSER":
            holder.setdefault(serial, (uid, pid))
    by_id = {r[0]: r for r in rows}
    master = masters(folder)
    used_units, used_serials, out = set(), set(), {}
    for seq, uid, serial, _, confirm in scans(folder):
        s = serial.strip()
        known = s in holder
        unit = by_id.get(uid)
        if mode == "returns" and confirm is not True:
            continue
        if mode in ("assign", "intake") and len(s) <= 4:
            status = "too_short"
        elif mode == "assign" and s in serials:
            status = "serial_exists"
        elif mode == "returns" or (mode == "intake" and known):
            if mode == "intake" and confirm is not True:
                status = "return_not_confirmed"
            elif not known:
                status = "serial_not_found"
            elif unit is None or unit[2] != "NOSER":
                status = "placeholder_not_found" if mode == "returns" else "return_rejected"
            elif master.get(holder[s][1]) != master.get(unit[1]):
                status = "master_mismatch" if mode == "returns" else "return_rejected"
            elif uid in used_units or s in used_serials:
                status = "conflict_in_batch"
            else:
                status = "returned"
        elif unit is None:
            status = "unit_not_found"
        elif unit[3] and not s.upper().startswith(unit[3].upper()):
            status = "prefix_mismatch"
        elif uid in used_units or s in used_serials:
            status = "conflict_in_batch"
        else:
            status = "assigned"
        if status in ("assigned", "returned"):
            used_units.add(uid)
            used_serials.add(s)
        out[seq] = status
    return out


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_scan_intake_matches_model(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    got = {r["request_seq"]: r["status"]
           for r in intake.scan_intake(spark, folder, out=str(tmp_path)).collect()}
    assert got == model_scan_intake(folder, "intake")


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_assign_serials_matches_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {r["request_seq"]: r["status"] for r in intake.assign_serials(spark, folder).collect()}
    assert got == model_scan_intake(folder, "assign")


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_process_returns_matches_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {r["request_seq"]: r["status"] for r in intake.process_returns(spark, folder).collect()}
    assert got == model_scan_intake(folder, "returns")


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_manual_orders_serialized_matches_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    t = load_tables(spark, folder)
    docs = prepare_feed(read_order_feed(spark, f"{folder}/order_feed.parquet"), t.rules)
    req = (docs.filter(F.size("serials") > 0).groupBy(F.col("number").alias("order_id"))
           .agg(F.min_by("serials", F.array_join("serials", ",")).alias("serials"))
           .withColumn("product_id", F.lit(1).cast("bigint")))
    req = req.withColumn("request_seq",
                         F.dense_rank().over(Window.orderBy("order_id")).cast("bigint"))
    got = {r["request_seq"]: r["status"]
           for r in lifecycle.manual_orders_serialized(t, req, NOW).status.collect()}
    held = {}
    for _, _, serial, _, sold in units(folder):
        if serial != "NOSER":
            held[serial] = held.get(serial, False) or sold is True
    logged = {r[0] for r in duckdb.connect().execute(
        f"SELECT DISTINCT order_id FROM '{folder}/inventory_log.parquet'").fetchall()}
    taken, want = set(), {}
    for r in sorted(req.collect(), key=lambda r: r["request_seq"]):
        s = r["serials"]
        if r["order_id"] in logged:
            status = "order_logged"
        elif len(set(s)) != len(s) or any(x not in held or held[x] or x in taken for x in s):
            status = "bad_serial"
        else:
            status = "accepted"
            taken |= set(s)
            logged.add(r["order_id"])
        want[r["request_seq"]] = status
    assert got == want


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_feed_stages_match_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    feed = duckdb.connect().execute(
        f"SELECT number, employee_notes, allocations FROM '{folder}/order_feed.parquet'").fetchall()
    want_serials, want_lines, want_dealt = collections.Counter(), collections.Counter(), \
        collections.Counter()
    for number, notes, allocations in feed:
        serials, lines = m.shape(notes, allocations)
        for i, s in enumerate(serials, 1):
            want_serials[(number, i, s)] += 1
        for k, (sku, qty, expected) in enumerate(lines, 1):
            want_lines[(number, k, sku, qty, expected)] += 1
        if not any(line[0] is None for line in lines) and \
                len(serials) == sum(line[2] for line in lines):
            pos = 0
            for k, (sku, _, expected) in enumerate(lines, 1):
                for _ in range(max(expected, 0)):
                    want_dealt[(number, k, sku, pos + 1, serials[pos])] += 1
                    pos += 1
    got_serials = collections.Counter(tuple(r) for r in
                                      feed_jobs.extract_serials(spark, folder).collect())
    got_lines = collections.Counter(
        (r["number"], r["line_no"], r["sku_code"], r["quantity"], r["expected"])
        for r in feed_jobs.expand_order_lines(spark, folder).collect())
    got_dealt = collections.Counter(tuple(r) for r in
                                    feed_jobs.match_serials_to_lines(spark, folder).collect())
    assert got_serials == want_serials
    assert got_lines == want_lines
    assert got_dealt == want_dealt
