"""Typed loading from Parquet, CSV and JSON; defaults for absent columns; feed JSON reading."""

import json
import os
import shutil

from pyspark.sql import functions as F

from serialstock.plans import fulfilment as jobs
from serialstock.plans import intake
from serialstock.sources.csv_format import CSV_OPTIONS
from serialstock.sources.feed import read_order_feed, split_usable, with_ship_times
from serialstock.sources.schemas import TABLE_SCHEMAS
from serialstock.sources.tables import load_report, load_tables
from serialstock.streaming import scan_intake_stream


def test_csv_and_json_load_like_parquet(spark, small, tmp_path):
    base = load_tables(spark, small)
    for name in ("products", "manual_review", "inventory_log"):
        base[name].write.options(**CSV_OPTIONS).csv(str(tmp_path / "csv" / name))
        base[name].write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(
            str(tmp_path / "json" / name))
    for fmt in ("csv", "json"):
        t = load_tables(spark, str(tmp_path / fmt), fmt)
        for name in ("products", "manual_review", "inventory_log"):
            assert t[name].schema == TABLE_SCHEMAS[name]
            assert sorted(t[name].collect()) == sorted(base[name].collect())


def test_absent_columns_take_defaults(spark, small, tmp_path):
    units = load_tables(spark, small).inventory_units.drop("po_number", "sn_prefix")
    units.write.parquet(str(tmp_path / "inventory_units.parquet"))
    t = load_tables(spark, str(tmp_path))
    row = t.inventory_units.select("po_number", "sn_prefix").distinct().collect()
    assert [tuple(r) for r in row] == [("UNKNOWN", None)]
    assert t.repairs.count() == 0 and t.ssds.count() == 2


def test_load_report_counts_not_null_breaks(spark, tmp_path):
    # Made-up brand rows, one with a missing name.
    spark.createDataFrame([(1, "A"), (2, None)], TABLE_SCHEMAS["brands"]) \
        .write.parquet(str(tmp_path / "brands.parquet"))
    report = load_report(load_tables(spark, str(tmp_path)), ["brands"]).collect()
    assert [tuple(r) for r in report] == [("brands", 2, 1)]


def test_feed_json_keeps_unusable_documents_aside(spark, tmp_path):
    # Made-up feed documents: one good, one without a ship time, one corrupt line.
    docs = [{"number": "WEB-1", "shipped_at": "2025-07-11T18:00:00Z",
             "employee_notes": [{"text": " SN001 "}],
             "allocations": [{"line_items": [{"quantity": 1, "sellable": {"sku_code": "A-1"}}]}]},
            {"number": "WEB-2", "shipped_at": None, "employee_notes": None, "allocations": None}]
    path = tmp_path / "feed.json"
    path.write_text("\n".join(json.dumps(d) for d in docs) + "\n{not json\n")
    feed = read_order_feed(spark, str(path), "json")
    usable, aside = split_usable(feed)
    assert [r["number"] for r in usable.collect()] == ["WEB-1"]
    assert aside.count() == 2
    assert usable.select(F.col("shipped_local").cast("string")).first()[0] == \
        "2025-07-11 11:00:00"


def test_scan_stream_equals_batch_and_restarts(spark, small, tmp_path):
    folder = tmp_path / "scans"
    folder.mkdir()
    shutil.copyfile(os.path.join(small, "unit_scans.parquet"), folder / "part-0.parquet")
    state = str(tmp_path / "state")
    first = scan_intake_stream.run_scan_intake_stream(spark, small, f"{folder}/*.parquet", state)
    batch = intake.scan_intake(spark, small, out=str(tmp_path / "batch"))
    assert sorted(first.collect()) == sorted(batch.collect())
    again = scan_intake_stream.run_scan_intake_stream(spark, small, f"{folder}/*.parquet", state)
    assert sorted(again.collect()) == sorted(first.collect())


def test_orc_loads_like_parquet(spark, small, tmp_path):
    base = load_tables(spark, small)
    base.products.write.orc(str(tmp_path / "products"))
    t = load_tables(spark, str(tmp_path), "orc")
    assert sorted(t.products.collect()) == sorted(base.products.collect())


def test_files_of_a_folder_may_differ_in_columns(spark, tmp_path):
    folder = str(tmp_path / "products")
    spark.createDataFrame([(1, "a")], "product_id long, part_number string").write.parquet(folder)
    spark.createDataFrame([(2, "b", 2)], "product_id long, part_number string, ssd_id int") \
        .write.mode("append").parquet(folder)
    rows = load_tables(spark, str(tmp_path)).products.collect()
    assert {(r["product_id"], r["ssd_id"]) for r in rows} == {(1, None), (2, 2)}


def test_ship_times_need_date_time_and_zone(spark):
    texts = ["12:30", "T12:30", "2025", "2025-07-11", "2025-07-11T18:00:00", "", None,
             "2025-07-11T18:00:00Z", "2025-07-11T11:00:00.250-07:00", "2025-07-11 18:00:00+00:00"]
    feed = spark.createDataFrame([(t,) for t in texts], "shipped_at string")
    usable = {r["shipped_at"] for r in with_ship_times(feed).filter("usable").collect()}
    assert usable == set(texts[7:])


def test_files_of_several_releases_read_as_one_table(spark, tmp_path):
    path = str(tmp_path / "inventory_units")
    spark.createDataFrame([(1, 7, "A")], "unit_id int, product_id int, serial_number string").write.parquet(path)
    spark.createDataFrame([(2**40, 8, None), (3, 9, "P")], "unit_id long, product_id long, po_number string"
                          ).write.mode("append").parquet(path)
    units = load_tables(spark, str(tmp_path)).inventory_units
    assert units.schema == TABLE_SCHEMAS["inventory_units"]
    assert {tuple(row) for row in units.select("unit_id", "product_id", "serial_number", "po_number").collect()
            } == {(1, 7, "A", "UNKNOWN"), (2**40, 8, None, None), (3, 9, None, "P")}


def test_unreadable_feed_lines_keep_their_text(spark, tmp_path):
    # Feed lines made up for the test, the second and third deliberately broken.
    lines = ['{"number": "A\\n1", "shipped_at": "2025-07-11T18:00:00Z"}', 'number=7', '{"number": "B", ', ""]
    (tmp_path / "feed.json").write_text("\n".join(lines))
    rows = read_order_feed(spark, str(tmp_path / "feed.json"), "json").collect()
    assert {(r["number"], r["usable"], r["broken_text"]) for r in rows} == {
        ("A\n1", True, None), (None, False, lines[1]), (None, False, lines[2])}
    landed = jobs.land_order_json(spark.read.text(str(tmp_path / "feed.json")).filter("value <> ''"),
                                  str(tmp_path / "out"))
    assert sorted((r["broken_text"] or "", r["n_lines"]) for r in landed.collect()) == [
        ("", 0), (lines[1], None), (lines[2], None)]
