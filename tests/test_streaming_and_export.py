"""Stream jobs (restart, replay, re-delivery) and the CSV sinks."""

import collections
import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from serialstock.functions.lineage import cut_lineage
from serialstock.operators import stock
from serialstock.operators.lifecycle import scan_intake
from serialstock.plans import exports
from serialstock.plans import fulfilment as jobs
from serialstock.sources.export import export_report_csv, snapshot_folder
from serialstock.sources.tables import load_tables
from serialstock.streaming import order_sync_stream, scan_intake_stream, shipped_orders_stream
from serialstock.streaming.state import STORED, BatchState
from serialstock.operators import lookups


def landing(tmp_path, small, name, copies=1):
    folder = tmp_path / name
    folder.mkdir()
    for i in range(copies):
        shutil.copy(os.path.join(small, f"{name}.parquet"), folder / f"part-{i}.parquet")
    return str(folder)


def status_counter(df):
    return collections.Counter((r["number"], r["status"]) for r in df.collect())


def test_stream_equals_batch_and_restart_changes_nothing(spark, small, tmp_path):
    source = landing(tmp_path, small, "order_feed")
    state = str(tmp_path / "state")
    first = order_sync_stream.run_order_sync_stream(spark, small, f"{source}/*.parquet", state)
    batch = jobs.order_sync(spark, small, out=str(tmp_path / "batch"))
    assert status_counter(first) == status_counter(batch)
    again = order_sync_stream.run_order_sync_stream(spark, small, f"{source}/*.parquet", state)
    assert status_counter(again) == status_counter(first)


def test_redelivered_documents_are_already_processed_or_retried(spark, small, tmp_path):
    source = landing(tmp_path, small, "order_feed")
    state = str(tmp_path / "state")
    first = order_sync_stream.run_order_sync_stream(spark, small, f"{source}/*.parquet", state)
    shutil.copy(os.path.join(small, "order_feed.parquet"), os.path.join(source, "again.parquet"))
    both = order_sync_stream.run_order_sync_stream(spark, small, f"{source}/*.parquet", state)
    accepted = {r["number"] for r in first.filter("status = 'accepted' AND n_serials > 0")
                .collect()}
    second = both.exceptAll(first)
    assert second.count() == first.count()
    for row in second.filter(F.col("number").isin(list(accepted))).collect():
        assert row["status"] == "already_processed"


def test_replayed_batch_rewrites_only_its_own_output(spark, small, tmp_path):
    source = landing(tmp_path, small, "order_feed")
    state_root = str(tmp_path / "state")
    query, state = order_sync_stream.start_order_sync_stream(
        spark, small, f"{source}/*.parquet", state_root, "2025-07-11T19:00:00Z",
        {"availableNow": True})
    query.awaitTermination()
    before = status_counter(state.outputs())
    os.remove(os.path.join(state_root, "commits", "0"))
    batch = spark.read.parquet(os.path.join(source, "part-0.parquet"))
    from serialstock.operators.sync import sync_orders
    start = state.tables_before(0)
    result = sync_orders(batch, start, "2025-07-11T19:00:00Z")
    state.write_batch(0, start, result.tables, result.statuses)
    assert status_counter(state.outputs()) == before


@pytest.mark.parametrize("fold_after", [100, 1])
def test_scan_batches_store_changed_units_and_leave_the_same_tables(spark, small, tmp_path, fold_after):
    state = BatchState(spark, small, str(tmp_path), scan_intake_stream.CHANGED,
                       scan_intake_stream.APPENDED, fold_after)
    at = datetime(2025, 7, 11, 12)
    known = spark.read.parquet(f"{small}/inventory_units.parquet").filter("serial_number <> 'NOSER'")
    waiting = spark.read.parquet(f"{small}/inventory_units.parquet").filter("serial_number = 'NOSER'")
    # Returns made up for the test: units come back onto a placeholder of their own product.
    returns = (known.select("product_id", F.col("serial_number").alias("serial")).dropDuplicates(["product_id"])
               .join(waiting.groupBy("product_id").agg(F.max("unit_id").alias("unit_id")), "product_id")
               .select((F.col("unit_id") + 10**6).alias("request_seq"), "unit_id", "serial",
                       F.lit(1).cast("long").alias("user_id"), F.lit(True).alias("confirm_return")))
    scans = spark.read.parquet(f"{small}/unit_scans.parquet")
    parts = [scans.filter("request_seq % 2 = 0").limit(20), returns, scans.filter("request_seq % 2 = 1")]
    plain = load_tables(spark, small)
    for batch_id, part in enumerate(parts):
        part = cut_lineage(part)
        before = state.tables_before(batch_id)
        outcome = scan_intake(before, part, at)
        state.write_batch(batch_id, before, outcome.tables, outcome.status)
        expected = scan_intake(plain, part, at)
        plain = expected.tables.with_tables(**{name: cut_lineage(expected.tables[name]) for name in (
            "inventory_units", "unit_returns")})
    after = state.tables_before(len(parts)).inventory_units.drop(STORED)
    assert after.count() < spark.read.parquet(f"{small}/inventory_units.parquet").count()
    assert after.exceptAll(plain.inventory_units).isEmpty()
    assert plain.inventory_units.exceptAll(after).isEmpty()
    first = spark.read.parquet(f"{state.tables_dir(0)}/inventory_units")
    assert 0 < first.count() <= 20
    assert (tmp_path / "whole").exists() == (fold_after == 1)


def test_batch_keeps_the_time_of_its_first_try(spark, small, tmp_path):
    state = BatchState(spark, small, str(tmp_path), ())
    first = state.batch_time(0)
    assert state.batch_time(1) > first
    assert BatchState(spark, small, str(tmp_path), ()).batch_time(0) == first
    (tmp_path / "times" / "2").touch()  # a try that was lost while writing
    assert state.batch_time(2) == state.batch_time(2) > first


def test_shipped_orders_stream_matches_batch_summary(spark, small, tmp_path):
    source = landing(tmp_path, small, "inventory_log")
    out = str(tmp_path / "summary")
    got = shipped_orders_stream.run_shipped_orders_stream(spark, small, f"{source}/*.parquet",
                                                          out)
    want = lookups.summarize_orders(load_tables(spark, small).inventory_log)
    assert sorted(got.collect()) == sorted(want.collect())
    restarted = shipped_orders_stream.run_shipped_orders_stream(
        spark, small, f"{source}/*.parquet", out)
    assert sorted(restarted.collect()) == sorted(want.collect())


def test_report_csv_round_trip_with_awkward_text(spark, tmp_path):
    # Made-up report rows whose text needs quoting.
    rows = [("B", 'say "hi", ok', 1, 2, 3, 4, 5, 6, 7), ("A ", "line\nbreak", 0, 0, 0, 0, 0, 0, 0),
            ("C", None, 1, 1, 1, 1, 1, 1, 1), ("D", "", 1, 1, 1, 1, 1, 1, 1)]
    report = spark.createDataFrame(rows, ", ".join(
        [f"{c} string" for c in stock.MONTHLY_REPORT_COLUMNS[:2]]
        + [f"{c} bigint" for c in stock.MONTHLY_REPORT_COLUMNS[2:]]))
    back = export_report_csv(report, str(tmp_path / "report"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    files = [f for f in os.listdir(tmp_path / "report") if f.endswith(".csv")]
    assert len(files) == 1
    text = open(tmp_path / "report" / files[0]).read()
    assert text.startswith(",".join(stock.MONTHLY_REPORT_COLUMNS))
    assert text.index("\nA ,") < text.index("\nB,")


def test_snapshot_month_end_keeps_only_that_month(spark, small, tmp_path):
    out = exports.daily_snapshot(spark, small, datetime(2025, 6, 30, 16, 0), str(tmp_path))
    rows = {r["table_name"]: (r["folder"], r["rows"]) for r in out.collect()}
    log = load_tables(spark, small).inventory_log
    june = log.filter((F.col("event_time") >= F.lit("2025-06-01").cast("timestamp_ntz"))
                      & (F.col("event_time") < F.lit("2025-07-01").cast("timestamp_ntz")))
    assert rows["inventory_log"] == ("monthly/2025-06", june.count())
    assert rows["inventory_units"][1] == load_tables(spark, small).inventory_units.count()
    assert snapshot_folder(datetime(2025, 6, 29, 16, 0)) == "2025-06-29"
