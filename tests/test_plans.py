"""Physical plans: no Python evaluation, no cartesian products, pruned and filtered scans."""

import contextlib
import io

import pytest

from serialstock.operators import fulfilment as stages
from serialstock.operators import lifecycle
from serialstock.operators.sync import sync_orders
from serialstock.plans import defaults, fulfilment, intake, reports
from serialstock.sources.feed import read_order_feed
from serialstock.sources.tables import load_tables
from serialstock.streaming.state import BatchState

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")

JOBS = {
    "stock_on_hand": reports.stock_on_hand,
    "monthly_report": reports.monthly_report,
    "sku_breakdown": reports.sku_breakdown,
    "po_details": reports.po_details,
    "serial_history": reports.serial_history,
    "review_log_audit": reports.review_log_audit,
    "integrity_audit": reports.integrity_audit,
    "unit_details": reports.unit_details,
    "lookup": reports.lookup,
    "component_demand": fulfilment.component_demand,
    "extract_serials": fulfilment.extract_serials,
    "match_serials_to_lines": fulfilment.match_serials_to_lines,
}


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian_operators(spark, small, name):
    text = plan_text(JOBS[name](spark, small))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_unit_scan_is_pruned_and_filtered(spark, small):
    text = plan_text(reports.stock_on_hand(spark, small))
    scans = [block for block in text.split("\n\n") if "inventory_units" in block
             and "ReadSchema" in block]
    assert scans
    for block in scans:
        schema = block[block.index("ReadSchema"):].splitlines()[0]
        assert "po_number" not in schema and "serial_assigned_at" not in schema
        assert "PushedFilters" in block and "sold" in block[block.index("PushedFilters"):]


def test_monthly_report_pushes_period_filter_to_log_scan(spark, small):
    text = plan_text(reports.monthly_report(spark, small))
    log_scans = [block for block in text.split("\n\n") if "inventory_log" in block
                 and "PushedFilters" in block]
    assert any("event_time" in b[b.index("PushedFilters"):].splitlines()[0] for b in log_scans)


def test_order_statuses_read_the_numbered_documents_from_storage(spark, small):
    feed = read_order_feed(spark, f"{small}/order_feed.parquet")
    text = plan_text(stages.order_statuses(feed, load_tables(spark, small), defaults.AS_OF))
    assert "Window" not in text


def test_order_sync_moves_the_unit_table_once(spark, small):
    feed = read_order_feed(spark, f"{small}/order_feed.parquet")
    result = sync_orders(feed, load_tables(spark, small), defaults.AS_OF)
    assert not result.fifo.isEmpty()
    text = plan_text(result.tables.inventory_units)
    # One scan for units with a real serial and one for the placeholders, which aren't moved.
    assert text.count("inventory_units.parquet") == 2


def test_scan_stream_stores_changes_without_reading_the_other_units(spark, small, tmp_path):
    state = BatchState(spark, small, str(tmp_path), ("inventory_units",), ("unit_returns",))
    done = lifecycle.scan_intake(state.tables_before(0), intake.read_scans(spark, small),
                                 defaults.BATCH_TIME)
    changes = state._changes(done.tables, "inventory_units", 0)
    assert not changes.isEmpty()
    assert "inventory_units.parquet" not in plan_text(changes)


def test_unit_patches_do_not_sort_the_unit_table(spark, small):
    t = load_tables(spark, small)
    requests = t.unit_returns.selectExpr("return_id AS request_seq", "original_unit_id AS unit_id",
                                         "sn_prefix", "po_number")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(lifecycle.update_unit_meta(t, requests).tables.inventory_units)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" in text
