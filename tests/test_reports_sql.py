"""Reports and listings against their reference SQL, run by DuckDB on the same files."""

import pytest

from helpers import duck, duck_rows, spark_rows
from serialstock.operators import audit, fulfilment, lookups, planning, stock
from serialstock.plans import exports, reports
from serialstock.plans import fulfilment as feed_jobs
from serialstock.sources.tables import LOAD_TABLES_SQL

CASES = {
    "stock_on_hand": (reports.stock_on_hand, stock.STOCK_ON_HAND_SQL),
    "sku_breakdown": (reports.sku_breakdown, stock.SKU_BREAKDOWN_SQL),
    "component_availability": (reports.component_availability, stock.COMPONENT_AVAILABILITY_SQL),
    "monthly_report": (reports.monthly_report, stock.MONTHLY_REPORT_SQL),
    "product_stock_summary": (reports.product_stock_summary, stock.PRODUCT_STOCK_SUMMARY_SQL),
    "master_sku_summary": (reports.master_sku_summary, stock.MASTER_SKU_SUMMARY_SQL),
    "review_log_audit": (reports.review_log_audit, audit.REVIEW_LOG_AUDIT_SQL),
    "product_catalog": (reports.product_catalog, lookups.PRODUCT_CATALOG_SQL),
    "dimension_list": (reports.dimension_list, lookups.DIMENSION_LIST_SQL),
    "pending_serial_units": (reports.pending_serial_units, lookups.PENDING_SERIAL_UNITS_SQL),
    "damaged_units": (reports.damaged_units, lookups.DAMAGED_UNITS_SQL),
    "open_reconciliations": (reports.open_reconciliations, lookups.OPEN_RECONCILIATIONS_SQL),
    "review_queue": (reports.review_queue, lookups.REVIEW_QUEUE_SQL),
    "recent_log": (reports.recent_log, lookups.RECENT_LOG_SQL),
    "shipped_orders": (reports.shipped_orders, lookups.SHIPPED_ORDERS_SQL),
    "po_details": (reports.po_details, lookups.PO_DETAILS_SQL),
    "unit_details": (reports.unit_details, lookups.UNIT_DETAILS_SQL),
    "product_summary": (reports.product_summary, lookups.PRODUCT_SUMMARY_SQL),
    "serial_summary": (reports.serial_summary, lookups.SERIAL_SUMMARY_SQL),
    "serial_history": (reports.serial_history, lookups.SERIAL_HISTORY_SQL),
    "monthly_report_export": (exports.monthly_report_export, stock.MONTHLY_REPORT_SQL),
    "stock_aging": (reports.stock_aging, stock.STOCK_AGING_SQL),
    "sales_velocity": (reports.sales_velocity, stock.SALES_VELOCITY_SQL),
    "lookup": (reports.lookup, lookups.LOOKUP_SQL),
    "search_products": (reports.search_products, lookups.SEARCH_PRODUCTS_SQL),
    "search_master_skus": (reports.search_master_skus, lookups.SEARCH_MASTER_SKUS_SQL),
    "integrity_audit": (reports.integrity_audit, audit.INTEGRITY_AUDIT_SQL),
    "load_tables": (reports.load_summary, LOAD_TABLES_SQL),
    "read_order_feed": (feed_jobs.read_feed, fulfilment.READ_ORDER_FEED_SQL),
    "select_shipped": (feed_jobs.select_shipped, fulfilment.SELECT_SHIPPED_SQL),
    "skip_processed": (feed_jobs.skip_processed, fulfilment.SKIP_PROCESSED_SQL),
    "check_serial_counts": (feed_jobs.check_serial_counts, fulfilment.CHECK_SERIAL_COUNTS_SQL),
    "flag_return_orders": (feed_jobs.flag_return_orders, fulfilment.FLAG_RETURN_ORDERS_SQL),
    "component_demand": (feed_jobs.component_demand, fulfilment.COMPONENT_DEMAND_SQL),
    "reorder_plan": (reports.reorder_plan, planning.REORDER_PLAN_SQL),
    "stock_history": (reports.stock_history, planning.STOCK_HISTORY_SQL),
    "serial_corrections": (feed_jobs.serial_corrections, planning.SERIAL_CORRECTIONS_SQL),
    "delivery_quality": (reports.delivery_quality, planning.DELIVERY_QUALITY_SQL),
    "sold_flag_audit": (reports.sold_flag_audit, planning.SOLD_FLAG_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_reference_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = duck_rows(duck(folder), sql)
    assert df.columns == cols
    assert spark_rows(df) == expected


def test_similar_texts_joins_their_forms_by_sorting(spark, capsys):
    """However small Spark guesses the texts' shortened forms to be, they aren't broadcast."""
    # Serials made up for this test.
    left = spark.createDataFrame([("ab12cd",), ("zzzzzz",), ("q",)], "a string")
    right = spark.createDataFrame([("ab12cd",), ("b12cde",), ("ab1cdxy",), ("xa12cdy",), ("ab12",)], "b string")
    pairs = planning.similar_texts(left, right)
    pairs.explain()
    assert "SortMergeJoin [form" in capsys.readouterr().out
    assert sorted(map(tuple, pairs.collect())) == [
        ("ab12cd", "ab12", 2), ("ab12cd", "ab12cd", 0), ("ab12cd", "b12cde", 2)]
