"""Ready-made report and look-up jobs: ``job(spark, root, **params) -> DataFrame``.

``root`` is the folder holding one Parquet file or folder per stock table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from serialstock.operators import audit, lookups, planning, stock
from serialstock.plans import defaults
from serialstock.sources.tables import load_report, load_tables


def stock_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_on_hand(load_tables(spark, root))


def master_sku_stock(spark: SparkSession, root: str) -> DataFrame:
    return stock.master_sku_stock(load_tables(spark, root))


def sku_breakdown(spark: SparkSession, root: str, master_sku_id: str | None = None) -> DataFrame:
    return stock.sku_breakdown(load_tables(spark, root), master_sku_id)


def component_availability(spark: SparkSession, root: str, ssd_id: int = 2) -> DataFrame:
    return stock.component_availability(load_tables(spark, root), ssd_id)


def monthly_report(spark: SparkSession, root: str,
                   cutoff: datetime = defaults.REPORT_CUTOFF) -> DataFrame:
    return stock.monthly_report(load_tables(spark, root), cutoff)


def product_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    return stock.product_stock_summary(load_tables(spark, root))


def master_sku_summary(spark: SparkSession, root: str) -> DataFrame:
    return stock.master_sku_summary(load_tables(spark, root))


def review_log_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.review_log_audit(load_tables(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.integrity_audit(load_tables(spark, root))


def load_summary(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Rows read and NOT NULL violations per stock table."""
    return load_report(load_tables(spark, root, fmt))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return lookups.product_catalog(load_tables(spark, root))


def dimension_list(spark: SparkSession, root: str) -> DataFrame:
    return lookups.dimension_list(load_tables(spark, root))


def search_products(spark: SparkSession, root: str,
                    text: str = defaults.PRODUCT_SEARCH) -> DataFrame:
    return lookups.search_products(load_tables(spark, root), text)


def search_master_skus(spark: SparkSession, root: str,
                       text: str = defaults.MASTER_SEARCH) -> DataFrame:
    return lookups.search_master_skus(load_tables(spark, root), text)


def pending_serial_units(spark: SparkSession, root: str) -> DataFrame:
    return lookups.pending_serial_units(load_tables(spark, root))


def damaged_units(spark: SparkSession, root: str) -> DataFrame:
    return lookups.damaged_units(load_tables(spark, root))


def open_reconciliations(spark: SparkSession, root: str) -> DataFrame:
    return lookups.open_reconciliations(load_tables(spark, root))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    return lookups.review_queue(load_tables(spark, root), resolved=False)


def recent_log(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return lookups.recent_log(load_tables(spark, root), n)


def shipped_orders(spark: SparkSession, root: str, now: datetime = defaults.DASHBOARD_NOW,
                   days: int = 7, n: int = 100) -> DataFrame:
    return lookups.shipped_orders(load_tables(spark, root), now, days, n)


def po_details(spark: SparkSession, root: str, po_number: str | None = None) -> DataFrame:
    return lookups.po_details(load_tables(spark, root), po_number)


def unit_details(spark: SparkSession, root: str) -> DataFrame:
    """Look up every serial the sales log mentions."""
    t = load_tables(spark, root)
    return lookups.unit_details(t, lookups.logged_serials(t))


def lookup(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the written-off serials and returned POs as insight search terms."""
    t = load_tables(spark, root)
    return lookups.lookup(t, lookups.insight_terms(t))


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    return lookups.product_summary(load_tables(spark, root))


def serial_summary(spark: SparkSession, root: str) -> DataFrame:
    return lookups.serial_summary(load_tables(spark, root))


def serial_history(spark: SparkSession, root: str) -> DataFrame:
    return lookups.serial_history(load_tables(spark, root))


def stock_aging(spark: SparkSession, root: str,
                as_of: datetime = defaults.DASHBOARD_NOW) -> DataFrame:
    return stock.stock_aging(load_tables(spark, root), as_of)


def sales_velocity(spark: SparkSession, root: str) -> DataFrame:
    return stock.sales_velocity(load_tables(spark, root))


def reorder_plan(spark: SparkSession, root: str,
                 as_of: datetime = defaults.DASHBOARD_NOW) -> DataFrame:
    return planning.reorder_plan(load_tables(spark, root), as_of)


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    return planning.stock_history(load_tables(spark, root))


def sold_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    return planning.sold_flag_audit(load_tables(spark, root))


def delivery_quality(spark: SparkSession, root: str) -> DataFrame:
    return planning.delivery_quality(load_tables(spark, root))


def demand_forecast(spark: SparkSession, root: str,
                    as_of: datetime = defaults.FORECAST_FROM) -> DataFrame:
    return planning.demand_forecast(load_tables(spark, root), as_of)
