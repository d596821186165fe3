"""Declared schemas of the stock tables, the order feed and request tables.

Schemas are fixed here and never inferred from data. ``NOT_NULL`` lists the
columns the stock schema declares NOT NULL; Parquet does not enforce them, so
``integrity_audit`` and ``load_report`` check them.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
STR = T.StringType()
LONG = T.LongType()
BOOL = T.BooleanType()
PRICE = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "brands": _schema(("brand_id", LONG), ("brand_name", STR)),
    "categories": _schema(("category_id", LONG), ("name", STR)),
    "master_skus": _schema(("master_sku_id", STR), ("description", STR), ("created_at", TS)),
    "products": _schema(
        ("product_id", LONG), ("master_sku_id", STR), ("part_number", STR),
        ("product_name", STR), ("category_id", LONG), ("brand", LONG),
        ("ssd_id", LONG), ("price", PRICE)),
    "inventory_units": _schema(
        ("unit_id", LONG), ("product_id", LONG), ("serial_number", STR),
        ("serial_assigned_at", TS), ("assigned_by_user_id", LONG), ("po_number", STR),
        ("sn_prefix", STR), ("sold", BOOL), ("is_damaged", BOOL)),
    "inventory_log": _schema(
        ("log_id", LONG), ("sku", STR), ("serial_number", STR), ("order_id", STR),
        ("event_time", TS)),
    "unit_returns": _schema(
        ("return_id", LONG), ("original_unit_id", LONG), ("product_id", LONG),
        ("serial_number", STR), ("serial_assigned_at", TS), ("assigned_by_user_id", LONG),
        ("po_number", STR), ("sn_prefix", STR), ("sold", BOOL), ("return_date", TS)),
    "manual_review": _schema(
        ("review_id", LONG), ("order_id", STR), ("sku", STR), ("created_at", TS),
        ("resolved", BOOL), ("resolved_by_user_id", LONG), ("reason", STR),
        ("metadata", STR)),
    "reconciled_items": _schema(
        ("reconciled_id", LONG), ("product_id", LONG), ("serial_number", STR),
        ("memo_number", STR), ("reconciled_at", TS), ("resolved", BOOL)),
    "untracked_serial_sales": _schema(
        ("id", LONG), ("product_id", LONG), ("order_id", STR), ("quantity", LONG),
        ("created_at", TS)),
    "repairs": _schema(
        ("repair_id", LONG), ("unit_id", LONG), ("old_product_id", LONG),
        ("new_product_id", LONG), ("repaired_at", TS)),
    "disposals": _schema(
        ("disposal_id", LONG), ("unit_id", LONG), ("original_product_id", LONG),
        ("disposed_at", TS)),
    "ssds": _schema(("ssd_id", LONG), ("label", STR)),
    "users": _schema(("user_id", LONG), ("username", STR), ("is_admin", BOOL)),
}

# The ten tables every deployment has; the others may be absent and read empty.
CORE_TABLES = (
    "brands", "categories", "master_skus", "products", "inventory_units",
    "inventory_log", "unit_returns", "manual_review", "reconciled_items",
    "untracked_serial_sales",
)

# NOT NULL columns of the stock schema, besides each table's key (first column).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "brands": ("brand_name",),
    "categories": ("name",),
    "master_skus": ("description",),
    "products": ("master_sku_id", "part_number", "product_name", "category_id", "brand"),
    "inventory_units": ("product_id", "serial_number", "po_number"),
    "inventory_log": ("sku",),
    "unit_returns": (),
    "manual_review": ("order_id", "sku"),
    "reconciled_items": ("product_id",),
    "untracked_serial_sales": ("product_id", "order_id", "quantity"),
    "repairs": ("unit_id", "old_product_id"),
    "disposals": ("unit_id", "original_product_id"),
    "ssds": ("label",),
    "users": ("username",),
}

# Defaults for columns absent from a stored table (others read as null).
COLUMN_DEFAULTS: dict[tuple[str, str], object] = {
    ("inventory_units", "po_number"): "UNKNOWN",
}

# Shipped-order document as landed from the sales channel. Array order matters.
ORDER_FEED_SCHEMA = T.StructType([
    T.StructField("number", STR, True),
    T.StructField("shipped_at", STR, True),
    T.StructField("employee_notes", T.ArrayType(T.StructType([
        T.StructField("text", STR, True)])), True),
    T.StructField("allocations", T.ArrayType(T.StructType([
        T.StructField("line_items", T.ArrayType(T.StructType([
            T.StructField("quantity", LONG, True),
            T.StructField("sellable", T.StructType([
                T.StructField("sku_code", STR, True)]), True),
        ])), True)])), True),
])

# Raw scanner requests: assign a serial to a unit, or take a known serial back.
UNIT_SCANS_SCHEMA = _schema(
    ("request_seq", LONG), ("unit_id", LONG), ("serial", STR), ("user_id", LONG),
    ("confirm_return", BOOL))
