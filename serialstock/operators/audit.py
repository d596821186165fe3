"""Audits of the sales log and of the stock schema's integrity rules.

Parquet enforces no key, foreign key, NOT NULL or uniqueness rule, so these
reports list the rows that break them. Each rule is one aggregate or one
anti-join over a table; the results are unioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialstock.functions.text import serial_key
from serialstock.sources.schemas import CORE_TABLES, NOT_NULL, TABLE_SCHEMAS
from serialstock.sources.tables import Tables


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def review_log_audit(t: Tables) -> DataFrame:
    """Each log row with each unit holding its serial, flagged for missing serial, order or unit.

    Rows without a usable serial (null, empty, placeholder) skip the join, so
    they never pile up on one join key.
    """
    log = t.inventory_log.withColumn("_serial", serial_key(F.col("serial_number"), t.rules))
    units = (t.inventory_units.select(serial_key(F.col("serial_number"), t.rules)
                                      .alias("_serial"), "unit_id")
             .filter(F.col("_serial").isNotNull()))
    keyed = log.filter(F.col("_serial").isNotNull()).join(units, "_serial", "left")
    unkeyed = (log.filter(F.col("_serial").isNull())
               .withColumn("unit_id", F.lit(None).cast("bigint")))
    rows = keyed.unionByName(unkeyed)
    return rows.select("log_id", "sku", "serial_number", "order_id", "unit_id",
                       _blank("serial_number").alias("missing_serial"),
                       _blank("order_id").alias("missing_order"),
                       F.col("unit_id").isNull().alias("missing_unit"))


REVIEW_LOG_AUDIT_SQL = """
SELECT l.log_id, l.sku, l.serial_number, l.order_id, u.unit_id,
       (l.serial_number IS NULL OR l.serial_number = '') AS missing_serial,
       (l.order_id IS NULL OR l.order_id = '') AS missing_order,
       u.unit_id IS NULL AS missing_unit
FROM inventory_log l LEFT JOIN inventory_units u
  ON u.serial_number = l.serial_number AND u.serial_number <> 'NOSER'
"""

# Foreign keys: (table, column, parent table, parent column). Nulls pass.
FOREIGN_KEYS = (
    ("products", "category_id", "categories", "category_id"),
    ("products", "brand", "brands", "brand_id"),
    ("inventory_units", "product_id", "products", "product_id"),
    ("reconciled_items", "product_id", "products", "product_id"),
)

# Uniqueness rules: (table, columns, optional row filter).
UNIQUE_KEYS = (
    ("products", ("part_number",), None),
    ("inventory_units", ("serial_number",), "serial_number <> 'NOSER'"),
    ("brands", ("brand_name",), None),
    ("categories", ("name",), None),
    ("inventory_log", ("serial_number", "order_id"), None),
    ("untracked_serial_sales", ("product_id", "order_id"), None),
)


def _violations(df: DataFrame, table: str, rule: str, row_id: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     row_id.cast("string").alias("row_id"))


def integrity_audit(t: Tables, tables=CORE_TABLES) -> DataFrame:
    """Rows breaking key, NOT NULL, foreign-key and uniqueness rules: (table, rule, row id)."""
    parts = []
    for table in tables:
        df = t[table]
        key = TABLE_SCHEMAS[table].fields[0].name
        # One pass per table finds null keys and NOT NULL breaks together.
        cond = F.lit(False)
        for c in NOT_NULL.get(table, ()):
            cond = cond | F.col(c).isNull()
        rules = F.array(
            F.when(F.col(key).isNull(), F.struct(F.lit("pk").alias("rule"),
                                                 F.lit(None).cast("string").alias("row_id"))),
            F.when(cond, F.struct(F.lit("not_null").alias("rule"),
                                  F.col(key).cast("string").alias("row_id"))))
        nulls = (df.filter(F.col(key).isNull() | cond)
                 .select(F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("v"))
                 .select(F.lit(table).alias("table_name"), "v.rule", "v.row_id"))
        parts.append(nulls)
        dup = (df.filter(F.col(key).isNotNull()).groupBy(key).count()
               .filter(F.col("count") > 1))
        parts.append(_violations(dup, table, "pk", F.col(key)))
    for table, col, parent, parent_col in FOREIGN_KEYS:
        if table not in tables:
            continue
        child = t[table]
        key = TABLE_SCHEMAS[table].fields[0].name
        parents = t[parent].select(F.col(parent_col).alias(col)).filter(F.col(col).isNotNull())
        orphans = child.filter(F.col(col).isNotNull()).join(parents, col, "left_anti")
        parts.append(_violations(orphans, table, "fk", F.col(key)))
    for table, cols, where in UNIQUE_KEYS:
        if table not in tables:
            continue
        df = t[table]
        key = TABLE_SCHEMAS[table].fields[0].name
        rows = df
        for c in cols:
            rows = rows.filter(F.col(c).isNotNull())
        if where:
            rows = rows.filter(where)
        shared = rows.groupBy(*cols).count().filter(F.col("count") > 1).drop("count")
        parts.append(_violations(rows.join(shared, list(cols), "left_semi"), table, "unique",
                                 F.col(key)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def _integrity_sql() -> str:
    """DuckDB statement of the integrity rules, written out table by table."""
    keys = {"brands": "brand_id", "categories": "category_id", "master_skus": "master_sku_id",
            "products": "product_id", "inventory_units": "unit_id", "inventory_log": "log_id",
            "unit_returns": "return_id", "manual_review": "review_id",
            "reconciled_items": "reconciled_id", "untracked_serial_sales": "id"}
    not_null = {"brands": "brand_name IS NULL", "categories": "name IS NULL",
                "master_skus": "description IS NULL",
                "products": "master_sku_id IS NULL OR part_number IS NULL OR product_name IS NULL"
                            " OR category_id IS NULL OR brand IS NULL",
                "inventory_units": "product_id IS NULL OR serial_number IS NULL"
                                   " OR po_number IS NULL",
                "inventory_log": "sku IS NULL",
                "manual_review": "order_id IS NULL OR sku IS NULL",
                "reconciled_items": "product_id IS NULL",
                "untracked_serial_sales": "product_id IS NULL OR order_id IS NULL"
                                          " OR quantity IS NULL"}
    parts = []
    for table, key in keys.items():
        parts.append(f"SELECT '{table}', 'pk', CAST(NULL AS VARCHAR) FROM {table} "
                     f"WHERE {key} IS NULL")
        parts.append(f"SELECT '{table}', 'pk', CAST({key} AS VARCHAR) FROM {table} "
                     f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1")
        if table in not_null:
            parts.append(f"SELECT '{table}', 'not_null', CAST({key} AS VARCHAR) FROM {table} "
                         f"WHERE {not_null[table]}")
    parts += [
        "SELECT 'products', 'fk', CAST(product_id AS VARCHAR) FROM products WHERE category_id "
        "IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories "
        "WHERE category_id IS NOT NULL)",
        "SELECT 'products', 'fk', CAST(product_id AS VARCHAR) FROM products WHERE brand "
        "IS NOT NULL AND brand NOT IN (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL)",
        "SELECT 'inventory_units', 'fk', CAST(unit_id AS VARCHAR) FROM inventory_units WHERE "
        "product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products "
        "WHERE product_id IS NOT NULL)",
        "SELECT 'reconciled_items', 'fk', CAST(reconciled_id AS VARCHAR) FROM reconciled_items "
        "WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products "
        "WHERE product_id IS NOT NULL)",
    ]
    unique = {"products": ("product_id", "part_number", "TRUE"),
              "inventory_units": ("unit_id", "serial_number", "serial_number <> 'NOSER'"),
              "brands": ("brand_id", "brand_name", "TRUE"),
              "categories": ("category_id", "name", "TRUE"),
              "inventory_log": ("log_id", "serial_number, order_id", "TRUE"),
              "untracked_serial_sales": ("id", "product_id, order_id", "TRUE")}
    for table, (key, cols, where) in unique.items():
        col_list = [c.strip() for c in cols.split(",")]
        filled = " AND ".join(f"{c} IS NOT NULL" for c in col_list)
        parts.append(
            f"SELECT '{table}', 'unique', CAST({key} AS VARCHAR) FROM {table} WHERE {filled} "
            f"AND {where} AND ({cols}) IN (SELECT ({cols}) FROM {table} WHERE {filled} AND "
            f"{where} GROUP BY {cols} HAVING COUNT(*) > 1)")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT DISTINCT * FROM (\n{body}\n) AS v(table_name, rule, row_id)"


INTEGRITY_AUDIT_SQL = _integrity_sql()
