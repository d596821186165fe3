import decimal
import math
import os

import duckdb

STOCK_TABLES = (
    "brands", "categories", "master_skus", "products", "inventory_units", "inventory_log",
    "unit_returns", "manual_review", "reconciled_items", "untracked_serial_sales",
    "order_feed", "unit_scans",
)


def norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df):
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    rel = con.execute(sql)
    return [d[0] for d in rel.description], sorted(
        (tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)


def duck(folder):
    con = duckdb.connect()
    for name in STOCK_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
