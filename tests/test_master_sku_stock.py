"""Master SKU roll-up against a Python computation from the per-product rows."""

import re

import pytest

from serialstock.plans import reports


def natural(text):
    parts = re.split(r"(\d+)", text)
    return [int(p) if i % 2 else p.lower() for i, p in enumerate(parts)]


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_master_sku_stock_matches_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    per_product = reports.stock_on_hand(spark, folder).collect()
    groups = {}
    for r in per_product:
        key = r["master_sku_id"].strip()
        qty, best = groups.get(key, (0, None))
        if best is None or r["product_id"] < best[0]:
            best = (r["product_id"], r["description"])
        groups[key] = (qty + r["quantity"], best)
    rows = []
    for key, (qty, (_, description)) in groups.items():
        display = key[len("MSKU-"):] if key.startswith("MSKU-") else key
        rows.append((key, display, description, qty))
    rows.sort(key=lambda r: (natural(r[1]), r[0]))
    want = [row + (i,) for i, row in enumerate(rows, 1)]
    got = sorted((tuple(r) for r in reports.master_sku_stock(spark, folder).collect()),
                 key=lambda r: r[4])
    assert got == want
