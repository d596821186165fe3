"""A one-document-at-a-time model of the order batch, written directly from the rules.

It reads the same files with DuckDB and applies documents in order with
plain Python sets, the way a single-threaded loop would.
"""

import datetime as dt
from zoneinfo import ZoneInfo

import duckdb

ZONE = ZoneInfo("America/Los_Angeles")
PY_FAR = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def parse_instant(text):
    if text is None or text.strip() == "":
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value if value.tzinfo else None


def order_key(value):
    """Sort key: nulls first, lists and records item by item, a list before its extensions."""
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    return (1, [order_key(item) for item in value] if isinstance(value, list) else value)


def shape(notes, allocations):
    serials = [n["text"].strip() for n in (notes or []) if n and n["text"]]
    lines = []
    for alloc in allocations or []:
        for item in alloc["line_items"] or []:
            sku = item["sellable"]["sku_code"] if item["sellable"] else None
            qty = item["quantity"] or 0
            low = (sku or "").lower()
            is512 = sku is not None and ("+512gb" in low or "--512gb" in low)
            lines.append((sku, qty, qty * 2 if is512 else qty))
    return serials, lines


def load(folder):
    con = duckdb.connect()
    feed = con.execute(f"SELECT number, shipped_at, employee_notes, allocations "
                       f"FROM '{folder}/order_feed.parquet'").fetchall()
    held = {}
    for serial, sold in con.execute(
            f"SELECT serial_number, sold FROM '{folder}/inventory_units.parquet' "
            f"WHERE serial_number <> 'NOSER'").fetchall():
        held[serial] = held.get(serial, False) or sold is True
    logged = {r[0] for r in con.execute(
        f"SELECT DISTINCT order_id FROM '{folder}/inventory_log.parquet' "
        f"WHERE order_id IS NOT NULL").fetchall()}
    return feed, held, logged


def run(folder, now="2025-07-11T19:00:00Z", mode="sync", feed=None):
    """Statuses per document: (number, status, bad_serial, n_serials).

    ``mode='sync'`` follows the whole batch; ``mode='validate'`` only screens
    kept, unlogged, well-formed, count-matching documents. ``feed`` replaces the stored documents.
    """
    stored, held, logged = load(folder)
    feed = stored if feed is None else feed
    local_now = parse_instant(now).astimezone(ZONE)
    day_start = dt.datetime(local_now.year, local_now.month, local_now.day, tzinfo=ZONE)
    docs = []
    for number, shipped, notes, allocations in feed:
        serials, lines = shape(notes, allocations)
        docs.append((parse_instant(shipped), number, order_key([notes, allocations]), serials, lines))
    docs.sort(key=lambda d: (d[0] or PY_FAR, d[1], d[2]))
    numbers, taken, out = set(), set(), []
    for instant, number, _, serials, lines in docs:
        malformed = any(line[0] is None for line in lines)
        mismatch = len(serials) != sum(line[2] for line in lines)
        if instant is None:
            status = ("not_shipped", None)
        elif instant < day_start:
            status = ("late", None)
        elif mode == "validate" and (number in logged or malformed or mismatch):
            status = ("skip", None)
        elif (mode == "sync" and number in logged) or number in numbers:
            status = ("already_processed", None)
        elif malformed:
            status = ("malformed", None)
        elif mismatch:
            status = ("count_mismatch", None)
        else:
            status = None
            for serial in serials:
                if serial not in held:
                    status = ("serial_not_found", serial)
                    break
                if held[serial] or serial in taken:
                    status = ("serial_sold", serial)
                    break
            if status is None:
                status = ("accepted", None)
                taken |= set(serials)
                if serials:
                    numbers.add(number)
        out.append((number, status[0], status[1], len(serials)))
    return out
