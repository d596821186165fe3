"""The forecast against what was sold afterwards, and against carrying on the past average."""

from datetime import datetime

import pytest
from helpers import duck

from serialstock.plans import reports

SALES = """
WITH owner AS (SELECT serial_number, ARG_MIN(product_id, unit_id) AS product_id FROM inventory_units
               WHERE serial_number <> 'NOSER' GROUP BY 1),
sale AS (SELECT product_id, MIN(event_time) AS sold_at FROM inventory_log JOIN owner USING (serial_number)
         GROUP BY product_id, serial_number, order_id)
SELECT product_id, COUNT(*) FILTER (sold_at >= $1 AND sold_at < $1 + INTERVAL 28 DAY) AS actual,
       COUNT(*) FILTER (sold_at < $1 AND sold_at >= $1 - INTERVAL 84 DAY) / 3 AS naive
FROM sale GROUP BY 1
"""


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_forecast_is_near_later_sales(spark, request, scale):
    folder, start = request.getfixturevalue(scale), datetime(2025, 6, 9)
    sold = {p: (actual, naive) for p, actual, naive in duck(folder).execute(SALES, [start]).fetchall()}
    rows = reports.demand_forecast(spark, folder, start).collect()
    errors = [(r.forecast - sold.get(r.product_id, (0, 0))[0]) ** 2 for r in rows]
    naive = [(sold.get(r.product_id, (0, 0))[1] - sold.get(r.product_id, (0, 0))[0]) ** 2 for r in rows]
    assert len(rows) == duck(folder).execute("SELECT COUNT(*) FROM products").fetchone()[0]
    assert all(r.forecast >= 0 for r in rows) and sum(errors) < 1.5 * sum(naive)


def test_forecast_of_odd_tables_and_without_sales(spark, odd):
    assert all(r.forecast >= 0 for r in reports.demand_forecast(spark, odd).collect())
    assert all(r.forecast == 0 for r in reports.demand_forecast(spark, odd, datetime(2000, 1, 1)).collect())
