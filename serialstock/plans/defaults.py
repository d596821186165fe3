"""Default parameters of the ready-made jobs in ``serialstock.plans``.

Each job takes ``(spark, root)`` plus keyword parameters; these are the values
used when a caller gives none. They fit the stored history that ships with
the project (it ends on 2025-07-11); pass your own for live data.
"""

from __future__ import annotations

from datetime import datetime

# Instant at which order batches are run ("now" of the order sync).
AS_OF = "2025-07-11T19:00:00Z"
# Business-zone wall time used by dashboard listings of recent shipments.
DASHBOARD_NOW = datetime(2025, 7, 11, 0, 0, 0)
# Business-zone wall time at which bulk maintenance requests are applied.
BATCH_TIME = datetime(2025, 7, 11, 12, 0, 0)
# Cut-off of the monthly movement report (period starts on the 1st of its month).
REPORT_CUTOFF = datetime(2025, 6, 20, 0, 0, 0)
# Day from which the next four weeks' sales are forecast.
FORECAST_FROM = datetime(2025, 6, 9, 0, 0, 0)
# Business-zone wall time of the daily snapshot (a month's last day).
SNAPSHOT_TIME = datetime(2025, 6, 30, 16, 0, 0)
# Search texts of the pick-list searches.
PRODUCT_SEARCH = " c7 "
MASTER_SEARCH = "SSD"
