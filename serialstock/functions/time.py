"""Instants, business-zone wall time and period bounds.

Zoned text is parsed to an instant; stored times are business-zone wall time
(``TIMESTAMP_NTZ``). Scalar parameters (``now``, cut-offs) are converted in
Python with ``zoneinfo``; column values are converted on the executors.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


# A date, a time and a zone; without one of them the instant would depend on the clock or session.
ISO_INSTANT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)\s*$"


def parse_instant(text: Column) -> Column:
    """ISO 8601 text ('Z', numeric offsets, fractional seconds) to an instant; null if unusable."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def wall_time(instant: Column, zone: str) -> Column:
    """Wall time of ``instant`` in ``zone`` as a zoneless timestamp."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone),
                              instant.cast("timestamp_ntz"))


def utc_wall(instant: Column) -> Column:
    return wall_time(instant, "UTC")


def as_instant(value: str | datetime) -> datetime:
    """An aware datetime from ISO text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value


def local_wall(value: str | datetime, zone: str) -> datetime:
    """Naive wall time in ``zone`` of an instant given as text or datetime."""
    return as_instant(value).astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def local_to_instant(wall: datetime, zone: str) -> datetime:
    """The UTC instant of a naive business-zone wall time."""
    return wall.replace(tzinfo=ZoneInfo(zone)).astimezone(timezone.utc)


def day_start_instant(now: str | datetime, zone: str) -> datetime:
    """UTC instant at which ``now``'s business day began."""
    local = local_wall(now, zone)
    return local_to_instant(datetime.combine(local.date(), time()), zone)


def month_bounds(day: date | datetime) -> tuple[datetime, datetime]:
    """[first day of the month, first day of the next month) as naive datetimes."""
    start = datetime(day.year, day.month, 1)
    nxt = datetime(day.year + (day.month == 12), day.month % 12 + 1, 1)
    return start, nxt


def is_month_end(day: date | datetime) -> bool:
    return (day + timedelta(days=1)).month != day.month


def ts_literal(value: datetime) -> Column:
    """Literal for a naive wall time (TIMESTAMP_NTZ) or an aware instant (TIMESTAMP)."""
    if value.tzinfo is None:
        return F.lit(value.isoformat(" ")).cast("timestamp_ntz")
    return F.lit(value.astimezone(timezone.utc).isoformat()).cast("timestamp")
