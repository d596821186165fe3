"""Business constants of serial-numbered warehouse stock.

Every operator reads its markers, zone and cut-offs from one ``Rules`` value,
so a deployment with other conventions passes its own instead of editing code.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class Rules:
    # Serial stored on a received unit that has not been scanned yet.
    placeholder_serial: str = "NOSER"
    # Business time zone; zoneless timestamps hold wall time in this zone.
    business_zone: str = "America/Los_Angeles"
    # Lower-cased SKU fragments that mark a 512 GB SSD bundle (two serials per item).
    bundle_512_markers: tuple[str, ...] = ("+512gb", "--512gb")
    # Lower-cased SKU fragments that mark a 1 TB SSD bundle (SSD allocated automatically).
    bundle_1tb_markers: tuple[str, ...] = ("+1tb", "--1tb", "b0d1d5j1j1")
    # ssd_id of the two SSD component types, and their labels.
    ssd_512_id: int = 1
    ssd_1tb_id: int = 2
    ssd_labels: tuple[tuple[int, str], ...] = ((1, "512GB"), (2, "1TB"))
    # Automatic 1 TB allocation applies to orders shipped from this business-zone wall time on.
    ssd_cutoff_local: datetime = datetime(2025, 7, 11, 0, 0, 0)
    # Log SKU of an automatically allocated 1 TB SSD.
    ssd_log_sku: str = "SSD-1TB"
    # Review reason and JSON metadata when soft allocation falls short.
    soft_failure_reason: str = "Soft allocation failed"
    # Purchase order stored on a unit taken back as a return.
    return_po: str = "RETURN"
    # Purchase order used when a row arrives without one.
    default_po: str = "UNKNOWN"
    # Prefix of master SKU ids; and the request marker meaning "create a master for me".
    master_prefix: str = "MSKU-"
    create_master_marker: str = "DOESNOTEXIST"
    # Synthetic ids: soft-allocation order ids and log serials.
    soft_order_prefix: str = "SA-ORDER-"
    soft_serial_prefix: str = "SOFTALL"
    review_serial_prefix: str = "SSD-SOFT-"
    # Sku bucket name of damaged stock in the breakdown report.
    damaged_sku: str = "Damaged"
    # Minimum trimmed length of a scanned serial is this + 1.
    min_serial_length: int = 5


DEFAULT_RULES = Rules()
