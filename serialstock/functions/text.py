"""Column expressions for serials, SKUs and search text (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from serialstock.rules import DEFAULT_RULES, Rules

# White space as Python's str.strip() sees it: ASCII space and controls,
# information separators, NEL and every Unicode space separator.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def _contains_any(col: Column, markers) -> Column:
    lowered = F.lower(col)
    cond = F.lit(False)
    for marker in markers:
        cond = cond | lowered.contains(F.lit(marker))
    return F.coalesce(cond, F.lit(False))


def is_512_bundle(sku: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """SKU of a product sold with a 512 GB SSD; false for null."""
    return _contains_any(sku, rules.bundle_512_markers)


def is_1tb_bundle(sku: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """SKU of a product sold with a 1 TB SSD; false for null."""
    return _contains_any(sku, rules.bundle_1tb_markers)


def bundle_ssd_type(sku: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """ssd_id a bundle SKU needs (1 TB wins over 512 GB), else null."""
    return (F.when(is_1tb_bundle(sku, rules), F.lit(rules.ssd_1tb_id))
             .when(is_512_bundle(sku, rules), F.lit(rules.ssd_512_id))
             .cast("bigint"))


def natural_key(col: Column) -> Column:
    """Sort key for natural, case-insensitive order ('A2' before 'A10').

    The text is cut into alternating text and digit runs, always starting with
    a (possibly empty) text run. Digit runs of any length compare as numbers: by
    their length without leading zeros, then their digits. Text runs are
    lower-cased. Arrays compare element by element.
    """
    tokens = F.regexp_extract_all(col, F.lit(r"(\d+|\D+)"), 1)
    tokens = F.when(col.rlike(r"^\d"), F.concat(F.array(F.lit("")), tokens)).otherwise(tokens)
    plain = F.transform(tokens, lambda tok: F.regexp_replace(F.lower(tok), r"^0+(?=\d)", ""))
    return F.transform(plain, lambda tok: F.struct(
        F.when(tok.rlike(r"^\d"), F.length(tok)).otherwise(0).alias("digits"),
        tok.alias("run")))


def search_match(cols: list[Column], text: str) -> Column:
    """Trimmed, case-insensitive substring match of ``text`` on any of ``cols``."""
    needle = text.strip().lower()
    if not needle:
        return F.lit(True)
    cond = F.lit(False)
    for col in cols:
        cond = cond | F.coalesce(F.lower(col).contains(F.lit(needle)), F.lit(False))
    return cond


def serial_key(serial: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The serial as a join key: null for the shared placeholder, which never matches."""
    return F.when(serial != F.lit(rules.placeholder_serial), serial)
