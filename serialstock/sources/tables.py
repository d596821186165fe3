"""Typed reads of the stock tables.

``load_tables`` returns a ``Tables`` value: one lazily read DataFrame per table,
each projected onto its declared schema. Columns missing from storage take
their declared default (``UNKNOWN`` for a unit's purchase order) or null;
optional tables missing altogether read as empty frames of the right shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstock.rules import DEFAULT_RULES, Rules
from serialstock.session import path_exists
from serialstock.sources.csv_format import CSV_READ_OPTIONS
from serialstock.sources.schemas import (
    COLUMN_DEFAULTS, CORE_TABLES, NOT_NULL, TABLE_SCHEMAS,
)

_EXTENSIONS = {"parquet": ".parquet", "csv": ".csv", "json": ".json"}


class Tables:
    """Named DataFrames of one consistent state of the stock tables.

    Attribute access (``t.inventory_units``) reads a table on first use.
    ``with_tables`` returns a new state with some tables replaced, which is how
    bulk operators hand their results to the next step.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame] | None = None,
                 loader=None, rules: Rules = DEFAULT_RULES, replaced: frozenset = frozenset(),
                 removed: dict[str, DataFrame] | None = None):
        self._replaced = replaced
        self._removed = removed or {}
        self._spark = spark
        self._frames = dict(frames or {})
        self._loader = loader
        self.rules = rules

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                self._frames[name] = empty_table(self._spark, name, self.rules)
            else:
                self._frames[name] = self._loader(name)
        return self._frames[name]

    def with_tables(self, **changes: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames.update(changes)
        return Tables(self._spark, frames, self._loader, self.rules,
                      self._replaced | changes.keys(), self._removed)

    def without_rows(self, name: str, ids: DataFrame) -> "Tables":
        """A state in which table ``name`` lacks the rows whose first column is in ``ids``."""
        kept = self.with_tables(**{name: self[name].join(ids, ids.columns[0], "left_anti")})
        earlier = self._removed.get(name)
        kept._removed = {**self._removed, name: earlier.union(ids) if earlier is not None else ids}
        return kept

    def removed(self, name: str) -> DataFrame | None:
        """Ids taken out of table ``name`` since these tables were read."""
        return self._removed.get(name)

    def changed(self) -> dict[str, DataFrame]:
        """The tables that were replaced since these tables were read."""
        return {name: self._frames[name] for name in sorted(self._replaced)}

    def loaded(self) -> dict[str, DataFrame]:
        return dict(self._frames)


def empty_table(spark: SparkSession, name: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """An optional table that storage lacks: empty, except the fixed SSD types."""
    schema = TABLE_SCHEMAS[name]
    if name == "ssds":
        return spark.createDataFrame([(i, label) for i, label in rules.ssd_labels], schema)
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    Present columns are cast to their declared type; absent ones take the
    declared default or null.
    """
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in TABLE_SCHEMAS[name].fields:
        source = present.get(field.name.lower())
        if source is not None:
            col = F.col(f"`{source}`")
            if df.schema[source].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            default = COLUMN_DEFAULTS.get((name, field.name))
            col = F.lit(default).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def _stored_schema(name: str) -> T.StructType:
    """The declared schema, with the value that a column has in files that lack it.

    Files of one folder may come from several releases: Spark widens 32-bit integers to the
    declared type and fills each file's absent columns on its own, so a null that a file holds
    stays null.
    """
    fields = []
    for field in TABLE_SCHEMAS[name]:
        default = COLUMN_DEFAULTS.get((name, field.name))
        metadata = {} if default is None else {"EXISTS_DEFAULT": f"'{default}'",
                                               "CURRENT_DEFAULT": f"'{default}'"}
        fields.append(T.StructField(field.name, field.dataType, True, metadata))
    return T.StructType(fields)


def _table_path(spark: SparkSession, root: str, name: str, fmt: str) -> str | None:
    for candidate in (f"{root}/{name}{_EXTENSIONS.get(fmt, '.' + fmt)}", f"{root}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               rules: Rules = DEFAULT_RULES, options: dict | None = None) -> DataFrame:
    """Read one table from ``root`` with its declared schema.

    ``fmt`` is parquet, csv, json, any other file format Spark reads (orc, ...),
    or ``jdbc``, where ``options`` carry the connection (url, user, ...) and the
    table name is the stock table's name.
    """
    if fmt == "jdbc":
        raw = spark.read.format("jdbc").options(**(options or {})).option("dbtable", name).load()
        return conform(raw, name)
    path = _table_path(spark, root, name, fmt)
    if path is None:
        if name in CORE_TABLES:
            raise FileNotFoundError(f"table {name} not found under {root}")
        return empty_table(spark, name, rules)
    if fmt == "parquet":
        return spark.read.schema(_stored_schema(name)).parquet(path).select(
            *[F.col(field.name).alias(field.name, metadata={}) for field in TABLE_SCHEMAS[name]])
    elif fmt == "csv":
        header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
        as_text = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
        raw = spark.read.schema(as_text).options(**CSV_READ_OPTIONS).csv(path)
    elif fmt == "json":
        raw = spark.read.schema(TABLE_SCHEMAS[name]).options(**(options or {})).json(path)
    else:
        raw = spark.read.format(fmt).options(**(options or {})).load(path)
    return conform(raw, name)


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                rules: Rules = DEFAULT_RULES, options: dict | None = None) -> Tables:
    """All stock tables under ``root`` (one file or folder per table), read lazily."""
    return Tables(spark, loader=lambda name: read_table(spark, root, name, fmt, rules, options),
                  rules=rules)


def null_violation_flag(name: str) -> Column:
    """True for a row with a null in a NOT NULL column of table ``name``."""
    cols = NOT_NULL.get(name, ())
    if not cols:
        return F.lit(False)
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 \
        else F.col(cols[0]).isNull()


def load_report(t: Tables, names=CORE_TABLES) -> DataFrame:
    """Per table: rows read and rows breaking a NOT NULL rule, in one pass each."""
    parts = []
    for name in names:
        df = t[name]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(null_violation_flag(name)).alias("null_violations"))
              .select(F.lit(name).alias("table_name"), "rows", "null_violations"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


LOAD_TABLES_SQL = """
SELECT 'brands' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE brand_name IS NULL) AS BIGINT) AS null_violations FROM brands
UNION ALL SELECT 'categories', COUNT(*), COUNT(*) FILTER (WHERE name IS NULL) FROM categories
UNION ALL SELECT 'master_skus', COUNT(*), COUNT(*) FILTER (WHERE description IS NULL)
  FROM master_skus
UNION ALL SELECT 'products', COUNT(*), COUNT(*) FILTER (WHERE master_sku_id IS NULL
  OR part_number IS NULL OR product_name IS NULL OR category_id IS NULL OR brand IS NULL)
  FROM products
UNION ALL SELECT 'inventory_units', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL
  OR serial_number IS NULL OR po_number IS NULL) FROM inventory_units
UNION ALL SELECT 'inventory_log', COUNT(*), COUNT(*) FILTER (WHERE sku IS NULL) FROM inventory_log
UNION ALL SELECT 'unit_returns', COUNT(*), 0 FROM unit_returns
UNION ALL SELECT 'manual_review', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL OR sku IS NULL)
  FROM manual_review
UNION ALL SELECT 'reconciled_items', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL)
  FROM reconciled_items
UNION ALL SELECT 'untracked_serial_sales', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL
  OR order_id IS NULL OR quantity IS NULL) FROM untracked_serial_sales
"""
