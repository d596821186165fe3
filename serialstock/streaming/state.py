"""Per-batch table state for stream jobs whose state lives in the stock tables.

Each micro-batch reads the tables left by the last committed batch and writes
what it changes under its own batch id, then writes a commit flag. A batch found
committed is skipped, and a batch that failed before its flag is simply written
again over its own folder, so every batch takes effect once even across restarts
and replays.

A batch stores only the rows that it changed, added or removed, so its size
follows the batch, not the table. A table is read as its last whole copy with the
newest version of each row changed since. Every ``fold_after`` batches, one batch
stores the whole table instead, which keeps the changes to be read few. Tables
that a job only appends to (the sales log, reviews, return archives) store each
batch's new rows, those with ids above the previous largest id, and never need a
whole copy.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstock.functions.ordinals import max_id
from serialstock.session import list_names, path_exists, write_marker
from serialstock.sources.schemas import TABLE_SCHEMAS
from serialstock.sources.tables import Tables, conform, load_tables

STORED = "_stored_as"  # fingerprint of a row as it was read, carried through the batch
CHANGE_FIELDS = [T.StructField("_removed", T.BooleanType()), T.StructField("_batch", T.LongType())]


def _fingerprint(name: str) -> Column:
    columns = TABLE_SCHEMAS[name].names
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


class BatchState:
    """Stock tables as a stream's batches leave them, under ``state_root``."""

    def __init__(self, spark: SparkSession, base_root: str, state_root: str,
                 changed: tuple[str, ...], appended: tuple[str, ...] = (), fold_after: int = 100):
        self.spark = spark
        self.base_root = base_root
        self.state_root = state_root.rstrip("/")
        self.changed = changed
        self.appended = appended
        self.fold_after = fold_after

    def _commit_flag(self, batch_id: int) -> str:
        return f"{self.state_root}/commits/{batch_id}"

    def is_committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._commit_flag(batch_id))

    def _numbers(self, folder: str) -> list[int]:
        names = list_names(self.spark, f"{self.state_root}/{folder}")
        return sorted(int(n.removeprefix("batch=")) for n in names if n.removeprefix("batch=").isdigit())

    def committed(self) -> list[int]:
        return self._numbers("commits")

    def batch_time(self, batch_id: int) -> datetime:
        """The instant at which the batch was first tried, so that a replay decides alike."""
        path = f"{self.state_root}/times/{batch_id}"
        if path_exists(self.spark, path):
            stored = self.spark.read.text(path).first()
            if stored:  # an attempt lost while writing leaves an empty file
                return datetime.fromisoformat(stored.value)
        now = datetime.now(timezone.utc)
        write_marker(self.spark, path, now.isoformat())
        return now

    def tables_dir(self, batch_id: int) -> str:
        return f"{self.state_root}/tables/batch={batch_id}"

    def whole_dir(self, batch_id: int) -> str:
        return f"{self.state_root}/whole/batch={batch_id}"

    def output_dir(self, batch_id: int) -> str:
        return f"{self.state_root}/output/batch={batch_id}"

    def _since_whole(self, batch_id: int) -> tuple[int | None, list[int]]:
        """The last batch before ``batch_id`` that stored whole tables, and those committed after it."""
        earlier = [b for b in self.committed() if b < batch_id]
        whole = max(set(self._numbers("whole")) & set(earlier), default=None)
        return whole, [b for b in earlier if whole is None or b > whole]

    def tables_before(self, batch_id: int) -> Tables:
        """The stock tables as left by the batches committed before ``batch_id``."""
        base = load_tables(self.spark, self.base_root)
        whole, since = self._since_whole(batch_id)
        frames = {}
        for name in self.changed:
            table = base[name] if whole is None else conform(
                self.spark.read.parquet(f"{self.whole_dir(whole)}/{name}"), name)
            frames[name] = self._with_changes(table, name, since).withColumn(STORED, _fingerprint(name))
        earlier = [b for b in self.committed() if b < batch_id]
        for name in self.appended if earlier else ():
            added = self.spark.read.schema(base[name].schema).parquet(
                *[f"{self.tables_dir(b)}/{name}" for b in earlier])
            frames[name] = base[name].unionByName(conform(added, name))
        return base.with_tables(**frames)

    def _with_changes(self, table: DataFrame, name: str, batches: list[int]) -> DataFrame:
        """``table`` with the newest version of every row that the ``batches`` changed."""
        if not batches:
            return table
        fields = TABLE_SCHEMAS[name].fields
        key = fields[0].name
        changes = (self.spark.read.schema(T.StructType([*fields, *CHANGE_FIELDS]))
                   .parquet(*[f"{self.tables_dir(b)}/{name}" for b in batches]))
        newest = changes.groupBy(key).agg(F.max_by(F.struct(*changes.columns), "_batch").alias("row"))
        return (table.join(newest.select(key), key, "left_anti")
                .unionByName(newest.filter("not row._removed")
                             .select(*[f"row.{field.name}" for field in fields])))

    def _changes(self, tables: Tables, name: str, batch_id: int) -> DataFrame:
        """Rows of ``name`` that differ from what was read, and the ids of those removed."""
        columns = TABLE_SCHEMAS[name].names
        rows = (tables[name].filter(~F.col(STORED).eqNullSafe(_fingerprint(name)))
                .select(*columns, F.lit(False).alias("_removed")))
        gone = tables.removed(name)
        if gone is not None:
            rows = rows.unionByName(gone.distinct().withColumn("_removed", F.lit(True)),
                                    allowMissingColumns=True)
        return rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))

    def write_batch(self, batch_id: int, before: Tables, tables: Tables,
                    output: DataFrame) -> None:
        folder = self.tables_dir(batch_id)
        fold = len(self._since_whole(batch_id)[1]) >= self.fold_after
        for name in self.changed:
            if fold:
                (tables[name].select(*TABLE_SCHEMAS[name].names)
                 .write.mode("overwrite").parquet(f"{self.whole_dir(batch_id)}/{name}"))
            else:
                (self._changes(tables, name, batch_id)
                 .write.mode("overwrite").parquet(f"{folder}/{name}"))
        for name in self.appended:
            key = TABLE_SCHEMAS[name].fields[0].name
            newest = max_id(before[name], key)
            (tables[name].filter(F.col(key) > F.lit(newest))
             .write.mode("overwrite").parquet(f"{folder}/{name}"))
        output.write.mode("overwrite").parquet(self.output_dir(batch_id))
        write_marker(self.spark, self._commit_flag(batch_id), str(batch_id))

    def outputs(self) -> DataFrame | None:
        """Output rows of every committed batch."""
        done = self.committed()
        if not done:
            return None
        paths = [self.output_dir(b) for b in done]
        return self.spark.read.parquet(*paths)
