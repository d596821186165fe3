"""Short codes for vectors: each part of a vector is known by the nearest entry of a small codebook.

Vectors are stored once in chunks. For each part position, a chunk keeps its vectors'
parts in the order of a Hilbert curve, cut into flat blocks of neighbours with the box
that holds them (least and greatest of each component) and their sum. In every round of
learning, the distances from entries to boxes leave each block a short list of entries
that can be nearest to any of its members. A block with one such entry is settled by its
sum; the others compare their members with the short list, in exact whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.llm.texts import read_table, stored

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
CHUNK = 2_000_000  # components of a stored chunk
BLOCK = 32  # vectors of a block
CURVE_BITS = 4  # the curve passes through 2**4 cells along each component
SMALL = 2**24  # below it, 64 bits hold all squared distances of parts of up to 8000 components
LIMB = 60  # bits of the numbers that carry very large sums
SPREAD = 32  # tasks that may share the rows of one label


def curve_order(values: np.ndarray) -> np.ndarray:
    """Places of the rows of ``values`` along a Hilbert curve through their box.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the rotations from the
    largest cells to the smallest, then take the Gray code of all components together.
    """
    low = values.min(axis=0)
    span = np.maximum(values.max(axis=0) - low, 1)
    cells = ((values - low) * (2**CURVE_BITS - 1) // span).astype(np.uint8).T.copy()
    for bit in range(CURVE_BITS - 1, 0, -1):
        smaller = np.uint8(2**bit - 1)
        for axis in cells:
            inside = (axis >> bit & 1).astype(bool)
            swapped = np.where(inside, 0, (cells[0] ^ axis) & smaller).astype(np.uint8)
            cells[0] ^= np.where(inside, smaller, swapped).astype(np.uint8)
            axis ^= swapped
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    turned = np.zeros(cells.shape[1], np.uint8)
    for bit in range(CURVE_BITS - 1, 0, -1):
        turned ^= np.where(cells[-1] >> bit & 1, 2**bit - 1, 0).astype(np.uint8)
    cells ^= turned
    planes = np.concatenate([cells >> bit & 1 for bit in range(CURVE_BITS - 1, -1, -1)])
    return np.lexsort(np.packbits(planes, axis=0)[::-1])


def whole(values: np.ndarray, wide: bool) -> np.ndarray:
    """Whole numbers for exact arithmetic: 64-bit ones, or Python's own where those could overflow."""
    if not wide:
        return values.astype(np.int64)
    return np.array([int(v) for v in values.ravel()], object).reshape(values.shape)


class Blocks:
    """One part position of a chunk, in curve order."""

    FIELDS = "order binary, members binary, low binary, high binary, sums binary"

    def __init__(self, order, members, low, high, sums) -> None:
        self.order, self.members, self.low, self.high, self.sums = order, members, low, high, sums
        self.sizes = np.diff([*range(0, len(members), BLOCK), len(members)])

    @classmethod
    def of(cls, values: np.ndarray) -> Blocks:
        order = curve_order(values)
        members, starts = values[order], np.arange(0, len(values), BLOCK)
        return cls(order, members, np.minimum.reduceat(members, starts),
                   np.maximum.reduceat(members, starts), np.add.reduceat(members, starts))

    def packed(self) -> dict:
        """The blocks as bytes. Large components are whole doubles, so nothing is lost."""
        wide = self.members.dtype == object
        exact = {"order": self.order.astype(np.uint32).tobytes(), "sums": None if wide else
                 self.sums.astype(np.int64).tobytes()}
        return exact | {name: getattr(self, name).astype(np.float64 if wide else np.int32).tobytes()
                        for name in ("members", "low", "high")}

    @classmethod
    def unpacked(cls, row: dict, length: int, wide: bool) -> Blocks:
        """The blocks for exact arithmetic; ``wide`` if an entry or a component is large."""
        kind = np.float64 if row["sums"] is None else np.int32
        members, low, high = (whole(np.frombuffer(row[name], kind).reshape(-1, length),
                                    wide or row["sums"] is None) for name in ("members", "low", "high"))
        sums = (np.add.reduceat(members, np.arange(0, len(members), BLOCK)) if row["sums"] is None
                else whole(np.frombuffer(row["sums"], np.int64).reshape(-1, length), wide))
        return cls(np.frombuffer(row["order"], np.uint32), members, low, high, sums)

    def short_lists(self, entries: np.ndarray) -> np.ndarray:
        """Per block and entry, whether the entry can be nearest to a member of the block."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.minimum(below, above) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest listed entry of each member (the lower of equal ones) and its squared distance."""
        best = np.zeros(len(self.members), np.int64)
        error = np.full(len(best), -1, self.members.dtype)
        for number, entry in enumerate(entries):
            rows = np.flatnonzero(np.repeat(listed[:, number], self.sizes))
            distance = ((self.members[rows] - entry) ** 2).sum(axis=1)
            nearer = (distance < error[rows]) | (error[rows] < 0)
            best[rows[nearer]], error[rows[nearer]] = number, distance[nearer]
        return best, error

    def gathered(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many members are nearest to each entry, and their sums."""
        listed = self.short_lists(entries)
        settled = listed.sum(axis=1) == 1
        owner = listed[settled].argmax(axis=1)
        n = np.bincount(owner, self.sizes[settled], len(entries)).astype(np.int64)
        sums = np.zeros(entries.shape, self.members.dtype)
        np.add.at(sums, owner, self.sums[settled])
        listed[settled] = False
        best, _ = self.nearest(entries, listed)
        open_rows = np.repeat(~settled, self.sizes)
        np.add.at(n, best[open_rows], 1)
        np.add.at(sums, best[open_rows], self.members[open_rows])
        return n, sums


def _is_kept(vector: str):
    """The vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf"))), F.lit(False))


def _first_entries(vectors: DataFrame, entries: int) -> list[list[float]]:
    """The vectors of the smallest ids, all as long as the first."""
    known = vectors.where("vec_id is not null")
    first = known.agg(F.min(F.struct("vec_id", F.size("vector").alias("length")))).first()[0]
    if first is None:
        return []
    fitting = known.where(F.size("vector") == first.length)
    ids = [row.vec_id for row in
           fitting.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    rows = fitting.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return [row.vector for row in rows.orderBy("vec_id").collect()]


def _chunks(vectors: DataFrame, length: int, parts: int) -> DataFrame:
    """Chunks of vectors with their blocks for each part position."""
    label = vectors.schema["label"].dataType.simpleString()
    schema = (f"vec_ids array<long>, labels array<{label}>, "
              f"blocks array<struct<{Blocks.FIELDS.replace(' ', ':')}>>").replace(",:", ", ")
    rows_per_chunk = max(CHUNK // length, BLOCK)

    def chunk(table: pa.Table) -> pa.RecordBatch:
        flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False)
                               for c in table["vector"].chunks]).astype(np.float64)
        values = np.floor(flat * SCALE).reshape(-1, length)
        values = whole(values, bool(np.abs(values).max() >= SMALL))
        blocks = [Blocks.of(part).packed() for part in np.split(values, parts, axis=1)]
        columns = [pa.array([table[name].to_pylist()], pa.list_(table.schema.field(name).type))
                   for name in ("vec_id", "label")]
        kind = pa.struct([(name.split()[0], pa.binary()) for name in Blocks.FIELDS.split(", ")])
        return pa.RecordBatch.from_arrays([*columns, pa.array([blocks], pa.list_(kind))],
                                          names=["vec_ids", "labels", "blocks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += len(batch)
            if n >= rows_per_chunk:
                yield chunk(pa.Table.from_batches(waiting))
                waiting, n = [], 0
        if n:
            yield chunk(pa.Table.from_batches(waiting))

    return vectors.select("vec_id", "vector", "label").mapInArrow(run, schema)


def _limbs(value: int) -> Iterator[tuple[int, int]]:
    """``value`` as numbers of up to 61 bits, each with its place."""
    place = 0
    while abs(value) >> LIMB:
        yield place, value & (2**LIMB - 1)
        value, place = value >> LIMB, place + 1
    yield place, value


def _is_wide(codebooks: np.ndarray) -> bool:
    return codebooks.dtype == object


def _codebooks(values: list) -> np.ndarray:
    """Entries by part, entry and component, as 64-bit numbers if all are small."""
    books = np.array(values, object)
    return books if np.abs(books).max() >= SMALL else books.astype(np.int64)


def _learned(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one more round over all vectors."""
    parts, entries, length = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, length + 1), object)
        for batch in batches:
            for row in (value.as_py() for value in batch.column(0)):
                for part, (blocks, book) in enumerate(zip(row, books)):
                    n, sums = Blocks.unpacked(blocks, length, _is_wide(books)).gathered(book)
                    totals[part] += np.column_stack([n, sums]).astype(object)
        rows = [(place, *limb) for place, total in enumerate(totals.ravel().tolist()) if total
                for limb in _limbs(total)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or
                                         [pa.array([], pa.int64())] * 3, names=["place", "limb", "value"])

    sums = (chunks.select("blocks").mapInArrow(run, "place long, limb long, value long")
            .groupBy("place", "limb").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
    totals = np.zeros(parts * entries * (length + 1), object)
    for row in sums.collect():  # a few numbers per entry and component, whatever the number of vectors
        totals[row.place] += int(row.value) << LIMB * row.limb
    totals = totals.reshape(parts, entries, length + 1)
    n = totals[:, :, :1]
    return _codebooks(np.where(n > 0, totals[:, :, 1:] // np.maximum(n, 1), books).tolist())


def _coded(chunks: DataFrame, books: np.ndarray, label: str) -> DataFrame:
    """Code and error of every stored vector."""
    length = books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(value.as_py() for value in batch.column(2)):
                ids, labels = batch.column(0)[i].values, batch.column(1)[i].values
                codes, errors = np.zeros((len(ids), len(books)), np.int64), 0
                for part, (packed, book) in enumerate(zip(row, books)):
                    blocks = Blocks.unpacked(packed, length, _is_wide(books))
                    best, error = blocks.nearest(book, blocks.short_lists(book))
                    back = np.argsort(blocks.order)
                    codes[:, part] = best[back]
                    errors = errors + error[back]
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array(["".join(f"{c:02x}" for c in code) for code in codes.tolist()]),
                     pa.array([e if e < 2**63 else None for e in errors.tolist()], pa.int64())],
                    names=["vec_id", "label", "code", "error"])

    return chunks.select("vec_ids", "labels", "blocks").mapInArrow(
        run, f"vec_id long, label {label}, code string, error long")


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> DataFrame:
    """Learn a codebook for each part position from all vectors, and code every vector by them.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored, as
    are vectors that are null or hold null or non-finite components. Codebooks start as the
    parts of the smallest ids and are refined ``rounds`` times. Returns per row: vec_id, code
    (two hex digits a part), error (squared distance in steps of 1/4096), label_error (errors
    summed over equal labels, nulls together), codebooks_sha256. Repeated rows are each
    returned and counted. A vector unlike the first in length, or one that can't be cut into
    equal parts, has null code and error, as has every vector if all ids are null; errors and
    sums beyond 64 bits are null. An empty table gives an empty result.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be 1 to 256, as a code has two hex digits a part")
    vectors = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), "label")
               .where(_is_kept("vector")))
    label = vectors.schema["label"].dataType.simpleString()
    start = _first_entries(vectors, entries)
    length = len(start[0]) if start else 0
    if not length or length % parts:
        return vectors.select("vec_id", F.lit(None).cast("string").alias("code"), *(
            F.lit(None).cast("long").alias(name) for name in ("error", "label_error")),
            F.lit(None).cast("string").alias("codebooks_sha256"))
    fits = F.size("vector") == length
    chunks = stored(_chunks(vectors.where(fits), length, parts), "vector-chunks")
    whole_start = [[int(np.floor(float(x) * SCALE)) for x in vector] for vector in start]
    books = _codebooks([[vector[i:i + length // parts] for vector in whole_start]
                        for i in range(0, length, length // parts)])
    for _ in range(rounds):
        books = _learned(chunks, books)
    coded = stored(_coded(chunks, books, label).unionByName(
        vectors.where(~fits).select("vec_id", "label"), allowMissingColumns=True), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    total = F.sum(F.col("error").cast("decimal(38,0)"))
    totals = (coded.groupBy(F.col("label").alias("same")).agg(total.alias("total"))
              .select("same", F.col("total").try_cast("long").alias("label_error"),
                      F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("lane")))
    rows = coded.withColumn("share", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SPREAD)).cast("int"))
    return (rows.join(totals, F.col("label").eqNullSafe(F.col("same")) & (F.col("share") == F.col("lane")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the stored embeddings."""
    return vector_codes(read_table(spark, root, "embeddings"))
