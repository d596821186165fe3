"""Shared helpers of the text operators: reading tables, Arrow mapping, stored intermediates.

Text work runs inside tasks on Arrow batches. Batches are kept to a few
hundred documents (``ROWS_PER_BATCH``), so that very long documents do not add
up to gigabytes in one Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.session import new_output_dir

ROWS_PER_BATCH = 500
ROW = "row_number_"  # unique number of a row, where rows are told apart


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def map_texts(docs: DataFrame, keep: list[str], text: str,
              function: Callable[[list[bytes]], list[pa.Array]], schema: str) -> DataFrame:
    """Columns ``keep`` followed by the arrays that ``function`` makes of the texts' UTF-8 bytes.

    A null text reaches ``function`` as an empty one. ``schema`` names and
    types all columns of the result.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(keep)).cast(pa.binary()).to_pylist()]
            kept = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays(kept + function(texts), names=names)

    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(*keep, text).mapInArrow(run, schema)


def small_batches(spark: SparkSession) -> None:
    """Send documents to Python in batches of at most ``ROWS_PER_BATCH`` rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Used where several later steps read one costly result: they then share one
    computation, and a lost executor never forces it to run again.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str, folds: int) -> Column:
    """True for the rows of fold 0: CRC-32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def keep_texts(docs: DataFrame, good: Callable[[list[bytes]], list[bool]]) -> DataFrame:
    """The rows of ``docs`` whose text's UTF-8 bytes ``good`` accepts, with all their columns.

    A null text reaches ``good`` as an empty one. Rows pass straight through the task that
    judges them: nothing is shuffled or stored.
    """
    small_batches(docs.sparkSession)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(place).cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array(good(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def drop_rows(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose ``ROW`` is in what ``dropped`` makes of the numbered rows.

    Each row stands for itself, whether or not others share its ``doc_id`` or it has none.
    The numbers are stored with the rows, as a second run could deal them differently.
    """
    rows = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")
    return rows.join(dropped(rows).select(ROW), ROW, "left_anti").select(*docs.columns)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers whose bits all depend on those of ``values``."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ values >> np.uint64(29)


PIECE = 1_000_000  # bytes of a text that are looked at together
WHITE = re.compile(rb"[\t-\r ]")
LETTERS = np.array([b | 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1)
IS_WHITE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
BASE = 0x9E3779B97F4A7C15


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**``bits`` powers of ``BASE`` and of its inverse, in 64-bit arithmetic."""
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(2**bits - 1, base, np.uint64))])
                 for base in (BASE, pow(BASE, -1, 2**64)))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word in turn. A-Z are lower-cased and words end at ASCII white space."""
    if len(text) > PIECE and (cut := WHITE.search(text, PIECE)):
        return np.concatenate([word_hashes(text[:cut.start()]), word_hashes(text[cut.end():])])
    data = np.frombuffer(text, np.uint8)
    white = np.concatenate([[True], IS_WHITE[data], [True]])
    starts = np.flatnonzero(white[:-2] & ~white[1:-1])
    ends = np.flatnonzero(~white[1:-1] & white[2:]) + 1
    powers, inverse = _powers(max(len(data), 2**14).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[data] * powers[:len(data)])])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])
