"""Sharding of a corpus into shards of near-equal bytes that keep copies together.

Texts are dealt by their hash to 65,536 cells, so that copies share a cell. The
cells, in order, are the atomic groups of a minimax contiguous partition: the
smallest capacity for which a greedy pass needs no more than the given shards is
found by binary search over the cells' sizes, and the cuts are made under that
capacity. Only the cells' sizes come to the driver, whatever the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serialstock.llm.texts import read_table, stored

SHARDS = 40
CELL_BITS = 16
ROW_BYTES = 16  # of a row besides its text
PARTS = 64  # rows of a cell are numbered in so many parts, so that a cell of copies isn't one task


def greedy_cuts(sizes: np.ndarray, capacity: int, shards: int, start: int = 0) -> list[int] | None:
    """Ends of shards filled up to ``capacity`` one after the other; None if they don't suffice."""
    so_far, cuts = np.concatenate([[0], np.cumsum(sizes)]), []
    while start < len(sizes):
        if len(cuts) == shards:
            return None
        start = int(np.searchsorted(so_far, so_far[start] + capacity, side="right")) - 1
        cuts.append(start)
    return cuts


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """Least size of the largest shard over all ways to cut ``sizes`` into ``shards`` in order."""
    low, high = int(max(sizes.max(initial=0), -(-sizes.sum() // shards))), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Ends of ``shards`` contiguous shards, none over the smallest capacity.

    Within that capacity each shard takes as near to its share of what is left
    as the later shards allow, so that a greedy pass doesn't leave the last ones empty.
    """
    capacity, so_far = smallest_capacity(sizes, shards), np.concatenate([[0], np.cumsum(sizes)])
    cuts, start = [], 0
    for left in range(shards, 0, -1):
        most = int(np.searchsorted(so_far, so_far[start] + capacity, side="right")) - 1
        share = so_far[start] + (so_far[-1] - so_far[start]) / left
        end = min(int(np.searchsorted(so_far, share)), most)
        if end > start + 1 and share - so_far[end - 1] < so_far[end] - share:
            end -= 1
        if greedy_cuts(sizes, capacity, left - 1, end) is None:
            end = most
        cuts.append(end)
        start = end
    return cuts


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row a shard and a slot in it, with shards of near-equal bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per
    row: doc_id, size (UTF-8 bytes and 16), text_crc32, shard, slot (0, 1, ...
    within the shard). Equal texts, null and empty ones included, share a shard,
    so a shard can't be smaller than the largest group of copies in it. Repeated
    rows each get a slot. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).alias("cell"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")), "shard-rows")
    parts = rows.groupBy("cell", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    sizes = np.zeros(1 << CELL_BITS, np.int64)
    for cell, size in parts.groupBy("cell").agg(F.sum("size")).collect():
        sizes[cell] = size
    cuts = minimax_cuts(sizes, shards)
    shard = sum((F.col("cell") >= cut).cast("int") for cut in cuts[:-1]) if shards > 1 else F.lit(0)
    earlier = (Window.partitionBy("shard").orderBy("cell", "part")
               .rowsBetween(Window.unboundedPreceding, -1))
    begins = parts.withColumn("shard", shard).select(
        "cell", "part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    within = Window.partitionBy("cell", "part").orderBy("doc_id")
    return (rows.withColumn("place", F.row_number().over(within) - 1)
            .join(begins, ["cell", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("begin") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards of the stored documents; ``law`` names what the shards hold alike."""
    return shard_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
