"""Near-duplicate detection by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most d bits have a 64-bit value between them
that is at most d/2 bits from either. So every distinct fingerprint sends itself
to all values within d/2 bits of it (its ball); fingerprints that meet at a value
are at most d bits apart, and every pair that close meets. A ball holds 65 values
for d = 2, so no meeting place ever has more than 65 fingerprints, however many
documents are alike.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serialstock.llm.components import connected_components
from serialstock.llm.texts import ROW, drop_rows, map_texts, read_table, stored

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of all word shingles: a bit is set if it is in over half of their XXH64 values.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8",
                         len(words) - size + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, ROW, bits): each text's fingerprint as a signed long."""
    def run(texts: list[bytes]) -> list[pa.Array]:
        values = np.array([fingerprint(text, shingle) for text in texts], np.uint64)
        return [pa.array(values.view(np.int64))]

    return map_texts(docs, ["doc_id", ROW], "text", run, f"doc_id long, {ROW} long, bits long")


def ball(radius: int) -> list[int]:
    """Masks of up to ``radius`` set bits of 64, as signed longs."""
    masks = [sum(1 << bit for bit in chosen)
             for size in range(radius + 1) for chosen in combinations(range(64), size)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(values: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``distance`` bits apart, directly or by steps.

    At each meeting place all fingerprints link to its smallest, so copies in
    number never turn into all their pairs.
    """
    if distance % 2 or not 0 <= distance <= 4:
        raise ValueError("distance must be 0, 2 or 4: each side covers half of it")
    masks = F.array(*[F.lit(m).cast("long") for m in ball(distance // 2)])
    met = (values.select("bits", F.explode(masks).alias("mask"))
           .select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("place"))
           .withColumn("hub", F.min("bits").over(Window.partitionBy("place"))))
    return (met.where("bits != hub").select(F.col("bits").alias("a"), F.col("hub").alias("b"))
            .distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group the documents whose fingerprints are linked within ``distance`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    per row: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id
    reachable). A null or empty text has fingerprint 0 and links like any other;
    repeated rows are each returned. A null doc_id is never the smallest; a
    group of null ids only has a null component_id. An empty table gives an
    empty result.
    """
    return (_versions(docs.select("doc_id", "text", F.lit(0).cast("long").alias(ROW)), shingle, distance)
            .select("doc_id", "fingerprint", "component_id"))


def _versions(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """As ``near_duplicates``, with ``ROW`` and ``kept``: true for one row of each group."""
    found = stored(fingerprints(docs, shingle), "fingerprints")
    values = found.groupBy("bits").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first_row"))
    reached = connected_components(close_links(values, distance))
    labelled = (values.join(reached, F.col("bits") == F.col("node"), "left")
                .select("bits", "first_row", F.coalesce("component", "bits").alias("component")))
    firsts = labelled.groupBy("component").agg(F.min("first_row").alias("first"))
    classes = labelled.join(firsts, "component").select("bits", "first")
    return (found.join(classes, "bits")
            .select(ROW, "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    F.col("first.doc_id").alias("component_id"),
                    (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                     & (F.col(ROW) == F.col(f"first.{ROW}"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one row of each group of near duplicates, with the smallest doc_id; columns stay."""
    return drop_rows(docs, lambda rows: _versions(rows, shingle, distance).where("not kept"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups over the stored documents."""
    return near_duplicates(read_table(spark, root, "documents"))
