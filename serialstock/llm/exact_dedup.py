"""Exact de-duplication by content-defined chunk recipes.

Each text is cut into chunks where its own bytes say so, so equal passages give
equal chunks wherever they stand. A chunk is known by a 64-bit identifier; the
identifiers are verified once over the distinct chunks, by comparing contents.
After that a document is only its recipe, the ordered list of its chunks'
identifiers: two texts are equal exactly if their recipes are. Long documents
are never shuffled as a whole, and copies are grouped by recipes of a few bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serialstock.llm.texts import ROW, drop_rows, map_texts, read_table, stored

SHORTEST, LONGEST, MEAN_BITS = 1024, 32768, 12  # bytes of a chunk; a cut every 2**12 on average
MIX = np.uint64(0x9E3779B97F4A7C15)


def chunks_of(data: bytes) -> list[bytes]:
    """Cut ``data`` after every 8 bytes whose mixed value starts with ``MEAN_BITS`` zero bits.

    Cuts closer than ``SHORTEST`` to the last one are skipped and no chunk is
    over ``LONGEST``; an empty text is one empty chunk.
    """
    if len(data) <= SHORTEST:
        return [data]
    marks = []
    for shift in range(8):
        words = np.frombuffer(data, "<u8", count=(len(data) - shift) // 8, offset=shift)
        hits = np.flatnonzero((words * MIX) >> np.uint64(64 - MEAN_BITS) == 0)
        marks.append(hits * 8 + shift + 8)
    chunks, start = [], 0
    for cut in [*np.sort(np.concatenate(marks)).tolist(), len(data)]:
        while cut - start > LONGEST:
            chunks.append(data[start:start + LONGEST])
            start += LONGEST
        if cut - start >= SHORTEST or cut == len(data) > start:
            chunks.append(data[start:cut])
            start = cut
    return chunks


def _identify(chunk: bytes, id_bits: int) -> int:
    """A signed 64-bit identifier of which ``id_bits`` bits vary."""
    return (xxhash.xxh3_64_intdigest(chunk) >> (64 - id_bits)) - (1 << (id_bits - 1))


def _distinct_chunks(docs: DataFrame, id_bits: int) -> DataFrame:
    """Every distinct (chunk_id, chunk); repeats within a batch are dropped before the shuffle."""
    def run(batches):
        for batch in batches:
            found = {chunk for text in batch.column(0).cast(pa.binary()).to_pylist()
                     for chunk in chunks_of((text or b"").lower())}
            ids = [_identify(chunk, id_bits) for chunk in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(list(found), pa.binary())],
                names=["chunk_id", "chunk"])

    return docs.select("text").mapInArrow(run, "chunk_id long, chunk binary").distinct()


def _recipes(docs: DataFrame, id_bits: int) -> DataFrame:
    def recipes(texts: list[bytes]) -> list[pa.Array]:
        lowered = [text.lower() for text in texts]
        return [pa.array([hashlib.sha256(text).hexdigest() for text in lowered], pa.string()),
                pa.array([[_identify(chunk, id_bits) for chunk in chunks_of(text)]
                          for text in lowered], pa.list_(pa.int64()))]

    return map_texts(docs, ["doc_id", ROW], "text", recipes,
                     f"doc_id long, {ROW} long, text_sha256 string, recipe array<long>")


def _with_variants(recipes: DataFrame, docs: DataFrame, chunks: DataFrame, clashes: DataFrame,
                   id_bits: int) -> DataFrame:
    """Tell apart different chunks under one identifier: recipes get the chunks' ordinals too."""
    order = Window.partitionBy("chunk_id").orderBy("chunk")
    variants = (chunks.join(clashes, "chunk_id", "left_semi")
                .withColumn("variant", F.row_number().over(order)))

    def places(batches):
        for batch in batches:
            rows = [(sha, place, _identify(chunk, id_bits), chunk)
                    for text in batch.column(0).cast(pa.binary()).to_pylist()
                    for lowered in [(text or b"").lower()]
                    for sha in [hashlib.sha256(lowered).hexdigest()]
                    for place, chunk in enumerate(chunks_of(lowered))]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("text_sha256", "place", "chunk_id", "chunk"), r)) for r in rows],
                pa.schema([("text_sha256", pa.string()), ("place", pa.int64()),
                           ("chunk_id", pa.int64()), ("chunk", pa.binary())]))

    marks = (docs.select("text")
             .mapInArrow(places, "text_sha256 string, place long, chunk_id long, chunk binary")
             .join(variants, ["chunk_id", "chunk"])
             .select("text_sha256", "place", "variant").distinct()
             .groupBy("text_sha256")
             .agg(F.array_sort(F.collect_list(F.struct("place", "variant"))).alias("marks")))
    return (recipes.join(marks, "text_sha256", "left")
            .withColumn("recipe", F.concat("recipe", F.coalesce(
                F.flatten(F.transform("marks", lambda m: F.array(m.place, m.variant.cast("long")))),
                F.array().cast("array<long>"))))
            .drop("marks"))


def exact_duplicates(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Group the rows whose texts are equal but for the case of A-Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    per row: doc_id, keep_id (largest doc_id of the group), group_size, kept,
    text_sha256 of the lower-cased text. A null text counts as empty, and empty
    texts are one group. Rows that repeat a doc_id share its decision. A null
    doc_id is kept only in a group without other ids. An empty table gives an
    empty result. ``id_bits`` shortens the chunk identifiers; the result does
    not depend on it.
    """
    return (_copies(docs.select("doc_id", "text", F.lit(0).cast("long").alias(ROW)), id_bits)
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def _copies(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """As ``exact_duplicates``, with ``ROW``, which settles what is kept of rows with one doc_id."""
    recipes = _recipes(docs, id_bits)
    chunks = _distinct_chunks(docs, id_bits)
    clashes = stored(chunks.groupBy("chunk_id").count().where("count > 1").select("chunk_id"),
                     "chunk-clashes")
    if not clashes.isEmpty():
        recipes = _with_variants(recipes, docs, chunks, clashes, id_bits)
    recipes = stored(recipes, "recipes")
    # Stored, so that both sides of the join are plain shuffles and a hot recipe can be split.
    groups = stored(recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", ROW)).alias("last"),
                                                  F.count(F.lit(1)).alias("group_size")), "groups")
    return (recipes.join(groups, "recipe")
            .select(ROW, "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
                    F.struct("doc_id", ROW).eqNullSafe(F.col("last")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Of equal texts, keep one row, with the largest doc_id; columns stay as they are."""
    return drop_rows(docs, lambda rows: _copies(rows).where("not kept"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact-copy groups over the stored documents."""
    return exact_duplicates(read_table(spark, root, "documents"))
