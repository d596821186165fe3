"""Near copies of texts, by the exact Jaccard similarity of their sets of word shingles.

Most shingles occur in one text only, and a set can only be similar to others if nearly all
of its shingles occur elsewhere, in sets of about its size. Sets for which this fails are left
out, step by step, before any two sets are compared.

The remaining sets are put into groups around those with the fewest shingles of their own. A
token-group matrix then tells which groups share a rare shingle, and only sets of such groups
are compared further.

Two sets that are similar enough share a number of shingles among the first of each, in any
order common to all sets. Shingles of passages that very many texts share come last in that
order. How often a shingle occurs is only known roughly at first, in a table of fixed size;
this moves the work, never the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serialstock.llm.components import connected_components
from serialstock.llm.texts import ROW, mixed, read_table, small_batches, stored, word_hashes

SHINGLE, PERCENT = 4, 85
TABLE_BITS = 27  # the table of frequent shingles has 2**27 places
RANGES = 1024  # pieces in which that table is added up
EXTRA = 5  # percent of a set by which its first shingles are more than needed to share one
STEP = 0x9E3779B97F4A7C15


def shingles(text: bytes, size: int) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes; one for all words if they are too few."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found += words[i:len(words) - size + 1 + i] * np.uint64(pow(STEP, i + 1, 2**64))
    found = np.sort(mixed(found))
    return found[np.append(True, found[1:] != found[:-1])]


def _places(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _map_sets(docs: DataFrame, size: int, function, schema: str) -> DataFrame:
    """``function`` gets an iterator over batches, each a list of the texts' ids and shingles."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(
            [(doc_id, shingles(text or b"", size)) for doc_id, text in
             zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())]
            for batch in batches)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def frequent_places(docs: DataFrame, size: int) -> np.ndarray:
    """One bit per place of the table: set if its shingles occur far more often than the average."""
    width = 2**TABLE_BITS // RANGES

    def count(batches: Iterator) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**TABLE_BITS, np.uint8)
        for batch in batches:
            for _, found in batch:
                places = _places(found)
                counts[places] += counts[places] < 255
        rows = [(number, pa.compress(piece.tobytes(), "zstd", asbytes=True))
                for number, piece in enumerate(counts.reshape(RANGES, width)) if piece.any()]
        for i in range(0, len(rows), 64):
            numbers, pieces = zip(*rows[i:i + 64])
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(pieces, pa.binary())],
                                             names=["range", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(number: int, total: np.ndarray) -> pa.RecordBatch:
            high = total > total.mean() + 8 * np.sqrt(total.mean()) + 8
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([np.packbits(high).tobytes()], pa.binary())],
                names=["range", "bits"])

        current, total = None, None
        for batch in batches:  # sorted, so one range is added up at a time
            for number, piece in zip(*(column.to_pylist() for column in batch.columns)):
                if number != current:
                    if current is not None:
                        yield frequent(current, total)
                    current, total = number, np.zeros(width, np.int64)
                total += np.frombuffer(pa.decompress(piece, width, "zstd", asbytes=True), np.uint8)
        if current is not None:
            yield frequent(current, total)

    pieces = (_map_sets(docs, size, count, "range int, counts binary")
              .repartition("range").sortWithinPartitions("range")
              .mapInArrow(add, "range int, bits binary"))
    table = np.zeros((RANGES, width // 8), np.uint8)
    for row in pieces.collect():  # 16 MB, whatever the number of texts
        table[row["range"]] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def bits_at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)


def _set_key(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def _starts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each text's set: its key, size, and first shingles. Of these, ``frequent`` ones are only counted.

    Copies of a set in one task have no ``start``, so that many copies are not many rows later.

    A set similar to another lacks at most 100 - ``percent`` of its own shingles there, so it
    shares all but that many of its first ones.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_places(docs, size))

    def run(batches: Iterator) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            keys, others, starts = [], [], []
            for _, found in batch:
                frequent = bits_at(table.value, _places(found))
                n = len(found)
                length = n - -(-percent * n // 100) + 1 + EXTRA * n // 100 if n else 0
                first = found[~frequent][:length]
                keys.append(_set_key(found))
                others.append(length - len(first))
                starts.append(first.view(np.int64) if keys[-1] not in sent else [])
                sent.add(keys[-1])
            sent = sent if len(sent) < 100_000 else set()
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id for doc_id, _ in batch], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array([len(found) for _, found in batch], pa.int64()), pa.array(others, pa.int64()),
                 pa.array(starts, pa.list_(pa.int64()))],
                names=["doc_id", "set_key", "n", "frequent", "start"])

    return _map_sets(docs, size, run, "doc_id long, set_key binary, n long, frequent long, start array<long>")


def _sets(docs: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """(node, n, tokens): the whole sets of the ``wanted`` (node, set_key)."""
    place = F.shiftrightunsigned(F.conv(F.hex(F.substring("set_key", 1, 4)), 16, 10).cast("long"),
                                 32 - TABLE_BITS)
    pieces = (wanted.select((place + 1).alias("place"))
              .groupBy(F.bitmap_bucket_number("place").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bits = np.zeros(2**TABLE_BITS // 8, np.uint8).reshape(-1, 4096)
    for row in pieces.collect():  # 16 MB at most
        bits[row.piece - 1] = np.frombuffer(row.bits, np.uint8)
    table = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def run(batches: Iterator) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            rows = {}
            for _, found in batch:
                key = _set_key(found)
                place = int.from_bytes(key[:4], "big") >> 32 - TABLE_BITS
                if key not in sent and table.value[place >> 3] >> (place & 7) & 1:
                    rows[key] = found.view(np.int64)
            sent = sent | rows.keys() if len(sent) < 100_000 else set(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.binary()), pa.array(list(rows.values()), pa.list_(pa.int64()))],
                names=["set_key", "tokens"])

    found = _map_sets(docs, size, run, "set_key binary, tokens array<long>")
    return (found.join(wanted, "set_key").groupBy("set_key")
            .agg(F.any_value("node").alias("node"), F.any_value("tokens").alias("tokens"))
            .select("node", F.size("tokens").cast("long").alias("n"), "tokens"))


def _common(a: str, b: str) -> Column:
    return F.size(F.array_intersect(a, b))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b, and any other columns) whose sets are similar."""
    sides = [sets.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("tokens").alias(f"set_{s}"))
             for s in ("a", "b")]
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .where(_common("set_a", "set_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
            .select(*pairs.columns))


def _least_shared(n: str, percent: int) -> Column:
    """How many of its first shingles a set of size ``n`` shares with those of any similar set."""
    return 1 + F.floor(F.col(n) * (EXTRA * percent) / 10_000)


def _largest(common: Column, percent: int) -> Column:
    """Size of the largest set similar to one of size ``n``, if they have at most ``common`` shingles in common."""
    return F.floor(common * (100 + percent) / percent) - F.col("n")


def _wanted(texts: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """(node, set_key) of the sets that share enough of their first shingles with others.

    Frequent shingles count as shared without a look. A set whose copies have ``starts`` first
    shingles in several rows is counted as often.
    """
    together = Window.partitionBy("token")
    shared = (texts.select(F.xxhash64("set_key").alias("key"), F.explode("start").alias("token"))
              .select("key", (F.min("key").over(together) < F.max("key").over(together)).alias("others"))
              .where("others").groupBy("key").agg(F.count(F.lit(1)).alias("shared")))
    return (keys.withColumn("key", F.xxhash64("set_key")).join(shared, "key", "left")
            .where(F.coalesce("shared", F.lit(0))
                   >= (_least_shared("n", percent) - F.col("frequent")) * F.greatest("starts", F.lit(1)))
            .select("node", "set_key"))


def _recurring(sets: DataFrame) -> DataFrame:
    """(node, n, token, holders): shingles that sets of fitting size may have too, and how many sets do.

    ``most`` is the size of the largest set that can be similar to a set.
    """
    together = Window.partitionBy("token")
    return (sets.select("node", "n", "most", F.explode("tokens").alias("token"))
            .select("*", F.count(F.lit(1)).over(together).alias("holders"),
                    F.min("n").over(together).alias("least_n"), F.max("most").over(together).alias("top_most"))
            .where("holders > 1 and least_n <= most and n <= top_most")
            .select("node", "n", "token", "holders"))


def _narrowed(sets: DataFrame, percent: int) -> DataFrame:
    """The ``sets`` that can still be similar to another, by how many of their shingles recur."""
    common = _recurring(sets).groupBy("node").agg(F.count(F.lit(1)).alias("common"))
    return stored(sets.drop("most").join(common, "node")
                  .select("node", "n", "tokens", _largest(F.col("common"), percent).alias("most"))
                  .where(F.col("most") * 100 >= F.col("n") * percent), "narrowed-sets")


def _firsts(sets: DataFrame, percent: int) -> DataFrame:
    """(token, node, n, own, reach): the rarest recurring shingles of each set.

    Two similar sets have one of these in common, and neither is larger than the other's
    ``reach`` there. ``own`` is the share of a set's shingles that don't recur.
    """
    each = Window.partitionBy("node")
    place = F.row_number().over(each.orderBy("holders", "token")) - 1
    return (_recurring(sets).select("*", place.alias("place"), F.count(F.lit(1)).over(each).alias("common"))
            .select("token", "node", "n", (1 - F.col("common") / F.col("n")).alias("own"),
                    _largest(F.col("common") - F.col("place"), percent).alias("reach"))
            .where(F.col("reach") * 100 >= F.col("n") * percent))


def _hub_pairs(firsts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets and their hubs: of the sets with a shingle, the one with the fewest of its own."""
    hub = F.min(F.struct("own", "node", "n")).over(Window.partitionBy("token"))
    return (firsts.select("node", "n", hub.alias("hub"))
            .where((F.col("node") != F.col("hub.node"))
                   & (F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * percent))
            .select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct())


def _links_between(firsts: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups: a set of one is similar to a set of the other."""
    listed = stored(firsts.join(groups, "node").select("token", "group", "node", "n", "reach"), "grouped-shingles")
    matrix = listed.groupBy("token", "group").agg(F.min("n").alias("least"), F.max("reach").alias("most"))
    one, other = (matrix.select("token", *(F.col(c).alias(f"{c}_{s}") for c in ("group", "least", "most")))
                  for s in ("a", "b"))
    near = (one.join(other, "token")
            .where("group_a < group_b and least_a <= most_b and least_b <= most_a")
            .select("token", "group_a", "group_b", "least_b", "most_b"))
    one, other = (listed.select("token", F.col("node").alias(s),
                                *(F.col(c).alias(f"{c}_{s}") for c in ("group", "n", "reach")))
                  for s in ("a", "b"))
    pairs = (near.join(one, ["token", "group_a"]).where("n_a <= most_b and least_b <= reach_a")
             .join(other, ["token", "group_b"])
             .where("n_a <= reach_b and n_b <= reach_a")
             .select("a", "b", "group_a", "group_b").distinct())
    return _similar(pairs, sets, percent).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))


def similar_texts(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group the texts that are linked by similar sets of ``size``-word shingles.

    Two texts are linked if ``percent`` or more of the shingles in either are in both. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored. Returns per row: doc_id,
    n_shingles, component_id (smallest doc_id reachable by links, itself included). A text with
    fewer words than a shingle is one shingle. One without words, or a null one, has none and is
    linked with nothing, not even with its like. Repeated rows are each returned. A null doc_id
    is never the smallest; a group of null ids only has a null component_id. An empty table
    gives an empty result.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    texts = stored(_starts(docs, size, percent).withColumn(ROW, F.monotonically_increasing_id()),
                   "shingle-starts")
    keys = texts.where("n > 0").groupBy("set_key").agg(
        F.min(ROW).alias("node"), F.min("doc_id").alias("first_id"), F.any_value("n").alias("n"),
        F.any_value("frequent").alias("frequent"), F.count_if(F.size("start") > 0).alias("starts"))
    keys = stored(keys, "shingle-sets")
    wanted = stored(_wanted(texts, keys, percent), "wanted-sets")
    sets = stored(_sets(docs, size, wanted).withColumn("most", _largest(F.col("n"), percent)), "whole-sets")
    sets = _narrowed(sets, percent)
    firsts = stored(_firsts(sets, percent), "first-shingles")
    reached = connected_components(_similar(_hub_pairs(firsts, percent), sets, percent))
    groups = stored(sets.select("node").join(reached, "node", "left").select(
        "node", F.coalesce("component", "node").alias("group")), "shingle-groups")
    joined = connected_components(_links_between(firsts, sets, groups, percent))
    classes = (groups.join(joined.withColumnRenamed("node", "group"), "group", "left")
               .select("node", F.coalesce("component", "group").alias("class")))
    named = keys.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    least = named.groupBy("class").agg(F.min("first_id").alias("component_id"))
    return (texts.select("doc_id", "set_key", "n")
            .join(named.join(least, "class").select("set_key", "component_id"), "set_key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def document_similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar texts among the stored documents."""
    return similar_texts(read_table(spark, root, "documents"))
