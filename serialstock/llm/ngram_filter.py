"""Language-model scoring with a log-frequency Bloom filter of n-gram counts.

Counts are gathered from the whole training corpus, and every word and word pair is
kept. A pair goes into a Bloom filter once per doubling of its count; a scorer finds
the count again by probing for level after level until one is missing. Words keep
exact counts.

The model grows with the corpus, so it is stored as a table of segments, each with a
range of the hashes. Texts are cut into chunks of a few million tokens. A chunk sends
its distinct words and pairs to their segments, which send the counts back, so a task
holds one segment or one chunk whatever the size of the corpus.

Words are known by 64-bit hashes and pairs by 48-bit ones, which pack into half the space
and mistake far fewer pairs for each other than the filter does.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.llm.texts import (
    held_out, mixed, read_table, small_batches, stored, word_hashes,
)

FOLDS = 10
BITS, PROBES = 12, 4  # filter bits and set bits of an entry
SEGMENT_BYTES = 12_000_000  # bytes of text for each segment of the model
GATHERED = 4_000_000  # tokens of a chunk
CONTEXT = 300.0  # tokens that a word's general probability weighs against those seen after a word
BASE_COUNT = 0.1  # added to every word's count
END = np.uint64(1)  # the token after a text's last word
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def tokens_of(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all the texts' tokens, one text after the other, and how many each has.

    A-Z are lower-cased, words end at ASCII white space, and each text ends with ``END``.
    """
    tokens = [np.append(word_hashes(text or b""), END) for text in texts]
    return (np.concatenate(tokens) if tokens else np.array([], np.uint64),
            np.array([len(own) for own in tokens], np.int64))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; a text's first word follows an ``END``.

    Its last 16 bits are 0.
    """
    before = np.concatenate([[END], tokens[:-1]])
    return mixed(before * ODD[0] + tokens) & np.uint64(2**64 - 2**16)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with their first bytes together, then their second ones, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    rows = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T
    return np.ascontiguousarray(rows).view(kind).ravel()


def packed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes, as the steps between them."""
    return packed(np.diff(hashes, prepend=np.uint64(0)))


def unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def segment_ends(hashes: np.ndarray, segments: int) -> np.ndarray:
    """Where each of ``segments`` equal ranges of hashes ends among the sorted ``hashes``."""
    own = (hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    return np.searchsorted(own, np.arange(segments, dtype=np.uint64), "right")


def probing(pairs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and step of the bits that stand for the pairs' ``level`` in their segment."""
    start = mixed(pairs + np.uint64(level * int(ODD[2]) % 2**64))
    return start, mixed(start) | np.uint64(1)


def added(hashes: list[bytes], n: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of several parts with the sums of their counts, without those never counted."""
    distinct, place = np.unique(np.concatenate([unpacked_hashes(part) for part in hashes]),
                                return_inverse=True)
    n = np.concatenate([unpacked(part, np.uint32) for part in n])
    total = np.bincount(place, n, len(distinct)).astype(np.int64)
    return distinct[total > 0], total[total > 0]


def filter_of(pairs: np.ndarray, n: np.ndarray) -> bytes:
    """Bloom filter of distinct pairs, each with one entry per doubling of its count."""
    levels = np.log2(n).astype(np.int64) + 1
    size = -(-max(int(levels.sum()) * BITS, 8) // 8) * 8
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        start, step = probing(pairs[levels >= level], level)
        for probe in range(PROBES):
            bits[(start + np.uint64(probe) * step) % np.uint64(size)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def levels_in(stored_bits: bytes, pairs: np.ndarray) -> np.ndarray:
    """Each pair's last level present in the filter; 0 without any."""
    bits, size = np.frombuffer(stored_bits, np.uint8), np.uint64(len(stored_bits) * 8)
    levels, left, level = np.zeros(len(pairs), np.uint8), np.arange(len(pairs)), 0
    while len(left):
        levels[left] = level
        level += 1
        start, step = probing(pairs[left], level)
        for probe in range(PROBES):  # pairs that miss a bit drop out before the next probe
            bit = (start + np.uint64(probe) * step) % size
            there = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)
                     & 1).astype(bool)
            left, start, step = left[there], start[there], step[there]
    return levels


def counts_at(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that end at each level."""
    return np.where(levels > 0, 2.0 ** (levels.astype(float) - 1) * 1.25, 0)


def _chunks(docs: DataFrame, segments: int) -> DataFrame:
    """Chunks of texts: a row with their tokens, and one per segment that must count any of them.

    The first has no segment; its tokens are places among the chunk's sorted ``words``.
    The counts ``word_n`` and ``pair_n`` are those in training texts.
    """
    def counted(hashes: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, list]:
        """Places of the hashes among the distinct ones, and these with their counts by segment."""
        distinct, places = np.unique(hashes, return_inverse=True)
        n = np.bincount(places[learned], minlength=len(distinct)).astype(np.uint32)
        ends = segment_ends(distinct, segments)
        return places.astype(np.uint32), [(distinct[a:b], n[a:b]) for a, b in zip([0, *ends[:-1]], ends)]

    def rows(chunk: int, ids: list, sizes: list, learned: list, waiting: list) -> Iterator[pa.RecordBatch]:
        tokens, learned = np.concatenate(waiting), np.repeat(np.array(learned, bool), sizes)
        waiting.clear()
        _, pairs = counted(pairs_of(tokens), learned)
        places, words = counted(tokens, learned)
        filled = [s for s in range(segments) if len(words[s][0]) + len(pairs[s][0])]
        columns = [[pack(own[s][i]) for s in filled] for own in (words, pairs)
                   for i, pack in enumerate((packed_hashes, packed))]
        none, whole = [None] * len(filled), packed_hashes(np.concatenate([own for own, _ in words]))
        last = [whole, None, None, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array([chunk] * (len(filled) + 1), pa.int64()), pa.array([*filled, None], pa.int64()),
             *(pa.array([*column, end], pa.binary()) for column, end in zip(columns, last)),
             pa.array([*none, packed(places)], pa.binary()),
             *(pa.array([*none, column], pa.list_(pa.int64())) for column in (ids, sizes))],
            names=["chunk", "segment", "words", "word_n", "pairs", "pair_n", "tokens", "doc_ids",
                   "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        ids, sizes, learned, waiting = [], [], [], []
        for batch in batches:
            tokens, lengths = tokens_of(batch.column(1).cast(pa.binary()).to_pylist())
            ids += batch.column(0).to_pylist()
            sizes += lengths.tolist()
            learned += batch.column(2).to_pylist()
            waiting.append(tokens)
            if sum(map(len, waiting)) >= GATHERED:
                yield from rows(chunk, ids, sizes, learned, waiting)
                ids, sizes, learned, chunk = [], [], [], chunk + 1
        if ids:
            yield from rows(chunk, ids, sizes, learned, waiting)

    return docs.select("doc_id", "text", ~held_out("doc_id", FOLDS)).mapInArrow(
        run, "chunk long, segment long, words binary, word_n binary, pairs binary, pair_n binary, "
             "tokens binary, doc_ids array<long>, sizes array<long>")


def _model(parts: DataFrame) -> DataFrame:
    """Per segment its words with exact counts, and the filter of its pairs."""
    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        words, n = added(table["words"].to_pylist(), table["word_n"].to_pylist())
        pairs = added(table["pairs"].to_pylist(), table["pair_n"].to_pylist())
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int64()),
                         "known": pa.array([words.tobytes()], pa.binary()),
                         "n": pa.array([n.tobytes()], pa.binary()),
                         "bits": pa.array([filter_of(*pairs)], pa.binary()),
                         "total": pa.array([int(n.sum())], pa.int64()),
                         "distinct": pa.array([len(n)], pa.int64())})

    return parts.select("segment", "words", "word_n", "pairs", "pair_n").groupBy("segment").applyInArrow(
        build, "segment long, known binary, n binary, bits binary, total long, distinct long")


def _looked_up(parts: DataFrame, model: DataFrame) -> DataFrame:
    """Counts of each part's words and levels of its pairs, in the part's order."""
    def look_up(parts: pa.Table, model: pa.Table) -> pa.Table:
        known, n = (np.frombuffer(model[name][0].as_py(), kind)
                    for name, kind in (("known", np.uint64), ("n", np.int64)))
        asked = [[unpacked_hashes(part) for part in parts[name].to_pylist()]
                 for name in ("words", "pairs")]
        words, pairs = map(np.concatenate, asked)
        place = np.searchsorted(known, words)
        there = np.append(known, np.uint64(0))[place] == words
        found = (np.where(there & (place < len(known)), np.append(n, 0)[place], 0),
                 levels_in(model["bits"][0].as_py(), pairs))
        columns = []
        for values, part in zip(found, asked):
            ends = np.cumsum([len(hashes) for hashes in part])
            columns.append(pa.array([packed(values[a:b]) for a, b in zip([0, *ends[:-1]], ends)],
                                    pa.binary()))
        return pa.table([parts["chunk"], parts["segment"], *columns],
                        names=["chunk", "segment", "n", "levels"])

    return (parts.select("segment", "chunk", "words", "pairs").groupBy("segment")
            .cogroup(model.select("segment", "known", "n", "bits").groupBy("segment"))
            .applyInArrow(look_up, "chunk long, segment long, n binary, levels binary"))


def log_probabilities(n: np.ndarray, together: np.ndarray, norm: float) -> np.ndarray:
    """log10 of each token's probability after the one before it, smoothed with its own.

    ``n`` has the tokens' counts and ``together`` those of the pairs that they end. The
    last token is an ``END``, as is the one before the first.
    """
    before = np.roll(n, 1)
    together = np.minimum(np.minimum(together, before), n)
    return np.log10((together + CONTEXT * (n + BASE_COUNT) / norm) / (before + CONTEXT))


def _scored(texts: DataFrame, found: DataFrame, norm: float) -> DataFrame:
    """Scores of all texts of the chunks, from the counts found for each chunk."""
    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("segment")
        n, levels = (np.concatenate([unpacked(part, kind) for part in found[name].to_pylist()])
                     for name, kind in (("n", np.int64), ("levels", np.uint8)))
        sizes = np.array(texts["sizes"][0].as_py(), np.int64)
        places = unpacked(texts["tokens"][0].as_py(), np.uint32)
        tokens = unpacked_hashes(texts["words"][0].as_py())[places]
        together = counts_at(levels)[np.unique(pairs_of(tokens), return_inverse=True)[1]]
        n, starts = n[places], np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": pa.array(texts["doc_ids"][0].as_py(), pa.int64()), "n_tokens": pa.array(sizes),
            "n_known": pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)),
            "base_score": pa.array(np.add.reduceat(np.log10((n + BASE_COUNT) / norm), starts)),
            "score": pa.array(np.add.reduceat(log_probabilities(n, together, norm), starts))})

    return texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def language_scores(docs: DataFrame) -> DataFrame:
    """log10 probability of every whole text, by the model and by word counts alone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The model
    learns from all texts but the held-out tenth of ids. Returns per row: doc_id,
    held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (from word counts with 0.1 added to each), score. A
    null or empty text is an end alone; repeated rows are each returned, and
    counted. An empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = stored(_chunks(docs, size // SEGMENT_BYTES + 1), "text-chunks")
    parts = chunks.where("segment is not null")
    model = stored(_model(parts), "language-model")
    total, distinct = model.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("total", "distinct"))
                                ).first()
    texts = chunks.where("segment is null").select("chunk", "words", "tokens", "doc_ids", "sizes")
    scored = _scored(texts, _looked_up(parts, model), total + BASE_COUNT * (distinct + 1))
    return scored.select(
        "doc_id", held_out("doc_id", FOLDS).alias("held_out"), "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of the stored documents."""
    return language_scores(read_table(spark, root, "documents"))
