"""Fill-in-the-middle training texts, cut between code points.

Each text is split into prefix, middle and suffix and written with markers in an
order that lets a model learn to fill the gap. Cuts are found on the UTF-8 bytes of
a whole batch, read as 64-bit words: bit arithmetic marks the last byte of every
code point, a bit count per word and its running sum give the word that holds the
n-th mark, and the place within that word follows from sums over its eight bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.llm.texts import read_table, small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_FROM = 90  # of 100 texts, those from here on stay plain
SUFFIX_FIRST = 20  # of 100 rearranged texts, those that begin with their suffix
LOW_BITS = np.uint64(0x0101010101010101)  # the lowest bit of each byte of a word


class CodePoints:
    """Numbers and places of the code points in valid UTF-8 bytes."""

    def __init__(self, data: np.ndarray) -> None:
        words = np.append(data, np.full(16 - len(data) % 8, 0x80, np.uint8)).view("<u8")
        following = words >> np.uint64(7) & ~(words >> np.uint64(6)) & LOW_BITS  # bytes 10xxxxxx
        first = following ^ LOW_BITS
        # A byte ends a code point if the next byte begins one.
        self.ends = first >> np.uint64(8) | np.roll(first, -1) << np.uint64(56)
        if len(data):
            last = len(data) - 1
            self.ends[last // 8] |= np.uint64(1 << last % 8 * 8)
        counts = np.bitwise_count(self.ends).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def up_to(self, places: np.ndarray) -> np.ndarray:
        """How many code points end before each byte place."""
        word, byte = places // 8, (places % 8).astype(np.uint64)
        mask = (np.uint64(1) << byte * np.uint64(8)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.ends[word] & mask)

    def place_after(self, numbers: np.ndarray) -> np.ndarray:
        """The byte place where each number of code points has ended."""
        word = np.searchsorted(self.before, numbers, "left") - 1
        word = np.maximum(word, 0)
        wanted = (numbers - self.before[word]).astype(np.uint64)
        # Each byte of `sums` counts the marks up to it; bytes that hold fewer than wanted lie before the cut.
        sums = self.ends[word] * LOW_BITS
        high = LOW_BITS << np.uint64(7)
        enough = ((sums | high) - wanted * LOW_BITS) & high
        return np.where(wanted > 0, word * 8 + 9 - np.bitwise_count(enough), 0)


def draws(doc_id: int | None) -> list[int]:
    """Four numbers under 2**32 that depend on the id alone."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearranged(ids: list[int | None], texts: pa.Array) -> list[pa.Array]:
    """Length, form, prefix length, middle length and output of each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    points = CodePoints(data)
    starts = points.up_to(offsets)
    n, starts = np.diff(starts), starts[:-1]
    h = np.array([draws(i) for i in ids], np.int64).reshape(-1, 4)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    places = [np.where(cut == 0, offsets[:-1], points.place_after(starts + cut)) for cut in cuts.T]
    marked = np.zeros(len(texts), bool)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (h[:, 2] % 100 >= PLAIN_FROM)
    suffix_first = h[:, 3] % 100 < SUFFIX_FIRST
    p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))
    raw, outputs = data.tobytes(), []
    for start, a, b, end, whole, spm in zip(offsets[:-1].tolist(), *(x.tolist() for x in places),
                                            offsets[1:].tolist(), plain, suffix_first):
        if whole:
            outputs.append(raw[start:end])
        elif spm:
            outputs.append(b"".join([s, raw[b:end], p, raw[start:a], m, raw[a:b]]))
        else:
            outputs.append(b"".join([p, raw[start:a], s, raw[b:end], m, raw[a:b]]))
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    return [pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(cuts[:, 0], mask=plain),
            pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(outputs, pa.binary())]


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """Rearrange every whole text for fill-in-the-middle training.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per row:
    doc_id, n (code points), form, prefix_chars, middle_chars, output. The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: a tenth of the
    texts, empty or null ones and those that hold a marker stay as they are, with null
    lengths. Cuts and forms depend on the id alone, so repeated rows give equal results; a
    null id counts as an empty one. An empty table gives an empty result.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *rearranged(batch.column(0).to_pylist(), texts)],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    ).withColumn("output", F.col("output").cast("string"))


def restored(output: str, form: str) -> Column:
    """The text that ``fill_in_middle`` rearranged: each marker stands in it exactly once."""
    head = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    first, second = ((F.substring_index(F.substring_index(head, between, 1), start, -1),
                      F.substring_index(head, between, -1))
                     for start, between in ((PREFIX, SUFFIX), (SUFFIX, PREFIX)))
    return (F.when(F.col(form) == "psm", F.concat(first[0], middle, first[1]))
            .when(F.col(form) == "spm", F.concat(second[1], middle, second[0]))
            .otherwise(F.col(output)))


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every stored document's rearranged text and of the text rebuilt from it."""
    return fill_in_middle(read_table(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
