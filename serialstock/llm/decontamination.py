"""Benchmark decontamination: BM25 search of all training passages over the test items.

The test items are put in an inverted index whose postings are cut into blocks of
neighbouring items. Every passage of every document is a query. As in block-max
WAND, the sum of its terms' largest weights in a block bounds the score of all the
block's items, so blocks that can't reach the threshold are skipped; the bounds of
all passages of a document are computed together. What is retrieved is then
verified: the passage must hold both the item's question and its answer. A short
answer may differ in a word or two if most of its words follow the question.

Weights are divided by an item's own score, so a score is the share of the item's
BM25 weight that the passage covers, and one threshold fits all items.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.llm.texts import keep_texts, read_table, small_batches

SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # BM25's k1 and b
BLOCKS = 128  # blocks that an index's items are cut into at most
RETRIEVED = 0.4  # share of an item's weight that a passage must cover to be verified
OVERLAP = 0.5  # share of the question's and of the answer's word runs that must be in the passage
SHINGLE = 5  # words of a run
SHORTEST_ITEM = 2  # words of an item at least: a single word identifies nothing
INDEX_CHARACTERS = 4_000_000  # items under one index, which every worker gets a copy of

LETTERS_ONLY = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode(errors="replace").translate(LETTERS_ONLY).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer, what stands before it the question.

    An item of one sentence is its own answer.
    """
    parts = [words for words in map(words_of, re.split(r"(?<=[.!?])\s+|\n+", text)) if words]
    question = [word for words in parts[:-1] for word in words]
    return (question, parts[-1]) if question else (parts[-1], parts[-1]) if parts else ([], [])


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's runs of ``SHINGLE`` words (all of a shorter part) in the passage."""
    size = min(SHINGLE, len(part))
    runs = {tuple(part[i:i + size]) for i in range(len(part) - size + 1)}
    there = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}
    return len(runs & there) / len(runs)


def answer_near(question: list[bytes], answer: list[bytes], passage: list[bytes]) -> float:
    """Share of the answer's words that stand in the passage soon after the question."""
    size = min(SHINGLE, len(question))
    runs = {tuple(question[i:i + size]) for i in range(len(question) - size + 1)}
    ends = [i + size for i in range(len(passage) - size + 1) if tuple(passage[i:i + size]) in runs]
    if not ends:
        return 0.0
    after = Counter(passage[ends[-1]:ends[-1] + len(answer) + SHINGLE])
    return (Counter(answer) & after).total() / len(answer)


class Words:
    """How often words occur in the items of a whole benchmark, and how long the items are."""

    def __init__(self) -> None:
        self.found_in, self.items, self.size, self.longest = Counter(), 0, 0, 0

    def add(self, items: list[tuple[int, str]]) -> None:
        for _, _, _, count in counted(items):
            self.found_in.update(count.keys())
            self.items += 1
            self.size += count.total()
            self.longest = max(self.longest, count.total())


def counted(items: list[tuple[int, str]]):
    """Id, question, answer and word counts of each item that is long enough."""
    for item_id, text in items:
        question, answer = question_and_answer(text)
        words = question if question is answer else question + answer
        if len(words) >= SHORTEST_ITEM:
            yield item_id, question, answer, Counter(words)


class Index:
    """Inverted index of items: per term and block, the items with their weights, and the largest.

    The items may be a part of a benchmark; ``known`` describes the whole one.
    """

    def __init__(self, items: list[tuple[int, str]], known: Words):
        self.ids, self.parts, counts = [], [], []
        for item_id, question, answer, count in counted(items):
            self.ids.append(item_id)
            self.parts.append((question, answer))
            counts.append(count)
        sizes = [count.total() for count in counts]
        mean = known.size / max(known.items, 1)
        found_in = dict.fromkeys(word for count in counts for word in count)
        rarity = {word: math.log(1 + (known.items - n + 0.5) / (n + 0.5))
                  for word in found_in for n in [known.found_in[word]]}
        self.longest = known.longest
        self.term_of = {word: term for term, word in enumerate(found_in)}
        self.most = np.zeros((len(found_in), min(len(counts), BLOCKS)), np.float32)
        self.postings = defaultdict(list)
        for item, (count, size) in enumerate(zip(counts, sizes)):
            block = item * self.most.shape[1] // len(counts)
            damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * size / mean)
            weights = {word: rarity[word] * n * (SATURATION + 1) / (n + damping)
                       for word, n in count.items()}
            whole = sum(weights.values())
            for word, weight in weights.items():
                term = self.term_of[word]
                self.postings[term, block].append((item, weight / whole))
                self.most[term, block] = max(self.most[term, block], weight / whole)

    def search(self, terms: list[int], block: int) -> list[int]:
        """Items of the block of which ``terms`` cover the share ``RETRIEVED``."""
        scores = defaultdict(float)
        for term in terms:
            for item, weight in self.postings.get((term, block), ()):
                scores[item] += weight
        return [item for item, score in scores.items() if score >= RETRIEVED]

    def matches(self, text: str) -> dict[int, tuple[float, float]]:
        """Items found in any passage of the text, with the overlap of question and answer.

        Passages are twice as long as the longest item and start every half
        passage, so every item that stands in the text is whole in one.
        """
        words, step, unknown = words_of(text), self.longest, len(self.term_of)
        get = self.term_of.get
        terms = np.fromiter((get(word, unknown) for word in words), np.int64, len(words))
        places = np.flatnonzero(terms < unknown)
        if not len(places):
            return {}
        # Each half passage belongs to the passage that starts with it and to the one before.
        begun = places // step * unknown + terms[places]
        pairs = np.unique(np.concatenate([begun, begun[places >= step] - unknown]))
        passages, known = pairs // unknown, pairs % unknown
        first = np.flatnonzero(np.diff(passages, prepend=-1))
        bounds = np.add.reduceat(self.most[known], first)
        best: dict[int, tuple[float, float]] = {}
        for row, block in np.argwhere(bounds >= RETRIEVED - 1e-4).tolist():
            end = first[row + 1] if row + 1 < len(first) else len(known)
            start = int(passages[first[row]]) * step
            for item in self.search(known[first[row]:end].tolist(), block):
                passage = words[start:start + 2 * step]
                parts = self.parts[item]
                question, answer = (overlap(part, passage) for part in parts)
                if question >= OVERLAP and len(parts[1]) <= SHINGLE and parts[0] is not parts[1]:
                    answer = max(answer, answer_near(*parts, passage))
                if question >= OVERLAP and answer >= OVERLAP:
                    best[item] = max(best.get(item, (0.0, 0.0)), (question, answer))
        return best


def _indexes(benchmark: DataFrame) -> list:
    """The whole benchmark under one index for each ``INDEX_CHARACTERS``, sent to the workers."""
    spark = benchmark.sparkSession
    texts = benchmark.where("text is not null").select("item_id", "text").distinct()
    slices = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARACTERS + 1

    def part(number: int) -> list[tuple[int, str]]:
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == number)
        return [tuple(row) for row in own.orderBy("item_id", "text").collect()]

    known = Words()
    for number in range(slices):
        known.add(part(number))
    return [spark.sparkContext.broadcast(Index(part(number), known)) for number in range(slices)]


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, question_overlap, answer_overlap) for each test item that a text holds.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Null and empty texts match nothing, nor do
    items of a single word. Repeated documents are each returned. Either table may be
    empty. A benchmark over ``INDEX_CHARACTERS`` is searched in several indexes, one
    after the other, which weigh words alike.
    """
    def matches(shared) -> DataFrame:
        def run(batches):
            index = shared.value
            for batch in batches:
                rows = [(doc_id, index.ids[item], *overlaps)
                        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                        if text and index.ids for item, overlaps in index.matches(text).items()]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    names=["doc_id", "item_id", "question_overlap", "answer_overlap"])

        return docs.select("doc_id", "text").mapInArrow(
            run, "doc_id long, item_id long, question_overlap double, answer_overlap double")

    small_batches(docs.sparkSession)
    return reduce(DataFrame.union, map(matches, _indexes(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item; columns stay as they are."""
    def clean(docs: DataFrame, shared) -> DataFrame:
        def good(texts: list[bytes]) -> list[bool]:
            index = shared.value
            return [not (text and index.ids and index.matches(text.decode(errors="replace")))
                    for text in texts]

        return keep_texts(docs, good)

    return reduce(clean, _indexes(benchmark), docs)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Test items found in the stored documents."""
    return contaminated_documents(read_table(spark, root, "documents"),
                                  read_table(spark, root, "benchmark"))
