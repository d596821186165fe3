"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are judged as a whole, so the tokens to learn from are labelled first:
cues (whole words and word beginnings) that stand in toxic documents far more often
than clean ones explain would mark a toxic document's tokens. A chain with two
states, clean and toxic, is then trained on these labelled tokens. Forward-backward
marginals give the toxic tokens of every text, and together the text's score.

Most tokens carry no cue and look alike to the chain. A run of them is one power of
a 2 by 2 matrix, so long texts cost little more than finding their cues.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.llm.texts import held_out, map_texts, read_table, small_batches, stored

FOLDS = 5
THRESHOLD = 0.5
SAMPLE, PIECES = 10_000, 5_000  # judged documents, and pieces of them, to learn from at most
EVIDENCE = 11.0  # log-likelihood ratio from which a cue counts
PURITY = 0.9  # share of a cue's toxic documents that clean ones must leave unexplained
BEGINNINGS = (3, 4, 5)  # characters of a word's beginning that are a cue
PIECE = 32  # tokens of a training piece
STEPS, RATE, DECAY = 120, 0.2, 1e-6
REMEMBERED = 500_000  # words whose cues a worker keeps

LETTERS_ONLY = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words without ASCII punctuation, with A-Z in lower case."""
    return text.translate(LETTERS_ONLY).lower().split()


def cues_of(word: bytes) -> list[str]:
    """The whole word and its beginnings."""
    word = word.decode(errors="replace").lower()
    return [f"{word} ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def different_texts(judged: DataFrame) -> DataFrame:
    """``judged`` (text, toxic) with one of each group of copies, which would pass for evidence.

    Texts count as copies if they have the same smallest hash of three words in
    a row, for any of three ways of hashing.
    """
    def smallest(texts: list[bytes]) -> list[pa.Array]:
        runs = [{b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))}
                for words in map(words_of, texts)]
        return [pa.array([min(xxhash.xxh64_intdigest(run, seed) >> 1 for run in found)
                          for found in runs], pa.int64()) for seed in range(3)]

    keyed = map_texts(judged, ["text", "toxic"], "text", smallest,
                      "text string, toxic int, first long, second long, third long")
    for key in ("first", "second", "third"):
        keyed = keyed.dropDuplicates([key])
    return keyed.select("text", "toxic")


def toxic_cues(judged: DataFrame) -> list[str]:
    """Cues that toxic documents of ``judged`` (text, toxic) hold far more often than clean ones."""
    def count(batches):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0).cast(pa.binary()).to_pylist(),
                                   batch.column(1).to_pylist()):
                seen[toxic].update({cue for word in set(words_of(text or b""))
                                    for cue in cues_of(word)})
            cues = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(cues, pa.string()), *(pa.array([seen[t][c] for c in cues], pa.int64())
                                                for t in (0, 1))], names=["cue", "clean", "toxic"])

    documents = dict(judged.groupBy("toxic").count().collect())
    expected = (F.col("clean") + 0.5) * documents.get(1, 0) / (documents.get(0, 0) + 1)
    evidence = F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected
    found = (judged.select("text", "toxic")
             .mapInArrow(count, "cue string, clean long, toxic long")
             .groupBy("cue").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(expected <= (1 - PURITY) * F.col("toxic")).where(evidence >= EVIDENCE))
    return [row.cue for row in found.select("cue").orderBy("cue").collect()]


class CueTable(dict):
    """Word to the places of its cues among ``cues``; ``len(cues)`` fills what is missing."""

    def __init__(self, cues: list[str]):
        super().__init__()
        self.place = {cue: i for i, cue in enumerate(cues)}

    def __missing__(self, word: bytes) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = [self.place.get(cue, len(self.place)) for cue in cues_of(word)]
        self[word] = found + [len(self.place)] * (len(BEGINNINGS) + 1 - len(found))
        return self[word]


def labelled_pieces(judged: DataFrame, cues: list[str], rows: int) -> np.ndarray:
    """At most ``rows`` pieces of ``PIECE`` tokens: each token's label and cues.

    Half of them hold toxic tokens, as far as there are so many. Short pieces
    are filled up with clean tokens without cues.
    """
    def cut(batches):
        table, blank = CueTable(cues), [0] + [len(cues)] * (len(BEGINNINGS) + 1)
        for batch in batches:
            pieces = []
            for text, toxic in zip(batch.column(0).cast(pa.binary()).to_pylist(),
                                   batch.column(1).to_pylist()):
                found = [table[word] for word in words_of(text or b"")]
                tokens = [[int(toxic and min(c) < len(cues)), *c] for c in found]
                for start in range(0, len(tokens), PIECE):
                    piece = tokens[start:start + PIECE]
                    pieces.append(piece + [blank] * (PIECE - len(piece)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([any(t[0] for t in piece) for piece in pieces], pa.bool_()),
                 pa.array([[x for t in piece for x in t] for piece in pieces],
                          pa.list_(pa.int32()))], names=["toxic", "tokens"])

    pieces = judged.select("text", "toxic").mapInArrow(cut, "toxic boolean, tokens array<int>")
    taken = [pieces.where(F.col("toxic") == toxic).orderBy(F.xxhash64("tokens"), "tokens")
             .limit(rows // 2).toPandas() for toxic in (True, False)]
    tokens = [row for part in taken for row in part["tokens"].tolist()]
    return np.array(tokens, np.int64).reshape(len(tokens), PIECE, len(BEGINNINGS) + 2)


class Chain:
    """Two-state chain: per cue a weight for the toxic state, and weights of the four transitions."""

    def __init__(self, cues: list[str]):
        self.cues = cues
        self.weights = np.zeros(len(cues) + 1)  # the last belongs to no cue
        self.plain = np.zeros(1)  # of every toxic token
        self.steps = np.zeros((2, 2))

    def fit(self, pieces: np.ndarray) -> Chain:
        """Raise the likelihood of the labelled pieces by gradient steps (Adam)."""
        labels, cues = pieces[:, :, 0], pieces[:, :, 1:]
        parameters = [self.weights, self.plain, self.steps]
        first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        moves = np.array([[np.mean((labels[:, :-1] == a) & (labels[:, 1:] == b)) for b in (0, 1)]
                          for a in (0, 1)])
        for step in range(1, STEPS + 1):
            single, double = self._marginals(self.weights[cues].sum(-1) + self.plain)
            miss = (labels - single) / labels.size
            by_cue = np.bincount(cues.ravel(), np.repeat(miss.ravel(), cues.shape[-1]),
                                 len(self.weights))
            by_cue[-1] = 0
            for i, gradient in enumerate((by_cue, miss.sum(keepdims=True)[0], moves - double)):
                gradient = gradient - DECAY * parameters[i]
                first[i] = 0.9 * first[i] + 0.1 * gradient
                second[i] = 0.99 * second[i] + 0.01 * gradient ** 2
                parameters[i] += RATE * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of the toxic state per token of many pieces, and the mean of each transition's."""
        state = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], -1)
        step, length = np.exp(self.steps), scores.shape[1]
        ahead, back = state.copy(), np.ones_like(state)
        for i in range(1, length):
            ahead[:, i] *= ahead[:, i - 1] @ step
            ahead[:, i] /= ahead[:, i].sum(-1, keepdims=True)
        for i in range(length - 2, -1, -1):
            back[:, i] = (back[:, i + 1] * state[:, i + 1]) @ step.T
            back[:, i] /= back[:, i].sum(-1, keepdims=True)
        single = ahead * back
        double = ahead[:, :-1, :, None] * step * (state * back)[:, 1:, None, :]
        return (single[..., 1] / single.sum(-1),
                (double / double.sum((-1, -2), keepdims=True)).mean((0, 1)))

    def run_powers(self, lengths: np.ndarray) -> np.ndarray:
        """Weights of going through runs of tokens without cues, one 2 by 2 matrix per length."""
        own = np.exp(self.steps) * np.array([1.0, np.exp(self.plain[0])])
        values, vectors = np.linalg.eig(own)
        grown = (values / np.abs(values).max()) ** lengths[:, None]
        return np.maximum(np.real((vectors * grown[:, None, :]) @ np.linalg.inv(vectors)), 1e-300)

    def marginals(self, places: np.ndarray, scores: np.ndarray, length: int) -> np.ndarray:
        """Chance of the toxic state at the tokens with cues, of a text of ``length`` tokens."""
        runs = self.run_powers(np.diff([-1, *places, length]) - 1)
        step, own = np.exp(self.steps), np.exp(np.clip(scores, -30, 30))
        ahead, back = np.empty((len(places), 2)), np.empty((len(places), 2))
        before = np.array([1.0, np.exp(self.plain[0])]) if places[0] else None
        if before is not None:  # the text starts with a run: its first token has no step into it
            before = before @ self.run_powers(places[:1] - 1)[0] @ step
        for i in range(len(places)):
            if i:
                before = ahead[i - 1] @ runs[i] @ step
            ahead[i] = [1, own[i]] if before is None else before * [1, own[i]]
            ahead[i] /= ahead[i].sum()
        after = runs[-1].sum(1)
        for i in range(len(places) - 1, -1, -1):
            back[i] = after / after.sum()
            after = runs[i] @ step @ (back[i] * [1, own[i]])
        both = ahead * back
        return both[:, 1] / both.sum(1)


def _spans(text: bytes, words: list[bytes], toxic: set[int]) -> list[dict[str, int]]:
    """Character offsets of the words whose places are in ``toxic``."""
    lowered, at, spans = text.translate(LETTERS_ONLY).lower(), 0, []
    for place, word in enumerate(words):
        at = lowered.index(word, at)
        if place in toxic:
            start = len(text[:at].decode(errors="replace"))
            spans.append({"start": start,
                          "end": start + len(text[at:at + len(word)].decode(errors="replace"))})
        at += len(word)
    return spans


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                    pieces: int = PIECES) -> DataFrame:
    """Score the toxicity of every whole text from 0 to 1 and find the offending words.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic``; other columns are ignored. The chain learns from at most
    ``sample`` judged documents, none of them from the held-out fifth of ids, and from at
    most ``pieces`` pieces of ``PIECE`` tokens of them. It judges every text.
    Returns per row: doc_id, held_out, score (chance that any word is toxic),
    predicted (score at least 0.5), spans (start and end in characters of words
    more likely toxic than not). Null and empty texts score 0; so do all texts
    where there are no toxic documents to learn from. Repeated rows are each
    returned, and an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    judged = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
                           & ~held_out("doc_id", FOLDS))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    learn = stored(different_texts(docs.select("doc_id", "text").join(F.broadcast(judged), "doc_id")),
                   "judged-texts")
    cues = toxic_cues(learn)
    chain = Chain(cues)
    if cues:
        chain.fit(labelled_pieces(learn, cues, pieces))

    def run(texts: list[bytes]) -> list[pa.Array]:
        table, none = CueTable(chain.cues), len(chain.cues)
        scores, spans = [], []
        for text in texts:
            words = words_of(text)
            marked = {word: table[word] for word in set(words)}
            marked = {word: chain.weights[cues].sum() for word, cues in marked.items()
                      if min(cues) < none}
            places = [i for i, word in enumerate(words) if word in marked] if marked else []
            if not words or not chain.cues:
                scores.append(0.0)
                spans.append([])
                continue
            places = places or [len(words) // 2]  # tokens without cues are alike: one speaks for all
            own = np.array([marked.get(words[i], 0.0) for i in places]) + chain.plain
            chances = chain.marginals(np.array(places), own, len(words))
            scores.append(float(1 - np.prod(1 - chances)))
            toxic = {place for place, chance in zip(places, chances) if chance > 0.5}
            spans.append(_spans(text, words, toxic) if toxic else [])
        return [pa.array(scores, pa.float64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]

    scored = map_texts(docs, ["doc_id"], "text", run,
                       "doc_id long, score double, spans array<struct<start:int,end:int>>")
    return scored.select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of the stored documents."""
    return toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
