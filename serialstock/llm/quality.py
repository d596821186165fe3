"""Text quality by positive-unlabelled learning.

Only trusted good documents and unlabelled web text are needed. A small neural
network over style features minimises the non-negative unbiased risk: the loss
on positives, weighted by the class prior, plus the loss of calling unlabelled
text bad, less the part of it that hidden positives cause. That difference
can't be negative in truth, so training steps back when it becomes so. The class
prior is estimated as the share of good ones among the documents judged so far.
"""

from __future__ import annotations

import zlib
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.llm.texts import held_out, keep_texts, map_texts, read_table, stored

SAMPLE = 20_000  # positives, and unlabelled documents, that a model is fitted on at most
FOLDS = 5
THRESHOLD = 0.3
HIDDEN, STEPS, RATE, DECAY = 16, 600, 0.02, 1.0

# Characters counted together; what is in no group (other symbols) is group 0, non-ASCII the last.
GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r",
          ".,;:", "'\"-()", "!?", "|"]
GROUP_OF = bytes(next((n for n, group in enumerate(GROUPS, 1) if chr(byte) in group),
                      len(GROUPS) + 1 if byte > 127 else 0) for byte in range(256))


def style(text: bytes) -> list[float]:
    """Features of how a text is written: kinds of characters, word lengths and repetition."""
    words, lines = text.split(), text.split(b"\n")
    n, size = max(len(words), 1), max(len(text), 1)
    groups = np.bincount(np.frombuffer(text.translate(GROUP_OF), np.uint8),
                         minlength=len(GROUPS) + 2)
    return [*np.sqrt(groups / size).tolist(), np.log1p(len(words)), np.log1p(size / n),
            sum(map(eq, words, words[1:])) / n, len(set(words)) / n, len(set(lines)) / len(lines),
            len(zlib.compress(text, 1)) / (size + 20)]


def style_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of each whole text."""
    def run(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array([style(text) for text in texts], pa.list_(pa.float64()))]

    return map_texts(docs, ["doc_id"], "text", run, "doc_id long, features array<double>")


class Network:
    """One hidden layer over standardised features."""

    def __init__(self, features: np.ndarray):
        draw = np.random.default_rng(7)
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-3
        self.weights = [draw.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN)),
                        np.zeros(HIDDEN), draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]

    def _hidden(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.clip((features - self.mean) / self.scale, -8, 8)
        return inputs, np.tanh(inputs @ self.weights[0] + self.weights[1])

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._hidden(features)[1] @ self.weights[2] + self.weights[3]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features))

    def fit(self, features: np.ndarray, slope) -> Network:
        """Adam steps; ``slope`` maps the logits to the risk's derivative by each of them."""
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for step in range(1, STEPS + 1):
            inputs, hidden = self._hidden(features)
            by_logit = slope(hidden @ self.weights[2] + self.weights[3])
            back = np.outer(by_logit, self.weights[2]) * (1 - hidden ** 2)
            gradients = [inputs.T @ back, back.sum(0), hidden.T @ by_logit, by_logit.sum(keepdims=True)]
            for i, gradient in enumerate(gradients):
                gradient = gradient + DECAY / len(features) * self.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * gradient
                second[i] = 0.99 * second[i] + 0.01 * gradient ** 2
                self.weights[i] = self.weights[i] - RATE * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
        return self


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray,
                            prior: float) -> Network:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss."""
    features = np.concatenate([positive, unlabelled])
    known = np.arange(len(features)) < len(positive)
    share = np.where(known, 1 / len(positive), 1 / len(unlabelled))

    def slope(logits: np.ndarray) -> np.ndarray:
        called_bad = np.logaddexp(0, logits) * share
        hidden_part = np.where(known, -prior, 1.0)
        as_negative = hidden_part * share * sigmoid(logits)
        if (called_bad * hidden_part).sum() < 0:
            return -as_negative
        return as_negative - np.where(known, prior * share * sigmoid(-logits), 0)

    return Network(features).fit(features, slope)


def _sample(features: DataFrame, rows: int) -> np.ndarray:
    """Features of at most ``rows`` documents, taken by a hash of their ids."""
    taken = (features.orderBy(F.xxhash64("doc_id"), "features").limit(rows)
             .select("features").toPandas())
    return np.array(taken["features"].tolist())


def _fitted(features: DataFrame, labels: DataFrame, sample: int, prior: float | None) -> Network | None:
    """A model learned from bounded samples of the ``features``; none without both kinds of text."""
    learn = features.where(~held_out("doc_id", FOLDS))
    marked = labels.where("quality is not null").select("doc_id").distinct()
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    positive = _sample(learn.join(trusted, "doc_id", "left_semi"), sample)
    unlabelled = _sample(learn.join(marked, "doc_id", "left_anti"), sample)
    if prior is None:
        judged, good = (labels.where(~held_out("doc_id", FOLDS) & F.col("quality").isNotNull())
                        .agg(F.count("quality"), F.sum("quality")).first())
        prior = ((good or 0) + 1) / (judged + 2)
    if not len(positive) or not len(unlabelled):
        return None
    return fit_positive_unlabelled(positive, unlabelled, prior)


def _judged(model: Network | None, features: list[list[float]]) -> np.ndarray:
    return model.scores(np.array(features)) if model and features else np.ones(len(features))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                   prior: float | None = None) -> DataFrame:
    """Score the quality of every whole text from 0 to 1.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1: trusted good); other columns are ignored. The model is
    fitted on at most ``sample`` positives and as many unlabelled documents,
    none of them from the held-out fifth of ids. Give ``prior``, the share of
    good documents, where the judged ones aren't typical. Returns per row: doc_id,
    held_out, score, predicted (score at least 0.3). Null and empty texts are
    scored like any other; repeated rows are each returned. Without positives
    or unlabelled text to learn from, every score is 1: nothing is judged bad. An
    empty table gives an empty result.
    """
    features = stored(style_features(docs), "style")
    model = _fitted(features, labels, sample, prior)

    def run(batches):
        for batch in batches:
            scores = _judged(model, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return (features.mapInArrow(run, "doc_id long, score double")
            .select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted to be of low quality; columns stay as they are."""
    model = _fitted(stored(style_features(docs), "style"), labels, SAMPLE, None)
    return keep_texts(docs, lambda texts: (
        _judged(model, [style(text) for text in texts]) >= THRESHOLD).tolist())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the stored documents."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
