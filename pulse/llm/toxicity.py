"""Toxicity scores from a subword-bag classifier.

Every word is described by its character n-grams and by itself.  Each of these
features has an embedding vector; a text is the average of its words' vectors, and a
linear softmax over that average gives the probability that the text is toxic.
Embeddings and softmax are trained together.  A misspelt or inflected insult that
training never saw shares most n-grams with known ones, and so most of its vector.

The classifier is fitted on a bounded sample of labelled texts (``rows_per_class``),
whatever the size of the labelled set.  Because everything after the embedding is
linear, a trained model boils down to one number per feature, a few hundred
kilobytes that scoring tasks read by broadcast.
"""

from __future__ import annotations

import ctypes
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
#: Labelled rows of each class that the classifier is fitted on at most.
ROWS_PER_CLASS = 1500
#: Features share this many embedding vectors by hashing.
BUCKETS = 1 << 17
NGRAM_SIZES = (3, 4, 5, 6)
#: Standard errors by which a feature's frequency must differ between the classes.
SIGNIFICANCE = 4.0
#: Mean share of a feature in texts at which its weight is halved.
RARITY = 1e-4
DIMENSIONS = 4
STEPS = 100
LEARNING_RATE = 0.05
#: Pull of the embeddings towards zero.
DECAY = 1e-4
#: Scale of the averages, which are small where few of a text's words tell anything.
GAIN = 100.0
_WORDS_REMEMBERED = 1 << 17


def features(word: str) -> list[int]:
    """Buckets of a word's character n-grams, its ends marked, and of the whole word."""
    marked = f"<{word}>".encode("utf-32-le", "surrogatepass")
    length = len(marked)
    found = [
        zlib.crc32(marked[at : at + 4 * size]) % BUCKETS
        for size in NGRAM_SIZES
        for at in range(0, length - 4 * size + 1, 4)
    ]
    found.append(zlib.crc32(marked, 1) % BUCKETS)
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: what each feature adds to the log-odds of a text made of it alone."""

    weights: np.ndarray
    bias: float

    def scorer(self) -> WordScores:
        return WordScores(self.weights)

    def probability(self, text: str | None, scores: WordScores) -> float:
        """Probability that a text is toxic; a text without words gets what the bias says."""
        words = WORD.findall((text or "").lower())
        mean = sum(map(scores.__getitem__, words)) / len(words) if words else 0.0
        return float(1.0 / (1.0 + np.exp(-np.clip(mean + self.bias, -60, 60))))


class WordScores(dict):
    """Mean feature weight of each word, worked out when the word is first met."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        used = np.flatnonzero(weights)
        self.weights = dict(zip(used.tolist(), weights[used].tolist(), strict=True))

    def __missing__(self, word: str) -> float:
        if len(self) >= _WORDS_REMEMBERED:
            self.clear()
        found, weights = features(word), self.weights
        score = self[word] = sum([weights[f] for f in found if f in weights]) / len(found)
        return score


class _Rows:
    """Sparse matrix with non-empty rows, for products with dense matrices on both sides."""

    def __init__(self, rows: list[np.ndarray], values: list[np.ndarray], width: int):
        sizes = [len(r) for r in rows]
        self.width = width
        self.columns = np.concatenate(rows)
        self.values = np.concatenate(values).astype(np.float32)[:, None]
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        order = np.argsort(self.columns, kind="stable")
        self.rows_by_column = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)[order]
        self.values_by_column = self.values[order]
        self.used, self.column_starts = np.unique(self.columns[order], return_index=True)

    def times(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(dense[self.columns] * self.values, self.starts, axis=0)

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        out = np.zeros((self.width, dense.shape[1]), np.float32)
        out[self.used] = np.add.reduceat(
            dense[self.rows_by_column] * self.values_by_column, self.column_starts, axis=0
        )
        return out


def _feature_shares(words: Counter) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text, and the share of each in the average of its words' features."""
    found = [features(word) for word in words]
    sizes = np.array([len(f) for f in found])
    weights = np.repeat(np.array(list(words.values())) / words.total() / sizes, sizes)
    shares = np.bincount(np.concatenate(found), weights=weights, minlength=BUCKETS)
    used = np.flatnonzero(shares).astype(np.int32)
    return used, shares[used]


def _telling(shares: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Weight of each feature in the average, 0 for those equally common in both classes.

    The difference of the two shares of texts that hold a feature must be beyond chance.
    Among the rest, frequent features weigh less, as they say little by being there.
    """
    within = [np.zeros(BUCKETS), np.zeros(BUCKETS)]
    mass = np.zeros(BUCKETS)
    for (used, share), y in zip(shares, toxic, strict=True):
        within[y][used] += 1
        mass[used] += share / len(toxic)
    sizes = np.bincount(toxic, minlength=2)
    either = (within[0] + within[1] + 1) / (len(toxic) + 2)
    chance = np.sqrt(either * (1 - either) * (1 / sizes[0] + 1 / sizes[1]))
    differs = np.abs(within[1] / sizes[1] - within[0] / sizes[0]) >= SIGNIFICANCE * chance
    return np.where(differs & (within[0] + within[1] >= 3), RARITY / (RARITY + mass), 0)


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Train embeddings and softmax together on texts labelled 0 or 1.

    Both classes weigh the same, however many texts each has.  With texts of one class
    only, or none, the model tells nothing apart and gives every text the share of
    toxic texts, with one more of each class counted in.
    """
    bags = [Counter(WORD.findall((text or "").lower())) for text in texts]
    labels = np.array([y for y, bag in zip(toxic, bags, strict=True) if bag], np.int64)
    blank = ToxicityModel(
        np.zeros(BUCKETS, np.float32), float(np.log((sum(toxic) + 1) / (len(toxic) - sum(toxic) + 1)))
    )
    if len(set(labels.tolist())) < 2:
        return blank
    shares = [_feature_shares(bag) for bag in bags if bag]
    weight = _telling(shares, labels)
    if not weight.any():
        return blank
    # An entry of weight 0 keeps the row of a text without telling features.
    none = np.zeros(1, np.int32)
    rows = [np.append(used[weight[used] > 0], none) for used, _ in shares]
    values = [np.append((s * weight[used])[weight[used] > 0], 0) for used, s in shares]
    del shares
    averages = _Rows(rows, values, BUCKETS)

    random = np.random.default_rng(0)
    embeddings = random.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    truth = np.eye(2, dtype=np.float32)[labels]
    balance = (0.5 / truth.mean(axis=0))[labels][:, None] / len(labels)
    parameters = [embeddings, softmax, bias]
    momentum = [np.zeros_like(p) for p in parameters]
    spread = [np.zeros_like(p) for p in parameters]
    for step in range(1, STEPS + 1):
        vectors = averages.times(embeddings)
        vectors = (vectors - vectors.mean(axis=0)) * GAIN
        logits = vectors @ softmax + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - truth) * balance
        back = error @ softmax.T * GAIN
        gradients = [
            averages.transposed_times(back - back.mean(axis=0)) + DECAY * embeddings,
            vectors.T @ error,
            error.sum(axis=0),
        ]
        for p, g, m, s in zip(parameters, gradients, momentum, spread, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    direction = (softmax[:, 1] - softmax[:, 0]) * GAIN
    centre = float(averages.times(embeddings).mean(axis=0) @ direction)
    weights = (embeddings @ direction * weight).astype(np.float32)
    return ToxicityModel(weights, float(bias[1] - bias[0]) - centre)


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on labelled documents.

    Of each class at most ``rows_per_class`` documents are read, chosen by a hash of
    their id, so the choice is random but the same each time.  Of documents with the same
    id the first text in order is read.  Labels other than 0 and 1, labels without a
    document and documents without a label are left out.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    known = known.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y"))
    order = [F.xxhash64("id"), F.col("id")]
    chosen = [known.where(F.col("y") == y).orderBy(*order).limit(rows_per_class) for y in (0, 1)]
    chosen = F.broadcast(chosen[0].unionAll(chosen[1]))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = texts.join(chosen, "id").groupBy("id", "y").agg(F.min("text").alias("text")).collect()
    sample.sort(key=lambda row: (row.id, row.text or "", row.y))
    model = fit([r.text for r in sample], [r.y for r in sample])
    release_memory()
    return model


def release_memory() -> None:
    """Give freed memory back to the system, where the C library would keep it for later."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Column with the probability that each text is toxic, from its whole text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = _scorer(model)
        return pa.array([model.probability(t.as_py(), scores) for t in texts], pa.float64())

    return score(text)


_SCORERS: dict[tuple[int, float], WordScores] = {}


def _scorer(model: ToxicityModel) -> WordScores:
    """The word scores that this worker process has gathered for a model."""
    key = (zlib.crc32(model.weights.tobytes()), model.bias)
    if key not in _SCORERS:
        _SCORERS.clear()
        _SCORERS[key] = model.scorer()
    return _SCORERS[key]
