"""Grade the toxicity of documents with cumulative-link ordinal regression.

One weight per word feature is shared by all grades; ordered thresholds cut
the score into grades.  The model is fitted on a bounded sample of labelled
documents and then scores every document where it is read.

The labels only say whether a document is toxic.  Its grade is derived from
how many different words it holds that labelled toxic documents have far more
often than others: up to one gives grade 1, two grade 2, more grade 3.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.arrow import int64, map_slices, once_per_worker, read_table
from logwatch.llm.licenses import words_of

FEATURES = 1 << 18
BEGINNINGS = (4, 5, 6, 7)
REMEMBERED = 600_000
GRADES = 4
# Labelled documents the model is fitted on, at most.
SAMPLE_ROWS = 20_000
EPOCHS, BATCH = 15, 64
# A word tells of toxicity if toxic documents have it so many times as often as others.
TELLING = 8.0


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def above(self, scores: np.ndarray) -> np.ndarray:
        """The chance of each grade from 1 up being reached, one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


class Features:
    """The distinct words of a text and their beginnings, as feature numbers.

    Beginnings let inflected and compound forms of a word share its weight.
    """

    def __init__(self):
        self.known: dict[bytes, bytes] = {}

    def of_word(self, word: bytes) -> bytes:
        text = word.decode()
        parts = [text, *("^" + text[:n] for n in BEGINNINGS if len(text) > n)]
        return np.array([crc32(p.encode()) % FEATURES for p in parts], dtype=np.int32).tobytes()

    def __call__(self, text: str | None) -> np.ndarray:
        words = set(words_of((text or "").lower()))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in words:
            if word not in self.known:
                self.known[word] = self.of_word(word)
        return np.unique(np.frombuffer(b"".join([self.known[w] for w in words]), dtype=np.int32))


@once_per_worker
def word_features() -> Features:
    return Features()


def grades(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 of labelled rows; see the module's text."""
    in_toxic, in_others = np.zeros(FEATURES), np.zeros(FEATURES)
    for row, label in zip(rows, toxic, strict=True):
        (in_toxic if label else in_others)[row] += 1
    rate = (in_toxic / max(1, toxic.sum())) / ((in_others + 1) / max(1, (~toxic).sum()))
    telling = (rate > TELLING) & (in_toxic >= max(3, 0.05 * toxic.sum()))
    return np.array([min(GRADES - 1, max(1, int(telling[row].sum()))) if label else 0
                     for row, label in zip(rows, toxic, strict=True)])


def fit(rows: list[np.ndarray], grade: np.ndarray, seed: int = 7) -> OrdinalModel:
    """Fit by follow-the-regularized-leader steps, which leave words without a say at exactly 0."""
    rate, l1, l2 = 0.5, 8.0, 0.01
    rng = np.random.default_rng(seed)
    weights, z, n = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES)
    # Start where the thresholds alone give the grades' shares.
    share = np.clip([(grade >= k).mean() if len(grade) else 0.0 for k in range(1, GRADES)], 1e-4, 1 - 1e-4)
    thresholds = np.maximum.accumulate(np.log((1 - share) / share))
    steps = np.full(GRADES - 1, 1.0)
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), BATCH):
            batch = order[start:start + BATCH]
            sizes = np.array([len(rows[i]) for i in batch])
            index = np.concatenate([rows[i] for i in batch]).astype(np.int64)
            owner = np.repeat(np.arange(len(batch)), sizes)
            scores = np.bincount(owner, weights[index], len(batch))
            bounds = np.concatenate(([-50.0], thresholds, [50.0]))
            y = grade[batch]
            upper = 1 / (1 + np.exp(np.clip(scores - bounds[y + 1], -50, 50)))
            lower = 1 / (1 + np.exp(np.clip(scores - bounds[y], -50, 50)))
            slope = 1 - upper - lower
            width = np.maximum(upper - lower, 1e-9)
            used, place = np.unique(index, return_inverse=True)
            g = np.bincount(place, slope[owner], len(used))
            sigma = (np.sqrt(n[used] + g * g) - np.sqrt(n[used])) / rate
            z[used] += g - sigma * weights[used]
            n[used] += g * g
            weights[used] = np.where(np.abs(z[used]) <= l1, 0.0, -(z[used] - np.sign(z[used]) * l1)
                                     / ((1 + np.sqrt(n[used])) / rate + l2))
            g = (np.bincount(y, -upper * (1 - upper) / width, GRADES)[:-1]
                 + np.bincount(y, lower * (1 - lower) / width, GRADES)[1:])
            steps += g * g
            thresholds = np.maximum.accumulate(thresholds - 0.1 * g / np.sqrt(steps))
    return OrdinalModel(weights, thresholds)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on at most `sample_rows` labelled documents, chosen by a hash of their id."""
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def make():
        features = word_features()

        def apply(texts, toxic):
            return {"toxic": int64(toxic), "features": pa.array([features(t).tobytes() for t in texts], pa.binary())}
        return apply

    rows = map_slices(sample, make, "toxic long, features binary").collect()
    found = sorted((bytes(r["features"]), r["toxic"]) for r in rows)
    toxic = np.array([t > 0 for _, t in found], dtype=bool)
    numbers = [np.frombuffer(f, dtype=np.int32) for f, _ in found]
    return fit(numbers, grades(numbers, toxic))


def severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """`doc_id, expected_severity, severity, toxic` for every row of `docs(doc_id, text)`.

    `expected_severity` is the mean grade (0 to 3) the model expects,
    `severity` the highest grade that is more likely reached than not, and
    `toxic` whether that is at least 1.  Null and empty texts have no words
    and get the score of an empty document.  Repeated rows are scored alike;
    other columns are not read.
    """
    used = np.flatnonzero(model.weights)
    weight_of = dict(zip(used.tolist(), model.weights[used].tolist(), strict=True))
    thresholds = model.thresholds

    def make():
        weights = np.zeros(FEATURES)
        weights[list(weight_of)] = list(weight_of.values())
        own, features = OrdinalModel(weights, thresholds), word_features()

        def apply(ids, texts):
            above = own.above(np.array([weights[features(t)].sum() for t in texts]))
            grade = (above > 0.5).sum(axis=1)
            return {"doc_id": int64(ids), "expected_severity": pa.array(above.sum(axis=1)),
                    "severity": int64(grade), "toxic": pa.array(grade > 0)}
        return apply

    return map_slices(docs.select("doc_id", "text"), make,
                      "doc_id long, expected_severity double, severity long, toxic boolean")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expected toxicity of every document."""
    docs = read_table(spark, base_dir, "documents")
    return severity(docs, train(docs, read_table(spark, base_dir, "labels")))
