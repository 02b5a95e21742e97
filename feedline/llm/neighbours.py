"""Score documents by the labels of their nearest labelled neighbours.

A bounded sample of labelled texts is turned into vectors: counts of hashed
byte triples, weighted by how rare they are and reduced to their main latent
directions. The vectors are broadcast. Every document is compared with all of
them, block by block, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.words import text_bytes

#: Labelled texts of each label that the model is fitted on, at most.
SAMPLE = 1500
FEATURES = 2048
#: How much a text of one repeated word differs from others by that alone.
STUTTER_WEIGHT = 100
DIRECTIONS = 48
NEIGHBOURS = 15
BLOCK = 512
#: Weight of the even prior, which decides for texts that resemble none.
PRIOR = 0.01


def triple_counts(text: str | None) -> np.ndarray:
    """Damped counts of hashed byte triples in the whole text and, last, the
    share of words that repeat the word before them."""
    words = text_bytes(text).split()
    data = np.frombuffer(text_bytes(text), np.uint8).astype(np.uint32)
    if len(data) < 3 or not words:
        return np.zeros(FEATURES + 1, np.float32)
    triples = (data[:-2] * np.uint32(65599) + data[1:-1]) * np.uint32(65599) + data[2:]
    slots = (triples * np.uint32(2654435761)) >> np.uint32(32 - 11)
    counts = np.log1p(np.bincount(slots, minlength=FEATURES))
    stutter = sum(map(eq, words, words[1:])) / len(words)
    return np.append(counts, STUTTER_WEIGHT * stutter).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Neighbours:
    """Labelled vectors and the way from counts to vectors. Its size depends on
    the constants above, not on the corpus."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Neighbours:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        rows = unit(counts * weights)
        _, directions = np.linalg.eigh(rows.T @ rows)
        directions = directions[:, -DIRECTIONS:].astype(np.float32)
        return cls(weights, directions, unit(rows @ directions), labels.astype(np.float32))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest neighbours, by similarity."""
        if not len(self.vectors):
            return np.full(len(counts), 0.5)
        rows = unit(unit(counts * self.weights) @ self.directions)
        similar = rows @ self.vectors.T
        k = min(NEIGHBOURS, similar.shape[1])
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(similar, nearest, 1), 0).astype(np.float64) ** 8
        return ((votes * self.labels[nearest]).sum(1) + PRIOR / 2) / (votes.sum(1) + PRIOR)


def fit(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text") -> Neighbours:
    """Fit on at most ``SAMPLE`` documents for each value, 0 and 1, of ``label``.

    The sample depends on the ids alone. Without labelled documents every text
    scores one half.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_id IS NOT NULL")
    parts = [known.where(F.col("_label") == v).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE) for v in (0, 1)]
    chosen = docs.join(F.broadcast(parts[0].union(parts[1])), F.col(doc_id) == F.col("_id"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [triple_counts(t.as_py()).astype(np.float16).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "counts"])

    rows = chosen.select("_label", text).mapInArrow(counted, "label int, counts binary").toPandas()
    counts = np.frombuffer(b"".join(rows["counts"]), np.float16).reshape(-1, FEATURES + 1).astype(np.float32)
    return Neighbours.fit(counts, rows["label"].to_numpy())


def with_score(docs: DataFrame, model: Neighbours, name: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with the model's score, 0 to 1, of every whole text. Null and
    empty texts resemble nothing and score one half."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [
            shared.value.score(np.stack([triple_counts(t) for t in texts.iloc[at : at + BLOCK]]))
            for at in range(0, len(texts), BLOCK)
        ]
        return pd.Series(np.concatenate(blocks) if blocks else np.empty(0))

    return docs.withColumn(name, score(F.col(text)))
