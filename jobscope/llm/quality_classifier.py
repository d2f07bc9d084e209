"""Quality classifier on learned subword embeddings.

A document is the average of learned vectors: one for each of its words and
for each of its three- and four-byte sequences, all hashed into one table, and
one for each word that repeats the word before it. A softmax over a linear layer gives the probability of each label. The vectors
and the layer are trained together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import map_rows, sampled_texts, word_hashes

BUCKETS = 4096
#: The hashed vectors and the one for an immediately repeated word.
VECTORS = BUCKETS + 1
DIMENSIONS = 16
#: Labelled rows that a model is fitted on.
FIT_ROWS = 5000


def bag(text: str | None) -> np.ndarray:
    """Frequencies (summing to 1) of the vectors that the whole text averages; case counts."""
    data = (text or "").encode("utf-8", "replace")
    raw = np.frombuffer(b" " + data + b"  ", np.uint8).astype(np.uint32)
    prime = np.uint32(0x01000193)
    threes = (raw[:-2] * prime + raw[1:-1]) * prime + raw[2:]
    fours = threes[:-1] * prime + raw[3:] + np.uint32(11)
    shift = np.uint32(33 - BUCKETS.bit_length())
    grams = (np.concatenate([threes, fours]) * np.uint32(0x9E3779B1)) >> shift
    counts = np.bincount(grams, minlength=BUCKETS)
    hashes = word_hashes(data, lower=False)
    counts += np.bincount((hashes >> np.uint64(65 - BUCKETS.bit_length())).astype(np.int64), minlength=BUCKETS)
    counts = np.append(counts, np.count_nonzero(hashes[1:] == hashes[:-1]))
    return counts.astype(np.float32) / np.float32(counts.sum())


class EmbeddingClassifier:
    """Averaged embeddings with a softmax output for two labels."""

    def __init__(self, vectors: np.ndarray, layer: np.ndarray, bias: np.ndarray):
        self.vectors, self.layer, self.bias = vectors, layer, bias

    def probability(self, bags: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of `bag` frequencies."""
        return _softmax(bags @ self.vectors @ self.layer + self.bias)[:, 1].astype(float)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(bags: np.ndarray, labels: np.ndarray, epochs: int = 20, batch: int = 32, rate: float = 0.05) -> EmbeddingClassifier:
    """Fit by minibatch gradient descent with per-parameter (Adagrad) step sizes."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (VECTORS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    share = np.clip(np.bincount(labels, minlength=2) / max(len(labels), 1), 1e-3, None)
    parameters = [vectors, layer, np.log(share).astype(np.float32)]
    squares = [np.full_like(p, 1e-10) for p in parameters]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(bags)), -(-len(bags) // batch)) if len(bags) else []:
            x, (vectors, layer, bias) = bags[rows], parameters
            document = x @ vectors
            error = _softmax(document @ layer + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            slopes = [x.T @ (error @ layer.T), document.T @ error, error.sum(axis=0)]
            for p, s, g in zip(parameters, squares, slopes):
                s += g * g
                p -= rate * g / np.sqrt(s)
    return EmbeddingClassifier(*parameters)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id", text: str = "text", label: str = "quality",
    rows: int = FIT_ROWS,
) -> EmbeddingClassifier:
    """Learn from at most `rows` labelled whole texts, the same ones on every run.

    `labels` holds the labels by key; without it `docs` does. Null keys and keys
    without a label of 0 or 1 are left out; a null text counts as empty. Without
    labelled rows every text gets one half.
    """
    marks = (docs if labels is None else labels).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).filter(
        "label in (0, 1)")
    chosen = sampled_texts(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), marks, rows)

    def convert(columns):
        for key_, body, mark in zip(columns["id"], columns["text"], columns["label"]):
            yield key_, mark, bag(body).tobytes()

    bags = map_rows(chosen, f"id {docs.schema[key].dataType.simpleString()}, label int, bag binary", convert)
    found = sorted((str(r.id), r.label, bytes(r.bag)) for r in bags.toLocalIterator())
    x = np.frombuffer(b"".join(r[2] for r in found), np.float32).reshape(-1, VECTORS)
    return train(x, np.array([r[1] for r in found], np.int64))


def quality_score(text: Column, model: EmbeddingClassifier) -> Column:
    """Probability (0 to 1) that the text's label is 1; null and empty texts get a score as well."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = np.empty(len(texts))
        for start in range(0, len(texts), 512):
            part = texts.iloc[start : start + 512]
            out[start : start + len(part)] = model.probability(np.stack([bag(t) for t in part]))
        return pd.Series(out)

    return score(text)
