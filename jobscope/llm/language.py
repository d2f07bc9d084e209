"""Language identification in two levels: first the family, then the language within it.

Texts become hashed frequencies of lower-cased letter sequences. Linear support
vector machines decide the family (one against the rest) and, within the
family, every pair of its languages (one against one, by summed votes).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import letter_ngram_counts, map_rows, sampled_texts

BUCKETS = 2048
#: Rows per language that a model is fitted on; more rows than this add nothing measurable.
FIT_ROWS = 800
UNDETERMINED = "und"
#: Texts that a task identifies at a time.
PREDICTED_ROWS = 512
#: Closely related languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ca": "romance", "ro": "romance",
    "ru": "slavic", "uk": "slavic", "bg": "slavic", "pl": "slavic", "cs": "slavic", "sk": "slavic",
}


def features(text: str) -> np.ndarray:
    """Unit-length square-root frequencies of letter sequences over the whole text."""
    counts = np.sqrt(letter_ngram_counts(text, BUCKETS)).astype(np.float32)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def fit_svm(x: np.ndarray, positive: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights and bias of a linear SVM (squared hinge, both classes weighing the same)."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = np.zeros(x1.shape[1], np.float32)
    ahead, speed = w, w
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x1 @ ahead))
        step = ahead - 0.2 * (1e-4 * ahead - 2 * (x1.T @ (share * slack * y)))
        ahead, w = step + i / (i + 3) * (step - w), step
    return w


@dataclass(frozen=True)
class LanguageModel:
    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of texts that hold a letter."""
        x = np.stack([features(t) for t in texts])
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        sure = _sigmoid(4 * (x @ self.family_weights.T))
        sure /= sure.sum(axis=1, keepdims=True)
        best = sure.argmax(axis=1)
        names, scores = np.empty(len(x), object), sure[np.arange(len(x)), best].astype(float)
        for f, languages in enumerate(self.families):
            rows = np.flatnonzero(best == f)
            if not len(rows):
                continue
            votes = np.zeros((len(rows), len(languages)))
            for i, j in combinations(range(len(languages)), 2):
                p = _sigmoid(4 * (x[rows] @ self.pair_weights[languages[i], languages[j]]))
                votes[:, i] += p
                votes[:, j] += 1 - p
            names[rows] = np.array(languages, object)[votes.argmax(axis=1)]
            if len(languages) > 1:
                scores[rows] *= votes.max(axis=1) / (len(languages) - 1)
        return list(names), np.clip(scores, 0, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def fit_language_model(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
    families: Mapping[str, str] = FAMILIES, rows_per_language: int = FIT_ROWS,
) -> LanguageModel:
    """Learn from at most `rows_per_language` whole texts per language.

    Rows without a key, text or language are left out. Without any labelled row the
    model has no language and every text is undetermined.
    """
    usable = labelled.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(language).alias("label")).filter(
        "text is not null and label is not null")
    chosen = sampled_texts(usable.select("id", "text"), usable.select("id", "label"), rows_per_language, per_label=True)

    def convert(columns):
        for name, body in zip(columns["label"], columns["text"]):
            yield name, features(body).tobytes()

    rows = sorted((r.language, bytes(r.x)) for r in map_rows(chosen, "language string, x binary", convert).toLocalIterator())
    names = np.array([r[0] for r in rows], object)
    x = np.frombuffer(b"".join(r[1] for r in rows), np.float32).reshape(-1, BUCKETS)
    grouped: dict[str, list[str]] = {}
    for name in sorted(set(names)):
        grouped.setdefault(families.get(name, name), []).append(name)
    members = list(grouped.values())
    family_weights = np.array([fit_svm(x, np.isin(names, m)) for m in members]).reshape(-1, BUCKETS + 1)
    pairs = {}
    for m in members:
        for a, b in combinations(m, 2):
            rows_of = (names == a) | (names == b)
            pairs[a, b] = fit_svm(x[rows_of], names[rows_of] == a)
    return LanguageModel(members, family_weights, pairs)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct `lang_pred, score` for a text column.

    Null texts and texts without a letter are `und` with score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts), PREDICTED_ROWS):
            part = texts.slice(start, PREDICTED_ROWS).to_pylist()
            rows = [i for i, t in enumerate(part) if t and model.families and any(map(str.isalpha, t))]
            if rows:
                found, sure = model.predict([part[i] for i in rows])
                for i, name, score in zip(rows, found, sure):
                    names[start + i], scores[start + i] = name, score
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    # Otherwise Spark identifies each text again for every filter and column that reads the result.
    return identify.asNondeterministic()(text)
