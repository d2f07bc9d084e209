"""Importance resampling: draw the documents whose word n-grams are most like a target's.

Every text is folded to lower-case words between single spaces. One overlapped
regular expression then matches at each word, and its groups are the runs of 1 to
`n` words that start there; their CRC-32 values, modulo a number of buckets, are
the document's features. The log ratio of a bucket's share in the target and in
the corpus is its gain. Documents are drawn without replacement by their mean gain
plus Gumbel noise that depends on the key alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators import materialize, with_global_position

BUCKETS = 10_000
NGRAM_WORDS = 2
#: Documents with fewer words are not drawn.
LEAST_WORDS = 20
SHARE_PERCENT = 25
SEED = 7

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: Lower-cases A-Z and turns every other byte outside words into a space.
_FOLD = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())


def scanner(words: int) -> regex.Pattern:
    """A pattern that matches at a word; its groups are that word and each of the following ones."""
    return regex.compile(rb"(?<= )([^ ]+)" + rb"( [^ ]+)?" * (words - 1))


def ngram_checksums(text: bytes, pattern: regex.Pattern) -> Iterator[int]:
    """The CRC-32 of every run of words in UTF-8 `text`, repeats included."""
    line = b" " + b" ".join(text.translate(_FOLD).split())
    for match in pattern.finditer(line, overlapped=True):
        checksum = 0
        for part in match.groups():
            if part is None:
                break
            checksum = crc32(part, checksum)
            yield checksum


def ngram_features(docs: DataFrame, text: str, words: int = NGRAM_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """`docs` without its text, with `features`: the bucket numbers of the text's n-grams, packed into bytes."""
    pattern, packed = scanner(words), np.min_scalar_type(buckets - 1)

    @F.pandas_udf("binary")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: (np.fromiter(ngram_checksums(t or b"", pattern), np.uint32) % buckets).astype(packed).tobytes())

    return docs.select(*[c for c in docs.columns if c != text], scan(F.col(text).cast("binary")).alias("features"))


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall into each bucket; every task adds up its own rows first."""
    packed = np.min_scalar_type(buckets - 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_buffer(), packed), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counted = features.select("features").mapInArrow(add_up, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, one added to every count."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", words: int = NGRAM_WORDS,
    buckets: int = BUCKETS, least_words: int = LEAST_WORDS, percent: int = SHARE_PERCENT, seed: int = SEED,
) -> DataFrame:
    """Score every document by its likeness to the texts of `target`, and draw `percent` of the long enough ones.

    Returns `<key>, n_features, weight, score, rank`, one row per row of `docs`.
    `weight` is the mean gain of the features in thousandths, `score` adds the
    noise, and `rank` counts the drawn documents from the highest score, ties to
    the smaller key; it is null for the others. Null and empty texts have no
    features and weight 0. A null key is scored like an empty one and comes last
    among ties. Rows that repeat a key are all scored. Other columns are ignored.
    """
    packed = np.min_scalar_type(buckets - 1)
    features = materialize(ngram_features(docs.select(F.col(key), F.col(text)), text, words, buckets), "features")
    gains = bucket_gains(bucket_counts(features, buckets),
                         bucket_counts(ngram_features(target.select(text), text, words, buckets), buckets))

    @F.pandas_udf("long")
    def mean_gain(rows: pd.Series) -> pd.Series:
        return rows.map(lambda b: int(gains[np.frombuffer(b, packed)].sum()) // max(len(b) // packed.itemsize, 1)).astype("int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000.0 * F.log(-F.log(uniform))).cast("long")
    scored = materialize(features.select(
        key, (F.octet_length("features") / packed.itemsize).cast("long").alias("n_features"), mean_gain("features").alias("weight"),
    ).withColumn("score", F.col("weight") + noise), "scored")

    # A text of w words, w at least `words`, has w runs of one word, w - 1 of two and so on.
    least = sum(max(least_words - i, 0) for i in range(words))
    enough = F.col("n_features") >= least
    drawn = scored.filter(enough).count() * percent // 100
    placed = with_global_position(scored.filter(enough), [F.desc("score"), F.asc_nulls_last(key), F.asc("n_features")], "_place")
    ranked = placed.withColumn("rank", F.when(F.col("_place") < drawn, F.col("_place") + 1))
    rest = scored.filter(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(key, "n_features", "weight", "score", "rank").unionByName(rest)
