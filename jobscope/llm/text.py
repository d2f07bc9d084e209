"""Words, shingles and byte n-grams, shared by the text operators.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Python's `bytes.split()` splits
UTF-8 at exactly these six bytes, so the numpy and the SQL forms agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

BLANKS = r"[\x20\x09-\x0D]+"

#: Converted rows that a Python worker holds at a time.
RESULT_ROWS = 256
#: The same for narrow rows.
STREAMED_ROWS = 4096

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null and blank texts."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is usable as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: bytes, lower: bool = True) -> np.ndarray:
    """One 64-bit hash per word of UTF-8 `data`, in order; `lower` folds A-Z only."""
    found = (data.lower() if lower else data).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` words; a shorter text is one shingle, an empty one has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    out = hashes[:count]
    for i in range(1, size):
        out = out * _MULTIPLIER + hashes[i : i + count]
    return mix(out + np.uint64(size))


_FOLD = np.full(256, 32, np.uint32)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)


def letter_ngram_counts(text: str, buckets: int) -> np.ndarray:
    """Hashed counts of the two- and three-byte sequences of lower-cased letters in the whole text."""
    raw = _FOLD[np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", np.uint8)]
    raw = raw[np.r_[True, (raw[1:] != 32) | (raw[:-1] != 32)]]
    pairs = raw[:-1] * np.uint32(0x01000193) + raw[1:]
    triples = pairs[:-1] * np.uint32(0x01000193) + raw[2:] + np.uint32(7)
    grams = np.concatenate([pairs, triples]) * np.uint32(0x9E3779B1)
    return np.bincount(grams >> np.uint32(32 - buckets.bit_length() + 1), minlength=buckets)


def map_rows(df: DataFrame, schema: str, convert) -> DataFrame:
    """Apply `convert(columns) -> rows` to Arrow batches of `df`; `columns` are lists, by name.

    `schema` is the result's, as a DDL string.
    """
    spark_schema = T._parse_datatype_string(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(spark_schema)
        for batch in batches:
            rows = convert({name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names)})
            for part in batched(rows, RESULT_ROWS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*part), arrow_schema)], schema=arrow_schema
                )

    return df.mapInArrow(run, spark_schema)


def stream_rows(df: DataFrame, schema: str, convert) -> DataFrame:
    """Apply `convert(rows) -> rows` to all rows of a task in their order; rows are tuples, read and written as they come.

    `schema` is the result's, as a DDL string.
    """
    spark_schema = T._parse_datatype_string(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(spark_schema)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part in batched(convert(rows), STREAMED_ROWS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*part), arrow_schema)], schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def steady_sample(df: DataFrame, key: str, rows: int, group: str | None = None) -> DataFrame:
    """At most `rows` rows (of each `group`), the same ones on every run whatever the partitioning.

    Rows are ranked by a hash of `key`; each task keeps its own best before the shuffle.
    """
    order = F.xxhash64(F.lit("sample"), F.col(key))
    if group is None:
        return df.orderBy(order, key).limit(rows)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(order, F.col(key)))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= rows).drop("_rank")


def sampled_texts(docs: DataFrame, labels: DataFrame, rows: int, per_label: bool = False) -> DataFrame:
    """`id, label, text` for at most `rows` labelled keys (of each label), the same ones on every run.

    `docs` holds `id, text` and `labels` holds `id, label`. Keys are chosen first, so only
    the texts of chosen ones leave the tasks that read them. Of rows that repeat a
    key the least text and label count; null keys are left out.
    """
    known = labels.join(docs.select("id"), "id", "left_semi").groupBy("id").agg(F.min("label").alias("label"))
    chosen = steady_sample(known, "id", rows, "label" if per_label else None)
    # At most `rows` short rows (per label).
    return docs.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
