"""Language-model scores from a log-frequency Bloom filter.

Words and word pairs are counted over all training texts. A Bloom filter holds
each of them once for every doubling of its count, so the number of memberships
that a probe finds, one after the other, gives the count's order of magnitude. A
pair's probability is smoothed with that of its second word.

Most pairs occur once. The training text that holds such a pair needs no count to
know that it occurs, so counts are kept only of pairs that occur again or that a
text outside the training texts holds as well.

The filter is broadcast, so its size is fixed, and it takes the most frequent
entries that fit. Where some do not, the tasks score a text as if they had never
been seen, and list its words and pairs that the filter lacks. Those go over the
network to their counts, and what they add to the score comes back. So a score
does not depend on how much the filter holds, apart from false memberships.

A plain unigram score with exact counts stands beside it. The most frequent words,
again as many as a parameter allows, are looked up in the tasks that read the
texts; only the rare ones go over the network to their counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.llm.text import mix, word_hashes
from jobscope.operators import materialize

#: The filter is made of this many parts of 2 ** PART_BITS bits: 64 MB.
PARTS, PART_BITS = 64, 23
PROBES = 4
#: Memberships that the filter has room for, at ten bits each; with four probes, one in 80 is a false one.
MEMBERSHIPS = (PARTS << PART_BITS) // 10
#: Words whose exact counts every task holds.
HEAD_WORDS = 1 << 20
#: Pairs that the filter lacks are looked up in this many passes, each of which shuffles its share of them.
PASSES = 2
#: A history weighs its pairs against single words as if it had been seen this much more.
SMOOTHING = 100.0
#: Words that a task counts, and scores, at a time.
COUNTED_WORDS, SCORED_WORDS = 1 << 20, 1 << 18
#: Counts that a task hands to Spark at a time.
COUNTS_AT_ONCE = 1 << 16

_END = np.uint64(xxhash.xxh3_64_intdigest(b""))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RARE = pa.struct({"gram": pa.int64(), "pair": pa.int64()})
_OPEN = pa.struct({"pair": pa.int64(), "seen": pa.float64()})
_SCORES = ("n_tokens long, n_known long, base double, score double, "
           "rare array<struct<gram:long,pair:long>>, open array<struct<pair:long,seen:double>>")


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash per pair of word hashes."""
    return mix(first * _MULTIPLIER + second)


def token_blocks(texts: Iterable[pa.Scalar], words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """At least `words` tokens of texts in a row (fewer at the end), the token before each, and where each text starts.

    Tokens are word hashes; an end token stands behind every text, and counts as
    what comes before it. Null texts are empty. A text is never split.
    """

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, starts = np.concatenate(found), np.cumsum([0, *map(len, found[:-1])])
        before = np.roll(tokens, 1)
        return tokens, before, starts

    found, size = [], 0
    for data in texts:
        found.append(np.append(word_hashes(data.as_py() or b""), _END))
        size += len(found[-1])
        if size >= words:
            yield joined()
            found, size = [], 0
    if found:
        yield joined()


def block_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`words, gram, n` of one block of texts after another, in parts of at most `COUNTS_AT_ONCE` rows."""
    for tokens, before, _ in token_blocks((data for batch in batches for data in batch.column(0)), COUNTED_WORDS):
        for words, grams in ((1, tokens), (2, pair_hashes(before, tokens))):
            gram, n = np.unique(grams, return_counts=True)
            counts = pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(gram), words, np.int8)), pa.array(gram.view(np.int64)), pa.array(n)], ["words", "gram", "n"])
            yield from (counts.slice(at, COUNTS_AT_ONCE) for at in range(0, len(gram), COUNTS_AT_ONCE))


def ngram_counts(docs: DataFrame, learned: Column, text: str) -> DataFrame:
    """`words, gram, n`: how often words (1) and pairs of neighbours (2) occur in the texts where `learned` is true.

    Texts start behind an end token. A pair that occurs once is left out, unless one of
    the other texts holds it: what a learned text holds and this table lacks occurs once.
    """

    def counted(texts: DataFrame) -> DataFrame:
        return texts.select(F.col(text).cast("binary")).mapInArrow(block_counts, "words byte, gram long, n long")

    others = counted(docs.filter(~learned)).filter("words = 2").withColumn("n", F.lit(0).cast("long"))
    found = counted(docs.filter(learned)).unionByName(others).groupBy("words", "gram").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
    return found.filter("n > 1 or n = 1 and (words = 1 or least = 0)").drop("least")


def least_count_that_fits(counts: DataFrame, room: int, size: Column) -> int:
    """The least count down to which all rows of `counts` take up no more than `room`."""
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.min("n").alias("n"), F.sum(size).alias("size"))
    least = 1 << 62
    for row in sorted(steps.collect(), reverse=True):  # at most eight rows per doubling of the largest count
        room -= row["size"]
        if room < 0:
            break
        least = row.n
    return least


def _levels(n: Column) -> Column:
    """Memberships of an entry: one, and one more for each doubling of its count."""
    return F.floor(F.log2(n)).cast("int") + 1


def _middle(levels):
    """The middle of the counts that have this many levels; for numbers, arrays and columns."""
    return (3 * 2 ** (levels - 1) - 1) / 2


def _place(grams: np.ndarray, level: int, probe: int) -> np.ndarray:
    """One of the bits of a membership, in the part of the filter that the entry's lowest bits name."""
    x = mix(grams ^ np.uint64(level * int(_MULTIPLIER) % 2**64))
    return ((x >> np.uint64(32)) + np.uint64(probe) * (x | np.uint64(1))) & np.uint64((1 << PART_BITS) - 1)


def build_filter(counts: DataFrame) -> np.ndarray:
    """The bytes of a filter that holds every entry of `counts(gram, n)`."""
    kept = counts.select("gram", _levels(F.col("n")).alias("levels"))
    part = F.col("gram").bitwiseAND(PARTS - 1).cast("int")

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << PART_BITS, bool)
        grams, levels = rows["gram"].to_numpy().view(np.uint64), rows["levels"].to_numpy()
        for level in range(1, levels.max() + 1):
            for probe in range(PROBES):
                bits[_place(grams[levels >= level], level, probe)] = True
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    out = np.zeros((PARTS, (1 << PART_BITS) // 8), np.uint8)
    for row in kept.groupBy(part.alias("part")).applyInPandas(fill, "part int, bits binary").toLocalIterator():
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def approximate_counts(grams: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The count of each entry to within a factor of two, 0 where the filter lacks it."""
    out = np.zeros(len(grams))
    start = (grams & np.uint64(PARTS - 1)) << np.uint64(PART_BITS)
    left, level = np.arange(len(grams)), 1
    while len(left):
        for probe in range(PROBES):
            place = start[left] + _place(grams[left], level, probe)
            left = left[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        out[left] = _middle(level)
        level += 1
    return out


def score_documents(
    docs: DataFrame, learned: Column, key: str = "doc_id", text: str = "text", smoothing: float = SMOOTHING
) -> DataFrame:
    """Log10 probabilities of every whole text, from counts over the texts where `learned` is true.

    Returns `<key>, n_tokens, n_known, train_tokens, base_score, score`, one row per
    row of `docs`. Tokens are words with A-Z lower-cased and one end; `n_known` of
    them occur in the training texts, which have `train_tokens`. `base_score` adds up
    exact unigram probabilities, one added to every count and one word kept for all
    unknown ones; `score` is that of the pair model. A null text is empty, so it has
    its end only. Without training texts every token is unknown. Rows that repeat a
    key are all scored; other columns are ignored.
    """
    spark = docs.sparkSession
    learned = F.coalesce(learned, F.lit(False))
    counts = materialize(ngram_counts(docs, learned, text), "ngrams")
    words = counts.filter("words = 1").select("gram", "n")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("n").alias("distinct")).first()
    total = totals.n + totals.distinct + 1
    least = least_count_that_fits(words, HEAD_WORDS, F.lit(1))
    # At most HEAD_WORDS rows.
    head = words.filter(F.col("n") >= least).toArrow()
    # A last entry that no word has, so that the look-up always finds a neighbour.
    grams = np.append(head["gram"].to_numpy().view(np.uint64), np.uint64(2**64 - 1))
    order = np.argsort(grams)
    grams, exact = grams[order], np.append(head["n"].to_numpy(), 0)[order]
    held = least_count_that_fits(counts, MEMBERSHIPS, _levels(F.col("n")))
    left_out = counts.filter(F.col("n") < held)
    partial = not left_out.isEmpty()
    model = spark.sparkContext.broadcast((build_filter(counts.filter(F.col("n") >= held)), grams, exact))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (part for batch in batches for part in scored_blocks(batch))

    def scored_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The scores of a few texts at a time: the lists of their words and pairs can be longer than the texts."""
        bits, grams, exact = model.value
        own, done = batch.column(1).to_numpy(zero_copy_only=False), 0
        for tokens, before, starts in token_blocks(batch.column(2), SCORED_WORDS):
            bounds = np.append(starts, len(tokens))
            trained = np.repeat(own[done : done + len(starts)], np.diff(bounds))
            words, word_at = np.unique(tokens, return_inverse=True)
            at = np.searchsorted(grams, words)
            known, n = (grams[at] == words)[word_at], exact[at][word_at]
            pairs = pair_hashes(before, tokens)
            seen, together = approximate_counts(words, bits)[word_at], approximate_counts(pairs, bits)
            if partial:
                # A pair is no more frequent than its words, so the filter holds them as well.
                together[(seen == 0) | (np.roll(seen, 1) == 0)] = 0
                lacking = known & (seen == 0)
                seen[lacking] = _middle(np.floor(np.log2(n[lacking])) + 1)
            logs = np.log10((together + smoothing * ((seen + 1) / total)) / (np.maximum(np.roll(seen, 1), together) + smoothing))
            lacked = (together == 0) & (seen > 0)
            once = lacked & trained
            logs[once] += np.log10(1 + total / (smoothing * (seen[once] + 1)))
            unsure = lacked & ~(trained & (held <= 2)) & partial

            def listed(chosen: np.ndarray, kind: pa.StructType, *columns: np.ndarray) -> pa.Array:
                """The chosen tokens of every text."""
                ends = np.concatenate([[0], np.cumsum(chosen)])[bounds]
                values = pa.StructArray.from_arrays([pa.array(c[chosen]) for c in columns], fields=list(kind))
                return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

            yield pa.RecordBatch.from_arrays([
                *[column.slice(done, len(starts)) for column in batch.columns[:2]],
                pa.array(np.diff(bounds)), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                pa.array(np.add.reduceat(np.where(known, np.log10(n + 1.0), 0.0), starts)),
                pa.array(np.add.reduceat(logs, starts)),
                listed(~known, _RARE, tokens.view(np.int64), pairs.view(np.int64)),
                listed(unsure, _OPEN, pairs.view(np.int64), seen)], schema.names)
            done += len(starts)

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *T._parse_datatype_string(f"_own boolean, {_SCORES}")])
    scored = materialize(
        docs.select(F.col(key), learned.alias("_own"), F.col(text).cast("binary").alias("_text")).mapInArrow(scores, schema)
        .withColumn("_row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("_row", "_own", F.inline("rare")).join(words.filter(F.col("n") < least), "gram")
    known = [F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base")]
    if partial:
        rare = materialize(rare.select("_row", "_own", "pair", "n"), "rare")
        middle = _middle(_levels(F.col("n")))

        def as_pair(together: Column, seen: Column) -> Column:
            """What a pair adds to a score that took it for unseen."""
            return F.log10(1 + together * total / (smoothing * (seen + 1)))

        def once(seen: Column) -> Column:
            """The same for what a training text's own pair adds at least."""
            return F.when(F.col("_own"), as_pair(F.lit(1), seen)).otherwise(0.0)

        # A word is the second of one pair and the first of another.
        as_word = F.when(F.col("n") < held, F.log10((middle + 1) * smoothing / (middle + smoothing)) + once(middle))
        added = rare.select("_row", *known, as_word.alias("more"))
        asked = scored.select("_row", "_own", F.inline("open")).unionByName(
            rare.filter((F.col("n") < held) & (~F.col("_own") | F.lit(held > 2))).select("_row", "_own", "pair", middle.alias("seen")))
        pairs = left_out.filter("words = 2").select(F.col("gram").alias("pair"), "n")
        more = as_pair(middle, F.col("seen")) - once(F.col("seen"))
        for number in range(PASSES):
            share = F.pmod("pair", F.lit(PASSES)) == number
            found = asked.filter(share).join(pairs.filter(share), "pair").groupBy("_row").agg(F.sum(more).alias("more"))
            added = added.unionByName(materialize(found, "pairs"), allowMissingColumns=True)
    else:
        added = rare.select("_row", *known, F.lit(0.0).alias("more"))
    added = added.groupBy("_row").agg(*[F.sum(c).alias(f"_{c}") for c in ("known", "base", "more")])

    def with_added(column: str, more: str) -> Column:
        return F.col(column) + F.coalesce(more, F.lit(0))

    nothing = F.col("n_tokens") * F.lit(float(np.log10(total)))
    return scored.join(added, "_row", "left").select(
        key, "n_tokens", with_added("n_known", "_known").alias("n_known"), F.lit(totals.n).cast("long").alias("train_tokens"),
        (with_added("base", "_base") - nothing).alias("base_score"), with_added("score", "_more").alias("score"))
