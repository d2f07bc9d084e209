"""Near-duplicate documents by b-bit MinHash.

Every document's set of word shingles gets `BANDS * ROWS` minima. Bands of
whole minima propose candidates; the low `2` bits of each minimum, packed into
words, estimate a candidate's similarity by counting bits, with the chance
agreement of two-bit values taken out; survivors, and all candidates with few
shingles, are confirmed on the full shingle sets.

A group of copies is never expanded into all its pairs. Documents with equal
sets are merged first. Within a band's bucket every document is compared with
one centre; only documents that are still in another component than some other
member of their bucket are compared further, first with a second centre, then
with every such member. That last comparison happens inside the join, which
emits links only. So each candidate pair ends up confirmed, refuted, or inside
one component.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.graph import connected_components
from jobscope.llm.text import map_rows, mix, shingle_hashes, word_hashes
from jobscope.operators import ScratchTables, materialize

BANDS, ROWS = 32, 5
#: A pair at the threshold hardly ever has an estimate this far below it, unless it has few shingles.
ESTIMATE_SLACK = 0.2
#: Documents with fewer shingles are compared without an estimate, which spreads too widely for them.
FEW_SHINGLES = 32

_HASHES = BANDS * ROWS
_PLANE_WORDS = -(-_HASHES // 64)
_rng = np.random.default_rng(20240229)
_A = _rng.integers(0, 2**32, (_HASHES, 1), np.uint32) | np.uint32(1)
_B = _rng.integers(0, 2**32, (_HASHES, 1), np.uint32)
_ROW_WEIGHTS = _rng.integers(0, 2**64, ROWS, np.uint64) | np.uint64(1)
_BAND_SALTS = _rng.integers(0, 2**64, BANDS, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions over a non-empty set of shingle hashes."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(x), 1024):
        np.minimum(out, (_A * x[start : start + 1024] + _B).min(axis=1), out=out)
    return out


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    rows = least.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    return mix(mix(rows * _ROW_WEIGHTS).sum(axis=1, dtype=np.uint64) + _BAND_SALTS).view(np.int64)


def packed_low_bits(least: np.ndarray) -> np.ndarray:
    """The two low bits of every minimum as two bit planes of 64-bit words."""
    planes = np.zeros((2, _PLANE_WORDS * 64), np.uint8)
    planes[0, :_HASHES] = least & 1
    planes[1, :_HASHES] = (least >> 1) & 1
    return np.packbits(planes, axis=1).view(np.int64).ravel()


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two documents from their packed bits, corrected for chance agreement."""
    differ = sum(
        F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + _PLANE_WORDS].bitwiseXOR(b[i + _PLANE_WORDS])))
        for i in range(_PLANE_WORDS)
    )
    return ((1 - differ / _HASHES) - 0.25) / 0.75


def _signatures(size: int):
    def convert(columns):
        for key, data in zip(columns["id"], columns["data"]):
            found = np.unique(shingle_hashes(word_hashes(data or b""), size))
            if len(found):
                least = minima(found)
                yield (key, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                       band_keys(least), packed_low_bits(least))
            else:
                yield key, 0, None, None, None

    return convert


def _shingle_sets(size: int):
    def convert(columns):
        for key, data in zip(columns["id"], columns["data"]):
            yield key, np.unique(shingle_hashes(word_hashes(data), size)).view(np.int64)

    return convert


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least `percent` hundredths of their union.

    Returns one row per row of `docs`: the key, `n_shingles`, `component_id`
    (the smallest key reachable over such links, itself included) and `kept`
    (true for that smallest key). Words are compared with A-Z lower-cased. A
    text of fewer than `shingle_words` words is one shingle. Null, empty and
    blank texts have no shingles and stand alone, as do rows with a null key,
    whose component is null and which are kept. Repeated rows with one key
    share a component. Other columns are not read.
    """
    tables = ScratchTables(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("data"))
    signed = materialize(map_rows(
        rows, f"id {docs.schema[key].dataType.simpleString()}, n long, digest binary, bands array<long>, bits array<long>",
        _signatures(shingle_words)), "signatures")
    usable = signed.filter("n > 0 and id is not null")
    leaders = usable.groupBy("digest").agg(F.min_by(F.struct("id", "n", "bands", "bits"), "id").alias("lead")).select(
        "digest", "lead.*")
    leaders = materialize(leaders, "leaders")

    buckets = leaders.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select("bucket")
    members = tables.write("buckets", buckets.join(shared, "bucket"))
    wanted = members.select("id").distinct()
    sets = tables.write("shingles", map_rows(
        rows.join(wanted, "id", "left_semi"), f"id {docs.schema[key].dataType.simpleString()}, shingles array<long>",
        _shingle_sets(shingle_words)).dropDuplicates(["id"]))

    bits = leaders.select("id", "n", "bits")

    def promising(n: Column, other_n: Column, a: Column, b: Column) -> Column:
        return (F.least(n, other_n) < FEW_SHINGLES) | (estimated_similarity(a, b) >= percent / 100 - ESTIMATE_SLACK)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs `a, b` that hold on the full sets, after the cheap estimate has dropped most others."""
        near = (pairs.join(bits.toDF("a", "n_a", "bits_a"), "a").join(bits.toDF("b", "n_b", "bits_b"), "b")
                .filter(promising(F.col("n_a"), F.col("n_b"), F.col("bits_a"), F.col("bits_b")))
                .select("a", "b"))
        both = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        common = F.size(F.array_intersect("set_a", "set_b"))
        return (both.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
                .filter(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"))

    def ordered(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    centre = members.groupBy("bucket").agg(F.min("id").alias("centre"))
    tested = materialize(
        members.join(centre, "bucket").filter("id <> centre").select(*ordered("id", "centre")).distinct(), "tested")
    edges = materialize(confirmed(tested), "edges")
    components = connected_components(edges)

    for complete in (False, True):
        placed = members.join(components, members["id"] == components["node"], "left").select(
            "bucket", "id", F.coalesce("component", "id").alias("part"))
        mixed = placed.groupBy("bucket").agg(
            F.min("part").alias("first"), F.max("part").alias("last"),
            F.min_by(F.struct("id", "part"), F.xxhash64("id", "bucket")).alias("centre"),
            F.count(F.lit(1)).alias("size")).filter("first <> last and size > 2")  # two members have been compared
        split = placed.join(mixed, "bucket")
        if complete:
            # One side of every open pair lies outside the component of the bucket's centre.
            # Shortened shingle hashes can only agree more often; `confirmed` has the last word.
            short = sets.select("id", F.transform("shingles", lambda x: (x % 2147483647).cast("int")).alias("short"))
            split = split.join(short, "id").join(leaders.select("id", "bands", "bits"), "id").select(
                "bucket", "id", "part", "centre", "bands", "bits", "short")
            strays = split.filter("part <> centre.part").select(
                "bucket", *[F.col(c).alias(f"other_{c}") for c in ("id", "part", "bands", "bits", "short")])
            once = F.get(F.array_intersect("bands", "other_bands"), F.lit(0)) == F.col("bucket")
            common = F.size(F.array_intersect("short", "other_short")) + 2
            pairs = split.join(strays, "bucket").filter(
                (F.col("part") != F.col("other_part"))
                & promising(F.size("short"), F.size("other_short"), F.col("bits"), F.col("other_bits"))
                & once & (100 * common >= percent * (F.size("short") + F.size("other_short") - common))
            ).select(*ordered("id", "other_id"))
        else:
            pairs = split.filter("part <> centre.part").select(*ordered("id", "centre.id"))
        fresh = materialize(pairs.distinct().join(tested, ["a", "b"], "left_anti"), "tested")
        if fresh.isEmpty():
            if complete:
                break
            continue
        tested = tested.unionByName(fresh)
        more = materialize(confirmed(fresh), "edges")
        if not more.isEmpty():
            edges = edges.unionByName(more)
            components = connected_components(edges)

    # The result reads neither of them.
    tables.drop("buckets", "shingles")
    leader_of = leaders.join(components, leaders["id"] == components["node"], "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return signed.join(leader_of, "digest", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.col("component_id").isNull() | (F.col("component_id") == F.col(key)))
