"""Relational operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobscope.operators import (
    first_containment_match,
    first_non_null_per_key,
    first_row_per_key,
    keyed_lookup,
    left_fanout,
    with_global_position,
)


def test_two_kinds_of_first(spark):
    rows = [("k", None, 5.0, 0), ("k", 2.0, 9.0, 1)]
    df = spark.createDataFrame(rows, "k string, a double, b double, o int")
    nn = first_non_null_per_key(df, ["k"], "o", ["a", "b"]).collect()[0]
    whole = first_row_per_key(df, ["k"], "o", ["a", "b"]).collect()[0]
    assert (nn.a, nn.b) == (2.0, 5.0)
    assert (whole.a, whole.b) == (None, 5.0)


def test_lookup_last_value_first_position(spark):
    df = spark.createDataFrame([("cook", 1.0, 0), ("line cooks", 2.0, 1), ("cook", 3.0, 2), (None, 4.0, 3)],
                               "k string, v double, o int")
    got = {r.k: (r.v, r.pos) for r in keyed_lookup(df, "k", "v", "o", position_as="pos").collect()}
    assert got == {"cook": (3.0, 0), "line cooks": (2.0, 1)}


def brute_first_match(queries, keys):
    out = {}
    for q in queries:
        if not q:
            continue
        for k, v, p in sorted(keys, key=lambda t: t[2]):
            if k and (q in k or k in q):
                out[q] = (k, v)
                break
    return out


def test_containment_hand_case(spark):
    keys = spark.createDataFrame([("cook", 3.0, 0), ("line cooks", 2.0, 1)], "key string, value double, position int")
    queries = spark.createDataFrame([("head line cooks",), ("financial clerks",), ("",)], "c string")
    got = {r.c: (r.key, r.value) for r in first_containment_match(queries, "c", keys, "key", "value", "position").collect()}
    assert got == {"head line cooks": ("cook", 3.0)}


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.text(alphabet="ab c", min_size=0, max_size=7), min_size=1, max_size=12, unique=True),
    st.lists(st.text(alphabet="ab c", min_size=0, max_size=9), min_size=1, max_size=12, unique=True),
)
def test_containment_matches_brute_force(spark, query_texts, key_texts):
    keys = [(k, float(i), (i * 7) % 13) for i, k in enumerate(key_texts)]
    kdf = spark.createDataFrame(keys, "key string, value double, position int")
    qdf = spark.createDataFrame([(q,) for q in query_texts], "c string")
    expected = brute_first_match(query_texts, keys)
    got = first_containment_match(qdf, "c", kdf, "key", "value", "position")
    assert {r.c: (r.key, r.value) for r in got.collect()} == expected


def test_global_position_and_running_total(spark):
    rng = random.Random(7)
    # Made-up rows with repeated scores and nulls, spread over many ranges.
    rows = [(f"s{i:04d}", rng.choice([None, 0.1, 0.2, 0.3, rng.random()]), float(rng.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "soc string, risk double, emp double").repartition(5)
    out = with_global_position(
        df, [F.col("risk").asc_nulls_last(), F.col("soc").asc()], running_sum=("emp", "cum"), partitions=7
    ).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0.0, r[0]))
    cum = 0.0
    for i, (r, e) in enumerate(zip(out, expected)):
        cum += e[2]
        assert (r.position, r.soc, r.cum) == (i, e[0], cum)
    assert len(out) == len(rows)


def test_exact_medians_match_brute_force(spark):
    import math
    import random
    import statistics

    from jobscope.operators import exact_medians

    rng = random.Random(7)
    rows = []
    for i in range(2001):
        # A hot value holds about a third of column a; nulls and repeats throughout.
        a = 2.5 if i % 3 == 0 else rng.choice([None, 1.0, 7.0, -0.5, rng.random()])
        b = None if i % 4 else float(rng.randint(0, 9))
        rows.append((a, b, None, float(i % 2)))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    even = spark.createDataFrame([(1.0,), (4.0,), (2.0,), (10.0,)], "x double")
    got = exact_medians(df, ["a", "b", "c", "d"]).collect()
    assert len(got) == 1
    for j, name in enumerate("abcd"):
        values = [r[j] for r in rows if r[j] is not None]
        if values:
            assert math.isclose(got[0][name], statistics.median(values), rel_tol=1e-12), name
        else:
            assert got[0][name] is None, name
    assert exact_medians(even, ["x"]).first()["x"] == 3.0


def test_containment_without_usable_keys_keeps_types(spark):
    queries = spark.createDataFrame([("nurse",), ("",), (None,)], "c string")
    keys = spark.createDataFrame([("", 1.0, 0)], "key string, value double, position int")
    out = first_containment_match(queries, "c", keys, "key", "value", "position")
    assert out.schema.simpleString() == "struct<c:string,key:string,value:double>"
    assert out.collect() == []


def test_left_fanout_is_a_left_join(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4), ("c", 5)], "k string, v int")
    right = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 7), ("b", None), (None, 9), ("d", 8)], "k string, w int")
    got, plain = left_fanout(left, right, "k"), left.join(right, "k", "left")
    assert got.columns == plain.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))
