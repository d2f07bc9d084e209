"""Joins that Spark has no single operator for: fan-out of many rows a key, and substring matches between titles.

Substring (containment) matching goes by equality joins.
A key that contains a query has the query among its substrings, and a key inside
a query is one of the query's substrings. So each side's substrings, of the
lengths that occur on the other side, are looked up there. Keys are first reduced
to one row per substring, the one of least position, so a word that many keys
share costs one row per key and no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_fanout(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The left join of `left` and `right` on `key`, for a `right` that may hold very many rows of one key.

    In a left join Spark can neither broadcast the left side nor split a frequent
    key of the right one. So rows with a match come from an inner join, where it
    can do both, and the others from an anti join. `right` is read twice; pass a written table.
    """
    alone = left.join(right.select(key).distinct(), key, "left_anti")
    return left.join(right, key).unionByName(alone, allowMissingColumns=True)


def _substrings(text: str, lengths: Column) -> Column:
    """All distinct substrings of a text column whose length is among `lengths`."""
    n = F.length(text)

    def of_length(k: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.col(text).substr(i, k))

    return F.array_distinct(F.flatten(F.transform(F.filter(lengths, lambda k: k <= n), of_length)))


def _lengths(df: DataFrame, text: str) -> Column:
    """The distinct lengths of a text column, as a scalar subquery."""
    return df.agg(F.collect_set(F.length(text)).alias("lengths")).scalar()


def first_containment_match(
    queries: DataFrame, query: str, keys: DataFrame, key: str, value: str, position: str
) -> DataFrame:
    """For each query text, the key of least `position` that contains it or is contained in it.

    `queries` holds query texts (repeats are ignored); `keys` holds distinct keys
    with their value and position. Null and empty texts match nothing. Returns
    `query, key, value` for queries with a match.
    """
    q = queries.select(F.col(query).alias("_q")).filter(F.length("_q") > 0).distinct()
    k = keys.select(F.col(key).alias("_k"), F.col(value).alias("_v"), F.col(position).alias("_p")).filter(
        F.length("_k") > 0
    )
    first = F.min_by(F.struct("_k", "_v", "_p"), F.col("_p")).alias("_m")
    inside_keys = k.withColumn("_n", _lengths(q, "_q")).withColumn("_q", F.explode(_substrings("_k", F.col("_n"))))
    holding = q.join(inside_keys.groupBy("_q").agg(first), "_q")
    inside_queries = q.withColumn("_n", _lengths(k, "_k")).select("_q", F.explode(_substrings("_q", F.col("_n"))).alias("_k"))
    held = inside_queries.join(k, "_k").groupBy("_q").agg(first)
    best = holding.unionByName(held).groupBy("_q").agg(F.min_by("_m", F.col("_m._p")).alias("_m"))
    return best.select(F.col("_q").alias(query), F.col("_m._k").alias(key), F.col("_m._v").alias(value))
