"""URL filter: explicit rules first, gradient-boosted trees on lexical features for the rest.

The trees are grown from grouped sums of gradients and curvatures and are
evaluated as nested conditional expressions, so training and scoring are plain
DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.binning import BinnedTable, Condition, holds
from jobscope.operators import materialize

FEATURES = ("url_chars", "host_chars", "host_parts", "host_hyphens", "path_depth", "path_chars", "digit_share",
            "entropy", "parameters", "suffix_rate", "first_part_rate")

#: Labelled rows that a rate must outweigh before it moves far from the overall rate.
RATE_SMOOTHING = 10.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without `://`."""
    has = F.coalesce(F.locate("://", url) > 0, F.lit(False))
    rest = F.substr(url, F.locate("://", url) + 3)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(has, ascii_lower(host)).otherwise(""), F.when(has, path).otherwise("")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class UrlRule:
    """`verdict` for a host with all its subdomains and every path that starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """A struct `rule, verdict` of the longest fitting rule; both null if none fits."""
    out = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    for r in sorted(rules, key=lambda r: len(r.name)):
        out = F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _lexical(urls: DataFrame) -> DataFrame:
    """Lexical features of the columns `url, host, path`, with the keys of the two rates."""
    n = F.greatest(F.length("url"), F.lit(1))
    text = F.col("url")

    letters = F.array_remove(F.array_distinct(F.split("url", "")), "")
    shares = F.transform(letters, lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n)
    query = F.regexp_extract("url", r"\?([^#]*)", 1)
    return urls.select(
        "*",
        F.length("url").cast("double").alias("url_chars"),
        F.length("host").cast("double").alias("host_chars"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_parts"),
        (F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit("")))).cast("double").alias("host_hyphens"),
        F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double").alias("path_depth"),
        F.length("path").cast("double").alias("path_chars"),
        ((F.length("url") - F.length(F.translate("url", "0123456789", ""))) / n).alias("digit_share"),
        F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share)).alias("entropy"),
        F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))).cast("double").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
        F.get(F.split("path", "/"), F.lit(1)).alias("first_part"),
    )


class BoostedTrees:
    """Additive log-odds of depth-limited trees over thresholds."""

    def __init__(self, base: float, trees: list[dict]):
        self.base, self.trees = base, trees

    def log_odds(self, condition=holds) -> Column:
        """The summed trees as one expression; `condition` turns a split into a Boolean column."""
        out = F.lit(self.base)
        for tree in self.trees:
            out = out + _expression(tree, condition)
        return out


def _expression(tree: dict, condition) -> Column:
    if "value" in tree:
        return F.lit(tree["value"])
    return F.when(condition(tree["split"]), _expression(tree["yes"], condition)).otherwise(_expression(tree["no"], condition))


def grow_trees(table: BinnedTable, trees: int = 12, depth: int = 2, rate: float = 0.4, shrink: float = 1.0) -> BoostedTrees:
    """Boost on a table with the summed columns `rows` and `hits`; each tree level is one grouped aggregate."""
    import math

    total = table.cells.agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits")).first()
    rows, hits = total.rows or 0, total.hits or 0
    model = BoostedTrees(math.log((hits + 0.5) / (rows - hits + 0.5)), [])
    if not 0 < hits < rows:
        return model
    for _ in range(trees):
        p = 1 / (1 + F.exp(-model.log_odds(table.holds)))
        cells = table.cells.withColumn("slope", F.col("hits") - F.col("rows") * p).withColumn(
            "bend", F.col("rows") * p * (1 - p))
        root: dict = {"value": 0.0, "node": 0}
        leaves = [root]
        for level in range(depth):
            node = _expression_of_nodes(root, table)
            found = table.splits(cells, ["slope", "bend"], node)
            grown = []
            for leaf in leaves:
                sides = found.get(leaf["node"])
                if not sides:
                    continue
                g, h = sides.pop(None)
                worth = lambda a, b: a * a / (b + shrink)
                split, (a, b) = max(sides.items(), key=lambda s: worth(*s[1]) + worth(g - s[1][0], h - s[1][1]))
                if worth(a, b) + worth(g - a, h - b) - worth(g, h) < 1e-6:
                    continue
                name = leaf.pop("node")
                leaf.pop("value")
                leaf |= {"split": split, "yes": {"value": rate * a / (b + shrink), "node": 2 * name + 1},
                         "no": {"value": rate * (g - a) / (h - b + shrink), "node": 2 * name + 2}}
                grown += [leaf["yes"], leaf["no"]]
            leaves = grown
        if "split" not in root:
            break
        model.trees.append(root)
    return model


def _expression_of_nodes(tree: dict, table: BinnedTable) -> Column:
    if "split" not in tree:
        return F.lit(tree["node"])
    return F.when(table.holds(tree["split"]), _expression_of_nodes(tree["yes"], table)).otherwise(
        _expression_of_nodes(tree["no"], table))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url", labelled: DataFrame | None = None
) -> DataFrame:
    """Judge every URL: `key, host, path, rule, verdict, block_score`.

    The longest fitting rule decides. For other URLs boosted trees do, trained
    on `labelled(url, blocked)` or, without it, on the URLs of `pages` that a
    rule has judged: the model then carries the rules' verdicts over to hosts
    they do not name. Null URLs count as empty text. If all labelled URLs agree,
    so does the model; without any it allows.
    """
    def parts(df: DataFrame, *more: Column) -> DataFrame:
        host, path = url_parts(F.col("url"))
        return df.select(*more, F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))

    judged = parts(pages.select(F.col(key), F.col(url).alias("url")), F.col(key)).withColumn(
        "explicit", longest_rule(rules, F.col("host"), F.col("path")))
    # Written, since the rates, the training and the verdicts all read the features.
    every = materialize(_lexical(judged).drop("url"), "url_features")
    if labelled is None:
        known = every.filter("explicit.verdict is not null").withColumn("blocked", F.col("explicit.verdict") == "block")
    else:
        known = materialize(_lexical(parts(labelled.filter("blocked is not null"), F.col("blocked"))).drop("url"), "url_features")
    overall = known.agg(F.coalesce(F.avg(F.col("blocked").cast("double")), F.lit(0.0)).alias("r")).first()["r"]

    hits = F.sum(F.col("blocked").cast("double"))
    rates = {part: materialize(known.groupBy(part).agg(
        ((hits + RATE_SMOOTHING * overall) / (F.count(F.lit(1)) + RATE_SMOOTHING)).alias(f"{part}_rate")), "url_rates")
        for part in ("suffix", "first_part")}

    def rated(df: DataFrame) -> DataFrame:
        for part, found in rates.items():
            name = f"{part}_rate"
            df = df.join(found, part, "left").withColumn(name, F.coalesce(name, F.lit(overall)))
        return df

    table = BinnedTable(rated(known), FEATURES, {"rows": F.lit(1), "hits": F.col("blocked").cast("int")})
    score = 1 / (1 + F.exp(-grow_trees(table).log_odds()))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return rated(every).withColumn("block_score", score).select(
        key, "host", "path", F.col("explicit.rule").alias("rule"),
        F.coalesce("explicit.verdict", learned).alias("verdict"), "block_score")
