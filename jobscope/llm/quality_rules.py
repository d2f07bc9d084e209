"""Quality rules learned as a decision list.

Sequential covering: a rule grows one threshold condition at a time on two
thirds of the labelled documents, is pruned on the remaining third, and takes
the documents that it covers out of the table before the next one grows. The
ordered rules become one conditional expression of Spark SQL. All statistics
of a text are built-in functions over the whole text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.binning import BinnedTable, Condition, holds
from jobscope.llm.text import words

WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
FEATURES = ("mean_word_chars", "symbols_per_word", "marks_per_word", "capitals_per_char", "dup_line_share",
            "repeat_word_share", "distinct_word_share")

Rule = list[Condition]


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(found: Column) -> Column:
    """Words that lie in a run of `WINDOW` words found twice or more in the array, the first run included."""

    def runs(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.struct(F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]).alias("run"), i.alias("at")))

    def repeated_starts(ordered: Column) -> Column:
        last = F.size(ordered) - 1
        same = lambda x, i, other: F.coalesce(F.get(ordered, other)["run"] == x["run"], F.lit(False))
        hits = F.filter(ordered, lambda x, i: same(x, i, i - 1) | ((i < last) & same(x, i, i + 1)))
        return F.array_sort(F.transform(hits, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
            lambda s, at: F.struct((s["words"] + F.least(F.lit(WINDOW), at - s["last"])).alias("words"), at.alias("last")),
            lambda s: s["words"])

    def count(all_runs: Column) -> Column:
        distinct = F.size(F.array_distinct(F.transform(all_runs, lambda r: r["run"])))
        return F.when(distinct == F.size(all_runs), 0).otherwise(
            _let(F.sort_array(all_runs), lambda o: _let(repeated_starts(o), covered)))

    hashes = F.transform(found, lambda w: F.xxhash64(w))
    return F.when(F.size(found) < WINDOW, 0).otherwise(_let(hashes, lambda h: _let(runs(h), count)))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: the key, the counts behind the rules, and the `FEATURES` derived from them.

    `n_words`, `word_chars` (characters in words), `n_symbols` (characters of
    `#*$%&|<>`), `n_dup_lines` (lines with a word that equal an earlier line),
    `n_repeat_words` (words in 8-word runs found twice or more). A null text
    counts as empty; empty texts have zeros throughout.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(F.col(key), body.alias("text"), words(body).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def removed(pattern: str) -> Column:
        return (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))).cast("long")

    counted = split.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        removed(SYMBOLS + "+").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        removed(r"[!?|=+~^_\\/]+").alias("n_marks"),
        removed(r"\p{Lu}+").alias("n_capitals"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("n_lines"),
    )
    per_word = lambda name: F.coalesce(F.try_divide(name, F.col("n_words")), F.lit(0.0))
    return counted.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        per_word(F.col("word_chars")).alias("mean_word_chars"),
        per_word(F.col("n_symbols")).alias("symbols_per_word"),
        per_word(F.col("n_marks")).alias("marks_per_word"),
        F.coalesce(F.try_divide("n_capitals", "word_chars"), F.lit(0.0)).alias("capitals_per_char"),
        (F.col("n_dup_lines") / F.col("n_lines")).alias("dup_line_share"),
        per_word(F.col("n_repeat_words")).alias("repeat_word_share"),
        per_word(F.col("n_distinct")).alias("distinct_word_share"),
    )


def learn_rules(
    labelled: DataFrame, key: str, bad: Column, features: Sequence[str] = FEATURES,
    max_rules: int = 10, max_conditions: int = 3, least_precision: float = 0.9,
) -> list[Rule]:
    """Ordered rules, each a conjunction of threshold conditions that marks rows where `bad` holds.

    Rows whose `bad` is null are left out. A rule counts only if at least
    `least_precision` of the rows that it covers, in either part of the table,
    are bad; learning ends when no such rule is left. Without bad rows the list is empty.
    """
    rows = labelled.withColumn("_bad", bad).filter("_bad is not null")
    prune = F.pmod(F.xxhash64(F.lit("prune"), F.col(key)), F.lit(3)) == 0
    one = lambda condition: F.when(condition, 1).otherwise(0)
    table = BinnedTable(rows, features, {
        "bad": one(F.col("_bad") & ~prune), "good": one(~F.col("_bad") & ~prune),
        "prune_bad": one(F.col("_bad") & prune), "prune_good": one(~F.col("_bad") & prune)})
    rules: list[Rule] = []
    left = table.cells
    while len(rules) < max_rules:
        rule = _grown(table, left, max_conditions)
        rule = _pruned(table, left, rule, least_precision) if rule else None
        if not rule:
            break
        rules.append(rule)
        left = left.filter(~_all(table, rule))
    return rules


def _all(table: BinnedTable, rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & table.holds(condition)
    return out


def _grown(table: BinnedTable, cells: DataFrame, max_conditions: int) -> Rule:
    """Conditions added by information gain until the rule covers no good row."""
    rule: Rule = []
    while len(rule) < max_conditions:
        found = table.splits(cells.filter(_all(table, rule)), ["bad", "good"]).get(0)
        if not found or not found[None][0] or not found[None][1]:
            break
        total_bad, total_good = found.pop(None)
        base = math.log2(total_bad / (total_bad + total_good))
        best, gain = None, 1e-9
        for (name, _, threshold), (bad, good) in found.items():
            for above, b, g in ((False, bad, good), (True, total_bad - bad, total_good - good)):
                if b and b * (math.log2(b / (b + g)) - base) > gain:
                    best, gain = (name, above, threshold), b * (math.log2(b / (b + g)) - base)
        if best is None:
            break
        rule.append(best)
    return rule


def _pruned(table: BinnedTable, cells: DataFrame, rule: Rule, least_precision: float) -> Rule | None:
    """The beginning of the rule that does best on the rows kept for pruning, if it is precise enough."""
    sums = []
    for n in range(1, len(rule) + 1):
        covered = _all(table, rule[:n])
        sums += [F.sum(F.when(covered, F.col(c)).otherwise(0)).alias(f"{c}_{n}") for c in ("bad", "good", "prune_bad", "prune_good")]
    counts = cells.agg(*sums).first()
    best, worth = None, 0.0
    for n in range(1, len(rule) + 1):
        bad, good = counts[f"prune_bad_{n}"], counts[f"prune_good_{n}"]
        grown_bad, grown_good = counts[f"bad_{n}"], counts[f"good_{n}"]
        precise = bad >= least_precision * (bad + good) and grown_bad >= least_precision * (grown_bad + grown_good)
        if precise and (bad - good + 1e-3 * grown_bad) > worth:
            best, worth = rule[:n], bad - good + 1e-3 * grown_bad
    return best


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """The number (from 1) of the first rule that a row of raw features satisfies, or null."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        matches = F.lit(True)
        for condition in rule:
            matches = matches & holds(condition)
        out = F.when(matches, number).otherwise(out)
    return out
