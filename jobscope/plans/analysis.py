"""Studies of the scored table: ways out of trapped jobs, weights, and the data behind the scores."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobscope import config
from jobscope.config import DEFAULT_WEIGHTS, IndexWeights
from jobscope.functions import base_code, exact_mean, quadrant_label, weighted_sum
from jobscope.operators import first_row_per_key, materialize, median_stats, nearest_profiles, with_mean_ranks
from jobscope.plans import prepare, scores
from jobscope.sources import SourceSet

EXIT_OPTIONS = 5
PLACES = 9
#: The weights of the quality index by the column that they weigh, in the order of its sum.
QUALITY_WEIGHTS = (
    "compensation", "physical_sustainability", "autonomy", "career_investment", "employment_outlook", "age_sustainability",
)
#: The weights of the risk index, named after what they weigh.
RISK_WEIGHTS = {"ai_exposure": "risk_exposure", "low_quality": "risk_low_quality", "interaction": "risk_interaction"}


# ------------------------------------------------------------ exit options

def activity_profiles(activities: DataFrame) -> DataFrame:
    """`key, profile`: the mean rating of every work activity per occupation, over all scales and releases."""
    means = activities.filter(F.col("data_value").isNotNull()).groupBy(base_code("soc_code").alias("key"), "element_id").agg(
        exact_mean("data_value").alias("mean"))
    return means.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("element_id", "mean"))).alias("profile"))


def trapped_exit_options(
    scored: DataFrame, activities: DataFrame, options: int = EXIT_OPTIONS, weights: IndexWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """For every occupation with little exposure and low quality, the good safe jobs with the most similar activities.

    Good safe jobs have a quality above the median of all scored occupations; the
    others start from at most that. Gains are the new job's value minus the old one's.
    """
    safe = scored.filter(F.col("ai_exposure") < weights.trapped_exposure_below).withColumn(
        "_m", median_stats(scored, m="quality_index")).select(
        "soc", "quality_index", "wage_median", (F.col("quality_index") > F.col("_m.m")).alias("good"))
    jobs = materialize(safe.filter("good is not null").join(
        activity_profiles(activities).withColumnRenamed("key", "soc"), "soc"), "activity_jobs")
    profiles = jobs.withColumnRenamed("soc", "key")
    near = nearest_profiles(profiles.filter("not good"), profiles.filter("good"), options)
    start, goal = (jobs.select(F.col("soc").alias(key), F.struct("quality_index", "wage_median").alias(name))
                   for key, name in (("key", "a"), ("other", "b")))
    return near.join(start, "key").join(goal, "other").select(
        F.col("key").alias("soc"), "rank", F.col("other").alias("to_soc"), "distance",
        (F.col("b.quality_index") - F.col("a.quality_index")).alias("quality_gain"),
        (F.col("b.wage_median") - F.col("a.wage_median")).alias("wage_gain"))


# ------------------------------------------------------------ weights

def without_weight(weights: IndexWeights, dropped: str) -> IndexWeights:
    """The weights with one left out and the others of its index scaled up to a sum of 1."""
    fields = list(QUALITY_WEIGHTS) if dropped in QUALITY_WEIGHTS else list(RISK_WEIGHTS.values())
    gone = RISK_WEIGHTS.get(dropped, dropped)
    total = sum(getattr(weights, f) for f in fields if f != gone)
    return replace(weights, **{f: 0.0 if f == gone else getattr(weights, f) / total for f in fields})


def _quality(weights: IndexWeights) -> Column:
    return F.round(weighted_sum([(getattr(weights, c), c) for c in QUALITY_WEIGHTS]), PLACES)


def weight_sensitivity(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """What becomes of the risk ranking when each weight of the quality and risk indices is left out.

    One row per weight: Spearman's correlation of the old and the new risk, the
    mean change of the risk, how many employed occupations change their quadrant,
    and how many of those with the highest risk stay among them.
    """
    cases = []
    for dropped in (*QUALITY_WEIGHTS, *RISK_WEIGHTS):
        changed = without_weight(weights, dropped)
        quality = _quality(changed)
        risk = F.round(scores.risk_of("ai_exposure", F.lit(1.0) - quality, changed), PLACES)
        cases.append(F.struct(F.lit(dropped).alias("dropped"), quality.alias("quality"), risk.alias("risk")))
    rows = scored.select(
        "soc", "_spine_ord", "employment", "ai_exposure", "quality_index", "risk_index",
        F.round("risk_index", PLACES).alias("old_risk"), F.inline(F.array(*cases)))
    ranked = with_mean_ranks(with_mean_ranks(materialize(rows, "weight_cases"), "dropped", "old_risk", "old_rank"), "dropped", "risk", "new_rank")

    both = F.col("old_risk").isNotNull() & F.col("risk").isNotNull()
    a, b = F.when(both, F.col("old_rank")), F.when(both, F.col("new_rank"))
    quadrants = [quadrant_label("ai_exposure", c, weights.quadrant_cut) for c in ("quality_index", "quality")]
    summary = ranked.groupBy("dropped").agg(
        F.when((F.var_pop(a) > 0) & (F.var_pop(b) > 0), F.corr(a, b)).alias("rank_correlation"),
        exact_mean(F.abs(F.col("risk") - F.col("old_risk"))).alias("mean_abs_change"),
        F.count_if((F.col("employment") > 0) & (quadrants[0] != quadrants[1])).alias("quadrant_changes"))

    employed = ranked.filter("employment > 0")

    def top(score: str) -> DataFrame:
        order = Window.partitionBy("dropped").orderBy(F.desc(score), "_spine_ord")
        return employed.filter(F.col(score).isNotNull()).withColumn("_n", F.row_number().over(order)).filter(
            F.col("_n") <= weights.risk_top).select("dropped", "soc")

    kept = top("risk_index").join(top("risk"), ["dropped", "soc"]).groupBy("dropped").agg(F.count("soc").alias("top_kept"))
    return summary.join(kept, "dropped", "left").select(
        "dropped", "rank_correlation", "mean_abs_change", "quadrant_changes", F.coalesce("top_kept", F.lit(0)).alias("top_kept"))


# ------------------------------------------------------------ evidence

def score_evidence(spark: SparkSession, sources: SourceSet, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Which quality dimensions of each scored occupation rest on its own data, and their share of the index.

    A dimension without data of its own rests on a neutral value or on a median of
    other occupations.
    """
    quality = scores.quality_rows(spark, sources, weights)
    own = first_row_per_key(quality, ["soc"], "_ord", ["wage_median", "strength", "job_zone", "pct_emp_change", "age_ratio"])
    context = prepare.physical_toll(prepare.work_context_matrix(sources.work_context), weights.sitting_relief)
    autonomy = [config.context_column(e) for e in config.AUTONOMY_DIRECT + config.AUTONOMY_INVERSE]
    rated = context.select("soc", F.lit(True).alias("_context"), "physical_toll", F.coalesce(*autonomy).isNotNull().alias("_autonomy"))
    shares = prepare.activity_shares(sources.work_activities).select("soc", F.col("physical_share").alias("_physical"))
    rows = (own.join(scores.resolve_exposure(sources).select("soc"), "soc", "left_semi")
            .join(rated, "soc", "left").join(shares, "soc", "left"))
    flags = {
        "compensation": F.col("wage_median").isNotNull(),
        "physical_sustainability": F.col("_context").isNotNull() & F.coalesce("physical_toll", "_physical", "strength").isNotNull(),
        "autonomy": F.coalesce("_autonomy", F.lit(False)),
        "career_investment": F.col("job_zone").isNotNull(),
        "employment_outlook": F.col("pct_emp_change").isNotNull(),
        "age_sustainability": F.col("age_ratio").isNotNull(),
    }
    found = rows.select("soc", *[flag.alias(name) for name, flag in flags.items()])
    return found.withColumn("evidence", F.round(weighted_sum(
        [(getattr(weights, name), F.col(name).cast("double")) for name in QUALITY_WEIGHTS]), PLACES))
