"""Index construction: the feature table, the six quality dimensions, the quality
index, AI exposure, the risk indices and the scored table.

Statistics that scale or impute a column (extents, exact medians, counts) are
taken over a named population of rows and enter each row as a scalar subquery
(`jobscope.operators.table_stats`). The populations matter: fan-out rows (one
per strength rating and job-zone pair) are counted until the scored table keeps
the first row of each occupation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import config
from jobscope.config import DEFAULT_WEIGHTS, IndexWeights
from jobscope.functions import minmax, minmax_or_neutral, normalize_title, row_mean, weighted_sum
from jobscope.operators import first_containment_match, first_row_per_key, left_fanout, materialize, median_stats, table_stats
from jobscope.plans import prepare
from jobscope.sources import EXPOSURE_OBSERVED, SourceSet

QUALITY_COLUMNS = [
    "soc", "title", "wage_median", "employment", "physical_sustainability", "autonomy",
    "cognitive_share", "physical_share", "task_ratio", "career_investment", "pct_emp_change",
    "employment_outlook", "age_ratio", "age_sustainability", "compensation", "quality_index", "trapped",
]
SCORED_COLUMNS = QUALITY_COLUMNS + [
    "observed_coverage", "ai_exposure", "low_quality", "risk_index", "trapped_index",
    "task_residual_risk", "population_risk",
]
#: The scored table has these in place of `observed_coverage` where they are the exposure source.
RATINGS = ["dv_rating_beta", "human_rating_beta"]
FEATURE_COLUMNS = [
    "soc", "title", "wage_median", "employment", "physical_sustainability", "autonomy",
    "cognitive_share", "physical_share", "task_ratio", "job_zone", "career_investment",
]


def context_scores(sources: SourceSet, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """The context matrix with `physical_toll` and `autonomy`, one row per code.

    The matrix is written once; the autonomy extents are statistics of that
    written table, so the context ratings are aggregated a single time.
    """
    matrix = materialize(prepare.work_context_matrix(sources.work_context), "context")
    return prepare.autonomy_score(prepare.physical_toll(matrix, weights.sitting_relief))


def physical_population(spark: SparkSession, sources: SourceSet, context: DataFrame) -> DataFrame:
    """Context rows joined to task shares and to every strength rating of their code,
    with `physical_sustainability` scaled over that fanned-out population."""
    tasks = prepare.task_composition(sources.work_activities)
    strength = materialize(prepare.dynamic_strength(spark, sources.abilities), "strength")
    codes = context.select("soc", "physical_toll", "autonomy").join(tasks, "soc", "left")
    rows = materialize(left_fanout(codes, strength, "soc"), "physical")
    st = table_stats(
        rows,
        lo_t=F.min("physical_toll"), hi_t=F.max("physical_toll"),
        lo_s=F.min("physical_share"), hi_s=F.max("physical_share"),
        lo_g=F.min("strength"), hi_g=F.max("strength"),
    )
    med = median_stats(rows, s="physical_share", g="strength")
    # Median imputation leaves a column's extent unchanged, so one pass gives both.
    parts = rows.withColumn("_ps", st).withColumn("_pm", med).withColumn(
        "_m",
        row_mean([
            minmax("physical_toll", F.col("_ps.lo_t"), F.col("_ps.hi_t")),
            minmax(F.coalesce(F.col("physical_share"), F.col("_pm.s")), F.col("_ps.lo_s"), F.col("_ps.hi_s")),
            minmax(F.coalesce(F.col("strength"), F.col("_pm.g")), F.col("_ps.lo_g"), F.col("_ps.hi_g")),
        ]),
    ).drop("_ps", "_pm")
    st2 = table_stats(parts, lo=F.min("_m"), hi=F.max("_m"))
    return (
        parts.withColumn("_pm", st2)
        .withColumn("physical_sustainability", F.lit(1.0) - minmax("_m", F.col("_pm.lo"), F.col("_pm.hi")))
        .drop("_pm", "_m")
    )


def feature_table(spark: SparkSession, sources: SourceSet, population: DataFrame) -> DataFrame:
    """Spine x wages x physical rows x job-zone pairs, every fan-out row kept.

    Missing physical sustainability, autonomy and career investment become 0.5;
    `_ord` orders the fan-out: spine order, then strength rows, then zone pairs.
    """
    spine = prepare.occupation_spine(sources.occupation_data)
    wages = prepare.wage_employment(sources.oes_wages)
    career = prepare.career_investment(prepare.job_zone_pairs(sources.job_zones))
    physical = population.select(
        "soc", "physical_sustainability", "autonomy", "cognitive_share", "physical_share",
        "task_ratio", "strength", "_strength_ord",
    )
    joined = (
        left_fanout(spine.join(wages, "soc", "left"), physical, "soc")
        .join(career.select("soc", "job_zone", "career_investment", "_zone_ord"), "soc", "left")
    )
    return joined.select(
        "soc", "title", "wage_median", "employment",
        F.coalesce("physical_sustainability", F.lit(0.5)).alias("physical_sustainability"),
        F.coalesce("autonomy", F.lit(0.5)).alias("autonomy"),
        "cognitive_share", "physical_share", "task_ratio", "job_zone",
        F.coalesce("career_investment", F.lit(0.5)).alias("career_investment"),
        "strength",
        "_spine_ord",
        F.struct("_spine_ord", "_strength_ord", "_zone_ord").alias("_ord"),
    )


def title_keys(sources: SourceSet) -> DataFrame:
    """`soc, c, o` per occupation: the crosswalk matching title and its own normalized title.

    Both title matchers read it.
    """
    spine = prepare.occupation_spine(sources.occupation_data)
    crosswalk = prepare.title_crosswalk(sources.occupation_crosswalk)
    keys = spine.join(crosswalk, "soc", "left").select(
        "soc", F.col("title_norm").alias("c"), normalize_title("title").alias("o")
    )
    return keys


def projection_matches(spark: SparkSession, sources: SourceSet, titles: DataFrame | None = None) -> DataFrame:
    """`soc, tier, matched_key, pct_emp_change` per occupation by the three-tier title match.

    Tier 1 looks up the crosswalk title, where a change of exactly 0 counts as a
    miss; tier 2 the occupation's own title; tier 3 the first projection title,
    in position order, that contains the crosswalk title or is contained in it.
    """
    titles = titles if titles is not None else title_keys(sources)
    if sources.employment_projections is None:
        return titles.select(
            "soc", F.lit("none").alias("tier"), F.lit(None).cast("string").alias("matched_key"),
            F.lit(None).cast("double").alias("pct_emp_change"),
        )
    # One row per projection title, written once: both exact lookups and the containment match read it.
    lookup = materialize(prepare.projection_lookup(sources.employment_projections), "projection_lookup")
    by_c = lookup.select(F.col("key").alias("c"), F.col("value").alias("vc"))
    by_o = lookup.select(F.col("key").alias("o"), F.col("value").alias("vo"))
    # Written once: the containment join below reads it several times.
    exact = materialize(titles.join(by_c, "c", "left").join(by_o, "o", "left"), "projection_exact")
    first_tier = F.col("vc").isNotNull() & (F.col("vc") != 0.0)
    pending = exact.filter(~first_tier & F.col("vo").isNull() & (F.length("c") > 0)).select("c")
    found = first_containment_match(pending, "c", lookup, "key", "value", "position").select(
        "c", F.col("key").alias("ks"), F.col("value").alias("vs")
    )
    both = exact.join(found, "c", "left")
    tier = (
        F.when(first_tier, F.lit("crosswalk"))
        .when(F.col("vo").isNotNull(), F.lit("own_title"))
        .when(F.col("ks").isNotNull(), F.lit("substring"))
        .otherwise(F.lit("none"))
    )
    return both.select(
        "soc",
        tier.alias("tier"),
        F.when(first_tier, F.col("c")).when(F.col("vo").isNotNull(), F.col("o")).otherwise(F.col("ks")).alias("matched_key"),
        F.when(first_tier, F.col("vc")).when(F.col("vo").isNotNull(), F.col("vo")).otherwise(F.col("vs")).alias(
            "pct_emp_change"
        ),
    )


def age_matches(spark: SparkSession, sources: SourceSet, titles: DataFrame | None = None) -> DataFrame:
    """`soc, tier, age_ratio` per occupation: crosswalk title first, then own title (zeros kept)."""
    titles = titles if titles is not None else title_keys(sources)
    if sources.age_cells is None:
        return titles.select(
            "soc", F.lit("none").alias("tier"), F.lit(None).cast("double").alias("age_ratio")
        )
    # One row per workbook title, written once: both lookups read it.
    lookup = materialize(prepare.age_lookup(sources.age_cells), "age_lookup")
    by_c = lookup.select(F.col("key").alias("c"), F.col("value").alias("ac"))
    by_o = lookup.select(F.col("key").alias("o"), F.col("value").alias("ao"))
    joined = titles.join(by_c, "c", "left").join(by_o, "o", "left")
    tier = (
        F.when(F.col("ac").isNotNull(), F.lit("crosswalk"))
        .when(F.col("ao").isNotNull(), F.lit("own_title"))
        .otherwise(F.lit("none"))
    )
    return joined.select("soc", tier.alias("tier"), F.coalesce("ac", "ao").alias("age_ratio"))


def _stat(field: str) -> Column:
    return F.col(f"_qs.{field}")


def quality_rows(
    spark: SparkSession, sources: SourceSet, weights: IndexWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """The quality table with its internal columns (`job_zone`, `strength`, `_ord`, `_spine_ord`), written once."""
    context = context_scores(sources, weights)
    population = physical_population(spark, sources, context)
    features = feature_table(spark, sources, population)
    titles = title_keys(sources)
    outlook = projection_matches(spark, sources, titles).select("soc", "pct_emp_change")
    ages = age_matches(spark, sources, titles).select("soc", "age_ratio")
    rows = materialize(features.join(outlook, "soc", "left").join(ages, "soc", "left"), "features")

    change = F.coalesce(F.col("pct_emp_change"), F.lit(0.0))
    st = table_stats(
        rows,
        lo_p=F.min(change), hi_p=F.max(change),
        n_a=F.count("age_ratio"), lo_a=F.min("age_ratio"), hi_a=F.max("age_ratio"),
        n_w=F.count("wage_median"), lo_w=F.min("wage_median"), hi_w=F.max("wage_median"),
    )
    med = median_stats(rows, med_a="age_ratio", med_w="wage_median")
    scored = rows.withColumn("_qs", st).withColumn("_qm", med).select(
        "*",
        minmax(change, _stat("lo_p"), _stat("hi_p")).alias("employment_outlook"),
        F.when(_stat("n_a") == 0, F.lit(0.5))
        .otherwise(minmax(F.coalesce(F.col("age_ratio"), F.col("_qm.med_a")), _stat("lo_a"), _stat("hi_a")))
        .alias("age_sustainability"),
        F.when(_stat("n_w") == 0, F.lit(0.5))
        .otherwise(minmax(F.coalesce(F.col("wage_median"), F.col("_qm.med_w")), _stat("lo_w"), _stat("hi_w")))
        .alias("compensation"),
        F.coalesce(
            (F.col("wage_median") < F.col("_qm.med_w")) & (F.col("job_zone") <= weights.trapped_zone_at_most), F.lit(False)
        ).alias("trapped"),
    )
    quality = weighted_sum([
        (weights.compensation, "compensation"),
        (weights.physical_sustainability, "physical_sustainability"),
        (weights.autonomy, "autonomy"),
        (weights.career_investment, "career_investment"),
        (weights.employment_outlook, "employment_outlook"),
        (weights.age_sustainability, "age_sustainability"),
    ])
    out = scored.withColumn("quality_index", quality).drop("_qs", "_qm")
    return out.select(*QUALITY_COLUMNS, "job_zone", "strength", "_spine_ord", "_ord")


def resolve_exposure(sources: SourceSet) -> DataFrame:
    """`soc, observed_coverage, dv_rating_beta, human_rating_beta, ai_exposure` from the one
    exposure source chosen for the whole run; values are not rescaled."""
    if sources.exposure_source() == EXPOSURE_OBSERVED:
        obs = prepare.observed_exposure_by_soc(sources.observed_exposure)
        return obs.select(
            "soc", "observed_coverage",
            F.lit(None).cast("double").alias("dv_rating_beta"),
            F.lit(None).cast("double").alias("human_rating_beta"),
            F.coalesce("observed_coverage", F.lit(0.0)).alias("ai_exposure"),
        )
    rated = prepare.rated_exposure_by_soc(sources.rated_exposure)
    return rated.select(
        "soc",
        F.lit(None).cast("double").alias("observed_coverage"),
        "dv_rating_beta", "human_rating_beta",
        F.coalesce("dv_rating_beta", "human_rating_beta", F.lit(0.0)).alias("ai_exposure"),
    )


def risk_of(exposure: Column | str, low_quality: Column, weights: IndexWeights = DEFAULT_WEIGHTS) -> Column:
    """The risk index: weighted exposure, low quality and their product."""
    ai = F.col(exposure) if isinstance(exposure, str) else exposure
    return (F.lit(weights.risk_exposure) * ai + F.lit(weights.risk_low_quality) * low_quality
            + F.lit(weights.risk_interaction) * ai * low_quality)


def risk_rows(quality: DataFrame, exposure: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Quality rows of occupations with an exposure row (fan-out kept), with the risk indices."""
    joined = quality.join(exposure, "soc", "inner")
    low = F.lit(1.0) - F.col("quality_index")
    ai = F.col("ai_exposure")
    with_low = joined.withColumn("low_quality", low)
    lq = F.col("low_quality")
    return with_low.withColumn(
        "risk_index",
        risk_of(ai, lq, weights),
    ).withColumn(
        "trapped_index", F.when(ai < weights.trapped_exposure_below, lq)
    )


def task_residual(rows: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Rescales the two activity shares over the joined rows and adds `task_residual_risk`."""
    st = table_stats(
        rows,
        lo_c=F.min("cognitive_share"), hi_c=F.max("cognitive_share"),
        lo_p=F.min("physical_share"), hi_p=F.max("physical_share"),
    )
    rescaled = rows.withColumn("_ts", st).withColumns({
        "cognitive_share": minmax_or_neutral("cognitive_share", F.col("_ts.lo_c"), F.col("_ts.hi_c")),
        "physical_share": minmax_or_neutral("physical_share", F.col("_ts.lo_p"), F.col("_ts.hi_p")),
    }).drop("_ts")
    ai = F.col("ai_exposure")
    mid = (ai > weights.residual_exposure_above) & (ai < weights.residual_exposure_below)
    return rescaled.withColumn(
        "task_residual_risk",
        F.when(mid, ai * F.coalesce("cognitive_share", F.lit(0.5)) * F.coalesce("physical_share", F.lit(0.5))),
    )


def backfilled_employment(rows: DataFrame, sources: SourceSet) -> DataFrame:
    """Replaces `employment` by the wage-table value, or the crosswalk value when the
    wage table gives none for any joined row, then 0 when still missing."""
    backup = prepare.backup_employment(sources.occupation_crosswalk)
    st = table_stats(rows, n=F.count("employment"))
    joined = rows.join(backup, "soc", "left").withColumn("_be", st)
    employment = F.when(F.col("_be.n") == 0, F.col("backup_employment")).otherwise(F.col("employment"))
    return joined.withColumn("employment", F.coalesce(employment, F.lit(0.0))).drop("_be", "backup_employment")


def written_columns(sources: SourceSet) -> list[str]:
    """Columns of the written scored table, with those of the exposure source in use."""
    if sources.exposure_source() == EXPOSURE_OBSERVED:
        return SCORED_COLUMNS
    at = SCORED_COLUMNS.index("observed_coverage")
    return SCORED_COLUMNS[:at] + RATINGS + SCORED_COLUMNS[at + 1:]


def scored_rows(
    spark: SparkSession, sources: SourceSet, quality: DataFrame | None = None,
    weights: IndexWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """The scored table, one row per occupation, with `_spine_ord`; written once."""
    quality = quality if quality is not None else quality_rows(spark, sources, weights)
    # Written once: two table statistics read the joined rows again.
    joined = materialize(risk_rows(quality, resolve_exposure(sources), weights), "joined")
    rows = task_residual(joined, weights)
    rows = backfilled_employment(rows, sources).withColumn(
        "population_risk", F.col("risk_index") * F.col("employment")
    )
    keep = [c for c in SCORED_COLUMNS if c != "soc"] + [*RATINGS, "_spine_ord"]
    first = first_row_per_key(rows, ["soc"], "_ord", keep)
    return materialize(first.select(*SCORED_COLUMNS, *RATINGS, "_spine_ord"), "scored")
