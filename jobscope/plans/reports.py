"""Reports over the scored table: ranked lists, quadrant tables, chart tables and profiles.

Each takes the scored table (with its `_spine_ord` tie-break column) and returns
a DataFrame. Ties in ranked lists go to the occupation listed earlier in the
occupation table. Top-k lists use Spark's per-task top-k and one merge; global
positions use the range-partitioned offsets of `with_global_position`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.config import DEFAULT_WEIGHTS, IndexWeights
from jobscope.functions import (
    capped, exact_mean, exact_sum, major_group, quadrant_label, round_half_even, strip_text, truncate_label,
)
from jobscope.operators import median_stats, top_k, with_global_position

JOB_LIST_COLUMNS = [
    "title", "quality_index", "ai_exposure", "wage_median", "age_ratio",
    "physical_sustainability", "autonomy", "employment",
]


def employed(scored: DataFrame) -> DataFrame:
    """Scored rows with positive employment: the population of the chart tables."""
    return scored.filter(F.col("employment") > 0)


def with_quadrant(df: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    return df.withColumn("quadrant", quadrant_label("ai_exposure", "quality_index", weights.quadrant_cut))


def _ranked(df: DataFrame, score: str, k: int) -> DataFrame:
    return top_k(df.filter(F.col(score).isNotNull()), k, [F.col(score).desc(), F.col("_spine_ord").asc()])


def trapped_workers(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """The occupations with the highest trapped index: low quality, little AI exposure."""
    return _ranked(scored, "trapped_index", weights.trapped_top).select(
        "title", "ai_exposure", "quality_index", "trapped_index", "employment"
    )


def good_safe_jobs(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Exposure below the cut and quality above the median of all scored rows, best first."""
    st = median_stats(scored, m="quality_index")
    picked = scored.withColumn("_gs", st).filter(
        (F.col("ai_exposure") < weights.trapped_exposure_below) & (F.col("quality_index") > F.col("_gs.m"))
    )
    return picked.orderBy(F.col("quality_index").desc(), F.col("_spine_ord").asc()).select(*JOB_LIST_COLUMNS)


def career_viable_jobs(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Good safe jobs whose age ratio and wage (nulls as 0) reach the medians of the whole scored table."""
    st = median_stats(scored, m="quality_index", a="age_ratio", w="wage_median")
    base = scored.withColumn("_cv", st)
    picked = base.filter(
        (F.col("ai_exposure") < weights.trapped_exposure_below)
        & (F.col("quality_index") > F.col("_cv.m"))
        & (F.coalesce("age_ratio", F.lit(0.0)) >= F.coalesce(F.col("_cv.a"), F.lit(0.0)))
        & (F.coalesce("wage_median", F.lit(0.0)) >= F.col("_cv.w"))
    )
    return picked.orderBy(F.col("quality_index").desc(), F.col("_spine_ord").asc()).select(*JOB_LIST_COLUMNS)


def top_task_residual(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """The occupations with the highest task residual risk."""
    return _ranked(scored, "task_residual_risk", weights.residual_top).select(
        "title", "ai_exposure", "cognitive_share", "physical_share", "task_residual_risk",
        "quality_index", "employment",
    )


def total_population_risk(scored: DataFrame) -> DataFrame:
    """Employment-weighted risk summed over all scored occupations (0 when there are none)."""
    return scored.agg(F.coalesce(exact_sum("population_risk"), F.lit(0.0)).alias("total_population_risk"))


def quadrant_summary(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Per quadrant of employed occupations: count, employment (whole number) and mean risk (3 places)."""
    return (
        with_quadrant(employed(scored), weights)
        .groupBy("quadrant")
        .agg(
            F.count(F.lit(1)).alias("occupations"),
            round_half_even(exact_sum("employment"), 0).alias("employment"),
            round_half_even(exact_mean("risk_index"), 3).alias("mean_risk"),
        )
        .orderBy("quadrant")
    )


def major_group_profile(scored: DataFrame, wages: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Employed occupations per major group, and over all as group `00`; means are weighted by employment."""
    rows = with_quadrant(employed(scored), weights).withColumn(
        "major", F.explode(F.array(major_group("soc"), F.lit("00"))))

    def mean(name: str) -> Column:
        weight = F.when(F.col(name).isNotNull(), F.col("employment"))
        return F.try_divide(exact_sum(F.col(name) * weight), exact_sum(weight)).alias(name)

    trapped = F.when(F.col("quadrant") == "Low AI, Low Quality", F.col("employment")).otherwise(0.0)
    groups = rows.groupBy("major").agg(
        F.count(F.lit(1)).alias("occupations"), exact_sum("employment").alias("employment"),
        *[mean(c) for c in ("wage_median", "quality_index", "ai_exposure", "risk_index")],
        (exact_sum(trapped) / exact_sum("employment")).alias("trapped_share"))
    code = strip_text("occ_code")
    titles = wages.filter(code.rlike("^.*-0000$")).groupBy(F.regexp_replace(code, "-0000$", "").alias("major")).agg(
        F.min_by(F.struct("occ_title"), "_ord")["occ_title"].alias("title"))
    columns = [c for c in groups.columns if c != "major"]
    return groups.join(titles, "major", "left").select("major", "title", *columns)


def top_risk(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """The employed occupations with the highest risk index."""
    return _ranked(employed(scored), "risk_index", weights.risk_top).select(
        "title", "ai_exposure", "quality_index", "risk_index", "employment"
    )


def safe_vs_trapped_employment(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Employment (millions) of low-exposure employed occupations above / at-or-below the employed median quality."""
    e = employed(scored)
    e = e.withColumn("_sv", median_stats(e, m="quality_index"))
    low = F.col("ai_exposure") < weights.trapped_exposure_below
    q, m = F.col("quality_index"), F.col("_sv.m")
    sums = e.agg(
        F.coalesce(exact_sum(F.when(low & (q > m), F.col("employment"))), F.lit(0.0)).alias("good_safe"),
        F.coalesce(exact_sum(F.when(low & (q <= m), F.col("employment"))), F.lit(0.0)).alias("trapped"),
    )
    return sums.select(
        F.explode(F.array(
            F.struct(F.lit("good_safe").alias("segment"), (F.col("good_safe") / 1e6).alias("employment_millions")),
            F.struct(F.lit("trapped").alias("segment"), (F.col("trapped") / 1e6).alias("employment_millions")),
        )).alias("r")
    ).select("r.segment", "r.employment_millions")


def quadrant_points(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Per employed occupation: quadrant, exposure, quality, risk and a capped bubble size."""
    return with_quadrant(employed(scored), weights).select(
        "soc", "quadrant", "ai_exposure", "quality_index", "risk_index",
        capped(F.col("employment") / 1000.0, weights.point_size_cap).alias("size"),
    )


def quadrant_exemplars(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """The largest employed occupations of each quadrant, with short labels.

    A row-number filter over a window on the quadrant: Spark limits each task
    to its own top rows per quadrant before the shuffle, so no quadrant sends
    all its rows to one task.
    """
    w = Window.partitionBy("quadrant").orderBy(F.col("employment").desc(), F.col("_spine_ord").asc())
    ranked = with_quadrant(employed(scored), weights).withColumn("_rn", F.row_number().over(w))
    return ranked.filter(F.col("_rn") <= weights.exemplars_per_quadrant).select(
        "quadrant", "soc", truncate_label("title", weights.label_chars).alias("label"),
        "ai_exposure", "quality_index", "employment",
    )


def task_residual_points(scored: DataFrame, weights: IndexWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Mid-exposure employed occupations with shares and size; the top residual risks get labels."""
    ai = F.col("ai_exposure")
    mid = employed(scored).filter(
        (ai > weights.residual_exposure_above) & (ai < weights.residual_exposure_below)
        & (F.col("employment") > weights.residual_min_employment)
    )
    labelled = _ranked(mid, "task_residual_risk", weights.residual_labels).select(
        "soc", truncate_label("title", weights.label_chars).alias("label")
    )
    # At most `residual_labels` rows: a fixed, tiny broadcast.
    return mid.join(F.broadcast(labelled), "soc", "left").select(
        "soc", "ai_exposure", "cognitive_share", "physical_share",
        capped(F.col("employment") / 1000.0, weights.residual_size_cap).alias("size"),
        "label",
    )


def cumulative_employment(scored: DataFrame) -> DataFrame:
    """Employed occupations by ascending risk (nulls last, ties by code) with position
    and running employment in millions."""
    e = employed(scored).select("soc", "risk_index", "employment")
    out = with_global_position(
        e, [F.col("risk_index").asc_nulls_last(), F.col("soc").asc()],
        running_sum=("employment", "_cum"),
    )
    return out.select(
        "position", "soc", "risk_index", (F.col("_cum") / 1e6).alias("cum_employment_millions")
    )


def quality_ranking(scored: DataFrame) -> DataFrame:
    """All scored occupations with a quality index, best first (ties by code), with global position."""
    rows = scored.filter(F.col("quality_index").isNotNull()).select("soc", "title", "quality_index")
    out = with_global_position(rows, [F.col("quality_index").desc(), F.col("soc").asc()])
    return out.select("position", "soc", "title", "quality_index")


def score_profile(scored: DataFrame) -> DataFrame:
    """Per double column of the scored table: rows, nulls, extent and exact median.

    Counts and extents come from one aggregation pass; the exact medians of all
    columns from one distributed pass of `median_stats`.
    """
    cols = [f.name for f in scored.schema.fields if isinstance(f.dataType, T.DoubleType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    medians = median_stats(scored, **{f"md{i}": c for i, c in enumerate(cols)})
    wide = scored.agg(*aggs).withColumn("_md", medians)
    entries = [
        F.struct(
            F.lit(c).alias("column"), F.col("_rows").alias("rows"),
            (F.col("_rows") - F.col(f"n{i}")).alias("nulls"),
            F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"), F.col(f"_md.md{i}").alias("median"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("p")).select(
        "p.column", F.col("p.rows").cast("long").alias("rows"), F.col("p.nulls").cast("long").alias("nulls"),
        "p.lo", "p.hi", "p.median",
    )


def approx_score_medians(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate medians (rank error at most n/accuracy) of quality, wage and age ratio.

    One aggregation pass with bounded sketches, for runs where the shuffles of
    the exact distributed medians (`median_stats`) cost more than they are worth.
    """
    cols = ["quality_index", "wage_median", "age_ratio"]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.percentile_approx(c, 0.5, accuracy).alias(f"m{i}")]
    wide = scored.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("approx_median"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("p")).select(
        "p.column", F.col("p.n").cast("long").alias("n"), F.col("p.approx_median").cast("double").alias("approx_median")
    )
