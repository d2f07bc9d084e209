"""Named queries: each takes `(spark, tables_dir)` and returns a DataFrame.

`tables_dir` holds one Parquet table per source, `<tables_dir>/<name>.parquet`.
The queries read whole tables; statistics and rankings are over all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions import base_code, exact_mean, major_group, normalize_title
from jobscope.operators import first_row_per_key
from jobscope.plans import analysis, jobs, prepare, reports, scores
from jobscope.sources import EXPOSURE_OBSERVED, SOURCES, load_sources




def _sources(spark: SparkSession, tables_dir: str):
    return load_sources(spark, tables_dir)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.scored_rows(spark, _sources(spark, tables_dir))


def _published(
    spark: SparkSession, tables_dir: str, folder: str, name: str, report: DataFrame, single_file: bool = True
) -> DataFrame:
    """Write a report under the output folder of these tables, and return it."""
    jobs.write_csv(report, f"{jobs.default_output_dir(spark, tables_dir)}/{folder}/{name}", single_file)
    return report


# ------------------------------------------------------------ source preparation

def occupation_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The universe of occupations: one raw title per base code, from its first row."""
    return prepare.occupation_spine(_sources(spark, tables_dir).occupation_data).select("soc", "title")


def wage_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly median wage and employment per detailed wage code (first non-null of each)."""
    return prepare.wage_employment(_sources(spark, tables_dir).oes_wages)


def typed_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All wage rows with trimmed codes, parsed text numbers and a count of unparsable values."""
    return prepare.typed_wages(_sources(spark, tables_dir).oes_wages)


def work_context_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CX context rating per base code for the 26 index elements."""
    return prepare.work_context_matrix(_sources(spark, tables_dir).work_context)


def physical_toll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical toll per code from posture, hazard, equipment and sitting ratings."""
    m = prepare.work_context_matrix(_sources(spark, tables_dir).work_context)
    return prepare.physical_toll(m).select("soc", "physical_toll")


def autonomy_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autonomy per code: three scaled and two inversely scaled context ratings."""
    return scores.context_scores(_sources(spark, tables_dir)).select("soc", "autonomy")


def task_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cognitive and physical activity shares per code and the physical part of their sum."""
    return prepare.task_composition(_sources(spark, tables_dir).work_activities)


def dynamic_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dynamic-strength ability rating by base code, unaggregated."""
    return prepare.dynamic_strength(spark, _sources(spark, tables_dir).abilities).select("soc", "strength")


def job_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (base code, job zone) pairs; a null zone forms a pair."""
    return prepare.job_zone_pairs(_sources(spark, tables_dir).job_zones).select("soc", "job_zone")


def career_investment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job zone of each distinct pair, scaled to 0..1 over all pairs."""
    pairs = prepare.job_zone_pairs(_sources(spark, tables_dir).job_zones)
    return prepare.career_investment(pairs).select("soc", "job_zone", "career_investment")


def projections_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-year employment change per projection title, summary and non-numeric rows removed."""
    src = _sources(spark, tables_dir).employment_projections
    if src is None:
        return spark.createDataFrame([], "occupation string, occupation_norm string, pct_emp_change double")
    return prepare.projections_by_title(src).select("occupation", "occupation_norm", "pct_emp_change")


def projection_rows_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every projection row classified as kept, summary or non_numeric."""
    src = _sources(spark, tables_dir).employment_projections
    if src is None:
        return spark.createDataFrame(
            [], "occupation string, occupation_norm string, status string, pct_emp_change double"
        )
    return prepare.projection_rows(src).select("occupation", "occupation_norm", "status", "pct_emp_change")


def title_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalized matching title per base code from the crosswalk."""
    return prepare.title_crosswalk(_sources(spark, tables_dir).occupation_crosswalk)


def backup_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk employment per code, the fallback when the wage table has none."""
    return prepare.backup_employment(_sources(spark, tables_dir).occupation_crosswalk)


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _sources(spark, tables_dir).age_cells
    if src is None:
        from jobscope.sources import empty_source
        return empty_source(spark, SOURCES["age_cells"])
    return src


def age_header_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header row and title / age-band column positions of each age workbook file."""
    return prepare.age_header_discovery(_cells(spark, tables_dir))


def age_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body rows of each age workbook with the title and three age bands parsed."""
    return prepare.age_table_rows(_cells(spark, tables_dir))


def age_ratio_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratio of workers 55+ to 25-34 per title, from the first usable workbook file."""
    return prepare.age_ratio_by_title(_cells(spark, tables_dir)).select("occupation", "occupation_norm", "age_ratio")


def observed_exposure_by_soc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean observed AI exposure per base code."""
    src = _sources(spark, tables_dir).observed_exposure
    if src is None:
        return spark.createDataFrame([], "soc string, observed_coverage double")
    return prepare.observed_exposure_by_soc(src)


def rated_exposure_by_soc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and human exposure ratings per base code, from its first row."""
    src = _sources(spark, tables_dir).rated_exposure
    if src is None:
        return spark.createDataFrame([], "soc string, title string, dv_rating_beta double, human_rating_beta double")
    return prepare.rated_exposure_by_soc(src)


def choose_exposure_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which exposure table feeds the run, and how many distinct base codes it has."""
    src = _sources(spark, tables_dir)
    name = src.exposure_source()
    table = src.observed_exposure if name == EXPOSURE_OBSERVED else src.rated_exposure
    code = "occ_code" if name == EXPOSURE_OBSERVED else "soc_code"
    return table.agg(F.count_distinct(base_code(code)).alias("codes")).select(
        F.lit(name).alias("source"), F.col("codes").cast("long").alias("codes")
    )


def code_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw occupation code across sources with its base code, major group and source count."""
    src = _sources(spark, tables_dir)
    tables = {
        "occupation_data": (src.occupation_data, "soc_code"),
        "work_context": (src.work_context, "soc_code"),
        "work_activities": (src.work_activities, "soc_code"),
        "abilities": (src.abilities, "soc_code"),
        "job_zones": (src.job_zones, "soc_code"),
        "oes_wages": (src.oes_wages, "occ_code"),
        "occupation_crosswalk": (src.occupation_crosswalk, "occ_code"),
        "observed_exposure": (src.observed_exposure, "occ_code"),
        "rated_exposure": (src.rated_exposure, "soc_code"),
    }
    per_table = [
        df.select(F.col(c).alias("code")).filter(F.col("code").isNotNull()).distinct()
        for df, c in tables.values() if df is not None
    ]
    codes = reduce(DataFrame.unionByName, per_table).groupBy("code").agg(F.count(F.lit(1)).alias("sources"))
    soc = base_code("code")
    return codes.select("code", soc.alias("soc"), major_group(soc).alias("major"), F.col("sources").cast("long"))


def rating_element_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per source table, base code, element and scale over all releases."""
    src = _sources(spark, tables_dir)
    parts = [
        df.filter(F.col("data_value").isNotNull()).select(
            F.lit(name).alias("source"), base_code("soc_code").alias("soc"), "element_id", "scale_id", "data_value"
        )
        for name, df in [("work_context", src.work_context), ("work_activities", src.work_activities),
                         ("abilities", src.abilities)]
        if df is not None
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("source", "soc", "element_id", "scale_id").agg(
        exact_mean("data_value").alias("mean_value"), F.count(F.lit(1)).alias("rows")
    )


def title_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw titles of every title-bearing source with their normalized matching form."""
    src = _sources(spark, tables_dir)
    parts = [
        src.occupation_data.select(F.col("title").alias("title")),
        src.occupation_crosswalk.select(F.col("occ_title").alias("title")),
        src.occupation_crosswalk.select(F.col("occupation").alias("title")),
    ]
    if src.employment_projections is not None:
        parts.append(src.employment_projections.select(F.col("occupation").alias("title")))
    if src.age_cells is not None:
        parts.append(prepare.age_table_rows(src.age_cells).select(F.col("occupation").alias("title")))
    titles = reduce(DataFrame.unionByName, parts).filter(F.col("title").isNotNull()).distinct()
    return titles.select("title", normalize_title("title").alias("title_norm"))


# ------------------------------------------------------------ index construction

def physical_sustainability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical sustainability per context row after joining task shares and strength rows."""
    src = _sources(spark, tables_dir)
    population = scores.physical_population(spark, src, scores.context_scores(src))
    return population.select("soc", "strength", "physical_sustainability")


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spine joined with wages, physical scores and job zones, every fan-out row kept."""
    src = _sources(spark, tables_dir)
    population = scores.physical_population(spark, src, scores.context_scores(src))
    return scores.feature_table(spark, src, population).select(*scores.FEATURE_COLUMNS)


def _quality(spark: SparkSession, tables_dir: str, unused: tuple[str, ...] = ()) -> DataFrame:
    return scores.quality_rows(spark, _sources(spark, tables_dir).without(*unused))


def employment_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected employment change per feature row by the three-tier title match, scaled."""
    return _quality(spark, tables_dir, ("age_cells",)).select("soc", "pct_emp_change", "employment_outlook")


def age_sustainability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older-to-younger worker ratio per feature row, median-filled and scaled."""
    return _quality(spark, tables_dir, ("employment_projections",)).select("soc", "age_ratio", "age_sustainability")


def compensation_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-filled hourly median wage scaled over all feature rows."""
    return _quality(spark, tables_dir, ("age_cells", "employment_projections")).select("soc", "wage_median", "compensation")


def quality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-part job quality index per feature row."""
    return _quality(spark, tables_dir).select(*scores.QUALITY_COLUMNS)


def trapped_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupations paid below the median wage whose own job zone is 2 or lower."""
    return _quality(spark, tables_dir, ("age_cells", "employment_projections")).select("soc", "wage_median", "job_zone", "trapped")


def projection_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupation, which title tier supplied its projected change, and the matched title."""
    return scores.projection_matches(spark, _sources(spark, tables_dir))


def age_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupation, whether its age ratio came from the crosswalk title, its own title or nowhere."""
    return scores.age_matches(spark, _sources(spark, tables_dir))


def resolve_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AI exposure per occupation from the one source chosen for the run."""
    return scores.resolve_exposure(_sources(spark, tables_dir))


def _risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _sources(spark, tables_dir)
    return scores.risk_rows(scores.quality_rows(spark, src), scores.resolve_exposure(src))


def risk_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined AI-and-quality risk per joined row."""
    return _risk(spark, tables_dir).select("soc", "ai_exposure", "quality_index", "low_quality", "risk_index")


def trapped_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low quality of jobs with little AI exposure."""
    return _risk(spark, tables_dir).select("soc", "ai_exposure", "low_quality", "trapped_index")


def task_residual_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure times rescaled cognitive and physical shares, for mid-range exposure only."""
    return scores.task_residual(_risk(spark, tables_dir)).select(
        "soc", "ai_exposure", "cognitive_share", "physical_share", "task_residual_risk"
    )


def backfill_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment per scored occupation, backfilled from the crosswalk only when the wage table has none."""
    src = _sources(spark, tables_dir)
    exposed = scores.resolve_exposure(src).select("soc")
    rows = prepare.occupation_spine(src.occupation_data).join(prepare.wage_employment(src.oes_wages), "soc", "left")
    return scores.backfilled_employment(rows.join(exposed, "soc"), src).select("soc", "employment")


def scored_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored table: one row per occupation with quality, exposure and risk scores, written and returned."""
    rows = _scored(spark, tables_dir).orderBy("_spine_ord").select(*scores.SCORED_COLUMNS)
    return jobs.write_table(rows, f"{jobs.default_output_dir(spark, tables_dir)}/{jobs.SCORED_TABLE}")


def exposure_source_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupation, observed and rated exposure, and how the choice between them moves the risk index.

    An exposure is null where its source lacks the occupation, and 0 where it has no value for it.
    """
    src = _sources(spark, tables_dir)
    quality = first_row_per_key(scores.quality_rows(spark, src), ["soc"], "_ord", ["title", "quality_index"])
    observed = prepare.observed_exposure_by_soc(src.get_or_empty(spark, "observed_exposure")).select(
        "soc", F.coalesce("observed_coverage", F.lit(0.0)).alias("observed_exposure"))
    rated = prepare.rated_exposure_by_soc(src.get_or_empty(spark, "rated_exposure")).select(
        "soc", F.coalesce("dv_rating_beta", "human_rating_beta", F.lit(0.0)).alias("rated_exposure"))
    rows = quality.join(observed.join(rated, "soc", "full"), "soc")
    low = F.lit(1.0) - F.col("quality_index")
    return rows.select(
        "soc", "title", "quality_index", "observed_exposure", "rated_exposure",
        scores.risk_of("observed_exposure", low).alias("observed_risk"),
        scores.risk_of("rated_exposure", low).alias("rated_risk"),
    ).withColumn("risk_change", F.round(F.col("rated_risk") - F.col("observed_risk"), 9))


def join_keep_left_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occupation variant with its exposure ratings; shared columns are the occupation table's."""
    src = _sources(spark, tables_dir)
    occupations = src.occupation_data.select("soc_code", "title", "description")
    ratings = ["dv_rating_alpha", "dv_rating_beta", "human_rating_alpha", "human_rating_beta"]
    return occupations.join(src.get_or_empty(spark, "rated_exposure").select("soc_code", *ratings), "soc_code", "left")


# ------------------------------------------------------------ reports

def trapped_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 occupations with the highest trapped index."""
    return _published(spark, tables_dir, jobs.REPORTS, "trapped_workers", reports.trapped_workers(_scored(spark, tables_dir)))


def good_safe_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-exposure occupations with quality above the median, best first."""
    return _published(spark, tables_dir, jobs.REPORTS, "good_safe_jobs", reports.good_safe_jobs(_scored(spark, tables_dir)), single_file=False)


def top_task_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 occupations with the highest task residual risk."""
    return _published(spark, tables_dir, jobs.REPORTS, "top_task_residual", reports.top_task_residual(_scored(spark, tables_dir)))


def career_viable_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good safe jobs whose age ratio and wage reach the medians of the scored table."""
    return _published(spark, tables_dir, jobs.REPORTS, "career_viable_jobs", reports.career_viable_jobs(_scored(spark, tables_dir)), single_file=False)


def total_population_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total employment-weighted risk."""
    return reports.total_population_risk(_scored(spark, tables_dir))


def quadrant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exposure-quality quadrant: count, employment and mean risk of employed occupations."""
    return _published(spark, tables_dir, jobs.CHARTS, "quadrant_summary", reports.quadrant_summary(_scored(spark, tables_dir)))


def major_group_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment, pay, quality, exposure and risk per major occupation group and overall."""
    src = _sources(spark, tables_dir)
    return reports.major_group_profile(scores.scored_rows(spark, src), src.oes_wages)


def top_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 employed occupations with the highest risk index."""
    return _published(spark, tables_dir, jobs.CHARTS, "top_risk", reports.top_risk(_scored(spark, tables_dir)))


def safe_vs_trapped_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment of low-exposure occupations split at the employed median quality."""
    return reports.safe_vs_trapped_employment(_scored(spark, tables_dir))


def quadrant_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employed occupation: quadrant, exposure, quality, risk and capped size."""
    return reports.quadrant_points(_scored(spark, tables_dir))


def quadrant_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two largest employed occupations of each quadrant, with short labels."""
    return reports.quadrant_exemplars(_scored(spark, tables_dir))


def task_residual_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mid-exposure employed occupations; the five highest residual risks get labels."""
    return reports.task_residual_points(_scored(spark, tables_dir))


def cumulative_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employed occupations by ascending risk with position and running employment."""
    return reports.cumulative_employment(_scored(spark, tables_dir))


def quality_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scored occupations ranked by quality, best first, with global position."""
    return reports.quality_ranking(_scored(spark, tables_dir))


def score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, nulls, extent and exact median of every numeric column of the scored table."""
    return reports.score_profile(_scored(spark, tables_dir).select(*scores.SCORED_COLUMNS))


def approx_score_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians of quality, wage and age ratio over the scored table."""
    return reports.approx_score_medians(_scored(spark, tables_dir))


# ------------------------------------------------------------ studies

def trapped_exit_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every low-exposure, low-quality occupation, the five good safe jobs with the most similar activities."""
    src = _sources(spark, tables_dir)
    return analysis.trapped_exit_options(scores.scored_rows(spark, src), src.work_activities)


def weight_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the risk ranking depends on each weight of the quality and risk indices."""
    return analysis.weight_sensitivity(_scored(spark, tables_dir))


def score_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored occupation, which quality dimensions rest on its own data."""
    return analysis.score_evidence(spark, _sources(spark, tables_dir))


# ------------------------------------------------------------ streams

def streaming_context_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context-rating means per occupation maintained by a stream over the work_context rows."""
    from jobscope.operators.storage import scratch_path
    from jobscope.streaming import context_matrix_from_updates, run_context_matrix_stream

    run = scratch_path(spark, "context-stream")
    run_context_matrix_stream(spark, tables_dir, f"{run}/checkpoint", f"{run}/sink").awaitTermination()
    return context_matrix_from_updates(spark, f"{run}/sink")


def streaming_observed_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean observed exposure per occupation kept current by a stream over exposure rows."""
    from jobscope.operators.storage import scratch_path
    from jobscope.streaming import observed_exposure_from_updates, run_observed_exposure_stream

    run = scratch_path(spark, "exposure-stream")
    run_observed_exposure_stream(spark, tables_dir, f"{run}/checkpoint", f"{run}/sink").awaitTermination()
    return observed_exposure_from_updates(spark, f"{run}/sink")
