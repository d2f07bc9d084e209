"""Source preparation: one tidy DataFrame per input, keyed by base occupation code (`soc`).

Every function takes source DataFrames (with their `_ord` stored-order column)
and returns a DataFrame; nothing is collected. The large inputs are the three
long rating tables; they are filtered, projected and aggregated with map-side
partial aggregation before any shuffle, so a code rated far more often than the
rest is reduced inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope import config
from jobscope.functions.numeric import EXACT, row_mean_sql
from jobscope.functions import (
    base_code,
    exact_mean,
    guarded_share,
    minmax,
    normalize_title,
    parse_number,
    row_mean,
    strip_text,
)
from jobscope.operators import (
    first_non_null_per_key,
    first_row_per_key,
    keyed_lookup,
    materialize,
    table_stats,
)
from jobscope.sources import ORDER

ELEMENT_COLUMNS = [config.context_column(e) for e in config.CONTEXT_ELEMENTS]


def occupation_spine(occupations: DataFrame) -> DataFrame:
    """`soc, title, _spine_ord`: one row per base code, the title of its first row, raw."""
    rows = occupations.select(base_code("soc_code").alias("soc"), "title", ORDER)
    return first_row_per_key(rows, ["soc"], ORDER, ["title"], keep_order_as="_spine_ord")


def wage_employment(wages: DataFrame) -> DataFrame:
    """`soc, wage_median, employment` of detailed wage codes; first non-null of each on its own."""
    rows = wages.filter(F.col("o_group") == "detailed").select(
        strip_text("occ_code").alias("soc"),
        parse_number("h_median").alias("wage_median"),
        parse_number("tot_emp").alias("employment"),
        ORDER,
    )
    return first_non_null_per_key(rows, ["soc"], ORDER, ["wage_median", "employment"])


def typed_wages(wages: DataFrame) -> DataFrame:
    """Every wage row with its code trimmed, text numbers parsed and a count of unparsable values."""
    raw = ["tot_emp", "h_mean", "h_median", "a_median"]
    parsed = {c: parse_number(c) for c in raw}
    unparsed = sum((F.col(c).isNotNull() & parsed[c].isNull()).cast("int") for c in raw)
    return wages.select(
        strip_text("occ_code").alias("soc"),
        "o_group",
        *[parsed[c].alias(c) for c in raw],
        unparsed.cast("int").alias("unparsed"),
    )


def work_context_matrix(context: DataFrame) -> DataFrame:
    """Wide table of mean CX ratings per base code for the 26 index elements.

    One row per code that has any non-null CX rating (of any element). The
    conditional averages are computed in one aggregation pass.
    """
    rows = context.filter(
        (F.col("scale_id") == config.CONTEXT_SCALE) & F.col("data_value").isNotNull()
    ).select(base_code("soc_code").alias("soc"), "element_id", "data_value")
    means = [
        F.expr(f"CAST(avg(CASE WHEN element_id = '{e}' THEN CAST(data_value AS {EXACT}) END) AS DOUBLE)").alias(config.context_column(e))
        for e in config.CONTEXT_ELEMENTS
    ]
    return rows.groupBy("soc").agg(*means)


def physical_toll(matrix: DataFrame, relief: float = 0.2) -> DataFrame:
    """Adds `physical_toll`: mean of the posture, hazard and equipment group means,
    less `relief` times sitting (0 when missing); null when all three groups are null."""
    groups = [
        row_mean_sql([config.context_column(e) for e in ids])
        for ids in (config.POSTURE_ELEMENTS, config.HAZARD_ELEMENTS, config.EQUIPMENT_ELEMENTS)
    ]
    toll = "try_divide({}, {})".format(
        " + ".join(f"coalesce({g}, 0.0D)" for g in groups),
        " + ".join(f"CAST({g} IS NOT NULL AS INT)" for g in groups),
    )
    sitting = config.context_column(config.SITTING_ELEMENT)
    expr = f"{toll} - {float(relief)!r}D * coalesce({sitting}, 0.0D)"
    return matrix.withColumn("physical_toll", F.expr(expr))


def autonomy_score(matrix: DataFrame) -> DataFrame:
    """Adds `autonomy`: mean of three scaled and two inversely scaled context elements.

    Scaling is over the matrix rows. When none of the five elements occurs in
    the table, autonomy is 0.5 on every row.
    """
    ids = list(config.AUTONOMY_DIRECT) + list(config.AUTONOMY_INVERSE)
    names = [config.context_column(e) for e in ids]
    aggs = {}
    for i, c in enumerate(names):
        aggs[f"lo{i}"] = F.min(c)
        aggs[f"hi{i}"] = F.max(c)
        aggs[f"n{i}"] = F.count(c)
    st = matrix.transform(lambda d: d.withColumn("_au", table_stats(d, **aggs)))
    parts = []
    for i, c in enumerate(names):
        scaled = minmax(c, F.col(f"_au.lo{i}"), F.col(f"_au.hi{i}"))
        parts.append(scaled if ids[i] in config.AUTONOMY_DIRECT else F.lit(1.0) - scaled)
    none_present = sum(F.col(f"_au.n{i}") for i in range(len(names))) == 0
    return st.withColumn(
        "autonomy", F.when(none_present, F.lit(0.5)).otherwise(row_mean(parts))
    ).drop("_au")


def activity_shares(activities: DataFrame) -> DataFrame:
    """`soc, cognitive_share, physical_share`: element means first, then the mean of
    element means per group, before any fill."""
    element_means = (
        activities.filter(F.col("data_value").isNotNull())
        .select(base_code("soc_code").alias("soc"), "element_id", "data_value")
        .groupBy("soc", "element_id")
        .agg(exact_mean("data_value").alias("m"))
    )
    e = F.col("element_id")
    cognitive = F.lit(False)
    for p in config.COGNITIVE_PREFIXES:
        cognitive = cognitive | e.startswith(p)
    physical = e.isin(*config.PHYSICAL_ACTIVITIES)
    return element_means.groupBy("soc").agg(
        exact_mean(F.when(cognitive, F.col("m"))).alias("cognitive_share"),
        exact_mean(F.when(physical, F.col("m"))).alias("physical_share"),
    )


def fill_task_shares(shares: DataFrame) -> DataFrame:
    """Adds the fill and `task_ratio` to `activity_shares` output.

    A group that no code has gives 0.5 on every row; `task_ratio` is the
    physical part of the two shares' sum, 0.5 when that sum is not positive or
    unknown. The existence check is a statistic of `shares`, so pass a written
    table: the check then reads it instead of aggregating the activities again.
    """
    st = table_stats(shares, nc=F.count("cognitive_share"), np=F.count("physical_share"))
    filled = shares.withColumn("_tc", st).select(
        "soc",
        F.when(F.col("_tc.nc") == 0, F.lit(0.5)).otherwise(F.col("cognitive_share")).alias("cognitive_share"),
        F.when(F.col("_tc.np") == 0, F.lit(0.5)).otherwise(F.col("physical_share")).alias("physical_share"),
    )
    return filled.withColumn("task_ratio", guarded_share("physical_share", "cognitive_share"))


def task_composition(activities: DataFrame) -> DataFrame:
    """`soc, cognitive_share, physical_share, task_ratio` from work activities, all scales.

    The per-code shares are written once (one row per code), so the activities
    table is aggregated a single time.
    """
    return fill_task_shares(materialize(activity_shares(activities), "activity_shares"))


def dynamic_strength(spark: SparkSession, abilities: DataFrame | None) -> DataFrame:
    """`soc, strength, _strength_ord`: every dynamic-strength rating, unaggregated."""
    if abilities is None:
        schema = T.StructType([
            T.StructField("soc", T.StringType()),
            T.StructField("strength", T.DoubleType()),
            T.StructField("_strength_ord", abilities_order_type()),
        ])
        return spark.createDataFrame([], schema)
    return abilities.filter(F.col("element_id") == config.STRENGTH_ELEMENT).select(
        base_code("soc_code").alias("soc"),
        F.col("data_value").alias("strength"),
        F.col(ORDER).alias("_strength_ord"),
    )


def abilities_order_type() -> T.StructType:
    return T.StructType([T.StructField("file", T.StringType()), T.StructField("pos", T.LongType())])


def job_zone_pairs(zones: DataFrame) -> DataFrame:
    """`soc, job_zone, _zone_ord`: distinct pairs (a null zone forms a pair), first-seen order."""
    return (
        zones.select(base_code("soc_code").alias("soc"), "job_zone", ORDER)
        .groupBy("soc", "job_zone")
        .agg(F.min(ORDER).alias("_zone_ord"))
    )


def career_investment(pairs: DataFrame) -> DataFrame:
    """Adds `career_investment`: the job zone scaled over all distinct pairs."""
    z = F.col("job_zone").cast("double")
    st = table_stats(pairs, lo=F.min(z), hi=F.max(z))
    return (
        pairs.withColumn("_ci", st)
        .withColumn("career_investment", minmax(z, F.col("_ci.lo"), F.col("_ci.hi")))
        .drop("_ci")
    )


def projection_rows(projections: DataFrame) -> DataFrame:
    """Every projection row with `occupation_norm`, `status` (kept, summary, non_numeric) and the parsed change."""
    summary = F.coalesce(F.col("occupation").rlike(config.PROJECTION_SUMMARY_PATTERN), F.lit(False))
    change = parse_number("pct_emp_change_2020_2030", drop_commas=False)
    status = (
        F.when(summary, F.lit("summary"))
        .when(change.isNull(), F.lit("non_numeric"))
        .otherwise(F.lit("kept"))
    )
    return projections.select(
        "occupation",
        normalize_title("occupation").alias("occupation_norm"),
        status.alias("status"),
        F.when(status == "kept", change).alias("pct_emp_change"),
        ORDER,
    )


def projections_by_title(projections: DataFrame) -> DataFrame:
    """`occupation, occupation_norm, pct_emp_change, _ord` of non-summary rows with a numeric change."""
    return (
        projection_rows(projections)
        .filter(F.col("status") == "kept")
        .select("occupation", "occupation_norm", "pct_emp_change", ORDER)
    )


def projection_lookup(projections: DataFrame) -> DataFrame:
    """`key, value, position`: normalized title to change; a repeated title keeps its last
    value and its first position."""
    by_title = projections_by_title(projections)
    return keyed_lookup(by_title, "occupation_norm", "pct_emp_change", ORDER, position_as="position").select(
        F.col("occupation_norm").alias("key"), F.col("pct_emp_change").alias("value"), "position"
    )


def title_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """`soc, title_norm`: from the first crosswalk row of each base code, the normalized
    wage-table title, or the survey title when that is null."""
    rows = crosswalk.select(
        base_code("occ_code").alias("soc"),
        normalize_title(F.coalesce(F.col("occ_title"), F.col("occupation"))).alias("title_norm"),
        ORDER,
    )
    return first_row_per_key(rows, ["soc"], ORDER, ["title_norm"])


def backup_employment(crosswalk: DataFrame) -> DataFrame:
    """`soc, backup_employment`: first parsable crosswalk employment per code."""
    rows = crosswalk.filter(F.col("tot_emp").isNotNull()).select(
        strip_text("occ_code").alias("soc"),
        parse_number("tot_emp").alias("backup_employment"),
        ORDER,
    )
    return first_non_null_per_key(rows, ["soc"], ORDER, ["backup_employment"])


# ---------------------------------------------------------------- age workbook

def _cue(value: Column, cues) -> Column:
    hit = F.lit(False)
    for cue in cues:
        hit = hit | value.contains(cue)
    return hit


def age_header_discovery(cells: DataFrame) -> DataFrame:
    """`file, header_row, title_col, young_col, mid_col, old_col` per workbook file, from its sheet 0.

    Rows 0-9 are scanned in order, cells left to right. The header is the first
    row by whose end both the 25-34 and the 55-64 band were seen; up to it, the
    last match wins for a band and the first for the title column (default 1).
    """
    first_sheet = cells.filter(F.col("sheet") == 0)
    top = first_sheet.filter(F.col("row_idx") < config.AGE_HEADER_SCAN_ROWS).select(
        "file", "row_idx", "col_idx", F.lower("value").alias("v")
    )
    flagged = top.select(
        "file", "row_idx", "col_idx",
        _cue(F.col("v"), config.AGE_YOUNG_CUES).alias("young"),
        _cue(F.col("v"), config.AGE_MID_CUES).alias("mid"),
        _cue(F.col("v"), config.AGE_OLD_CUES).alias("old"),
        F.col("v").contains(config.AGE_TITLE_CUE).alias("title"),
    )
    header = flagged.groupBy("file").agg(
        F.min(F.when(F.col("young"), F.col("row_idx"))).alias("young_row"),
        F.min(F.when(F.col("mid"), F.col("row_idx"))).alias("mid_row"),
    ).select("file", F.when(
        F.col("young_row").isNotNull() & F.col("mid_row").isNotNull(), F.greatest("young_row", "mid_row")
    ).alias("header_row"))
    files = cells.select("file").distinct().join(header, "file", "left")
    scanned = flagged.join(files, "file").filter(
        F.col("row_idx") <= F.coalesce(F.col("header_row"), F.lit(config.AGE_HEADER_SCAN_ROWS - 1))
    )
    pos = F.struct("row_idx", "col_idx")
    cols = scanned.groupBy("file").agg(
        F.max_by(F.col("col_idx"), F.when(F.col("young"), pos)).alias("young_col"),
        F.max_by(F.col("col_idx"), F.when(F.col("mid"), pos)).alias("mid_col"),
        F.max_by(F.col("col_idx"), F.when(F.col("old"), pos)).alias("old_col"),
        F.min_by(F.col("col_idx"), F.when(F.col("title"), pos)).alias("title_col"),
    )
    found = F.col("header_row").isNotNull()
    return files.join(cols, "file", "left").select(
        "file",
        F.col("header_row").cast("int").alias("header_row"),
        F.coalesce(F.col("title_col"), F.lit(config.AGE_DEFAULT_TITLE_COL)).cast("int").alias("title_col"),
        F.when(found, F.col("young_col")).cast("int").alias("young_col"),
        F.when(found, F.col("mid_col")).cast("int").alias("mid_col"),
        F.col("old_col").cast("int").alias("old_col"),
    )


def _age_number(c: Column) -> Column:
    return F.when(c.isin("–", "-"), F.lit(None).cast("double")).otherwise(parse_number(c))


def _cell_at(position_col: str) -> Column:
    """The value of the row's cell in the column named by `position_col`."""
    return F.max(F.when(F.col("col_idx") == F.col(position_col), F.col("value")))


def age_table_rows(cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """`file, row_idx, occupation, age_25_34, age_55_plus`: body rows below each file's header.

    Rows with a blank title or a total/occupations title drop; age cells are
    text numbers in thousands, a dash meaning too few; a missing 65+ column counts 0.
    `headers` (rows of `age_header_discovery`) limits the files read; by default
    every file with a header.
    """
    if headers is None:
        headers = age_header_discovery(cells)
    headers = headers.filter(F.col("header_row").isNotNull())
    body = cells.filter(F.col("sheet") == 0).join(headers, "file").filter(F.col("row_idx") > F.col("header_row"))
    rows = body.groupBy("file", "row_idx").agg(
        _cell_at("title_col").alias("occupation"),
        _cell_at("young_col").alias("young"),
        _cell_at("mid_col").alias("mid"),
        _cell_at("old_col").alias("old"),
    )
    kept = rows.filter(
        (F.length(strip_text("occupation")) > 0)
        & ~F.coalesce(F.col("occupation").rlike(config.AGE_SUMMARY_PATTERN), F.lit(False))
    )
    young = _age_number(F.col("young"))
    return kept.select(
        "file",
        F.col("row_idx").cast("int").alias("row_idx"),
        "occupation",
        F.when(young != 0, young).alias("age_25_34"),
        (F.coalesce(_age_number(F.col("mid")), F.lit(0.0)) + F.coalesce(_age_number(F.col("old")), F.lit(0.0))).alias(
            "age_55_plus"
        ),
    )


def age_ratio_by_title(cells: DataFrame) -> DataFrame:
    """`occupation, occupation_norm, age_ratio, _ord` from the first usable workbook file.

    Files are tried in name order; the first one with a header is used. Rows
    without a usable 25-34 count drop.
    """
    # One row per workbook file, written once: the body scan below reads only the chosen file.
    headers = materialize(age_header_discovery(cells).filter(F.col("header_row").isNotNull()), "age_headers")
    chosen = headers.join(headers.agg(F.min("file").alias("file")), "file")
    rows = age_table_rows(cells, chosen)
    return rows.filter(F.col("age_25_34").isNotNull()).select(
        "occupation",
        normalize_title("occupation").alias("occupation_norm"),
        F.try_divide(F.col("age_55_plus"), F.col("age_25_34")).alias("age_ratio"),
        F.struct(F.col("file"), F.col("row_idx").cast("long").alias("pos")).alias(ORDER),
    )


def age_lookup(cells: DataFrame) -> DataFrame:
    """`key, value`: normalized title to age ratio; a repeated title keeps its last value."""
    return keyed_lookup(age_ratio_by_title(cells), "occupation_norm", "age_ratio", ORDER).select(
        F.col("occupation_norm").alias("key"), F.col("age_ratio").alias("value")
    )


# ---------------------------------------------------------------- exposure

def observed_exposure_by_soc(observed: DataFrame) -> DataFrame:
    """`soc, observed_coverage`: mean observed exposure per base code over all its rows."""
    return (
        observed.select(base_code("occ_code").alias("soc"), "observed_exposure")
        .groupBy("soc")
        .agg(exact_mean("observed_exposure").alias("observed_coverage"))
    )


def rated_exposure_by_soc(rated: DataFrame) -> DataFrame:
    """`soc, title, dv_rating_beta, human_rating_beta` from the first row of each base code, whole."""
    rows = rated.select(base_code("soc_code").alias("soc"), "title", "dv_rating_beta", "human_rating_beta", ORDER)
    return first_row_per_key(rows, ["soc"], ORDER, ["title", "dv_rating_beta", "human_rating_beta"])
