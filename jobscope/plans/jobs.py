"""Batch jobs that write tables and reports: land, build, score, publish, refresh.

Every output is a folder of versions (`jobscope.operators.publish`). A run writes a
new version and switches to it when it is complete, so a run that stops leaves the
output as it was. `published` gives the current version's folder. Outputs are pure
functions of the raw tables, so a rerun after a stop writes the same content.

Tables are written sorted by source order. Their own stored order (file name,
then row position) therefore carries the tie-break order of the reports when
they are read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.operators import checkpoint_dir, publish, published
from jobscope.plans import reports, scores
from jobscope.sources import (
    EXPOSURE_OBSERVED,
    EXPOSURE_RATED,
    ORDER,
    SOURCES,
    SourceSet,
    load_landed_sources,
    load_sources,
    landing,
    read_source,
)

QUALITY_TABLE = "quality_table"
SCORED_TABLE = "scored_table"
LANDED = "landed"
REPORTS = "reports"
CHARTS = "charts"

SCORE_REPORTS = ("trapped_workers", "good_safe_jobs", "top_task_residual", "career_viable_jobs")
CHART_TABLES = (
    "quadrant_summary", "top_risk", "safe_vs_trapped_employment", "quadrant_points",
    "quadrant_exemplars", "task_residual_points", "cumulative_employment",
)


def default_output_dir(spark: SparkSession, tables_dir: str) -> str:
    """Output folder for a set of raw tables, under the shared checkpoint folder.

    The same raw tables map to the same folder in every session that sets
    `spark.checkpoint.dir`, so a rerun replaces its outputs.
    """
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:16]
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/jobscope-outputs/{digest}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish a table under `path`; returns the written rows."""
    version = publish(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def read_written_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by these jobs, with `_spine_ord` restored from its stored order."""
    df = spark.read.parquet(published(spark, path))
    order = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("pos"))
    return df.withColumn("_spine_ord", order)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Publish rows under `path` with a header, text exactly as it is; returns their number."""
    written = Observation()
    out = df.coalesce(1) if single_file else df
    rows = (out.observe(written, F.count(F.lit(1)).alias("rows")).write
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    publish(df.sparkSession, path, rows.csv)
    return written.get["rows"]


# ------------------------------------------------------------------ landing

def land_raw_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every raw source with its declared schema and land a typed copy with its stored order.

    Each landed row keeps `_ord`, its stored order in the raw source.

    Returns `source, rows, usable`. A missing optional source gives 0 rows and
    usable false; a required source that is missing or lacks a column fails the job.
    """
    out_dir = out_dir or default_output_dir(spark, tables_dir)
    summary = []
    present = {}
    for name, spec in SOURCES.items():
        df, problems = read_source(spark, os.path.join(tables_dir, f"{name}.parquet"), spec)
        if (df is None or problems) and not spec.optional:
            raise ValueError(f"Required source {name} is not usable: {problems}")
        if df is None:
            summary.append((name, 0, False))
            continue
        if problems:
            summary.append((name, df.count(), False))
            continue
        landed = df.select(*[F.col(f.name) for f in spec.schema.fields], ORDER)
        written = write_table(landed, os.path.join(out_dir, LANDED, name))
        summary.append((name, written.count(), True))
        present[name] = True
    if not (present.get(EXPOSURE_OBSERVED) or present.get(EXPOSURE_RATED)):
        raise ValueError("Neither exposure source is usable")
    schema = T.StructType([
        T.StructField("source", T.StringType()), T.StructField("rows", T.LongType()),
        T.StructField("usable", T.BooleanType()),
    ])
    return spark.createDataFrame(summary, schema)


# ------------------------------------------------------------------ tables

def write_quality_table(spark: SparkSession, sources: SourceSet, out_dir: str) -> DataFrame:
    """Build the quality table and write it, sorted in fan-out order; returns the written rows."""
    quality = scores.quality_rows(spark, sources)
    ordered = quality.orderBy("_ord").select(*scores.QUALITY_COLUMNS)
    return write_table(ordered, os.path.join(out_dir, QUALITY_TABLE))


def write_scored_table(spark: SparkSession, sources: SourceSet, out_dir: str) -> DataFrame:
    """Build the quality and scored tables and write both; returns the written scored rows."""
    quality = scores.quality_rows(spark, sources)
    write_table(quality.orderBy("_ord").select(*scores.QUALITY_COLUMNS), os.path.join(out_dir, QUALITY_TABLE))
    scored = scores.scored_rows(spark, sources, quality)
    ordered = scored.orderBy("_spine_ord").select(*scores.written_columns(sources))
    return write_table(ordered, os.path.join(out_dir, SCORED_TABLE))


def build_quality_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quality-table job: raw sources to the written table of job-quality dimensions."""
    out_dir = out_dir or default_output_dir(spark, tables_dir)
    return write_quality_table(spark, load_sources(spark, tables_dir), out_dir)


def build_scored_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scoring job: quality table joined to AI exposure, risk scores, one row per occupation."""
    out_dir = out_dir or default_output_dir(spark, tables_dir)
    return write_scored_table(spark, load_sources(spark, tables_dir), out_dir)


# ------------------------------------------------------------------ raw files

def _raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "raw_files.parquet"))


def raw_csv_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw CSV files as one typed table per source; returns their values, one row per record and column."""
    out_dir = out_dir or default_output_dir(spark, tables_dir)
    records = landing.csv_records(_raw_files(spark, tables_dir))
    values = spark.createDataFrame([], "source string, file string, record long, column string, text string, number double")
    for name in sorted(r.source for r in records.select("source").distinct().collect()):  # one row per source
        spec = SOURCES[name]
        table = write_table(landing.typed_records(records, spec), os.path.join(out_dir, "landed_csv", name))
        cells = [F.struct(
            F.lit(f.name).alias("column"),
            (F.col(f.name) if f.dataType == T.StringType() else F.lit(None)).cast("string").alias("text"),
            (F.lit(None) if f.dataType == T.StringType() else F.col(f.name)).cast("double").alias("number"),
        ) for f in spec.schema.fields]
        values = values.unionByName(table.select(
            F.lit(name).alias("source"), "_ord.file", F.col("_ord.pos").alias("record"), F.inline(F.array(*cells))))
    return values


def workbook_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cell of the raw workbooks; the names of unreadable files are written beside the other outputs."""
    out_dir = out_dir or default_output_dir(spark, tables_dir)
    cells, unreadable = landing.workbook_cells(_raw_files(spark, tables_dir))
    write_csv(unreadable, os.path.join(out_dir, "unreadable_workbooks"))
    return cells


def score_from_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw CSV files and workbooks to the written scored table, with the ratings where they are the exposure source."""
    out_dir = out_dir or default_output_dir(spark, tables_dir)
    landed = {
        name: (write_table(table, os.path.join(out_dir, "landed_files", name)), problems)
        for name, (table, problems) in landing.tables_from_files(_raw_files(spark, tables_dir)).items()}
    sources = SourceSet(lambda name: landed.get(name, (None, [f"{name}: no readable file"])))
    sources.check_all()
    at = scores.SCORED_COLUMNS.index("ai_exposure")
    columns = scores.SCORED_COLUMNS[:at] + scores.RATINGS + scores.SCORED_COLUMNS[at:]
    scored = scores.scored_rows(spark, sources).orderBy("_spine_ord").select(*columns)
    return write_table(scored, os.path.join(out_dir, "scored_from_files"))


# ------------------------------------------------------------------ reports

def publish_reports_from(scored: DataFrame, out_dir: str) -> DataFrame:
    """Write the four ranked reports and the population-risk total; returns `report, rows`."""
    spark = scored.sparkSession
    made = {
        "trapped_workers": (reports.trapped_workers(scored), True),
        "good_safe_jobs": (reports.good_safe_jobs(scored), False),
        "top_task_residual": (reports.top_task_residual(scored), True),
        "career_viable_jobs": (reports.career_viable_jobs(scored), False),
        "total_population_risk": (reports.total_population_risk(scored), True),
    }
    counts = [
        (name, write_csv(df, os.path.join(out_dir, REPORTS, name), single))
        for name, (df, single) in made.items()
    ]
    return spark.createDataFrame(counts, "report string, rows long")


def publish_charts_from(scored: DataFrame, out_dir: str) -> DataFrame:
    """Write the quadrant summary, top-risk list and chart tables; returns `table, rows`."""
    spark = scored.sparkSession
    made = {
        "quadrant_summary": (reports.quadrant_summary(scored), True),
        "top_risk": (reports.top_risk(scored), True),
        "safe_vs_trapped_employment": (reports.safe_vs_trapped_employment(scored), True),
        "quadrant_points": (reports.quadrant_points(scored).orderBy("soc"), False),
        "quadrant_exemplars": (reports.quadrant_exemplars(scored).orderBy("quadrant", F.col("employment").desc()), True),
        "task_residual_points": (reports.task_residual_points(scored).orderBy("soc"), False),
        "cumulative_employment": (reports.cumulative_employment(scored).orderBy("position"), False),
    }
    counts = [
        (name, write_csv(df, os.path.join(out_dir, CHARTS, name), single))
        for name, (df, single) in made.items()
    ]
    return spark.createDataFrame(counts, "table string, rows long")


def publish_score_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the raw tables, write the scored table, then the four reports and the total."""
    out_dir = out_dir or default_output_dir(spark, tables_dir)
    write_scored_table(spark, load_sources(spark, tables_dir), out_dir)
    scored = read_written_table(spark, os.path.join(out_dir, SCORED_TABLE))
    return publish_reports_from(scored, out_dir)


def publish_chart_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the raw tables, write the scored table, then the chart tables of employed occupations."""
    out_dir = out_dir or default_output_dir(spark, tables_dir)
    write_scored_table(spark, load_sources(spark, tables_dir), out_dir)
    scored = read_written_table(spark, os.path.join(out_dir, SCORED_TABLE))
    return publish_charts_from(scored, out_dir)


def refresh_from_raw(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: land the raw sources, build and write both tables, publish every report.

    Returns the written scored rows. Each step reads only what the previous
    step wrote, so a rerun after a stop at any point rewrites the same outputs.
    """
    out_dir = out_dir or default_output_dir(spark, tables_dir)
    summary = land_raw_sources(spark, tables_dir, out_dir)
    usable = [r.source for r in summary.filter("usable").collect()]  # one row per source
    landed = load_landed_sources(spark, os.path.join(out_dir, LANDED), usable)
    write_scored_table(spark, landed, out_dir)
    scored = read_written_table(spark, os.path.join(out_dir, SCORED_TABLE))
    publish_reports_from(scored, out_dir)
    publish_charts_from(scored, out_dir)
    return scored.drop("_spine_ord")
