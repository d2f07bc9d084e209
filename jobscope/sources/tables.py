"""Declared schemas of the eleven occupation sources and their readers.

Every reader attaches `_ord`, a struct `(file, pos)` of the row's file name and
position inside that file. Keep-first and last-wins rules order by it; it is
never used as a join key. For Parquet the position is the file's own row index,
which Spark reads alongside the data without disturbing filter pushdown.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.operators import published

ORDER = "_ord"
EXPOSURE_OBSERVED = "observed_exposure"
EXPOSURE_RATED = "rated_exposure"

_S, _D, _I = T.StringType(), T.DoubleType(), T.IntegerType()
_log = logging.getLogger(__name__)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_RATING_COLS = (
    ("soc_code", _S), ("element_id", _S), ("element_name", _S), ("scale_id", _S),
)
_RATING_TAIL = (
    ("data_value", _D), ("n", _I), ("standard_error", _D), ("lower_ci", _D), ("upper_ci", _D),
    ("recommend_suppress", _S), ("survey_date", _S), ("domain_source", _S),
)


@dataclass(frozen=True)
class SourceSpec:
    """A source table: its declared columns, the ones the jobs read, and whether it is optional."""

    name: str
    schema: T.StructType
    reads: tuple[str, ...]
    optional: bool


SOURCES: dict[str, SourceSpec] = {
    s.name: s
    for s in [
        SourceSpec("occupation_data", _schema(("soc_code", _S), ("title", _S), ("description", _S)),
                   ("soc_code", "title"), False),
        SourceSpec("work_context", _schema(*_RATING_COLS, ("category", _I), *_RATING_TAIL),
                   ("soc_code", "element_id", "scale_id", "data_value"), False),
        SourceSpec("work_activities", _schema(*_RATING_COLS, *_RATING_TAIL),
                   ("soc_code", "element_id", "data_value"), False),
        SourceSpec("abilities", _schema(*_RATING_COLS, *_RATING_TAIL),
                   ("soc_code", "element_id", "data_value"), True),
        SourceSpec("job_zones", _schema(("soc_code", _S), ("job_zone", _I), ("survey_date", _S), ("domain_source", _S)),
                   ("soc_code", "job_zone"), False),
        SourceSpec("oes_wages", _schema(("occ_code", _S), ("occ_title", _S), ("o_group", _S), ("tot_emp", _S),
                                        ("h_mean", _S), ("h_median", _S), ("a_median", _S)),
                   ("occ_code", "o_group", "tot_emp", "h_median"), False),
        SourceSpec("occupation_crosswalk", _schema(("occ_code", _S), ("occ_title", _S), ("occupation", _S), ("tot_emp", _S)),
                   ("occ_code", "occ_title", "occupation", "tot_emp"), False),
        SourceSpec("employment_projections", _schema(("occupation", _S), ("pct_emp_change_2020_2030", _S),
                                                     ("emp_2020", _S), ("emp_2030", _S)),
                   ("occupation", "pct_emp_change_2020_2030"), True),
        SourceSpec("age_cells", _schema(("file", _S), ("sheet", _I), ("row_idx", _I), ("col_idx", _I), ("value", _S)),
                   ("file", "sheet", "row_idx", "col_idx", "value"), True),
        SourceSpec(EXPOSURE_OBSERVED, _schema(("occ_code", _S), ("title", _S), ("observed_exposure", _D)),
                   ("occ_code", "observed_exposure"), True),
        SourceSpec(EXPOSURE_RATED, _schema(("soc_code", _S), ("title", _S), ("dv_rating_alpha", _D), ("dv_rating_beta", _D),
                                           ("human_rating_alpha", _D), ("human_rating_beta", _D)),
                   ("soc_code", "dv_rating_beta", "human_rating_beta"), True),
    ]
}


def _readable(declared: T.DataType, present: T.DataType) -> bool:
    if isinstance(declared, T.StringType):
        return isinstance(present, T.StringType)
    return isinstance(present, T.NumericType)


def _typed(df: DataFrame, spec: SourceSpec) -> list[str]:
    """SQL text of the declared columns: present ones cast to their type, absent ones null."""
    present = set(df.columns)
    return [
        f"CAST({'`' + f.name + '`' if f.name in present else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in spec.schema.fields
    ]


def check_columns(df: DataFrame, spec: SourceSpec) -> list[str]:
    """Problems that make a source unusable: missing or unreadable columns it must have."""
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name in spec.reads:
        declared = spec.schema[name].dataType
        if name not in present:
            problems.append(f"{spec.name}: missing column {name}")
        elif not _readable(declared, present[name]):
            problems.append(f"{spec.name}: column {name} has type {present[name].simpleString()}")
    return problems


def read_source(spark: SparkSession, location: str, spec: SourceSpec) -> tuple[DataFrame | None, list[str]]:
    """Read one raw Parquet source with its declared schema and stored order.

    Returns `(frame, problems)`; the frame is None when the location is missing.
    """
    try:
        raw = spark.read.parquet(location)
    except AnalysisException as exc:
        return None, [f"{spec.name}: cannot read {location}: {exc.getCondition() or exc}"]
    problems = check_columns(raw, spec)
    order = f"named_struct('file', _metadata.file_name, 'pos', _metadata.row_index) AS {ORDER}"
    return raw.selectExpr(*_typed(raw, spec), order), problems


def empty_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """An empty frame with the source's declared columns and `_ord`."""
    order = T.StructType([T.StructField("file", _S), T.StructField("pos", T.LongType())])
    schema = T.StructType(list(spec.schema.fields) + [T.StructField(ORDER, order)])
    return spark.createDataFrame([], schema)


class SourceSet:
    """The sources one run reads, opened on first use.

    A required source that is missing or lacks a column it must have raises;
    an optional one becomes None, and the reason is logged.
    """

    def __init__(self, reader: Callable[[str], tuple[DataFrame | None, list[str]]]):
        self._reader = reader
        self._opened: dict[str, DataFrame | None] = {}

    def get(self, name: str) -> DataFrame | None:
        if name not in self._opened:
            df, problems = self._reader(name)
            spec = SOURCES[name]
            if df is None or problems:
                if not spec.optional:
                    raise ValueError(f"Required source {name} is not usable: {problems}")
                _log.warning("Optional source %s skipped: %s", name, problems)
                df = None
            self._opened[name] = df
        return self._opened[name]

    def get_or_empty(self, spark: SparkSession, name: str) -> DataFrame:
        """A source, or an empty table with its columns where it is optional and absent."""
        df = self.get(name)
        return df if df is not None else empty_source(spark, SOURCES[name])

    def without(self, *names: str) -> SourceSet:
        """The same sources less some optional ones, for results that do not depend on those."""
        return SourceSet(lambda name: (None, ["not needed"]) if name in names else self._reader(name))

    def check_all(self) -> dict[str, DataFrame | None]:
        """Open every source; fails on the first required source that is unusable."""
        return {name: self.get(name) for name in SOURCES}

    def exposure_source(self) -> str:
        """The exposure table that feeds the whole run: observed usage if usable, else rated."""
        if self.get(EXPOSURE_OBSERVED) is not None:
            return EXPOSURE_OBSERVED
        if self.get(EXPOSURE_RATED) is not None:
            return EXPOSURE_RATED
        raise ValueError("No usable AI-exposure source: need observed_exposure or rated_exposure")


def _source_property(name: str) -> property:
    return property(lambda self: self.get(name), doc=f"The `{name}` source, or None when optional and absent.")


for _name in SOURCES:
    setattr(SourceSet, _name, _source_property(_name))


def load_sources(spark: SparkSession, tables_dir: str) -> SourceSet:
    """Sources `<tables_dir>/<name>.parquet`, each read with its declared schema on first use."""

    def reader(name: str):
        return read_source(spark, os.path.join(tables_dir, f"{name}.parquet"), SOURCES[name])

    return SourceSet(reader)


def load_landed_sources(spark: SparkSession, landed_dir: str, usable: Collection[str]) -> SourceSet:
    """The typed copies written by `land_raw_sources`, with their stored order restored.

    Only the sources named in `usable` are read: a copy of an earlier landing may still lie beside them.
    """

    def reader(name: str):
        spec = SOURCES[name]
        if name not in usable:
            return None, [f"{name}: not usable in this landing"]
        try:
            df = spark.read.parquet(published(spark, os.path.join(landed_dir, name)))
        except FileNotFoundError as exc:
            return None, [f"{name}: not landed ({exc})"]
        if ORDER not in df.columns:
            return None, [f"{name}: landed copy has no stored order"]
        return df.select(*[F.col(f.name) for f in spec.schema.fields], ORDER), []

    return SourceSet(reader)
