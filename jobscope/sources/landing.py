"""Source tables from a landing folder of raw CSV files and workbooks.

The folder is a table of `file` and `content`. A file belongs to the source
whose name begins its own; other files are left alone. Files are decoded inside
the tasks that read them, once, and written as records and cells.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.functions import parse_number
from jobscope.operators import materialize
from jobscope.sources.tables import ORDER, SOURCES, SourceSpec
from jobscope.sources.workbook import decode_workbooks, sheet_table


def source_of(file: Column) -> Column:
    """The source that a file belongs to, or null."""
    return F.coalesce(*[F.when(file.startswith(name), name) for name in SOURCES])


def csv_records(files: DataFrame) -> DataFrame:
    """`source, file, record, fields` of the CSV files: one row per record, counted from 0 below the header.

    `fields` maps header names to the text as it stands; empty fields are null. Blank lines are no records.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for source, file, content in zip(batch["source"], batch["file"], batch["content"]):
                lines = filter(None, csv.reader(io.StringIO(bytes(content).decode("utf-8-sig", "replace"), newline="")))
                header = next(lines, [])
                rows = [(source, file, i, {h: v or None for h, v in zip(header, line)}) for i, line in enumerate(lines)]
                yield pd.DataFrame(rows, columns=["source", "file", "record", "fields"])

    found = files.select(source_of(F.col("file")).alias("source"), "file", "content").filter(
        F.col("source").isNotNull() & F.col("file").endswith(".csv") & F.col("content").isNotNull())
    return materialize(found.mapInPandas(decode, "source string, file string, record long, fields map<string,string>"), "records")


def workbook_cells(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells of all `.xlsx` files, and the `file` names of those that are no readable workbooks."""
    books = files.filter(F.col("file").endswith(".xlsx")).select("file", "content")
    decoded = materialize(decode_workbooks(books), "cells")
    return decoded.filter("sheet is not null"), decoded.filter("sheet is null").select("file")


def typed_records(records: DataFrame, spec: SourceSpec) -> DataFrame:
    """Records of one source with its declared columns and stored order; what is no plain decimal is a null number."""
    def column(field: T.StructField) -> Column:
        text = F.col("fields")[field.name]
        return text if isinstance(field.dataType, T.StringType) else parse_number(text, False).try_cast(field.dataType)

    return records.filter(F.col("source") == spec.name).select(
        *[column(f).alias(f.name) for f in spec.schema.fields], F.struct("file", F.col("record").alias("pos")).alias(ORDER))


def tables_from_files(files: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every source that has readable files: its table, and the columns it must have but lacks."""
    records, (cells, _) = csv_records(files), workbook_cells(files)
    of_source = cells.withColumn("source", source_of(F.col("file"))).filter("source is not null")
    first_rows = materialize(of_source.filter("row_idx = 0"), "first_rows")
    headers = records.select("source", F.explode(F.map_keys("fields")).alias("header"), F.lit("csv").alias("kind")).unionByName(
        first_rows.filter("sheet = 0").select("source", F.col("value").alias("header"), F.lit("xlsx").alias("kind")))
    # One row per source and column name.
    found = {(r.source, r.kind, r.header) for r in headers.distinct().collect()}
    out = {}
    for name, spec in SOURCES.items():
        kinds = {kind for source, kind, _ in found if source == name}
        if not kinds:
            continue
        # The file name filter says nothing new, but lets the scan skip what other sources have written.
        own, own_first_rows = (df.filter((F.col("source") == name) & F.col("file").startswith(name)) for df in (of_source, first_rows))
        if name == "age_cells":
            order = F.struct("file", F.col("row_idx").cast("long").alias("pos")).alias(ORDER)
            out[name] = own.select(*[f.name for f in spec.schema.fields], order), []
            continue
        parts = [typed_records(records, spec) if kind == "csv" else sheet_table(own, spec, {}, first_rows=own_first_rows)
                 for kind in sorted(kinds)]
        table = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        present = {header for source, _, header in found if source == name}
        out[name] = table, [f"{name}: missing column {c}" for c in spec.reads if c not in present]
    return out
