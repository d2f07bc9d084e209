"""Delimited-text (CSV) sources with a header line, read as text with declared columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.functions import parse_number
from jobscope.sources.tables import ORDER, SourceSpec

# Cell texts read as missing, as common CSV readers do by default.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_csv_source(
    spark: SparkSession, path: str, spec: SourceSpec, headers: dict[str, str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS, multi_line: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Read CSV file(s) at `path` into the spec's declared columns, with stored order.

    `headers` maps declared columns to header names where they differ. Every
    field is read as text; text columns keep their raw characters, numeric
    columns are parsed leniently. `_ord` is (file name, split offset, row id),
    taken at the scan, which orders rows as they stand in each file. Files stay
    splittable unless `multi_line` is set (needed only for quoted line breaks).
    Returns the frame and the problems (missing columns) found in the header.
    """
    headers = headers or {}
    raw = (
        spark.read.option("header", True).option("quote", '"').option("escape", '"')
        .option("multiLine", multi_line).csv(path)
    )
    ordered = raw.withColumn(
        ORDER,
        F.struct(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ),
    )
    present = set(raw.columns)
    problems = [
        f"{spec.name}: missing column {headers.get(c, c)}" for c in spec.reads if headers.get(c, c) not in present
    ]
    cols = []
    for f in spec.schema.fields:
        name = headers.get(f.name, f.name)
        if name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.when(~F.col(name).isin(*null_tokens), F.col(name))
        value = text if isinstance(f.dataType, T.StringType) else parse_number(text, False).try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return ordered.select(*cols, ORDER), problems
