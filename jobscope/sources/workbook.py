"""Spreadsheet sources: `.xlsx` workbooks decoded into cells on the executors.

An `.xlsx` file is a zip archive of XML parts. Each workbook is one binary
record (`binaryFile`); `mapInArrow` decodes it inside the task that reads it
and emits one row per non-empty cell: `file, sheet, row_idx, col_idx, value`
(0-based, sheets in workbook order, values as text). Everything after that is
ordinary Spark: a sheet with a header row becomes a table by joining its cells
to row 0, and the age workbook's header discovery runs on the cells directly.
"""

from __future__ import annotations

import io
import posixpath
import re
import tempfile
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobscope.functions import parse_number
from jobscope.sources.tables import ORDER, SourceSpec

CELL_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

#: Cells that a task converts at a time.
CELLS_AT_ONCE = 10_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    """All text of a string item, rich-text runs concatenated, without phonetic guides."""
    return "".join(t.text or "" for path in (f"{_MAIN}t", f"{_MAIN}r/{_MAIN}t") for t in node.findall(path))


def _sheet_rows(sheet: BinaryIO) -> Iterator[ElementTree.Element]:
    """The rows of a sheet's XML, each forgotten before the next one is read."""
    data = None
    for event, node in ElementTree.iterparse(sheet, ("start", "end")):
        if event == "start" and node.tag == f"{_MAIN}sheetData":
            data = node
        elif event == "end" and node.tag == f"{_MAIN}row":
            yield node
            if data is not None:
                data.clear()


def _cell_value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    """The text of a cell; null or empty for a cell without a value."""
    kind, v = cell.get("t"), cell.findtext(f"{_MAIN}v")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return _text(node) if node is not None else None
    if not v:
        return None
    if kind == "s":
        return shared[int(v)]
    return {"1": "True"}.get(v, "False") if kind == "b" else v


def workbook_cells(name: str, content: bytes) -> Iterator[tuple]:
    """Decode one `.xlsx` workbook into `(file, sheet, row_idx, col_idx, value)` tuples, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{_MAIN}si")]
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        for sheet_no, sheet in enumerate(book.iter(f"{_MAIN}sheet")):
            target = targets[sheet.get(f"{_REL}id")]
            part = posixpath.normpath(target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target))
            with zf.open(part) as stream:
                for row_no, row in enumerate(_sheet_rows(stream)):
                    r = int(row.get("r")) - 1 if row.get("r") else row_no
                    for col_no, cell in enumerate(row.iter(f"{_MAIN}c")):
                        ref = _REF.fullmatch(cell.get("r") or "")
                        value = _cell_value(cell, shared)
                        if value:
                            yield name, sheet_no, r, _column_index(ref.group(1)) if ref else col_no, value


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(CELL_SCHEMA)
    for batch in batches:
        for name, content in zip(batch["file"], batch["content"]):
            # A damaged file has no cells, so they wait on disk until the whole file is read.
            with tempfile.TemporaryFile() as waiting:
                try:
                    with pa.ipc.new_stream(waiting, schema) as out:
                        for part in batched(workbook_cells(name.as_py(), content.as_py() or b""), CELLS_AT_ONCE):
                            out.write_batch(pa.record_batch([*zip(*part)], schema=schema))
                except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, ValueError, IndexError, TypeError):
                    yield pa.RecordBatch.from_pylist([{"file": name.as_py()}], schema)
                else:
                    waiting.seek(0)
                    yield from pa.ipc.open_stream(waiting)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Cells of the workbooks in a table of `file, content`; one row of nulls for a file that is no readable workbook."""
    return files.mapInArrow(_decode, CELL_SCHEMA)


def read_workbook_cells(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Cells of every workbook matching `glob` under `folder`, decoded where the files are read."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
        .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file"), "content")
    )
    return decode_workbooks(files).filter("sheet is not null")


def sheet_table(
    cells: DataFrame, spec: SourceSpec, headers: dict[str, str], sheet: int = 0, first_rows: DataFrame | None = None
) -> DataFrame:
    """The rows of one sheet whose row 0 is a header, as a table with the declared columns.

    `headers` maps each declared column to its header text. Values are read as
    text; a number that is no plain decimal is null. `_ord` is `(file, row_idx)`.
    `first_rows` may hold the cells of row 0 as a written table of their own: by its
    size, Spark can tell whether `cells` must be shuffled to be joined to them.
    """
    def on_sheet(some: DataFrame) -> DataFrame:
        return some.filter(F.col("sheet") == sheet)

    header = on_sheet(cells if first_rows is None else first_rows).filter(F.col("row_idx") == 0).select(
        "file", "col_idx", F.col("value").alias("_header"))
    # The cells of a row are brought together before the join: if that is a broadcast one, the groups need no other shuffle.
    body = on_sheet(cells).filter(F.col("row_idx") > 0).repartition("file", "row_idx").join(header, ["file", "col_idx"])
    wanted = [
        F.max(F.when(F.col("_header") == headers.get(f.name, f.name), F.col("value"))).alias(f.name)
        for f in spec.schema.fields
    ]
    rows = body.groupBy("file", "row_idx").agg(*wanted)
    typed = [
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else parse_number(f.name, False).try_cast(f.dataType)).alias(f.name)
        for f in spec.schema.fields
    ]
    return rows.select(*typed, F.struct(F.col("file"), F.col("row_idx").cast("long").alias("pos")).alias(ORDER))
