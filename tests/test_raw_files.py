"""Raw-file readers: workbooks decoded to cells, sheet tables, and CSV with stored order."""

from __future__ import annotations

import os
import zipfile

import pyarrow as pa

from jobscope.operators import published
from jobscope.plans import jobs, prepare, reports
from jobscope.sources import SOURCES, landing, workbook
from jobscope.sources.delimited import read_csv_source
from jobscope.sources.workbook import read_workbook_cells, sheet_table

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def letters(i):
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def write_xlsx(path, sheets):
    """A minimal workbook; `sheets` is a list of {(row, col): value}. Strings go through the shared table."""
    shared, index = [], {}
    sheet_xml = []
    for grid in sheets:
        rows = {}
        for (r, c), v in sorted(grid.items()):
            if isinstance(v, str):
                if v not in index:
                    index[v] = len(shared)
                    shared.append(v)
                cell = f'<c r="{letters(c)}{r + 1}" t="s"><v>{index[v]}</v></c>'
            else:
                cell = f'<c r="{letters(c)}{r + 1}"><v>{v}</v></c>'
            rows.setdefault(r, []).append(cell)
        body = "".join(f'<row r="{r + 1}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        sheet_xml.append(f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>' + "".join(
            f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets))) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                        f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                        for i in range(len(sheets))) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, xml in enumerate(sheet_xml):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def test_workbook_cells_and_age_rows(spark, scratch):
    # A made-up age workbook: two title lines, header on row 3, a blank row, a total row.
    grid = {(0, 0): "Employed persons by occupation and age", (1, 0): "(Numbers in thousands)",
            (3, 0): "Occupation", (3, 1): "25 to 34 years", (3, 2): "55 to 64 years", (3, 3): "65 years and over",
            (4, 0): "Cooks", (4, 1): "1,200", (4, 2): "300", (4, 3): "–",
            (6, 0): "Roofers", (6, 1): 50, (6, 2): 20, (6, 3): 5,
            (7, 0): "Total, all occupations", (7, 1): "9,999"}
    write_xlsx(os.path.join(scratch, "ages.xlsx"), [grid, {(0, 0): "second sheet"}])
    cells = read_workbook_cells(spark, scratch)
    got = {(r.sheet, r.row_idx, r.col_idx): r.value for r in cells.collect()}
    assert got[(0, 4, 1)] == "1,200" and got[(0, 6, 1)] == "50" and got[(1, 0, 0)] == "second sheet"
    assert len(got) == len(grid) + 1
    h = prepare.age_header_discovery(cells).first()
    assert (h.header_row, h.title_col, h.young_col, h.mid_col, h.old_col) == (3, 0, 1, 2, 3)
    ratios = {r.occupation: r.age_ratio for r in prepare.age_ratio_by_title(cells).collect()}
    assert ratios == {"Cooks": 0.25, "Roofers": 0.5}


def test_sheet_table(spark, scratch):
    grid = {(0, 0): "O*NET-SOC Code", (0, 1): "Job Zone", (0, 2): "Domain Source",
            (1, 0): "11-1011.00", (1, 1): 5, (2, 0): "11-1011.03", (2, 1): 4, (3, 0): "13-2011.00"}
    write_xlsx(os.path.join(scratch, "zones.xlsx"), [grid])
    cells = read_workbook_cells(spark, scratch)
    table = sheet_table(cells, SOURCES["job_zones"], {"soc_code": "O*NET-SOC Code", "job_zone": "Job Zone",
                                                      "domain_source": "Domain Source"})
    rows = sorted((r.soc_code, r.job_zone) for r in table.collect())
    assert rows == [("11-1011.00", 5), ("11-1011.03", 4), ("13-2011.00", None)]


def test_csv_source_order_and_nulls(spark, scratch):
    path = os.path.join(scratch, "wages.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("occ_code,occ_title,o_group,tot_emp,h_median\n")
        f.write('11-1011,"Chief Executives, All",detailed,"200,480",86.31\n')
        f.write("11-1011,Chief Executives,detailed,**,NA\n")
        f.write("00-0000,All Occupations,total,N/A,#\n")
    df, problems = read_csv_source(spark, path, SOURCES["oes_wages"])
    assert problems == []
    rows = df.orderBy("_ord").collect()
    assert [r.occ_title for r in rows] == ["Chief Executives, All", "Chief Executives", "All Occupations"]
    assert [r.tot_emp for r in rows] == ["200,480", "**", None]
    assert rows[1].h_median is None and rows[2].h_median == "#"
    wages = {r.soc: (r.wage_median, r.employment) for r in prepare.wage_employment(df).collect()}
    assert wages == {"11-1011": (86.31, 200480.0)}


def test_landing_folder_of_csv_files_and_workbooks(spark, scratch):
    # Made-up files: a byte order mark, quoted commas, quotes and line breaks, a blank line, markers for missing numbers.
    rated = ('\ufefftitle,extra,soc_code,dv_rating_beta\r\n"Cooks, ""line""\r\nand grill",x,35-2011.00,0.25\r\n\r\n'
             " Roofers ,,47-2181.00,1d\r\n").encode()
    path = os.path.join(scratch, "zones.xlsx")
    write_xlsx(path, [{(0, 0): "job_zone", (0, 1): "soc_code", (1, 0): 3, (1, 1): "35-2011.00", (3, 1): "47-2181.00"}])
    with open(path, "rb") as f:
        files = [("rated_exposure_1.csv", rated), ("job_zones_1.xlsx", f.read()), ("age_cells_1.xlsx", b"<html>no such page</html>"),
                 ("notes.txt", b"x"), ("other.csv", b"a,b\n1,2\n")]
    spark.createDataFrame([(n, bytearray(c)) for n, c in files], "file string, content binary").write.parquet(f"{scratch}/raw_files.parquet")

    values = {(r.record, r.column): (r.text, r.number) for r in jobs.raw_csv_sources(spark, scratch, f"{scratch}/out").collect()}
    assert len(values) == 2 * len(SOURCES["rated_exposure"].schema)
    assert values[0, "title"] == ('Cooks, "line"\r\nand grill', None) and values[1, "title"] == (" Roofers ", None)
    assert values[0, "dv_rating_beta"] == (None, 0.25)
    assert values[1, "dv_rating_beta"] == values[1, "human_rating_beta"] == (None, None)

    assert jobs.workbook_cells(spark, scratch, f"{scratch}/out").count() == 5
    assert [r.file for r in spark.read.option("header", True).csv(published(spark, f"{scratch}/out/unreadable_workbooks")).collect()] == ["age_cells_1.xlsx"]

    tables = landing.tables_from_files(spark.read.parquet(f"{scratch}/raw_files.parquet"))
    assert set(tables) == {"rated_exposure", "job_zones"}
    assert tables["rated_exposure"][1] == ["rated_exposure: missing column human_rating_beta"]
    zones, problems = tables["job_zones"]
    assert problems == [] and [(r.soc_code, r.job_zone) for r in zones.orderBy("_ord").collect()] == [
        ("35-2011.00", 3), ("47-2181.00", None)]


def test_cells_of_a_landed_sheet_are_shuffled_once(spark, scratch):
    # A made-up workbook that lies in the folder twice, and one of another source.
    files = []
    for name, copies in (("job_zones", 2), ("work_context", 1)):
        grid = {(0, 0): "soc_code", (0, 1): "job_zone"} | {(r, 0): f"{r * 7919 % 10007}-{r}" for r in range(1, 3000)} | {(r, 1): r % 5 for r in range(2, 3000)}
        write_xlsx(os.path.join(scratch, name), [grid])
        with open(os.path.join(scratch, name), "rb") as f:
            files += [(f"{name}_1.xlsx", bytearray(f.read()))] * copies
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")  # less than the cells take, more than their first rows do
    try:
        zones, _ = landing.tables_from_files(spark.createDataFrame(files, "file string, content binary"))["job_zones"]
        plan = zones._jdf.queryExecution().executedPlan().toString()
        rows = {r["_ord"].pos: (r.soc_code, r.job_zone) for r in zones.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 1 and "StringStartsWith(file,job_zones)" in plan
    assert zones.count() == 2999
    assert rows == {r: (f"{r * 7919 % 10007}-{r}", r % 5 if r > 1 else None) for r in range(1, 3000)}


def test_major_group_profile(spark):
    scored = spark.createDataFrame(
        [("11-1011", 10.0, 20.0, 0.8, 0.1, 0.2), ("11-1021", 30.0, None, 0.4, 0.1, 0.6), ("35-2011", 60.0, 10.0, 0.2, 0.9, 0.8),
         ("35-2012", 0.0, 99.0, 0.2, 0.9, 0.8)],
        "soc string, employment double, wage_median double, quality_index double, ai_exposure double, risk_index double")
    wages = spark.createDataFrame(
        [(" 11-0000 ", "Management", 1), ("11-0000", "Later", 2)], "occ_code string, occ_title string, _ord int")
    found = {r.major: r for r in reports.major_group_profile(scored, wages).collect()}
    assert set(found) == {"11", "35", "00"}
    assert tuple(found["11"])[1:5] == ("Management", 2, 40.0, 20.0) and found["11"].trapped_share == 0.75
    assert abs(found["11"].quality_index - 0.5) < 1e-12 and found["35"].title is None
    assert found["00"].employment == 100.0 and found["00"].trapped_share == 0.3 and found["35"].occupations == 1


def test_cells_with_an_empty_value(spark, scratch):
    # A made-up workbook whose cells hold an empty value element, as text and as a number.
    path = os.path.join(scratch, "empty.xlsx")
    write_xlsx(path, [{(0, 0): "title", (0, 1): 3, (1, 0): "x"}])
    with zipfile.ZipFile(path) as zf:
        parts = {n: zf.read(n).decode() for n in zf.namelist()}
    sheet = "xl/worksheets/sheet1.xml"
    parts[sheet] = parts[sheet].replace("</sheetData>", '<row r="3"><c r="A3" t="s"><v/></c><c r="B3"><v></v></c><c r="C3"><v>7</v></c></row></sheetData>')
    with zipfile.ZipFile(path, "w") as zf:
        for name, xml in parts.items():
            zf.writestr(name, xml)
    got = {(r.row_idx, r.col_idx): r.value for r in read_workbook_cells(spark, scratch).collect()}
    assert got == {(0, 0): "title", (0, 1): "3", (1, 0): "x", (2, 2): "7"}


def test_a_workbook_is_read_once(scratch, monkeypatch):
    # Made-up workbooks: a whole one, one whose last value does not fit its checksum, an empty one and no file at all.
    path = os.path.join(scratch, "book.xlsx")
    write_xlsx(path, [{(r, 0): r + 0.5 for r in range(2000)}])
    with open(path, "rb") as f:
        whole = f.read()
    write_xlsx(path, [{}])
    with open(path, "rb") as f:
        empty = f.read()
    read, decoded = [], workbook.workbook_cells
    monkeypatch.setattr(workbook, "workbook_cells", lambda name, content: read.append(name) or decoded(name, content))
    monkeypatch.setattr(workbook, "CELLS_AT_ONCE", 100)
    files = {"whole": whole, "damaged": whole.replace(b"1999.5", b"1999.6"), "empty": empty, "none": None}
    batch = pa.record_batch({"file": list(files), "content": list(files.values())})
    cells = [tuple(r.values()) for part in workbook._decode(iter([batch])) for r in part.to_pylist()]
    assert read == list(files)
    assert cells == [("whole", 0, r, 0, str(r + 0.5)) for r in range(2000)] + [(name, None, None, None, None) for name in ("damaged", "none")]
