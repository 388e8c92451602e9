"""Damaged and unusual inputs: the same outcome at any size, nothing dropped silently."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from xlsx_parts import workbook

from gridpress.plans import sheet_reports
from gridpress.plans.folder_decoding import decoded_books_frame, extract_measurements
from gridpress.sinks.files import Mount, publish_files, write_files
from gridpress.sources.workbooks import read_workbooks, workbook_cells
from gridpress.streaming import aggregates


def numbers(rows: int, tail: str = "") -> str:
    return "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c></row>' for r in range(1, rows + 1)) + tail


def file_rows(spark, *contents: bytes):
    at = dt.datetime(2025, 1, 1)
    rows = [(f"file:/in/{i}.xlsx", at, len(c), bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_a_damaged_sheet_gives_one_error_row_at_any_size(spark):
    broken = '<row r="90000"><c r="A90000" t="s"><v>77</v></c></row>'
    books = [workbook([("Database", numbers(n, tail))]) for n in (10, 40_000) for tail in ("", broken)]
    found = workbook_cells(file_rows(spark, *books)).groupBy("path").agg(F.count("row"), F.count("error")).orderBy("path")
    assert [tuple(r)[1:] for r in found.collect()] == [(10, 0), (0, 1), (40_000, 0), (0, 1)]


def test_damage_outside_the_chosen_sheet_shows(spark):
    good = [("Database", numbers(3)), ("Notes", numbers(2))]
    declared = '<?xml version="1.0"?><!DOCTYPE note [<!ENTITY e "x">]><note/>'
    books = {
        "sound": workbook(good, extra={"docProps/core.xml": "<a/>", "xl/media/image1.png": "no XML <"}),
        "broken sheet": workbook([good[0], ("Notes", "<row><c></row>")]),
        "declaration": workbook(good, extra={"docProps/core.xml": declared}),
        "broken links": workbook(good, extra={"xl/worksheets/_rels/sheet2.xml.rels": "<Relationships>"}),
        "no sheet, but damage": workbook([("Other", numbers(1)), ("Notes", "<row><c></row>")]),
    }
    image = workbook(good, extra={"xl/media/image1.png": "0123456789" * 50})
    at = image.index(b"image1.png") + 14
    books["damaged image"] = image[:at] + bytes([image[at] ^ 255]) + image[at + 1 :]
    files = file_rows(spark, *books.values())
    errors = ["corrupt_workbook"] * 5
    nested = read_workbooks(files, sheet="Database").orderBy("path").collect()
    assert [(r["error"] or "").split(":")[0] for r in nested] == ["", *errors]
    flat = workbook_cells(files, sheet="Database").where("error is not null").orderBy("path").collect()
    assert [r["error"].split(":")[0] for r in flat] == errors


def test_an_empty_shared_string_cell_is_no_damage(spark):
    book = workbook([("Database", '<row r="1"><c r="A1" t="s"><v></v></c><c r="B1"><v>2</v></c></row>')], shared=[])
    assert workbook_cells(file_rows(spark, book)).where("error is not null").count() == 0


def test_decoded_books_hold_typed_cells(spark):
    cells = '<row r="1"><c r="A1"><v>1.5</v></c><c r="B1" t="b"><v>1</v></c><c r="C1" t="inlineStr"><is><t>x</t></is></c></row>'
    row = decoded_books_frame(file_rows(spark, workbook([("Other", cells)]))).first()
    assert row["sheet_names"] == ["Other"] and row["error"] is None
    assert [(c["col"], c["kind"], c["text"]) for c in row["sheets"][0]["cells"]] == [
        (1, "float", "1.5"), (2, "bool", "True"), (3, "string", "x")
    ]


def test_cells_count_whatever_the_list_of_sheet_names_says(spark):
    books = spark.createDataFrame([("a", None), ("b", ["database"])], "book_id string, sheet_names array<string>")
    cells = spark.createDataFrame(
        [("a", "Database", 9, 3, "x"), ("b", "Database", 8, 4, "y"), ("c", "Database", 8, 4, "no book")],
        "book_id string, sheet string, row int, col int, text string",
    )
    found = sheet_reports.extract_range_frame(books, cells).where("text is not null")
    assert {tuple(r) for r in found.collect()} == {("a", 9, 3, "x"), ("b", 8, 4, "y")}


def test_unmounted_destinations_are_reported(spark, tmp_path):
    rows = [("s3a://bucket/reports/a.pdf", bytearray(b"x")), (str(tmp_path / "b.pdf"), bytearray(b"y"))]
    found = write_files(spark.createDataFrame(rows, "dest_path string, pdf binary"), ["dest_path"]).collect()
    assert found[0]["write_error"].startswith("write_failed") and found[1]["write_error"] is None
    assert (tmp_path / "b.pdf").read_bytes() == b"y"


def test_published_files_are_written_once(spark, tmp_path):
    out = tmp_path / "out"
    rows = [("a", "/r/a.txt", bytearray(b"1")), ("b", "/r/sub/b.txt", bytearray(b"2")), ("c", None, bytearray(b"3")), ("d", "/r/d.txt", None)]
    files = spark.createDataFrame(rows, "name string, dest_path string, data binary")
    found = publish_files(files, ["name"], "/r", f"file:{tmp_path}/results", data="data", mount=Mount("/r", str(out)))
    times = {p: p.stat().st_mtime_ns for p in out.rglob("*") if p.is_file()}
    assert {p.name: p.read_text() for p in times} == {"a.txt": "1", "b.txt": "2"}
    for _ in range(2):
        assert sorted(map(tuple, found.collect())) == [(x, None) for x in "abcd"]
    assert {p: p.stat().st_mtime_ns for p in out.rglob("*") if p.is_file()} == times
    assert not list(out.glob(".*"))


def test_a_failed_job_leaves_earlier_files_alone(spark, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    (out / "7.txt").write_text("earlier")
    rows = spark.range(40).repartition(4).select(F.concat(F.lit("/r/"), "id", F.lit(".txt")).alias("dest_path"), "id")
    fails = F.when(F.col("id") == 33, F.raise_error(F.lit("broken"))).otherwise(F.lit("new"))
    files = rows.withColumn("data", F.encode(fails.cast("string"), "UTF-8"))
    with pytest.raises(Exception, match="broken"):
        publish_files(files, ["id"], "/r", f"file:{tmp_path}/results", data="data", mount=Mount("/r", str(out)))
    assert [(p.name, p.read_text()) for p in out.iterdir()] == [("7.txt", "earlier")]


def test_totals_stream_tables_of_several_files(spark, sf0001, tmp_path):
    for name in ("conversion_ledger", "landing_files"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (aggregates.stream_status_counts, aggregates.stream_arrivals_by_site):
        want = {tuple(r) for r in job(spark, sf0001).collect()}
        assert want and {tuple(r) for r in job(spark, str(tmp_path)).collect()} == want


def test_measurements_of_the_main_table(spark, tmp_path):
    def cell(at, value, kind=""):
        return f'<c r="{at}"{kind}><v>{value}</v></c>'

    text = ' t="str"'
    rows = (
        f'<row r="1">{cell("D1", 5)}</row>'
        f'<row r="8">{cell("C8", "Sample", text)}{cell("D8", "pH", text)}{cell("E8", 3)}</row>'
        f'<row r="9">{cell("B9", 1)}{cell("C9", "s-1", text)}{cell("D9", 7.5)}{cell("E9", 4)}{cell("F9", "8", text)}</row>'
        f'<row r="10">{cell("C10", 12)}{cell("D10", 1, " t=" + chr(34) + "b" + chr(34))}</row>'
    )
    head = workbook([("Database", f'<row r="1">{cell("D1", 5)}</row>')])
    file_rows(spark, workbook([("Database", rows)]), b"no zip", head, workbook([("Database", "")])).write.parquet(f"{tmp_path}/in/landing_files.parquet")
    found = extract_measurements(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert {tuple(r)[1:] for r in found.collect()} == {
        (9, 4, "pH", "s-1", 7.5), (9, 5, None, "s-1", 4.0), (10, 3, "Sample", None, 12.0)
    }
    failures = {r["path"]: r["error"].split(":")[0] for r in spark.read.parquet(f"{tmp_path}/out/failures").collect()}
    assert failures == {"file:/in/1.xlsx": "corrupt_workbook", "file:/in/2.xlsx": "no_table", "file:/in/3.xlsx": "no_table"}


def test_no_valid_layout_gives_no_rows(spark, odd, tmp_path):
    for name in ("decoded_books", "sheet_cells", "layouts"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        table = table.where("layout = 'reversed'") if name == "layouts" else table
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert sheet_reports.report_size_by_layout(spark, str(tmp_path)).count() == 0
    assert sheet_reports.layout_coverage(spark, str(tmp_path)).count() == 0


def test_sizes_of_all_layouts_are_those_of_each(spark, odd):
    found = {r["layout"]: tuple(r)[1:] for r in sheet_reports.report_size_by_layout(spark, odd).collect()}
    for layout in ("standard", "overlap"):
        alone = sheet_reports.pdf_page_counts(spark, odd, layout).agg(F.count("*"), F.sum("n_pages"), F.sum("pdf_bytes"))
        assert found[layout] == tuple(alone.first())
