"""The workbook decoder on hand-written XML parts."""

from __future__ import annotations

import datetime as dt
import sys

import pytest

from gridpress.sources.xlsx import SheetStats, WorkbookError, open_workbook, serial_to_datetime
from xlsx_parts import NS, workbook


def cells_of(content: bytes, sheet: str, bbox=None):
    wb = open_workbook(content)
    stats = SheetStats()
    out = [c for chunk in wb.iter_cells(sheet, stats, bbox) for c in chunk]
    return {(c.row, c.col): c for c in out}, stats


VALUES = (
    '<row r="1"><c r="A1"><v>42</v></c><c r="B1"><v>1.5</v></c><c r="C1"><v>10000000</v></c>'
    '<c r="D1"><v>1E7</v></c><c r="E1"><v>1e16</v></c><c r="F1"><v>1e-5</v></c>'
    '<c r="G1"><v>123456789012345678901</v></c><c r="H1"><v>0</v></c></row>'
    '<row r="2"><c r="A2" t="b"><v>0</v></c><c r="B2" t="b"><v>1</v></c><c r="C2" t="e"><v>#DIV/0!</v></c>'
    '<c r="D2" t="s"><v>0</v></c><c r="E2" t="s"><v>1</v></c><c r="F2" t="inlineStr"><is><t xml:space="preserve">  padded  </t></is></c>'
    '<c r="G2" t="s"><v>2</v></c></row>'
    '<row r="3"><c r="A3"><f>1+1</f><v>2</v></c><c r="B3" t="str"><f>UPPER("a")</f><v>A</v></c>'
    '<c r="C3" t="e"><f>1/0</f><v>#DIV/0!</v></c><c r="D3"><f>NOW()</f></c><c r="E3" s="1"/>'
    '<c r="F3"><v></v></c></row>'
)
SHARED = [
    "<si><t>plain</t></si>",
    "<si><r><t>rich </t></r><r><rPr><b/></rPr><t>text</t></r><rPh><t>ignored</t></rPh></si>",
    "<si><t>Ölprobe 試料 &lt;&amp;&gt;</t></si>",
]


def test_value_kinds_and_printed_text():
    cells, stats = cells_of(workbook([("Database", VALUES)], SHARED), "Database")
    want = {
        (1, 1): ("int", "42"), (1, 2): ("float", "1.5"), (1, 3): ("int", "10000000"),
        (1, 4): ("float", "10000000.0"), (1, 5): ("float", "1e+16"), (1, 6): ("float", "1e-05"),
        (1, 7): ("int", "123456789012345678901"), (1, 8): ("int", "0"),
        (2, 1): ("bool", "False"), (2, 2): ("bool", "True"), (2, 3): ("error", "#DIV/0!"),
        (2, 4): ("string", "plain"), (2, 5): ("string", "rich text"), (2, 6): ("string", "  padded  "),
        (2, 7): ("string", "Ölprobe 試料 <&>"),
        (3, 1): ("int", "2"), (3, 2): ("string", "A"), (3, 3): ("error", "#DIV/0!"), (3, 4): ("absent", None),
        (3, 6): ("absent", None),
    }
    assert {k: (c.kind, c.text) for k, c in cells.items()} == want
    assert cells[(2, 1)].num == 0.0 and cells[(2, 2)].num == 1.0
    assert (3, 5) not in cells  # a styled cell with no value holds nothing
    assert stats.last_row == 3 and stats.n_cells == len(want)


DATES = (
    '<row r="1"><c r="A1" s="1"><v>45293</v></c><c r="B1" s="3"><v>45293.5000001</v></c>'
    '<c r="C1" s="2"><v>0.5625</v></c><c r="D1" s="4"><v>1.0833333333</v></c>'
    '<c r="E1" s="1"><v>59</v></c><c r="F1" s="1"><v>61</v></c><c r="G1" s="5"><v>2.5</v></c>'
    '<c r="H1" t="d"><v>2024-01-02T03:04:05.120</v></c></row>'
)


def test_dates_times_and_durations_1900():
    cells, _ = cells_of(workbook([("S", DATES)]), "S")
    got = {k: (c.kind, c.text) for k, c in cells.items()}
    assert got[(1, 1)] == ("datetime", "2024-01-02 00:00:00")
    assert got[(1, 2)] == ("datetime", "2024-01-02 12:00:00.009000")
    assert got[(1, 3)] == ("time", "13:30:00")
    assert got[(1, 4)] == ("duration", "1 day, 2:00:00")
    assert got[(1, 5)] == ("datetime", "1900-02-28 00:00:00")
    assert got[(1, 6)] == ("datetime", "1900-03-01 00:00:00")
    assert got[(1, 7)] == ("float", "2.5")  # quoted letters are not a date format
    assert got[(1, 8)] == ("datetime", "2024-01-02 03:04:05.120000")
    assert cells[(1, 1)].ts == dt.datetime(2024, 1, 2)
    assert cells[(1, 3)].num == 0.5625


def test_1904_epoch():
    cells, _ = cells_of(workbook([("S", '<row r="1"><c r="A1" s="1"><v>0</v></c><c r="B1" s="1"><v>1.5</v></c></row>')], date1904=True), "S")
    assert cells[(1, 1)].kind == "time"
    assert cells[(1, 2)].text == "1904-01-02 12:00:00"
    assert serial_to_datetime(1462, True) == dt.datetime(1908, 1, 2)


def test_omitted_coordinates_and_column_aa():
    data = (
        "<row><c t=\"inlineStr\"><is><t>a</t></is></c><c><v>1</v></c></row>"
        "<row><c r=\"AA2\"><v>2</v></c><c><v>3</v></c></row>"
    )
    cells, stats = cells_of(workbook([("S", data)]), "S")
    assert set(cells) == {(1, 1), (1, 2), (2, 27), (2, 28)}
    assert stats.last_col == 28


def test_sheet_order_follows_workbook_not_parts():
    content = workbook([("Second part", ""), ("Database", '<row r="1"><c r="A1"><v>7</v></c></row>')], order=[2, 1])
    wb = open_workbook(content)
    assert wb.sheet_names == ["Second part", "Database"]
    cells, _ = cells_of(content, "Database")
    assert cells[(1, 1)].text == "7"


def test_bounding_box_keeps_counting_rows():
    rows = "".join(f'<row r="{r}"><c r="C{r}"><v>{r}</v></c></row>' for r in range(1, 200))
    cells, stats = cells_of(workbook([("S", rows)]), "S", bbox=(8, 50, 3, 6))
    assert sorted(k[0] for k in cells) == list(range(8, 51))
    assert stats.last_row == 199 and stats.n_cells == 199


@pytest.mark.parametrize(
    "content, reason",
    [
        (b"", "corrupt_workbook"),
        (bytes.fromhex("D0CF11E0A1B11AE1") + bytes(100), "unsupported_format"),
        (b"sample,rows\n1,2\n", "corrupt_workbook"),
    ],
)
def test_unreadable_files(content, reason):
    with pytest.raises(WorkbookError) as e:
        open_workbook(content)
    assert e.value.reason == reason


def test_truncated_archive_is_corrupt():
    content = workbook([("Database", '<row r="1"><c r="A1"><v>1</v></c></row>')])
    with pytest.raises(WorkbookError) as e:
        open_workbook(content[: len(content) // 2])
    assert e.value.reason == "corrupt_workbook"


def test_document_type_declaration_is_refused():
    # made-up hostile part for the test: an entity declaration in a sheet
    evil = '<!DOCTYPE worksheet [<!ENTITY x "xxxxxxxx">]>'
    content = workbook([("Database", "")])
    import io, zipfile

    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as src, zipfile.ZipFile(buf, "w") as dst:
        for item in src.infolist():
            data = src.read(item.filename)
            if item.filename.endswith("sheet1.xml"):
                data = data.replace(b"<worksheet", evil.encode() + b"<worksheet", 1)
            dst.writestr(item.filename, data)
    wb = open_workbook(buf.getvalue())
    with pytest.raises(WorkbookError) as e:
        list(wb.iter_cells("Database"))
    assert e.value.reason == "corrupt_workbook"


def test_missing_workbook_part():
    import io, zipfile

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
    with pytest.raises(WorkbookError, match="missing workbook part"):
        open_workbook(buf.getvalue())


def test_oversized_archive_is_refused():
    content = workbook([("S", '<row r="1"><c r="A1"><v>1</v></c></row>')])
    with pytest.raises(WorkbookError, match="too large"):
        open_workbook(content, max_unpacked=100)


def test_namespaced_prefixes_are_understood():
    data = f'<x:row xmlns:x="{NS}" r="1"><x:c r="A1"><x:v>5</x:v></x:c></x:row>'
    cells, _ = cells_of(workbook([("S", data)]), "S")
    assert cells[(1, 1)].text == "5"


def calls_while(work, *names):
    """What ``work`` returns, and how often functions of these names were called meanwhile."""
    calls = []
    sys.setprofile(lambda frame, event, _: calls.append(1) if event == "call" and frame.f_code.co_name in names else None)
    try:
        return work(), len(calls)
    finally:
        sys.setprofile(None)


ROWS = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="B{r}" t="str"><v>x{r}</v></c></row>' for r in range(1, 2001))


def test_plain_rows_are_read_without_an_event_per_element():
    content, starts = workbook([("Database", ROWS)]), []
    sys.setprofile(lambda frame, event, _: starts.append(1) if event == "call" and frame.f_code.co_name == "start" else None)
    try:
        cells, stats = cells_of(content, "Database", (2, 3, 1, 2))
    finally:
        sys.setprofile(None)
    assert {at: c.text for at, c in cells.items()} == {(2, 1): "2", (2, 2): "x2", (3, 1): "3", (3, 2): "x3"}
    assert (stats.last_row, stats.last_col, stats.n_cells) == (2000, 2, 4000)
    assert len(starts) < 100


@pytest.mark.parametrize("before", ["<!-- {} -->", '<row r="1"/><!-- <sheetData></row>{} -->', "<?note {} ?>"])
def test_rows_in_comments_are_no_cells(before):
    hidden = '<row r="9"><c r="Z9"><v>1</v></c></row>'
    cells, stats = cells_of(workbook([("Database", before.format(hidden) + ROWS)]), "Database")
    assert len(cells) == stats.n_cells == 4000 and stats.last_col == 2


def test_damage_behind_plain_rows_is_found_at_its_place():
    with pytest.raises(WorkbookError, match="line 2, column"):
        cells_of(workbook([("Database", ROWS + "<row></c>")]), "Database")


def test_plain_shared_strings_are_read_without_an_event_per_element():
    items = [f"<si><t>text {k}</t></si>" for k in range(1000)]
    items += ['<si><t xml:space="preserve"> a &amp;lt; b &quot;漢字&quot;\n</t></si>', "<si><t></t></si>"]
    book, calls = calls_while(lambda: open_workbook(workbook([("S", "")], items)), "start", "end", "text")
    assert book.shared == [f"text {k}" for k in range(1000)] + [' a &lt; b "漢字"\n', ""]
    assert calls < 100


@pytest.mark.parametrize("item, text", [("<si><t>a\r\nb</t></si>", "a\nb"), ("<si><t>&#65;</t></si>", "A"), ("<si><r><t>x</t></r><r><t>y</t></r></si>", "xy"), ("<si/>", "")])
def test_other_shared_strings_are_parsed(item, text):
    assert open_workbook(workbook([("S", "")], ["<si><t>first</t></si>", item])).shared == ["first", text]


@pytest.mark.parametrize("item", ["<si><t>a & b</t></si>", "<si><t>a</si>", "<si><t>\x01</t></si>", "<si><t>\uffff</t></si>"])
def test_damaged_shared_strings_are_refused(item):
    with pytest.raises(WorkbookError, match="bad XML in xl/sharedStrings.xml"):
        open_workbook(workbook([("S", "")], [item]))


def test_plain_formulas_are_read_without_an_event_per_element():
    row = '<row r="{0}"><c r="A{0}"><f>B{0}*2</f><v>{0}</v></c><c r="B{0}" t="str"><f>C1</f><v>x</v></c><c r="C{0}"><f>NOW()</f></c><c r="D{0}"></c></row>'
    content = workbook([("S", "".join(row.format(r) for r in range(1, 501)))])
    (cells, stats), calls = calls_while(lambda: cells_of(content, "S", (500, 500, 1, 4)), "start")
    assert [(c.kind, c.text) for c in cells.values()] == [("int", "500"), ("string", "x"), ("absent", None)]
    assert (stats.last_row, stats.last_col, stats.n_cells) == (500, 3, 1500)
    assert calls < 100


def test_each_part_is_opened_once():
    def decode():
        book = open_workbook(workbook([("Database", ROWS)]))
        opened, read = [], book.archive.open
        book.archive.open = lambda name, *more: opened.append(name) or read(name, *more)
        book.check_other_parts(["Database"])
        return opened

    assert decode() == ["[Content_Types].xml"]
