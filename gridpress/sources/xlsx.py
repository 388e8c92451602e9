"""Decoding one zipped-XML workbook (ECMA-376 SpreadsheetML) into typed cells.

This is the per-file helper that Spark tasks call (see ``workbooks``); it
never recalculates formulas and takes their cached results. Sheets are
resolved through the workbook's relationships, not by part name, and each
sheet part is streamed through expat so memory stays bounded by the shared
strings and the cells of the current chunk.

Cell kinds and their printed text:

* ``string``: shared, inline or cached formula string, unchanged;
* ``int``: a number written without '.', 'e' or 'E'; text is the integer
  in plain digits (exact beyond 2**53); ``num`` holds it as a double;
* ``float``: any other number; text is the shortest round-trip form
  ('1.5', '10000000.0', '1e+16', '1e-05');
* ``bool``: 'True' or 'False', ``num`` 1 or 0;
* ``datetime``: a serial number under a date format (or an ISO date cell);
  ``ts`` rounded to the millisecond, text 'yyyy-mm-dd hh:mm:ss' plus six
  fraction digits when not whole;
* ``time``: a serial in [0, 1) under a date or time format; text
  'hh:mm:ss'; ``num`` holds the fraction of a day;
* ``duration``: a serial under an elapsed-time format ('[h]:mm:ss'); text
  like '1 day, 2:00:00'; ``num`` in days;
* ``error``: an error value such as '#DIV/0!';
* ``absent``: a formula without a cached value; text null.

Failures raise ``WorkbookError`` whose reason is ``unsupported_format``
(legacy binary workbooks) or ``corrupt_workbook`` (anything unreadable,
including document type declarations, which are refused outright).
"""

from __future__ import annotations

import datetime as dt
import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple
from xml.parsers import expat
from xml.sax.saxutils import unescape

LEGACY_MAGIC = b"\xd0\xcf\x11\xe0"

_REL_OFFICE_DOCUMENT = "/officeDocument"
_REL_WORKSHEET = "/worksheet"
_REL_SHARED_STRINGS = "/sharedStrings"
_REL_STYLES = "/styles"

# Built-in number formats (ECMA-376 Part 1, 18.8.30) that show dates or times.
_BUILTIN_DATE_FORMATS = frozenset(range(14, 23)) | frozenset(range(27, 37)) | frozenset(
    range(50, 59)
) | {45, 47}
# Built-in number format that shows elapsed time: [h]:mm:ss.
_BUILTIN_ELAPSED_FORMATS = frozenset({46})

_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1900_EARLY = dt.datetime(1899, 12, 31)
_EPOCH_1904 = dt.datetime(1904, 1, 1)
_MS_PER_DAY = 86_400_000

_INT_TEXT = re.compile(r"[+-]?\d+")
_CELL_REF = re.compile(r"([A-Za-z]{1,3})(\d+)")

# Rows as most programs write them, in plain ASCII without entities. They are
# well-formed by themselves, so they can be read without an event per element.
_PLAIN_TEXT = r"[\x20-\x25\x27-\x3b\x3d\x3f-\x7e]"
_PLAIN_CELL = (
    r'<c r="([A-Z]{1,3})([0-9]{1,7})"(?: s="([0-9]{1,5})")?'
    rf'(?: t="(inlineStr)"><is><t(?: xml:space="preserve")?>({_PLAIN_TEXT}*)</t></is></c>'
    rf'|(?: t="([a-z]{{1,3}})")?(?:/>|>(<f>{_PLAIN_TEXT}*</f>)?(?:<v>({_PLAIN_TEXT}+)</v>)?</c>))'
)
_PLAIN_CELLS = re.compile(_PLAIN_CELL)
_UNNAMED_CELL = re.sub(r"\((?!\?)", "(?:", _PLAIN_CELL)
_PLAIN_ROWS = re.compile(rf'(?:<row r="[0-9]{{1,7}}"(?: spans="[0-9:]{{1,15}}")?>(?:{_UNNAMED_CELL})++</row>)++'.encode())

# Shared strings as most programs write them: items of one plain text each.
_STRING_TEXT = r"(?:[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]++|&(?:amp|lt|gt|quot|apos);)*+"
_STRING_START, _STRING_END = '<si><t(?: xml:space="preserve")?>', "</t></si>"
_STRING_ITEMS = re.compile(f"{_STRING_START}({_STRING_TEXT}){_STRING_END}")
_PLAIN_STRINGS = re.compile(
    r'(?:<\?xml version="1\.0" encoding="UTF-8"(?: standalone="(?:yes|no)")?\?>[\r\n]*)?'
    r'<sst xmlns="http://schemas\.openxmlformats\.org/spreadsheetml/2006/main"(?: count="[0-9]+")?(?: uniqueCount="[0-9]+")?>'
    rf"(?:{_STRING_START}{_STRING_TEXT}{_STRING_END})*+</sst>[\r\n]*"
)
_QUOTES = {"&quot;": '"', "&apos;": "'"}

# Shared strings up to this size are read at once, larger ones piece by piece.
_STRINGS_AT_ONCE = 4 << 20

# Parts up to this size, which workbooks of one program have in common, are kept parsed.
_SMALL_PART = 4096


# What reading a damaged, missing or encrypted part of an archive raises.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, KeyError, RuntimeError)


class WorkbookError(Exception):
    """A workbook that cannot be decoded, with a reason word."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason
        self.detail = detail


class Cell(NamedTuple):
    row: int
    col: int
    kind: str
    text: str | None
    num: float | None = None
    ts: dt.datetime | None = None


# makes a cell of all its fields without the cost of matching arguments to them
_new_cell = tuple.__new__


@dataclass
class SheetStats:
    """Extent of a decoded sheet, counted over all its cells."""

    last_row: int = 0
    last_col: int = 0
    n_cells: int = 0


@lru_cache(maxsize=1 << 15)
def column_number(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


_LOCAL_NAMES: dict[str, str] = {}


def _local(name: str) -> str:
    """Element name without its namespace ('uri c' -> 'c'), cached."""
    local = _LOCAL_NAMES.get(name)
    if local is None:
        local = _LOCAL_NAMES[name] = name.rsplit(" ", 1)[-1]
    return local


def _refuse_doctype(*_args) -> None:
    raise WorkbookError("corrupt_workbook", "document type declaration in a part")


def _parser() -> expat.XMLParserType:
    p = expat.ParserCreate(namespace_separator=" ")
    p.StartDoctypeDeclHandler = _refuse_doctype
    p.EntityDeclHandler = _refuse_doctype
    p.buffer_text = True
    return p


def is_elapsed_format(code: str) -> bool:
    """True for number formats with an elapsed-time token like [h] or [mm]."""
    return re.search(r"\[(h+|m+|s+)\]", code, flags=re.IGNORECASE) is not None


def is_date_format(code: str) -> bool:
    """True when a custom number format shows a date or time part."""
    stripped = re.sub(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]', "", code)
    return re.search(r"[dmyhs]", stripped, flags=re.IGNORECASE) is not None


def serial_to_datetime(serial: float, date1904: bool) -> dt.datetime:
    """A date serial as a datetime rounded to the millisecond.

    In the 1900 system serials below 60 count from 1899-12-31, reproducing the
    spreadsheet convention that treats 1900 as a leap year.
    """
    if date1904:
        base = _EPOCH_1904
    else:
        base = _EPOCH_1900_EARLY if serial < 60 else _EPOCH_1900
    ms = round(serial * _MS_PER_DAY)
    return base + dt.timedelta(milliseconds=ms)


def _number_cell(row: int, col: int, v: str, fmt_kind: str, date1904: bool) -> Cell:
    if fmt_kind == "plain" and len(v) < 19 and v.isascii() and v.isdigit() and v[0] != "0":
        return _new_cell(Cell, (row, col, "int", v, float(v), None))
    v = v.strip()
    value = float(v)
    if fmt_kind == "elapsed":
        td = dt.timedelta(milliseconds=round(value * _MS_PER_DAY))
        return Cell(row, col, "duration", str(td), value)
    if fmt_kind == "date" and math.isfinite(value):
        ms = round(value * _MS_PER_DAY)
        if 0 <= value < 1 and ms < _MS_PER_DAY:
            t = (dt.datetime.min + dt.timedelta(milliseconds=ms)).time()
            return Cell(row, col, "time", str(t), value)
        try:
            stamp = serial_to_datetime(value, date1904)
            return _new_cell(Cell, (row, col, "datetime", str(stamp), None, stamp))
        except (OverflowError, ValueError):
            pass
    if _INT_TEXT.fullmatch(v):
        return Cell(row, col, "int", str(int(v)), value)
    return _new_cell(Cell, (row, col, "float", repr(value), value, None))


class _SharedStrings:
    """Collects <si> items: text of <t> under <si> or its runs, not phonetics."""

    def __init__(self) -> None:
        self.items: list[str] = []
        self._buf: list[str] | None = None
        self._in_t = False
        self._skip = 0

    def start(self, name, attrs):
        n = _local(name)
        if n == "si":
            self._buf = []
        elif n in ("rPh", "phoneticPr"):
            self._skip += 1
        elif n == "t" and self._buf is not None and not self._skip:
            self._in_t = True

    def end(self, name):
        n = _local(name)
        if n == "si":
            self.items.append("".join(self._buf or []))
            self._buf = None
        elif n in ("rPh", "phoneticPr"):
            self._skip -= 1
        elif n == "t":
            self._in_t = False

    def text(self, data):
        if self._in_t and self._buf is not None:
            self._buf.append(data)


@dataclass
class Workbook:
    """An opened workbook: its sheet list and what decoding a sheet needs."""

    archive: zipfile.ZipFile
    sheet_names: list[str]
    sheet_parts: list[str | None]
    date1904: bool
    shared: list[str] = field(default_factory=list)
    style_kinds: list[str] = field(default_factory=list)
    max_unpacked: int | None = None
    read_parts: set[str] = field(default_factory=set)

    def check_other_parts(self, names: list[str]) -> None:
        """Read all parts that decoding the sheets ``names`` leaves out, so
        that damage or a document type declaration anywhere shows."""
        done = self.read_parts | {part for name, part in zip(self.sheet_names, self.sheet_parts, strict=True) if name in names}
        for info in self.archive.infolist():
            part = info.filename
            if part in done or info.is_dir():
                continue
            if part.lower().endswith((".xml", ".rels")):
                _parse_part(self.archive, part)
                continue
            try:
                with self.archive.open(part) as f:
                    while f.read(1 << 20):
                        pass
            except _UNREADABLE as e:
                raise WorkbookError("corrupt_workbook", f"cannot read {part}: {e}") from None

    def iter_cells(
        self,
        name: str,
        stats: SheetStats | None = None,
        bbox: tuple[int, int, int, int] | None = None,
        chunk: int = 1 << 16,
    ) -> Iterator[list[Cell]]:
        """Yield lists of cells of sheet ``name`` in document order.

        With ``bbox`` = (min_row, max_row, min_col, max_col) only cells inside
        are yielded; ``stats`` still counts every cell of the sheet.
        """
        part = self.sheet_parts[self.sheet_names.index(name)]
        if part is None:
            raise WorkbookError("corrupt_workbook", f"sheet {name!r} has no part")
        stats = stats if stats is not None else SheetStats()
        out: list[Cell] = []
        shared = self.shared
        styles = self.style_kinds
        date1904 = self.date1904
        low_row, high_row, low_col, high_col = bbox or (-math.inf, math.inf, -math.inf, math.inf)
        row = col = 0
        # of the cell being read; ``kind`` is None between cells
        kind: str | None = None
        style: str | None = None
        value: str | None = None
        inline: list[str] = []
        has_value = has_formula = keep = listening = False
        # where the parser last met the start of the rows or the end of one
        place = -1
        # the element whose text counts
        inside: str | None = None

        def start(tag, attrs):
            nonlocal row, col, kind, style, value, inline, has_value, has_formula, keep, inside, listening, place
            n = _LOCAL_NAMES.get(tag) or _local(tag)
            if n == "c":
                m = _CELL_REF.fullmatch(attrs.get("r") or "")
                if m:
                    letters, digits = m.groups()
                    col = column_number(letters)
                    row = int(digits)
                else:
                    col += 1
                kind = attrs.get("t", "n")
                has_value = has_formula = False
                keep = low_row <= row <= high_row and low_col <= col <= high_col
                # no text is asked for where no cell is kept, which saves a call per cell
                if keep != listening:
                    p.CharacterDataHandler = chars if keep else None
                    listening = keep
                if keep:
                    style = attrs.get("s")
                    value = None
                    inline = []
            elif n == "row":
                r = attrs.get("r")
                row = int(r) if r and r.isdigit() else row + 1
                col = 0
            elif kind is None:
                if n == "sheetData":
                    place = p.CurrentByteIndex
            elif n == "v":
                has_value = True
                if keep:
                    inside = "v"
                    value = ""
            elif n == "f":
                has_formula = True
            elif n == "t" and kind == "inlineStr" and keep:
                inside = "t"
            elif n == "rPh":
                inside = "skip"

        def end(tag):
            nonlocal kind, inside, place
            n = _LOCAL_NAMES[tag]
            if n == "c" and kind is not None:
                if has_value or has_formula or kind == "inlineStr":
                    stats.n_cells += 1
                    if row > stats.last_row:
                        stats.last_row = row
                    if col > stats.last_col:
                        stats.last_col = col
                    if keep:
                        out.append(typed(row, col, kind, style, value, "".join(inline)))
                kind = None
            elif n in ("v", "t", "rPh"):
                inside = None
            elif n == "row":
                place = p.CurrentByteIndex

        def chars(data):
            nonlocal value
            if inside == "v":
                value += data
            elif inside == "t":
                inline.append(data)

        def typed(row: int, col: int, t: str, style: str | None, v: str | None, text: str) -> Cell:
            if t == "inlineStr":
                return _new_cell(Cell, (row, col, "string", text, None, None))
            if v is None:
                return Cell(row, col, "absent", None)
            if t == "s":
                if not v.strip():
                    return Cell(row, col, "absent", None)
                idx = int(v.strip())
                if idx < 0 or idx >= len(shared):
                    raise WorkbookError("corrupt_workbook", f"shared string {idx} missing")
                return _new_cell(Cell, (row, col, "string", shared[idx], None, None))
            if t == "str":
                return Cell(row, col, "string", v)
            if t == "b":
                on = v.strip() in ("1", "true")
                return Cell(row, col, "bool", "True" if on else "False", 1.0 if on else 0.0)
            if t == "e":
                return Cell(row, col, "error", v.strip())
            if t == "d":
                try:
                    stamp = dt.datetime.fromisoformat(v.strip().replace("Z", "+00:00"))
                except ValueError:
                    return Cell(row, col, "string", v)
                stamp = stamp.replace(tzinfo=None)
                stamp = stamp.replace(microsecond=round(stamp.microsecond, -3) % 1_000_000)
                return Cell(row, col, "datetime", str(stamp), None, stamp)
            number = int(style) if style and style.isdigit() else 0
            fmt = styles[number] if number < len(styles) else "plain"
            if not v.strip():
                return Cell(row, col, "absent", None)
            try:
                return _number_cell(row, col, v, fmt, date1904)
            except ValueError:
                raise WorkbookError("corrupt_workbook", f"bad number {v[:40]!r}") from None

        def plain(rows: str) -> None:
            nonlocal row, col
            count = last_row = last_col = 0
            for letters, digits, style, inline_kind, text, found, formula, value in _PLAIN_CELLS.findall(rows):
                r = int(digits)
                if not value and not formula and not inline_kind:
                    continue
                c = column_number(letters)
                count += 1
                if r > last_row:
                    last_row = r
                if c > last_col:
                    last_col = c
                if low_row <= r <= high_row and low_col <= c <= high_col:
                    out.append(typed(r, c, inline_kind or found or "n", style, value or None, text))
            row, col = r, column_number(letters)
            stats.n_cells += count
            stats.last_row = max(stats.last_row, last_row)
            stats.last_col = max(stats.last_col, last_col)

        # until rows turn out to be written in an unusual way
        usual = True
        between_rows = False
        fed = 0

        def feed(data: bytes) -> bytes:
            """Read what can be read of ``data``; returns the rest.

            Plain rows are taken only right behind a tag that the parser has
            just met, so never from a comment or the like.
            """
            nonlocal usual, between_rows, fed
            at = 0
            while usual:
                if between_rows and (rows := _PLAIN_ROWS.match(data, at)):
                    plain(rows[0].decode("ascii"))
                    at = rows.end()
                tag = b"</row>" if between_rows else b"<sheetData>"
                found = data.find(tag, at)
                if found < 0:
                    if len(data) - at < 4 * chunk:
                        return data[at:]
                    usual = False
                    break
                p.Parse(data[at : found + len(tag)], False)
                fed += found - at
                usual = between_rows = place == fed
                fed += len(tag)
                at = found + len(tag)
            p.Parse(data[at:], False)
            return b""

        p = _parser()
        p.StartElementHandler = start
        p.EndElementHandler = end
        read = 0
        rest = b""
        try:
            with self.archive.open(part) as f:
                while True:
                    data = f.read(chunk)
                    if not data:
                        break
                    read += len(data)
                    if self.max_unpacked is not None and read > self.max_unpacked:
                        raise WorkbookError("corrupt_workbook", "sheet too large when unpacked")
                    rest = feed(rest + data)
                    if out:
                        yield out
                        out = []
                p.Parse(rest, True)
        except expat.ExpatError as e:
            # the parser has not seen all rows; the place of the damage is told by reading them all
            _parse_part(self.archive, part)
            raise WorkbookError("corrupt_workbook", f"bad XML in {part}: {e}") from None
        except _UNREADABLE as e:
            raise WorkbookError("corrupt_workbook", f"cannot read {part}: {e}") from None
        if out:
            yield out


@lru_cache(maxsize=64)
def _small_part(data: bytes) -> list[tuple]:
    """The starts and ends of a part's elements, in document order."""
    found: list[tuple] = []
    p = _parser()
    p.StartElementHandler = lambda tag, attrs: found.append(("start", tag, attrs))
    p.EndElementHandler = lambda tag: found.append(("end", tag))
    p.Parse(data, True)
    return found


def _parse_part(archive: zipfile.ZipFile, part: str, start=None, end=None, text=None) -> None:
    try:
        if text is None and archive.getinfo(part).file_size <= _SMALL_PART:
            for event, *facts in _small_part(archive.read(part)):
                handler = start if event == "start" else end
                if handler:
                    handler(*facts)
            return
        p = _parser()
        if start:
            p.StartElementHandler = start
        if end:
            p.EndElementHandler = end
        if text:
            p.CharacterDataHandler = text
        with archive.open(part) as f:
            p.ParseFile(f)
    except expat.ExpatError as e:
        raise WorkbookError("corrupt_workbook", f"bad XML in {part}: {e}") from None
    except _UNREADABLE as e:
        raise WorkbookError("corrupt_workbook", f"cannot read {part}: {e}") from None


def _shared_strings(archive: zipfile.ZipFile, part: str) -> list[str]:
    """The texts of the shared strings, in order."""
    if archive.getinfo(part).file_size <= _STRINGS_AT_ONCE:
        try:
            written = archive.read(part).decode()
        except (UnicodeDecodeError, *_UNREADABLE):
            written = ""  # the parser tells what is wrong
        if _PLAIN_STRINGS.fullmatch(written):
            found = _STRING_ITEMS.findall(written)
            return [unescape(text, _QUOTES) if "&" in text else text for text in found] if "&" in written else found
    sst = _SharedStrings()
    _parse_part(archive, part, sst.start, sst.end, sst.text)
    return sst.items


def _rels_part(part: str) -> str:
    folder, base = posixpath.split(part)
    return posixpath.join(folder, "_rels", base + ".rels")


def _rels_of(archive: zipfile.ZipFile, names: set[str], part: str) -> list[tuple[str, str, str]]:
    folder = posixpath.dirname(part)
    rels_part = _rels_part(part)
    found: list[tuple[str, str, str]] = []
    if rels_part not in names:
        return found

    def start(tag, attrs):
        if _local(tag) == "Relationship" and attrs.get("TargetMode") != "External":
            target = attrs.get("Target", "")
            if target.startswith("/"):
                resolved = target.lstrip("/")
            else:
                resolved = posixpath.normpath(posixpath.join(folder, target))
            found.append((attrs.get("Id", ""), attrs.get("Type", ""), resolved))

    _parse_part(archive, rels_part, start)
    return found


def open_workbook(content: bytes, max_unpacked: int | None = None) -> Workbook:
    """Open workbook bytes, reading the sheet list, shared strings and styles."""
    if not content:
        raise WorkbookError("corrupt_workbook", "empty file")
    if content[:4] == LEGACY_MAGIC:
        raise WorkbookError("unsupported_format", "legacy binary workbook")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError) as e:
        raise WorkbookError("corrupt_workbook", f"not a zip archive ({e})") from None
    infos = archive.infolist()
    if max_unpacked is not None and sum(i.file_size for i in infos) > max_unpacked:
        raise WorkbookError("corrupt_workbook", "archive too large when unpacked")
    names = {i.filename for i in infos}

    wb_part = None
    for _id, typ, target in _rels_of(archive, names, ""):
        if typ.endswith(_REL_OFFICE_DOCUMENT):
            wb_part = target
            break
    if wb_part is None and "xl/workbook.xml" in names:
        wb_part = "xl/workbook.xml"
    if wb_part is None or wb_part not in names:
        raise WorkbookError("corrupt_workbook", "missing workbook part")

    sheets: list[tuple[str, str | None]] = []
    flags = {"date1904": False}

    def wb_start(tag, attrs):
        n = _local(tag)
        if n == "sheet":
            rid = None
            for k, v in attrs.items():
                if _local(k) == "id" and k != "id":
                    rid = v
            sheets.append((attrs.get("name", ""), rid))
        elif n == "workbookPr":
            flags["date1904"] = attrs.get("date1904", "0").lower() in ("1", "true")

    _parse_part(archive, wb_part, wb_start)
    rels = _rels_of(archive, names, wb_part)
    by_id = {rid: target for rid, _typ, target in rels}
    parts = [by_id.get(rid) if rid else None for _name, rid in sheets]
    parts = [p if p in names else None for p in parts]

    wb = Workbook(
        archive,
        [n for n, _ in sheets],
        parts,
        flags["date1904"],
        max_unpacked=max_unpacked,
        read_parts={wb_part, _rels_part(""), _rels_part(wb_part)},
    )
    for _rid, typ, target in rels:
        if typ.endswith(_REL_SHARED_STRINGS) and target in names:
            wb.shared = _shared_strings(archive, target)
            wb.read_parts.add(target)
        elif typ.endswith(_REL_STYLES) and target in names:
            wb.style_kinds = _style_kinds(archive, target)
            wb.read_parts.add(target)
    return wb


def _style_kinds(archive: zipfile.ZipFile, part: str) -> list[str]:
    """Per cell style index: 'elapsed', 'date' or 'plain'."""
    custom: dict[int, str] = {}
    xfs: list[int] = []
    where = {"cellXfs": False}

    def start(tag, attrs):
        n = _local(tag)
        if n == "numFmt":
            try:
                custom[int(attrs.get("numFmtId", "-1"))] = attrs.get("formatCode", "")
            except ValueError:
                pass
        elif n == "cellXfs":
            where["cellXfs"] = True
        elif n == "xf" and where["cellXfs"]:
            try:
                xfs.append(int(attrs.get("numFmtId", "0")))
            except ValueError:
                xfs.append(0)

    def end(tag):
        if _local(tag) == "cellXfs":
            where["cellXfs"] = False

    _parse_part(archive, part, start, end)
    kinds = []
    for fmt_id in xfs:
        if fmt_id in custom:
            code = custom[fmt_id]
            kind = "elapsed" if is_elapsed_format(code) else ("date" if is_date_format(code) else "plain")
        elif fmt_id in _BUILTIN_ELAPSED_FORMATS:
            kind = "elapsed"
        elif fmt_id in _BUILTIN_DATE_FORMATS:
            kind = "date"
        else:
            kind = "plain"
        kinds.append(kind)
    return kinds
