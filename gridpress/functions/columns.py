"""Scalar Column functions used across the engine.

Every function here takes and returns ``Column`` objects so it runs inside
Spark's JVM expressions (and whole-stage codegen where Spark supports it);
nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name suffixes that mark a workbook; the test is case-sensitive, so
# "A.XLSX" is not a workbook while the lock file "~$a.xlsx" is.
WORKBOOK_SUFFIXES = (".xlsx", ".xlsm", ".xls")

# Leading bytes of the legacy compound-document (OLE2) format used by
# binary .xls files, which the zip-based reader cannot open.
LEGACY_WORKBOOK_MAGIC = bytes.fromhex("D0CF11E0")

# Total width in pixels that a report table's columns share.
TABLE_WIDTH_PX = 600

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_text(text: Column | str) -> Column:
    """Text a report prints for a cell: null becomes '', anything else stays."""
    return F.coalesce(_c(text), F.lit(""))


def escape_markup(text: Column | str) -> Column:
    """Escape '&', then '<' and '>' so cell text cannot inject markup."""
    t = _c(text)
    t = F.replace(t, F.lit("&"), F.lit("&amp;"))
    t = F.replace(t, F.lit("<"), F.lit("&lt;"))
    return F.replace(t, F.lit(">"), F.lit("&gt;"))


def column_width(n_cols: Column | str) -> Column:
    """600 px shared equally by ``n_cols`` columns, rounded down; 600 for none."""
    n = _c(n_cols)
    return F.when(n > 0, (F.lit(TABLE_WIDTH_PX) / n).cast("int")).otherwise(F.lit(TABLE_WIDTH_PX))


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_c(path), "/", -1)


def file_stem(path: Column | str) -> Column:
    """File name without its last extension.

    A leading '.' does not start an extension, so '.x' keeps its name, and a
    name without another '.' is its own stem: 'a.b.xlsx' gives 'a.b'.
    """
    name = file_name(path)
    return F.regexp_replace(name, r"(?s)^(.+)\.[^.]*$", "$1")


def output_path(path: Column | str, dest_folder: str) -> Column:
    """Report destination: the folder, the source file's stem, then '.pdf'."""
    folder = dest_folder.rstrip("/")
    return F.concat(F.lit(folder + "/"), file_stem(path), F.lit(".pdf"))


def strip_scheme(path: Column | str, scheme: str = "file:") -> Column:
    """Remove one leading storage scheme so a URI can be opened as a local file."""
    p = _c(path)
    return F.when(p.startswith(scheme), F.substring(p, len(scheme) + 1, 1 << 30)).otherwise(p)


def utc_text(ts: Column | str) -> Column:
    """A TIMESTAMP printed in UTC as 'yyyy-MM-dd HH:mm:ss[.fraction]'.

    The fraction keeps its significant digits only, as Spark's cast of a
    timestamp to string does. The result never depends on the session time
    zone because it is computed from the epoch offset.
    """
    ntz = F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), F.expr(_EPOCH_NTZ))
    return ntz.cast("string")


def record_id(modification_time: Column | str, path: Column | str) -> Column:
    """Ledger id: lower-case hex MD5 of '<UTC time>|<path>'."""
    return F.md5(F.concat(utc_text(modification_time), F.lit("|"), _c(path)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def path_segment(path: Column | str, n: int) -> Column:
    """The n-th '/'-separated segment of a path (1-based), or null."""
    return F.try_element_at(F.split(_c(path), "/"), F.lit(n))


def site(path: Column | str) -> Column:
    """Landing site folder: third '/'-separated segment ('site_birch' in
    'file:/landing/site_birch/...')."""
    return path_segment(path, 3)


def is_workbook_path(path: Column | str) -> Column:
    """Case-sensitive suffix test for workbook file names."""
    p = _c(path)
    cond = None
    for suffix in WORKBOOK_SUFFIXES:
        c = p.endswith(suffix)
        cond = c if cond is None else (cond | c)
    return cond


def is_hidden_name(path: Column | str) -> Column:
    """True when the last path segment starts with '.' or '_', names that
    Hadoop-style file listings never return."""
    name = file_name(path)
    return name.startswith(".") | name.startswith("_")


def is_listed(path: Column | str, length: Column | str) -> Column:
    """True for files a directory listing of the landing folder returns:
    non-empty and not hidden."""
    return (_c(length) > 0) & ~is_hidden_name(path)


def error_reason(error: Column | str) -> Column:
    """The reason word of an error: text before the first ':', trimmed."""
    return F.regexp_replace(F.substring_index(_c(error), ":", 1), r"^\s+|\s+$", "")
