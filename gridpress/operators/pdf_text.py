"""Reading the text of PDF reports back, as text recognition needs it.

A small helper unpacks a file's page contents; finding, ordering and
decoding the text lines is done with column functions.
"""

from __future__ import annotations

import re
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpress.session import ship_package

_STREAM = re.compile(rb"/Length (\d+) /Filter /FlateDecode >>\nstream\n")

# One line of text: its place in the report, then a string in parentheses or
# in hexadecimal. A string is matched whole, so its own text is never searched.
_LINE = (
    r"/Place \[([0-9]+) ([0-9]+) ([0-9]+)\]>> BDC BT [^(<]*"
    r"(?:\(((?:[^\\()]++|\\.)*+)\)|<([0-9a-f]*)>) Tj"
)

# Characters that Windows-1252 has where Latin-1 has control characters.
_BYTES = [b for b in range(128, 160) if bytes([b]).decode("cp1252", "ignore")]
_LATIN_1, _WINDOWS = bytes(_BYTES).decode("latin-1"), bytes(_BYTES).decode("cp1252")


def page_contents(pdf: bytes) -> str:
    """All unpacked streams of a file, one character per byte."""
    found = [zlib.decompress(pdf[m.end() : m.end() + int(m[1])]) for m in _STREAM.finditer(pdf)]
    return b"\n".join(found).decode("latin-1")


def _line_text(line: Column) -> Column:
    literal = F.regexp_replace(F.regexp_extract(line, f"(?s){_LINE}", 4), r"(?s)\\(.)", "$1")
    codes = F.regexp_extract(line, f"(?s){_LINE}", 5)
    return F.when(codes != "", F.decode(F.unhex(codes), "UTF-16BE")).otherwise(F.translate(literal, _LATIN_1, _WINDOWS))


def with_pdf_text(reports: DataFrame, pdf: str = "pdf") -> DataFrame:
    """Add ``text``: titles and cells of each report in reading order.

    Lines of one cell follow each other even where the cell continues on
    another page. Line breaks made by wrapping are not marked. A null file
    has a null text.
    """
    ship_package(reports.sparkSession)

    @F.pandas_udf("string")
    def contents(files: pd.Series) -> pd.Series:
        return files.map(page_contents, na_action="ignore")

    def placed(line: Column, i: Column) -> Column:
        place = [F.regexp_extract(line, _LINE.split("BDC")[0], k).cast("int").alias(f"p{k}") for k in (1, 2, 3)]
        return F.struct(*place, i.alias("i"), _line_text(line).alias("text"))

    lines = F.regexp_extract_all("_contents", F.lit(f"(?s){_LINE}"), F.lit(0))
    found = reports.withColumn("_contents", contents(pdf)).withColumn("_lines", lines)
    text = F.array_join(F.array_sort(F.transform("_lines", placed))["text"], "")
    return found.withColumn("text", text).drop("_contents", "_lines")


def without_space(text: Column | str) -> Column:
    """A text without white space and control characters of any script."""
    return F.regexp_replace(text, r"[\p{IsWhite_Space}\p{Cc}]+", "")
