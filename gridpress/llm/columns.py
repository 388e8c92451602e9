"""Column expressions that the corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical
#: tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """All words of a text, in order; null gives null."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null gives 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fresh_name(df: DataFrame, name: str) -> str:
    """A column name starting with ``name`` that the frame does not use."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
