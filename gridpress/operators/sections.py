"""Cutting titled cell rectangles ("sections") out of a sheet.

A section's grid spans rows ``min_row`` to ``least(max_row, last_row)``
(or to ``max_row`` when padding) and every column ``min_col`` to
``max_col``; positions without a cell hold null. Grids are built inside
Spark's JVM with higher-order array functions on one row per workbook:

* cells are first narrowed to the layout's rectangles, so the array handed
  to the lambdas is bounded by the layout, not by the sheet;
* each grid is stored row-major as a flat ``texts`` array with its shape
  (``n_rows``, ``n_cols``), built by sorting packed bigint keys of the
  sparse cells together with one filler per position and keeping the first
  key per position, which costs O(n log n) rather than one array scan per
  position. The cells and keys are computed in their own projections and
  referenced twice, so Spark keeps them materialised instead of
  re-evaluating them inside the lambdas.

The per-workbook cell arrays come from one aggregation keyed by book, whose
map-side partial aggregation keeps even a very large sheet's ``last_row``
cheap (only in-rectangle cells are collected).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpress.operators.layouts import Section, check_layout

# Element type of a workbook's in-layout cell array.
CELL_FIELDS = ("row", "col", "text")


def in_any_section(row: Column, col: Column, layout: Sequence[Section]) -> Column:
    """True when (row, col) lies inside some section rectangle."""
    cond = F.lit(False)
    for s in layout:
        cond = cond | (
            row.between(s.min_row, s.max_row) & col.between(s.min_col, s.max_col)
        )
    return cond


def _end_row(s: Section, last_row: Column, pad_rows: bool) -> Column:
    if pad_rows:
        return F.lit(s.max_row)
    # least() skips nulls, so a sheet without cells must be handled apart
    return F.when(last_row.isNotNull(), F.least(F.lit(s.max_row), last_row))


def section_rows(s: Section, last_row: Column, pad_rows: bool) -> Column:
    """Rows of a section's grid on a sheet that ends at ``last_row``."""
    end = _end_row(s, last_row, pad_rows)
    return F.coalesce(F.greatest(end - F.lit(s.min_row) + 1, F.lit(0)), F.lit(0)).cast("int")


# Bits of a sort key that hold the index of a cell in the section's array:
# as many as an array's largest index has.
_INDEX_BITS = 31
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def _inside(s: Section, cells: Column, last_row: Column, pad_rows: bool) -> Column:
    """The section's cells: those of ``cells`` inside its grid."""
    end = _end_row(s, last_row, pad_rows)
    return F.filter(
        F.coalesce(cells, F.array().cast(cells_type_ddl())),
        lambda x: x["row"].between(F.lit(s.min_row), end)
        & x["col"].between(F.lit(s.min_col), F.lit(s.max_col)),
    )


def _sorted_keys(s: Section, inside: Column, last_row: Column, pad_rows: bool) -> Column:
    """Sorted bigint keys, one per cell and one filler per grid position.

    A key packs the position (row-major index), a priority bit (0 for a
    cell, 1 for a filler) and the cell's index in ``inside``, so the first
    key per position is the cell when one exists. Sorting plain bigints is
    much cheaper than sorting structs.
    """
    n_cols = s.n_cols
    n = section_rows(s, last_row, pad_rows).cast("long") * n_cols
    cell_keys = F.transform(
        inside,
        lambda x, j: F.shiftleft(
            ((x["row"] - s.min_row) * n_cols + (x["col"] - s.min_col)).cast("bigint") * 2, _INDEX_BITS
        )
        + j,
    )
    filler_keys = F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(0).cast("long"), n - 1), lambda i: F.shiftleft(i * 2 + 1, _INDEX_BITS)
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    return F.array_sort(F.concat(cell_keys, filler_keys))


def _key_position(k: Column) -> Column:
    return F.shiftright(k, _INDEX_BITS + 1)


def _key_is_cell(k: Column) -> Column:
    return F.shiftright(k, _INDEX_BITS).bitwiseAND(1) == 0


def _key_index(k: Column) -> Column:
    return k.bitwiseAND(F.lit(_INDEX_MASK)).cast("int")


def _dense_texts(keys: Column, inside: Column) -> Column:
    """Texts of the first key per position, row-major, null for fillers."""
    shifted = F.concat(F.array(F.lit(None).cast("bigint")), keys)
    kept = F.filter(
        F.zip_with(
            keys,
            shifted,
            lambda cur, prev: F.when(
                cur.isNotNull() & (prev.isNull() | (_key_position(prev) != _key_position(cur))), cur
            ),
        ),
        lambda k: k.isNotNull(),
    )
    return F.transform(kept, lambda k: F.when(_key_is_cell(k), inside[_key_index(k)]["text"]))


def cells_type_ddl() -> str:
    return "array<struct<row:int,col:int,text:string>>"


# Type of the ``sections`` column that ``cut_sections`` adds.
SECTIONS_DDL = (
    "array<struct<ordinal:int,title:string,page_break:boolean,min_row:int,min_col:int,"
    "n_rows:int,n_cols:int,texts:array<string>>>"
)


def cut_sections(
    df: DataFrame,
    layout: Sequence[Section],
    cells: str = "cells",
    last_row: str = "last_row",
    pad_rows: bool = False,
    out: str = "sections",
) -> DataFrame:
    """Add ``out``: an array with one struct per section, in layout order.

    Each struct holds ``ordinal``, ``title``, ``page_break``, ``min_row``,
    ``min_col``, ``n_rows``, ``n_cols`` and ``texts`` (row-major, null where
    no cell). ``cells`` is an array of (row, col, text) structs; repeated
    copies of a cell are harmless. A grid stands in one row, so this suits
    sections that a report can show; see ``ranges`` for larger ones.
    """
    layout = check_layout(layout)
    if not layout:
        return df.withColumn(out, F.array().cast(SECTIONS_DDL))
    cells_c = F.col(cells)
    last_c = F.col(last_row)
    inside_names = [f"__inside_{k}" for k in range(len(layout))]
    key_names = [f"__keys_{k}" for k in range(len(layout))]
    with_inside = df.select(
        "*", *[_inside(s, cells_c, last_c, pad_rows).alias(m) for s, m in zip(layout, inside_names)]
    )
    with_keys = with_inside.select(
        "*",
        *[
            _sorted_keys(s, F.col(i), last_c, pad_rows).alias(k)
            for s, i, k in zip(layout, inside_names, key_names)
        ],
    )
    structs = [
        F.struct(
            F.lit(s.ordinal).alias("ordinal"),
            F.lit(s.title).alias("title"),
            F.lit(bool(s.page_break)).alias("page_break"),
            F.lit(s.min_row).alias("min_row"),
            F.lit(s.min_col).alias("min_col"),
            section_rows(s, last_c, pad_rows).alias("n_rows"),
            F.lit(s.n_cols).alias("n_cols"),
            _dense_texts(F.col(k), F.col(i)).alias("texts"),
        )
        for s, i, k in zip(layout, inside_names, key_names)
    ]
    return with_keys.withColumn(out, F.array(*structs)).drop(*inside_names, *key_names)


def explode_sections(df: DataFrame, keys: Sequence[str], sections: str = "sections") -> DataFrame:
    """One row per section: ``keys`` and the section struct ``s``.

    The outer generator is used on purpose: for a plain explode Spark infers
    a non-empty filter on the array and pushes it, with the whole section
    computation inlined, below the join, which evaluates every cut twice.
    """
    return df.select(*keys, F.explode_outer(F.col(sections)).alias("s")).where(F.col("s").isNotNull())


def explode_positions(df: DataFrame, keys: Sequence[str], sections: str = "sections") -> DataFrame:
    """Flat position table: keys, ordinal, title, row, col, text."""
    one = explode_sections(df, keys, sections)
    return one.select(
        *keys,
        F.col("s.ordinal").alias("ordinal"),
        F.col("s.title").alias("title"),
        F.col("s.min_row").alias("min_row"),
        F.col("s.min_col").alias("min_col"),
        F.col("s.n_cols").alias("n_cols"),
        F.posexplode_outer(F.col("s.texts")).alias("pos", "text"),
    ).where(F.col("pos").isNotNull()).select(
        *keys,
        "ordinal",
        "title",
        (F.col("min_row") + F.floor(F.col("pos") / F.col("n_cols"))).cast("int").alias("row"),
        (F.col("min_col") + F.col("pos") % F.col("n_cols")).cast("int").alias("col"),
        "text",
    )


def section_grid(section: Column) -> Column:
    """A section's grid as an array of row arrays (for renderers)."""
    n_cols = section["n_cols"]
    return F.when(
        section["n_rows"] > 0,
        F.transform(
            F.sequence(F.lit(0), section["n_rows"] - 1),
            lambda r: F.slice(section["texts"], r * n_cols + 1, n_cols),
        ),
    ).otherwise(F.array().cast("array<array<string>>"))
