"""Section cutting and markup against brute-force Python versions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from gridpress.operators.layouts import LayoutError, Section, check_layout
from gridpress.operators.sections import cut_sections, explode_positions

import pytest

CELLS = "book string, cells array<struct<row:int,col:int,text:string>>, last_row int"


def brute(cells, last_row, s: Section, pad: bool):
    end = s.max_row if pad else (min(s.max_row, last_row) if last_row is not None else s.min_row - 1)
    lookup = {(r, c): t for r, c, t in cells}
    return [
        (s.ordinal, r, c, lookup.get((r, c)))
        for r in range(s.min_row, end + 1)
        for c in range(s.min_col, s.max_col + 1)
    ]


def cut(spark, rows, layout, pad=False):
    df = spark.createDataFrame(rows, CELLS)
    out = explode_positions(cut_sections(df, layout, pad_rows=pad), ["book"])
    return sorted((r.book, r.ordinal, r.row, r.col, r.text) for r in out.collect())


def test_gaps_overlaps_and_clipping(spark):
    layout = (Section(1, "A", 1, 3, 1, 2), Section(2, "B", 2, 10, 2, 3, True))
    cells = [(1, 1, "a"), (2, 2, None), (3, 3, "x"), (2, 2, None), (9, 9, "far")]
    got = cut(spark, [("b", cells, 9)], layout)
    want = sorted(("b", *p) for s in layout for p in brute([c for c in cells], 9, s, False))
    assert got == want
    assert ("b", 2, 3, 3, "x") in got and ("b", 1, 2, 2, None) in got


def test_no_cells_and_start_after_last_row(spark):
    layout = (Section(1, "A", 5, 8, 1, 1),)
    assert cut(spark, [("b", [], None), ("c", [(2, 1, "v")], 2)], layout) == []
    padded = cut(spark, [("b", None, None)], layout, pad=True)
    assert padded == [("b", 1, r, 1, None) for r in range(5, 9)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    cells=st.lists(
        st.tuples(st.integers(1, 30), st.integers(1, 8), st.one_of(st.none(), st.text(max_size=3))),
        max_size=40,
    ),
    bounds=st.tuples(st.integers(1, 25), st.integers(0, 10), st.integers(1, 6), st.integers(0, 3)),
    pad=st.booleans(),
)
def test_random_sparse_grids(spark, cells, bounds, pad):
    r0, dr, c0, dc = bounds
    s = Section(1, "T", r0, r0 + dr, c0, c0 + dc)
    unique = {}
    for r, c, t in cells:
        unique.setdefault((r, c), t)
    cells = [(r, c, t) for (r, c), t in unique.items()]
    last = max((r for r, _, _ in cells), default=None)
    got = cut(spark, [("b", cells, last)], (s,), pad)
    assert got == sorted(("b", *p) for p in brute(cells, last, s, pad))


@pytest.mark.parametrize(
    "layout",
    [
        (Section(1, "R", 50, 8, 6, 3),),
        (Section(1, "Z", 0, 10, 0, 2),),
        (Section(1, "D", 1, 2, 1, 2), Section(2, "D", 3, 4, 1, 2)),
    ],
)
def test_bad_layouts_are_rejected(layout):
    with pytest.raises(LayoutError):
        check_layout(layout)
