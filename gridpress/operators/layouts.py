"""Report layouts: named, ordered sets of titled cell rectangles.

A layout is small configuration (a handful of sections), so it travels to
executors as literal expressions inside the plan rather than as a joined
table. ``load_layout`` collects one layout from a layouts table behind a
size check; the checks in ``validate_layouts`` run as a Spark query over
the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

@dataclass(frozen=True)
class Section:
    """One titled rectangle of a layout, 1-based and inclusive."""

    ordinal: int
    title: str
    min_row: int
    max_row: int
    min_col: int
    max_col: int
    page_break: bool = False

    @property
    def n_cols(self) -> int:
        return self.max_col - self.min_col + 1

    def problem(self) -> str | None:
        if min(self.min_row, self.max_row, self.min_col, self.max_col) < 1:
            return "bound below 1"
        if self.min_row > self.max_row:
            return "reversed rows"
        if self.min_col > self.max_col:
            return "reversed columns"
        return None


# The standard report: an information block, then the data table on a new page.
STANDARD_LAYOUT: tuple[Section, ...] = (
    Section(1, "Basic information", 1, 18, 1, 2, False),
    Section(2, "Data section", 8, 50, 3, 6, True),
)

# Used when a run is given no layout at all: one section over A1:E20.
FALLBACK_LAYOUT: tuple[Section, ...] = (Section(1, "Data Table", 1, 20, 1, 5, False),)


class LayoutError(ValueError):
    """A layout that cannot be used to cut a sheet."""


def check_layout(sections: tuple[Section, ...] | list[Section]) -> tuple[Section, ...]:
    """Return the sections in ordinal order, or raise on the first problem."""
    sections = tuple(sorted(sections, key=lambda s: s.ordinal))
    seen: set[str] = set()
    for s in sections:
        p = s.problem()
        if p:
            raise LayoutError(f"section {s.ordinal} ({s.title!r}): {p}")
        if s.title in seen:
            raise LayoutError(f"section {s.ordinal}: repeated title {s.title!r}")
        seen.add(s.title)
    return sections


def load_layout(layouts: DataFrame, name: str, check: bool = True) -> tuple[Section, ...]:
    """Collect the sections of one named layout from a layouts table.

    Repeated rows of the same (layout, ordinal) are copies and count once.
    A layout is configuration written by hand, so it fits on the driver.
    """
    rows = (
        layouts.where(F.col("layout") == F.lit(name))
        .select("ordinal", "title", "min_row", "max_row", "min_col", "max_col", "page_break")
        .dropDuplicates(["ordinal"])
        .collect()
    )
    if not rows:
        raise LayoutError(f"unknown layout {name!r}")
    sections = tuple(
        Section(
            int(r["ordinal"]),
            r["title"],
            int(r["min_row"]),
            int(r["max_row"]),
            int(r["min_col"]),
            int(r["max_col"]),
            bool(r["page_break"]) if r["page_break"] is not None else False,
        )
        for r in rows
    )
    return check_layout(sections) if check else tuple(sorted(sections, key=lambda s: s.ordinal))


def valid_layouts(layouts: DataFrame) -> dict[str, tuple[Section, ...]]:
    """All layouts of a table that can cut a sheet, by name. Layouts are
    configuration written by hand, so they fit on the driver."""
    grouped: dict[str, list[Section]] = {}
    for r in layouts.dropDuplicates(["layout", "ordinal"]).collect():
        grouped.setdefault(r["layout"], []).append(
            Section(r["ordinal"], r["title"], r["min_row"], r["max_row"], r["min_col"], r["max_col"],
                    bool(r["page_break"]))
        )
    valid = {}
    for name, sections in sorted(grouped.items()):
        try:
            valid[name] = check_layout(sections)
        except LayoutError:
            continue
    return valid


def layout_problem_column() -> F.Column:
    """First problem of a layout section row, in check order, or null.

    Needs a column ``title_count`` holding how many sections of the same
    layout share the row's title.
    """
    bounds = [F.col(c) for c in ("min_row", "max_row", "min_col", "max_col")]
    return (
        F.when(F.least(*bounds) < 1, F.lit("bound below 1"))
        .when(F.col("min_row") > F.col("max_row"), F.lit("reversed rows"))
        .when(F.col("min_col") > F.col("max_col"), F.lit("reversed columns"))
        .when(F.col("title_count") > 1, F.lit("repeated title"))
    )


def validate_layouts(layouts: DataFrame) -> DataFrame:
    """One row per (layout, ordinal) with ``valid`` and the first ``problem``."""
    sections = layouts.dropDuplicates(["layout", "ordinal"])
    per_title = Window.partitionBy("layout", "title")
    return (
        sections.withColumn("title_count", F.count(F.lit(1)).over(per_title))
        .withColumn("problem", layout_problem_column())
        .select(
            "layout",
            "ordinal",
            F.col("problem").isNull().alias("valid"),
            "problem",
        )
    )


def page_breaks(layouts: DataFrame) -> DataFrame:
    """Which sections break to a new page when their grid has rows.

    A missing flag means no break.
    """
    return layouts.dropDuplicates(["layout", "ordinal"]).select(
        "layout",
        "ordinal",
        "title",
        F.coalesce(F.col("page_break"), F.lit(False)).alias("breaks_if_rows"),
    )
