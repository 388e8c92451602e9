"""Tables of irregular sheets against a plain flood fill."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridpress.operators.layouts import valid_layouts
from gridpress.operators.suggestions import suggest_layouts
from gridpress.operators.tables import detect_tables, task_count
from gridpress.sources.tables import read_table

SCHEMA = "book_id string, sheet string, row int, col int, text string"


def flood_fill(cells):
    """(book, sheet, bounds, number of cells) of every group of touching cells."""
    left, found = defaultdict(set), set()
    for book, sheet, row, col, text in cells:
        if text:
            left[book, sheet].add((row, col))
    for key, filled in left.items():
        while filled:
            todo, table = [filled.pop()], []
            while todo:
                r, c = todo.pop()
                table.append((r, c))
                near = {(r + i, c + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & filled
                filled -= near
                todo += near
            rows, cols = zip(*table)
            found.add((*key, min(rows), max(rows), min(cols), max(cols), len(table)))
    return found


def test_tables_match_a_flood_fill(spark):
    draw = random.Random(4)
    cells = []
    for sheet, share in (("thin", 0.15), ("Thin", 0.3), ("dense", 0.45)):
        # around the first border between bands of rows
        for row in range(980, 1070):
            cells += [("b", sheet, row, col, draw.choice(["x", " "])) for col in range(1, 40) if draw.random() < share]
    cells += [("b", "thin", 5, 5, None), ("b", "thin", 5, 6, ""), ("a", "one", 1, 1, "x"), ("a", "one", 1, 1, "x")]
    cells += [("a", "last", 1_048_576, 16_384, "x"), ("a", "none", 1, 1, "")]
    found = [tuple(r) for r in detect_tables(spark.createDataFrame(cells, SCHEMA).repartition(5)).collect()]
    assert len(found) == len(set(found)) and set(found) == flood_fill(cells)


def test_chains_of_any_length(spark):
    rows = spark.range(1, 100_001)
    # one chain goes down in steps to the left and right, one goes down two columns that meet at the end
    zigzag = rows.select(F.lit("z").alias("sheet"), F.col("id").alias("row"), (F.abs(F.col("id") % 60 - 30) + 1).alias("col"))
    sides = rows.select(F.lit("u"), "id", F.explode(F.array(F.lit(1), F.lit(3))))
    end = spark.createDataFrame([("u", 100_001, 2)], "sheet string, row int, col int")
    cells = zigzag.union(sides).union(end).select(
        F.lit("b").alias("book_id"), "sheet", F.col("row").cast("int"), F.col("col").cast("int"), F.lit("x").alias("text")
    )
    assert sorted(tuple(r)[1:] for r in detect_tables(cells).collect()) == [
        ("u", 1, 100_001, 1, 3, 200_001), ("z", 1, 100_000, 1, 31, 100_000),
    ]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_tables_of_the_archive(spark, folder, request):
    cells = read_table(spark, request.getfixturevalue(folder), "sheet_cells")
    found = {tuple(r) for r in detect_tables(cells).collect()}
    assert found == flood_fill([tuple(r) for r in cells.select("book_id", "sheet", "row", "col", "text").collect()])


def test_suggested_layouts_cover_most_tables(spark):
    # nineteen books alike, one with a longer table, lone cells and a table that only one book has
    rows = [(f"b{i}", "Data", 8, 20 + (i == 7) * 500, 3, 6, 40) for i in range(20)]
    rows += [(f"b{i}", "Data", 1, 5, 1, 2, 10) for i in range(10)] + [(f"b{i}", "Data", 3, 3, 9, 9, 1) for i in range(20)]
    rows += [("b3", "Data", 90, 95, 1, 2, 4), ("b1", "data", 1, 2, 1, 1, 2)]
    tables = spark.createDataFrame(rows, "book_id string, sheet string, min_row int, max_row int, min_col int, max_col int, cells long")
    found = {tuple(r)[:2] + tuple(r)[3:] for r in suggest_layouts(tables).collect()}
    assert found == {
        ("Data", 1, 1, 5, 1, 2, False, 10), ("Data", 2, 8, 20, 3, 6, True, 20), ("data", 1, 1, 2, 1, 1, False, 1),
    }
    layouts = suggest_layouts(tables).drop("books")
    assert set(valid_layouts(layouts)) == {"Data", "data"}


def test_more_cells_give_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("gridpress.operators.tables.TASK_CELLS", 10)
    cells = spark.range(200).selectExpr("cast(id as string) book_id", "'s' sheet", "1 row", "1 col", "'x' text")
    found = detect_tables(cells)
    assert found.rdd.getNumPartitions() == 20 and found.count() == 200


def test_a_task_gets_few_cells(spark):
    assert task_count(spark.range(5 << 20)) >= 20
