"""Writing decoded cells as a catalog table bucketed by position.

Every report over cells first drops repeats by position. In a table
bucketed by position that needs no shuffle, and a workbook with very many
cells is spread over all buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BUCKETS = 64


def write_cell_table(
    cells: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS, location: str | None = None
) -> DataFrame:
    """Save ``cells`` as table ``table`` bucketed and sorted by position; return it.

    Pick ``buckets`` so one bucket of one file stays around a few hundred
    megabytes at the expected volume.
    """
    writer = (
        cells.write.format("parquet")
        .bucketBy(buckets, "book_id", "sheet", "row", "col")
        .sortBy("book_id", "sheet", "row", "col")
        .mode("overwrite")
    )
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return cells.sparkSession.table(table)
