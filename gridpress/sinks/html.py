"""Writing each workbook's HTML report as its own UTF-8 file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpress.session import fresh_dir
from gridpress.sinks.files import Mount, publish_files


def export_html(
    reports: DataFrame, dest_folder: str, key: str = "book_id", mount: Mount | None = None
) -> DataFrame:
    """Write ``html`` of each row to '<dest_folder>/<key>.html'.

    Returns ``key``, ``dest_path`` and ``error`` (null on success). The files
    are written once, when this is called, and appear when all of them are
    there.
    """
    folder = dest_folder.rstrip("/")
    with_dest = reports.select(
        key,
        F.concat(F.lit(folder + "/"), F.col(key).cast("string"), F.lit(".html")).alias("dest_path"),
        F.encode("html", "UTF-8").alias("data"),
    )
    results = fresh_dir(reports.sparkSession, "exported-html")
    written = publish_files(with_dest, [key, "dest_path"], folder, results, data="data", mount=mount)
    return written.select(key, "dest_path", F.col("write_error").alias("error"))
