"""Writing one named file per row from executors.

Spark's writers produce part files, not files with chosen names, so
reports are written by ``write_files`` inside ``mapInArrow``: each task
writes its rows' bytes to a hidden temporary file in the destination
folder and renames it over the target, so a reader never sees a partial
file and a retried task simply replaces the file with identical bytes.

``write_files`` is lazy: its files are written whenever its result is read.
``publish_files`` writes them once, and shows them only when all are there.

Destinations must be on a file system every executor mounts (a shared
volume). A ``Mount`` maps the logical location recorded in tables (for
example ``/out/reports``) to where that volume is mounted locally.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridpress.session import local_path, ship_package, small_batches

SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]+:/")


@dataclass(frozen=True)
class Mount:
    """A logical path prefix and the local folder it is mounted at."""

    logical: str
    physical: str

    def to_physical(self, path: str) -> str:
        logical = self.logical.rstrip("/")
        if path == logical or path.startswith(logical + "/"):
            return self.physical.rstrip("/") + path[len(logical):]
        return path

    def to_logical(self, path: str) -> str:
        physical = self.physical.rstrip("/")
        if path == physical or path.startswith(physical + "/"):
            return self.logical.rstrip("/") + path[len(physical):]
        return path


def write_file(target: str, data: bytes, mtime_ms: int | None = None) -> None:
    """Write ``data`` to ``target`` through a hidden temporary file and a rename."""
    folder, name = os.path.split(target)
    os.makedirs(folder or ".", exist_ok=True)
    tmp = os.path.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
    try:
        with open(tmp, "wb") as f:
            f.write(data)
        if mtime_ms is not None:
            os.utime(tmp, ns=(mtime_ms * 1_000_000, mtime_ms * 1_000_000))
        os.replace(tmp, target)
    except BaseException:
        if os.path.exists(tmp):
            os.unlink(tmp)
        raise


def write_files(
    df: DataFrame,
    keep: Sequence[str],
    path: str = "dest_path",
    data: str = "pdf",
    mount: Mount | None = None,
    mtime: str | None = None,
) -> DataFrame:
    """Write each row's ``data`` bytes to its ``path``; return ``keep`` and
    ``write_error`` (null on success, ``write_failed: ...`` otherwise).

    Rows whose path or data is null are passed through without writing.
    ``mtime`` names an optional TIMESTAMP column to stamp on the file.
    """
    keep = list(keep)
    ship_package(df.sparkSession)
    out_schema = StructType([df.schema[c] for c in keep] + [StructField("write_error", StringType())])
    inputs = list(dict.fromkeys(keep + [path, data] + ([mtime] if mtime else [])))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column(path).to_pylist()
            blobs = batch.column(data)
            times = batch.column(mtime).cast(pa.int64()).to_pylist() if mtime else None
            errors = []
            for i, p in enumerate(paths):
                blob = blobs[i].as_py()
                if p is None or blob is None:
                    errors.append(None)
                    continue
                target = local_path(mount.to_physical(p) if mount else p)
                if SCHEME.match(target):
                    errors.append(f"write_failed: {p} is on no file system that executors mount")
                    continue
                try:
                    write_file(target, blob, times[i] // 1000 if times and times[i] is not None else None)
                    errors.append(None)
                except OSError as e:
                    errors.append(f"write_failed: {e}")
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(errors, pa.string())],
                names=keep + ["write_error"],
            )

    return df.select(*inputs).mapInArrow(write, out_schema)


def _move_file(source: str, target: str) -> None:
    """Give a finished file its name; a repeated attempt finds it in place."""
    try:
        os.makedirs(os.path.dirname(target) or ".", exist_ok=True)
        os.replace(source, target)
    except FileNotFoundError:
        if not os.path.exists(target):
            raise


def _remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder from an executor, since the driver may not mount it."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shutil.rmtree(folder, ignore_errors=True)
            yield batch

    spark.range(1, numPartitions=1).mapInArrow(remove, "id long").collect()


def publish_files(
    df: DataFrame,
    keep: Sequence[str],
    folder: str,
    results: str,
    path: str = "dest_path",
    data: str = "pdf",
    mount: Mount | None = None,
) -> DataFrame:
    """Write each row's ``data`` to its ``path`` below ``folder``, exactly once.

    The rows are worked out now, whatever is done with the returned table:
    ``keep`` and ``write_error`` as in ``write_files``, stored at the new
    folder ``results``. Files first go to a hidden folder and are moved when
    all of them are written, so a job that fails leaves the earlier files as
    they were. Of rows with the same path any one gives the file.
    """
    spark, keep = df.sparkSession, list(keep)
    hidden = f"{folder.rstrip('/')}/.writing-{uuid.uuid4().hex}"
    waiting = F.when(F.col(path).isNotNull() & F.col(data).isNotNull(), F.concat(F.lit(hidden + "/"), F.expr("uuid()")))
    kept = [c for c in dict.fromkeys([*keep, path])]
    try:
        # stored before they are written, so that each row keeps its hidden name
        named = df.select(*dict.fromkeys([*kept, data])).withColumn("_waiting", waiting)
        with small_batches(spark):
            write_files(named, [*kept, "_waiting"], "_waiting", data, mount).write.parquet(f"{results}/written")
        written = spark.read.parquet(f"{results}/written")

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                errors = batch.column("write_error").to_pylist()
                names = zip(batch.column("_waiting").to_pylist(), batch.column(path).to_pylist(), strict=True)
                for i, (source, target) in enumerate(names):
                    if source is None or errors[i] is not None:
                        continue
                    source, target = (local_path(mount.to_physical(x) if mount else x) for x in (source, target))
                    try:
                        _move_file(source, target)
                    except OSError as e:
                        errors[i] = f"write_failed: {e}"
                columns = [batch.column(c) for c in keep]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(errors, pa.string())], [*keep, "write_error"])

        schema = StructType([*[df.schema[c] for c in keep], StructField("write_error", StringType())])
        written.mapInArrow(move, schema).write.parquet(f"{results}/published")
    finally:
        _remove_folder(spark, local_path(mount.to_physical(hidden) if mount else hidden))
    return spark.read.parquet(f"{results}/published")
