"""Session helpers: a shared working folder and a ready-made session."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Above this many paths Spark lists files with a distributed job.
LISTING_THRESHOLD_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"


# After this many micro-batches a file stream writes its list of all files seen anew.
COMPACTION_CONF = "spark.sql.streaming.fileSource.log.compactInterval"

# What opening a file costs, in bytes read meanwhile, when files are dealt to tasks.
OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
WORKBOOK_OPEN_COST = 1 << 10

# Bytes of rows that a Python worker gets at once. Each step of a task that runs
# Python has a worker with such a batch, and files need no large ones.
ARROW_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
FILE_BATCH_BYTES = 4 << 20

# Files that one micro-batch takes when a stream sets no bound of its own.
BATCH_FILES = 10_000


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def small_batches(spark: SparkSession):
    """Hold this while a job hands file contents to Python, to bound its memory."""
    return session_conf(spark, ARROW_BYTES_CONF, str(FILE_BATCH_BYTES))


@contextmanager
def file_stream_confs(spark: SparkSession, max_files: int | None = None, listing_threshold: int | None = None):
    """Settings for file streams with micro-batches of ``max_files`` files.

    A running file stream reads them from the session it was defined in, so
    they must hold until it ends. A micro-batch's files are then listed on
    the driver, not by a Spark job with a task per file. The list of all
    files seen is written anew after about 50,000 files, not after every
    tenth micro-batch however small, which costs ever more as the list grows.
    Files are dealt to tasks by their bytes, which is what decoding them
    takes: if opening a file counted for much more than that, one task would
    get all the largest workbooks.
    """
    max_files = max_files or BATCH_FILES
    with (
        small_batches(spark),
        session_conf(spark, LISTING_THRESHOLD_CONF, str(listing_threshold or max_files)),
        session_conf(spark, OPEN_COST_CONF, str(WORKBOOK_OPEN_COST)),
        session_conf(spark, COMPACTION_CONF, str(max(10, 50_000 // max_files))),
    ):
        yield


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder of its own (as tests do); a
    cluster session without it is an error, because a machine-local folder
    is not visible to every executor.
    """
    sc = spark.sparkContext
    found = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """A local file-system path for a 'file:' URI or a plain path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def build_session(app_name: str = "gridpress", master: str | None = None) -> SparkSession:
    """A session with the settings the engine's jobs are written for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable on every executor.

    Operators that run Python on executors (decoding, rendering, writing
    files) call this: the package folder is zipped once per application
    into the shared folder and added with ``addPyFile``, so workers import
    it whatever their working directory. Defaults to this package.
    """
    import io
    import zipfile
    from pathlib import Path

    folder = Path(package_dir) if package_dir else Path(__file__).resolve().parent
    sc = spark.sparkContext
    key = (sc.applicationId, str(folder))
    if key in _SHIPPED:
        return
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        for path in sorted(folder.rglob("*")):
            if "__pycache__" in path.parts or path.is_dir():
                continue
            z.write(path, Path(folder.name) / path.relative_to(folder))
    # through Hadoop's file systems, as the shared folder may be an object store
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{fresh_dir(spark, 'packages')}/{folder.name}.zip")
    stream = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(packed.getvalue()))
    stream.close()
    sc.addPyFile(target.toString())
    _SHIPPED.add(key)
