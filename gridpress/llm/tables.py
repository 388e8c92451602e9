"""Written intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpress.session import fresh_dir, session_conf

# Shuffle files of a finished write are of no more use; without this they
# stay until the driver collects its garbage.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame under the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier
    step, and no step is computed twice.
    """
    return _write(df, fresh_dir(df.sparkSession, name))


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with session_conf(spark, RELEASE_SHUFFLES, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Intermediate tables of one job, each deleted when no step needs it."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder = spark, fresh_dir(spark, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        return _write(df, f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
