"""Reading the landed Parquet tables, and tables that are replaced as a whole.

Catalyst prunes columns and pushes filters into these scans, so callers select
what they need after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# For new tables of very many files: each task moves its own files into place, instead of the driver all of
# them one by one. Files show up before the job ends, so nothing may read the folder until then.
MANY_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that fit ``pattern`` and that a job has written to the end."""
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().getParent().toString() for found in fs.globStatus(glob) or [])


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    folders = finished_folders(spark, f"{path.rstrip('/')}/version=*")
    return sorted((int(folder.rpartition("=")[2]), folder) for folder in folders)


def write_version(rows: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by ``rows``, as Snappy Parquet.

    The rows go to a folder of their own, which counts once it is complete. Readers see the old
    table until then and never a part of the new one, and ``rows`` may come from the
    table itself. Earlier versions stay until someone deletes them.
    """
    spark = rows.sparkSession
    latest = _versions(spark, path)[-1:]
    number = latest[0][0] + 1 if latest else 1
    while True:
        folder = f"{path.rstrip('/')}/version={number}"
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
            break
        number += 1
    rows.write.option("compression", "snappy").parquet(folder)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table that ``write_version`` has written."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(versions[-1][1])
