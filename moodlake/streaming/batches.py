"""Tables that batch jobs of a stream write, one folder per micro-batch, so that a repeated batch counts once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moodlake.sources.tables import finished_folders


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows once: a batch that is tried again after it was written adds nothing.

    An attempt that was cut off leaves a folder that ``read_batches`` passes over.
    """
    folder = f"{path}/batch={batch_id}"
    if not finished_folders(rows.sparkSession, f"{folder}/*"):
        rows.write.parquet(f"{folder}/try={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that ``write_batch`` has written under ``path``."""
    folders = finished_folders(spark, f"{path}/batch=*/*")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
