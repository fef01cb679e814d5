"""Exactly-once upsert log for streaming results.

Each micro-batch writes its updated rows into its own folder ``batch=<id>``
(overwritten when the batch is replayed after a failure, so a replay never
duplicates rows).  The current table is, per key, the row of the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={int(batch_id)}")


def current(spark: SparkSession, folder: str, keys: list) -> DataFrame:
    """Latest row per key across all written batches."""
    log = spark.read.parquet(folder)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch")
