"""Stored intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.stage import run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Cuts lineage, so a lost executor costs a reread instead of a recomputation, and
    lets several later steps use one result.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
