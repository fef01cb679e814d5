"""Incremental label maintenance: recompute only the stays touched by new events and
merge them into a stored label table by (stay_id, horizon_hours).

The table is cut into buckets by stay.  A batch writes anew only the buckets it touches,
into a folder of its own, and then a marker that says which buckets it wrote; readers take
each bucket from the newest marked batch.  So a batch that stopped half-way is never seen,
a merged batch is not merged again, and a restart goes on after the last merged batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ICU_PRESET, Study
from ..operators import outcomes

KEYS = ["stay_id", "horizon_hours"]
MARKERS = "batch int, bucket int, folder string"

#: Buckets of a label table; fixed for its life.  Raise it so that a bucket stays a small file.
BUCKETS = 64


def recompute_labels(cohort: DataFrame, touched: DataFrame, admissions: DataFrame, inputs: DataFrame,
                     procedures: DataFrame, items: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Labels of the touched cohort stays from all event rows seen so far."""
    stays = cohort.join(touched.select("stay_id").distinct(), "stay_id", "left_semi")
    first = outcomes.first_outcome_times(stays, admissions, inputs, procedures, items, study)
    return outcomes.horizon_labels(stays, first, study)


def markers(spark: SparkSession, table: str) -> DataFrame:
    """One row per merged batch and bucket it wrote; a batch without changes has a NULL bucket."""
    try:
        return spark.read.schema(MARKERS).parquet(f"{table}/_merged")
    except Exception as err:  # no batch merged yet
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], MARKERS)
        raise


def merged_batches(spark: SparkSession, table: str) -> list:
    """Batch ids already merged into the table (ascending)."""
    return sorted(r["batch"] for r in markers(spark, table).select("batch").distinct().collect())


def current_rows(spark: SparkSession, table: str, buckets: list | None = None) -> DataFrame | None:
    """The table's rows, or those of some buckets; None where nothing is stored."""
    found = markers(spark, table).filter(F.col("bucket").isNotNull())
    if buckets is not None:
        found = found.filter(F.col("bucket").isin(buckets))
    newest = found.groupBy("bucket").agg(F.max_by("folder", "batch").alias("folder")).collect()
    paths = [f"{table}/{r['folder']}/bucket={r['bucket']}" for r in newest]
    return spark.read.parquet(*paths) if paths else None


def merge_batch(spark: SparkSession, table: str, batch_id: int, updates: DataFrame, keys: list = KEYS,
                buckets: int = BUCKETS) -> None:
    """Replaces the rows of the keys in ``updates`` and adds the new ones, unless the batch is merged."""
    if batch_id in merged_batches(spark, table):
        return
    updates = updates.persist()
    bucket = F.pmod(F.hash(keys[0]), F.lit(buckets))
    touched = [r["bucket"] for r in updates.select(bucket.alias("bucket")).distinct().collect()]
    folder = f"batch-{batch_id}-{uuid.uuid4().hex[:8]}"
    if touched:
        before = current_rows(spark, table, touched)
        rows = updates
        if before is not None:
            rows = before.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{table}/{folder}")
    written = [(batch_id, b, folder) for b in touched] or [(batch_id, None, folder)]
    spark.createDataFrame(written, MARKERS).coalesce(1).write.mode("append").parquet(f"{table}/_merged")
    updates.unpersist()


def merge_new_batches(spark: SparkSession, table: str, batches: dict[int, Callable[[], DataFrame]]) -> list:
    """Merges the batches after the last merged one, in order; returns their ids.

    ``batches`` maps a batch id to a function that gives its updated rows.
    """
    last = max(merged_batches(spark, table), default=0)
    todo = sorted(b for b in batches if b > last)
    for batch_id in todo:
        merge_batch(spark, table, batch_id, batches[batch_id]())
    return todo
