"""Approximate summaries with bounded error: reading quantiles and distinct counts.

Both are single aggregates with mergeable sketches (a quantile summary and
HyperLogLog++), so they combine map-side and never gather a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ICU_PRESET, Study
from ..operators import readings
from .context import study_data

# Quantile-summary accuracy: rank error at most n / accuracy (0.01 n needs ≥ 100).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (5% allowed; 1% used).
DISTINCT_RSD = 0.01


def approx_reading_quantiles_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Quartiles and 90th percentile of every vital item's plausible values over all
    charted readings (no window), with the exact count."""
    d = study_data(spark, root, study)
    chart = d.table("chartevents", ["stay_id", "itemid", "charttime", "valuenum"])
    vit = readings.drop_implausible(readings.feature_readings(chart, study.vital_items, "stay_id"), study)
    q = F.percentile_approx("valuenum", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return vit.groupBy("feature_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "feature_name", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))]
    )


def approx_distinct_subjects_per_unit_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Exact stays and approximately distinct subjects per first care unit (NULL is one group)."""
    stays = study_data(spark, root, study).stays
    return stays.groupBy("first_careunit").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.approx_count_distinct("subject_id", DISTINCT_RSD).alias("subjects"),
    )
