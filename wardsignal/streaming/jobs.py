"""Streaming versions of the window features, first outcomes and risk alerts.

Each takes a streaming DataFrame of arriving event rows and static tables, keeps
per-stay state in Spark's state store (checkpointed in the given folder, so a
restarted query resumes from its last committed batch) and writes updated state
rows through ``foreachBatch`` into an upsert log.  No watermark drops rows: a
reading counts however late it arrives, because the state is one row per cohort
stay and feature (bounded by the cohort), not per event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ICU_PRESET, Study
from ..functions.time import add_hours
from ..operators import outcomes, readings
from . import tables


def window_feature_updates(chart_stream: DataFrame, cohort: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Running mean / min / max / count / last of plausible window vitals per (stay, feature)."""
    vit = readings.feature_readings(chart_stream, study.vital_items, "stay_id")
    stays = cohort.select("stay_id", "intime")
    win = vit.join(stays, "stay_id").filter(readings.in_observation_window("charttime", study))
    return readings.reading_stats(readings.drop_implausible(win, study))


def first_outcome_updates(inputs_stream: DataFrame, procedures_stream: DataFrame, cohort: DataFrame,
                          items: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Running first vasopressor / ventilation start per (stay, kind) in the widest window."""
    events = outcomes.outcome_event_rows(inputs_stream, procedures_stream, items, study)
    stays = cohort.select("stay_id", "intime", "outtime")
    start = add_hours("intime", study.observation_hours)
    end = add_hours("intime", study.observation_hours + study.max_horizon)
    t = F.col("starttime")
    inwin = events.join(stays, "stay_id").filter((t > start) & (t <= end) & (t <= F.col("outtime")))
    return inwin.groupBy("stay_id", "kind").agg(F.min("starttime").alias("first_time"))


def expand_horizons(first: DataFrame, cohort: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """``(stay_id, horizon_hours, kind, event_time)`` from first times in the widest window."""
    rows = first.join(cohort.select("stay_id", "intime"), "stay_id").withColumn(
        "horizon_hours", F.explode(F.array(*[F.lit(int(h)) for h in sorted(study.horizons)]))
    )
    end = F.col("intime") + F.make_dt_interval(F.lit(0), F.lit(study.observation_hours) + F.col("horizon_hours"))
    return rows.filter(F.col("first_time") <= end).select(
        "stay_id", "horizon_hours", "kind", F.col("first_time").alias("event_time")
    )


def heart_rate_alert_updates(chart_stream: DataFrame, cohort: DataFrame, study: Study = ICU_PRESET,
                             alert_value: float = 100.0) -> DataFrame:
    """Per cohort stay: running maximum plausible window heart rate and the earliest
    charttime of a reading at or above ``alert_value``."""
    hr = [i for i in study.vital_items if i[1] == "heart_rate"]
    vit = readings.feature_readings(chart_stream, hr, "stay_id")
    win = vit.join(cohort.select("stay_id", "intime"), "stay_id").filter(readings.in_observation_window("charttime", study))
    ok = readings.drop_implausible(win, study)
    return ok.groupBy("stay_id").agg(
        F.max("valuenum").alias("max_value"),
        F.min(F.when(F.col("valuenum") >= alert_value, F.col("charttime"))).alias("first_alert_charttime"),
    )


def run_to_log(updates: DataFrame, log_folder: str, checkpoint: str, on_batch=None, available_now: bool = True):
    """Start ``updates`` in update mode, writing each micro-batch into the upsert log.

    ``on_batch(df, batch_id)`` runs after the log write (for example to emit alerts).
    Returns the started query; with ``available_now`` it stops when the input is drained.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        tables.write_batch(df, log_folder, batch_id)
        if on_batch is not None:
            on_batch(df, batch_id)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def emit_alerts(alert_folder: str, threshold_value: float = 100.0):
    """``on_batch`` callback emitting one alert per stay: stays whose running maximum
    reached the threshold and that no earlier batch alerted.  A replayed batch
    rewrites only its own folder and compares with earlier batches, so it emits
    the same alerts again, never new duplicates."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        hits = df.filter(F.col("max_value") >= threshold_value).select(
            "stay_id", "first_alert_charttime", F.lit(int(batch_id)).alias("alert_batch")
        )
        try:
            earlier = spark.read.parquet(alert_folder).filter(F.col("batch") < batch_id).select("stay_id")
            hits = hits.join(earlier, "stay_id", "left_anti")
        except Exception as err:  # no alert written yet
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        tables.write_batch(hits, alert_folder, batch_id)

    return on_batch
