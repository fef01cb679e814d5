"""Time-stamped readings: decoding, plausibility filtering, the observation window and
per-stay summaries.

Readings are long ``(key, itemid, charttime, valuenum)`` rows.  Item codes, names and
plausible ranges come from the study as literal maps, so decoding and range checks
are plain column expressions fused into the scan stage (the item filter reaches the
Parquet reader as a pushed ``IN`` predicate); no join against a dictionary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ICU_PRESET, STATISTICS, Study
from ..functions.time import add_hours, hours_between, whole_hours_between

READING_COLUMNS = ["source", "key_id", "itemid", "charttime", "valuenum", "feature_name"]


def _map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def item_names(items) -> Column:
    """Literal map itemid → feature name."""
    return _map([(i, n) for i, n, _, _ in items])


def range_bounds(study: Study = ICU_PRESET) -> tuple[Column, Column]:
    """Literal maps feature name → inclusive low / high plausible bound."""
    items = study.vital_items + study.lab_items
    return _map([(n, lo) for _, n, lo, _ in items]), _map([(n, hi) for _, n, _, hi in items])


def feature_readings(readings: DataFrame, items, key: str) -> DataFrame:
    """Rows of the listed items with a numeric value, named by feature."""
    ids = [i for i, _, _, _ in items]
    return readings.filter(F.col("itemid").isin(ids) & F.col("valuenum").isNotNull()).select(
        F.col(key),
        "itemid",
        "charttime",
        "valuenum",
        item_names(items)[F.col("itemid")].alias("feature_name"),
    )


def decode_items(chart: DataFrame, labs: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Vital and lab readings of the feature items, tagged by source.

    ``key_id`` is ``stay_id`` for vitals and ``hadm_id`` for labs; labs without an
    admission are dropped.  Repeated rows are kept.
    """
    vit = feature_readings(chart, study.vital_items, "stay_id").select(
        F.lit("vital").alias("source"), F.col("stay_id").alias("key_id"), "itemid", "charttime", "valuenum",
        "feature_name",
    )
    lab = (
        feature_readings(labs, study.lab_items, "hadm_id")
        .filter(F.col("hadm_id").isNotNull())
        .select(
            F.lit("lab").alias("source"), F.col("hadm_id").alias("key_id"), "itemid", "charttime", "valuenum",
            "feature_name",
        )
    )
    return vit.unionByName(lab)


def plausible(study: Study = ICU_PRESET, name: str = "feature_name", value: str = "valuenum") -> Column:
    """True when the value lies inside its feature's inclusive range (features
    without a range are always plausible)."""
    lo, hi = range_bounds(study)
    low, high = lo[F.col(name)], hi[F.col(name)]
    return (low.isNull() | (F.col(value) >= low)) & (high.isNull() | (F.col(value) <= high))


def drop_implausible(readings: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Drop (never clamp) values outside their feature's inclusive range."""
    return readings.filter(plausible(study))


def implausible_drop_report(readings: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Per feature: decoded rows, rows dropped as implausible (below / above) and the rate.

    Every feature of the study gets a row, also one without readings.
    """
    lo, hi = range_bounds(study)
    below = F.col("valuenum") < lo[F.col("feature_name")]
    above = F.col("valuenum") > hi[F.col("feature_name")]
    counts = readings.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(below | above).alias("n_dropped"),
        F.count_if(below).alias("n_below"),
        F.count_if(above).alias("n_above"),
    )
    names = readings.sparkSession.createDataFrame(
        [(n,) for n in study.feature_names], "feature_name string"
    )
    out = names.join(counts, "feature_name", "left").select(
        "feature_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_total", "n_dropped", "n_below", "n_above")],
    )
    return out.withColumn("drop_rate", F.try_divide(F.col("n_dropped").cast("double"), F.col("n_total")))


def in_observation_window(time_col: str, study: Study = ICU_PRESET) -> Column:
    """``intime <= t <= intime + observation`` (both ends closed)."""
    t = F.col(time_col)
    return (t >= F.col("intime")) & (t <= add_hours("intime", study.observation_hours))


def window_vitals(chart: DataFrame, cohort: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Vital readings of cohort stays charted within the observation window.

    An equi-join on ``stay_id`` with the window bound as a residual condition, so
    it plans as an ordinary hash / sort-merge join (AQE splits a skewed stay).
    """
    vit = feature_readings(chart, study.vital_items, "stay_id")
    stays = cohort.select("stay_id", "intime")
    return vit.join(stays, "stay_id").filter(in_observation_window("charttime", study)).select(
        "stay_id", "itemid", "charttime", "valuenum", "feature_name"
    )


def window_labs(labs: DataFrame, cohort: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Lab readings joined through the admission key, windowed on the stay's intime,
    carrying the cohort ``stay_id``."""
    lab = feature_readings(labs, study.lab_items, "hadm_id").filter(F.col("hadm_id").isNotNull())
    stays = cohort.select("hadm_id", "stay_id", "intime")
    return lab.join(stays, "hadm_id").filter(in_observation_window("charttime", study)).select(
        "stay_id", "hadm_id", "itemid", "charttime", "valuenum", "feature_name"
    )


def window_readings(chart: DataFrame, labs: DataFrame, cohort: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Vital and lab window readings as one long ``(stay_id, feature_name, charttime, valuenum)`` table."""
    cols = ["stay_id", "feature_name", "charttime", "valuenum"]
    return window_vitals(chart, cohort, study).select(cols).unionByName(window_labs(labs, cohort, study).select(cols))


def _last_value(cond: Column | None = None) -> Column:
    """Value at the latest charttime, ties broken by the highest value."""
    point = F.struct("charttime", "valuenum")
    if cond is not None:
        point = F.when(cond, point)
    return F.max(point)["valuenum"]


def reading_stats(readings: DataFrame) -> DataFrame:
    """mean, min, max, count and last value per (stay, feature).

    ``last`` is ``max(struct(charttime, value))``, so the whole summary is one
    map-side-combined aggregate; no sort and no window.
    """
    return readings.groupBy("stay_id", "feature_name").agg(
        F.avg("valuenum").alias("mean"),
        F.min("valuenum").alias("min"),
        F.max("valuenum").alias("max"),
        F.count("valuenum").alias("count"),
        _last_value().alias("last"),
    )


def latest_reading(readings: DataFrame) -> DataFrame:
    """Latest charttime and the highest value charted at it, per (stay, feature)."""
    last = F.max(F.struct("charttime", "valuenum"))
    return readings.groupBy("stay_id", "feature_name").agg(last.alias("p")).select(
        "stay_id", "feature_name", F.col("p.charttime").alias("last_time"), F.col("p.valuenum").alias("last_value")
    )


def hourly_sequences(readings: DataFrame, cohort: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """``(stay_id, hour, feature_name, n_readings, value, hours_since)`` for every cohort stay,
    hour of the observation window and feature.

    ``value`` is the latest reading so far (at one charttime the highest) and ``hours_since``
    its age at the end of the hour; a reading at the window's end belongs to the last hour.
    One aggregate per (stay, feature) holds all hours, so the hours need no window or sort.
    """
    hours = range(study.observation_hours)
    hour = F.least(whole_hours_between("intime", "charttime"), F.lit(study.observation_hours - 1))
    timed = readings.join(cohort.select("stay_id", "intime"), "stay_id").withColumn("_hour", hour)
    point = F.struct("charttime", "valuenum")
    seen = timed.groupBy("stay_id", "feature_name").agg(
        *[F.count_if(F.col("_hour") == h).alias(f"_n{h}") for h in hours],
        *[F.max(F.when(F.col("_hour") <= h, point)).alias(f"_last{h}") for h in hours],
    )
    names = F.explode(F.array(*[F.lit(n) for n in study.feature_names])).alias("feature_name")
    steps = F.array(*[
        F.struct(
            F.lit(h).alias("hour"),
            F.coalesce(F.col(f"_n{h}"), F.lit(0).cast("bigint")).alias("n_readings"),
            F.col(f"_last{h}.valuenum").alias("value"),
            hours_between(f"_last{h}.charttime", add_hours("intime", h + 1)).alias("hours_since"),
        )
        for h in hours
    ])
    grid = cohort.select("stay_id", "intime", names).join(seen, ["stay_id", "feature_name"], "left")
    return grid.select("stay_id", "feature_name", F.explode(steps).alias("s")).select(
        "stay_id", "s.hour", "feature_name", "s.n_readings", "s.value", "s.hours_since"
    )


def wide_features(readings: DataFrame, names: list, statistics=STATISTICS) -> DataFrame:
    """Long readings → one row per stay with ``<feature>_<stat>`` columns.

    Rows are dealt by stay first, so both steps, one summary per feature and its pivot,
    run where the rows lie: a reading meets the statistics of its own feature only.
    Columns are statistic-major: all means, then all minima, ...  A feature never
    measured is NULL in all five columns, its count included.
    """
    summaries = {
        "mean": F.avg("valuenum"),
        "min": F.min("valuenum"),
        "max": F.max("valuenum"),
        "count": F.count(F.lit(1)),
        "last": _last_value(),
    }
    of_feature = F.struct(*[F.col(s) for s in statistics])
    found = readings.repartition("stay_id").groupBy("stay_id", "feature_name").agg(*[summaries[s].alias(s) for s in statistics])
    # One entry per feature of the study.
    by_name = found.groupBy("stay_id").agg(F.map_from_entries(F.collect_list(F.struct("feature_name", of_feature))).alias("_found"))
    return by_name.select("stay_id", *[F.col("_found")[n][s].alias(f"{n}_{s}") for s in statistics for n in names])


def offset_profile(readings: DataFrame, cohort: DataFrame, key: str, study: Study = ICU_PRESET) -> DataFrame:
    """Earliest and latest offset (hours from intime), rows outside the window and
    rows without a cohort stay, for staged window readings."""
    stays = cohort.select(key, F.col("intime").alias("_intime"), F.lit(True).alias("_mapped"))
    joined = readings.join(stays, key, "left")
    off = hours_between("_intime", "charttime")
    return joined.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(off).alias("min_offset_h"),
        F.max(off).alias("max_offset_h"),
        F.count_if((off < 0) | (off > study.observation_hours)).alias("n_outside"),
        F.count_if(F.col("_mapped").isNull()).alias("n_unmapped"),
    )
