"""Label merges by bucket and the streaming upsert log."""

import pytest

from wardsignal.streaming import incremental, tables

SCHEMA = "stay_id long, horizon_hours int, deteriorated_composite int, eligible int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_replaces_changed_keys_once(spark, tmp_path):
    table = str(tmp_path / "labels")
    first = spark.createDataFrame([(1, 24, 0, 1), (2, 24, 0, 0), (3, 24, 1, 1), (3, 36, 1, 1)], SCHEMA)
    incremental.merge_batch(spark, table, 1, first)
    incremental.merge_batch(spark, table, 2, spark.createDataFrame([(2, 24, 1, 1), (4, 24, 0, 1)], SCHEMA))
    merged = [(1, 24, 0, 1), (2, 24, 1, 1), (3, 24, 1, 1), (3, 36, 1, 1), (4, 24, 0, 1)]
    assert _rows(incremental.current_rows(spark, table)) == merged
    incremental.merge_batch(spark, table, 2, spark.createDataFrame([(2, 24, 0, 0)], SCHEMA))
    assert _rows(incremental.current_rows(spark, table)) == merged
    incremental.merge_batch(spark, table, 3, spark.createDataFrame([], SCHEMA))
    assert incremental.merged_batches(spark, table) == [1, 2, 3]
    assert _rows(incremental.current_rows(spark, table)) == merged


def test_merge_writes_only_touched_buckets(spark, tmp_path):
    table = str(tmp_path / "labels")
    incremental.merge_batch(spark, table, 1, spark.createDataFrame([(i, 24, 0, 1) for i in range(200)], SCHEMA))
    incremental.merge_batch(spark, table, 2, spark.createDataFrame([(7, 24, 1, 1)], SCHEMA))
    written = incremental.markers(spark, table).groupBy("batch").count().collect()
    assert {r["batch"]: r["count"] for r in written}[2] == 1


def test_restart_goes_on_after_the_last_merged_batch(spark, tmp_path):
    table = str(tmp_path / "labels")
    rows = lambda value: (lambda: spark.createDataFrame([(1, 24, value, 1)], SCHEMA))

    def stopped():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        incremental.merge_new_batches(spark, table, {1: rows(0), 2: stopped})
    assert incremental.merge_new_batches(spark, table, {1: stopped, 2: rows(1)}) == [2]
    assert _rows(incremental.current_rows(spark, table)) == [(1, 24, 1, 1)]


def test_upsert_log_keeps_latest_row_per_key(spark, tmp_path):
    log = str(tmp_path / "log")
    tables.write_batch(spark.createDataFrame([(1, 5.0), (2, 7.0)], "stay_id long, v double"), log, 0)
    tables.write_batch(spark.createDataFrame([(2, 9.0)], "stay_id long, v double"), log, 1)
    tables.write_batch(spark.createDataFrame([(2, 9.0)], "stay_id long, v double"), log, 1)
    assert _rows(tables.current(spark, log, ["stay_id"])) == [(1, 5.0), (2, 9.0)]
