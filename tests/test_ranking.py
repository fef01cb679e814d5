"""Ranks, splits and quantiles on inputs far larger than the sample that sets the cut points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardsignal.operators import prepare, ranking

ROWS = 200_000


@pytest.fixture(scope="module")
def scored(spark):
    """Rows with an id, a label of one third positives and a score with ties, over 8 partitions."""
    df = spark.range(0, ROWS, 1, 8).select(
        F.col("id").alias("stay_id"),
        (F.xxhash64("id") % 3 == 0).cast("int").alias("label"),
        (F.pmod(F.xxhash64("id", F.lit(7)), F.lit(5000)) / 5000.0).alias("score"),
        F.concat(F.lit("unit "), F.col("id") % 3).alias("unit"),
    )
    return df


def test_positions_match_a_plain_sort(spark, scored):
    got = ranking.positions(scored, [], ["score", "stay_id"]).toPandas()
    want = got.sort_values(["score", "stay_id"])["position"].to_numpy()
    assert (want == np.arange(1, ROWS + 1)).all()


def test_positions_keep_null_groups_and_null_keys(spark):
    df = spark.range(1000).select("id", F.when(F.col("id") % 2 == 0, F.lit("a")).alias("g"),
                                  F.when(F.col("id") % 5 != 0, F.col("id")).alias("v"))
    got = ranking.positions(df, ["g"], ["v", "id"], partitions=7).toPandas()
    assert len(got) == 1000
    for _, part in got.groupby("g", dropna=False):
        part = part.sort_values(["v", "id"], na_position="first")
        assert part["position"].tolist() == list(range(1, len(part) + 1))


def test_split_parts_evaluated_apart_share_no_row_and_lose_none(spark, scored):
    split = prepare.stratified_split(scored, "label", "stay_id")
    test = {r[0] for r in split.filter("split = 'test'").select("stay_id").collect()}
    train = {r[0] for r in split.filter("split = 'train'").select("stay_id").collect()}
    assert len(test) == ROWS // 5
    assert not test & train and len(test | train) == ROWS
