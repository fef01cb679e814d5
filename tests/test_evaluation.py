"""Split, fill, ranking, metric, calibration and attribution checks against brute force."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from wardsignal.operators import calibration, metrics, prepare, ranking
from wardsignal.operators.trees import TreeEnsemble


def test_largest_remainder_on_large_cohorts():
    # 46,982 rows with 16,156 positives → 9,397 test rows with 3,231 positives.
    quota = prepare.largest_remainder({1: 16156, 0: 30826}, math.ceil(0.2 * 46982))
    assert quota == {1: 3231, 0: 6166}
    quota = prepare.largest_remainder({1: 17582, 0: 16309}, math.ceil(0.2 * 33891))
    assert quota[1] == 3517 and sum(quota.values()) == 6779


def test_stratified_split_is_exact_and_partition_independent(spark):
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "stay_id long, target int")
    a = {r["stay_id"]: r["split"] for r in prepare.stratified_split(df.repartition(3), "target", "stay_id").collect()}
    b = {r["stay_id"]: r["split"] for r in prepare.stratified_split(df.repartition(7), "target", "stay_id").collect()}
    assert a == b
    test = [s for s, p in a.items() if p == "test"]
    assert len(test) == 200
    assert sum(1 for s in test if s % 3 == 0) == round(200 * 333 / 1000)


def test_folds_are_balanced_within_class(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(103)], "stay_id long, target int")
    folds = prepare.stratified_folds(df, "target", "stay_id", 5).groupBy("target", "fold").count().collect()
    for t in (0, 1):
        sizes = [r["count"] for r in folds if r["target"] == t]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_positions_match_a_sorted_numbering(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), rnd.random(), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v double, k long")
    got = {r["k"]: r["position"] for r in ranking.positions(df, ["g"], ["v", "k"], partitions=5).collect()}
    for g in "ab":
        ordered = sorted((v, k) for gg, v, k in rows if gg == g)
        for pos, (_, k) in enumerate(ordered, start=1):
            assert got[k] == pos


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    rows = [("x", float(rnd.randint(0, 50))) for _ in range(101)] + [("y", float(v)) for v in (1, 2, 3, 4)] + [("y", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.5, 0.9]
    got = {(r["g"], r["prob"]): r["quantile"] for r in ranking.exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("x", "y"):
        vals = [v for gg, v in rows if gg == g and v is not None]
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.percentile(vals, 100 * p)))
    assert got[("y", 0.5)] == 2.5


def test_fill_values_use_train_median_and_zero_for_counts(spark):
    train = spark.createDataFrame([(1.0, None, None), (2.0, None, 1.0), (3.0, None, None), (4.0, None, None), (None, None, None)],
                                  "a double, b double, c_count double")
    fills = prepare.collect_values(prepare.fit_fill_values(train, ["a", "b", "c_count"]))
    assert fills == {"a": 2.5, "b": 0.0, "c_count": 0.0}
    test = spark.createDataFrame([(None, None, None), (100.0, 1.0, None)], "a double, b double, c_count double")
    out = prepare.apply_fill(test, ["a", "b", "c_count"], fills).collect()
    assert out[0]["a"] == 2.5 and out[0]["a_missing"] == 1.0 and "c_count_missing" not in out[0].asDict()
    assert out[1]["a"] == 100.0 and out[1]["a_missing"] == 0.0


WORKED = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


def test_threshold_auc_and_average_precision_worked_example(spark):
    df = spark.createDataFrame(WORKED, "label int, score double")
    t = metrics.threshold_metrics(df, "label", "score", 0.5).first()
    assert (t["accuracy"], t["precision"], t["recall"]) == (0.75, 1.0, 0.5)
    assert metrics.roc_auc(df, "label", "score").first()["roc_auc"] == pytest.approx(0.75)
    assert metrics.average_precision(df, "label", "score").first()["pr_auc"] == pytest.approx(0.8333333333)


def test_curve_metrics_with_ties_match_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 1), rnd.choice([0.1, 0.2, 0.2, 0.5, 0.7, 0.9])) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df, "label", "score").first()["roc_auc"] == pytest.approx(want)
    ap = 0.0
    for t in sorted({s for _, s in rows}, reverse=True):
        tp = sum(1 for y, s in rows if s >= t and y == 1)
        fp = sum(1 for y, s in rows if s >= t and y == 0)
        d_recall = sum(1 for y, s in rows if s == t and y == 1) / len(pos)
        ap += d_recall * tp / (tp + fp)
    assert metrics.average_precision(df, "label", "score").first()["pr_auc"] == pytest.approx(ap)
    curve = metrics.roc_curve(df, "label", "score").collect()
    assert curve[0]["threshold"] is None or any(r["threshold"] is None for r in curve)
    pts = sorted((r["fpr"], r["tpr"]) for r in curve)
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)


def test_reliability_bins_count_edges_strictly_below(spark):
    df = spark.createDataFrame([(i % 2, float(i)) for i in range(20)], "label int, score double")
    out = metrics.reliability_curve(df, "label", "score").collect()
    assert sum(r["n_rows"] for r in out) == 20
    assert sorted(r["bin"] for r in out) == list(range(10))


def test_isotonic_fit_interpolates_and_clamps(spark):
    df = spark.createDataFrame(WORKED, "label int, score double")
    model = calibration.fit_isotonic(df, "score", "label")
    probe = spark.createDataFrame([(-1.0,), (0.35,), (0.4,), (0.6,), (9.0,)], "score double")
    got = [r["calibrated"] for r in calibration.apply_isotonic(model, probe, "score").orderBy("score").collect()]
    assert got == pytest.approx([0.0, 0.5, 0.5, 0.75, 1.0])


def _one_tree(left, right, feature, threshold, value, cover):
    nodes = pd.DataFrame({"tree": 1, "node": range(len(left)), "left_node": left, "right_node": right, "input": feature,
                          "threshold": threshold, "value": value, "hessian": cover})
    return TreeEnsemble("boosted", nodes)


def _and_tree():
    # x0 < 0.5 → leaf 0 (cover 50); else x1 < 0.5 → leaf 0 (cover 25), else leaf 1 (cover 25).
    return _one_tree(
        left=np.array([1, -1, 3, -1, -1]), right=np.array([2, -1, 4, -1, -1]),
        feature=np.array([0, 0, 1, 0, 0]), threshold=np.array([0.5, 0, 0.5, 0, 0]),
        value=np.array([0.0, 0.0, 0.0, 0.0, 1.0]), cover=np.array([100.0, 50.0, 50.0, 25.0, 25.0]),
    )


def _random_tree(rnd, depth, n_features):
    left, right, feat, thr, val, cover = [], [], [], [], [], []

    def grow(d, c):
        i = len(left)
        for lst, v in ((left, -1), (right, -1), (feat, 0), (thr, 0.0), (val, 0.0), (cover, c)):
            lst.append(v)
        if d == depth or rnd.random() < 0.2:
            val[i] = rnd.uniform(-1, 1)
            return i
        feat[i] = rnd.randrange(n_features)
        thr[i] = rnd.random()
        share = rnd.uniform(0.2, 0.8)
        left[i] = grow(d + 1, c * share)
        right[i] = grow(d + 1, c * (1 - share))
        return i

    grow(0, 100.0)
    return _one_tree(*(np.array(a) for a in (left, right, feat, thr, val, cover)))


def _conditional(tree, x, known):
    def walk(node):
        if tree.left[node] < 0:
            return tree.value[node]
        f = tree.input[node]
        if f in known:
            return walk(tree.left[node] if x[f] < tree.threshold[node] else tree.right[node])
        lc, rc = tree.left[node], tree.right[node]
        return (tree.cover[lc] * walk(lc) + tree.cover[rc] * walk(rc)) / tree.cover[node]
    return walk(0)
