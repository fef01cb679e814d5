"""Model fits against plain numpy versions, planted signals, attributions and saved bundles."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardsignal.operators import logistic, models, trees

BOOSTED = {"n_trees": 6, "max_depth": 3, "rate": 0.3, "subsample": 1.0}
FOREST = {"n_trees": 5, "max_depth": 3, "min_leaf": 1}


def _frame(spark, x, y, fold=None):
    rows = [(i, [float(v) for v in x[i]], float(y[i]), None if fold is None else int(fold[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "stay_id long, x array<double>, label double, fold int").repartition(3)


def _planted(n, k, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, k)).round(1)
    return x, (x[:, 0] + 0.5 * x[:, 1] + 0.3 * rng.normal(size=n) > 0).astype(float)


def _probabilities(model, df):
    return {r["stay_id"]: r["p"] for r in df.select("stay_id", model.probability(F.col("x")).alias("p")).collect()}


def _newton(x, y, w, c):
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.diag([1.0] * d + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = c * xa.T @ (w * (p - y)) + reg @ beta
        hess = c * (xa * (w * p * (1 - p))[:, None]).T @ xa + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_the_penalised_objective(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = (x @ np.array([1.0, -2.0, 0.0]) + rng.normal(size=200) > 0.5).astype(float)
    weights = (len(y) / (2 * (len(y) - y.sum())), len(y) / (2 * y.sum()))
    w = np.where(y == 1, weights[1], weights[0])
    steep = [0.1, 1.0, 1000.0]
    for c, m in zip(steep, logistic.fit(_frame(spark, x, y), [logistic.Penalty(c, weights) for c in steep])):
        assert np.append(m.coefficients, m.intercept) == pytest.approx(_newton(x, y, w, c), abs=1e-6)


def test_logistic_converges_in_few_jobs_on_separable_rows(spark, monkeypatch):
    x, y = _planted(60, 8, 4)
    y = (x[:, 0] > 0).astype(float)
    monkeypatch.setattr(logistic, "MOST_STEPS", 15)
    model = logistic.fit(_frame(spark, x, y), [logistic.Penalty(10.0)])[0]
    xa, beta = np.hstack([x, np.ones((60, 1))]), np.append(model.coefficients, model.intercept)
    gradient = 10 * xa.T @ (1 / (1 + np.exp(-xa @ beta)) - y) + np.append(model.coefficients, 0)
    assert np.abs(gradient).max() < 1e-6


def _plain_boosting(x, y, n_trees, depth, rate, weights):
    """Boosting that tries every value of every input, by recursion: the margins and the split gains."""
    margin, w, gains = np.zeros(len(y)), np.where(y == 1, weights[1], weights[0]), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = w * (p - y), w * p * (1 - p)
        score = lambda rows: g[rows].sum() ** 2 / (h[rows].sum() + 1)

        def grow(rows, left):
            best = (1e-9, None, None)
            for j, cut in itertools.product(range(x.shape[1]), np.unique(x)) if left else ():
                a, b = rows[x[rows, j] < cut], rows[x[rows, j] >= cut]
                if len(a) and len(b) and min(h[a].sum(), h[b].sum()) >= 1:
                    gain = score(a) + score(b) - score(rows)
                    if gain > best[0] + 1e-9:
                        best = (gain, a, b)
            if best[1] is None:
                margin[rows] -= rate * g[rows].sum() / (h[rows].sum() + 1)
                return
            gains.append(best[0])
            grow(best[1], left - 1)
            grow(best[2], left - 1)

        grow(np.arange(len(y)), depth)
    return margin, gains


def test_boosted_trees_equal_a_plain_version(spark):
    x, y = _planted(60, 3, 1)
    df, weights = _frame(spark, x, y), (1.0, 1.5)
    model = models.fit(df, "boosted", BOOSTED, weights)
    margin, gains = _plain_boosting(x, y, 6, 3, 0.3, weights)
    got = _probabilities(model, df)
    assert [got[i] for i in range(60)] == pytest.approx(1 / (1 + np.exp(-margin)), abs=1e-7)
    assert sorted(model.nodes["gain"].dropna()) == pytest.approx(sorted(gains), abs=1e-6)


@pytest.mark.parametrize("family, setting", [
    ("boosted", {"n_trees": 4, "max_depth": 2, "rate": 0.3, "subsample": 0.7}),
    ("forest", {"n_trees": 3, "max_depth": None, "min_leaf": 2}),
])
def test_large_tables_grow_the_same_trees(spark, monkeypatch, family, setting):
    x, y = _planted(90, 4, 5)
    df = _frame(spark, x, y, np.arange(90) % 2)
    recipes = [models.recipe(family, setting, (1.0, 1.3), 7, fold) for fold in (0, 1)]
    held = lambda: sorted(map(tuple, trees.held_out_scores(df, recipes).collect()))
    copied, scores = models.fit(df, family, setting, (1.0, 1.3), 7).nodes, held()
    monkeypatch.setattr(trees, "LOCAL_BYTES", 0)
    monkeypatch.setattr(trees, "REFRESH_LEVELS", 3)
    spread = models.fit(df, family, setting, (1.0, 1.3), 7).nodes
    assert len(spread) == len(copied) and len(scores) == 90
    for c in copied.columns:
        assert spread[c].astype(float).to_numpy() == pytest.approx(copied[c].astype(float).to_numpy(), nan_ok=True)
    assert np.array(held()) == pytest.approx(np.array(scores))


def test_forest_and_boosted_recover_a_planted_signal(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 2))
    df = _frame(spark, x, x[:, 0] > 0)
    for family, setting in (("forest", {"n_trees": 20, "max_depth": 3, "min_leaf": 1}),
                            ("boosted", {"n_trees": 10, "max_depth": 2, "rate": 0.3, "subsample": 1.0})):
        scored = models.score(models.fit(df, family, setting), df, ["stay_id"])
        assert scored.select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0] > 0.9


def test_trees_without_a_depth_limit_end_at_pure_leaves(spark):
    # Made so that a tree has to take one row off after another.
    x = np.arange(60.0)[:, None]
    df = _frame(spark, x, np.arange(60) % 2)
    model = models.fit(df, "forest", {"n_trees": 2, "max_depth": None, "min_leaf": 1})
    leaves = model.nodes["value"].dropna()
    assert set(leaves.round(12)) == {0.0, 1.0} and len(leaves) > 30


@pytest.mark.parametrize("family, setting", [("logistic", {"C": 1.0}), ("boosted", BOOSTED), ("forest", FOREST)])
def test_bundle_round_trip(spark, tmp_path, family, setting):
    x, y = _planted(40, 3, 3)
    df = _frame(spark, x, y)
    model = models.fit(df, family, setting)
    prep = models.Preprocessing(["a", "b_count"], {"a": 1.5, "b_count": 0.0}, {"a": (0.5, 2.0)})
    folder = str(tmp_path / "bundle")
    models.save_bundle(folder, family, model, prep, {"first_careunit": ["A", "B"]}, spark)
    found, loaded, prep2, levels = models.load_bundle(spark, folder)
    assert found == family and levels == {"first_careunit": ["A", "B"]}
    assert prep2.columns == prep.columns and prep2.fills == prep.fills and prep2.scaling["a"] == (0.5, 2.0)
    assert _probabilities(loaded, df) == _probabilities(model, df)


def test_random_settings_are_distinct_grid_members():
    from wardsignal.config import BOOSTED_GRID, FOREST_GRID

    for grid in (FOREST_GRID, BOOSTED_GRID):
        picked = models.sample_settings(grid, 15, 42)
        assert len(picked) == 15
        assert len({models.setting_text(s) for s in picked}) == 15
        for s in picked:
            assert all(s[k] in grid[k] for k in grid)
        assert picked == models.sample_settings(grid, 15, 42)
    small = {"a": (1, 2)}
    assert len(models.sample_settings(small, 15, 42)) == 2


def test_cross_validation_refits_scaling_per_fold_and_resumes(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(120, 3)) * [1, 10, 100]
    y = (x[:, 0] + x[:, 1] / 10 > 0).astype(float)
    fold = np.arange(120) % 3
    df = _frame(spark, x, y, fold)
    for f, (mean, deviation) in logistic.fold_scales(df, [0, 1, 2]).items():
        assert mean == pytest.approx(x[fold != f].mean(axis=0)) and deviation == pytest.approx(x[fold != f].std(axis=0))

    search = lambda *cs: models.cross_validated_auc(df, "logistic", [{"C": c} for c in cs], 3, (1.0, 1.0), str(tmp_path))
    results = search(1.0, 0.01)
    assert [r[0] for r in results] == ['{"C": 1.0}', '{"C": 0.01}']
    areas = []
    for f in range(3):
        out = fold == f
        z = (x - x[~out].mean(axis=0)) / x[~out].std(axis=0)
        beta = _newton(z[~out], y[~out], np.ones((~out).sum()), 1.0)
        odds = z[out] @ beta[:-1]
        areas.append(np.mean([(a > b) + (a == b) / 2 for a in odds[y[out] == 1] for b in odds[y[out] == 0]]))
    assert results[0][1] == pytest.approx(np.mean(areas))

    def refuse(*args):
        raise AssertionError("a finished search was fitted again")

    monkeypatch.setattr(logistic, "fit", refuse)
    assert search(1.0, 0.01) == results
    with pytest.raises(AssertionError):
        search(1.0)


@pytest.mark.parametrize("setting", [{"max_depth": 4, "subsample": 0.85}, {"max_depth": None, "subsample": 1.0}])
def test_boosting_adds_up_only_the_smaller_of_two_new_nodes(monkeypatch, setting):
    x, y = _planted(400, 5, 8)
    x[:, 3:] = x[:, 3:] > 0.5
    bins = np.stack([np.searchsorted(np.unique(v)[1:][:62], v, side="right") for v in x.T], axis=1).astype(np.uint8)
    recipe = models.recipe("boosted", {"n_trees": 5, "rate": 0.3, **setting}, (1.0, 1.4))
    rows = lambda: trees.Rows(bins, y, np.arange(400).astype(np.uint64), recipe)
    added, sums = [], trees.Thresholds.sums
    monkeypatch.setattr(trees.Thresholds, "sums", lambda self, parts, *w: added.append(sum(map(len, parts))) or sums(self, parts, *w))
    grown = trees.grow_here(rows(), recipe)
    whole = [n for n in added if n > 200]
    assert len(whole) == 5 and max(n for n in added if n not in whole) <= 200

    # The same trees as from all sums of all nodes.
    plain, check = [], rows()
    for number in range(5):
        check.start(number)
        tree, nodes, depth = trees.Tree(), np.zeros(1, dtype=np.int64), 0
        while len(nodes) and depth != recipe.max_depth:
            every = recipe.inputs(number, depth, len(nodes), 5)
            nodes = tree.split(nodes, trees.best_splits(check.sums(tree, nodes, every), len(nodes), recipe))
            check.at, depth = tree.descend(bins, check.at), depth + 1
        check.finish(tree)
        plain.append(tree)
    for a, b in zip(grown, plain, strict=True):
        for name in ("left", "right", "input", "bin", *trees.SUMS):
            assert np.array_equal(getattr(a, name), getattr(b, name))


@pytest.mark.parametrize("min_leaf", [1, 4])
def test_forests_add_up_only_nodes_that_a_split_can_improve(monkeypatch, min_leaf):
    x, y = _planted(400, 6, 12)
    bins = np.stack([np.searchsorted(np.unique(v)[1:][:62], v, side="right") for v in x.T], axis=1).astype(np.uint8)
    recipe = models.recipe("forest", {"n_trees": 3, "max_depth": None, "min_leaf": min_leaf}, (1.0, 1.4))
    rows = lambda: trees.Rows(bins, y, np.arange(400).astype(np.uint64), recipe)

    # The same trees as from the sums of all nodes.
    plain, check = [], rows()
    for number in range(3):
        check.start(number)
        tree, nodes, depth = trees.Tree(), np.zeros(1, dtype=np.int64), 0
        while len(nodes):
            every = recipe.inputs(number, depth, len(nodes), 6)
            nodes = tree.split(nodes, trees.best_splits(check.sums(tree, nodes, every), len(nodes), recipe))
            check.at, depth = tree.descend(bins, check.at), depth + 1
        plain.append(tree)

    added, sums = [], trees.Rows.sums

    def noted(self, tree, nodes, inputs):
        for node in nodes:
            here = (self.at == node) & self.drawn
            added.append((len(set(self.label[here])), here.sum()))
        return sums(self, tree, nodes, inputs)

    monkeypatch.setattr(trees.Rows, "sums", noted)
    grown = trees.grow_here(rows(), recipe)
    assert len(added) > 3 and all(classes == 2 and n >= 2 * min_leaf for classes, n in added)
    for a, b in zip(grown, plain, strict=True):
        for name in ("left", "right", "input", "bin", *trees.SUMS):
            assert np.array_equal(getattr(a, name), getattr(b, name))


def test_small_and_large_trees_score_alike(monkeypatch):
    x, y = _planted(300, 4, 9)
    bins = np.stack([np.searchsorted(np.unique(v)[1:][:62], v, side="right") for v in x.T], axis=1).astype(np.uint8)
    recipe = models.recipe("boosted", {"n_trees": 8, "max_depth": 3, "rate": 0.3, "subsample": 1.0})
    grown = trees.grow_here(trees.Rows(bins, y, np.arange(300).astype(np.uint64), recipe), recipe)
    model = trees.TreeEnsemble("boosted", trees.node_table(grown, recipe, [np.unique(v)[1:][:62] for v in x.T]))
    monkeypatch.setattr(trees, "SCORED_ROWS", 70)
    at_all_nodes = model.output(x)
    monkeypatch.setattr(trees, "SMALL_TREE", 0)
    assert model.output(x) == pytest.approx(at_all_nodes, abs=1e-12)


def test_settings_that_share_trees_score_as_if_grown_alone(spark):
    x, y = _planted(120, 5, 10)
    df = _frame(spark, x, y, np.arange(120) % 2)
    forest = lambda n, depth: models.recipe("forest", {"n_trees": n, "max_depth": depth, "min_leaf": 2}, (1.0, 1.2), fold=0)
    boosted = lambda n, depth: models.recipe("boosted", {"n_trees": n, "max_depth": depth}, (1.0, 1.2), fold=0)
    recipes = [forest(4, 2), forest(3, None), boosted(3, 2), boosted(5, 2), boosted(3, 3)]
    assert sorted(places for _, places in trees.shared_growth(recipes)) == [[0, 1], [2, 3], [4]]
    rows = lambda scores, fit: sorted((r["label"], r["probability"]) for r in scores if r["fit"] == fit)
    together = trees.held_out_scores(df, recipes).collect()
    for i, recipe in enumerate(recipes):
        assert np.array(rows(together, i)) == pytest.approx(np.array(rows(trees.held_out_scores(df, [recipe]).collect(), 0)))


def test_tasks_share_the_trees_of_a_forest(spark, monkeypatch):
    x, y = _planted(120, 5, 11)
    df = _frame(spark, x, y, np.arange(120) % 2)
    setting = {"n_trees": 7, "max_depth": None, "min_leaf": 2}
    recipes = [models.recipe("forest", {**setting, "n_trees": n}, (1.0, 1.2), fold=fold) for n in (3, 7) for fold in (0, 1)]
    held = lambda: np.array(sorted(map(tuple, trees.held_out_scores(df, recipes).collect())))
    nodes, scores = models.fit(df, "forest", setting).nodes, held()
    monkeypatch.setattr(trees, "TREES_A_TASK", 3)
    tasks, grow = [], trees._grown_from_copies
    monkeypatch.setattr(trees, "_grown_from_copies", lambda *a: tasks.append(grow(*a)) or tasks[-1])
    assert models.fit(df, "forest", setting).nodes.equals(nodes)
    assert np.array_equal(held(), scores) and len(scores) == 240
    assert [t.rdd.getNumPartitions() for t in tasks] == [3, 6]
