"""Second-order boosted trees and random forests, grown from inputs cut into bins.

Every input is cut once at up to 63 quantiles, so a row is one byte per input.  A tree grows
level by level: gradients and hessians are summed per open node, input and bin, and a node is
split where these sums give the largest gain.  With class weights as hessians the same gain is
the drop in weighted Gini impurity, which grows the forest.

Two ways lead to the same trees:

* A table of up to ``LOCAL_BYTES`` is broadcast.  Each task grows one boosted ensemble or some trees
  of a forest, so a search grows all its settings and folds side by side in one job.
* A larger table stays where it is.  One job a level sums the bins for all ensembles at once,
  and only the best split of each node reaches the driver.

Gradients are rounded to multiples of 2**-32.  Their sums are exact, so trees do not depend on
how the rows are dealt to tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..sources.stage import stored

#: The largest table of binned rows that is copied to every task, which takes about three times as much memory.
LOCAL_BYTES = 128 << 20
#: Trees of a forest that a task grows.  They do not depend on each other.
TREES_A_TASK = 50
#: Bins of an input; a bin's number takes ``BIN_BITS``.
BINS, BIN_BITS = 64, 6
#: Gains up to this come from rounding.
LEAST_GAIN = 1e-9
#: Input values that a task sums at once.
BLOCK = 1 << 21
#: Combinations of bins that share a byte, and rows that are added up at once.
PACK, SLICE = 256, 1 << 14
#: Up to so many nodes a tree, rows are scored at all nodes, so many rows at once.
SMALL_TREE, SCORED_ROWS = 64, 1 << 14
#: Levels after which a large table's rows are written again with their margins.
REFRESH_LEVELS = 100

NODES = ("tree int, node int, n_rows long, gradient double, hessian double, input int, threshold double, "
         "left_node int, right_node int, gain double, value double")

NODE_COLUMNS = dict(column.split() for column in NODES.split(", "))

SUMS = ("gradient", "hessian", "rows")

#: A row's number of draws in a bootstrap sample, as cumulated Poisson(1) probabilities.
_DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


@dataclass(frozen=True)
class Recipe:
    """How one ensemble grows.  Rows of ``fold`` are left out; ``weights`` are those of the
    classes 0 and 1; without ``max_depth`` only the other limits end a branch."""

    family: str
    n_trees: int
    max_depth: int | None
    min_rows: int = 1
    rate: float = 1.0
    subsample: float = 1.0
    seed: int = 42
    fold: int | None = None
    weights: tuple = (1.0, 1.0)

    @property
    def boosted(self) -> bool:
        return self.family == "boosted"

    @property
    def least_hessian(self) -> float:
        return 1.0 if self.boosted else 0.0

    @property
    def l2(self) -> float:
        return 1.0 if self.boosted else 0.0

    def inputs(self, tree: int, depth: int, n_nodes: int, n_inputs: int, of: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The inputs tried at a level: all of them in one row, or a draw of √n for every node (or those ``of``)."""
        if self.boosted:
            return np.arange(n_inputs)[None, :]
        k = max(1, math.isqrt(n_inputs))
        order = np.random.default_rng((self.seed, tree, depth)).random((n_nodes, n_inputs))[of]
        return np.sort(np.argpartition(order, k - 1, axis=1)[:, :k], axis=1)


class Tree:
    """The nodes of one tree in the order of their making; a leaf has no children (-1)."""

    def __init__(self):
        self.left, self.right, self.input, self.bin = (np.full(1, -1) for _ in range(4))
        self.gradient, self.hessian, self.rows, self.gain = (np.zeros(1) for _ in range(4))

    def split(self, nodes: np.ndarray, best: dict) -> np.ndarray:
        """Splits those of ``nodes`` that gain from it, as ``best_splits`` says; the new nodes."""
        if nodes[0] == 0:
            self.gradient[0], self.hessian[0], self.rows[0] = (best[s][0] for s in SUMS)
        worth = best["gain"] > LEAST_GAIN
        parents, best = nodes[worth], {name: values[worth] for name, values in best.items()}
        first = len(self.left) + 2 * np.arange(len(parents))
        self.left[parents], self.right[parents] = first, first + 1
        for name in ("input", "bin", "gain"):
            getattr(self, name)[parents] = best[name]
        for name in ("left", "right", "input", "bin"):
            setattr(self, name, np.append(getattr(self, name), np.full(2 * len(parents), -1)))
        for name in SUMS:
            sums, below = getattr(self, name), best[f"left_{name}"]
            setattr(self, name, np.append(sums, np.stack([below, sums[parents] - below], axis=1)))
        self.gain = np.append(self.gain, np.zeros(2 * len(parents)))
        return np.arange(len(self.left) - 2 * len(parents), len(self.left))

    def open(self, nodes: np.ndarray, recipe: Recipe) -> np.ndarray:
        """Places of the ``nodes`` that a split could improve: a forest's node of one class is as good as it gets."""
        enough = self.rows[nodes] >= 2 * recipe.min_rows
        if not recipe.boosted:
            enough &= (self.gradient[nodes] > 0) & (self.gradient[nodes] < self.hessian[nodes])
        return np.flatnonzero(enough)

    def descend(self, bins: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where rows stand after one step down from the nodes ``at``."""
        inner = np.flatnonzero(self.left[at] >= 0)
        node = at[inner]
        at = at.copy()
        at[inner] = np.where(bins[inner, self.input[node]] < self.bin[node], self.left[node], self.right[node])
        return at

    def leaves(self, bins: np.ndarray, max_depth: int | None = None) -> np.ndarray:
        """The leaf that each row reaches, or its node at ``max_depth``."""
        at, depth = np.zeros(len(bins), dtype=np.int64), 0
        while depth != max_depth and (self.left[at] >= 0).any():
            at, depth = self.descend(bins, at), depth + 1
        return at

    def values(self, recipe: Recipe) -> np.ndarray:
        """What a node adds to its rows' margins, or its share of class 1 in a forest."""
        if recipe.boosted:
            return -recipe.rate * self.gradient / (self.hessian + recipe.l2)
        return self.gradient / np.where(self.hessian > 0, self.hessian, 1.0)


def _uniform(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """A number in [0, 1) for every row, the same wherever the row lies."""
    with np.errstate(over="ignore"):
        x = keys ^ np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


class Rows:
    """Binned rows and where they stand in one ensemble."""

    def __init__(self, bins: np.ndarray, label: np.ndarray, keys: np.ndarray, recipe: Recipe, margin: np.ndarray | None = None):
        # Rows are looked up by input, so the values of an input lie side by side.
        self.bins, self.label, self.keys, self.recipe = np.asfortranarray(bins), label, keys, recipe
        self.margin = np.zeros(len(label)) if margin is None else margin
        self.weight = np.where(label == 1, recipe.weights[1], recipe.weights[0])

    def start(self, number: int) -> None:
        """Draws the rows of a new tree and takes their gradients."""
        drawn = _uniform(self.keys, self.recipe.seed, number)
        if self.recipe.boosted:
            times = (drawn < self.recipe.subsample).astype(float)
            p = 1 / (1 + np.exp(-self.margin))
            gradient, hessian = self.weight * (p - self.label), self.weight * p * (1 - p)
        else:
            times = np.searchsorted(_DRAWS, drawn, side="right").astype(float)
            gradient, hessian = self.weight * self.label, self.weight
        self.drawn = times > 0
        self.gradient, self.hessian = (np.round(v * times * 2.0**32) * 2.0**-32 for v in (gradient, hessian))
        self.at = np.zeros(len(self.label), dtype=np.int64)

    def finish(self, tree: Tree) -> None:
        if self.recipe.boosted:
            self.margin = self.margin + tree.values(self.recipe)[self.at]

    def sums(self, tree: Tree, nodes: np.ndarray, inputs: np.ndarray) -> Iterator[dict]:
        """Sums per (place in ``nodes``, input, bin) over the drawn rows, without empty bins.
        Rows of one node and input follow each other by bin."""
        place = np.full(len(tree.left), -1)
        place[nodes] = np.arange(len(nodes))
        rows = np.flatnonzero((place[self.at] >= 0) & self.drawn)
        if not len(rows):
            return
        node, shared = place[self.at[rows]], len(inputs) == 1
        weights = self.gradient[rows], self.hessian[rows], None
        codes, size = self.bins.T.reshape(-1), len(nodes) << BIN_BITS
        dense, first = size <= 4 * len(rows), node << BIN_BITS
        step = max(1, BLOCK // max(size, len(rows)))
        for start in range(0, inputs.shape[1], step):
            tried = inputs[:, start : start + step]
            k, cells = tried.shape[1], []
            for column in tried.T:
                cell = codes.take((column[0] if shared else column[node]) * len(self.bins) + rows).astype(np.int64)
                cell += first
                cells.append(cell)
            if dense:
                sums = np.stack([[np.bincount(cell, w, size) for cell in cells] for w in weights])
                sums = sums.reshape(3, k, len(nodes), BINS).swapaxes(1, 2).reshape(3, -1)
                cells = np.flatnonzero(sums[2])
                sums = sums[:, cells]
            else:
                # Few rows a node: only bins that hold some.
                cell = np.stack([((c >> BIN_BITS) * k + i << BIN_BITS) | (c & BINS - 1) for i, c in enumerate(cells)])
                # Sorted with their rows' places in the lowest digits.
                digits = len(rows).bit_length()
                cell = np.sort((cell << digits | np.arange(len(rows))).reshape(-1))
                row, cell = cell & (1 << digits) - 1, cell >> digits
                starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
                cells = cell[starts]
                sums = [np.add.reduceat(w.take(row), starts) for w in weights[:2]] + [np.diff(starts, append=len(cell))]
            of, which = np.divmod(cells >> BIN_BITS, k)
            yield {"node": of, "input": tried[0 if shared else of, which], "bin": cells & BINS - 1,
                   **{name: np.asarray(total, dtype=float) for name, total in zip(SUMS, sums)}}


def best_splits(blocks: Iterator[dict], n_nodes: int, recipe: Recipe) -> dict:
    """The split with the largest gain of each node (ties: the first input, the lowest bin) with the
    sums of the node and of its left part.  A gain of 0 means that no split is allowed."""
    best = {name: np.zeros(n_nodes) for name in ("gain", *SUMS, *(f"left_{s}" for s in SUMS))}
    best |= {"input": np.full(n_nodes, -1), "bin": np.full(n_nodes, -1)}
    for block in blocks:
        node, column = block["node"], block["input"]
        new = np.append(True, (node[1:] != node[:-1]) | (column[1:] != column[:-1]))
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        total = {s: np.add.reduceat(block[s], first) for s in SUMS}
        left = {}
        for s in SUMS:
            running = np.cumsum(block[s])
            left[s] = running - (running[first] - block[s][first])[group]
            best[s][node[first]] = total[s]
        right = {s: total[s][group] - left[s] for s in SUMS}
        # After a group's last bin nothing is left for the right part.
        allowed = np.flatnonzero(
            ~np.append(new[1:], True)
            & (np.minimum(left["hessian"], right["hessian"]) >= recipe.least_hessian)
            & (np.minimum(left["rows"], right["rows"]) >= recipe.min_rows)
        )
        if not len(allowed):
            continue
        score = lambda part, at: part["gradient"][at] ** 2 / (part["hessian"][at] + recipe.l2)
        gain = score(left, allowed) + score(right, allowed) - score(total, group[allowed])
        of = node[allowed]
        starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        top = np.maximum.reduceat(gain, starts)
        hits = np.flatnonzero(gain == np.repeat(top, np.diff(np.append(starts, len(of)))))
        hits = hits[np.append(True, of[hits][1:] != of[hits][:-1])]
        hits = hits[gain[hits] > best["gain"][of[hits]]]
        to, cell = of[hits], allowed[hits]
        best["gain"][to], best["input"][to], best["bin"][to] = gain[hits], column[cell], block["bin"][cell + 1]
        for s in SUMS:
            best[f"left_{s}"][to] = left[s][cell]
    return best


class Thresholds:
    """Sums of gradients and hessians below every threshold of every input, for sets of rows.

    Inputs with few bins are packed: as many as have ``PACK`` combinations of bins share one code.  Rows
    are added up once per code, and one product with a 0/1 matrix turns the codes' sums into those below
    each threshold.
    """

    def __init__(self, bins: np.ndarray):
        low, high = (np.asarray(v, dtype=np.int64) for v in (bins.min(axis=0, initial=BINS - 1), bins.max(axis=0, initial=0)))
        sizes, packs = high - low + 1, []
        for i in np.argsort(-sizes, kind="stable"):
            pack = next((p for p in packs if math.prod(sizes[p]) * sizes[i] <= PACK), None)
            if sizes[i] > 1 and pack is None:
                packs.append([i])
            elif sizes[i] > 1:
                pack.append(i)
        self.codes = np.zeros((len(packs), len(bins)), dtype=np.uint8)
        width = max((sum(sizes[p] - 1) for p in packs), default=0)
        self.below = np.zeros((len(packs), PACK, width))
        found = []
        for number, pack in enumerate(packs):
            step, column = 1, number * width
            for i in pack:
                self.codes[number] += (bins[:, i] - np.uint8(low[i])) * np.uint8(step)
                own = np.arange(PACK) // step % sizes[i]
                for code in range(sizes[i] - 1):
                    self.below[number, :, column % width] = own <= code
                    found.append((i, low[i] + code, column))
                    column += 1
                step *= int(sizes[i])
        # By input, then by bin: rows up to ``bin`` lie below the threshold.
        self.input, self.bin, self.column = np.array(sorted(found), dtype=np.int64).reshape(-1, 3).T

    def sums(self, parts: list[np.ndarray], gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """``(2, part, threshold)``: the gradients and hessians of each part's rows below each threshold."""
        rows, n = np.concatenate(parts), len(parts)
        first = np.repeat(np.arange(n) * PACK, [len(p) for p in parts])
        cells = np.zeros((len(self.codes), 2, n * PACK))
        for start in range(0, len(rows), SLICE):
            some, of = rows[start : start + SLICE], first[start : start + SLICE]
            weights = gradient[some], hessian[some]
            for codes, total in zip(self.codes, cells):
                cell = codes.take(some).astype(np.int64)
                cell += of
                for kind, weight in enumerate(weights):
                    total[kind] += np.bincount(cell, weight, n * PACK)
        below = cells.reshape(len(self.codes), 2 * n, PACK) @ self.below
        return below.transpose(1, 0, 2).reshape(2 * n, -1)[:, self.column].reshape(2, n, -1)

    def best(self, below: np.ndarray, totals: np.ndarray, recipe: Recipe) -> tuple[np.ndarray, np.ndarray]:
        """The largest gain of each part (ties: the first input, the lowest bin) and its threshold; 0 if no
        split is allowed."""
        if not len(self.column):
            return np.zeros(below.shape[1]), np.zeros(below.shape[1], dtype=np.int64)
        score = lambda sums: sums[0] ** 2 / (sums[1] + recipe.l2)
        above = totals[:, :, None] - below
        gain = score(below) + score(above) - score(totals)[:, None]
        gain[np.minimum(below[1], above[1]) < recipe.least_hessian] = 0.0
        top = gain.argmax(axis=1)
        return gain[np.arange(len(top)), top], top


def _boost_here(rows: Rows, recipe: Recipe) -> list[Tree]:
    """Boosted trees from rows that this task holds.

    Of two new nodes only the one with fewer rows is added up: sums are exact, so the other's are what is
    left of their parent's.
    """
    thresholds, trees = Thresholds(rows.bins), []
    for number in range(recipe.n_trees):
        rows.start(number)
        tree, nodes, depth = Tree(), np.zeros(1, dtype=np.int64), 0
        parts = [np.flatnonzero(rows.drawn)]
        tree.gradient[0], tree.hessian[0], tree.rows[0] = rows.gradient.sum(), rows.hessian.sum(), len(parts[0])
        below = thresholds.sums(parts, rows.gradient, rows.hessian)
        while len(nodes) and depth != recipe.max_depth:
            best = {s: getattr(tree, s)[nodes] for s in SUMS}
            best["gain"], top = thresholds.best(below, np.stack([best["gradient"], best["hessian"]]), recipe)
            best |= {name: np.zeros(len(nodes)) for name in ("left_gradient", "left_hessian", "left_rows")}
            best |= {name: np.full(len(nodes), -1) for name in ("input", "bin")}
            halves, split = [], np.flatnonzero(best["gain"] > LEAST_GAIN)
            for i in split:
                best["input"][i] = column = thresholds.input[top[i]]
                bins = rows.bins[parts[i], column]
                left = bins <= thresholds.bin[top[i]]
                best["bin"][i] = bins[~left].min()
                best["left_gradient"][i], best["left_hessian"][i] = below[:, i, top[i]]
                best["left_rows"][i] = np.count_nonzero(left)
                halves += [parts[i][left], parts[i][~left]]
            nodes, parts, depth = tree.split(nodes, best), halves, depth + 1
            if len(nodes) and depth != recipe.max_depth:
                fewer = np.array([2 * k + (len(parts[2 * k]) > len(parts[2 * k + 1])) for k in range(len(split))])
                parents, below = below[:, split], np.empty((2, len(parts), below.shape[2]))
                below[:, fewer] = thresholds.sums([parts[k] for k in fewer], rows.gradient, rows.hessian)
                below[:, fewer ^ 1] = parents - below[:, fewer]
        rows.at = tree.leaves(rows.bins)
        rows.finish(tree)
        trees.append(tree)
    return trees


def grow_here(rows: Rows, recipe: Recipe, numbers: range | None = None) -> list[Tree]:
    """An ensemble's trees from rows that this task holds: all, or those ``numbers`` of a forest."""
    if recipe.boosted and recipe.min_rows <= 1:
        return _boost_here(rows, recipe)
    trees = []
    for number in range(recipe.n_trees) if numbers is None else numbers:
        rows.start(number)
        tree, nodes, depth = Tree(), np.zeros(1, dtype=np.int64), 0
        while len(nodes) and depth != recipe.max_depth:
            # The root's sums are not known yet.
            tried = tree.open(nodes, recipe) if depth else np.zeros(1, dtype=np.int64)
            if not len(tried):
                break
            inputs = recipe.inputs(number, depth, len(nodes), rows.bins.shape[1], tried)
            nodes = nodes[tried]
            nodes = tree.split(nodes, best_splits(rows.sums(tree, nodes, inputs), len(nodes), recipe))
            rows.at = tree.descend(rows.bins, rows.at)
            depth += 1
        rows.finish(tree)
        trees.append(tree)
    return trees


def node_table(trees: list[Tree], recipe: Recipe, cuts: list[np.ndarray], first: int = 1) -> pd.DataFrame:
    """Trees, numbered from ``first``, as rows of ``NODES``; tree 0 of boosted ones is the common starting margin."""
    parts = [{name: [np.nan] for name in NODE_COLUMNS} | {"tree": [0], "node": [0], "value": [0.0]}] if recipe.boosted else []
    for number, tree in enumerate(trees, first):
        inner = tree.left >= 0
        of_splits = lambda values: np.where(inner, values, np.nan)
        parts.append({
            "tree": np.full(len(inner), number), "node": np.arange(len(inner)), "n_rows": tree.rows,
            "gradient": tree.gradient, "hessian": tree.hessian, "input": of_splits(tree.input),
            "threshold": [cuts[i][b - 1] if i >= 0 else np.nan for i, b in zip(tree.input, tree.bin)],
            "left_node": of_splits(tree.left), "right_node": of_splits(tree.right), "gain": of_splits(tree.gain),
            "value": np.where(inner, np.nan, tree.values(recipe)),
        })
    return pd.DataFrame({name: np.concatenate([part[name] for part in parts]) for name in NODE_COLUMNS})


def _arrow(table: pd.DataFrame) -> pa.RecordBatch:
    """Rows of ``NODES``, with NULL for every NaN."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    values = [pa.array(table[name], kinds[kind], from_pandas=True) for name, kind in NODE_COLUMNS.items()]
    return pa.RecordBatch.from_arrays(values, list(NODE_COLUMNS))


def fit_cuts(data: DataFrame, inputs: str) -> list[np.ndarray]:
    """Where each entry of the array column ``inputs`` is cut: its quantiles, one fewer than ``BINS``."""
    levels = [i / BINS for i in range(1, BINS)]
    found = data.select(F.posexplode(inputs).alias("i", "v")).groupBy("i").agg(F.percentile_approx("v", levels).alias("cuts"))
    # Fewer than BINS numbers per model input.
    return [np.unique(r["cuts"]) for r in found.orderBy("i").collect()]


def binned(data: DataFrame, inputs: str, label: str, key: str, cuts: list[np.ndarray]) -> DataFrame:
    """``(key, label, fold, bins)`` of every row, with one byte per input."""
    by_value()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(cuts))
            codes = np.stack([np.searchsorted(c, v, side="right") for c, v in zip(cuts, values.T)], axis=1).astype(np.uint8)
            packed = pa.array([r.tobytes() for r in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["key"], batch["label"], batch["fold"], packed], ["key", "label", "fold", "bins"])

    fold = F.col("fold").cast("int") if "fold" in data.columns else F.lit(None).cast("int")
    rows = data.select(F.xxhash64(key).alias("key"), F.col(label).cast("double").alias("label"), fold.alias("fold"), F.col(inputs).alias("x"))
    return rows.mapInArrow(cut, "key long, label double, fold int, bins binary")


def by_value() -> None:
    """Ships this module's code with the tasks, as workers may not have the package on their path."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _matrix(packed: list | pa.Array, n_inputs: int) -> np.ndarray:
    return np.frombuffer(b"".join(x if isinstance(x, bytes) else x.as_py() for x in packed), dtype=np.uint8).reshape(-1, n_inputs)


def shared_growth(recipes: list[Recipe]) -> list[tuple[Recipe, list[int]]]:
    """What to grow for all ``recipes``, and the places of those that each ensemble serves.

    The first trees of an ensemble do not depend on how many follow, and a shallow tree of a forest is the
    top of a deeper one.
    """
    groups: dict = {}
    for place, r in enumerate(recipes):
        groups.setdefault(replace(r, n_trees=0, max_depth=r.max_depth if r.boosted else None), []).append(place)
    grown = []
    for places in groups.values():
        depths = [recipes[i].max_depth for i in places]
        most = max(recipes[i].n_trees for i in places)
        grown.append((replace(recipes[places[0]], n_trees=most, max_depth=None if None in depths else max(depths)), places))
    # The longest fits start first.
    return sorted(grown, key=lambda g: -g[0].n_trees * (g[0].max_depth or BINS))


def _grown_from_copies(spark: SparkSession, rows: pd.DataFrame, cuts: list[np.ndarray], recipes: list[Recipe], use, schema: str) -> DataFrame:
    """What ``use(number, recipe, trees, first, held)`` returns for every recipe, from tasks that hold all rows.

    A boosted ensemble is grown by one task and a forest by several, each with the trees from its ``first`` on.
    ``held`` are the left-out rows: their bins, labels and places.
    """
    shared = spark.sparkContext.broadcast(
        (_matrix(rows["bins"], len(cuts)), rows["label"].to_numpy(), rows["key"].to_numpy().view(np.uint64), rows["fold"].to_numpy())
    )
    ensembles = shared_growth(recipes)
    parts = [(number, range(start, min(start + size, recipe.n_trees)))
             for number, (recipe, _) in enumerate(ensembles)
             for size in [max(1, recipe.n_trees) if recipe.boosted else TREES_A_TASK]
             for start in range(0, max(1, recipe.n_trees), size)]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, label, keys, folds = shared.value
        for batch in batches:
            for part in batch["id"].to_pylist():
                number, numbers = parts[part]
                recipe, served = ensembles[number]
                learn = folds != recipe.fold if recipe.fold is not None else np.ones(len(label), dtype=bool)
                trees = grow_here(Rows(bins[learn], label[learn], keys[learn], recipe), recipe, numbers)
                held = np.asfortranarray(bins[~learn]), label[~learn], np.flatnonzero(~learn)
                for place in served:
                    if numbers.start < max(1, recipes[place].n_trees):
                        yield use(place, recipes[place], trees[: recipes[place].n_trees - numbers.start], numbers.start, held)

    return spark.range(0, len(parts), 1, len(parts)).mapInArrow(grow, schema)


def _grown_in_step(table: DataFrame, recipes: list[Recipe], n_inputs: int) -> list[list[Tree]]:
    """The trees of every recipe from rows that stay distributed, one job a level for all of them."""
    grown: list[list[Tree]] = [[] for _ in recipes]
    stands = [(Tree(), np.zeros(1, dtype=np.int64), 0) for _ in recipes]
    table = table.withColumn("margins", F.array_repeat(F.lit(0.0), len(recipes)))
    known = [0] * len(recipes)  # trees within the stored margins
    keys = "fit int, node int, input int, bin int"
    level = 0

    def parts(batch: pa.RecordBatch, trees: list[list[Tree]]) -> Iterator[tuple[int, Rows]]:
        bins = np.asfortranarray(_matrix(batch["bins"], n_inputs))
        margins = batch["margins"].flatten().to_numpy().reshape(len(bins), -1)
        label, rows = batch["label"].to_numpy(), batch["key"].to_numpy().view(np.uint64)
        for i, recipe in enumerate(recipes):
            part = Rows(bins, label, rows, recipe, margins[:, i])
            for tree in trees[i] if recipe.boosted else ():
                part.at = tree.leaves(bins)
                part.finish(tree)
            yield i, part

    while any(len(trees) < r.n_trees for trees, r in zip(grown, recipes)):
        later = [trees[k:] for trees, k in zip(grown, known)]
        if level and level % REFRESH_LEVELS == 0:

            def refreshed(batches: Iterator[pa.RecordBatch], later=later) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    margins = np.stack([part.margin for _, part in parts(batch, later)], axis=1)
                    values = pa.array(list(margins), pa.list_(pa.float64()))
                    yield batch.set_column(batch.schema.get_field_index("margins"), "margins", values)

            table = stored(table.mapInArrow(refreshed, table.schema), "margins")
            known, later = [len(trees) for trees in grown], [[] for _ in recipes]
        level += 1
        open_now = {i: (len(grown[i]), *stands[i]) for i, r in enumerate(recipes) if len(grown[i]) < r.n_trees}

        def summed(batches: Iterator[pa.RecordBatch], later=later, open_now=open_now) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                folds = batch["fold"].to_numpy(zero_copy_only=False)
                for i, part in parts(batch, later):
                    if i not in open_now:
                        continue
                    number, tree, nodes, depth = open_now[i]
                    part.start(number)
                    part.drawn &= folds != part.recipe.fold if part.recipe.fold is not None else True
                    part.at = tree.leaves(part.bins)
                    for block in part.sums(tree, nodes, part.recipe.inputs(number, depth, len(nodes), n_inputs)):
                        codes = [np.full(len(block["node"]), i), block["node"], block["input"], block["bin"]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c.astype(np.int32)) for c in codes] + [pa.array(block[s]) for s in SUMS],
                            ["fit", "node", "input", "bin", *SUMS])

        def chosen(cells: pd.DataFrame) -> pd.DataFrame:
            # All bins of one node: at most BINS per input.
            cells = cells.sort_values(["input", "bin"])
            block = {c: cells[c].to_numpy() for c in cells.columns} | {"node": np.zeros(len(cells), dtype=np.int64)}
            best = best_splits([block], 1, recipes[int(cells["fit"].iloc[0])])
            return pd.DataFrame(best).assign(fit=cells["fit"].iloc[0], node=cells["node"].iloc[0])

        found = "gain double, gradient double, hessian double, rows double, left_gradient double, left_hessian double, left_rows double"
        cells = table.mapInArrow(summed, keys + ", gradient double, hessian double, rows double")
        cells = cells.groupBy("fit", "node", "input", "bin").agg(*[F.sum(s).alias(s) for s in SUMS])
        splits = cells.groupBy("fit", "node").applyInPandas(chosen, f"fit int, node int, input int, bin int, {found}").toPandas()
        for i in open_now:
            tree, nodes, depth = stands[i]
            best = splits[splits["fit"] == i].drop(columns="fit").set_index("node").reindex(range(len(nodes)), fill_value=0)
            nodes = tree.split(nodes, {name: best[name].to_numpy() for name in best})
            stands[i] = (tree, nodes, depth + 1)
            if not len(nodes) or depth + 1 == recipes[i].max_depth:
                grown[i].append(tree)
                stands[i] = (Tree(), np.zeros(1, dtype=np.int64), 0)
    return grown


def _total(trees: list[Tree], recipe: Recipe, bins: np.ndarray) -> np.ndarray:
    total = np.zeros(len(bins))
    for tree in trees:
        values = tree.values(recipe)
        # Shares are rounded, so that the parts of a forest add up to the same sum in any order.
        total += (values if recipe.boosted else np.round(values * 2.0**40) * 2.0**-40)[tree.leaves(bins, recipe.max_depth)]
    return total


def _margin_or_share(trees: list[Tree], recipe: Recipe, bins: np.ndarray) -> np.ndarray:
    total = _total(trees, recipe, bins)
    return 1 / (1 + np.exp(-total)) if recipe.boosted else total / max(1, len(trees))


def _cut_table(data: DataFrame, inputs: str, label: str, key: str) -> tuple[DataFrame, list[np.ndarray], bool]:
    """The binned rows, stored; their cuts; and whether they are few enough to be copied."""
    cuts = fit_cuts(data, inputs)
    table = stored(binned(data, inputs, label, key, cuts), "binned")
    return table, cuts, table.count() * len(cuts) <= LOCAL_BYTES


def fit_ensemble(data: DataFrame, recipe: Recipe, inputs: str = "x", label: str = "label", key: str = "stay_id") -> TreeEnsemble:
    """An ensemble fitted on all rows of ``data``."""
    spark = data.sparkSession
    table, cuts, small = _cut_table(data, inputs, label, key)
    if not small:
        return TreeEnsemble(recipe.family, node_table(_grown_in_step(table, [recipe], len(cuts))[0], recipe, cuts))

    def nodes(number: int, recipe: Recipe, trees: list[Tree], first: int, held: tuple) -> pa.RecordBatch:
        return _arrow(node_table(trees, recipe, cuts, first + 1))

    return TreeEnsemble(recipe.family, _grown_from_copies(spark, table.toPandas(), cuts, [recipe], nodes, NODES).toPandas())


def held_out_scores(data: DataFrame, recipes: list[Recipe], inputs: str = "x", label: str = "label", key: str = "stay_id") -> DataFrame:
    """``(fit, label, probability)`` of each recipe's left-out rows; ``fit`` is its place in ``recipes``."""
    spark = data.sparkSession
    table, cuts, small = _cut_table(data, inputs, label, key)
    if small:

        def added(number: int, recipe: Recipe, trees: list[Tree], first: int, held: tuple) -> pa.RecordBatch:
            bins, labels, places = held
            total, n = (_margin_or_share(trees, recipe, bins), 1) if recipe.boosted else (_total(trees, recipe, bins), max(1, recipe.n_trees))
            same = lambda value: pa.array(np.full(len(labels), value, np.int32))
            return pa.RecordBatch.from_arrays([same(number), pa.array(places), pa.array(labels), pa.array(total), same(n)],
                                              ["fit", "place", "label", "total", "n"])

        parts = _grown_from_copies(spark, table.toPandas(), cuts, recipes, added, "fit int, place long, label double, total double, n int")
        return parts.groupBy("fit", "place", "label", "n").agg(F.sum("total").alias("total")).select(
            "fit", "label", (F.col("total") / F.col("n")).alias("probability"))
    grown = _grown_in_step(table, recipes, len(cuts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, labels, folds = _matrix(batch["bins"], len(cuts)), batch["label"].to_numpy(), batch["fold"].to_numpy()
            for number, (recipe, trees) in enumerate(zip(recipes, grown)):
                held = folds == recipe.fold
                found = _margin_or_share(trees, recipe, bins[held])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number, np.int32)), pa.array(labels[held]), pa.array(found)],
                                                 ["fit", "label", "probability"])

    return table.mapInArrow(score, "fit int, label double, probability double")


class TreeEnsemble:
    """A fitted ensemble as flat arrays over all nodes; rows with ``x[input] < threshold`` go left."""

    def __init__(self, family: str, nodes: pd.DataFrame):
        self.family = family
        self.nodes = nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        self.roots = np.flatnonzero(nodes["node"] == 0)
        first = self.roots[np.cumsum(nodes["node"] == 0) - 1]
        whole = lambda name: nodes[name].fillna(-1).to_numpy(dtype=np.int64)
        self.input = np.maximum(whole("input"), 0)
        self.left, self.right = (np.where(whole(c) < 0, -1, whole(c) + first) for c in ("left_node", "right_node"))
        self.threshold = nodes["threshold"].to_numpy(dtype=float)
        self.value = nodes["value"].fillna(0.0).to_numpy(dtype=float)
        self.cover = nodes["hessian"].fillna(1.0).to_numpy(dtype=float)

    def output(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of boosted trees or a forest's probability, for the rows of ``x``."""
        small = np.diff(self.roots, append=len(self.left)).max(initial=0) <= SMALL_TREE
        total = self._of_all_nodes if small else self._of_paths
        out = np.empty(len(x))
        step = SCORED_ROWS if small else max(1, (1 << 22) // max(1, len(self.roots)))
        for start in range(0, len(x), step):
            out[start : start + step] = total(x[start : start + step])
        return out if self.family == "boosted" else out / max(1, len(self.roots))

    def _of_all_nodes(self, x: np.ndarray) -> np.ndarray:
        """Sums over the trees, from the leaves up: a node takes each row's leaf from one of its children."""
        columns, out = np.ascontiguousarray(x.T), np.zeros(len(x))
        ends = np.append(self.roots[1:], len(self.left))
        for root, end in zip(self.roots, ends):
            leaf = list(np.arange(end - root, dtype=np.uint8))
            for node in np.flatnonzero(self.left[root:end] >= 0)[::-1]:
                goes_left = (columns[self.input[root + node]] < self.threshold[root + node]).view(np.uint8)
                left, right = leaf[self.left[root + node] - root], leaf[self.right[root + node] - root]
                leaf[node] = right ^ (goes_left * (left ^ right))
            out += self.value[root:end].take(leaf[0])
        return out

    def _of_paths(self, x: np.ndarray) -> np.ndarray:
        """Sums over the trees, each row following its path from the root."""
        at, rows = np.tile(self.roots, (len(x), 1)), np.arange(len(x))[:, None]
        while (inner := self.left[at] >= 0).any():
            below = np.where(x[rows, self.input[at]] < self.threshold[at], self.left[at], self.right[at])
            at = np.where(inner, below, at)
        return self.value[at].sum(axis=1)

    def probability(self, inputs: Column) -> Column:
        """The probability of class 1 from an array column of model inputs."""
        by_value()
        model = self.bare()

        @arrow_udf("double")
        def score(values: pa.Array) -> pa.Array:
            x = values.flatten().to_numpy(zero_copy_only=False)
            out = model.output(x.reshape(len(values), -1)) if len(values) else np.zeros(0)
            return pa.array(1 / (1 + np.exp(-out)) if model.family == "boosted" else out)

        return score(inputs)

    def bare(self) -> TreeEnsemble:
        """The ensemble without the table that it was made from, as tasks need it."""
        model = TreeEnsemble.__new__(TreeEnsemble)
        model.__dict__ = {k: v for k, v in self.__dict__.items() if k != "nodes"}
        return model

    def table(self, spark: SparkSession) -> DataFrame:
        """The nodes as rows of ``NODES``."""
        return spark.createDataFrame(pa.Table.from_batches([_arrow(self.nodes)]), NODES)

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, family: str) -> TreeEnsemble:
        return cls(family, spark.read.schema(NODES).parquet(path).toPandas())
