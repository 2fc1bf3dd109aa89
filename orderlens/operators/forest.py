"""Random forest regression on grouped rows.

Trees only compare features with a few cut points, so rows between the same
cuts, a cell, can never be parted. Every row is drawn for each tree's bootstrap
sample once; from then on trees see the draws and label sums of cells, whose
number is bounded by the cuts and not by the rows. The trees then grow side by
side, one task each.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.quantiles import exact_quantiles, in_value_order

# The cut of a leaf: no code equals or exceeds it.
NEVER = 1 << 30


@dataclass
class Grid:
    """Codes of feature rows: the first features hold a slot number or -1, of
    ``slots`` many each, the others are numbers that ``cuts`` part."""

    slots: list[int]
    cuts: list[list[float]]

    @property
    def sizes(self) -> list[int]:
        return [n + 1 for n in self.slots] + [len(cuts) + 1 for cuts in self.cuts]

    def cells(self, features: pa.Array) -> np.ndarray:
        """One number per row that stands for all its codes."""
        rows = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1).T
        codes = [*(rows[: len(self.slots)].astype(np.int64) + 1), *map(np.searchsorted, self.cuts, rows[len(self.slots) :])]
        return np.ravel_multi_index(codes, self.sizes)

    def codes(self, cells: np.ndarray) -> np.ndarray:
        return np.array(np.unravel_index(cells, self.sizes))

    def goes_right(self, codes: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """A slot parts its own rows from all others, a number the higher ones."""
        code = codes[feature, np.arange(codes.shape[1])]
        return np.where(feature < len(self.slots), code == cut, code > cut)


def fit_cuts(rows: DataFrame, first: int, width: int, max_bins: int) -> list[list[float]]:
    """For each number from place ``first`` of ``vector`` on: the middles between
    its values, or quantiles when it has more than ``max_bins`` values."""
    names = [str(k) for k in range(first, width)]
    numbers = [F.struct(F.lit(k).alias("column_name"), F.get("vector", int(k)).alias("number")) for k in names]
    counts = rows.select(F.explode(F.array(*numbers)).alias("p")).select("p.*").groupBy("column_name", "number").agg(F.count("*").alias("n"))
    ordered = in_value_order(counts).persist(StorageLevel.DISK_ONLY)
    try:
        distinct = {r["column_name"]: r["count"] for r in ordered.groupBy("column_name").count().collect()}
        few = [k for k in names if distinct.get(k, 0) <= max_bins]
        values = {k: [] for k in few}
        for r in ordered.filter(F.col("column_name").isin(few) & F.col("number").isNotNull()).collect():
            values[r["column_name"]].append(r["number"])
        found = {k: [(a + b) / 2 for a, b in zip(sorted(v), sorted(v)[1:])] for k, v in values.items()}
        if len(few) < len(names):
            found |= exact_quantiles(ordered.filter(~F.col("column_name").isin(few)), [k / max_bins for k in range(1, max_bins)])
    finally:
        ordered.unpersist()
    return [np.unique(found[k]).tolist() for k in names]


def bootstrap_draws(keys: np.ndarray, trees: int) -> np.ndarray:
    """How often each row is in each tree's sample: Poisson with mean 1, from 16
    hashed bits of the row's key, so that it doesn't depend on where the row lies."""
    chance = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
    times = np.searchsorted(chance, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
    steps = np.arange(1, -(-trees // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = keys.astype(np.int64).view(np.uint64)[:, None] + steps
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return times[(mixed ^ (mixed >> np.uint64(31))).view(np.uint16)[:, :trees]]


def grow_tree(grid: Grid, cells: np.ndarray, drawn: np.ndarray, label: np.ndarray, depth: int) -> dict[str, np.ndarray]:
    """One regression tree, level by level; each node takes the split that leaves
    the least squared error. ``drawn`` and ``label`` are sums over a cell's rows.

    The right child of a node follows its left one; a leaf is its own left child.
    """
    codes, place, first, n = grid.codes(cells), np.zeros(len(cells), np.int64), 0, 1
    starts = np.cumsum([0, *grid.slots, *(1 for _ in grid.cuts)])
    levels, importance = [], np.zeros(starts[-1])
    for level in range(depth + 1):
        rows, total = np.bincount(place, drawn, n), np.bincount(place, label, n)
        gained = 1e-10 * total**2 / rows
        feature, cut = np.zeros(n, np.int64), np.full(n, NEVER)
        for f, size in enumerate(grid.sizes if level < depth else []):
            part, part_sum = (np.bincount(place * size + codes[f], x, n * size).reshape(n, size) for x in (drawn, label))
            if f < len(grid.slots):
                part[:, 0] = 0  # having no slot is not a feature
            else:
                part, part_sum = part.cumsum(axis=1), part_sum.cumsum(axis=1)
            rest = rows[:, None] - part
            gain = part_sum**2 / np.maximum(part, 1) + (total[:, None] - part_sum) ** 2 / np.maximum(rest, 1) - (total**2 / rows)[:, None]
            gain[(part < 1) | (rest < 1)] = 0
            best = gain.argmax(axis=1)
            top = gain[np.arange(n), best]
            better = top > gained
            feature[better], cut[better], gained[better] = f, best[better], top[better]
        split = cut < NEVER
        slot = starts[feature] + np.where(feature < len(grid.slots), cut - 1, 0)
        np.add.at(importance, slot[split], gained[split])
        child = 2 * (split.cumsum() - 1)
        levels.append((feature, cut, np.where(split, first + n + child, first + np.arange(n)), total / rows))
        if not split.any():
            break
        place, codes, drawn, label = (x[..., split[place]] for x in (place, codes, drawn, label))
        place = child[place] + grid.goes_right(codes, feature[place], cut[place])
        first, n = first + n, 2 * int(split.sum())
    tree = dict(zip(("feature", "cut", "left", "value"), map(np.concatenate, zip(*levels))))
    return tree | {"importance": importance / (importance.sum() or 1)}


class OrderForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``, the mean of the trees' outputs for ``vector``."""

    grid = Param(Params._dummy(), "grid", "slots and cuts, as JSON", typeConverter=TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "nodes of every tree, as JSON", typeConverter=TypeConverters.toString)

    @classmethod
    def of(cls, grid: Grid, trees: list[dict]) -> OrderForestModel:
        return cls()._set(grid=json.dumps(asdict(grid)), trees=json.dumps(trees))

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the error that splits remove; adds up to 1."""
        total = np.sum([tree["importance"] for tree in json.loads(self.getOrDefault("trees"))], axis=0)
        return DenseVector(total / (total.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        grid = Grid(**json.loads(self.getOrDefault("grid")))
        nodes = [[np.array(tree[k]) for k in ("feature", "cut", "left", "value")] for tree in json.loads(self.getOrDefault("trees"))]
        shared = dataset.sparkSession.sparkContext.broadcast(nodes)

        def predict(cells: np.ndarray) -> np.ndarray:
            codes, total = grid.codes(cells), np.zeros(len(cells))
            for feature, cut, left, value in shared.value:
                at, below = np.zeros(len(cells), np.int64), left[np.zeros(len(cells), np.int64)]
                while True:
                    below = left[at] + grid.goes_right(codes, feature[at], cut[at])
                    if (below == at).all():
                        break
                    at = below
                total += value[at]
            return total / len(shared.value)

        @F.arrow_udf("double")
        def prediction(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known, outputs = np.zeros(0, np.int64), np.zeros(0)  # cells met so far, in order
            for batch in batches:
                cells = grid.cells(batch)
                new = np.setdiff1d(cells, known)
                if len(new):
                    places = np.searchsorted(known, new)
                    known, outputs = np.insert(known, places, new), np.insert(outputs, places, predict(new))
                yield pa.array(outputs[np.searchsorted(known, cells)])

        return dataset.withColumn("prediction", prediction("vector"))


def fit_forest(
    rows: DataFrame, slots: list[int], trees: int = 150, depth: int = 10, seed: int = 42, max_bins: int = 32
) -> OrderForestModel:
    """Bagged regression trees of ``sales`` on bootstrap samples; every split may
    use all features. ``vector`` holds a slot number for each of ``slots``, then
    three numbers. Rows equal in all columns are drawn together."""
    grid = Grid(slots, fit_cuts(rows, len(slots), len(slots) + 3, max_bins))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(grid.cells(batch.column(0))), *batch.columns[1:]], names=["cell", "key", "sales"])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, keys, sales = (column.to_numpy() for column in batch.columns)
            if not len(cells):
                continue
            first = np.flatnonzero(np.diff(cells, prepend=-1))
            times = bootstrap_draws(keys, trees)
            drawn = np.add.reduceat(times, first, axis=0, dtype=np.int64).T
            label = np.add.reduceat(times * sales[:, None], first, axis=0).T
            taken = drawn > 0
            ends = pa.array(np.append(0, taken.sum(axis=1).cumsum()), pa.int32())
            lists = [np.broadcast_to(cells[first], taken.shape)[taken], drawn[taken], label[taken]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(trees)), *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in lists)],
                names=["tree", "cells", "drawn", "label"],
            )

    def grow(table: pa.Table) -> pa.Table:
        cells, drawn, label = (table[k].combine_chunks().flatten().to_numpy() for k in ("cells", "drawn", "label"))
        if not len(cells):
            return pa.table({"tree": pa.array([], pa.int64()), "nodes": pa.array([], pa.string())})
        tree = grow_tree(grid, cells, drawn, label, depth)
        nodes = json.dumps({k: v.tolist() for k, v in tree.items()})
        return pa.table({"tree": table["tree"][:1], "nodes": [nodes]})

    key = F.xxhash64(F.lit(seed), *[c for c in rows.columns if c != "vector"])
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = rows.select("vector", key.alias("key"), F.col("sales").cast("double").alias("sales")).mapInArrow(
        to_cells, "cell long, key long, sales double"
    )
    samples = cells.repartitionByRange(tasks, "cell", "key").sortWithinPartitions("cell", "key").mapInArrow(
        draw, "tree long, cells array<long>, drawn array<long>, label array<double>"
    )
    grown = samples.repartition(min(trees, 4 * tasks), "tree").groupBy("tree").applyInArrow(grow, "tree long, nodes string").collect()
    return OrderForestModel.of(grid, [json.loads(r["nodes"]) for r in sorted(grown)])
