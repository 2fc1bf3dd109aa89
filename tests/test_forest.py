"""Random forest on grouped rows: splits, samples and independence of partitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlens.operators.forest import Grid, bootstrap_draws, fit_forest, grow_tree


def test_tree_splits_where_the_squared_error_falls_most():
    grid = Grid([2], [[1.5, 2.5]])
    cells = np.arange(9)  # no slot, slot 0, slot 1, each with three numbers
    slot, number = grid.codes(cells)
    label = np.where(slot == 2, 100.0, 0.0) + number
    tree = grow_tree(grid, cells, np.ones(9), label, depth=1)
    assert (tree["feature"][0], tree["cut"][0]) == (0, 2)
    assert np.allclose(tree["value"], [label.mean(), label[slot != 2].mean(), label[slot == 2].mean()])
    assert tree["importance"].tolist() == [0, 1, 0]
    deep = grow_tree(grid, cells, np.ones(9), label, depth=5)
    leaves = deep["left"] == np.arange(len(deep["left"]))
    assert sorted(deep["value"][leaves]) == [0, 1, 2, 100, 101, 102]


def test_draws_are_bootstrap_samples():
    drawn = bootstrap_draws(np.random.default_rng(3).integers(0, 1 << 62, 20_000), 10)
    assert drawn.shape == (20_000, 10)
    assert abs(drawn.mean() - 1) < 0.01 and abs(drawn.astype(float).var() - 1) < 0.02
    assert np.abs(np.corrcoef(drawn.T) - np.eye(10)).max() < 0.04


def test_forest_does_not_depend_on_partitions(spark):
    numbers = [F.col("id") % 3 - 1, F.col("id") % 2, F.col("id") % 7, F.sin("id") * 50, F.col("id") % 12]
    rows = spark.range(3000).select("id", F.array(*[n.cast("double") for n in numbers]).alias("vector"))
    rows = rows.withColumn("sales", F.col("vector")[3] * 2 + F.when(F.col("vector")[0] == 1, 30).otherwise(0))
    models = [fit_forest(rows.repartition(n), [2, 2], trees=20, depth=8) for n in (1, 5)]
    first, second = ([r[0] for r in m.transform(rows).orderBy("id").select("prediction").collect()] for m in models)
    assert np.allclose(first, second)
    sales = np.array([r[0] for r in rows.orderBy("id").select("sales").collect()])
    assert np.abs(first - sales).mean() < 0.05 * sales.std()
    assert np.argmax(models[0].featureImportances.toArray()) == 5
