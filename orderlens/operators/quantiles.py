"""Exact quantiles of columns with any number of distinct values.

Rows are counted per distinct value, the counts are put in value order over
many partitions, and the wanted ranks are looked up in the few partitions that
hold them. No task and no driver ever holds all values of a column.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_value_order(counts: DataFrame) -> DataFrame:
    """``counts`` (column_name, number, n and any more columns) with equal or
    neighbouring numbers of a column in one partition, whose number is ``part``."""
    return counts.repartitionByRange("column_name", "number").withColumn("part", F.spark_partition_id())


def exact_quantiles(ordered: DataFrame, quantiles: list[float]) -> dict[str, list[float]]:
    """The ``quantiles`` of each column, with linear interpolation between
    neighbouring ranks; columns without a number are left out.

    ``ordered`` comes from ``in_value_order`` and should be persisted, as it
    is read twice.
    """
    numbers = ordered.filter(F.col("number").isNotNull())
    # One row per column and partition reaches the driver.
    sizes = numbers.groupBy("column_name", "part").agg(F.sum("n").alias("n")).orderBy("column_name", "part").collect()
    totals: dict[str, int] = {}
    for size in sizes:
        totals[size["column_name"]] = totals.get(size["column_name"], 0) + size["n"]
    ranks = {
        (name, rank)
        for name, total in totals.items()
        for q in quantiles
        for rank in (math.floor(q * (total - 1)), math.ceil(q * (total - 1)))
    }
    wanted, before = [], dict.fromkeys(totals, 0)
    for name, part, n in sizes:
        inside = [(rank, rank - before[name]) for column, rank in ranks if column == name and 0 <= rank - before[name] < n]
        wanted += [(name, part, rank, place) for rank, place in inside]
        before[name] += n
    if not wanted:
        return {}
    parts = {(name, part) for name, part, _, _ in wanted}
    holding = reduce(or_, [(F.col("column_name") == name) & (F.col("part") == part) for name, part in sorted(parts)])
    upto = F.sum("n").over(Window.partitionBy("column_name", "part").orderBy("number"))
    runs = numbers.filter(holding).withColumn("upto", upto)
    hit = F.array(
        *[
            F.when(
                (F.col("column_name") == name) & (F.col("part") == part) & (F.col("upto") > place) & (F.col("upto") - F.col("n") <= place),
                F.lit(rank),
            )
            for name, part, rank, place in wanted
        ]
    )
    found = runs.select("column_name", "number", F.explode(F.array_compact(hit)).alias("rank")).collect()
    at = {(r["column_name"], r["rank"]): r["number"] for r in found}

    def value(name: str, q: float) -> float:
        place = q * (totals[name] - 1)
        low, high = math.floor(place), math.ceil(place)
        if low == high:
            return at[name, low]
        return (high - place) * at[name, low] + (place - low) * at[name, high]

    return {name: [value(name, q) for q in quantiles] for name in totals}
