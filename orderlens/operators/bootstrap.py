"""Bootstrap intervals for group totals, as drawn as error bars on bar charts.

Drawing rows with replacement needs the whole group in one place, so each row
gets an independent Poisson(1) weight per replicate instead, and replicate sums
add up across tasks. Rows of equal value need one draw: their weights sum to a
Poisson variable whose mean is their number. So rows are first counted per
group and value, and a group holding a third of all rows costs its distinct
values only, spread over ``BLOCKS`` tasks.

The spread of a group's replicate totals is its standard error; the interval
is the total plus and minus the normal quantile of it.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import exact_sum, money

# Values drawn at once inside a task: bounds the weight matrix to draws x VALUE_BLOCK.
VALUE_BLOCK = 4096
# Parts that the distinct values of a group are dealt to.
BLOCKS = 16


def _replicate_sums(draws: int, seed: int):
    """Sums of weighted deviations from the group's mean, per replicate, for one
    block of a group's values. The draws follow from the values alone, so they
    are the same on any partitioning and in a repeated task."""

    def run(key: tuple, values: pd.DataFrame) -> pd.DataFrame:
        group, block = key
        values = values.sort_values("value")
        gaps = (values["value"] - values["mean"]).to_numpy()
        counts = values["n"].to_numpy(dtype="float64")
        random = np.random.default_rng([seed, block, *group.encode()])
        sums = np.zeros(draws)
        for at in range(0, len(gaps), VALUE_BLOCK):
            part = slice(at, at + VALUE_BLOCK)
            sums += (random.poisson(counts[part], (draws, len(gaps[part]))) - counts[part]) @ gaps[part]
        return pd.DataFrame({"group_key": group, "replicate": np.arange(draws, dtype="int32"), "gap": sums})

    return run


def bootstrap_group_totals(
    clean: DataFrame,
    key: str = "region",
    measure: str = "sales",
    level: float = 0.95,
    draws: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Total of ``measure`` per non-null ``key`` with a bootstrap interval.

    Returns (group_key, total, low, high); low <= total <= high, and a group
    of one row has low = high = total. Bounds are rounded to cents.
    """
    rows = clean.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("group_key"), F.col(measure).cast("double").alias("value")
    )
    totals = rows.groupBy("group_key").agg(exact_sum("value").alias("total"), F.count("value").alias("rows"))
    means = totals.select("group_key", F.try_divide("total", "rows").alias("mean"))
    values = rows.filter(F.col("value").isNotNull()).groupBy("group_key", "value").agg(F.count(F.lit(1)).alias("n"))
    sums = (
        values.join(means, "group_key")
        .groupBy("group_key", F.pmod(F.xxhash64("value"), F.lit(BLOCKS)).alias("block"))
        .applyInPandas(_replicate_sums(draws, seed), "group_key string, replicate int, gap double")
    )
    replicates = sums.groupBy("group_key", "replicate").agg(F.sum("gap").alias("gap"))
    spread = replicates.groupBy("group_key").agg(F.stddev_samp("gap").alias("error"))
    # Deviations from a sample's own mean are too small by this factor.
    unbiased = F.sqrt(F.try_divide(F.col("rows"), F.col("rows") - 1))
    reach = F.coalesce(NormalDist().inv_cdf((1 + level) / 2) * F.col("error") * unbiased, F.lit(0.0))
    low, high = money(F.col("total") - reach), money(F.col("total") + reach)
    return totals.join(spread, "group_key", "left").select(
        "group_key",
        "total",
        F.when(reach > 0, F.least("total", low)).otherwise(F.col("total")).alias("low"),
        F.when(reach > 0, F.greatest("total", high)).otherwise(F.col("total")).alias("high"),
    )
