"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_io import written


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (its smallest reachable id) for the ends of all links.

    ``links`` has columns a and b. Each step hands every node the smallest
    label among its neighbours and then follows that label one step further,
    so paths shorten by half; the loop ends when no label changes.
    """
    both = written(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "component-links",
    )
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "components")
    while True:
        nearest = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(nearest, "id").select(
            "id", F.col("component").alias("was"), F.least("component", "near").alias("via")
        )
        onward = labels.select(F.col("id").alias("via"), F.col("component").alias("end"))
        moved = written(
            stepped.join(onward, "via", "left").select("id", "was", F.least("via", "end").alias("component")), "components"
        )
        labels = moved.select("id", "component")
        if moved.where("component < was").isEmpty():
            return labels
