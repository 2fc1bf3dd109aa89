"""One spelling for region and category names that differ only in case or in
white space around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL_COLUMNS = ["region", "category"]


def standard_labels(clean: DataFrame) -> DataFrame:
    """(kind, value, row_count, standard_value) per distinct region and category.

    The standard is the variant with the most rows, a tie going to the smallest
    in code-point order. Rows are counted per spelling before spellings are
    compared, so a common name costs one row per task.
    """
    counts = (
        clean.unpivot([], LABEL_COLUMNS, "kind", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    folded = F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""))
    most_rows = F.min_by("value", F.struct((-F.col("row_count")).alias("k"), F.col("value")))
    return counts.withColumn("standard_value", most_rows.over(Window.partitionBy("kind", folded)))


def with_standard_labels(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """``clean`` with region and category in their standard spelling, all else
    unchanged."""
    result = clean
    for column in LABEL_COLUMNS:
        names = labels.filter(F.col("kind") == column).select(F.col("value").alias(column), "standard_value")
        result = result.join(names, column, "left").withColumn(column, F.col("standard_value")).drop("standard_value")
    return result.select(*clean.columns)
