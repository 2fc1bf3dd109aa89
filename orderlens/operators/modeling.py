"""Sales regression: holdout split, learned fills and indicator slots, feature
vectors, linear and random-forest fits, accuracy metrics and importances.

The encoder is learned from the training rows with two small aggregates
(modes and medians, distinct region and category values); what it learns is
a short list of values, kept on the driver and applied as column
expressions, so building feature vectors is a narrow map with no Python in
the row path. The linear fit uses MLlib, which aggregates sufficient statistics
on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import _medians, _most_frequent
from orderlens.operators.forest import fit_forest

LINEAR = "Linear Regression"
FOREST = "Random Forest Regressor"


# ---------------------------------------------------------------------------
# Holdout split
# ---------------------------------------------------------------------------


def holdout_flag(order_id: Column, seed: int = 42, test_percent: int = 20) -> Column:
    """True for test rows: the first 8 hex digits of md5('<seed>:' || order_id),
    as an unsigned number, modulo 100 below ``test_percent``. Depends only on
    the order id, so copies of an id fall on the same side on any partitioning."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), order_id)), 1, 8), 16, 10).cast("bigint")
    return F.coalesce((h % 100) < test_percent, F.lit(False))


def holdout_split(clean: DataFrame, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """Clean order rows with an ``is_test`` flag, about a fifth true."""
    return clean.withColumn("is_test", holdout_flag(F.col("order_id"), seed, test_percent))


# ---------------------------------------------------------------------------
# Feature encoder
# ---------------------------------------------------------------------------


def _slot(value: Column, slots: list[str]) -> Column:
    """The place of ``value`` in ``slots``, or null. One map lookup, however many there are."""
    if not slots:
        return F.lit(None).cast("int")
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in zip(slots, range(len(slots))) for x in pair]), value)


def _indicators(value: Column, slots: list[str]) -> Column:
    """Zeros with a one at the slot of ``value``; all zeros for any other value."""
    zeros = F.array_repeat(F.lit(0.0), len(slots))
    if not slots:
        return zeros
    slot = _slot(value, slots)
    after = F.lit(len(slots) - 1) - slot
    one = F.concat(F.array_repeat(F.lit(0.0), slot), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), after))
    return F.coalesce(one, zeros)


@dataclass
class FeatureEncoder:
    """Fill values and indicator slots learned from training rows.

    ``regions`` and ``categories`` are the slot values in code-point order;
    ``fills`` maps each model input to its fill value (text mode or median).
    """

    regions: list[str]
    categories: list[str]
    fills: dict[str, object] = field(default_factory=dict)

    NUMERIC = ("quantity", "profit", "order_month")

    def filled(self, name: str) -> Column:
        value = self.fills.get(name)
        if name in ("region", "category"):
            return F.coalesce(F.col(name).cast("string"), F.lit(value).cast("string"))
        return F.coalesce(F.col(name).cast("double"), F.lit(value).cast("double"))

    def feature_array(self, drop_first: bool = False) -> Column:
        """array<double>: region slots, category slots, quantity, profit, month.

        A value not among the slots, as exact text, sets no indicator. With
        ``drop_first`` the first slot of each group is left out, which gives
        a full-rank design next to an intercept.
        """
        start = 1 if drop_first else 0
        return F.concat(
            _indicators(self.filled("region"), self.regions[start:]),
            _indicators(self.filled("category"), self.categories[start:]),
            F.array(*[self.filled(c) for c in self.NUMERIC]),
        )

    def slot_array(self) -> Column:
        """array<double>: region slot and category slot, -1 for a value not among
        the slots, then quantity, profit, month."""
        slots = [_slot(self.filled("region"), self.regions), _slot(self.filled("category"), self.categories)]
        return F.array(*[F.coalesce(s, F.lit(-1)).cast("double") for s in slots], *[self.filled(c) for c in self.NUMERIC])

    def feature_names(self) -> list[str]:
        return (
            [f"Region: {v}" for v in self.regions]
            + [f"Category: {v}" for v in self.categories]
            + ["Quantity", "Profit", "Order_Month"]
        )

    def fills_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, self.fills.get(name) if name in ("region", "category") else None,
             None if name in ("region", "category") else self.fills.get(name))
            for name in ("region", "category", *self.NUMERIC)
        ]
        return spark.createDataFrame(rows, "feature string, fill_text string, fill_number double")

    def slots_table(self, spark: SparkSession) -> DataFrame:
        rows = [("region", v, i) for i, v in enumerate(self.regions)]
        rows += [("category", v, i) for i, v in enumerate(self.categories)]
        return spark.createDataFrame(rows, "feature string, value string, slot int")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """One row per slot and per fill, for saving beside the model."""
        slots = self.slots_table(spark).select(
            "feature", "value", "slot", F.lit(None).cast("string").alias("fill_text"),
            F.lit(None).cast("double").alias("fill_number"),
        )
        fills = self.fills_table(spark).select(
            "feature", F.lit(None).cast("string").alias("value"), F.lit(None).cast("int").alias("slot"),
            "fill_text", "fill_number",
        )
        return slots.unionByName(fills)


def fit_feature_imputers(train: DataFrame) -> DataFrame:
    """Fill values per model input, from training rows: (feature, fill_text, fill_number)."""
    modes = _most_frequent(train, ["region", "category"]).select(
        F.col("column_name").alias("feature"), F.col("fill_value").alias("fill_text"),
        F.lit(None).cast("double").alias("fill_number"),
    )
    medians = _medians(train, list(FeatureEncoder.NUMERIC)).select(
        F.col("column_name").alias("feature"), F.lit(None).cast("string").alias("fill_text"),
        F.col("median").cast("double").alias("fill_number"),
    )
    return modes.unionByName(medians)


def one_hot_region_category(train: DataFrame) -> DataFrame:
    """Indicator slots: distinct non-null regions and categories of the
    training rows, ranked from 0 in code-point order, none dropped."""
    from orderlens.operators.reports import distinct_regions_categories

    ranked = distinct_regions_categories(train)
    return ranked.select(
        F.col("kind").alias("feature"), "value", (F.col("position") - 1).cast("int").alias("slot")
    )


def fit_encoder(train: DataFrame) -> FeatureEncoder:
    """Learn fills and slots from training rows (two small aggregates)."""
    fills = {}
    for r in fit_feature_imputers(train).collect():
        fills[r["feature"]] = r["fill_text"] if r["feature"] in ("region", "category") else r["fill_number"]
    slots = one_hot_region_category(train).collect()
    regions = [r["value"] for r in sorted((r for r in slots if r["feature"] == "region"), key=lambda r: r["slot"])]
    categories = [r["value"] for r in sorted((r for r in slots if r["feature"] == "category"), key=lambda r: r["slot"])]
    return FeatureEncoder(regions=regions, categories=categories, fills=fills)


def assemble_feature_vectors(split: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """(order_id, is_test, features array<double>, sales) for every split row."""
    return split.select(
        "order_id", "is_test", encoder.feature_array().alias("features"), F.col("sales").cast("double").alias("sales")
    )


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------


def linear_regression() -> LinearRegression:
    """Least squares with an intercept and no penalty."""
    return LinearRegression(
        featuresCol="vector", labelCol="sales", predictionCol="prediction",
        regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal",
    )


def fit_model(train: DataFrame, encoder: FeatureEncoder, model_name: str, forest_params: dict | None = None):
    """Fit the named regressor on training rows of clean orders.

    Returns a ``PipelineModel`` of the fitted encoder stage (slot numbers for
    the forest; for the linear model indicators without the first region and
    category slot, which keeps the design full rank next to the intercept)
    followed by the fitted regressor. ``forest_params`` are those of ``fit_forest``.
    """
    from pyspark.ml import PipelineModel

    from orderlens.operators.encoder_stage import OrderFeatureEncoderModel

    linear = model_name == LINEAR
    stage = OrderFeatureEncoderModel.from_encoder(encoder, drop_first=linear, slot_numbers=not linear)
    rows = stage.transform(train)
    if linear:
        regressor = linear_regression().fit(rows)
    else:
        regressor = fit_forest(rows, [len(encoder.regions), len(encoder.categories)], **(forest_params or {}))
    return PipelineModel(stages=[stage, regressor])


def predict(model, rows: DataFrame) -> DataFrame:
    """Rows with an unclamped ``prediction`` column."""
    return model.transform(rows).drop("vector")


def regressor_of(model):
    """The regressor stage of a fitted pipeline."""
    return model.stages[-1] if hasattr(model, "stages") else model


# ---------------------------------------------------------------------------
# Metrics
# ---------------------------------------------------------------------------


def regression_metrics(predictions: DataFrame, model_name: str, label: str = "sales",
                       prediction: str = "prediction") -> DataFrame:
    """(model, n, rmse, mae, r2): rmse and mae to 2 places, r2 to 4.

    r2 = 1 - SSE/SST; with constant labels it is 1 when every prediction is
    exact and 0 otherwise. One global aggregate.
    """
    err = F.col(label) - F.col(prediction)
    stats = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        F.var_pop(F.col(label)).alias("var"),
    )
    sst = F.col("var") * F.col("n")
    r2 = F.when(sst > 0, 1 - F.col("sse") / sst).when(F.col("sse") == 0, 1.0).otherwise(0.0)
    return stats.select(
        F.lit(model_name).alias("model"),
        F.col("n").cast("bigint").alias("n"),
        F.round(F.sqrt("mse"), 2).alias("rmse"),
        F.round("mae", 2).alias("mae"),
        F.round(r2, 4).alias("r2"),
    )


def select_best(metrics: list[dict]) -> str:
    """Name of the model with the lowest rounded rmse; a tie goes to the
    first listed (the linear model)."""
    best = min(range(len(metrics)), key=lambda i: (metrics[i]["rmse"], i))
    return metrics[best]["model"]


def feature_importance(model, encoder: FeatureEncoder, spark: SparkSession) -> DataFrame:
    """Impurity importance per encoded feature; empty for a linear model."""
    schema = "feature string, importance double"
    model = regressor_of(model)
    if not hasattr(model, "featureImportances"):
        return spark.createDataFrame([], schema)
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(encoder.feature_names(), [float(v) for v in values])), schema)


def top_features(importance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most important features, ranked 1..k (ties by name)."""
    rows = importance.orderBy(F.desc("importance"), F.asc("feature")).limit(k).collect()
    return importance.sparkSession.createDataFrame(
        [(r["feature"], r["importance"], i + 1) for i, r in enumerate(rows)],
        "feature string, importance double, rank int",
    )
