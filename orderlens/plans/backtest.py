"""How well the sales models predict a year they have not seen."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.modeling import FOREST, LINEAR, fit_encoder, fit_model, predict, regression_metrics
from orderlens.session import side_by_side

SCHEMA = (
    "test_year int, model string, train_rows bigint, test_rows bigint, unseen_rows bigint, "
    "rmse double, mae double, r2 double"
)


def backtest_sales_models(clean: DataFrame, forest_params: dict | None = None) -> DataFrame:
    """For every order year but the first: both models learn from all earlier
    years and predict that year.

    Rows whose region or category no earlier year has are counted as unseen and
    left out of the metrics. Years are tested side by side. ``clean`` is read
    several times per year, so pass rows that are stored.
    """
    sizes = {r["order_year"]: r["count"] for r in clean.groupBy("order_year").count().collect()}

    def test_year(year: int) -> list[tuple]:
        results = []
        train = clean.filter(F.col("order_year") < year)
        encoder = fit_encoder(train)
        seen = F.col("region").isin(encoder.regions) & F.col("category").isin(encoder.categories)
        test = clean.filter((F.col("order_year") == year) & F.coalesce(seen, F.lit(False)))
        for name in (LINEAR, FOREST):
            found = regression_metrics(predict(fit_model(train, encoder, name, forest_params), test), name).first()
            metrics = (found["rmse"], found["mae"], found["r2"]) if found["n"] else (None, None, None)
            train_rows = sum(n for y, n in sizes.items() if y < year)
            results.append((year, name, train_rows, found["n"], sizes[year] - found["n"], *metrics))
        return results

    spark = clean.sparkSession
    tested = side_by_side(spark, [partial(test_year, year) for year in sorted(sizes)[1:]])
    return spark.createDataFrame([row for rows in tested for row in rows], SCHEMA)
