"""The feature encoder as an MLlib pipeline stage.

``OrderFeatureEncoder`` learns the fill values (modes of region and
category, medians of quantity, profit and month) and the indicator slots
from the rows it is fitted on; ``OrderFeatureEncoderModel`` adds the
feature vector column. Both persist with the rest of a ``PipelineModel``, so
a saved pipeline carries its preprocessing and its regressor together.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from orderlens.operators.modeling import FeatureEncoder, fit_encoder


class _EncoderParams(Params):
    outputCol = Param(Params._dummy(), "outputCol", "name of the feature vector column",
                      typeConverter=TypeConverters.toString)
    dropFirst = Param(Params._dummy(), "dropFirst",
                      "leave out the first region and category slot (full rank with an intercept)",
                      typeConverter=TypeConverters.toBoolean)
    slotNumbers = Param(Params._dummy(), "slotNumbers",
                        "an array with the numbers of both slots in place of indicators",
                        typeConverter=TypeConverters.toBoolean)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(outputCol="vector", dropFirst=False, slotNumbers=False)


class OrderFeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns fills and slots from training rows of clean orders."""

    @keyword_only
    def __init__(self, *, outputCol: str = "vector", dropFirst: bool = False) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "OrderFeatureEncoderModel":
        return OrderFeatureEncoderModel.from_encoder(
            fit_encoder(dataset),
            drop_first=self.getOrDefault("dropFirst"),
            output_col=self.getOrDefault("outputCol"),
        )


class OrderFeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the feature vector: region slots, category slots, quantity,
    profit, order month, with missing inputs filled."""

    regions = Param(Params._dummy(), "regions", "region slot values in order",
                    typeConverter=TypeConverters.toListString)
    categories = Param(Params._dummy(), "categories", "category slot values in order",
                       typeConverter=TypeConverters.toListString)
    fills = Param(Params._dummy(), "fills", "fill value per model input, as JSON",
                  typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, regions=None, categories=None, fills: str = "{}",
                 outputCol: str = "vector", dropFirst: bool = False, slotNumbers: bool = False) -> None:
        super().__init__()
        self._setDefault(regions=[], categories=[], fills="{}")
        self._set(**self._input_kwargs)

    @classmethod
    def from_encoder(cls, encoder: FeatureEncoder, drop_first: bool = False,
                     output_col: str = "vector", slot_numbers: bool = False) -> "OrderFeatureEncoderModel":
        return cls(
            regions=list(encoder.regions),
            categories=list(encoder.categories),
            fills=json.dumps(encoder.fills),
            outputCol=output_col,
            dropFirst=drop_first,
            slotNumbers=slot_numbers,
        )

    def encoder(self) -> FeatureEncoder:
        return FeatureEncoder(
            regions=list(self.getOrDefault("regions")),
            categories=list(self.getOrDefault("categories")),
            fills=json.loads(self.getOrDefault("fills")),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder = self.encoder()
        if self.getOrDefault("slotNumbers"):
            vector = encoder.slot_array()
        else:
            vector = array_to_vector(encoder.feature_array(drop_first=self.getOrDefault("dropFirst")))
        return dataset.withColumn(self.getOrDefault("outputCol"), vector)
