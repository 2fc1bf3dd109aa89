"""The saved model bundle: the fitted model, the fitted preprocessing and one
metadata row, in one folder.

Every save writes a new version folder: ``model/`` (MLlib ``PipelineModel``:
the fitted encoder stage and the regressor), ``encoder/`` (slots and fill
values, readable as a table) and, last, ``metadata/`` (model name, feature
names, metrics, known regions and categories, training date). The newest
version with complete metadata is the bundle, so a save that stops halfway
leaves the earlier bundle in place.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.modeling import FOREST, LINEAR, FeatureEncoder
from orderlens.schema import MODEL_FEATURE_NAMES

METADATA_SCHEMA = (
    "model_name string, features array<string>, "
    "metrics array<struct<model:string,rmse:double,mae:double,r2:double>>, "
    "regions array<string>, categories array<string>, trained_on date"
)


class MissingBundleError(FileNotFoundError):
    """Raised when scoring is asked for and no model bundle has been saved."""


@dataclass
class Bundle:
    model_name: str
    model: object
    encoder: FeatureEncoder
    metadata: DataFrame


def _current_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version folder under ``path``."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(path, "version-*/metadata/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    versions = [status.getPath().getParent().getParent().toString() for status in found or []]
    return max(versions, default=None)


def save_bundle(
    spark: SparkSession,
    path: str,
    model_name: str,
    model,
    encoder: FeatureEncoder,
    metrics: list[dict],
    regions: list[str],
    categories: list[str],
    trained_on: dt.date | None = None,
) -> DataFrame:
    """Write the bundle and return its metadata row."""
    now = dt.datetime.now(dt.timezone.utc)
    trained_on = trained_on or now.date()
    version = os.path.join(path, f"version-{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")
    model.write().save(os.path.join(version, "model"))
    encoder.to_table(spark).coalesce(1).write.parquet(os.path.join(version, "encoder"))
    metadata = spark.createDataFrame(
        [
            (
                model_name,
                list(MODEL_FEATURE_NAMES),
                [(m["model"], float(m["rmse"]), float(m["mae"]), float(m["r2"])) for m in metrics],
                list(regions),
                list(categories),
                trained_on,
            )
        ],
        METADATA_SCHEMA,
    )
    metadata.coalesce(1).write.parquet(os.path.join(version, "metadata"))
    return spark.read.parquet(os.path.join(version, "metadata"))


def load_bundle(spark: SparkSession, path: str) -> Bundle | None:
    """The saved bundle, or None when nothing is saved at ``path``."""
    version = _current_version(spark, path)
    if version is None:
        return None
    metadata = spark.read.parquet(os.path.join(version, "metadata"))
    model_name = metadata.select("model_name").first()["model_name"]
    if model_name not in (LINEAR, FOREST):
        raise ValueError(f"unknown model in bundle: {model_name!r}")
    model = PipelineModel.load(os.path.join(version, "model"))
    encoder = model.stages[0].encoder()
    return Bundle(model_name=model_name, model=model, encoder=encoder, metadata=metadata)


def require_bundle(spark: SparkSession, path: str) -> Bundle:
    bundle = load_bundle(spark, path)
    if bundle is None:
        raise MissingBundleError(
            f"no saved model bundle at {path}; run the training job first"
        )
    return bundle


def metadata_metrics(metadata: DataFrame) -> DataFrame:
    """The metrics rows stored in a bundle's metadata."""
    return metadata.select(F.explode("metrics").alias("m")).select("m.*")
