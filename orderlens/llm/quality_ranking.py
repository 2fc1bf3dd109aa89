"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model gives each document a score that is linear in a few
surface features; the chance that one document is preferred to another is the
logistic function of their score difference. A quantile of the scores of
labelled documents then splits good from poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_io import lists_of, slices, utf8, written
from orderlens.operators.quantiles import exact_quantiles, in_value_order

# Labelled documents that are paired with each other, in one task.
GROUP_DOCUMENTS = 20_000
# Each document of the rarer label meets this many of the other.
PAIRS_PER_DOCUMENT = 20
THRESHOLD = 0.3

BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "decoration": b"#*$%&=~^_",
    "separators": b"|<>",
    "emphasis": b"!?",
    "stops": b".,;:",
    "lines": b"\n",
}
FEATURES = [*BYTE_GROUPS, "word_length", "repetition", "length"]


def features(text: bytes) -> list[float]:
    """Surface features of a text, each between 0 and about 1."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    per_word = [min(1.0, float(counts[list(group)].sum()) / n) for group in BYTE_GROUPS.values()]
    # Distinct words grow more slowly than the text; the power evens that out.
    repetition = 1 - min(1.0, len(set(words)) / n**0.85)
    return [*per_word, min(1.0, len(text) / n / 20), repetition, min(1.0, np.log1p(n) / 10)]


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    cut: float  # score of the quantile that parts the labels

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``THRESHOLD`` lies at the cut."""
        raw = np.clip(rows @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)
        return 1 / (1 + np.exp(-raw))


def with_features(docs: DataFrame) -> DataFrame:
    """The first column of ``docs`` and the features of text, the second."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [features(text) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["key", "features"]
            )

    return docs.mapInArrow(extract, "key long, features array<double>")


def gaps(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """Feature differences, preferred minus other, of drawn pairs."""
    if not len(good) or not len(poor):
        return np.zeros((0, len(FEATURES)))
    draw = np.random.default_rng(0)
    few, many = sorted((good, poor), key=len)
    left = np.repeat(few, PAIRS_PER_DOCUMENT, axis=0)
    right = many[draw.integers(0, len(many), len(left))]
    return left - right if few is good else right - left


def labelled_features(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """``marked`` rows with the features of their text in ``docs``. Only these,
    not the texts, meet the labels, so that little is moved however many labels there are."""
    return with_features(docs.select("doc_id", "text")).withColumnRenamed("key", "doc_id").join(marked, "doc_id")


def labelled_groups(docs: DataFrame, labels: DataFrame, group_size: int) -> DataFrame:
    """The features of all labelled documents in random groups of about
    ``group_size``, each a row of two flat lists: good and poor."""
    marked = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("long").alias("quality"))
    n_groups = max(1, -(-marked.count() // group_size))
    group = F.pmod(F.xxhash64("doc_id"), F.lit(n_groups))
    found = labelled_features(docs, marked).select((group * 2 + F.col("quality")).alias("key"), "features")

    def collect_group(table: pa.Table) -> pa.Table:
        quality = table["key"].to_numpy() % 2
        rows = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
        rows, quality = (x[np.lexsort([*rows.T, quality])] for x in (rows, quality))  # whatever order the rows come in
        return pa.table({name: lists_of([rows[quality == k].ravel()], pa.float64()) for k, name in ((1, "good"), (0, "poor"))})

    grouped = found.groupBy(F.expr("key div 2")).applyInArrow(collect_group, "good array<double>, poor array<double>")
    return written(grouped, "labelled-features")


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield tuple(column[k].values.to_numpy().reshape(-1, len(FEATURES)) for column in batch.columns)


def fit_pairs(groups: DataFrame, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of the Bradley-Terry model by Newton's method on the logistic loss
    of pairs within the groups; each step adds up the groups' slopes and curves."""
    width = len(FEATURES)
    weights = np.zeros(width)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for good, poor in _features_of(batches):
            gap = gaps(good, poor)
            lost = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
            curve = (gap * (lost * (1 - lost))[:, None]).T @ gap
            packed = np.concatenate([[len(gap)], gap.T @ lost, curve.ravel()])
            yield pa.RecordBatch.from_arrays([lists_of([packed], pa.float64())], names=["sums"])

    for _ in range(steps):
        found = [F.sum(F.get("sums", k)) for k in range(1 + width + width * width)]
        n, *rest = groups.mapInArrow(sums, "sums array<double>").agg(*found).first()
        if not n:
            break
        slope = np.array(rest[:width]) / n - ridge * weights
        curve = np.array(rest[width:]).reshape(width, width) / n + ridge * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, group_size: int = GROUP_DOCUMENTS) -> QualityModel:
    """Fit on ``labels`` (doc_id, quality 0 or 1) joined to the texts of ``docs``.

    Every label is used: pairs are drawn within random groups of about
    ``group_size`` documents, and the cut is the exact quantile of all their
    scores. Null labels are skipped, a null text has all features 0. With one
    label only, every document gets the same score.
    """
    groups = labelled_groups(docs, labels, group_size)
    weights = fit_pairs(groups)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for good, poor in _features_of(batches):
            raw = np.concatenate([good, poor]) @ weights
            yield pa.RecordBatch.from_arrays([pa.array(raw)], names=["number"])

    n_good, n_poor = groups.agg(*[F.coalesce(F.sum(F.size(k)), F.lit(0)) for k in ("good", "poor")]).first()
    if not n_good + n_poor:
        return QualityModel(weights, 0.0)
    counts = groups.mapInArrow(scores, "number double").groupBy(F.lit("score").alias("column_name"), "number").agg(F.count("*").alias("n"))
    ordered = in_value_order(counts).persist(StorageLevel.DISK_ONLY)
    try:
        cut = exact_quantiles(ordered, [n_poor / (n_good + n_poor)])["score"][0]
    finally:
        ordered.unpersist()
    return QualityModel(weights, cut)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``THRESHOLD`` up) per row.

    Needs doc_id and text; other columns are ignored. Null and empty texts are
    scored alike; repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = np.array([features(text) for text in utf8(batch.column(1))]).reshape(-1, len(FEATURES))
            scores = shared.value.score(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
