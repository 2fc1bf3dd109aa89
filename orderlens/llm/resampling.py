"""Draws documents that resemble a target corpus, by importance weights.

Runs of words are hashed to buckets. A bucket's gain says how much more common
it is in the target than in the documents, and a document's weight is the mean
gain of its features. The drawing adds seeded Gumbel noise to the weights and
takes the highest sums, which samples without replacement in proportion to the
importance of each document.

Weights are summed bit by bit. Bit j of all bucket counts of a document is one
plane with a bit per bucket, and so is bit k of all gains. The buckets where
both are set add 2 ** (j + k) each, so a popcount of the two planes' AND gives
their share of the sum, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_io import slices, utf8, written

# Texts whose bucket counts a task holds at once.
ROWS_PER_STEP = 128
# Words a worker remembers the bucket of, if they are no longer than LONG_WORD bytes.
CACHED_WORDS = 200_000
LONG_WORD = 64

# Letters and digits stay (A-Z lower-cased), as does all that is not ASCII; the rest parts words.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


class _Buckets(dict):
    """Word -> its bucket."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        bucket = crc32(word) % self.buckets
        if len(word) <= LONG_WORD:
            if len(self) >= CACHED_WORDS:
                frequent = dict(islice(self.items(), CACHED_WORDS // 5))
                self.clear()
                self.update(frequent)
            self[word] = bucket
        return bucket


def feature_buckets(text: bytes, known: _Buckets, longest_run: int) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every run of up to ``longest_run`` words."""
    words = text.translate(_WORD_BYTES).split()
    found = list(map(known.__getitem__, words))
    for n in range(2, longest_run + 1):
        found += [crc32(b" ".join(words[k : k + n])) % known.buckets for k in range(len(words) - n + 1)]
    return len(words), found


def bucket_counts(texts: DataFrame, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                total += np.bincount(feature_buckets(text, known, longest_run)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its share in the target over its
    share in the documents, rounded down; every bucket counts once more than seen."""
    size = len(documents)
    all_documents, all_target = float(documents.sum() + size), float(target.sum() + size)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
            for s, t in zip(documents.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def bit_planes(values: np.ndarray) -> list[np.ndarray]:
    """Bit k of every value, packed into 64-bit words along the last axis."""
    padded = np.zeros((*values.shape[:-1], -(-values.shape[-1] // 64) * 64), values.dtype)
    padded[..., : values.shape[-1]] = values
    n_bits = int(values.max(initial=0)).bit_length()
    return [np.packbits((padded >> k & 1).astype(bool), axis=-1).view(np.uint64) for k in range(n_bits)]


def summed_gains(rows: np.ndarray, buckets: np.ndarray, n_rows: int, gains: list[tuple[int, np.ndarray]], size: int) -> np.ndarray:
    """Sum of gains over each row's features, where feature k is of row
    ``rows[k]`` and in ``buckets[k]``. ``gains`` holds (factor, plane) pairs."""
    width = -(-size // 64) * 64
    places, counts = np.unique(rows * width + buckets, return_counts=True)
    total = np.zeros(n_rows, np.int64)
    for j in range(int(counts.max(initial=0)).bit_length()):
        flags = np.zeros((n_rows, width), bool)
        flags.reshape(-1)[places[counts >> j & 1 > 0]] = True
        some = np.flatnonzero(flags.any(axis=1))
        plane = np.packbits(flags[some], axis=1).view(np.uint64)
        for factor, gain in gains:
            total[some] += (factor << j) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
    return total


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The planes of the positive gains with 2 ** k, then those of the negative with -2 ** k."""
    return [
        (sign << k, plane)
        for sign in (1, -1)
        for k, plane in enumerate(bit_planes(np.maximum(sign * gains, 0)))
    ]


def weigh_documents(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest_run: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII; A-Z is
    lower-cased. The weight is the mean gain of the features, rounded down.
    ``docs`` needs doc_id and text, ``target`` text; other columns are ignored.
    A null text, or one without words, has no features and weight 0. Repeated
    rows and null ids are kept. What is sent around is one number per bucket.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        gain_planes(bucket_gains(bucket_counts(docs, buckets, longest_run), bucket_counts(target, buckets, longest_run)))
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(buckets)
        for batch in slices(batches, ROWS_PER_STEP):
            n_words, found = zip(*(feature_buckets(text, known, longest_run) for text in utf8(batch.column(1))), strict=True)
            sizes = np.array([len(f) for f in found], np.int64)
            flat = np.concatenate([np.array(f, np.int64) for f in found])
            sums = summed_gains(np.repeat(np.arange(len(sizes)), sizes), flat, len(sizes), gains.value, buckets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int, doc_id: str = "doc_id") -> Column:
    """A thousand times a Gumbel draw fixed by the seed and the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    seed: int = 2024,
    min_words: int = 20,
    buckets: int = 10_000,
    longest_run: int = 1,
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) are drawn: those with the highest scores, ties to the smaller
    doc_id. rank numbers them from 1 and is null for all others. A row without
    doc_id has no score and is never drawn. Weights are those of
    ``weigh_documents``, which also says how odd texts are taken.
    """
    weighed = weigh_documents(docs, target, buckets, longest_run)
    scored = written(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)), "resampling-scores")
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()

    # Scores are whole numbers within the range of gains and noise, so that there
    # are some ten thousand of them at most, however many documents there are.
    levels = scored.where(able).groupBy("score").count().orderBy(F.desc("score")).toArrow()
    counts = levels["count"].to_numpy()
    reached = counts.cumsum()
    n_drawn = int(counts.sum()) * percent // 100
    last = int(np.searchsorted(reached, n_drawn)) if n_drawn else -1
    higher = docs.sparkSession.createDataFrame(
        list(zip(levels["score"].to_pylist()[: last + 1], (reached - counts).tolist()[: last + 1], strict=True)), "score long, higher long"
    )
    columns = ("doc_id", "n_features", "weight", "score")
    lowest = levels["score"][last].as_py() if n_drawn else None
    drawn = able & (F.col("score") >= lowest) if n_drawn else F.lit(False)
    place = F.expr("higher + row_number() over (partition by score order by doc_id)")
    ranked = scored.where(drawn).join(F.broadcast(higher), "score").select(*columns, place.alias("rank"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank"))).unionByName(
        scored.where(~F.coalesce(drawn, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
