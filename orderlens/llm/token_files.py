"""Token ids of a corpus as ORC files, in document order.

ORC run-length encodes the integer ids, splits files into stripes that tasks
read in parallel, and keeps row indexes and Bloom filters on the document id,
so that a lookup of a few documents skips nearly all data.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text_io import lists_of, slices, utf8
from orderlens.llm.tokens import text_encoder

ORC_OPTIONS = {
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write each document's ids followed by ``end_id``, ordered by doc_id.

    Files hold doc_id, the file's number in document order (part), the ids
    written to the file before the document (part_start), n_tokens and ids.
    ``docs`` needs doc_id and text; other columns are ignored. A null or empty
    text is its end token alone; rows with equal ids stay next to each other.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = text_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [np.frombuffer(encoder.packed_ids(text) + end, dtype="<i4") for text in utf8(batch.column(1))]
            sizes = np.array([len(x) for x in ids], dtype=np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(sizes), lists_of(ids, pa.int32())],
                names=["doc_id", "part", "part_start", "n_tokens", "ids"],
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = ordered.mapInArrow(encode, "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
    tokens.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of each document."""
    files = spark.read.orc(path)
    # One row per file: a running total over them places each file in the corpus.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    bases = totals.select("part", before.alias("base"))
    return files.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "ids"
    )


def token_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start, number and CRC-32 of the ids (as little-endian 32-bit integers)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = batch.column(2)
            at = column.offsets.to_numpy()
            ids = column.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.select("doc_id", "start", "ids").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
