"""Document fingerprints from mid-frequency terms (I-Match with random lexicons).

Terms that are neither common nor rare in the corpus identify a text and
survive light edits. Each series of a fingerprint draws ever sparser random
subsets of that lexicon and hashes the sorted terms a text has in the sparsest
subset that still holds one. Equal texts agree in all series, similar texts in
a share of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.shingles import word_hashes
from orderlens.llm.text_io import slices, utf8, written

SERIES = 48
# Texts with fewer terms in the band are fingerprinted by all their terms.
LEAST_TERMS = 8
# Band of inverse document frequency: in a tenth to half a percent of texts.
MIN_IDF, MAX_IDF = 2.3, 5.3

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, SERIES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def lexicon(docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> np.ndarray:
    """Sorted hashes of the terms whose inverse document frequency, ln(texts /
    texts with the term), lies in the band.

    Each task counts all its texts and reports terms in at least a tenth of
    the share that the band asks for, so counts are at most that tenth short.
    The lexicon has at most e**max_idf times as many terms as a text has on
    average, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = Counter(), 0
        for batch in slices(batches):
            texts += batch.num_rows
            for text in utf8(batch.column(0)):
                seen.update(np.unique(word_hashes(text)).tolist())
        least = texts * np.exp(-max_idf) / 10
        often = [(term, n) for term, n in seen.items() if n >= least]
        terms = np.array([term for term, _ in often], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array([n for _, n in often], pa.int64())], names=["term", "n"])

    total = docs.count()
    found = (
        docs.select("text")
        .mapInArrow(count, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .where(F.log(total / F.col("n")).between(min_idf, max_idf))
        .select("term")
        .toArrow()
    )
    return np.sort(found["term"].to_numpy().view(np.uint64))


def fingerprint(text: bytes, band: np.ndarray) -> np.ndarray:
    """16 bits for each series; all zero for a text without words."""
    terms = np.unique(word_hashes(text))
    if len(band) and len(terms):
        known = terms[band[np.minimum(np.searchsorted(band, terms), len(band) - 1)] == terms]
        terms = known if len(known) >= LEAST_TERMS else terms
    if not len(terms):
        return np.zeros(SERIES, np.uint16)
    print_ = np.zeros(SERIES, np.uint64)
    draws = [(part := terms[k : k + 1024, None] * _FACTORS) ^ (part >> np.uint64(31)) for k in range(0, len(terms), 1024)]
    lowest = np.min([(d >> np.uint64(32)).min(axis=0) for d in draws], axis=0)
    # The sparsest subset with a term of this text: draws below a power of two.
    limit = np.exp2(np.floor(np.log2(lowest + 1.0)) + 1)
    for drawn in draws:
        inside = (drawn >> np.uint64(32)) < limit
        print_ += (drawn * np.uint64(0x9E3779B97F4A7C15) * inside).sum(axis=0, dtype=np.uint64)
    print_ ^= print_ >> np.uint64(29)
    return (print_ * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of series in which two fingerprints agree."""
    return float((a == b).mean())


def edited_text(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double, part int, edge string, edge_text binary"
)
_KINDS = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.binary()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(_KINDS)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, _KINDS, strict=True)], names=[f.split()[0] for f in _SCHEMA.split(", ")]
    )


def _compared(doc_id, text: bytes, own: np.ndarray, following: bytes, other: np.ndarray, band: np.ndarray) -> tuple:
    whole = text.decode()
    edited = edited_text(whole, following.decode()).encode()
    changed = fingerprint(edited, band)
    return (
        doc_id,
        len(whole),
        sha256(edited).digest(),
        own.tobytes(),
        changed.tobytes(),
        likeness(own, changed),
        likeness(own, other),
        *(None, None, None),
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and how well it tells edits from other texts.

    Each text is compared to an edited copy, whose second half is replaced by
    the start of the next document (by doc_id; the first follows the last), and
    to that next document itself. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (0 to 1).

    Needs doc_id and text; other columns are ignored. A null text counts as
    empty; empty texts share one fingerprint. Rows without doc_id sort first;
    of rows with equal ids, the shorter text comes first. A single document
    follows itself.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(lexicon(docs))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, part, last = shared.value, TaskContext.get().partitionId(), None
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                own = fingerprint(text, band)
                if last is None:
                    rows.append((doc_id, *[None] * 6, part, "first", text))
                else:
                    rows.append(_compared(*last, text, own, band))
                last = (doc_id, text, own)
            yield _batch(rows)
        if last is not None:
            yield _batch([(last[0], *[None] * 6, part, "last", last[1])])

    def compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The last text of each task against the first of the next one."""
        band, start, last = shared.value, None, None
        for batch in slices(batches):
            rows = []
            for doc_id, edge, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), strict=True):
                own = fingerprint(text, band)
                if edge == "last":
                    last = (doc_id, text, own)
                elif last is None:
                    start = (text, own)
                else:
                    rows.append(_compared(*last, text, own, band))
            yield _batch(rows)
        if last is not None:
            yield _batch([_compared(*last, *start, band)])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("text"), "text")
    table = written(ordered.mapInArrow(compare, _SCHEMA), "fingerprints")
    # Two texts per task remain, few enough to compare in one.
    edges = table.where("edge is not null").select("doc_id", "edge", "edge_text", "part").coalesce(1).sortWithinPartitions("part", "edge")
    result = table.where("edge is null").unionByName(edges.drop("part").mapInArrow(compare_edges, _SCHEMA))
    return result.select(
        "doc_id",
        "n_chars",
        *[F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")],
        "near_edited",
        "near_next",
    )
