"""Near-duplicate documents by b-bit MinHash.

A text is its set of five-word shingles. The minima of many hash functions over
the set are cut into bands; documents that agree on a band are candidates. Only
two low bits of each minimum are kept, packed into four integers, and a count
of differing bits estimates the similarity of a candidate pair before the full
sets are compared.

Documents with equal sets are one node from the start. Inside a band bucket,
every document is compared to the bucket's most central one, which settles
nearly all of a large group with one comparison each. Only documents that this
leaves open meet the others, and only if enough of their shingles occur
elsewhere in their buckets at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderlens.llm.components import connected_components
from orderlens.llm.shingles import shingle_set
from orderlens.llm.text_io import lists_of, slices, utf8, written

# 25 bands of 5 minima miss a pair of similarity 0.85 once in two million times.
BANDS, ROWS = 25, 5
HASHES = 128
LOW_BITS = 2
# Five standard deviations of the estimate: pairs further below are no links.
ESTIMATE_MARGIN = 0.2

_draw = np.random.default_rng(7)
_FACTORS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(least, (values[start : start + 1024] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def packed_low_bits(least: np.ndarray) -> np.ndarray:
    """The two low bits of each minimum, 32 of them to an integer."""
    low = (least & np.uint32(3)).astype(np.uint64).reshape(-1, 32)
    return (low << np.arange(0, 64, LOW_BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands never meet on purpose."""
    rows = least[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = (key ^ rows[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, keys, low, bands = [], [], [], []
        for text in utf8(batch.column(1)):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            if len(shingles):
                least = minima(shingles)
                keys.append(xxh3_128_digest(shingles.tobytes()))
                low.append(packed_low_bits(least))
                bands.append(band_keys(least))
            else:
                keys.append(None)
                low.append(np.zeros(0, np.int64))
                bands.append(np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists_of(low, pa.int64()), lists_of(bands, pa.int64())],
            names=["doc_id", "n_shingles", "set_key", "low_bits", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingle_set(text).view(np.int64) for text in utf8(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), lists_of(sets, pa.int64())], names=["id", "shingles"])


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity from packed low bits, corrected for chance agreement."""
    differing = F.lit(0)
    for k in range(HASHES // 32):
        changed = F.col(left)[k].bitwiseXOR(F.col(right)[k])
        either = changed.bitwiseOR(F.shiftrightunsigned(changed, 1))
        differing = differing + F.bit_count(either.bitwiseAND(F.lit(0x5555555555555555)))
    chance = 1 / (1 << LOW_BITS)
    return (1 - differing / HASHES - chance) / (1 - chance)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("total"))
        .where(100 * F.col("common") >= percent * (F.col("total") - F.col("common")))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Two texts are linked when their sets of five-word shingles share at least
    ``percent`` in a hundred of their union. component_id is the smallest
    doc_id reachable over links; kept marks that document.

    Needs doc_id and text; other columns are ignored. A null or empty text has
    no shingles and is linked to nothing; a text of fewer than five words is
    one shingle. Repeated rows share their component. A row without doc_id
    joins the component of an equal text, or has none.
    """
    signed = written(
        docs.select("doc_id", "text").mapInArrow(
            _signed, "doc_id long, n_shingles long, set_key binary, low_bits array<long>, bands array<long>"
        ),
        "signatures",
    )
    # One node per distinct set, named by its smallest document.
    nodes = written(
        signed.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "low_bits", "bands")).alias("node"))
        .select("set_key", F.col("node.doc_id").alias("id"), "node.n_shingles", "node.low_bits", "node.bands"),
        "distinct-sets",
    )
    links = _node_links(docs, nodes, percent)
    components = connected_components(links)
    found = (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(nodes.select("set_key", "id"), "set_key", "left")
        .join(components, "id", "left")
    )
    component = F.coalesce("component", "id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _node_links(docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    entries = nodes.select("id", F.explode("bands").alias("bucket"))
    sizes = written(entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = written(entries.join(sizes, "bucket"), "bucket-members")
    # A document that many others agree with in many bands is central to them.
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = written(
        members.join(weights, "id")
        .groupBy("bucket", "n")
        .agg(F.max(F.struct("weight", -F.col("id"))).alias("top"))
        .select("bucket", "n", (-F.col("top.col2")).alias("hub")),
        "bucket-hubs",
    )
    texts = docs.select("doc_id", "text").join(weights.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = written(texts.dropDuplicates(["doc_id"]).mapInArrow(_sets, "id long, shingles array<long>"), "shingle-sets")

    least = percent / 100 - ESTIMATE_MARGIN
    low = nodes.select("id", "n_shingles", "low_bits", "bands")
    a = low.select(F.col("id").alias("a"), F.col("low_bits").alias("a_low"))
    b = low.select(F.col("id").alias("b"), F.col("low_bits").alias("b_low"))
    to_hub = members.drop("n").join(hubs, "bucket").where("id <> hub")
    pairs = to_hub.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    likely = pairs.join(a, "a").join(b, "b").where(estimated_similarity("a_low", "b_low") >= least)
    first = written(_links(likely.select("a", "b"), sets, percent), "links")

    # Members that their hub did not settle may still be linked to one another.
    settled = first.select(F.col("a").alias("id"), F.col("b").alias("hub"), F.lit(True).alias("settled"))
    open_members = to_hub.where("n > 2").join(settled, ["id", "hub"], "left").select(
        "bucket", "id", F.coalesce("settled", F.lit(False)).alias("settled")
    )
    open_buckets = written(open_members.groupBy("bucket").agg(F.bool_and("settled").alias("done")).where("not done").select("bucket"), "open-buckets")
    open_members = written(open_members.join(open_buckets, "bucket"), "open-members")

    # Shingles that no other open document holds can't be shared by a link.
    held = written(
        sets.join(open_members.select("id").distinct(), "id", "left_semi").select("id", F.explode("shingles").alias("shingle")),
        "open-shingles",
    )
    shared = written(held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle"), "shared-shingles")
    able = (
        held.join(shared, "shingle")
        .groupBy("id")
        .agg(F.count("*").alias("able"))
        .join(low, "id")
        .where(100 * F.col("able") >= percent * F.col("n_shingles"))
    )
    candidates = written(open_members.join(able, "id"), "open-candidates")
    sides = ("id", "settled", "able", "n_shingles", "low_bits", "bands")
    left = candidates.where("not settled").select("bucket", *[F.col(c).alias(f"a_{c}") for c in sides])
    right = candidates.select("bucket", *[F.col(c).alias(f"b_{c}") for c in sides])
    most_common = F.least("a_able", "b_able")
    rest = (
        left.join(right, "bucket")
        .where("b_settled or a_id < b_id")
        .where((100 + percent) * most_common >= percent * (F.col("a_n_shingles") + F.col("b_n_shingles")))
        .where(estimated_similarity("a_low_bits", "b_low_bits") >= least)
        # A pair that agrees in many bands is taken up in the first of them. If
        # both are settled there, they are connected already.
        .where(F.array_intersect("a_bands", "b_bands")[0] == F.col("bucket"))
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
        .distinct()
    )
    return first.unionByName(written(_links(rest, sets, percent), "links"))
