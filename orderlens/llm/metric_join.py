"""Links between documents whose shingle sets are alike, found in metric space.

1 - |a ∩ b| / |a ∪ b| is a distance that obeys the triangle inequality. The join
divides the sets into regions around pivots and compares sets within regions
only:

* Sets whose shingles hardly occur elsewhere are within reach of nothing and drop
  out. Two sets within reach of each other share one of their rarest shingles.
  Each such shingle spans a region: the sets that hold it among their rarest.
* In every region, one set is the pivot and all others are measured against it.
  Those within reach are linked to it. The rest is divided again, into the sets
  near the pivot and those far from it. The triangle inequality says which sets
  close to the border belong to both.
* Regions of few pairs, and those that do not fall apart, are compared pair by
  pair. Pairs whose distances to the pivot differ by more than the reach, or
  that can't share enough shingles, are left out unseen.

Distances to pivots are measured on outlines, which keep 16 bits of every
shingle. Outlines are never further apart than the sets themselves, so no link
is lost; links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderlens.llm.components import connected_components
from orderlens.llm.shingles import shingle_set
from orderlens.llm.text_io import lists_of, slices, utf8, written

# So many in a hundred shingles, beyond the ones needed to meet at all, are looked
# up elsewhere as well; two linked sets have at least these in common.
EXTRA_PERCENT = 10
# Distance from a pivot at which its region ends.
REGION_RADIUS = 0.5
# Regions of up to so many sets squared are compared pair by pair, and larger ones
# after so many divisions.
SMALL_REGION = 32
DIVISIONS = 4


def n_first(size: int, percent: int) -> int:
    """How many first shingles of a set of ``size`` must be looked at to share
    one with every set that has ``percent`` in a hundred in common."""
    return size - -(-size * percent // 100) + 1


def _set_rows(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, ids, first = [], [], []
            for text in utf8(batch.column(1)):
                shingles = shingle_set(text)
                size = len(shingles)
                sizes.append(size)
                ids.append(xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if size else None)
                first.append(shingles[: n_first(size, percent) + size * EXTRA_PERCENT // 100 if size else 0].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists_of(first, pa.int64())],
                names=["doc_id", "n_shingles", "id", "first"],
            )

    return rows


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 classes of shingles, whether the set has an odd number of
    them. Two sets differ in at least as many shingles as in parities."""
    counts = np.bincount((shingles & np.uint64(511)).astype(np.int64), minlength=512)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of every text, their parities, and their outline: the highest 16
    bits of each."""
    for batch in slices(batches):
        sets = [shingle_set(text) for text in utf8(batch.column(1))]
        outlines = [(s >> np.uint64(48)).astype(np.uint16).tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(outlines, pa.binary()), lists_of([parities(s) for s in sets], pa.int64()), lists_of([s.view(np.int64) for s in sets], pa.int64())],
            names=["id", "size", "outline", "odd", "hashes"],
        )


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard distance of two sorted collections; a value counts as often as it occurs."""
    if len(a) > len(b):
        a, b = b, a
    held = np.searchsorted(b, a, "right") - np.searchsorted(b, a, "left")
    common = int((held > np.arange(len(a)) - np.searchsorted(a, a, "left")).sum())
    return 1 - common / (len(a) + len(b) - common)


def _outline_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sides = zip(*([np.frombuffer(x.as_py(), np.uint16) for x in batch.column(k)] for k in (2, 3)), strict=True)
        found = pa.array([distance(a, b) for a, b in sides], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names=["a", "b", "distance"])


def measure(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """a, b, the distance of their outlines, and linked, for every pair (a, b)."""

    def with_sets(some: DataFrame, column: str) -> DataFrame:
        a, b = (sets.select(F.col("id").alias(x), F.col(column).alias(f"{x}_set")) for x in "ab")
        return some.select("a", "b").join(a, "a").join(b, "b").select("a", "b", "a_set", "b_set")

    outlined = written(with_sets(pairs, "outline").mapInArrow(_outline_distances, "a long, b long, distance double"), "outline-distances")
    close = with_sets(outlined.where(F.col("distance") <= 1 - percent / 100 + 1e-9), "hashes")
    common = F.size(F.array_intersect("a_set", "b_set"))
    linked = close.where((100 + percent) * common >= percent * (F.size("a_set") + F.size("b_set"))).select("a", "b", F.lit(True).alias("linked"))
    return written(outlined.join(linked, ["a", "b"], "left").fillna(False, ["linked"]), "measured-pairs")


def promising_sets(signed: DataFrame) -> DataFrame:
    """id of the sets that have enough of their first shingles in common with others."""
    needed = F.greatest(F.floor(F.col("n_shingles") * EXTRA_PERCENT / 100), F.lit(1)).alias("needed")
    entries = signed.select("id", needed, F.explode("first").alias("shingle"))
    return _enough_shared(entries, "shared-first-shingles").select("id").distinct()


def _enough_shared(entries: DataFrame, name: str) -> DataFrame:
    """Rows of ``entries`` (id, needed, shingle) whose shingle several sets hold,
    for sets with at least ``needed`` of them; n_holders and shared count both.

    Sets that drop out no longer count for the others, so it is done twice.
    """
    for _ in range(2):
        holders = entries.select("shingle", "id").groupBy("shingle").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("n_holders"))
        held = written(entries.select("id", "needed", "shingle").join(holders.where("least < most").drop("least", "most"), "shingle").distinct(), name)
        able = held.groupBy("id", "needed").agg(F.count("*").alias("shared")).where("shared >= needed")
        entries = held.join(able.select("id", "shared"), "id")
    return written(entries, name)


def rare_regions(sets: DataFrame, percent: int) -> DataFrame:
    """region, id, size, odd (parities), common and lead: the sets that hold a shingle among
    their rarest. Sets that have no rarer shingle in common have ``common`` at most.

    A set within reach has more in common with a larger one than with a smaller
    one, so that fewer of its rarest shingles must be looked at: there it leads.
    """
    needed = F.ceil(F.col("size") * percent / 100)
    entries = _enough_shared(sets.select("id", "size", needed.alias("needed"), F.explode("hashes").alias("shingle")), "shared-shingles")
    # A text's own shingles alone are ranked together. Those that nothing else holds are its very rarest.
    rank = F.expr("row_number() over (partition by id order by n_holders, shingle)")
    ranked = entries.join(sets.select("id", "size", "odd"), "id").withColumn("rank", rank)
    common = F.col("shared") - F.col("rank") + 1
    lead = common >= F.ceil(2 * percent * F.col("size") / (100 + percent))
    return ranked.where(common >= F.col("needed")).select(
        F.col("shingle").alias("region"), "id", "size", "odd", common.alias("common"), lead.alias("lead")
    )


def _within(regions: DataFrame, percent: int) -> DataFrame:
    """Pairs of a leading set and a larger one of its region that may be within
    reach and are not linked yet."""
    columns = ("id", "size", "odd", "common", "anchor", "away")
    a, b = (some.select("region", *[F.col(c).alias(f"{x}_{c}") for c in columns]) for x, some in (("a", regions.where("lead")), ("b", regions)))
    most_common = F.least("a_common", "b_common")
    differing = sum(F.bit_count(F.col("a_odd")[k].bitwiseXOR(F.col("b_odd")[k])) for k in range(8))
    return (
        a.join(b, "region")
        .where("(a_size < b_size or a_size = b_size and a_id < b_id) and not coalesce(a_anchor = b_anchor, false)")
        .where(F.abs(F.col("a_away") - F.col("b_away")) <= 1 - percent / 100 + 1e-9)
        .where((100 + percent) * most_common >= percent * (F.col("a_size") + F.col("b_size")))
        .where((100 + percent) * differing <= (100 - percent) * (F.col("a_size") + F.col("b_size")))
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
        .distinct()
    )


def metric_links(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """a and b: links that connect all sets within reach of each other."""
    reach = 1 - percent / 100 + 1e-9
    about = ("id", "size", "odd", "common", "lead")
    sizes = regions.groupBy("region").agg(F.count("*").alias("n"), F.count_if("lead").alias("leading")).where("n > 1 and leading > 0")
    regions = written(regions.join(sizes, "region"), "regions")
    links = [regions.select(F.col("id").alias("a"), F.col("id").alias("b"))]
    for division in range(1, DIVISIONS + 1):
        # A set that shares many large regions is central to them, and so the pivot of most.
        central = regions.groupBy("id").agg(F.sum("n").alias("weight"))
        pivots = (
            regions.join(central, "id")
            .groupBy("region")
            .agg(F.max(F.struct("weight", "id")).alias("top"))
            .select("region", F.col("top.id").alias("pivot"))
        )
        # The pivot meets all others of its region and leaves it.
        others = regions.select("region", *about).join(pivots, "region").where("id <> pivot")
        measured = measure(others.select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), sets, percent)
        links.append(measured.where("linked").select("a", "b"))

        placed = others.join(
            measured.select(F.col("a").alias("id"), F.col("b").alias("pivot"), F.col("distance").alias("away"), F.when(F.col("linked"), F.col("b")).alias("anchor")),
            ["id", "pivot"],
        )
        sides = F.array(
            F.when(F.col("away") <= REGION_RADIUS + reach, F.lit("near")), F.when(F.col("away") > REGION_RADIUS - reach, F.lit("far"))
        )
        divided = written(
            placed.withColumn("side", F.explode(F.array_compact(sides))).select(F.xxhash64("region", "side").alias("region"), *about, "anchor", "away"),
            "divided-regions",
        )
        unsettled = (
            divided.groupBy("region")
            .agg(F.count("*").alias("n"), F.count_if("lead").alias("leading"), F.count("anchor").alias("anchored"))
            .where("n > 1 and leading > 0 and anchored < n")
        )
        regions = written(divided.join(unsettled.select("region", "n", "leading"), "region"), "regions")
        done = F.col("n") * F.col("leading") <= SMALL_REGION**2 if division < DIVISIONS else F.lit(True)
        links.append(measure(_within(regions.where(done), percent), sets, percent).where("linked").select("a", "b"))
        regions = regions.where(~done)
        if regions.isEmpty():
            break
    found, *rest = links
    for some in rest:
        found = found.unionByName(some)
    return found.where("a <> b")


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row.

    A text is its set of five-word shingles; a text of fewer words is one
    shingle. Texts are linked when at least ``percent`` in a hundred of the
    shingles of both are shared, and component_id is the smallest doc_id
    reachable over links.

    Needs doc_id and text; other columns are ignored. A null text, or one
    without words, has no shingles and is linked to nothing. Repeated rows share
    their component. A row without doc_id takes the component of its set, which
    is null if no row of it has a doc_id.
    """
    signed = written(
        docs.select("doc_id", "text").mapInArrow(_set_rows(percent), "doc_id long, n_shingles long, id long, first array<long>"),
        "shingle-sets",
    )
    left = promising_sets(signed.where("id is not null"))
    # One text for each set that is left.
    chosen = signed.select("id", "doc_id").join(left, "id").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("id", "text")
    sets = written(texts.mapInArrow(_full_sets, "id long, size long, outline binary, odd array<long>, hashes array<long>"), "full-sets")
    regions = written(rare_regions(sets, percent), "rare-regions")
    components = connected_components(metric_links(regions, sets, percent)).withColumnRenamed("component", "class")
    found = signed.select("doc_id", "n_shingles", "id").join(components, "id", "left").withColumn("class", F.coalesce("class", "id"))
    smallest = found.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "class", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
