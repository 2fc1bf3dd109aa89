"""Passages that repeat across documents, exactly or with small edits.

Short runs of words are sampled from every text as seeds. Where all seeds of a
stretch stand in other documents too, every run of the shortest passage length
is hashed as well. A seed or run that several documents share is matched with
its first place in its first document only, so a passage found in thousands of documents yields
one match per place. Seeds find edited passages; runs find every exact one, also
where earlier documents hold parts of it. The matches of a pair of documents
are chained in reading order, with a cost for gaps, and each chain is aligned
word by word to measure the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.shingles import window_hashes, word_hashes
from orderlens.llm.text_io import brief_shuffles, slices, utf8, written, written_for_now

SEED_WORDS = 5
# One in so many runs of SEED_WORDS words is a seed.
SEED_SPACING = 3
# Shared seeds, and documents to align, are noted in 2 ** FILTER_BITS bits, whatever the corpus size. A
# crowded filter lets more rows through to the joins; it never hides a needed one.
FILTER_BITS = 27
# Words skipped in either text cost this share of a matched word.
GAP_COST = 0.1
MAX_GAP = 40

PASSAGE_SCHEMA = (
    "doc_id long, start_char int, n_chars int, start_word int, n_words int, "
    "first_doc_id long, first_start_word int, first_n_words int, similarity double"
)


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes of a text and the word positions where they stand.

    The hash alone decides what is a seed, so equal words give equal seeds
    whatever stands around them.
    """
    if len(words) < SEED_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = window_hashes(words, SEED_WORDS)
    at = np.flatnonzero(hashes % np.uint64(SEED_SPACING) == 0)
    return hashes[at], at


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids, hashes = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            found = np.unique(seeds(word_hashes(text))[0])
            ids.append(np.full(len(found), doc_id, np.int64))
            hashes.append(found.view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (hashes, ids)], names=["seed", "doc_id"])


def shared_seed_filter(texts: DataFrame) -> np.ndarray:
    """Bits set for all seeds that at least two documents hold."""
    shared = texts.mapInArrow(_seed_rows, "seed long, doc_id long").groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    return noted(shared.where("a < b").select("seed"))


def noted(hashes: DataFrame) -> np.ndarray:
    """Bits set for all values of a column of hashes."""
    with brief_shuffles(hashes.sparkSession):
        slots = hashes.select(F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS).alias("slot"))
        filled = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return bits


def _is_noted(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def shared_places(words: np.ndarray, bits: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place and length of the seeds that other documents may hold, and
    of every run of ``min_words`` words that has no other seed in it."""
    hashes, at = seeds(words)
    shared = _is_noted(hashes, bits)
    found, places = hashes[shared], at[shared]
    if len(words) < min_words:
        return found, places, np.full(len(found), SEED_WORDS)
    alone = np.zeros(len(words) + 1, np.int64)
    alone[at[~shared] + 1] = 1
    alone = alone.cumsum()
    start = np.arange(len(words) - min_words + 1)
    start = start[alone[np.maximum(start + min_words - SEED_WORDS + 1, start)] == alone[start]]
    runs = window_hashes(words, min_words)[start]
    return (
        np.concatenate([found, runs]),
        np.concatenate([places, start]),
        np.repeat([SEED_WORDS, min_words], [len(found), len(runs)]),
    )


def segments(place: np.ndarray, first: np.ndarray, size: np.ndarray) -> list[tuple[int, int, int]]:
    """Matches (place, place in the first document, words) with those joined
    that overlap or touch at the same distance."""
    shift = place - first
    order = np.lexsort((place, shift))
    place, shift, end = place[order], shift[order], (place + size)[order]
    new = np.ones(len(place), bool)
    new[1:] = shift[1:] != shift[:-1]
    # Each distance has its own range of numbers, so one running maximum does.
    offset = new.cumsum() * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + offset) - offset
    new[1:] |= place[1:] > reach[:-1]
    starts = np.flatnonzero(new)
    ends = reach[np.append(starts[1:], len(place)) - 1]
    return sorted(zip(place[starts].tolist(), (place - shift)[starts].tolist(), (ends - place[starts]).tolist(), strict=True))


class PrefixMaximum:
    """Fenwick tree: the largest value entered at a rank below a given one."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def enter(self, rank: int, value: float, item: int) -> None:
        rank += 1
        while rank < len(self.best):
            if value > self.best[rank][0]:
                self.best[rank] = (value, item)
            rank += rank & -rank

    def below(self, rank: int) -> tuple[float, int]:
        top = (0.0, -1)
        while rank:
            if self.best[rank][0] > top[0]:
                top = self.best[rank]
            rank &= rank - 1
        return top


def chains(matches: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Collinear chains of sorted (place, place in the first document, words)
    matches.

    A match extends the best chain that starts before it in both texts, unless
    the gap costs more than that chain is worth. Chains are cut where a gap
    exceeds ``MAX_GAP`` words.
    """
    ranks = {place: k for k, place in enumerate(sorted({b for _, b, _ in matches}))}
    tree = PrefixMaximum(len(ranks))
    worth, before = [], []
    for k, (a, b, n) in enumerate(matches):
        value, previous = tree.below(ranks[b])
        carried = value - GAP_COST * (a + b)
        if previous < 0 or carried <= 0:
            carried, previous = 0.0, -1
        worth.append(n + carried)
        before.append(previous)
        tree.enter(ranks[b], worth[k] + GAP_COST * (a + b + 2 * n), k)
    used = [False] * len(matches)
    found = []
    for k in sorted(range(len(matches)), key=lambda k: -worth[k]):
        chain: list[tuple[int, int, int]] = []
        while k >= 0 and not used[k]:
            used[k] = True
            a, b, n = matches[k]
            if chain and max(chain[-1][0] - a, chain[-1][1] - b) > MAX_GAP + n:
                found.append(chain[::-1])
                chain = []
            chain.append(matches[k])
            k = before[k]
        if chain:
            found.append(chain[::-1])
    return found


def common_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` and ``b`` (two rows) of a longest common subsequence,
    with its words as early as they can stand."""
    if len(a) == len(b) and (a == b).all():
        return np.tile(np.arange(len(a)), (2, 1))
    places: dict[int, int] = {}
    for k, word in enumerate(b.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    # Bit k of a row is clear where b[: k + 1] has one more word in common with
    # the words of a so far than b[:k] has.
    row = full = (1 << len(b)) - 1
    rows = [row]
    for word in a.tolist():
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
        rows.append(row)
    found = []
    i, j = len(a), len(b)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif not rows[i - 1] >> j - 1 & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append((i, j))
    return np.array(found[::-1], np.int64).reshape(-1, 2).T


def align(a: np.ndarray, b: np.ndarray, chain: list[list[int]], reach: int) -> np.ndarray:
    """Places in both texts (two rows) of the words that agree along a chain,
    and up to ``reach`` words before and after it."""
    a_end, b_end = chain[0][:2]
    before = common_words(a[max(0, a_end - reach) : a_end][::-1], b[max(0, b_end - reach) : b_end][::-1])
    agreeing = [(np.array([[a_end - 1], [b_end - 1]]) - before)[:, ::-1]]
    for x, y, n in chain:
        overlap = max(a_end - x, b_end - y, 0)
        if overlap < n:
            x, y, n = x + overlap, y + overlap, n - overlap
            agreeing.append(common_words(a[a_end:x], b[b_end:y]) + [[a_end], [b_end]])
            agreeing.append(np.arange(n) + [[x], [y]])
            a_end, b_end = x + n, y + n
    agreeing.append(common_words(a[a_end : a_end + reach], b[b_end : b_end + reach]) + [[a_end], [b_end]])
    return np.concatenate(agreeing, axis=1)


def stretches(agreeing: np.ndarray, min_words: int, similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Start and end in both texts, and similarity, of the passages along an
    alignment: words in common against the longer side.

    A passage starts and ends with two words that agree, since single ones often
    do by chance. The stretch that has most
    agreeing words beyond the demanded share is taken first, then the rest on
    both sides is searched in the same way.
    """
    rest = [agreeing]
    while rest:
        places = rest.pop()
        a, b = places
        if not len(a) or a[-1] - a[0] + 1 < min_words:
            continue
        count = np.arange(len(a))
        paired = (np.diff(places) == 1).all(axis=0)
        no_start, no_end = np.append(~paired, True), np.append(True, ~paired)
        last_start = np.searchsorted(a, a - min_words + 1, side="right") - 1
        best = None
        # The longer side is not known before the stretch is: both are tried.
        for side in (np.append(0, np.diff(places).max(axis=0).cumsum()), a, b):
            surplus = count - similarity * side
            opening = np.where(no_start, np.inf, surplus)
            start = np.maximum.accumulate(np.where(opening == np.minimum.accumulate(opening), count, 0))[last_start]
            gain = np.where(no_end | (last_start < 0), -np.inf, surplus - opening[start])
            end = int(gain.argmax())
            if gain[end] == -np.inf:
                continue
            start = int(start[end])
            n, longer = end - start + 1, int(max(a[end] - a[start], b[end] - b[start])) + 1
            if n >= similarity * longer - 1e-9 and (best is None or n - similarity * longer > best[0]):
                best = n - similarity * longer, start, end, n / longer
        if best:
            _, start, end, alike = best
            yield int(a[start]), int(a[end]) + 1, int(b[start]), int(b[end]) + 1, alike
            rest += [places[:, :start], places[:, end + 1 :]]


def _word_spans(text: str) -> list[tuple[int, int]]:
    """First character of every word, and the one after its last."""
    return [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]


def words_around(text: bytes, found: list[list[list[int]]], side: int, reach: int) -> tuple[int, int, bytes]:
    """The part of a text from ``reach`` words before its first match to as many
    after the last, and the word and character where it starts. ``side`` is the
    text's position in the matches."""
    start = max(0, min(match[side] for chain in found for match in chain) - reach)
    n = max(match[side] + match[2] for chain in found for match in chain) + reach - start
    part = text.split(None, start)[start] if start else text
    skipped = text[: len(text) - len(part)]
    words = part.split(None, n)
    if len(words) > n:
        part = part[: len(part) - len(words[n])]
    return start, len(skipped.decode()), part


def noted_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` (doc_id, text) whose id is among ``ids``, and a few others."""
    needed = texts.sparkSession.sparkContext.broadcast(noted(ids.select(F.xxhash64(ids.columns[0]))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes = batch.column(2).to_numpy().view(np.uint64)
            yield batch.select([0, 1]).filter(pa.array(_is_noted(hashes, needed.value)))

    return texts.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")).mapInArrow(keep, "doc_id long, text string")


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """One row per passage of at least ``min_words`` words that an earlier
    document (by doc_id) also holds, each copy by itself, with at least ``similarity`` of its words
    in order: where it stands in both documents, in words and characters. Exact
    passages are all found. Edited ones are found by unchanged runs of
    ``SEED_WORDS`` words that no document before the earlier one holds, so a few
    with changes close to the limit are missed.

    Needs doc_id and text; other columns are ignored. Null texts and ids,
    empty texts and texts below ``min_words`` give no row. Copies of a row with
    the same doc_id count as one document.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    shared = docs.sparkSession.sparkContext.broadcast(shared_seed_filter(texts))

    def place_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                found, at, size = shared_places(word_hashes(text), shared.value, min_words)
                columns.append((found.view(np.int64), np.full(len(at), doc_id, np.int64), at.astype(np.int32), size.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*columns, strict=True)], names=["hash", "doc_id", "place", "size"]
            )

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves out single seeds: a passage holds several, or a whole run."""
        for batch in slices(batches):
            kept, found = [], []
            for k, matched in enumerate(batch.column(2)):
                place, first_place, size = (x.to_numpy().astype(np.int64) for x in matched.values.flatten())
                some = [c for c in chains(segments(place, first_place, size)) if sum(n for *_, n in c) > SEED_WORDS]
                if some:
                    kept.append(k)
                    found.append([[list(match) for match in chain] for chain in some])
            kept = pa.array(kept, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(kept), batch.column(1).take(kept), pa.array(found, pa.list_(pa.list_(pa.list_(pa.int32()))))],
                names=["doc_id", "first_doc_id", "chains"],
            )

    every_place = texts.mapInArrow(place_rows, "hash long, doc_id long, place int, size int")
    with written_for_now(every_place, "places") as found:
        first = (
            found.groupBy("hash")
            .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
            .where("first.doc_id < last")
            .select("hash", F.col("first.doc_id").alias("first_doc_id"), F.col("first.place").alias("first_place"))
        )
        with written_for_now(first, "first-places") as first:
            matches = (
                found.join(first, "hash")
                .where("doc_id > first_doc_id")
                .groupBy("doc_id", "first_doc_id")
                .agg(F.collect_list(F.struct("place", "first_place", "size")).alias("matches"))
            )
            pairs = written(matches.mapInArrow(chained, "doc_id long, first_doc_id long, chains array<array<array<int>>>"), "chained-matches")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves of each text what the alignment with its partner can reach."""
        for batch in slices(batches, 64):
            parts = [words_around(text, found, 0, min_words) for text, found in zip(utf8(batch.column(3)), batch.column(2).to_pylist(), strict=True)]
            word, char, part = zip(*parts, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(word, pa.int32()), pa.array(char, pa.int32()), pa.array(part, pa.binary())],
                names=["doc_id", "first_doc_id", "chains", "from_word", "from_char", "part"],
            )

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows = []
            known = zip(*[batch.column(k).to_pylist() for k in range(6)], utf8(batch.column(6)), strict=True)
            for doc_id, other, found, from_word, from_char, part, earlier in known:
                b_from, _, b_part = words_around(earlier, found, 1, min_words)
                a, b = word_hashes(part), word_hashes(b_part)
                spans, reported = [], np.zeros(len(a), bool)
                for chain in found:
                    chain = [(x - from_word, y - b_from, n) for x, y, n in chain]
                    if all(reported[x : x + n].all() for x, _, n in chain):
                        continue
                    for a_start, a_end, b_start, b_end, alike in stretches(align(a, b, chain, min_words), min_words, similarity):
                        spans = spans or _word_spans(part.decode())
                        reported[a_start:a_end] = True
                        start_char, end_char = spans[a_start][0], spans[a_end - 1][1]
                        place = (from_char + start_char, end_char - start_char, from_word + a_start, a_end - a_start)
                        rows.append((doc_id, *place, other, b_from + b_start, b_end - b_start, alike))
            names = [field.split()[0] for field in PASSAGE_SCHEMA.split(", ")]
            kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kinds[f.split()[1]]) for c, f in zip(columns, PASSAGE_SCHEMA.split(", "), strict=True)], names=names
            )

    # Each join gets only the texts that it needs, and the second one only parts of the first texts.
    parts = written(
        pairs.join(noted_texts(texts, pairs.select("doc_id")), "doc_id")
        .select("doc_id", "first_doc_id", "chains", "text")
        .mapInArrow(cut_out, "doc_id long, first_doc_id long, chains array<array<array<int>>>, from_word int, from_char int, part binary"),
        "matched-parts",
    )
    earlier = noted_texts(texts, pairs.select("first_doc_id")).toDF("first_doc_id", "first_text")
    both = parts.join(earlier, "first_doc_id").select(*parts.columns, "first_text")
    return both.mapInArrow(passages, PASSAGE_SCHEMA)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the listed passages cut from their texts.

    Columns and rows stay, but for documents that hold nothing else, which go.
    n_chars, if there is one, is the new length. Overlapping passages are cut
    once. A document without a passage is returned as it is.
    """
    cuts = passages.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct(F.col("start_char").alias("at"), F.col("n_chars").alias("n")))).alias("_cuts")
    )
    text = F.col("old.text")
    rest = F.aggregate(
        "cut._cuts",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, cut: F.struct(
            F.concat(done["text"], text.substr(done["at"] + 1, F.greatest(cut["at"] - done["at"], F.lit(0)))).alias("text"),
            F.greatest(done["at"], cut["at"] + cut["n"]).alias("at"),
        ),
        lambda done: F.concat(done["text"], text.substr(done["at"] + 1, F.char_length(text))),
    )
    whole = F.col("cut._cuts").isNull()
    renewed = {"doc_id": F.col("doc_id"), "text": F.when(whole, text).otherwise(rest).alias("text")}
    if "n_chars" in docs.columns:
        length = F.char_length(rest).cast(docs.schema["n_chars"].dataType)
        renewed["n_chars"] = F.when(whole, F.col("old.n_chars")).otherwise(length).alias("n_chars")
    joined = docs.alias("old").join(cuts.alias("cut"), "doc_id", "left")
    left = joined.where(whole | rest.rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[renewed.get(c, F.col(f"old.`{c}`")) for c in docs.columns])
