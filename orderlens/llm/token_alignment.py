"""Aligns the tokens that two tokenizers give the same texts.

A tokenization is a sparse matrix with a row per token and a column per byte of
the text. The product of one tokenizer's matrix with the other's transpose has
an entry for every pair of tokens that share bytes. Where both tokenizers end a
token, the text is cut into groups, and the product of the token-group matrices
links all tokens of a group.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_io import lists_of, slices, utf8, written
from orderlens.llm.tokens import LONGEST_CACHED, forget_rare, load_tokenizer, remember

MARKER = "▁"
# A run of spaces and line breaks, and what follows it up to the next run.
_UNIT = re.compile(r"[ \n]+[^ \n]*")
# Other white space right before a space joins with it to one pre-token.
_RUN_ON = re.compile("[^\\S \n][ \n]|᠎[ \n]")
# Pairs of token ids whose counts are broadcast at most, at 17 bytes each.
FREQUENT_PAIRS = 500_000


@dataclass
class Csr:
    """Sparse matrix by rows: row i holds ``values[k]`` in column ``columns[k]``
    for k from ``starts[i]`` up to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ones(cls, starts: np.ndarray, columns: np.ndarray, width: int) -> Csr:
        return cls(starts, columns, np.ones(len(columns), np.int64), width)

    @property
    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        starts = np.append(0, np.bincount(self.columns, minlength=self.width).cumsum())
        return Csr(starts, self.rows[order], self.values[order], len(self.starts) - 1)

    def times(self, other: Csr) -> Csr:
        """The product, row by row: entry (i, k) adds its multiple of the other
        matrix's row k to row i of the result."""
        sizes = np.diff(other.starts)[self.columns]
        before = np.append(0, sizes.cumsum())
        taken = np.arange(before[-1]) + np.repeat(other.starts[self.columns] - before[:-1], sizes)
        places = np.repeat(self.rows, sizes) * other.width + other.columns[taken]
        values = np.repeat(self.values, sizes) * other.values[taken]
        order = np.argsort(places, kind="stable")
        places = places[order]
        first = np.flatnonzero(np.diff(places, prepend=-1))
        rows, columns = np.divmod(places[first], max(other.width, 1))
        starts = np.append(0, np.bincount(rows, minlength=len(self.starts) - 1).cumsum())
        return Csr(starts, columns, np.add.reduceat(values[order], first) if len(first) else values, other.width)


@dataclass
class Alignment:
    """Token ids of both tokenizers for one text, and the byte each token ends at.

    ``listed`` spells the groups in order, each as the ids of a, a bar and the
    ids of b; commas part ids and semicolons groups.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    listed: bytes = b""

    @property
    def n_bytes(self) -> int:
        return int(self.a_ends[-1]) if len(self.a_ends) else 0

    def overlaps(self) -> Csr:
        """Shared bytes of every pair of tokens that share any."""
        a, b = (
            Csr.of_ones(np.append(0, ends), np.arange(self.n_bytes), self.n_bytes) for ends in (self.a_ends, self.b_ends)
        )
        return a.times(b.transposed())

    def groups(self) -> tuple[np.ndarray, np.ndarray, int]:
        """The group of every token on both sides, and the number of groups."""
        cuts = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)
        return np.searchsorted(cuts, self.a_ends), np.searchsorted(cuts, self.b_ends), len(cuts)

    def group_links(self) -> Csr:
        """A one for every pair of tokens of the same group."""
        *sides, n = self.groups()
        a, b = (Csr.of_ones(np.arange(len(groups) + 1), groups, n) for groups in sides)
        return a.times(b.transposed())


class TokenPairs(dict):
    """Stretch of text from one white space to the next -> packed ids of both
    tokenizers and the list of its groups, or None if either tokenizer does not
    give the stretch back.

    ``a`` is a byte-level tokenizer file, ``b`` a sentence-piece model that puts
    a space before the text; so ``a`` gets one too. Neither has tokens that
    begin before a white space and end behind it, so a text has the tokens and
    groups of its stretches.
    """

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.a = load_tokenizer(a_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a_bytes, self.b_bytes = _spelled(self.a), _piece_bytes(self.b)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x], np.int64) for x in (self.a_bytes, self.b_bytes))
        if any(re.search(f"[^{MARKER}]{MARKER}", self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())):
            raise ValueError("pieces that span several words are not supported")

    def _encoded(self, texts: list[str]) -> list[tuple[bytes, bytes, bytes] | None]:
        a = [found.ids for found in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # The model's own leading space stands for the first one, or is taken off.
        b = self.b.encode([text.removeprefix(" ") for text in texts], num_threads=1)
        given_back = []
        for k, text in enumerate(texts):
            if text == " ":  # the model puts no space before an empty text
                b[k] = [self.b.piece_to_id(MARKER)]
            elif text[0] != " ":
                b[k] = b[k][1:]
            if b"".join(map(self.a_bytes.__getitem__, a[k])) == b"".join(map(self.b_bytes.__getitem__, b[k])) == text.encode():
                given_back.append(k)
        found: list[tuple[bytes, bytes, bytes] | None] = [None] * len(texts)
        if given_back:
            sides = [[ids[k] for k in given_back] for ids in (a, b)]
            for k, entry in zip(given_back, zip(*map(_packed, sides), self._listed(*sides), strict=True), strict=True):
                found[k] = entry
        return found

    def _listed(self, a: list[list[int]], b: list[list[int]]) -> list[bytes]:
        """The groups of each text, from the ids of all texts in a row: both sides end a token where a text ends."""
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        both = self._alignment(a_ids, b_ids)
        a_group, b_group, _ = both.groups()
        part = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(part, kind="stable")
        part = part[order]
        follows = np.where(np.diff(part, append=-1) == 0, ",", np.where(part % 2 == 0, "|", ";"))
        # The last token of b in a text is the last one of its last group.
        last = b_group[np.cumsum([len(ids) for ids in b]) - 1]
        follows[np.searchsorted(part, 2 * last + 1, "right") - 1] = "\n"
        ids = np.concatenate([a_ids, b_ids])[order].tolist()
        return "".join([f"{token}{mark}" for token, mark in zip(ids, follows.tolist(), strict=True)]).encode().splitlines()

    def _alignment(self, a: np.ndarray, b: np.ndarray, listed: bytes = b"") -> Alignment:
        return Alignment(a, b, self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum(), listed)

    def __missing__(self, stretch: str) -> tuple[bytes, bytes, bytes] | None:
        return remember(self, stretch, self._encoded([stretch])[0])

    def align(self, text: str) -> Alignment | None:
        """None for an empty text, and one that a tokenizer does not give back."""
        return self.align_all([text])[0]

    def align_all(self, texts: list[str]) -> list[Alignment | None]:
        """``align`` for every text.

        New stretches of all texts are encoded together, which takes less time
        than one by one.
        """
        parts = [[] if _RUN_ON.search(" " + text) else _UNIT.findall(" " + text) for text in texts]
        new = [stretch for stretch in set(chain.from_iterable(parts)).difference(self) if len(stretch) <= LONGEST_CACHED]
        forget_rare(self)
        if new:
            self.update(zip(new, self._encoded(new), strict=True))
        return [
            self._joined(list(map(self.__getitem__, some)) or self._encoded([" " + text])) if text else None
            for text, some in zip(texts, parts, strict=True)
        ]

    def _joined(self, found: list[tuple[bytes, bytes, bytes] | None]) -> Alignment | None:
        if None in found:
            return None
        a, b, listed = zip(*found, strict=True)
        return self._alignment(np.frombuffer(b"".join(a), "<i4"), np.frombuffer(b"".join(b), "<i4"), b";".join(listed))


def _spelled(tokenizer) -> list[bytes]:
    """The bytes of every entry of a byte-level vocabulary, which spells the
    printable bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = tokenizer.get_added_tokens_decoder()
    return [
        b"" if i in special else bytes(map(byte_of.__getitem__, tokenizer.id_to_token(i)))
        for i in range(tokenizer.get_vocab_size())
    ]


def _piece_bytes(model) -> list[bytes]:
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)]


def _packed(texts: list[list[int]]) -> list[bytes]:
    """The ids of each text as little-endian 32-bit bytes."""
    return [np.array(ids, "<i4").tobytes() for ids in texts]


_aligners: dict[tuple[str, str], TokenPairs] = {}


def _aligned(docs: DataFrame, a_path: str, b_path: str, rows: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """``rows`` applied to the ids and alignments of each batch of documents."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (a_path, b_path) not in _aligners:
            _aligners[a_path, b_path] = TokenPairs(a_path, b_path)
        pairs = _aligners[a_path, b_path]
        first_row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, 256):
            yield rows(batch.column(0), pairs.align_all([text.decode() for text in utf8(batch.column(1))]), first_row)
            first_row += batch.num_rows

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def token_links(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """One row for every two tokens of the same group: doc_id, the places of
    both tokens in their sequences (a_place, b_place), their ids, the group and
    the number of bytes they share, which may be 0.

    Needs doc_id and text; other columns are ignored. Null and empty texts, and
    texts that a tokenizer does not give back byte by byte, have no rows.
    Repeated rows are aligned each by itself.
    """
    names = ["doc_id", "a_place", "b_place", "a_id", "b_id", "group_no", "shared_bytes"]

    def rows(ids: pa.Array, alignments: list[Alignment | None], _: int) -> pa.RecordBatch:
        parts = [np.zeros((7, 0), np.int64)]
        for k, found in enumerate(alignments):
            if found is None:
                continue
            linked, shared = found.group_links(), found.overlaps()
            a, b, width = linked.rows, linked.columns, len(found.b_ids)
            n_bytes = np.zeros(len(a), np.int64)
            n_bytes[np.searchsorted(a * width + b, shared.rows * width + shared.columns)] = shared.values
            parts.append(np.stack([np.full(len(a), k), a, b, found.a_ids[a], found.b_ids[b], found.groups()[0][a], n_bytes]))
        row, *columns = np.concatenate(parts, axis=1)
        return pa.RecordBatch.from_arrays([ids.take(pa.array(row)), *map(pa.array, columns)], names=names)

    return _aligned(docs, a_path, b_path, rows, ", ".join(f"{name} long" for name in names))


_PROFILE = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _profile_rows(ids: pa.Array, alignments: list[Alignment | None], first_row: int) -> pa.RecordBatch:
    counts, digests, pairs, times = np.zeros((4, len(ids)), np.int64), [], [], []
    for k, found in enumerate(alignments):
        if found is None:
            digests.append("")
            pairs.append(np.zeros(0, np.int64))
            times.append(np.zeros(0, np.int64))
            continue
        links = found.overlaps()
        counts[:, k] = len(found.a_ids), len(found.b_ids), found.listed.count(b"|"), len(links.columns)
        digests.append(sha256(found.listed).hexdigest())
        linked = found.a_ids[links.rows].astype(np.int64) << 32 | found.b_ids[links.columns]
        for column, values in zip((pairs, times), np.unique(linked, return_counts=True), strict=True):
            column.append(values)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.arange(first_row, first_row + len(ids))),
            ids,
            *map(pa.array, counts),
            pa.array(digests, pa.string()),
            lists_of(pairs, pa.int64()),
            lists_of(times, pa.int32()),
        ],
        names=[field.split()[0] for field in _PROFILE.split(", ")],
    )


def pair_counts(profiles: DataFrame) -> DataFrame:
    """pair, n (texts that link its two ids) and best (no other pair of its
    first id has a higher n)."""
    counted = profiles.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    # A first id has at most as many partners as the other vocabulary has entries.
    highest = F.expr("max(n) over (partition by shiftright(pair, 32))")
    return counted.select("pair", "n", (F.col("n") == highest).alias("best"))


def frequent_pairs(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Sorted pairs, n and best of those with at least a certain n, the lowest
    power of two that leaves no more than ``limit`` pairs; and that n."""
    magnitude = F.length(F.bin("n")) - 1
    levels = dict(counts.groupBy(magnitude.alias("level")).count().collect())
    held, level = 0, max(levels, default=0) + 1
    while level > 0 and held + levels.get(level - 1, 0) <= limit:
        level -= 1
        held += levels.get(level, 0)
    found = counts.where(F.col("n") >= 1 << level).toArrow().sort_by("pair")
    return found["pair"].to_numpy(), found["n"].to_numpy(), found["best"].to_numpy(), 1 << level


def alignment_profile(docs: DataFrame, a_path: str, b_path: str, broadcast_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How two tokenizers relate on every text: n_a and n_b tokens, n_groups,
    n_links between tokens that share bytes, and groups_sha256, the digest of
    the ids of all groups. A link's count is the number of documents that link
    the same two ids: n_best links have the highest count of their first id,
    and count_sum adds the counts of all links.

    Needs doc_id and text; other columns are ignored. Null and empty texts, and
    texts that a tokenizer does not give back byte by byte, have zeros and an
    empty digest. Repeated rows and null ids are kept and counted each.

    Counts of up to ``broadcast_pairs`` frequent pairs are sent to every task;
    the other pairs meet theirs in a join.
    """
    profiles = written(_aligned(docs, a_path, b_path, _profile_rows, _PROFILE), "token-alignments")
    counts = written(pair_counts(profiles), "token-pairs")
    shared = docs.sparkSession.sparkContext.broadcast(frequent_pairs(counts, broadcast_pairs))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best, _ = shared.value
        for batch in slices(batches):
            pairs, times = (batch.column(k).flatten().to_numpy() for k in (1, 2))
            rows = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            n_best, count_sum = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(n_best, rows[found], times[found] * best[at[found]])
            np.add.at(count_sum, rows[found], times[found] * n[at[found]])
            ends = np.append(0, np.bincount(rows[~found], minlength=batch.num_rows).cumsum()).astype(np.int32)
            rest = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[~found])) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_best), pa.array(count_sum), *rest], names=["row", "n_best", "count_sum", "pairs", "times"]
            )

    found = profiles.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<int>"
    )
    looked_up = written(found, "token-pair-sums")
    rare = (
        looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .select("row", "link.pairs", "link.times")
        .join(counts.where(F.col("n") < shared.value[3]).withColumnRenamed("pair", "pairs"), "pairs")
        .select("row", F.expr("if(best, times, 0)").cast("long").alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    )
    sums = looked_up.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return profiles.drop("pairs", "times").join(sums, "row").select(*columns)
