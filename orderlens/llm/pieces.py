"""Text to subword pieces and back, by the most likely segmentation.

The pieces of a SentencePiece vocabulary lie in a double-array trie over UTF-8
bytes. A Viterbi pass over each word finds the segmentation with the highest
sum of log scores; characters outside the vocabulary become byte pieces, and a
white-space marker in front of each word makes decoding exact.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.text_io import lists_of, slices, utf8
from orderlens.llm.tokens import remember

MARKER = "▁"
# A character outside the vocabulary scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State ``s`` leads by byte ``c`` to ``base[s] + c`` if ``check`` of that is ``s``."""

    base: list[int]
    check: list[int]
    value: list[int]  # the key's number, or -1

    @classmethod
    def build(cls, keys: list[bytes]) -> DoubleArrayTrie:
        children: list[dict[int, int]] = [{}]
        number = [-1]
        for k, key in enumerate(keys):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    number.append(-1)
                node = children[node][byte]
            number[node] = k
        size = 2 * len(children) + 512
        base, check, value = [0] * size, [-1] * size, [-1] * size
        check[0], free = 0, 1
        waiting = [(0, 0)]  # (node, its state)
        for node, state in waiting:
            value[state] = number[node]
            if not children[node]:
                continue
            while check[free] != -1:
                free += 1
            lowest = min(children[node])
            start = max(1, free - lowest)
            while any(check[start + byte] != -1 for byte in children[node]):
                start += 1
                if start + 256 >= len(check):
                    base += [0] * size
                    check += [-1] * size
                    value += [-1] * size
            if start + lowest > free + 64:
                free = start + lowest  # leave crowded stretches behind
            base[state] = start
            for byte, child in children[node].items():
                check[start + byte] = state
                waiting.append((child, start + byte))
        return cls(base, check, value)


@dataclass(frozen=True)
class PieceVocabulary:
    trie: DoubleArrayTrie
    ids: list[int]  # of the trie's keys
    scores: list[float]
    byte_ids: list[int]
    decoded: list[bytes]  # by id
    unknown_score: float
    longest: int  # bytes of the longest piece


def load_vocabulary(model_path: str) -> PieceVocabulary:
    """Pieces and log scores of a SentencePiece model file.

    Files that hold merge ranks (whole negative numbers) instead of log
    probabilities get the probability of that rank under Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in plain]
    if all(s.is_integer() for s in scores):
        scores = [-math.log(1.0 - s) for s in scores]
    pieces = [model.id_to_piece(i) for i in plain]
    if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
        raise ValueError("pieces that span several words are not supported")
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    decoded = [b""] * len(every)
    for i, piece in zip(plain, pieces, strict=True):
        decoded[i] = piece.replace(MARKER, " ").encode()
    for b, i in enumerate(byte_ids):
        decoded[i] = bytes([b])
    return PieceVocabulary(
        DoubleArrayTrie.build([p.encode() for p in pieces]),
        plain,
        scores,
        byte_ids,
        decoded,
        min(scores) - UNKNOWN_PENALTY,
        max(len(p.encode()) for p in pieces),
    )


def segment(word: bytes, vocabulary: PieceVocabulary) -> list[int]:
    """Ids of the best segmentation of a marked word. Of equal sums, the one
    whose last piece starts first wins."""
    trie, n, longest = vocabulary.trie, len(word), vocabulary.longest
    base, check, value, scores = trie.base, trie.check, trie.value, vocabulary.scores
    best = [-math.inf] * (n + 1)
    best[0] = 0.0
    # Start and key of the last piece on the best way to each place.
    from_start, by_key = [0] * (n + 1), [-1] * (n + 1)
    start = 0
    while start < n:
        lead = word[start]
        after = start + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
        state, so_far, end, single = 0, best[start], start, False
        for byte in word[start : start + longest]:
            following = base[state] + byte
            if check[following] != state:
                break
            state, end = following, end + 1
            key = value[state]
            if key >= 0:
                score = so_far + scores[key]
                if score > best[end]:
                    best[end], from_start[end], by_key[end] = score, start, key
                if end == after:
                    single = True
        if not single and so_far + vocabulary.unknown_score > best[after]:
            best[after], from_start[after], by_key[after] = so_far + vocabulary.unknown_score, start, -1
        start = after
    ids: list[int] = []
    end = n
    while end:
        start, key = from_start[end], by_key[end]
        if key >= 0:
            ids.append(vocabulary.ids[key])
        else:
            ids += [vocabulary.byte_ids[b] for b in reversed(word[start:end])]
        end = start
    return ids[::-1]


class PieceEncoder(dict):
    """Encodes texts word by word; maps a word to its packed 32-bit ids."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        marked = (MARKER + word.replace(" ", MARKER)).encode()
        return remember(self, word, np.array(segment(marked, self.vocabulary), "<i4").tobytes())

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if "  " in text or text[0] == " " or MARKER in text:
            # Runs of spaces may be pieces of their own and stay with the word behind them.
            words = [run[1:] for run in re.findall(" +[^ ]*", " " + text.replace(MARKER, " "))]
        else:
            words = text.split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4")

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.vocabulary.decoded.__getitem__, ids)).decode(errors="replace")[1:]


_encoders: dict[str, PieceEncoder] = {}


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids (piece ids of the text) for every row.

    Needs doc_id and text; other columns are ignored. A null or empty text has
    no ids. Repeated rows are encoded alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(model_path, PieceEncoder(shared.value))
        for batch in slices(batches):
            ids = [encoder.encode(text.decode()) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists_of(ids, pa.int32())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids and the text they stand for; null ids give an empty text.

    The text equals the encoded one, save that a literal white-space marker
    comes back as a space.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(model_path, PieceEncoder(shared.value))
        for batch in slices(batches):
            texts = [encoder.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
