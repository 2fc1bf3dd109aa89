"""Token counts by a two-tier lookup of pre-token lengths, without a shuffle.

Most words of a corpus come from a small set. Their token counts are looked up
in a compact table that is broadcast once; the rest are encoded on first sight
and remembered by the worker. A text is never shuffled or split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.text_io import slices, utf8
from orderlens.llm.tokens import load_tokenizer, remember

# Entries of the broadcast table at most; about 1 MB.
FREQUENT_WORDS = 40_000


class IrregularSpacing(Exception):
    """The text holds runs of white space, which tokenize as a whole."""


def frequent_lengths(tokenizer_path: str, size: int = FREQUENT_WORDS) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens that follow a space.

    A byte-pair vocabulary lists its entries by frequency, so its first whole
    words are the frequent pre-tokens; no pass over the corpus is needed.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    table: dict[str, int] = {}
    for token_id in range(tokenizer.get_vocab_size()):
        text = tokenizer.decode([token_id])
        word = text[1:]
        if text[:1] == " " and word and not any(c.isspace() or c == "�" for c in word):
            table[word] = len(tokenizer.encode(text, add_special_tokens=False).ids)
            if len(table) >= size:
                break
    return table


class _Lengths(dict):
    """Word -> number of tokens it takes after a single space (or line break)."""

    def __init__(self, tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> int:
        bare = word[1:] if word[:1] == "\n" else word
        if not bare or _is_space(bare[0]) or _is_space(bare[-1]):
            raise IrregularSpacing
        text = word if word[0] == "\n" else " " + word
        return remember(self, word, len(self.tokenizer.encode(text, add_special_tokens=False).ids))


def _is_space(char: str) -> bool:
    # U+180E counts as white space in older Unicode tables only.
    return char.isspace() or char == "᠎"


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizers library would.

    Byte-level pre-tokens never cross from a visible character into white
    space, so a text cut before each single space or line break has the same
    tokens as its parts. Texts with longer runs of white space are encoded whole.
    """

    def __init__(self, tokenizer_path: str, frequent: dict[str, int]):
        self.tokenizer = load_tokenizer(tokenizer_path)
        self.lengths = _Lengths(self.tokenizer, frequent)

    def count(self, text: str) -> int:
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            if not first or _is_space(first[0]) or _is_space(first[-1]):
                raise IrregularSpacing
            return len(self.tokenizer.encode(first, add_special_tokens=False).ids) + sum(
                map(self.lengths.__getitem__, rest)
            )
        except IrregularSpacing:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) per row.

    ``docs`` needs doc_id and text; other columns are ignored. A null text
    counts as empty (0 bytes, 0 tokens); repeated rows and null ids are kept.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = TokenCounter(tokenizer_path, frequent.value)
        counter = _counters[tokenizer_path]
        for batch in slices(batches):
            sizes, counts = [], []
            for text in utf8(batch.column(1)):
                sizes.append(len(text))
                counts.append(counter.count(text.decode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
