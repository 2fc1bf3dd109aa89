"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np

# Words a worker remembers, at about 200 bytes each.
CACHED_WORDS = 500_000
LONGEST_CACHED = 100
# Western European letters, then punctuation: most words of most texts.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def forget_rare(cache: dict) -> None:
    """Empties a full cache but for its oldest fifth, which holds the frequent words."""
    if len(cache) >= CACHED_WORDS:
        kept = dict(islice(cache.items(), CACHED_WORDS // 5))
        cache.clear()
        cache.update(kept)


def remember(cache: dict, word, value):
    """Keeps ``value`` for a word of common length, and returns it. Text without
    spaces is one long word, which hardly comes twice and would fill the cache."""
    if len(word) <= LONGEST_CACHED:
        forget_rare(cache)
        cache[word] = value
    return value


def load_tokenizer(path: str):
    """The tokenizer in ``path``; Spark gives a task one core, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class _PieceIds(dict):
    """Run of letters or punctuation -> its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.model = tokenizer.model
        self.bytes_as_text = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else self.bytes_as_text(piece)[0][0]
        return remember(self, piece, np.array([token.id for token in self.model.tokenize(spelled)], "<u4").tobytes())


class _WordIds(dict):
    """UTF-8 word -> its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.pieces = _PieceIds(tokenizer) if _parts_plain_words(tokenizer) else None

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text) if self.pieces is not None else None
        if plain:
            letters, marks = plain.groups()
            packed = self.pieces[letters.lower()] + (self.pieces[marks] if marks else b"")
        else:
            packed = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return remember(self, word, packed)


def _parts_plain_words(tokenizer) -> bool:
    """Whether a plain word is its letters in lower case and its punctuation,
    each looked up in the vocabulary by itself and spelled byte by byte."""
    letters = "".join(c for c in map(chr, range(ord("A"), 0x100)) if c.isalpha() and c not in "ªµº")
    marks = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum())
    normal = tokenizer.normalizer.normalize_str(letters + marks) if tokenizer.normalizer else ""
    if normal != letters.lower() + marks or any(PLAIN_WORD.fullmatch(t.content) for t in tokenizer.get_added_tokens_decoder().values()):
        return False
    found = [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
    return len(found) == 2 and found[1] == marks and len(found[0]) == len(letters.lower().encode())


def _drops_white_space(path: str) -> bool:
    """Whether the file's pre-tokenizer keeps only pieces free of white space,
    so that no token depends on more than one word."""
    with open(path, encoding="utf-8") as file:
        steps = json.load(file).get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert"))


class TextEncoder:
    """Encodes whole texts exactly as the tokenizers library does.

    A tokenizer that drops white space is applied word by word through a
    cache; any other is applied to the whole text.
    """

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        self._tokenizer = tokenizer
        self._words = _WordIds(tokenizer) if _drops_white_space(path) else None

    def packed_ids(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit bytes."""
        if self._words is None:
            ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        return b"".join(map(self._words.__getitem__, text.split()))


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file, kept between tasks."""
    return TextEncoder(path)
