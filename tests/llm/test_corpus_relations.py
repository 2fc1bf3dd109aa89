"""Resampling towards a target, joins of similar documents and tokenizer
alignment, on small texts made up for the tests, odd rows included."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import jobs, metric_join, resampling, token_alignment
from orderlens.llm.shingles import shingle_set

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st")]
SCHEMA = "doc_id long, text string, id string, n long, a string, row int"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) for _ in range(n)]


def frame(spark, texts):
    """Documents whose extra columns carry names that the operators use."""
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in texts], SCHEMA)


def edited(words: list[str], places: list[int]) -> str:
    return " ".join("new" + str(k) if k in places else w for k, w in enumerate(words))


BASE = prose(1, 300)
TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, " ".join(BASE)),
    (4, " ".join(BASE)),
    (5, edited(BASE, [20])),
    (6, edited(BASE, [20, 90, 150])),
    (7, edited(BASE, [20, 90, 150, 200, 210, 250])),
    (8, edited(BASE, list(range(0, 300, 9)))),
    (9, "three short words"),
    (10, "Three short WORDS"),
    (11, "État 日本語 it's <|endoftext|> \t two  spaces\r\n\n𝔘 \x1c x  y ᠎ z"),
    (12, "w" * 20_000 + " " + " ".join(prose(2, 5_000))),
    (13, "a marker ▁ inside"),
    (None, " ".join(prose(3, 40))),
]


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, TEXTS)


def test_resampling_equals_sums_over_all_features(spark, docs):
    target = spark.createDataFrame([("ban bar Bast 7",), (None,), ("dan dar",)], "text string")

    def features(text):
        return [crc32(w.encode()) % 100 for w in re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]

    held = [features(t) for _, t in TEXTS]
    s, t = (np.bincount(sum(x, []), minlength=100).tolist() for x in (held, [features("ban bar Bast 7"), features("dan dar")]))
    gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 100) / ((s[b] + 1) * (sum(t) + 100)))) for b in range(100)]
    expected = sorted(((i, len(f), sum(gains[b] for b in f) // max(len(f), 1)) for (i, _), f in zip(TEXTS, held, strict=True)), key=str)
    rows = resampling.resample(docs, target, percent=50, buckets=100).collect()
    assert sorted(((r["doc_id"], r["n_features"], r["weight"]) for r in rows), key=str) == expected
    able = sorted((-r["score"], r["doc_id"]) for r in rows if r["n_features"] >= 20 and r["score"] is not None)
    drawn = sorted((r["rank"], -r["score"], r["doc_id"]) for r in rows if r["rank"])
    assert [d[1:] for d in drawn] == able[: len(able) // 2]
    assert [d[0] for d in drawn] == list(range(1, len(able) // 2 + 1))


def test_bit_planes_give_exact_sums_with_longer_runs():
    draw = np.random.default_rng(3)
    gains, rows, buckets = draw.integers(-9000, 9000, 130), np.sort(draw.integers(0, 5, 4000)), draw.integers(0, 130, 4000)
    found = resampling.summed_gains(rows, buckets, 6, resampling.gain_planes(gains), 130)
    assert found.tolist() == np.bincount(rows, gains[buckets], minlength=6).astype(int).tolist()
    assert len(resampling.feature_buckets(b"a b c d", resampling._Buckets(9), 3)[1]) == 4 + 3 + 2


def alike(a: np.ndarray, b: np.ndarray) -> float:
    common = len(np.intersect1d(a, b))
    return common / (len(a) + len(b) - common)


def test_similar_documents_equal_all_pairs(spark, docs):
    # A chain: each text is close to the next one, its ends are far apart.
    more = [(100 + k, edited(prose(9, 200), list(range(0, 25 * k, 25)))) for k in range(8)]
    more += [(200 + k, edited(prose(10, 120), random.Random(k).sample(range(120), 4))) for k in range(60)]
    texts = TEXTS + more
    sets = {i: shingle_set((t or "").encode()) for i, t in texts if i is not None}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[b] < component[a] and len(sets[a]) and len(sets[b]) and alike(sets[a], sets[b]) >= 0.8:
                    component[a], changed = component[b], True
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in metric_join.similar_documents(frame(spark, texts)).collect()}
    assert found.pop(None) == (36, None)
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_outlines_and_parities_never_overstate_a_distance():
    draw = np.random.default_rng(5)
    for size in (3, 50, 4000):
        pool = np.unique(draw.integers(0, 1 << 64, 2 * size, dtype=np.uint64))
        a, b = (np.sort(draw.choice(pool, size, replace=False)) for _ in "ab")
        outlines = [(x >> np.uint64(48)).astype(np.uint16) for x in (a, b)]
        assert metric_join.distance(*outlines) <= 1 - alike(a, b) + 1e-12
        differing = np.bitwise_count((metric_join.parities(a) ^ metric_join.parities(b)).view(np.uint64)).sum()
        assert differing <= len(np.setxor1d(a, b))


def paths():
    return jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")


def test_alignment_has_the_tokens_of_the_libraries():
    pairs = token_alignment.TokenPairs(*paths())
    odd = [f"a{chr(c)} b {chr(c)}c\n{chr(c)} {chr(c)}" for c in range(1, 0x3100, 11) if c != 0x2581]
    for text in [t for _, t in TEXTS if t] + odd:
        found = pairs.align(text)
        a = pairs.a.encode(" " + text, add_special_tokens=False).ids
        b = pairs.b.encode(text)
        given_back = b"".join(pairs.b_bytes[i] for i in b) == (" " + text).encode()
        assert (found is not None) == given_back, repr(text[:40])
        if found:
            assert (found.a_ids.tolist(), found.b_ids.tolist()) == (a, list(b)), repr(text[:40])


def test_alignment_keeps_a_last_space():
    pairs = token_alignment.TokenPairs(*paths())
    for text in ("word ", "a b ", "line\n ", "é\u200b ", "two  ", " "):
        found = pairs.align(text)
        assert found is not None, repr(text)
        assert found.a_ids.tolist() == pairs.a.encode(" " + text, add_special_tokens=False).ids
        assert found.b_ids.tolist() == list(pairs.b.encode(text))


def test_alignment_encodes_new_stretches_together(monkeypatch):
    pairs, asked = token_alignment.TokenPairs(*paths()), []
    encoded = pairs._encoded
    monkeypatch.setattr(pairs, "_encoded", lambda texts: asked.append(len(texts)) or encoded(texts))
    texts = ["two words", "", "three more words,\n(12.5) \u00e9t\u00e9", "\ufb01ne words"]
    together = pairs.align_all(texts)
    assert asked == [9]
    for text, found in zip(texts, together, strict=True):
        alone = token_alignment.TokenPairs.align(pairs, text)
        assert (found and (found.a_ids.tolist(), found.b_ids.tolist(), found.listed)) == (
            alone and (alone.a_ids.tolist(), alone.b_ids.tolist(), alone.listed)
        )


def test_alignment_profile_equals_counts_over_its_links(docs):
    found = {}
    for limit in (0, 500_000):
        rows = token_alignment.alignment_profile(docs, *paths(), broadcast_pairs=limit).collect()
        found[limit] = sorted(map(tuple, rows), key=str)
    assert found[0] == found[500_000]
    profile = {r[0]: r for r in found[0] if r[0] not in (4, None)}
    assert profile[1] == (1, 0, 0, 0, 0, 0, 0, "") and profile[13][1:] == profile[1][1:]
    links = token_alignment.token_links(docs.where("doc_id = 9"), *paths())
    overlaps = links.where("shared_bytes > 0")
    assert overlaps.count() == profile[9][4]
    assert links.select("group_no").distinct().count() == profile[9][3]
    assert links.agg(F.sum("shared_bytes")).first()[0] == len(" three short words")
    groups = {}
    for r in links.collect():
        a, b = groups.setdefault(r["group_no"], ({}, {}))
        a[r["a_place"]], b[r["b_place"]] = r["a_id"], r["b_id"]
    text = ";".join("|".join(",".join(str(side[k]) for k in sorted(side)) for side in groups[g]) for g in sorted(groups))
    assert sha256(text.encode()).hexdigest() == profile[9][7]


def test_empty_tables(spark):
    none = frame(spark, [])
    assert resampling.resample(none, none).count() == 0
    assert metric_join.similar_documents(none).count() == 0
    assert token_alignment.alignment_profile(none, *paths()).count() == 0
