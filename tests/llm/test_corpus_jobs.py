"""Corpus operators on small texts made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import (
    fingerprints,
    jobs,
    language_mix,
    line_cleaning,
    near_duplicates,
    packing,
    passages,
    pieces,
    quality_ranking,
    token_counts,
    token_files,
    tokens,
)

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "l", "m")]
SCHEMA = "doc_id long, text string, lang string, bucket string, id string, n_words int"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


def frame(spark, texts):
    """Documents whose extra columns carry names that the operators use."""
    return spark.createDataFrame([(i, t, None, "x", "y", 1) for i, t in texts], SCHEMA)


ODD = [
    (1, None),
    (2, ""),
    (3, "  \n\t "),
    (4, prose(1, 300)),
    (4, prose(1, 300)),
    (5, "ümlaut <|endoftext|> 日本語  two  spaces\n\nÉtat\xa0x it's 𝔘"),
    (6, "w" * 50_000 + " " + prose(2, 6_000)),
    (None, prose(3, 40)),
]


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def tokenizer(name):
    return token_counts.load_tokenizer(jobs.tokenizer_file(name))


def test_token_counts_equal_the_library(odd, empty):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    found = sorted(map(tuple, token_counts.count_tokens(odd, path).collect()), key=str)
    expected = []
    for doc_id, text in ODD:
        n = len(tokenizer("byte_bpe_50k.json").encode(text or "", add_special_tokens=False).ids)
        expected.append((doc_id, len((text or "").encode()), n, n > 512))
    assert found == sorted(expected, key=str)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_cached_counts_hold_for_every_kind_of_character():
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    counter = token_counts.TokenCounter(path, token_counts.frequent_lengths(path, 1000))
    library = tokenizer("byte_bpe_50k.json")
    for start in range(0, 0x3100, 7):
        text = f"a{chr(start)} b {chr(start)}c\n{chr(start)} {chr(start)}"
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), hex(start)


def test_cached_words_have_the_ids_of_the_library():
    path = jobs.tokenizer_file("word_bpe_49k.json")
    encoder, library = tokens.TextEncoder(path), tokens.load_tokenizer(path)
    letters = [chr(c) for c in range(0x21, 0x180)]
    words = [a + b for a in ("", "a", "É", "!", "'") for b in letters] + [a + b for a in letters for b in ("s", "'s", "'", "ß!?", "\u0301")]
    for word in [*words, "don't", "A<|endoftext|>b", "<|endoftext|>!", "x's's", "ΑΣ", "a\u00a0b", "12ab", "日本語!"]:
        ids = np.frombuffer(encoder.packed_ids(word.encode()), "<u4").tolist()
        assert ids == library.encode(word, add_special_tokens=False).ids, word


def test_full_caches_keep_the_frequent_words(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 10)
    cache = dict.fromkeys(range(10))
    tokens.forget_rare(cache)
    assert list(cache) == [0, 1]


def test_text_without_spaces_stays_out_of_caches():
    text = "空白のない長い文章。" * 2000
    encoder = tokens.TextEncoder(jobs.tokenizer_file("word_bpe_49k.json"))
    plain = tokenizer("word_bpe_49k.json")
    assert np.frombuffer(encoder.packed_ids(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    by_pieces = pieces.PieceEncoder(pieces.load_vocabulary(jobs.tokenizer_file("piece_bpe_32k.model")))
    assert by_pieces.decode(by_pieces.encode(text).tolist()) == text
    assert not encoder._words and not by_pieces


def test_packing_is_gapless_and_keeps_all_tokens(odd, empty):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(odd, path, capacity=64).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces_ in places.values():
        at = 0
        for offset, length in sorted(pieces_):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(len(tokenizer("word_bpe_49k.json").encode(t or "", add_special_tokens=False).ids) + 1 for _, t in ODD)
    assert sum(r.length for r in rows) == total
    assert packing.pack_documents(empty, path).count() == 0


def test_many_small_partitions_take_no_more_sequences(spark):
    """Pieces are counted against the fewest sequences that could hold them."""
    docs = frame(spark, [(k, prose(k, 40 + 37 * k % 900)) for k in range(300)]).repartition(64)
    rows = packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json")).collect()
    fewest = -(-sum(r["length"] for r in rows) // 2048)
    assert len({r["sequence_id"] for r in rows}) <= fewest + 2


def test_best_fit_takes_the_fullest_sequence_and_closes_it_first():
    bins = packing.OpenSequences(10, max_open=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    bins = packing.OpenSequences(10, max_open=2)
    # Opening a third closes the one with 9 of 10 places taken.
    assert [bins.place(n)[0] for n in (9, 8, 7, 1, 3)] == [0, 1, 2, 1, 2]


def test_token_files_round_trip(spark, odd, scratch_dir):
    path, file = os.path.join(scratch_dir, "tokens"), jobs.tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(odd.where("doc_id is not null"), path, file)
    rows = token_files.token_digests(token_files.read_token_files(spark, path)).collect()
    start = 0
    for row, (doc_id, text) in zip(sorted(rows, key=lambda r: r.start), [x for x in ODD if x[0]], strict=True):
        ids = tokenizer("word_bpe_49k.json").encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_line_cleaning_statistics_match_a_plain_count(spark, odd, empty):
    repeated = "one two three four five six seven eight nine "
    texts = [*ODD, (7, repeated * 5), (8, repeated + prose(5, 60) + " " + repeated), (9, "a b\n" * 4 + "\n\nc")]
    for r in line_cleaning.clean_lines(frame(spark, texts)).where("doc_id is not null").collect():
        text = dict(texts)[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = defaultdict(list)
        for k in range(len(words) - 7):
            runs[tuple(words[k : k + 8])].append(k)
        twice = {k + j for places in runs.values() if len(places) > 1 for k in places for j in range(8)}
        lines = [line for line in text.split("\n") if line.split()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words),
            sum(map(len, words)),
            len(lines) - len(set(lines)),
            len(twice),
        )
        assert r.base_failed == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
    assert line_cleaning.clean_lines(empty).count() == 0


def test_line_cleaning_removes_lines_and_then_documents(spark):
    good = prose(1, 60)
    texts = [(1, f"{good}\nHome | Shop | About | Help\nAll rights reserved."), (2, f"{prose(2, 25)}\n" + "win $$$ now!! " * 40)]
    rows = {r.doc_id: r for r in line_cleaning.clean_lines(frame(spark, texts)).collect()}
    assert rows[1].cleaned_text == good and rows[1].kept
    assert not rows[2].kept


def test_a_phrase_in_a_long_line_is_no_boilerplate(spark):
    long = f"{prose(1, 60)} our privacy policy is licensed under {prose(2, 60)}"
    texts = [(1, long), (2, f"{long}\nSee our privacy policy and terms of use."), (3, f"{prose(3, 40)}\nCopyright Acme Ltd, all rights reserved.")]
    rows = {r.doc_id: r for r in line_cleaning.clean_lines(frame(spark, texts)).collect()}
    assert all(r.kept for r in rows.values())
    assert (rows[1].cleaned_text, rows[2].cleaned_text, rows[3].cleaned_text) == (long, long, prose(3, 40))


def test_languages_are_told_apart_and_mixed(spark, odd, empty):
    alphabets = {"aa": "abcdefg", "bb": "mnopqrs", "cc": "uvwxyzt"}

    def text(lang, seed, n=80):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(alphabets[lang], k=5)) for _ in range(n))

    rows = [(k, text(lang, k), lang) for k, lang in enumerate(list(alphabets) * 20)]
    model = language_mix.fit_languages(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    tests = [(k, text(lang, 1000 + k)) for k, lang in enumerate(alphabets)] + [(9, text("aa", 7, 90) + " " + text("bb", 8, 30)), (10, "12 !?"), (11, None)]
    found = {r.doc_id: r for r in language_mix.detect_languages(frame(spark, tests), model).collect()}
    assert [found[k].lang_pred for k in range(3)] == ["aa", "bb", "cc"]
    assert found[9].lang_pred == "aa" and set(found[9].languages) == {"aa", "bb"}
    assert abs(found[9].languages["bb"] - 0.25) < 0.05
    assert (found[10].lang_pred, found[11].lang_pred) == ("und", "und")
    assert {r.lang_pred for r in language_mix.detect_languages(odd, language_mix.fit_languages(empty)).collect()} == {"und"}


def test_pipeline_cleaning_keeps_every_row_with_its_own_text(spark):
    rows = [(None, prose(1, 60)), (5, prose(2, 60)), (5, prose(3, 60))]
    docs = frame(spark, rows).withColumn("n_chars", F.lit(0))
    left = corpus_pipeline.clean_lines(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(i, t, None, "x", "y", 1, len(t)) for i, t in rows], key=str)


def test_pipeline_drops_gibberish_and_keeps_unlabelled_corpora(spark):
    draw = random.Random(6)
    # Random letters made up for the test, in no language.
    gibberish = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(80))
    docs = frame(spark, [(k, prose(k, 150)) for k in range(60)] + [(60, gibberish), (61, "12 !?")])
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") < 50, "xx"))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, labelled, "").collect()) == list(range(60))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 62


def test_quality_learns_from_every_label(spark):
    texts = frame(spark, [(k, "plain words in a row. " * (1 + k % 9) if k % 3 else "$$$ ### buy | now! " * (1 + k % 7)) for k in range(300)])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, quality int")
    groups = quality_ranking.labelled_groups(texts, labels, group_size=40)
    assert groups.count() == 8
    width = len(quality_ranking.FEATURES)
    assert tuple(groups.selectExpr("sum(size(good))", "sum(size(poor))").first()) == (200 * width, 100 * width)
    scored = quality_ranking.score_quality(texts, quality_ranking.fit_quality(texts, labels, group_size=40)).collect()
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in scored)


def test_quality_moves_features_not_texts_to_the_labels(spark):
    texts = frame(spark, enumerate(["some words"] * 3)).select("doc_id", "text")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality long")
    found = quality_ranking.labelled_features(texts, labels)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow")
    assert [(r.doc_id, r.quality, r.features) for r in found.collect()] == [(1, 1, quality_ranking.features(b"some words"))]


def test_quality_ranks_poor_texts_below_good_ones(spark, odd, empty):
    texts = [(k, prose(k, 80) if k % 4 else "BUY!! NOW!! $$$ " * 20 + prose(k, 5)) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(100)] + [(150, None)], "doc_id long, quality int")
    model = quality_ranking.fit_quality(frame(spark, texts), labels)
    held = quality_ranking.score_quality(frame(spark, texts[100:]), model).collect()
    assert all(r.predicted == int(r.doc_id % 4 > 0) for r in held)
    assert all(0 <= r.score <= 1 for r in quality_ranking.score_quality(odd, model).collect())
    none = quality_ranking.fit_quality(empty, labels)
    assert len({r.score for r in quality_ranking.score_quality(odd, none).collect()}) == 1


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    draw = random.Random(4)
    texts = []
    for group in range(6):
        base = prose(group, 120).split()
        for k in range(12):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 3, 8])):
                copy[draw.randrange(len(copy))] = "edit" + str(draw.randrange(10**6))
            texts.append((group * 12 + k, " ".join(copy)))
    texts += [(1000, "three word text"), (1001, "Three  Word\ntext"), (1002, None), (1003, "")]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in texts}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    found = near_duplicates.near_duplicates(frame(spark, texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets
    }
    assert near_duplicates.near_duplicates(odd).count() == len(ODD)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_shared_passages_are_found_and_cut(spark, odd, empty):
    shared = prose(77, 70)
    edited = shared.split()
    edited[30] = "changed"
    texts = [(k, prose(k, 100) + " " + s + " " + prose(50 + k, 90)) for k, s in enumerate([shared, shared, " ".join(edited), "nothing"])]
    docs = frame(spark, texts)
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(1, 0), (2, 0)}
    for r in found:
        assert r.start_word == 100 and r.n_words == 70
        assert len(dict(texts)[r.doc_id][r.start_char : r.start_char + r.n_chars].split()) == 70
    cut = {r.doc_id: r.text for r in passages.without_passages(docs, passages.repeated_passages(docs)).collect()}
    assert cut[0] == texts[0][1] and cut[3] == texts[3][1]
    assert cut[1].split() == (prose(1, 100) + " " + prose(51, 90)).split()
    assert passages.repeated_passages(odd).count() == 0
    assert passages.repeated_passages(empty).count() == 0


def test_passages_are_found_whole_when_earlier_documents_hold_their_parts(spark):
    texts = []
    for k in range(0, 80, 4):
        left, right = prose(5000 + k, 40), prose(6000 + k, 40)
        parts = [left, right, f"{left} {right}", f"{left} {right}"]
        texts += [(100 * n + k, f"{prose(7000 + 10 * k + n, 30)} {part} {prose(8000 + 10 * k + n, 30)}") for n, part in enumerate(parts)]
    found = {(r.doc_id, r.first_doc_id, r.start_word, r.n_words) for r in passages.repeated_passages(frame(spark, texts)).collect()}
    assert found == {(300 + k, 200 + k, 30, 80) for k in range(0, 80, 4)}


def test_every_copy_of_a_passage_is_found_and_cut(spark):
    shared = prose(77, 70)
    rest = [prose(k, 60) for k in range(5)]
    docs = frame(spark, [(1, f"{rest[0]} {shared} {rest[1]}"), (2, f"{rest[2]} {shared} {rest[3]} {shared} {rest[4]}"), (3, "word " * 5000), (4, "word " * 6000)])
    found = passages.repeated_passages(docs)
    assert sorted((r.start_word, r.n_words) for r in found.where("doc_id = 2").collect()) == [(60, 70), (190, 70)]
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left[2].split() == " ".join(rest[2:]).split() and 4 not in left


def test_edited_passages_are_found_at_any_rate_and_place_of_edits(spark):
    draw = random.Random(9)
    edits = [[12], [1, 58], [5, 11, 17], [42, 48, 54]] + [draw.sample(range(1, 59), n) for n in (3, 6, 9) for _ in range(20)]
    texts = []
    for k, places in enumerate(edits):
        words = prose(3000 + k, 60).split()
        copy = [f"edit{k}x{i}" if i in places else word for i, word in enumerate(words)]
        texts += [(2 * k + n, f"{prose(9000 + 2 * k + n, 50)} {' '.join(part)} {prose(9500 + 2 * k + n, 50)}") for n, part in enumerate((words, copy))]
    # Every pair shares a passage of at least 85 %, so a full comparison finds all.
    found = {r.doc_id: r for r in passages.repeated_passages(frame(spark, texts)).collect()}
    assert set(found) <= {2 * k + 1 for k in range(len(edits))}
    assert {1, 3, 5, 7} <= set(found) and len(found) >= 0.95 * len(edits)
    assert all(r.first_doc_id == r.doc_id - 1 and r.n_words >= 50 and r.similarity >= 0.8 for r in found.values())


def test_common_words_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(200):
        a, b = (np.array(draw.choices(range(5), k=draw.randrange(12)), np.uint64) for _ in range(2))
        longest = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1, j + 1] = longest[i, j] + 1 if x == y else max(longest[i, j + 1], longest[i + 1, j])
        at, first_at = passages.common_words(a, b)
        assert len(at) == longest[-1, -1] and (a[at] == b[first_at]).all()
        assert (np.diff(at) > 0).all() and (np.diff(first_at) > 0).all()


def test_fingerprints_tell_edits_from_other_texts(spark, odd, empty):
    texts = [(k, prose(k, 200)) for k in range(40)] + [(40, prose(3, 200)), (41, None)]
    rows = {r.doc_id: r for r in fingerprints.fingerprints(frame(spark, texts)).collect()}
    assert len(rows) == 42
    assert rows[3].fingerprint == rows[40].fingerprint != rows[4].fingerprint
    assert np.mean([rows[k].near_edited - rows[k].near_next for k in range(40)]) > 0.1
    assert fingerprints.fingerprints(odd).count() == len(ODD)
    assert fingerprints.fingerprints(empty).count() == 0


def test_pieces_come_back_unchanged_and_score_best(odd, empty):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    rows = pieces.decode_pieces(pieces.encode_pieces(odd, model), model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == sorted((i or 0, t or "") for i, t in ODD)
    assert pieces.encode_pieces(empty, model).count() == 0
    vocabulary = pieces.load_vocabulary(model)
    score = {p: s for p, s in zip(vocabulary.ids, vocabulary.scores, strict=True)}
    by_text = {vocabulary.decoded[i]: score[i] for i in vocabulary.ids}

    def best(word: bytes) -> float:
        if not word:
            return 0.0
        return max((by_text[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in by_text), default=-1e9)

    for word in ("thing", "banana", "spark", "zebra"):
        ids = pieces.segment((pieces.MARKER + word).encode(), vocabulary)
        assert sum(score[i] for i in ids) == pytest.approx(best(b" " + word.encode()))


def test_pipeline_keeps_clean_documents(spark):
    texts = [(k, prose(k, 150)) for k in range(30)] + [(30, prose(3, 150)), (31, "$$$ !! " * 50), (32, None)]
    docs = frame(spark, texts).withColumn("lang", F.lit("xx"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "bucket", "id", "n_words"], name
    assert sorted(r.doc_id for r in docs.collect()) == list(range(30))
