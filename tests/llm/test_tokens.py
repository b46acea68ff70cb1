"""Piece ids, token counts, packing, languages, licenses and transcripts on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from freshet.llm import language_id, licenses, packing, sentencepiece_words, tokens, transcripts

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "  two  blanks ", "a\n\nb\t c\r\n", "ﬁ É １２ x\xa0y　z ​.", "日本語 🙂🙂", "<s> a </s> <|endoftext|>b", "a\x00b", "x" * 3000, " " * 70, "it's we'll I'd"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    return ODD + ["".join(rng.choices(["the", "tion", "er", " ", " ", "\n", "É", "ß", ".", "12", "日"], k=200)) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "clash") for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string")


def test_pieces_equal_the_library_and_decode_back(docs, texts):
    model = os.path.join(FOLDER, sentencepiece_words.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    both = sentencepiece_words.decode(sentencepiece_words.encode(docs, model), model)
    for r in both.where("doc_id is not null").collect():
        assert r.ids == (None if r.text is None else library.encode(r.text)), r.text
        assert r.decoded == r.text


def library_ids(texts):
    model = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return [e.ids for e in model.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_line_counts_add_up(docs, texts):
    counts = defaultdict(list)
    for r in tokens.line_tokens(docs, FOLDER).orderBy("doc_id", "line").collect():
        counts[r.doc_id].append(r)
    for i, (text, ids) in enumerate(zip(texts, library_ids(texts), strict=True)):
        assert sum(r.n_tokens for r in counts[i]) == len(ids)
        assert [r.n_bytes for r in counts[i]] == [len(line.encode()) for line in re.findall(r"[^\n]*\n|[^\n]+$", text or "") or [""]]


def test_token_across_a_boundary_goes_to_the_larger_share():
    assert tokens.attribute(np.array([2, 3, 2]), np.array([3, 7])).tolist() == [1, 2]
    assert tokens.attribute(np.array([4]), np.array([2, 4])).tolist() == [1, 0]
    assert tokens.attribute(np.array([9]), np.array([1, 8, 9])).tolist() == [0, 1, 0]


@pytest.mark.parametrize("weights", [None, {"s1": 3.0, "s2": 1.0}])
def test_packing_places_every_token_once(docs, texts, weights, monkeypatch):
    monkeypatch.setattr(packing, "PART_TOKENS", 3000)
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.pack(docs, FOLDER, weights).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(library_ids(texts)):
        whole, at = np.array([*ids, 0], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(whole)
            assert r.ids_crc32 == zlib.crc32(whole[at : at + r.length].tobytes())
            at += r.length
        assert at == len(whole)
    assert len(pieces) == len(texts) + 1
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0


def test_round_robin_keeps_the_target_shares():
    rng = random.Random(1)
    sources = ["a"] * 600 + ["b"] * 300 + [None] * 100
    lengths = [rng.randrange(1, 1024) for _ in sources]
    order = packing.round_robin(lengths, sources, {"a": 0.6, "b": 0.3, None: 0.1}, dict.fromkeys(["a", "b", None], 0.0))
    assert sorted(order) == list(range(1000))
    sent = dict.fromkeys(["a", "b", None], 0)
    for i in order[:700]:
        sent[sources[i]] += lengths[i]
    total = sum(sent.values())
    assert all(abs(sent[s] - share * total) < 4096 for s, share in {"a": 0.6, "b": 0.3, None: 0.1}.items())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert packing.pack(empty, FOLDER).count() == 0
    assert tokens.line_tokens(empty, FOLDER).count() == 0
    assert licenses.scan(empty).count() == 0
    assert language_id.predict(empty, language_id.learn(empty)).count() == 0


def test_languages(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    model = language_id.learn_from_documents(docs)
    told = language_id.predict(docs.where(language_id.held_out()), model).where("lang is not null")
    right, total = told.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right / total > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the "), (5, "the and of " * 80_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.predict(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert got[4].lang_pred == got[5].lang_pred == "en" and 0 <= got[4].score <= 1


def test_numerals_are_no_letters():
    assert [language_id.has_letter(t) for t in (None, "", "12 ½ ²", "٣", "½ é", "日", "x" + "1" * 9)] == [False] * 4 + [True] * 3


def test_words_that_keep_coming_are_worked_out_once(monkeypatch):
    monkeypatch.setattr(sentencepiece_words, "KNOWN_WORDS", 3)
    monkeypatch.setattr(sentencepiece_words, "KNOWN_PAIRS", 2)
    pieces = sentencepiece_words.Pieces(os.path.join(FOLDER, sentencepiece_words.MODEL))
    asked = []
    encode_words = pieces.encode_words
    monkeypatch.setattr(pieces, "encode_words", lambda words: asked.extend(words) or encode_words(words))
    for n in range(6):
        words = {"▁the", *(f"▁word{n}{c}" for c in "ab")}
        assert words <= pieces.known_words(words).keys()
    assert asked.count("▁the") == 1
    assert len(pieces.recent) + len(pieces.older) < 12


def test_best_path_equals_trying_all_paths():
    rng = np.random.default_rng(4)
    moves = rng.normal(size=(transcripts.STATES + 1, transcripts.STATES))
    features = transcripts.line_features(["User: a", "b", "c?", "- d"])
    seen = [rng.normal(size=(transcripts.STATES, n)) for n in transcripts.SIZES]

    def weight(path):
        fits = sum(seen[k][s, features[i, k]] for i, s in enumerate(path) for k in range(len(seen)))
        return fits + moves[transcripts.STATES, path[0]] + sum(moves[a, b] for a, b in itertools.pairwise(path))

    best = max(itertools.product(range(transcripts.STATES), repeat=4), key=weight)
    assert transcripts.viterbi(features, moves, seen) == list(best)


def test_only_line_feeds_part_lines(spark):
    # Invented chat turns.
    talk = "User: How are you?\n\nAssistant: Fine.\n\nUser: Well.\n\nAssistant: Good."
    model = transcripts.learn(spark.createDataFrame([(talk, [2, 4, 2, 4])] * 9, "text string, states array<int>"))
    found = transcripts.turns("User: one\x0ctwo\u2028three\n\nAssistant: Fine.", *model)
    assert [turn["text"] for turn in found] == ["one\x0ctwo\u2028three", "Fine."]


def test_licenses(spark):
    rows = [
        "Released under the MIT License.", "the GENERAL-public, license and mit license; Apache\nLicense", None, "", "mit x license",
        "Licensed under the Apache License, Version 2.0.", "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated documentation files",
        "general public licenses", "émit license", "plain words " * 50, "under the terms " * 40,
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)] + [(0, rows[0])], "doc_id long, text string")
    found = licenses.scan(df).collect()
    assert len(found) == len(rows) + 1
    got = {r.doc_id: r for r in found}
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(n, label) for phrase, label in licenses.PHRASES.items() for n in range(len(words)) if words[n : n + len(phrase.split())] == phrase.split()]
        at = [n for n, _ in places]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places))
        assert (got[i].first_word, got[i].last_word) == ((min(at), max(at)) if at else (None, None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(got[i].base_labels.split(",")) <= set(got[i].labels.split(",")) | {""}
    assert got[6].labels == "mit" and got[6].base_labels == "" and 0.7 <= got[6].score < 1
    assert got[9].labels == "" and got[9].score == 0
    assert got[10].labels == ""  # one part of a notice, many times over


def test_words_in_order_equal_trying_all_choices():
    rng = random.Random(3)
    for _ in range(300):
        notice, words = (rng.choices([b"a", b"b", b"c", b"d"], k=rng.randint(1, 7)) for _ in range(2))
        found = {choice for n in range(len(words) + 1) for choice in itertools.combinations(words, n)}
        best = max(n for n in range(len(notice) + 1) if any(choice in found for choice in itertools.combinations(notice, n)))
        assert licenses.words_in_order(notice, words) == best


def test_notices_must_follow_word_by_word(spark, monkeypatch):
    isc = "Permission to use, copy, modify and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    texts = ["x " * 3000 + isc, isc, None, "this software for any purpose"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan(df).collect()} == {0: "isc", 1: "isc", 2: "", 3: ""}
    known = licenses.words_of(isc.encode())
    spans = [("t", 0, "isc", 2, 1.0, 2, 2), ("t", 0, "isc", 0, 1.0, 60, 60), ("gone", 0, "isc", 0, 1.0, 0, 0)]
    spans = spark.createDataFrame(spans, "digest string, notice int, label string, start long, coverage double, low long, high long")
    text = spark.createDataFrame([("t", "two words " + isc + " and so on" * 40)], "digest string, text string")
    assert [tuple(r) for r in licenses.verified(text, spans, [isc]).collect()] == [("t", "isc", 2, 1.0)]
    monkeypatch.setattr(licenses, "MOST_BYTES", 7)
    assert [isc.encode()[at:].lower().startswith(word) for at, word in zip(licenses.word_starts(isc.encode()), known, strict=True)] == [True] * len(known)


def test_transcripts(spark):
    # Invented chat turns.
    talk = "User: How are you?\n\nAssistant: Fine.\nAnd you?\n\nUser: Well.\n\nAssistant: Good to hear."
    other = "Kim: Is it open?\n\nHelper: Yes, it is.\n\nKim: Thanks.\n\nHelper: Bye."
    labelled = spark.createDataFrame([(talk, [2, 4, 5, 2, 4])] * 9 + [(other, [2, 4, 2, 4])] * 9 + [("bad", [1, 2])], "text string, states array<int>")
    model = transcripts.learn(labelled)
    rows = [(1, talk, "x"), (2, "Human: Where?\n\nHere.\n\nHuman: Thanks.", "y"), (3, None, "z"), (4, " \n", None)]
    got = {r.conv_id: r for r in transcripts.parse(spark.createDataFrame(rows, "conv_id long, text string, chat string"), model).collect()}
    assert [(m.role, m.text) for m in got[1].messages] == [("user", "How are you?"), ("assistant", "Fine.\nAnd you?"), ("user", "Well."), ("assistant", "Good to hear.")]
    assert [m.role for m in got[2].messages] == ["user", "assistant", "user"]
    assert got[1].chat.startswith("<|user|>\nHow are you?<|end|>\n<|assistant|>\n")
    assert got[3].messages == got[4].messages == [] and got[3].chat == ""


def test_only_speakers_are_taken_for_markers(spark):
    # Invented chat turns.
    talk = "User: How are you?\n\nAssistant: Fine.\n\nUser: Well.\n\nAssistant: Good."
    model = transcripts.learn(spark.createDataFrame([(talk, [2, 4, 2, 4])] * 9, "text string, states array<int>"))
    texts = lambda text: [turn["text"] for turn in transcripts.turns(text, *model)]
    assert texts("User: Where?\n\nhttps://example.org/a\n\nUser: More?\n\nhttps://example.org/b") == ["Where?", "https://example.org/a", "More?", "https://example.org/b"]
    assert texts("Note: it rains.\n\nAssistant: Summary: wet.") == ["Note: it rains.", "Summary: wet."]
    assert texts("Kim: Open?\n\nAssistant: Yes.\n\nKim: Thanks.") == ["Open?", "Yes.", "Thanks."]


def test_rare_languages_are_learned_whole(spark):
    common = [(i, "the and of it", "en") for i in range(400)]
    docs = spark.createDataFrame([*common, (1000, "ñandú año", "es"), (1001, "größe straße", "de")], "doc_id long, text string, lang string")
    langs, _, prior = language_id.learn(docs, rows=20)
    assert langs == ["de", "en", "es"]
    assert np.allclose(np.exp(prior), [1 / 402, 400 / 402, 1 / 402])


def test_a_source_is_owed_its_share_of_parts_without_it(spark):
    loads = spark.createDataFrame([(0, "a", 100), (1, "a", 100), (2, "a", 60), (2, "b", 40), (3, "b", 10)], "part int, source string, tokens long")
    share = F.when(F.col("source") == "a", 0.75).otherwise(0.25)
    got = {(r.part, r.source): r.credit for r in packing.opening_credits(loads, share).collect()}
    assert got == {(0, "a"): 0, (1, "a"): -25, (2, "a"): -50, (2, "b"): 50, (3, "b"): 35}


def test_a_word_longer_than_a_slice_is_one_word(spark):
    rows = [(i, "x" * n + " mit license") for i, n in enumerate([5_000_000, 9_000_000, (1 << 22) - 1, 1 << 22])]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.n_words, r.first_word, r.last_word) for r in got] == [(3, 1, 1)] * 4
