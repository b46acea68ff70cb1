"""The pipeline's stages on odd rows: columns stay, and decisions take effect."""

from __future__ import annotations

import random

from freshet.llm.shared import stored

import corpus_pipeline


def test_stages(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choices("aeinrst", k=6)) for _ in range(n))

    shared, twin = prose(80), prose(300)
    rows = [(i, prose(200), "en", "s1", None) for i in range(8)]
    rows += [(20, prose(60) + " " + shared, "en", "s2", 1), (21, prose(60) + " " + shared, None, None, 2)]
    rows += [(30, twin, "en", "s1", 3), (31, twin, "en", "s1", 3), (40, None, None, None, None), (41, "12 34", "en", "s1", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        result = stored(stage(spark, docs, ""), "stage")
        if name != "packing":
            assert result.schema == docs.schema
        docs = result
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    everyone = {*range(8), 20, 21, 30, 31}
    assert ids == [everyone, everyone - {31}, everyone - {31}, everyone - {31}]


def test_repeated_rows_and_rows_without_an_id_stay_once(spark):
    rng = random.Random(9)

    def prose(n):
        return " ".join("".join(rng.choices("aeinrst", k=6)) for _ in range(n))

    twice, lone, nameless, known = prose(200), prose(200), prose(200), prose(200)
    texts = [(i, prose(200)) for i in range(4)] + [(10, twice), (10, twice), (11, prose(200)), (11, prose(200))]
    texts += [(None, lone), (None, nameless), (None, nameless), (None, known), (12, known)]
    docs = spark.createDataFrame([(i, t, "en", "s1", len(t)) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        if name == "repeated passages":
            left = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in docs.collect())
            assert left == sorted({(i is None, i or 0, t) for i, t in texts} - {(True, 0, known)})
    pieces = [r.doc_id for r in docs.where("start = 0").collect()]
    assert sorted(pieces, key=lambda i: (i is None, i or 0)) == [0, 1, 2, 3, 10, 11, 11, 12, None, None]


def test_without_known_languages_only_texts_without_letters_go(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 34", None), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {rows[0], rows[3]}


def test_no_passage_of_over_fifty_words_stands_twice(spark):
    rng = random.Random(10)

    def prose(n):
        return [rng.choice(["a", "an", "the", "tion", "ofther", "in", "was", "eronly"]) + rng.choice("xyzuvw") for _ in range(n)]

    passages = [prose(51) for _ in range(6)]
    rows = [(i, " ".join(prose(90) + passages[i % 6] + prose(90))) for i in range(24)]
    docs = spark.createDataFrame([(i, t, "en", "s1", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    seen = set()
    for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect():
        words = r.text.split()
        own = {" ".join(words[i : i + 51]) for i in range(len(words) - 50)}
        assert len(words) > 150 and not own & seen
        seen |= own
