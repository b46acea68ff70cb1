"""Collocations against counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from freshet.llm import collocations


def by_hand(rows, length, least, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, length + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    candidates = {k: v for k, v in counts.items() if len(k[1]) > 1 and v >= least}
    hidden = set()
    for (lang, phrase), f in candidates.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                if 100 * f >= 50 * counts[lang, phrase[i : i + size]]:
                    hidden.add((lang, phrase[i : i + size]))
    out = []
    for (lang, phrase), a in candidates.items():
        if (lang, phrase) in hidden:
            continue
        cuts = [(1000000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    found, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            found.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return found


def found(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def texts():
    rng = random.Random(4)
    vocabulary = ["The", "of", "New", "york", "Ärger", "ärger", "x\x00y", "zz", "q", "日本", "a-b", "it's"]
    rows = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " ", " \x85"]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "en", "de", None])) for _ in range(200)]
    rows += [("New York " * 40, "en")] * 60  # one phrase makes up a third of all words
    return rows + [(None, "en"), ("", None), ("...", "de"), ("one", "fr"), ("same " * 9, "es")]


def test_equal_counts_in_plain_python(spark, texts):
    docs = spark.createDataFrame([(*row, 1) for row in texts], "text string, lang string, n int")
    assert found(collocations.collocations(docs.repartition(7))) == by_hand(texts, 3, 10, 2000)
    assert found(collocations.collocations(docs, length=4, least=3, top=20)) == by_hand(texts, 4, 3, 20)


def test_small_slices_shards_and_partitions_change_nothing(spark, texts, monkeypatch):
    for name, value in (("SMALL", 8), ("SHARD_BYTES", 3000)):
        monkeypatch.setattr(collocations, name, value)
    rows = np.array([[1, 1, 1, 2, 2, 3, 1, 2], [2, 2, 0, 1, 1, 1, 0, 0], [1, 0, 0, 1, 2, 0, 0, 0]]).repeat(9, 1)
    counts = np.ones(rows.shape[1], np.int64)
    big = {tuple(p): int(c) for phrases, n in collocations.frequent(rows, counts, 10) for p, c in zip(phrases.T, n)}
    monkeypatch.setattr(collocations, "SMALL", 4096)
    assert big == {tuple(p): int(c) for phrases, n in collocations.frequent(rows, counts, 10) for p, c in zip(phrases.T, n)}
    assert big == {(1, 0, 0): 18, (1, 2, 0): 18, (2, 1, 0): 18}
    docs = spark.createDataFrame(texts, "text string, lang string")
    assert found(collocations.collocations(docs)) == by_hand(texts, 3, 10, 2000)
    cut = [*collocations.slices([t for t, _ in texts], 500)]
    assert len(cut) > 20
    assert b"".join(c.tobytes() for c in cut) == b"".join(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()) + b"\n" for t, _ in texts)


def test_no_documents(spark):
    assert found(collocations.collocations(spark.createDataFrame([], "text string, lang string"))) == []


def test_whole_table(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("text", "lang").collect()]
    assert found(collocations.document_collocations(spark, odd)) == by_hand(rows, 3, 10, 2000)
