"""Suffix arrays and removal of repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from freshet.llm import repeated_passages
from freshet.llm.suffix_array import repeats, suffix_array

LENGTH = 100


def test_suffix_array_of_random_and_periodic_bytes():
    rng = random.Random(1)
    for _ in range(400):
        text = bytes(rng.randrange(rng.choice([1, 2, 3, 250])) for _ in range(rng.randrange(60))) * rng.choice([1, 3])
        order = suffix_array(np.frombuffer(text, np.uint8), 1000).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        same = repeats(np.frombuffer(text, np.uint8), np.array(order, np.int64), 7).tolist()
        want = [len(text) - max(a, b) >= 7 and text[a : a + 7] == text[b : b + 7] for a, b in zip(order, order[1:])]
        assert same == [False] * min(1, len(order)) + want


def brute_force(texts):
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)

    def prose(n):
        return "".join(rng.choices("abcdé ", k=n))

    shared, short = prose(260), prose(LENGTH - 10)
    rows = [None, "", "x", prose(LENGTH), "a" * 700, "ab" * 300, prose(2000)]
    rows += [prose(rng.randrange(300)) + shared[rng.randrange(60) :] + prose(rng.randrange(300)) for _ in range(12)]
    rows += [prose(50) + short + prose(50) for _ in range(3)]
    base = prose(900)
    rows += [base, base, base[:400] + "X" + base[400:], base[450:] + base[:449]]
    inner = prose(150)
    rows.append(prose(80) + inner + prose(30) + inner + "é")
    return rows


@pytest.mark.parametrize("crowd", [1000, 2])
def test_removes_exactly_the_repeated_strings(spark, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "SHARD_PIECES", crowd)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 3000)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [tuple(r)[1:] for r in repeated_passages.removal_report(df, LENGTH).orderBy("doc_id").collect()]
    assert got == brute_force([(t or "").encode() for t in texts])


def test_texts_without_repeats_keep_whole_characters_and_columns(spark, texts):
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)] + [(None, texts[7], None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _note string, check long")
    out = repeated_passages.without_repeats(df, LENGTH)
    assert out.schema == df.schema
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(rows)
    assert got[0].text is None and got[1].text == "" and got[6].text == texts[6] and got[4].text == ""
    assert all(r._note == "kept" and r.check == i for i, r in got.items() if i is not None)
    assert got[None].text == ""


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.removal_report(docs).count() == 0


def test_long_text_is_cut_in_slices(monkeypatch):
    text = "".join(random.Random(3).choices("abcdefgh ", k=5000)).encode()
    whole = repeated_passages.pieces(text, LENGTH)
    monkeypatch.setattr(repeated_passages, "MOST_BYTES", 700)
    parts = repeated_passages.pieces(text, LENGTH)
    for found in (whole, parts):
        assert found[3].sum() == len(text) - LENGTH + 1
        assert (np.diff(found[2]) == found[3][:-1]).all()
    assert set(whole[0].tolist()) == set(parts[0].tolist())
