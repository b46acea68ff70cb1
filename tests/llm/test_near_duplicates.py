"""SimHash groups, embedding links and exact search against brute force on small rows."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from freshet.llm import embedding_dedup, simhash, vector_search
from freshet.llm.shared import components, in_blocks

WORDS = [f"w{i}" for i in range(300)]


def roots(ids, linked):
    """Smallest id reachable from each id, by repeated sweeps over all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    rows = [None, "", " \t\n", "One", "one two", "İ É x y É", "a\x1cb c d e f", "x " * 5000, "same text here again", "same text here again"]
    for _ in range(25):
        words = rng.choices(WORDS, k=400)
        rows.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(400)] = "changed"
            rows.append("  ".join(words).upper())
    return rows


def test_fingerprints_and_groups(spark, texts):
    rows = list(enumerate(texts, 3))
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows] + [(None, "same text here again", "no id")], "doc_id long, text string, bits string")
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    want = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items() if i is not None} == want
    linked = [(a, b) for a in want for b in want if a < b and (want[a] ^ want[b]).bit_count() <= 4]
    assert len(linked) > 30
    assert {i: r.component_id for i, r in got.items() if i is not None} == roots(want, linked)
    assert got[None].component_id == got[11].component_id
    assert all(len(r.fingerprint) == 16 for r in got.values())


def test_long_text_is_read_in_slices():
    text = " ".join(random.Random(1).choices(WORDS, k=3000)).encode()
    words = [w for part in simhash.word_slices(text, 100) for w in part]
    assert words == text.split()


def test_bk_tree_finds_all_neighbours():
    rng = random.Random(2)
    values = [rng.getrandbits(12) for _ in range(500)]
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.near(v, 3)) == [i for i, w in enumerate(values) if (v ^ w).bit_count() <= 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert simhash.near_duplicates(docs).count() == 0
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 0
    assert vector_search.top_k(vectors, F.lit(True)).count() == 0


def test_large_bucket_is_cut_but_every_pair_meets(spark):
    rows = in_blocks(spark.range(50).withColumn("key", F.lit(1)), ["key"], "id", size=12).collect()
    tasks = {}
    for r in rows:
        tasks.setdefault((r.left, r.right), []).append(r)
    assert max(map(len, tasks.values())) < 50
    met = [frozenset((a.id, b.id)) for (p, q), g in tasks.items() for a in g for b in g if a.id < b.id and (p == q or a.own != b.own)]
    assert len(met) == len(set(met)) == 50 * 49 // 2


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 90L, 95L"))
    got = {r.id: r.root for r in components(chain).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), 90: 90, 95: 90}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = []
    for c in range(60):
        centre = rng.normal(size=24)
        centre /= np.linalg.norm(centre)
        for _ in range(5):
            noise = rng.normal(size=24)
            rows.append((len(rows), [float(x) for x in centre + noise / np.linalg.norm(noise) * rng.uniform(0, 0.5)], c % 3))
    n = len(rows)
    same = rows[7][1]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [math.inf] * 24, [1.0, 2.0]]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)]
    rows += [(n + 20, same, rows[7][2]), (n + 21, same, rows[7][2]), (n + 22, same, None)]
    return rows


def usable(v):
    return v and all(x is not None and math.isfinite(x) for x in v)


def test_vector_links(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert len(got) == len(vectors)
    fit = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in vectors if usable(v) and any(v) and label is not None]
    want = {(a[0], b[0]) for a in fit for b in fit if a[0] < b[0] and a[2] == b[2] and len(a[1]) == len(b[1]) and a[1] @ b[1] >= 0.93}
    links = dict.fromkeys(got, 0)
    for pair in want:
        for i in pair:
            links[i] += 1
    assert len(want) > 150
    assert all(got[i].n_links <= links[i] for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(links.values())
    assert all(r.component_id <= i and r.kept == (r.component_id == i) for i, r in got.items())
    assert all(got[i].n_links == 0 for i, v, label in vectors if label is None or not usable(v) or not any(v))


def test_search_is_exact(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(df, F.col("vec_id") % 20 == 0, k=4).collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in vectors if v is not None and usable(v or [0.0])}
    want = {}
    for q in (i for i in whole if i % 20 == 0):
        scores = [(-sum(x * y for x, y in zip(whole[q], w)), i) for i, w in whole.items() if i != q and len(w) == len(whole[q])]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(sorted(scores)[:4], 1)}
    assert got == want
