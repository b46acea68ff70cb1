"""Main texts of pages: reading blocks, repeated strings against brute force, whole pages."""

from __future__ import annotations

import html
import random
import re

from freshet.llm import main_text

# Pages made up for these tests.
PAGE = """<!DOCTYPE html><html lang="en"><head><title>T</title><style>p{{}}</style><script>var t="</p><article>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a><li>Menu</ul></nav>
<div class="cookie-notice">We use <b>cookies</b></div><article class="post"><header><h1>A &amp; B</h1></header>
<p>One<br>two&nbsp;&eacute; <span class="ad">buy</span> three.<p>An <b>open <i>tag<p>Next {extra}
<ul><li>x<li>y</ul><table><tr><td>1<td>2<tr><td>3</table><aside>Teaser</aside><form>Name <input></form>
<div id="comments"><article>First!</article></div></article><div class="ad">Buy!</div><footer>&copy; me</footer>"""
TEXT = "A & B\n\nOne two é three.\n\nAn open tag\n\nNext {extra}\n\nx\n\ny\n\n1 2\n\n3"


def texts(df):
    return {r.page_id: r.text for r in df.collect()}


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://a.example/1", PAGE.format(extra="word")), (2, None, None), (3, "x", ""), (None, "", "<p>alone"),
            (4, "http://b.example", "<div class='share-wrapper'><article>kept</article></div><div class='comments'>gone</div>"),
            (5, "http://b.example", "text <!-- note --> &lt;b&gt; <script>unclosed")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' AS text", "0 AS host", "0 AS part")
    found = main_text.main_texts(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert texts(found) == {1: TEXT.format(extra="word"), 2: "", 3: "", None: "alone", 4: "kept", 5: "text <b>"}
    assert all(r.n_chars == len(r.text) for r in found.collect())
    assert main_text.main_texts(pages.where("false")).collect() == []


def test_covered_shares_equal_brute_force():
    rng = random.Random(2)
    lines = ["menu one two", "ä footer", "x", "the same notice for everyone"]
    pages = [[rng.choice(lines) if rng.random() < 0.6 else "".join(rng.choices("abc ", k=rng.randint(1, 30))) for _ in range(rng.randint(0, 6))] for _ in range(40)]
    pages += [pages[0]] * 20
    length, least = 9, 3
    different = {tuple(p): "".join(f"{block}\n" for block in p).encode() for p in pages}
    holders: dict[bytes, set] = {}
    for page, text in different.items():
        for i in range(len(text) - length + 1):
            holders.setdefault(text[i : i + length], set()).add(page)
    for page, shares in zip(pages, main_text.covered(pages, length, least), strict=True):
        text = different[tuple(page)]
        gone = {j for i in range(len(text) - length + 1) if len(holders[text[i : i + length]]) >= least for j in range(i, i + length)}
        at = 0
        for block, share in zip(page, shares, strict=True):
            size = len(block.encode())
            assert share == len(gone & set(range(at, at + size))) / size
            at += size + 1


def test_unnamed_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    own = {i: " ".join(rng.choices(words, k=40)) for i in range(30)}
    frame = "<div>Start Products Prices About us Contact</div><p>{}</p><div>All rights reserved by the owner</div>"
    rows = [(i, f"http://shop.example/{i}", frame.format(text)) for i, text in own.items()]
    rows += [(100 + i, "http://shop.example/copy", frame.format(own[0])) for i in range(20)]
    found = texts(main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)))
    assert found == own | {100 + i: own[0] for i in range(20)}


def test_texts_do_not_depend_on_how_a_host_is_grouped(spark):
    # Three pages share a notice and two share another one; groups of a few bytes hold one page each.
    rng = random.Random(4)
    own = {i: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for i in range(12)}
    notice, pair = "<div>All rights reserved by the owner</div>", "Only two pages have this sentence in common"
    rows = [(i, "http://shop.example/", f"<p>{text}</p>" + notice * (i < 3) + f"<div>{pair}</div>" * (i in (5, 6))) for i, text in own.items()]
    pages = spark.createDataFrame([*rows, *rows[5:7]], "page_id long, url string, html string")
    expected = sorted((i, own[i] + f"\n\n{pair}" * (i in (5, 6))) for i in [*own, 5, 6])
    for group_bytes in (1, 500, main_text.GROUP_BYTES):
        assert sorted((r.page_id, r.text) for r in main_text.main_texts(pages, group_bytes).collect()) == expected


def test_whole_table_keeps_each_article(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    found = texts(main_text.page_main_texts(spark, odd))
    for row in pages.collect():
        article = re.search("<article>(.*)</article>", row.html or "", re.DOTALL)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        plain = [" ".join(html.unescape(re.sub("<br>", " ", re.sub("</?b>", "", b))).split()) for b in blocks]
        assert found[row.page_id] == "\n\n".join(b for b in plain if b)
