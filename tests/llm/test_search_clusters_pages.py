"""Lexical search and clusters against brute force, and page texts of several layouts, on small rows made up for these tests."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroledger.llm import centroid_clusters, html_text, lexical_search

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_terms(text):
    return [t.translate(SMALL) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranked(docs, items, top):
    """Brute force: every document against every item."""
    bags = [(i, Counter(split_terms(text))) for i, text in docs if split_terms(text)]
    n, length = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(split_terms(text))
    rows = []
    for item, own in wanted.items():
        scores = []
        for i, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in own if t in bag)
            scores += [(-score, i)] if score and i is not None else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1) if item is not None]
    return sorted(rows)


@pytest.mark.parametrize("block_items", [1, 512])
def test_search_equals_brute_force(spark, monkeypatch, block_items):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block_items)
    rng = np.random.default_rng(5)
    words = ["The", "cat", "ÉTÉ", "été", "x1", "日本", "don't", "a_b", "rare\x1fword", "İ"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 30)))) for i in range(200)]
    docs += [(1000 - i, "cat x1") for i in range(80)] + [(300, None), (301, ""), (302, " ?! "), (303, "cat " * 5000), (303, "cat"), (None, "the cat")]
    items = [(1, "THE Cat cat"), (2, "été; 日本"), (3, None), (4, "unseen"), (5, "rare don"), (1, "x1"), (None, "cat")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id int, text string").withColumn("score", F.lit("clash")),
                                  spark.createDataFrame(items, "item_id int, text string").withColumn("doc_id", F.lit("clash")), top=20)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 20)


def test_search_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "cat")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_progressive_search_finds_the_nearest_centroid():
    rng = np.random.default_rng(6)
    centroids = rng.integers(-9, 9, (16, 64))
    centroids[7] = centroids[3]  # a tie for every vector
    vectors = np.concatenate([rng.integers(-9, 9, (500, 64)), centroids, np.zeros((1, 64), int), np.full((1, 64), -(1 << 24))])
    apart = ((vectors[:, None] - centroids) ** 2).sum(-1)
    numbers, distances = centroid_clusters.nearest_centroids(*map(centroid_clusters.transformed, (vectors, centroids)))
    assert (numbers == apart.argmin(1)).all() and (distances == apart.min(1)).all()


@pytest.mark.parametrize("rows", [0, 5, 300])
def test_clusters_equal_brute_force(spark, rows):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(rows, 64)).round(1)
    whole = np.floor(vectors * 64).astype(int)
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    centroids = whole[sorted(range(rows), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]
    nearest = lambda: ((whole[:, None] - centroids) ** 2).sum(-1)
    for _ in range(3 if rows else 0):
        own = nearest().argmin(1)
        centroids = np.array([whole[own == c].sum(0) // max((own == c).sum(), 1) if (own == c).any() else centroids[c] for c in range(len(centroids))])
    found, final = centroid_clusters.cluster_vectors(table)
    assert (final == centroids).all()
    expected = [(i, int(d.argmin()), int(d.min())) for i, d in enumerate(nearest())] if rows else []
    assert sorted(map(tuple, found.collect())) == expected


LONG = "This paragraph is long enough to stand out from the short lines of menus, notices and footers around it."
PAGES = [
    # A marked article: everything in it stays, also short lines, and nothing beside it.
    ("<title>t</title><script>var t='</p>'</script><nav><a href=/>Home</a></nav><p>Before</p><article><header><h1>A &amp; B</h1></header><p>Hi.<br><p>x<b>y</b>"
     "\n  z &lt;p&gt;<ul><li>one<li>two</ul><aside>Read more</aside><div class='ad-slot'>Buy</div><p>End</p></article><p>After</p><footer>&copy;</footer>",
     "A & B\nHi.\nxy z <p>\none\ntwo\nEnd"),
    # Plain containers: the long lines show where the text is, and their container gives its short lines.
    (f"<div><a href=/a>Home</a> <a href=/b>News</a></div><div>Offers today</div><div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><p>Bye.</p></div><div>All rights reserved</div>",
     f"Title\n{LONG}\nShort.\n{LONG}\nBye."),
    # Comments, cookie notices and forms name themselves; a form around the whole page is none of them.
    (f"<body class=has-sidebar><form id=page><div class='cookie-notice'><p>{LONG}</p></div><h1>Title</h1><p>{LONG}</p></form>"
     f"<form><p>{LONG}</p><input></form><section id=comments><article><p>{LONG}</p></article></section>", f"Title\n{LONG}"),
    (f"<main><p>a < b and b > c</p><!-- <p>no</p> --><![if x]><p title='a > b'>{LONG}<p class=ad>Buy<p>more", f"a < b and b > c\n{LONG}\nmore"),
    ("just text", "just text"), ("<nav>menu</nav>", ""), ("", ""), (None, ""), ("<p", ""), ("<article><h1><a href=/>Linked</a></h1></article>", "Linked"),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_page_columns_stay(spark):
    pages = spark.createDataFrame([(i, page, "clash") for i, (page, _) in enumerate(PAGES)], "page_id int, html string, text string")
    found = html_text.extract_text(pages)
    assert found.columns == pages.columns
    assert [r["text"] for r in found.orderBy("page_id").collect()] == [text for _, text in PAGES]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_very_long_pages_are_read_whole():
    page = "<article>" + "".join(f"<p>{i} {LONG}<b>" for i in range(20_000))
    assert html_text.main_text(page) == "\n".join(f"{i} {LONG}" for i in range(20_000))
