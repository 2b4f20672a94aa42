"""Operators on pages, vectors and metadata, on rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from invoicelake.llm import html_text, neighbours, sharding, url_filter

PAGE = ("<html><head><title>t</title></head><body><nav><ul><li>Home</li></ul></nav><div class='side'>Same words</div>"
        "<div class='body'><h1>Head {n}</h1><p>One &amp; <b>t</b>wo\n {n}.<p>Last<br>line {n}</div>"
        "<div class='comments'>Nice {n}</div><script>var x = '</p>';</script><footer>About</footer>")


def test_template_text_goes_and_content_stays(spark):
    rows = [(i, "a", PAGE.replace("{n}", str(i))) for i in range(40)] + [(100, "a", None), (101, None, ""), (102, "b", "<p>Alone")]
    pages = spark.createDataFrame(rows, "page_id INT, host STRING, html STRING").withColumn("text", F.lit("old"))
    found = {r["page_id"]: r["text"] for r in html_text.main_text(spark, pages, F.col("host")).collect()}
    assert found[7] == "Head 7\nOne & two 7.\nLast line 7"
    assert (found[100], found[101], found[102]) == ("", "", "Alone")


def test_rules_win_and_the_longest_first(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.example.NET/en/1?x", "https://example.net/fr/2", "http://notnet/en/", "http://x.net", None, "no scheme", "http://x.org/a/b/c/d/e/f/g/h"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING").withColumn("host", F.lit(0))
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, rules).collect()}
    assert found == {0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/fr/2", "net/", "block"),
                     2: ("notnet", "/en/", None, "allow"), 3: ("x.net", "", None, "allow"), 4: ("", "", None, "allow"),
                     5: ("", "", None, "allow"), 6: ("x.org", "/a/b/c/d/e/f/g/h", None, "allow")}


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = np.argsort(sharding.hilbert_index(cells, 3))
    assert sorted(sharding.hilbert_index(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_positions_are_gapless_and_runs_equal(spark):
    rows = spark.range(1003).select(F.col("id"), F.when(F.col("id") % 7 != 0, F.col("id") % 5).alias("a"), F.lit(1).alias("curve_tie"))
    placed = sharding.numbered_along_curve(spark, rows, [F.col("a"), F.col("id")], ["id"])
    shard, slot = sharding.equal_runs(F.col("position"), 1003, 40)
    sizes = placed.select(shard.alias("shard"), slot.alias("slot")).groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("m")).collect()
    assert len(sizes) == 40 and {r["n"] for r in sizes} == {25, 26} and all(r["m"] == r["n"] - 1 for r in sizes)
    assert sharding.numbered_along_curve(spark, rows.limit(0), [F.col("a")], ["id"]).count() == 0


def test_neighbours_found_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    vectors[100:110] = vectors[100]  # ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24)]
    frame = spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = neighbours.search(frame, frame.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        own = [r["id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])]
        exact = np.delete(np.arange(3000), query)[np.lexsort((np.delete(np.arange(3000), query), -np.round(np.delete(unit @ unit[query], query), 12)))][:5]
        hits += len(set(own) & set(exact.tolist()))
        if query == 100:
            assert own == [101, 102, 103, 104, 105]
    assert len(found) == 300 and hits / 300 >= 0.9


def test_copies_of_one_vector_do_not_hide_the_neighbours_of_others(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 16))
    vectors[:2000] = vectors[0]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = 2000 + np.argsort(-(units[2000:] @ units[0]))[100:400:10]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id BIGINT, embedding ARRAY<DOUBLE>").coalesce(1)
    found = neighbours.search(frame, frame.where(F.col("vec_id").isin(asked.tolist())), least=1).collect()
    exact = {(q, i) for q in asked.tolist() for i in [i for i in np.argsort(-(units @ units[q]), kind="stable") if i != q][:5]}
    assert len(exact & {(r["query_id"], r["id"]) for r in found}) >= 0.9 * len(exact)


@pytest.mark.parametrize("around", ['<body class="single-post no-sidebar">{}</body>', '<div class="widget-text">{}</div>', "<div>" * 3000 + "{}"])
def test_an_article_is_found_whatever_lies_around_it(around):
    page = html_text.read_page(around.format("<article><p>Text</p></article>") + '<div class="related"><article>Other</article></div>')
    wrapper = html_text.Wrapper()
    wrapper.learn(page)
    assert wrapper.extract(page) == "Text"


def extracted(pages):
    """The texts of made-up pages by the wrapper learned from them, in two parts that are then merged."""
    trees, parts = [html_text.read_page(page) for page in pages], [html_text.Wrapper(), html_text.Wrapper()]
    for i, tree in enumerate(trees):
        parts[i % 2].learn(tree)
    parts[0].merge(html_text.Node.unpack(parts[1].root.pack()))
    return [parts[0].extract(tree) for tree in trees]


@pytest.mark.parametrize("copies", [1, 2, 9, 25, 400])
def test_copies_of_a_page_keep_its_text(copies):
    assert set(extracted(["<div><p>One</p><p>Two</p></div>"] * copies)) == {"One\nTwo"}


@pytest.mark.parametrize("different, copies", [(4, 1), (4, 30), (40, 1), (400, 2)])
def test_the_template_alone_finds_the_text(different, copies):
    page = "<div><ul><li>Home<li>Shop<li>Help</ul></div><div><div>Offers</div><div><p>Text {0} of<p>page {0}</div></div><div>All rights</div>"
    found = extracted([page.format(i) for i in range(different) for _ in range(copies)])
    assert found == [f"Text {i} of\npage {i}" for i in range(different) for _ in range(copies)]


def test_a_template_without_labels_follows_those_beside_it(spark):
    """Hosts and paths are made up: the filter knows verdicts only below `bad/a` to `bad/c` and for `good`."""
    rules = {"x.org/bad/a/": "block", "x.org/bad/b/": "block", "x.org/bad/c/": "allow", "x.org/good/a/": "allow"}
    sizes = {"bad/a": 200, "bad/b": 200, "bad/c": 30, "bad/new": 40, "good/a": 90, "good/new": 40, "other/new": 40, "bad/few": 3}
    paths = [f"{branch}/{i}.html" for branch, n in sizes.items() for i in range(n)] + ["1/2/3/4/5/6/7", "1/2/3/4/5/x/y/z"]
    pages = spark.createDataFrame([(f"http://x.org/{path}",) for path in paths], "url STRING")
    found = url_filter.filter_urls(pages, rules)
    verdicts = {tuple(r) for r in found.select("template", "verdict").distinct().collect()}
    assert verdicts == {("bad/a/*", "block"), ("bad/b/*", "block"), ("bad/c/*", "allow"), ("bad/new/*", "block"), ("good/a/*", "allow"),
                        ("good/new/*", "allow"), ("other/new/*", "allow"), ("bad/*/*", "block"), ("*/*/*/*/*/*", "allow")}
    assert found.count() == len(paths)
