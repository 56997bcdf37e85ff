"""Page text, quality, search and quoted replies on rows built here."""

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.exact_search import top_k
from ledgerlens.llm.page_text import extract_text, shared_lines
from ledgerlens.llm.quality import classify
from ledgerlens.llm.quoted_replies import link_replies


def test_marked_article_without_its_surroundings(spark):
    html = ("<body><nav>Menu</nav><article><h1>A &amp; B</h1><div class='ad-slot'>Buy</div>"
            "<p>One<br>two  three<p><b>Bold<form>Name</form></article><footer>Legal")
    rows = [(1, "http://a.b/x", html), (2, None, None), (3, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found == {1: "A & B\nOne two three\nBold", 2: "", 3: ""}


def test_template_lines_go_from_unmarked_pages(spark):
    rows = [(i, f"http://a.b/news/{i:02d}", f"<div>Site</div><p>Story {i}</p><div>Imprint</div>")
            for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {
        i: f"Story {i}" for i in range(12)}
    assert shared_lines(["a", "b", "c", "b"], ["b", "c", "x", "b"]) == {1, 2, 3}


def test_articles_that_the_whole_site_repeats_are_template(spark):
    about = "<article>About us<p>We sell tea.</p></article>"
    story = "<article>Story {}<p>Told by our staff.</p></article>"
    rows = [(i, f"http://a.b/news/{i:02d}", about + story.format(i)) for i in range(12)]
    # Versions of one story share all its lines; it stays in each.
    rows += [(20, "http://c.d/1", story.format(1)), (21, "http://c.d/1/amp", about + story.format(1)),
             (22, "http://c.d/1/print", story.format(1) + "<article>Printed</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert {i: found[i] for i in range(1, 11)} == {i: f"Story {i}\nTold by our staff." for i in range(1, 11)}
    assert all("Story 1\nTold by our staff." in found[i] for i in (20, 21, 22))


def test_names_around_an_article_do_not_hide_it(spark):
    pages = {"<div class='content-sidebar-wrap'><article>One</article></div>": "One",
             "<div class='post no-comments'>Two</div>": "Two",
             "<div id='sidebar'><article>Three</article></div>": "Three",
             "<div class='header'><main>Four<div class='share'>Send</div></main></div>": "Four",
             "<article>A long text<div class='comments'><article>Me too</article></div></article>"
             "<div class='related'><article>Next</article></div>": "A long text"}
    rows = [(i, f"http://{i}.b/x", html) for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(table).collect()} == dict(
        enumerate(pages.values()))


def test_copies_of_unmarked_pages_keep_their_text(spark):
    rows = [(10 * i + k, f"http://a.b/news/{i}{end}", f"<div>Site</div><p>Story {i}</p>")
            for i in range(4) for k, end in enumerate(["", "?print=1", "?from=home"])]
    rows += [(100 + k, f"http://c.d/{k}", "<p>Alone</p>") for k in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {
        i: f"Story {i // 10}" if i < 100 else "Alone" for i, _, _ in rows}


def test_quality_agrees_with_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    learnt_from = labels.where("doc_id % 2 = 0").select("doc_id", "toxic")
    judged = classify(docs, marked=learnt_from).join(labels.where("doc_id % 2 = 1"), "doc_id")
    clean = judged.where("quality = 1 AND toxic = 0")
    assert clean.where("kept").count() >= .97 * clean.count()
    junk = judged.where("quality = 0")
    assert junk.where("kept").count() <= .1 * junk.count()


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 8)).round(1)
    vectors[50:120] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (400, []), (500, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in top_k(table, F.col("vec_id") % 100 == 0, k=5).collect()]
    whole = np.floor(1024 * vectors).astype(np.int64)
    expected = []
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(found) == expected


def test_search_with_large_components_and_repeated_ids(spark):
    rows = [(0, [1.0, 0.0]), (0, [2.0, 0.0]), (1, [3e6, 1.0]), (2, [5.0, 1e7]), (2, [5.0, 1e7]),
            (3, [-3e6, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in top_k(table, F.col("vec_id") == 0, k=4).collect()]
    unit = 1024 * 1024
    assert sorted(found) == [(0, 1, 1, 3_000_000 * unit), (0, 2, 2, 5 * unit), (0, 3, 2, 5 * unit),
                             (0, 4, 3, -3_000_000 * unit)]
    none = top_k(table.where("vec_id < 0"), F.col("vec_id") == 0)
    assert none.count() == 0


def test_replies_follow_their_quotes(spark):
    # Messages made up for this test.
    rows = [(1, 0, "user", "Where is the\nfile?"), (1, 1, "assistant", "On the shelf."),
            (1, 2, "user", "> where is the file?\nI found it."),
            (1, 3, "user", "> > Where is the\n> > file?\n> I found it.\n\nGood."),
            (1, 4, "user", None), (None, None, None, "> lost")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.turn: (r.thread, r.depth, r.reply_to, r.text) for r in link_replies(messages).collect()}
    assert found == {0: (0, 0, None, "Where is the\nfile?"), 1: (1, 0, None, "On the shelf."),
                     2: (0, 1, 0, "I found it."), 3: (0, 2, 2, "Good."), 4: (4, 0, None, ""),
                     None: (None, 0, None, "> lost")}


def test_indentation_of_messages_stays(spark):
    # Messages made up for this test.
    code = "    if a:\n        b()\n- one\n  - two"
    rows = [(1, 0, "user", code), (1, 1, "assistant", f"> if a:\n>     b()\n\n{code}\n")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [(r.reply_to, r.text, r.formatted) for r in link_replies(messages).collect()] == [
        (None, code, f"<|user|>\n{code}"), (0, code, f"<|assistant|>\n{code}")]
