"""Repeated ids, quotes from elsewhere, odd page marks and long rows, on rows built here."""

import numpy as np
import pyarrow as pa

from ledgerlens.llm.batches import PORTION_BYTES, bounded
from ledgerlens.llm.exact_dedup import mark_copies
from ledgerlens.llm.near_duplicates import join_near_duplicates
from ledgerlens.llm.page_text import extract_text, read_page
from ledgerlens.llm.quoted_replies import link_replies
from ledgerlens.llm.repeated_passages import remove_repeats


def test_batches_are_cut_by_bytes():
    texts = ["x" * n for n in (10, 3 * PORTION_BYTES, 5, 5)] + ["y" * 1000] * 9000 + [None]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    parts = list(bounded([batch, batch.slice(0, 0)]))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    sizes = [sum(len(t or "") for t in p.column(1).to_pylist()) for p in parts]
    assert sorted(sizes)[-2] <= 2 * PORTION_BYTES and len(parts) < 10


def test_equal_ids_with_other_texts(spark):
    rows = [(5, "ab"), (5, "cd"), (9, "ab"), (None, "ef")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.group_size, r.kept) for r in mark_copies(docs).collect()), key=str)
    assert found == sorted([(5, 2, True), (5, 1, True), (9, 2, False), (None, 1, True)], key=str)
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(5, f"a {passage} b"), (5, "short"), (9, f"{passage} c"), (None, passage)],
                                 "doc_id long, text string")
    assert sorted((str(r.doc_id), r.text) for r in remove_repeats(docs).collect()) == sorted(
        [("5", f"a {passage} b"), ("5", "short"), ("9", "c"), ("None", passage)])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(none).count() == join_near_duplicates(none).count() == remove_repeats(none).count() == 0
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert link_replies(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_page_parts_by_their_whole_names():
    pages = {"<div class='main-menu'>Home</div><p>The story.</p>": "The story.",
             "<form><input name=q>Name<article>The story.</article></form>": "The story.",
             "<form id=page><p>The story.</p><select><option>One</select></form>": "The story.",
             "<article>The story.<div class='user-comments'>Me too</div><div class='comment-body'>No</div>"
             "<div id='google-ads'>Buy</div></article>": "The story.",
             "<div id='main-content'>The story.<form>Name</form></div><p>More</p>": "The story."}
    assert {html: "\n".join(read_page(html)[0]) for html in pages} == pages


def test_quotes_from_elsewhere_stay(spark):
    # Messages made up for this test.
    rows = [(1, 0, "user", "Where is the file?\nI need it."),
            (1, 1, "assistant", "> Where is the\n> file? I need it.\n>\n> a line from a book\n<|user|> Here.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.turn: r for r in link_replies(messages).collect()}
    assert (found[1].reply_to, found[1].text) == (0, "> a line from a book\n<|user|> Here.")
    assert found[1].formatted == "<|assistant|>\n> a line from a book\n< |user|> Here."


def test_long_texts_and_repeated_rows_join(spark):
    draw = np.random.default_rng(3)
    long = " ".join(f"w{i}" for i in draw.integers(0, 10**6, 60_000))
    docs = spark.createDataFrame([(1, long, 0), (2, long + " end", 0), (2, long + " end", 0), (3, "x" * 10**6, 0)],
                                 "doc_id long, text string, id int")
    assert sorted((r.doc_id, r.component_id) for r in join_near_duplicates(docs).collect()) == [
        (1, 1), (2, 1), (2, 1), (3, 3)]
