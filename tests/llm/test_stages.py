"""Stages of the corpus pipeline on rows built here."""

from corpus_pipeline import cut_repeats, keep_distinct


def test_rows_without_id_are_decided_one_by_one(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "a b"), (None, "a b"), (None, "c d"), (None, "c  d"), (2, passage),
            (None, f"{passage} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    distinct = keep_distinct(spark, docs, "")
    assert sorted(map(tuple, distinct.collect()), key=str) == sorted(
        [(1, "a b"), (None, "c  d"), (2, passage), (None, f"{passage} end")], key=str)
    cut = cut_repeats(spark, distinct, "")
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(
        [(1, "a b"), (None, "c  d"), (2, passage), (None, "end")], key=str)
