"""Exact copies, near duplicates and repeated passages on rows built here."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import mark_copies
from ledgerlens.llm.near_duplicates import MARKS, _frequent, _sets, join_near_duplicates, marked
from ledgerlens.llm.repeated_passages import _with_listed, remove_repeats
from ledgerlens.llm.shingles import shingle_sequences, shingle_sets

SCHEMA = "doc_id long, text string, digest string, label string"


def words(draw, count):
    return [f"w{draw.randrange(3000)}" for _ in range(count)]


def test_copies_differ_in_white_space_only(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab"), (4, None), (5, " \n"), (6, "A b"), (7, "a b")]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(
        spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()}
    assert found == {1: (2, 3, False), 2: (2, 3, True), 3: (2, 3, False), 4: (5, 2, False),
                     5: (5, 2, True), 6: (6, 1, True), 7: (7, 1, True)}


def test_texts_with_one_digest_are_compared_in_full(spark):
    docs = spark.createDataFrame([(1, "ab", "", ""), (2, "cd", "", "")], SCHEMA)
    with pytest.raises(ValueError, match="share the digest"):
        mark_copies(docs, digest=lambda text: F.char_length(text).cast("string"))


def expected_components(rows):
    sets, root = {}, {}
    for i, text in rows:
        own = (text or "").encode().lower().split()
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
        root[i] = i
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_shingle_hashes_follow_the_words():
    draw = random.Random(5)
    marks = ["a", "B", "b", "é", "Z", " ", "\n", "\t", "\x0b", "\x1c"]
    texts = [None, "", " ", "x" * 70_000 + " y", "y " + "X" * 70_000]
    texts += ["".join(draw.choices(marks, k=draw.randint(0, 60))) for _ in range(600)]
    hashed = {}
    for text, found in zip(texts, shingle_sequences(pa.array(texts)), strict=True):
        own = (text or "").encode().lower().split()
        expected = [tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))] if own else []
        assert len(found) == len(expected)
        assert all(hashed.setdefault(s, h) == h for s, h in zip(expected, found.tolist()))
    assert len(set(hashed.values())) == len(hashed)


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(11)
    common = words(draw, 60)
    rows = [(0, None), (1, ""), (2, "Only three words"), (3, "only three WORDS")]
    for _ in range(40):
        rows.append((len(rows), " ".join(words(draw, 60) + common)))
    for size in (3, 90):  # a small group of near copies and a crowded one
        base = words(draw, 120)
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randint(0, 7)):
                copy[draw.randrange(120)] = "changed"
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_near_duplicates(docs).collect()}
    assert found == expected_components(rows)


def test_frequent_shingles_are_marked_in_a_map_of_fixed_size(spark):
    draw = random.Random(23)
    common = " ".join(words(draw, 200))
    rows = [(i, f"{' '.join(words(draw, 100))} {common}") for i in range(12)]
    docs = spark.createDataFrame(rows, "id long, text string")
    marks = _frequent(docs, _sets(docs))
    assert marks.nbytes == MARKS // 8
    shared, own = shingle_sets(pa.array([common, " ".join(words(draw, 500))]))
    assert marked(marks, shared).mean() > 0.9
    assert marked(marks, own).mean() < 0.1


def test_repeated_passage_stays_in_the_first_document_only(spark):
    draw = random.Random(13)
    passage = " ".join(words(draw, 55))
    short = " ".join(words(draw, 20))
    rows = [(i, "\n".join([" ".join(words(draw, 30)), passage, " ".join(words(draw, 9 + i))]))
            for i in range(20)]
    clean = [(i, " ".join(words(draw, 80)) + "  " + short) for i in range(20, 30)]
    docs = spark.createDataFrame(
        [(*r, "x", "y") for r in [*rows, *clean, (30, None), (31, "")]], SCHEMA)
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert found[0].text == rows[0][1]
    for i, text in rows[1:]:
        first, _, last = text.split("\n")
        assert found[i].text == f"{first}\n{last}"
    assert all(found[i].text == text for i, text in clean)
    assert (found[30].text, found[31].text, found[5].digest) == (None, "", "x")


def test_repeat_is_found_whole_behind_words_that_others_also_have(spark):
    draw = random.Random(17)
    # Short lines of common words come first, so they hold many pieces of the passages.
    common = ["the", "of", "and", "to", "in"]
    rows = [(i, " ".join(draw.choices(common, k=3 + i % 60))) for i in range(300)]
    passages = [" ".join(w if draw.random() < .5 else draw.choice(common) for w in words(draw, 50 + i % 20))
                for i in range(200)]
    rows += [(1000 + i, f"a{i} {p} b{i}") for i, p in enumerate(passages)]
    rows += [(2000 + i, f"c{i} {p} d{i}") for i, p in enumerate(passages)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert all(found[1000 + i] == rows[300 + i][1] for i in range(200))
    assert {i: found[2000 + i] for i in range(200)} == {i: f"c{i} d{i}" for i in range(200)}


def test_neighbouring_short_repeats_of_different_documents_stay(spark):
    draw = random.Random(19)
    lines = [" ".join(words(draw, 30)) for _ in range(12)]
    rows = [(i, f"{line} {' '.join(words(draw, 40))}") for i, line in enumerate(lines)]
    rows.append((50, "\n".join(lines)))
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    assert {r.doc_id: r.text for r in remove_repeats(docs).collect()} == dict(rows)


def test_only_texts_with_listed_ids_are_joined(spark):
    docs = spark.range(-500, 50_000).withColumnRenamed("id", "doc_id").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    ids = spark.range(-500, 50_000, 7)
    found = {r.doc_id: r._listed for r in _with_listed(docs, ids, "doc_id").collect()}
    assert len(found) == 50_501 and not found[None]
    assert all(found[i] for i in range(-500, 50_000, 7))
    assert sum(found.values()) < 7_300
