"""Word-level encoding, spelling variants and the filter audit on rows built here."""

import hashlib
import random
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.filter_audit import audit_orders, failure_counts, text_failures
from ledgerlens.llm.spelling_variants import count_words, group_variants
from ledgerlens.llm.vocabulary import tokenizer_file
from ledgerlens.llm.word_bpe import encode_documents


def test_word_ids_equal_the_library_and_decode_alike(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(7)
    # Made-up strings: contractions, odd blanks, combining marks, letters of new
    # Unicode versions, special tokens and words far longer than usual.
    signs = "abtsrevlmd'' \n\t\x1c éΣσİß中文한ग́\U0001F600012!?.-ꟋꟜ՘"
    texts = [None, "", " ", "a" * 4000, "x<|endoftext|>y", "<|startoftext|>", "don't we'll 'sample",
             "".join(draw.choices("etaoinsé", k=5000))]
    texts += ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(300)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (5, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = encode_documents(docs, path).collect()
    assert len(found) == len(rows)
    digests = {r.doc_id: r for r in encode_documents(docs.where("text != 'again'"), path,
                                                     digests=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (i, len(ids), np.array(ids, "<u4").tobytes()) in [
            tuple(r) for r in found if r.doc_id == i]
        if text is not None:
            decoded = library.decode(ids, skip_special_tokens=False)
            assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_documents(docs.limit(0), path).count() == 0


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(counts):
    near = {w: [v for v in counts if v != w and one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    root = {}
    for word in counts:
        last = word
        while form[last]:
            last = form[last]
        root[word] = last
    return {(w, form[w], root[w], counts[w], len(near[w]), counts[form[w]] if form[w] else None)
            for w in counts}


def test_variants_equal_brute_force(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(500)}
    # A crowd of words with a long common part, and one very long word with its variant.
    words |= {"internationali" + a + b + "ation" for a in "abcdefgh" for b in "stuvwxyz"}
    words |= {"x" * 3000, "x" * 2999 + "y", "x" * 3001}
    counts = {w: 5 ** draw.randint(1, 5) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert {tuple(r) for r in group_variants(table).collect()} == expected_variants(counts)
    assert group_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_lower_case(spark):
    texts = ["Straße STRAßE, straße-ÉTUDES", None, "", "straße1straße short ÉTUDES"] + ["Études"] * 5
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    # Only A to Z are lowered.
    assert {tuple(r) for r in count_words(docs).collect()} == {("straße", 5), ("Études", 7)}
    assert {tuple(r) for r in count_words(docs, min_length=5, min_count=1).collect()} == {
        ("straße", 5), ("Études", 7), ("short", 1)}


def test_filters_by_text():
    long = " ".join(f"w{i}" for i in range(200))
    assert text_failures("") == 0b0001
    assert text_failures(long) == 0
    assert text_failures(long + " #") == 0b1000
    assert text_failures("a " * 200) == 0b0010
    assert text_failures("\x1c".join(["a"] * 300)) == 0b0001  # no white space here
    assert text_failures(long + "Ä" * 90) == 0 and text_failures(long + "A" * 90) == 0b0100


def expected_audit(docs, labels):
    seen, rows = {}, []
    for doc_id, source, text in sorted(docs, key=lambda d: d[0]):
        fails = {f for i, f in enumerate("ABCD") if text_failures(text or "") >> i & 1}
        if seen.setdefault(text or "", doc_id) != doc_id:
            fails.add("E")
        rows.append((source or "", fails, labels.get(doc_id, (None, None))))
    found = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for step, f in enumerate(order):
                here = [r for r in own if f in r[1] and not r[1] & set(order[:step])]
                found[part, order, step + 1] = [
                    sum(not r[1] & set(order[:step + 1]) for r in own), len(here),
                    sum(f in r[1] for r in own) - len(here), sum(r[1] == {f} for r in own),
                    sum(r[2][0] == 1 for r in here), sum(r[2][1] == 1 for r in here)]
    removed = {}
    for (part, order, step), values in found.items():
        key = part, order[step - 1]
        removed[key] = removed.get(key, 0) + values[1]
    return {(*key, *values, removed[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def test_audit_equals_brute_force(spark):
    draw = random.Random(5)
    plain = " ".join(f"w{i}" for i in range(210))
    texts = [None, "", plain, plain + " #", "A B C", "a " * 250, "A$ " * 250, "x" * 100_000]
    docs = [(i, draw.choice([None, "", "web", "books"]), draw.choice(texts)) for i in range(120)]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 120, 2)}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, source string, text string, mask int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in audit_orders(failure_counts(table, marks)).collect()} == expected_audit(docs, labels)
    assert audit_orders(failure_counts(table.limit(0), marks)).count() == 0


def test_too_short_words_are_refused(spark):
    with pytest.raises(ValueError, match="fewer than four"):
        group_variants(spark.createDataFrame([("abc", 5)], "word string, n long"))
