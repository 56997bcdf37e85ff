"""Token counts, byte-level BPE and packing against the public tokenizer libraries."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerlens.llm.byte_bpe import encode_documents, round_trip_digests
from ledgerlens.llm.packing import pack_documents, pack_histogram, places_of
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.vocabulary import read_ranks, tokenizer_file

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@pytest.fixture(scope="module")
def texts():
    # Made-up strings: contractions, odd blanks, combining marks, special tokens.
    draw = random.Random(7)
    signs = "abtsrevlmd'' \n\t\x1c éΣσİß中文한ग́\U0001F600012!?.-"
    odd = [None, "", " ", "a" * 4000, "x<|endoftext|>y", "<|startoftext|>", "don't we'll 'sample"]
    return odd + ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


def test_counts_equal_the_library(docs, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in count_tokens(docs, path, limit=20).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        row = found[i]
        assert (row.n_tokens, row.n_bytes) == (expected, len((text or "").encode()))
        assert row.over_limit == (expected > 20)


def test_counts_of_letters_newer_than_pythons_tables(spark):
    path = tokenizer_file("word_bpe_49k.json")
    text = "a\ua7cbb \ua7dc\ua7dc x\ua7daY"
    found = count_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).first()
    assert found.n_tokens == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


def test_ids_equal_the_library_and_decode_to_the_text(docs, texts):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path),
                                special_tokens={})
    found = {r.doc_id: r for r in encode_documents(docs, path).collect()}
    digests = {r.doc_id: r for r in round_trip_digests(docs, path).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_patterns_hold_every_piece_once():
    draw = random.Random(3)
    for _ in range(50):
        counts = {n: draw.randint(1, 40) for n in draw.sample(range(1, 65), draw.randint(1, 30))}
        patterns = pack_histogram(counts, 64)
        assert all(sum(n * k for n, k in content) <= 64 for _, content in patterns)
        held = {}
        for packs, content in patterns:
            for length, each in content:
                held[length] = held.get(length, 0) + packs * each
        assert held == counts
        assert sum(packs for packs, _ in patterns) == max(
            p.sequence + p.packs for p in places_of(patterns))


def test_sequences_hold_all_ids_without_gaps(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, size=32).toPandas()
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        own = rows[rows.doc_id == i].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert all(zlib.crc32(p.ids) == p.ids_crc32 for p in own.itertuples())
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (before == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 32


def test_empty_tables(docs):
    none = docs.limit(0)
    assert count_tokens(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
