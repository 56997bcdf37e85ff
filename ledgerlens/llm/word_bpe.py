"""Word-level BPE encoding and decoding with a rank array per word.

Vocabularies of this kind lower-case the text, drop white space and mark the
last letter of each word. A word is held as the boundaries of its parts and the
merge ranks of neighbouring parts; the lowest rank loses its boundary until no
neighbours can merge.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlens.llm.batches import Memo, portions, texts_of
from ledgerlens.llm.vocabulary import byte_letters, read_spec, special_tokens

NEVER = 1 << 30
# Words up to this many bytes are scanned as Python lists and remembered.
SHORT_WORD = 96


class WordSplitter:
    """Cuts a text into the words that a vocabulary encodes one by one.

    The library that belongs to the vocabulary has Unicode tables of its own
    version. Texts with a character that Python's tables lack are normalised and
    split by the library; for all others both give the same words.
    """

    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

    def __init__(self, tokenizer_path: str):
        library = Tokenizer.from_file(tokenizer_path)
        self.normalizer = library.normalizer
        self.pre_tokenizer = library.pre_tokenizer
        self.known: set[str] = set()

    def words(self, text: str) -> list[str]:
        if not text.isascii() and self._has_unknown(text):
            text = self.normalizer.normalize_str(text)
            return [text[start:end] for _, (start, end) in self.pre_tokenizer.pre_tokenize_str(text)]
        # One letter at a time: a final capital sigma has no form of its own.
        return self.SPLIT.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _has_unknown(self, text: str) -> bool:
        fresh = set(text) - self.known
        self.known.update(c for c in fresh if unicodedata.category(c) != "Cn")
        return not fresh <= self.known


class WordCoder:
    """Encodes words to ids and ids back to text.

    Every byte of a word is written as one letter, and the word's last part
    carries the end mark, so each part is spelt as in the vocabulary.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab = model["vocab"]
        self.end_mark = model["end_of_word_suffix"] or ""
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.special = special_tokens(spec)
        self.token_of = {i: token for token, i in (self.vocab | self.special).items()}

    def encode_word(self, word: str) -> list[int]:
        spelt = "".join(map(self.letters.__getitem__, word.encode("utf-8")))
        bounds = [*range(len(spelt)), len(spelt) + len(self.end_mark)]
        spelt += self.end_mark
        cut = self._merge_short if len(bounds) <= SHORT_WORD else self._merge_long
        bounds = cut(spelt, bounds)
        return [self.vocab[spelt[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _rank(self, spelt: str, start: int, middle: int, end: int) -> int:
        return self.ranks.get((spelt[start:middle], spelt[middle:end]), NEVER)

    def _merge_short(self, spelt: str, bounds: list[int]) -> list[int]:
        """Delete the boundary of the lowest rank, the leftmost first, while there is one."""
        rank = self._rank
        ranks = [rank(spelt, *bounds[i:i + 3]) for i in range(len(bounds) - 2)]
        while ranks and (lowest := min(ranks)) != NEVER:
            at = ranks.index(lowest)
            del bounds[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(spelt, *bounds[at - 1:at + 2])
            if at < len(ranks):
                ranks[at] = rank(spelt, *bounds[at:at + 3])
        return bounds

    def _merge_long(self, spelt: str, bounds: list[int]) -> list[int]:
        """The same result for a long word: one scan deletes all boundaries of the lowest rank.

        Merges that use a part come after the merge that makes it, so none of the
        ranks refreshed on the way can be lower.
        """
        ranks = np.array([self._rank(spelt, *bounds[i:i + 3]) for i in range(len(bounds) - 2)])
        held = np.array(bounds)
        while len(ranks) and (lowest := ranks.min()) != NEVER:
            merged: list[int] = []
            for at in np.flatnonzero(ranks == lowest).tolist():
                if not merged or at > merged[-1] + 1:
                    merged.append(at)
            gone = np.array(merged)
            held = np.delete(held, gone + 1)
            ranks = np.delete(ranks, gone)
            places = gone - np.arange(len(gone))
            stale = np.unique(np.concatenate([places - 1, places]))
            for i in stale[(stale >= 0) & (stale < len(ranks))].tolist():
                ranks[i] = self._rank(spelt, *held[i:i + 3].tolist())
        return held.tolist()

    def ids_of(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        for word in words:
            yield np.array(self.encode_word(word), "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The tokens as the vocabulary spells them, one space between two."""
        return " ".join(map(self.token_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, tokenizer_path: str, digests: bool = False,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text.

    Returns one row per input row: the id, ``n_tokens`` and ``ids``, the token ids
    as little-endian unsigned 32-bit integers. With ``digests`` the ids are also
    decoded, and SHA-256 digests of the ids (``ids_sha256``) and of the decoded
    text (``decoded_sha256``) stand in their place.

    A null or empty text has no ids; null and repeated ids pass through; other
    columns are not read. Special strings of the vocabulary become their own id
    where they stand in a text.
    """
    parts = (WordSplitter(tokenizer_path), WordCoder(read_spec(tokenizer_path)))
    shared = docs.sparkSession.sparkContext.broadcast(parts)
    columns = ({"ids_sha256": pa.string(), "decoded_sha256": pa.string()} if digests
               else {"ids": pa.binary()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, coder = shared.value
        memo = Memo(coder.ids_of)
        special = {token: np.array([i], "<u4").tobytes() for token, i in coder.special.items()}
        specials = regex.compile(f"({'|'.join(map(regex.escape, special)) or '(?!)'})")

        def ids_of(text: str) -> bytes:
            found = []
            for at, part in enumerate(specials.split(text)):
                if at % 2:
                    found.append(special[part])
                    continue
                words = splitter.words(part)
                wide = [w for w in words if len(w) > SHORT_WORD]
                unshared = dict(zip(wide, coder.ids_of(wide)))
                memo.learn(w for w in words if w not in unshared)
                found += [unshared[w] if w in unshared else memo[w] for w in words]
            return b"".join(found)

        for batch in batches:
            done = 0
            for texts in portions(texts_of(batch.column(1))):
                ids = [ids_of(text) for text in texts]
                values = [ids] if not digests else [
                    [hashlib.sha256(own).hexdigest() for own in ids],
                    [hashlib.sha256(coder.decode(own).encode("utf-8")).hexdigest() for own in ids]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)),
                     pa.array([len(own) // 4 for own in ids], pa.int64()),
                     *map(pa.array, values, columns.values())],
                    names=["id", "n_tokens", *columns])
                done += len(texts)

    id_type = docs.schema[id_column].dataType.simpleString()
    declared = ", ".join(chain(
        [f"id {id_type}", "n_tokens bigint"],
        (f"{name} {'binary' if kind == pa.binary() else 'string'}" for name, kind in columns.items())))
    return docs.select(id_column, text_column).mapInArrow(encode, declared).withColumnRenamed(
        "id", id_column)
