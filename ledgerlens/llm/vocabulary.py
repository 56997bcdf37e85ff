"""Vocabulary files of public tokenizers, read on the driver.

A vocabulary has a fixed size (about 50,000 entries), whatever the corpus, so
its tables are broadcast.
"""

from __future__ import annotations

import base64
import json
import os

# Characters that end no word: the contractions, letters, digits and other
# signs that byte-level vocabularies split a text into before any merge.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                    r"| ?[^\p{White_Space}\p{L}\p{N}]+"
                    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the vocabulary files or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Bytes that print as themselves keep their letter; the others take the code
    points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_spec(path: str) -> dict:
    """A ``.json`` tokenizer file."""
    with open(path, encoding="utf-8") as spec:
        return json.load(spec)


def special_tokens(spec: dict) -> dict[str, int]:
    """Strings that the tokenizer takes whole out of a text, with their ids."""
    return {t["content"]: t["id"] for t in spec["added_tokens"]}


def ranks_of_spec(spec: dict) -> dict[bytes, int]:
    """Token bytes to id of a byte-level ``.json`` file whose ids follow its merges."""
    letters = byte_letters()
    model = spec["model"]
    special = special_tokens(spec)
    ranks = {bytes(letters[c] for c in token): i
             for token, i in model["vocab"].items() if token not in special}
    made = [model["vocab"]["".join(pair)] for pair in map(_pair, model["merges"])]
    if any(b <= a for a, b in zip(made, made[1:])):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    return ranks


def merges_of_spec(spec: dict) -> list[tuple[int, int, int]]:
    """(left id, right id, merged id) of every merge, lowest rank first."""
    vocab = spec["model"]["vocab"]
    return [(vocab[a], vocab[b], vocab[a + b]) for a, b in map(_pair, spec["model"]["merges"])]


def _pair(merge) -> tuple[str, str]:
    left, right = merge.split(" ") if isinstance(merge, str) else merge
    return left, right
