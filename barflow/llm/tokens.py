"""Byte-level BPE token ids of texts, from a tokenizer's JSON file.

The merge table of a byte-level BPE model ranks its tokens by id, so the file
is read into a rank table and encoded with a faster encoder. The ids equal
those of the file's own library; a test compares them. That library itself
encodes the rare texts that the faster one refuses, those with a run of a
million spaces, and texts in which special tokens count as such.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary of a byte-level model.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_tokenizer(path: str) -> str:
    """The model file's content, to be sent to the tasks (a megabyte or two)."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def byte_tokens(model: str) -> dict[bytes, int]:
    """The bytes of each ordinary token of a model file's content, with its id."""
    letters = byte_letters()
    return {bytes(letters[c] for c in token): rank
            for token, rank in json.loads(model)["model"]["vocab"].items() if token not in special_tokens(model)}


@lru_cache(maxsize=2)
def special_tokens(model: str) -> frozenset[str]:
    return frozenset(t["content"] for t in json.loads(model).get("added_tokens", []) if t.get("special"))


@lru_cache(maxsize=2)
def encoder(model: str) -> tiktoken.Encoding:
    """Encoder of a model file's content, built once in each Python worker."""
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=byte_tokens(model), special_tokens={})


@lru_cache(maxsize=4)
def _own_library(model: str, special: bool) -> Tokenizer:
    own = Tokenizer.from_str(model)
    own.encode_special_tokens = not special
    return own


def token_ids(model: str, text: str, special: bool) -> np.ndarray:
    """Ids of a text's tokens. The strings of special tokens are such if ``special``, else ordinary text."""
    if not (special and any(s in text for s in special_tokens(model))):
        try:
            return encoder(model).encode_to_numpy(text, disallowed_special=())
        except ValueError:  # a run of white space too long for its pattern
            pass
    return np.array(_own_library(model, special).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
