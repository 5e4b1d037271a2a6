"""Byte-level token ids from a tokenizer file whose merges are ranked by token id."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken

from tallybook.llm.bpe import _byte_characters

#: Cuts a text before merging: contractions, then letters, digits or signs with the space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """Encodes texts with a byte-level tokenizer file. ``labels`` holds every token's bytes by id."""

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        byte = {c: b for b, c in _byte_characters().items()}
        vocab = {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items()}
        merged = [bytes(byte[c] for c in "".join(pair)) for pair in parsed["model"]["merges"]]
        if parsed["normalizer"] or [vocab[t] for t in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the tokenizer file normalises texts or does not number its tokens in the order of its merges")
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.encoding = tiktoken.Encoding("byte tokens", pat_str=PATTERN, mergeable_ranks=vocab, special_tokens=added)
        self.labels = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, i in (vocab | {t.encode(): i for t, i in added.items()}).items():
            self.labels[i] = token

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The text's ids; without ``special``, the strings of special tokens are plain text."""
        return self.encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


@functools.lru_cache(maxsize=2)
def byte_tokens(spec: str) -> ByteTokens:
    """One encoder for each tokenizer file and Python worker."""
    return ByteTokens(spec)
