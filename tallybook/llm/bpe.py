"""Byte-pair encoding by a tokenization automaton, and decoding by its arc labels.

The automaton reads tokens: its states are the last token read, and its arcs are the tokens that may follow. It
starts with every symbol free to follow every other. Each merge ``u v -> w`` then adds a gadget, in the order of the
merges: ``w`` can be entered from wherever ``u`` could and left to wherever ``v`` could, and the arc from ``u`` to ``v``
is cut. What stays are exactly the token sequences that merging would produce, so every word has one path. Arcs are
worked out from the gadgets when first asked for, and then kept in a table.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.text import map_batches, whole_text

#: Entries a worker keeps of words and arcs before it starts anew; this only saves repeated work.
KEPT_WORDS = 400_000


def _byte_characters() -> dict[int, str]:
    """The printable characters that stand for bytes: printable Latin-1 as itself, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class Automaton:
    """Encodes words and decodes ids of one tokenizer file with merges, word ends and a lower-case normaliser."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.labels = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.longest = max(map(len, self.ids))
        self.gadgets: dict[int, tuple[int, int, int]] = {}  # token -> order of its merge, left part, right part
        self.order: dict[tuple[int, int], int] = {}
        for order, (left, right) in enumerate(model["merges"]):
            u, v = self.ids[left], self.ids[right]
            self.order.setdefault((u, v), order)
            self.gadgets.setdefault(self.ids[left + right], (order, u, v))
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.bytes = _byte_characters()
        self.arcs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def follows(self, s: int, t: int) -> bool:
        """Whether the automaton has an arc from the state after token ``s`` for token ``t``."""
        found = self.arcs.get((s, t))
        if found is None:
            if len(self.arcs) >= KEPT_WORDS:
                self.arcs.clear()
            found = self.arcs[s, t] = self._arc(s, t)
        return found

    def _arc(self, s: int, t: int) -> bool:
        before = len(self.order) + len(self.gadgets)  # only merges up to here have been applied
        while True:
            if self.order.get((s, t), before) < before:
                return False
            first, second = self.gadgets.get(s), self.gadgets.get(t)
            if first and s == t:
                before, t, s = first
            elif second and (not first or second[0] > first[0]):
                before, left, right = second
                if left == right == s:
                    return False  # equal neighbours merge from the left
                t = left
            elif first:
                before, _, s = first
            else:
                return True

    def encode_word(self, word: str) -> bytes:
        """Ids of one pre-split word, as little-endian 32-bit numbers."""
        symbols = "".join(self.bytes[b] for b in word.encode())
        n, ids, end, path = len(symbols), self.ids, self.end, []
        i, top = 0, len(symbols)
        while i < n:
            for j in range(top, i, -1):
                token = ids.get(symbols[i:j] if j < n else symbols[i:] + end)
                if token is not None and (not path or self.follows(path[-1][0], token)):
                    path.append((token, i))
                    i, top = j, min(n, j + self.longest)
                    break
            else:
                # A place is reached by one path only, so a dead end is never tried twice.
                top = i - 1
                i = path.pop()[1]
        return b"".join(token.to_bytes(4, "little") for token, _ in path)

    def encode(self, text: str) -> bytes:
        out, known = [], self.known
        for piece in self.cut.split(text):
            if piece in self.added:
                out.append(np.array([self.added[piece]], "<u4").tobytes())
                continue
            # A capital sigma is lowered without regard to its place in the word.
            for word in self.words.findall(unicodedata.normalize("NFC", piece).replace("\u03a3", "\u03c3").lower()):
                ids = known.get(word)
                if ids is None:
                    if len(known) >= KEPT_WORDS:
                        known.clear()
                    ids = known[word] = self.encode_word(word)
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs taken, with word ends, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def automaton(spec: str) -> Automaton:
    """One automaton for each tokenizer file and Python worker."""
    return Automaton(spec)


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The tokenizer file's content; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, spec: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Adds ``ids_col``: the whole text's token ids as little-endian unsigned 32-bit numbers.

    Null and empty texts have no tokens. All columns stay; an existing ``ids_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    rows = docs.drop(ids_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(shared.value)
        for batch in batches:
            ids = pa.array([machine.encode(x.as_py() or "") for x in batch.column(text_col)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, ids_col])

    return map_batches(rows, encoded, rows.withColumn(ids_col, F.lit(b"")).schema)


def decode_texts(encoded: DataFrame, spec: str, ids_col: str = "token_ids", decoded_col: str = "decoded") -> DataFrame:
    """Adds ``decoded_col``, the text that the token ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)
    rows = encoded.drop(decoded_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(shared.value)
        for batch in batches:
            texts = pa.array([machine.decode(x.as_py() or b"") for x in batch.column(ids_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, decoded_col])

    return map_batches(rows, decoded, rows.withColumn(decoded_col, F.lit("")).schema)
