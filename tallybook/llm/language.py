"""Language identification by cross-parsing.

For every language a suffix automaton of labelled text is built. A text is then cut, from left to right, into the
longest phrases that occur in that language's text. The number of phrases, times the bits it takes to point into the
labelled text, over the length of the text, estimates how many bits a character costs; the cheapest language wins.
A letter that the language's text lacks always opens a phrase, which then goes on with the longest match after it.

All texts of a batch are parsed in step: the automaton is one table in which a phrase that cannot go on leads
straight to the start of the next one, so a step is one look-up for each piece of text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.text import map_batches, text_groups

#: Texts are parsed in pieces of this many characters; a piece's end also ends a phrase, in every language alike.
PIECE = 256

#: Pieces that a labelled text is learned from.
PIECES = 8


def letters_only(text: str) -> str:
    """Lower-case letters, with one space for every run of other characters."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


class _Suffixes:
    """Suffix automaton of one text: ``arcs[state]`` maps characters to states; state 0 is the start."""

    def __init__(self, text: str) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            new = len(self.arcs)
            self.arcs.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in self.arcs[p]:
                self.arcs[p][c] = new
                p = link[p]
            if p >= 0:
                q = self.arcs[p][c]
                if length[q] > length[p] + 1:
                    copy = len(self.arcs)
                    self.arcs.append(dict(self.arcs[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and self.arcs[p].get(c) == q:
                        self.arcs[p][c] = copy
                        p = link[p]
                    link[q] = copy
                    q = copy
                link[new] = q
            last = new


class LanguageModel:
    """Automata of all languages over one alphabet of frequent characters."""

    def __init__(self, texts: dict[str, str], alphabet: int = 62) -> None:
        texts = {lang: letters_only(t) for lang, t in texts.items()}
        self.languages = sorted(lang for lang, t in texts.items() if t)
        common = [c for c, _ in Counter("".join(texts.values())).most_common(alphabet)]
        self.classes = {c: i + 1 for i, c in enumerate(common)}  # 0 stands for every other letter
        self.width = len(common) + 1
        self.bits = [float(np.log2(len(texts[lang]) + 1)) for lang in self.languages]
        self.tables = [self._table(texts[lang]) for lang in self.languages]

    def _table(self, text: str) -> np.ndarray:
        """Entries hold the next state's row, times two, plus one if a phrase ended before the character."""
        arcs, width = _Suffixes(text).arcs, self.width
        restart = np.ones(width, np.int32)
        for c, state in arcs[0].items():
            if c in self.classes:
                restart[self.classes[c]] = 2 * state * width + 1
        table = np.tile(restart, (len(arcs), 1))
        for state, out in enumerate(arcs):
            for c, target in out.items():
                if c in self.classes:
                    table[state, self.classes[c]] = 2 * target * width
        return table.ravel()

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits a character in every language, and the number of letters, for each text."""
        points = [np.frombuffer(t.lower().encode("utf-32-le", "replace"), "<u4") for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in points])
        codes = np.concatenate([*points, np.zeros(0, np.uint32)])
        distinct, codes = np.unique(codes, return_inverse=True) if len(codes) and codes.max() > 0xFFFF else (None, codes)
        known = distinct if distinct is not None else np.arange(int(codes.max()) + 1 if len(codes) else 0)
        space = self.classes.get(" ", 0)
        classes = np.array([self.classes.get(chr(c), 0) if chr(c).isalpha() else 255 for c in known.tolist()], np.uint8)
        if distinct is None:
            codes = codes.astype(np.int64)
        cls = classes[codes] if len(codes) else np.zeros(0, np.uint8)
        letter = cls != 255
        letters = np.bincount(owner[letter], minlength=len(texts))
        keep = letter.copy()  # the first of each run of other characters is its space
        keep[1:] |= letter[:-1] & (owner[1:] == owner[:-1])
        cls, owner = np.where(letter, cls, space)[keep], owner[keep]
        sizes = np.bincount(owner, minlength=len(texts))
        pieces = -(-sizes // PIECE)
        first = np.cumsum(pieces) - pieces
        place = np.arange(len(cls)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        grid = np.zeros((PIECE, int(pieces.sum())), np.uint8)
        grid[place % PIECE, np.repeat(first, sizes) + place // PIECE] = cls
        length = np.bincount(np.repeat(first, sizes) + place // PIECE, minlength=grid.shape[1])
        order = np.argsort(-length, kind="stable")  # pieces that have ended drop off the end
        grid, active = grid[:, order], np.searchsorted(-length[order], -np.arange(PIECE), side="left")
        piece_owner = np.repeat(np.arange(len(texts)), pieces)[order]
        cost = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            row, phrases = np.zeros(grid.shape[1], np.int32), np.ones(grid.shape[1], np.int32)
            for step in range(PIECE):
                n = active[step]
                if not n:
                    break
                got = table[row[:n] + grid[step, :n]]
                phrases[:n] += got & 1
                row[:n] = got >> 1
            cost[:, k] = np.bincount(piece_owner, phrases, len(texts)) * self.bits[k]
        return cost / np.maximum(sizes, 1)[:, None], letters


def learn_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                    documents: int = 60, characters: int = 20_000) -> LanguageModel:
    """Learns from up to ``documents`` documents a language, chosen by a hash of the id, and up to ``characters``
    characters of their text, shared evenly and taken in pieces from all over each text, so that a header that many texts
    share does not stand for their language. Rows without a language or text are ignored."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    ids = [r[0] for r in known.select(lang_col, id_col).withColumn("n", F.row_number().over(order)).where(F.col("n") <= documents)
           .select(id_col).collect()]
    chosen = known.where(F.col(id_col).isin(ids)).select(lang_col, id_col, F.col(text_col).alias("text")) \
        .withColumn("rows", F.least(F.count("*").over(Window.partitionBy(lang_col)), F.lit(documents)))
    length = F.floor(F.lit(characters) / F.col("rows") / PIECES).cast("int")
    places = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda k: F.substring(
        F.col("text"), (1 + k * F.greatest(F.length("text") - length, F.lit(0)) / (PIECES - 1)).cast("int"), length))
    whole = F.length("text") <= length * PIECES
    parts = chosen.withColumn("text", F.when(whole, F.col("text")).otherwise(F.array_join(places, " ")))
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col, "text")  # ids may repeat
    sample = parts.withColumn("n", F.row_number().over(order)).where(F.col("n") <= documents).orderBy(lang_col, "n").collect()
    texts: dict[str, list[str]] = {}
    for row in sample:
        texts.setdefault(row[0], []).append(row["text"])
    return LanguageModel({lang: " ".join(ts) for lang, ts in texts.items()})


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
                       score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the language of the whole text and a confidence from 0 to 1, which is how
    much cheaper the best language is than the next. Texts without a letter, null ones too, are ``und`` with score 0.
    Columns of the same names are replaced."""
    rows = docs.drop(lang_col, score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = [], []
            for cost, n in (row for group in text_groups(batch.column(text_col)) for row in zip(*known.costs(group))):
                best = np.argsort(cost, kind="stable")
                if not n or not len(best):
                    names.append("und")
                    scores.append(0.0)
                else:
                    names.append(known.languages[best[0]])
                    scores.append(float(1 - cost[best[0]] / cost[best[1]]) if len(best) > 1 else 1.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, lang_col, score_col])

    schema = rows.withColumns({lang_col: F.lit(""), score_col: F.lit(0.0)}).schema
    return map_batches(rows, identified, schema)
