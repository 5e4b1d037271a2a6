"""Scoring text by masked pseudo-likelihood.

Tokens are characters, folded to lower case: the most frequent ones of the whole corpus and one class for the rest. A
character of that class also costs what it takes to tell it from the others, by how often the corpus has it.
A small network sees the characters on both sides of a place and predicts the one there; the sum of its log
probabilities over every place is the text's score. Training runs where the data are: in each round every partition
continues from the common weights on its share of the places of all its texts, and the weights are averaged in Spark,
each partition counting by the places it learned from. The rounds together learn from every place once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.text import map_batches, text_groups

SIDE = 4  # characters seen on each side
HIDDEN = 16
CLASSES = 64
BLOCK = 1024  # places worked on at once, so that a block stays in the processor's cache
LOG2E = np.float32(np.log2(np.e))  # powers of two take half the time of powers of e

#: Shapes of the weights: one embedding for each neighbouring place, hidden bias, output, output bias.
SHAPES = ((2 * SIDE, CLASSES, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))


@dataclass
class Network:
    alphabet: dict[int, int]  # code point -> class; 0 is the edge of a text, 1 any other character
    weights: list[np.ndarray]
    n_learned: int = 0  # places learned from
    within: np.ndarray | None = None  # by code point: log probability within the class of all other characters

    def classes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts in one array with edges around each; the places of characters, and the text of each."""
        points = [np.frombuffer(t.lower().encode("utf-32-le", "replace"), "<u4") for t in texts]
        sizes = np.array([len(p) for p in points], np.int64)
        starts = np.cumsum(sizes + SIDE) - sizes
        out = np.zeros(int((sizes + SIDE).sum()) + SIDE, np.uint8)
        table = np.ones(0x110000, np.uint8)
        table[list(self.alphabet)] = list(self.alphabet.values())
        for start, p in zip(starts, points):
            out[start:start + len(p)] = table[p]
        owner = np.repeat(np.arange(len(texts)), sizes)
        return out, np.arange(len(owner)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes), owner

    def told_apart(self, texts: list[str]) -> np.ndarray:
        """For each text the log probability of its characters outside the alphabet, given that they are outside."""
        points = (np.frombuffer(t.lower().encode("utf-32-le", "replace"), "<u4") for t in texts)
        return np.array([0.0 if self.within is None else self.within[p].sum(dtype=float) for p in points])


def first_weights(seed: int = 0) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    return [rng.normal(0, 0.1, shape).astype(np.float32) for shape in SHAPES]


def _neighbours() -> list[int]:
    return [*range(-SIDE, 0), *range(1, SIDE + 1)]


def log_probabilities(network: Network, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log probability of the character at each place, given those on both sides."""
    embed, bias, output, output_bias = network.weights
    # Neighbours are looked up in pairs, whose embeddings are added once beforehand.
    pairs = [(embed[k][:, None] + embed[k + 1][None]).reshape(-1, HIDDEN) for k in range(0, 2 * SIDE, 2)]
    pairs[0] += bias
    joint = codes[:-1] * np.intp(CLASSES) + codes[1:]
    # All places between the outer edges are worked out in order, edges within included, so that blocks are plain slices.
    n = max(len(codes) - 2 * SIDE, 0)
    out, odds, output = np.empty(n, np.float32), np.exp(output_bias), output * LOG2E
    hidden, part, powers = (np.empty((BLOCK, width), np.float32) for width in (HIDDEN, HIDDEN, CLASSES))
    starts = np.arange(BLOCK) * CLASSES
    for a in range(0, n, BLOCK):
        size = min(BLOCK, n - a)
        own, h, p, z = codes[a + SIDE:a + SIDE + size], hidden[:size], part[:size], powers[:size]
        first, *others = (joint[a + SIDE + k:a + SIDE + k + size] for k in _neighbours()[::2])
        np.take(pairs[0], first, axis=0, out=h, mode="clip")
        for table, near in zip(pairs[1:], others):
            h += np.take(table, near, axis=0, out=p, mode="clip")
        np.exp2(np.matmul(np.tanh(h, out=h), output, out=z), out=z)
        out[a:a + size] = np.log(z.reshape(-1).take(starts[:size] + own)) + output_bias.take(own) - np.log(z @ odds)
    return out[places - SIDE]


def train(network: Network, codes: np.ndarray, places: np.ndarray, rate: float, batch: int = 512) -> None:
    """Plain gradient steps over the places, in order."""
    embed, bias, output, output_bias = network.weights
    rows = embed.reshape(-1, HIDDEN)  # one row for each neighbour and class
    # Gradients are added to their rows two units at a time, as the parts of complex numbers.
    pairs = embed.reshape(-1).view(np.complex64)
    cells = np.arange(len(pairs)).reshape(len(rows), -1)
    seen = np.stack([codes[places + k] + np.int16(i * CLASSES) for i, k in enumerate(_neighbours())])
    own, starts = codes[places].astype(np.intp), np.arange(batch) * CLASSES
    for a in range(0, len(places), batch):
        near, target = seen[:, a:a + batch].astype(np.intp), own[a:a + batch]
        step, ones = np.float32(rate / len(target)), np.ones(len(target), np.float32)
        hidden = np.add.reduce(rows.take(near, axis=0, mode="clip"), axis=0)
        hidden += bias
        np.tanh(hidden, out=hidden)
        # The output bias is a factor of each class's odds, so the error is kept without it until the sums are small.
        odds = np.exp(output_bias)
        error = hidden @ (output * LOG2E)
        if np.abs(output).sum(axis=0).max() > 80:  # else no power can leave the range of its type
            error -= error.max(axis=1, keepdims=True)
        np.exp2(error, out=error)
        error *= (step / (error @ odds))[:, None]
        error.reshape(-1)[starts[:len(target)] + target] -= (step / odds).take(target)
        back = error @ (output * odds).T.copy()
        back *= hidden * hidden - 1
        output -= (hidden.T @ error) * odds
        output_bias -= (ones @ error) * odds
        bias += ones @ back
        parts = back.view(np.complex64).reshape(-1)
        for s in near:
            np.add.at(pairs, cells.take(s, axis=0, mode="clip").reshape(-1), parts)


def places_of_round(places: np.ndarray, owner: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """Every ``rounds``-th place of each text, counted from the text's own start, in mixed order."""
    sizes = np.bincount(owner)
    taken = (sizes + rounds - 1 - turn) // rounds
    first = np.cumsum(sizes) - sizes + turn - rounds * (np.cumsum(taken) - taken)
    return np.random.default_rng(turn).permutation(places[np.arange(taken.sum()) * rounds + np.repeat(first, taken)])


def learn_network(docs: DataFrame, text_col: str = "text", rounds: int = 3, rate: float = 1.0) -> Network:
    """Learns from every character of every text: each of the ``rounds`` takes other places, and together they take all.
    Null texts add nothing."""
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0x110000, np.int64)
        for batch in batches:
            for group in text_groups(batch.column(0)):
                counts = np.bincount(np.frombuffer("".join(group).lower().encode("utf-32-le", "replace"), "<u4"))
                total[:len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["point", "n"])

    # One row a code point, so never more than Unicode has.
    counts = map_batches(texts, counted, "point bigint, n bigint").groupBy("point").agg(F.sum("n").alias("n")).toPandas() \
        .sort_values(["n", "point"], ascending=[False, True])
    frequent, others = counts["point"].to_numpy()[:CLASSES - 2], counts.iloc[CLASSES - 2:]
    seen = np.ones(0x110000)  # characters that the corpus lacks count once
    seen[others["point"].to_numpy(np.int64)] += others["n"].to_numpy(float)
    seen[frequent.astype(np.int64)] = 0
    within = np.log(np.where(seen, seen / seen.sum(), 1)).astype(np.float32)
    network = Network({int(point): k + 2 for k, point in enumerate(frequent)}, first_weights(), within=within)
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(network)
        step = rate / (1 + turn)

        def learned(batches: Iterator[pa.RecordBatch], turn: int = turn, step: float = step) -> Iterator[pa.RecordBatch]:
            own, n = Network(shared.value.alphabet, [w.copy() for w in shared.value.weights]), 0
            for batch in batches:
                for group in text_groups(batch.column(0)):
                    codes, places, owner = own.classes(group)
                    places = places_of_round(places, owner, turn, rounds)
                    train(own, codes, places, step)
                    n += len(places)
            if n:
                flat = np.concatenate([w.ravel() for w in own.weights]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * n), pa.array(np.full(len(flat), n))],
                                                 ["place", "sum", "n"])

        means = map_batches(texts, learned, "place bigint, sum double, n bigint").groupBy("place") \
            .agg((F.sum("sum") / F.sum("n")).alias("mean"), F.sum("n").alias("n")).toPandas().sort_values("place")
        if len(means):
            ends = np.cumsum([int(np.prod(s)) for s in SHAPES])
            parts = np.split(means["mean"].to_numpy(np.float32), ends[:-1])
            network = Network(network.alphabet, [w.reshape(s).copy() for w, s in zip(parts, SHAPES)],
                              network.n_learned + int(means["n"].iloc[0]), within)
            # Bounded weights keep every exponential within range.
            np.clip(network.weights[2], -4, 4, out=network.weights[2])
            np.clip(network.weights[3], -16, 16, out=network.weights[3])
    return network


def score_texts(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``n_tokens``, ``log_likelihood`` (the sum over the whole text) and
    ``mean_log_likelihood`` a token. Null and empty texts have no tokens and score 0."""
    rows = docs.drop("n_tokens", "log_likelihood", "mean_log_likelihood")
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for group in text_groups(batch.column(text_col)):
                codes, places, owner = shared.value.classes(group)
                logs = log_probabilities(shared.value, codes, places)
                parts.append((np.bincount(owner, minlength=len(group)), np.bincount(owner, logs, len(group)) + shared.value.told_apart(group)))
            sizes, sums = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0))
            new = [pa.array(sizes), pa.array(sums), pa.array(sums / np.maximum(sizes, 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new],
                                             [*batch.schema.names, "n_tokens", "log_likelihood", "mean_log_likelihood"])

    schema = rows.withColumns({"n_tokens": F.lit(0).cast("long"), "log_likelihood": F.lit(0.0), "mean_log_likelihood": F.lit(0.0)}).schema
    return map_batches(rows, scored, schema)
