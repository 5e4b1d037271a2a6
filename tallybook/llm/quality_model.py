"""A quality classifier made of a sparse ensemble of rules.

Shallow trees are boosted on text statistics of labelled documents. Every path in them is a rule, a conjunction of
comparisons; a logistic model with a lasso penalty keeps the few rules that matter, and those become one Spark
column expression. Learning needs a bounded sample of labelled rows; scoring runs natively over every text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.text import WORD, whole_text

Rule = tuple[tuple[str, float, bool], ...]  # (statistic, threshold, whether above it)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def with_text_statistics(docs: DataFrame, text_col: str = "text", out: str = "_statistics") -> DataFrame:
    """Adds a struct ``out`` of numbers that do not depend on who wrote the text or where it is from."""
    text = whole_text(text_col)
    words, lines = unused_name(docs, "_words"), unused_name(docs, "_lines")
    rows = docs.withColumns({words: F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != ""),
                             lines: F.filter(F.split(text, "\n", -1), lambda x: F.regexp_like(x, F.lit(WORD)))})
    n = F.greatest(F.size(words), F.lit(1)).cast("double")
    chars = F.greatest(F.length(text), F.lit(1)).cast("double")

    def share(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]+", "")) / chars

    statistics = {
        "words": F.size(words).cast("double"), "word_length": chars / n,
        "distinct_words": F.size(F.array_distinct(words)) / n, "capitals": share("A-Z"), "digits": share("0-9"),
        "symbols": share(r"#*$%&|<>{}\[\]=_~^\\"), "exclamations": share("!?"), "stops": share(".,;:"),
        "lines": F.size(lines) / n,
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
    }
    return rows.withColumn(out, F.struct(*(c.alias(name) for name, c in statistics.items()))).drop(words, lines)


def _grow(x: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, rows: np.ndarray, depth: int, least: int,
          path: tuple, out: list, fit: np.ndarray) -> None:
    """Grows one tree on the gradient, noting the path to every node."""
    fit[rows] = gradient[rows].mean()
    if path:
        out.append(path)
    if depth == 0:
        return
    best, total = (1e-9, None), gradient[rows].sum()
    for f, thresholds in enumerate(cuts):
        values, g = x[rows, f], gradient[rows]
        for t in thresholds:
            above = values > t
            n = int(above.sum())
            if least <= n <= len(rows) - least:
                s = g[above].sum()
                gain = s * s / n + (total - s) ** 2 / (len(rows) - n) - total * total / len(rows)
                best = max(best, (gain, (f, float(t))), key=lambda b: b[0])
    if best[1]:
        f, t = best[1]
        above = x[rows, f] > t
        for side, part in ((True, rows[above]), (False, rows[~above])):
            _grow(x, cuts, gradient, part, depth - 1, least, (*path, (f, t, side)), out, fit)


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 20, depth: int = 3,
              penalty: float = 0.002) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules of the lasso logistic model."""
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0.02, 0.98, 25))) for f in range(x.shape[1])]
    score, paths = np.zeros(len(y)), []
    for _ in range(trees):
        fit = np.zeros(len(y))
        _grow(x, cuts, y - 1 / (1 + np.exp(-score)), np.arange(len(y)), depth, max(5, len(y) // 500), (), paths, fit)
        score += 2 * fit
    paths = list(dict.fromkeys(paths))
    holds = np.array([np.all([(x[:, f] > t) == above for f, t, above in p], axis=0) for p in paths], float).reshape(len(paths), len(y)).T
    # Proximal gradient steps with momentum; the intercept is not penalised.
    design = np.hstack([np.ones((len(y), 1)), holds])
    step = 4 * len(y) / max(np.linalg.norm(design.T @ design, 2), 1e-9)
    w = z = np.zeros(design.shape[1])
    for k in range(600):
        new = z - step * design.T @ (1 / (1 + np.exp(-design @ z)) - y) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        z, w = new + k / (k + 3) * (new - w), new
    rules = [(float(v), tuple((names[f], t, above) for f, t, above in p)) for v, p in zip(w[1:], paths) if v]
    return float(w[0]), rules


def sample_labels(labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", most_rows: int = 20_000) -> DataFrame:
    """At most ``most_rows`` rows that have a label, chosen by a hash of the id: what to learn from, before any text is read."""
    return labels.where(F.col(label_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(most_rows)


def learn_quality(labelled: DataFrame, label_col: str = "quality", text_col: str = "text", id_col: str = "doc_id",
                  most_rows: int = 20_000) -> tuple[float, list[tuple[float, Rule]]]:
    """Learns from at most ``most_rows`` labelled rows, chosen by a hash of the id; rows without a label are ignored."""
    known = labelled.where(F.col(label_col).isNotNull())
    chosen = with_text_statistics(known.select(id_col, label_col, text_col), text_col).select(id_col, label_col, "_statistics.*")
    rows = chosen.orderBy(F.xxhash64(id_col), id_col).limit(most_rows).toPandas()
    names = list(rows.columns[2:])
    if rows.empty:
        return 0.0, []
    return fit_rules(rows[names].to_numpy(float), rows[label_col].to_numpy(float), names)


def quality_score(model: tuple[float, list[tuple[float, Rule]]], statistics: str = "_statistics") -> Column:
    """The model as a column over the statistics: the probability of a good text."""
    total, rules = F.lit(model[0]), model[1]
    for weight, rule in rules:
        holds = F.lit(True)
        for name, threshold, above in rule:
            value = F.col(f"{statistics}.{name}")
            holds = holds & ((value > threshold) if above else (value <= threshold))
        total = total + F.when(holds, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, model: tuple[float, list[tuple[float, Rule]]], text_col: str = "text",
                  score_col: str = "quality_score") -> DataFrame:
    """All rows and columns of ``docs`` with ``score_col`` between 0 and 1; an earlier column of that name is replaced. Null text
    scores as empty text does, rows that repeat score alike, and an empty table stays empty."""
    own = unused_name(docs, "_statistics")
    return with_text_statistics(docs, text_col, own).withColumn(score_col, quality_score(model, own)).drop(own)
