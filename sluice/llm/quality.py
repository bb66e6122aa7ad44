"""Text quality by an additive model of one- and two-feature lookup tables.

Each text becomes a few measures of its form. Boosting visits the measures in
turn and adds a small tree over one measure's bins to that measure's table,
then does the same for the pairs of measures that explain most of what is
left. A score is a sum of table entries, so every part of it can be read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import annotate
from sluice.llm.samples import fold, labelled_sample
from sluice.llm.tables import corpus_table

#: Labelled texts of each class used for fitting.
SAMPLE_PER_CLASS = 10_000
HELD_OUT_FOLDS = 5
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, PAIR_ROUNDS, RATE, SMOOTHING = 200, 60, 0.1, 5.0

MEASURES = ("words", "word_bytes", "distinct_words", "repeated_neighbours", "top_word", "upper", "digits", "symbols",
            "sentence_marks", "wide", "lines", "distinct_lines", "short_words", "capital_words")

_CLASS = np.zeros(256, np.int64)
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 3
_CLASS[[ord(c) for c in ".,"]] = 4
_CLASS[128:] = 5


def measures(text: bytes | None) -> list[float]:
    """The measures of one text, in the order of MEASURES; zeros for a text without words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(MEASURES)
    kinds = np.bincount(_CLASS, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 6) / len(text)
    n, lines = len(words), text.split(b"\n")
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    return [n, len(text) / n, len(seen) / n ** 0.8, sum(map(eq, words, words[1:])) / n, max(seen.values()) / n,
            *kinds[1:6], len(lines) / n, len(set(lines)) / len(lines),
            sum(c for w, c in seen.items() if len(w) < 4) / n, sum(c for w, c in seen.items() if w[:1].isupper()) / n]


def _leaf_values(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + SMOOTHING)


def bin_tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Values of a tree with up to ``leaves`` leaves over ordered bins with gradients ``g`` and curvatures ``h``."""
    def best_cut(a: int, b: int) -> tuple[float, int]:
        left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
        if not len(left_g):
            return 0.0, a
        all_g, all_h = g[a:b].sum(), h[a:b].sum()
        gain = (left_g ** 2 / (left_h + SMOOTHING) + (all_g - left_g) ** 2 / (all_h - left_h + SMOOTHING)
                - all_g ** 2 / (all_h + SMOOTHING))
        at = int(gain.argmax())
        return float(gain[at]), a + at + 1

    edges = [0, len(g)]
    while len(edges) <= leaves:
        gain, at = max(best_cut(a, b) for a, b in zip(edges, edges[1:], strict=False))
        if gain <= 1e-12:
            break
        edges = sorted({*edges, at})
    value = np.empty(len(g))
    for a, b in zip(edges, edges[1:], strict=False):
        value[a:b] = _leaf_values(g[a:b].sum(), h[a:b].sum())
    return value


def quadrant_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values and gain of the best tree that cuts a two-feature grid once along each side."""
    def corners(x):
        c = x.cumsum(0).cumsum(1)
        low, top, left = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return np.stack([low, top - low, left - low, c[-1, -1] - top - left + low])

    cg, ch = corners(g), corners(h)
    gain = (cg ** 2 / (ch + SMOOTHING)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaf = _leaf_values(cg[:, i, j], ch[:, i, j])
    value = np.empty_like(g)
    value[:i + 1, :j + 1], value[:i + 1, j + 1:], value[i + 1:, :j + 1], value[i + 1:, j + 1:] = leaf
    return value, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Bin edges and tables by feature, and tables by feature pair over coarser bins."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables, strict=False):
            total += table[np.searchsorted(edges, column, side="right")]
        for (i, j), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.coarse[k], x[:, k], side="right") for k in (i, j))]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit_additive(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None) -> AdditiveModel:
    """Fit label 1 against 0. With one class only, or no rows, the score is that class's smoothed share."""
    weight = np.ones(len(y)) if weight is None else weight
    share = (weight[y == 1].sum() + 0.5) / (weight.sum() + 1)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    cuts = lambda bins: [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    model.edges, model.coarse = cuts(BINS), cuts(PAIR_BINS)
    codes = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, x.T, strict=True)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.base)

    def slopes(code, size):
        p = 1 / (1 + np.exp(-total))
        return (np.bincount(code, weight * (y - p), minlength=size), np.bincount(code, weight * p * (1 - p), minlength=size))

    for _ in range(ROUNDS):
        for code, table in zip(codes, model.tables, strict=True):
            step = RATE * bin_tree(*slopes(code, len(table)))
            table += step
            total += step[code]
    rough = [np.searchsorted(e, c, side="right") for e, c in zip(model.coarse, x.T, strict=True)]
    grid = {}
    for i, j in combinations(range(x.shape[1]), 2):
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        if min(shape) > 1:
            grid[i, j] = shape, rough[i] * shape[1] + rough[j]

    def pair_step(pair):
        shape, code = grid[pair]
        return quadrant_tree(*(s.reshape(shape) for s in slopes(code, shape[0] * shape[1])))

    chosen = sorted(grid, key=lambda pair: -pair_step(pair)[1])[:PAIRS]
    model.pairs = {pair: np.zeros(grid[pair][0]) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            step = RATE * pair_step(pair)[0]
            model.pairs[pair] += step
            total += step.ravel()[grid[pair][1]]
    return model


def _measure_rows(texts: list[bytes | None]) -> np.ndarray:
    return np.array([measures(text) for text in texts], np.float64).reshape(-1, len(MEASURES))


def quality_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> AdditiveModel:
    """Fit on labelled documents outside the held-out fifth of ids.

    The driver receives the measures of the bounded sample, never texts. Each
    class is weighted back to its share among the labels.
    """
    allowed = fold("doc_id", HELD_OUT_FOLDS) != 0
    sample = labelled_sample(docs, labels, "quality", per_class, allowed=allowed)
    rows = annotate(sample, lambda: lambda texts: [list(_measure_rows(texts))], "measures array<double>",
                    keep=["id", "label"]).collect()
    rows.sort(key=lambda r: (r.id, r.measures))
    x, y = np.array([r.measures for r in rows]).reshape(-1, len(MEASURES)), np.array([r.label for r in rows], int)
    known = {r.quality: r.n for r in labels.where(allowed & F.col("quality").isin(0, 1)).groupBy("quality")
             .agg(F.count("*").alias("n")).collect()}
    weight = np.array([known.get(label, 0) / max(1, (y == label).sum()) for label in (0, 1)])[y]
    return fit_additive(x, y, weight / weight.mean() if len(y) else weight)


def score_quality(docs: DataFrame, model: AdditiveModel, *, text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Append ``quality``, from 0 to 1. Null and empty texts score as texts whose measures are all zero."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, lambda: lambda texts: [shared.value.score(_measure_rows(texts))], "quality double",
                    text_col=text_col, keep=keep)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; ``predicted`` is 1 from a score of 0.3 on."""
    docs = corpus_table(spark, data_dir, "documents")
    model = quality_model(docs, corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))
