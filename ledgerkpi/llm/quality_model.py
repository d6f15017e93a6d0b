"""A quality classifier that can be read: a generalised additive model with pairwise interactions.

Each feature of a text's form is cut into bins and has a table of log-odds by bin; the strongest
pairs of features have a table each as well. Boosting learns the tables: shallow trees, one feature
or pair at a time in turn, each fitted to what all tables so far leave over. A text's score is the
sum of one entry per table, turned into a probability.

Training takes at most MAX_EXAMPLES labelled rows, spread evenly by a hash of the id; the features of
all documents are computed and scored on the executors. Documents never travel by text.

Odd input: null and empty texts have features of zero and get a score like any other; labels that
are null, or whose document is missing, are left out; without both labels among the examples every
score is their mean (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkpi.llm.tables import read, stored
from ledgerkpi.llm.text_stats import text_stats

MAX_EXAMPLES = 40_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
CYCLES = 150
PAIR_CYCLES = 60
RATE = 0.15
LEAVES = 3
HELD_OUT_FOLDS = 5
KEEP_AT = 0.3

FEATURES = {
    "words": ("n_words", None), "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"), "digits": ("n_digits", "word_chars"), "marks": ("n_marks", "word_chars"),
    "stops": ("n_stops", "word_chars"), "ascii": ("n_ascii", "word_chars"), "repeats": ("n_repeat_words", "n_words"),
    "echoes": ("n_echo_words", "n_words"), "long_words": ("n_long_words", "n_words"),
    "double_lines": ("n_dup_lines", "n_lines"), "line_words": ("n_words", "n_lines"),
}


def features(stats: str = "stats") -> Column:
    """The FEATURES as an array of doubles: counts, or one count per another."""
    def one(a: str, b: str | None) -> Column:
        top = F.col(f"{stats}.{a}").cast("double")
        return top if b is None else top / F.greatest(F.col(f"{stats}.{b}"), F.lit(1))

    return F.array(*(one(a, b) for a, b in FEATURES.values()))


@dataclass
class AdditiveModel:
    """Bin borders by feature, and the tables of log-odds of features and of pairs."""

    start: float
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the rows of a feature matrix."""
        total = np.full(len(x), self.start)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, i], "right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.pair_edges[i], x[:, i], "right"),
                           np.searchsorted(self.pair_edges[j], x[:, j], "right")]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.odds(x), -30, 30)))


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """A shallow regression tree over ordered bins: its value in each bin.

    ``slope`` and ``weight`` are the bins' sums of gradients and second derivatives. The best cut
    of any leaf is made until there are ``leaves``.
    """
    gain = lambda g, h: g * g / (h + 1.0)
    spans = [(0, len(slope))]
    while len(spans) < leaves:
        best = (1e-6, None, 0)
        for k, (a, b) in enumerate(spans):
            g, h = np.cumsum(slope[a:b]), np.cumsum(weight[a:b])
            if b - a > 1:
                won = gain(g[:-1], h[:-1]) + gain(g[-1] - g[:-1], h[-1] - h[:-1]) - gain(g[-1], h[-1])
                if won.max() > best[0]:
                    best = (won.max(), k, a + int(won.argmax()) + 1)
        if best[1] is None:
            break
        a, b = spans.pop(best[1])
        spans += [(a, best[2]), (best[2], b)]
    out = np.zeros(len(slope))
    for a, b in spans:
        out[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1.0)
    return out


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over a grid of two features: one cut of the first, then one of the second on each side."""
    best, out = -1.0, np.zeros_like(slope)
    for cut in range(1, len(slope)):
        sides = [(slice(0, cut), _tree(slope[:cut].sum(0), weight[:cut].sum(0), 2)),
                 (slice(cut, None), _tree(slope[cut:].sum(0), weight[cut:].sum(0), 2))]
        won = sum(float((slope[rows].sum(0) * leaf).sum()) for rows, leaf in sides)
        if won > best:
            best = won
            for rows, leaf in sides:
                out[rows] = leaf
    return out


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn a model from a matrix of features and labels 0 and 1."""
    def borders(bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]

    edges, pair_edges = borders(BINS), borders(PAIR_BINS)
    mean = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, pair_edges, [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    odds = np.full(len(y), model.start)

    def residue() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    binned = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)]
    for _ in range(CYCLES):
        for bins, table in zip(binned, model.tables):
            slope, weight = (np.bincount(bins, v, len(table)) for v in residue())
            step = RATE * _tree(slope, weight, LEAVES)
            table += step
            odds += step[bins]

    coarse = [np.searchsorted(e, c, "right") for e, c in zip(pair_edges, x.T)]
    sizes = [len(e) + 1 for e in pair_edges]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell = coarse[i] * sizes[j] + coarse[j]
        slope, weight = (np.bincount(cell, v, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j]) for v in residue())
        return cell, slope, weight

    gains = {(i, j): float((s * _pair_tree(s, w)).sum()) for i in range(len(sizes)) for j in range(i + 1, len(sizes))
             for _, s, w in [grid(i, j)]}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((sizes[i], sizes[j])) for i, j in model.pairs]
    for _ in range(PAIR_CYCLES):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            cell, slope, weight = grid(i, j)
            step = RATE * _pair_tree(slope, weight)
            table += step
            odds += step.ravel()[cell]
    return model


def fit_quality(stats: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> AdditiveModel:
    """A model from rows with doc_id and stats, and labels with doc_id and quality."""
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    rows = (stats.join(known, "doc_id").select(features().alias("x"), "quality", F.xxhash64("doc_id").alias("h"))
            .orderBy("h", "quality").limit(limit).toPandas())
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(x, rows["quality"].to_numpy(float))


def score_quality(stats: DataFrame, model: AdditiveModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of rows with stats, and the ``score``."""
    rows = stats.select(*keep, features().alias("\x01x"))

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            x = np.array(part.pop("\x01x").tolist(), float).reshape(len(part), len(FEATURES))
            yield part.assign(score=model.score(x))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep)
    return rows.mapInPandas(add, f"{schema}, score double")


def fold(folds: int) -> Column:
    """A document's fold: crc32 of the id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from a model that never saw fold 0 of the labels."""
    stats = stored(text_stats(read(spark, root, "documents"), keep=["doc_id"])
                   .withColumn("held_out", F.coalesce(fold(HELD_OUT_FOLDS) == 0, F.lit(False))), "text-stats")
    model = fit_quality(stats.filter(~F.col("held_out")), read(spark, root, "labels"))
    return score_quality(stats, model, ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= KEEP_AT).cast("int"))
