"""Quality rules: hard limits on a text's form, then robust outliers among its peers.

The peers of a document are those of its language and source. Their usual form is a
minimum-covariance-determinant (MCD) estimate of centre and scatter over transformed shares
(symbols, capitals, repetition, ...): the estimate rests on the three quarters of the peers that lie
closest together, so that up to a quarter of junk does not shift it. A document whose squared
Mahalanobis distance from the centre exceeds CUTOFF is rejected.

All peers count in every step: the estimate is found by concentration steps, each two grouped
aggregations over the table of statistics, never by gathering a group in one task.

Odd input: a null text or one without words has zero counts and fails the length limit. Null
languages and sources are values like any other. The fewer peers there are, the more their estimate is drawn
to that of their language, and this in turn to that of all documents: with BLEND peers, half of each counts.
Repeated rows count as often as they occur; a table without rows gives one without rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkpi.llm.tables import free_name, read, stored
from ledgerkpi.llm.text_stats import text_stats

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BLEND = 50
CORE = 0.75  # share of the peers that the estimate rests on
STEPS = 3
CUTOFF = 200.0
LEAST_UNIT = 1e-3

#: Shares by which forms are compared: a count, what it is a share of, and the least spread assumed
#: of the share's square root. Repeated boilerplate is common in good texts, so its spread is wide.
SHARES = (("n_symbols", "word_chars", 0.03), ("n_upper", "word_chars", 0.03), ("n_marks", "word_chars", 0.03),
          ("n_digits", "word_chars", 0.15), ("n_stops", "word_chars", 0.03), ("n_repeat_words", "n_words", 0.3),
          ("n_echo_words", "n_words", 0.05), ("n_long_words", "n_words", 0.05))
LEAST_SPREADS = (*(spread for *_, spread in SHARES), 0.03)
SIZE = len(SHARES) + 1


def base_failed(stats: str) -> Column:
    """True for fewer than MIN_WORDS words, or over half of the words in repeated 3-word windows."""
    words = F.col(f"{stats}.n_words")
    return (words < MIN_WORDS) | (100 * F.col(f"{stats}.n_repeat_words") > MAX_REPEATED_PERCENT * words)


def form(stats: str) -> list[Column]:
    """The statistics vector: square roots of shares, and the log of the mean word length."""
    def share(a: str, b: str) -> Column:
        return F.col(f"{stats}.{a}") / F.greatest(F.col(f"{stats}.{b}"), F.lit(1))

    return [*(F.sqrt(share(a, b)) for a, b, _ in SHARES),
            F.log(F.greatest(share("word_chars", "n_words"), F.lit(1.0))) / 2]


def _distance(at: list[Column], centre: Column, scale: Column) -> Column:
    """Squared length of (at - centre) times the triangular matrix ``scale``, kept row by row."""
    off = [x - centre[i] for i, x in enumerate(at)]
    rows = [sum((scale[i * SIZE + j] * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(SIZE)]
    return sum((r * r for r in rows), F.lit(0.0))


def _scatter(form_col: str) -> list[Column]:
    pairs = [(i, j) for i in range(SIZE) for j in range(i + 1)]
    return [F.count(F.lit(1)).alias("n"),
            F.array(*(F.avg(F.col(form_col)[i]) for i in range(SIZE))).alias("centre"),
            F.array(*(F.covar_pop(F.col(form_col)[i], F.col(form_col)[j]) for i, j in pairs)).alias("scatter")]


def _square(flat: np.ndarray) -> np.ndarray:
    """The symmetric matrix of which ``flat`` lists the lower half."""
    lower = np.zeros((SIZE, SIZE))
    lower[np.tril_indices(SIZE)] = flat
    return lower + np.tril(lower, -1).T


def _scale(scatter: np.ndarray) -> list[float]:
    """The triangular matrix, row by row, that turns offsets into distances."""
    return np.linalg.inv(np.linalg.cholesky(scatter + np.diag(np.square(LEAST_SPREADS)))).ravel().tolist()


def _scales(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for g in groups:
        yield g[["peers", "centre", "scatter"]].assign(scale=[_scale(_square(flat)) for flat in g["scatter"]])


def _blend(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each language and source, the estimate of all documents drawn to its language's and then to its own.

    An estimate comes as a list: the number of peers, unit, centre and the lower half of the scatter.
    """
    for g in groups:
        rows = []
        for estimates in zip(g["level0"], g["level1"], g["level2"]):
            mixed = estimates[0][1:]
            for closer in estimates[1:]:
                mixed = mixed + (closer[1:] - mixed) * closer[0] / (closer[0] + BLEND)
            rows.append((mixed[1:SIZE + 1].tolist(), _scale(_square(mixed[SIZE + 1:])), mixed[0]))
        yield pd.concat([g[["lang", "source"]], pd.DataFrame(rows, g.index, ["centre", "scale", "unit"])], axis=1)


def _levels() -> list[Column]:
    """The names of the peers that a document has: all documents, its language, its language and source."""
    lang, source = (F.coalesce(c, F.lit("\x00")) for c in ("lang", "source"))
    return [F.lit("\x02"), lang, F.concat_ws("\x01", lang, source)]


def _with(rows: DataFrame, groups: DataFrame, value: str) -> DataFrame:
    """Adds the column ``value`` of the row of ``groups`` with the same lang and source; nulls are equal."""
    groups = groups.select(F.col("lang").alias("\x01lang"), F.col("source").alias("\x01source"), value)
    same = (rows["lang"].eqNullSafe(groups["\x01lang"])) & (rows["source"].eqNullSafe(groups["\x01source"]))
    return rows.join(groups, same, "left").drop("\x01lang", "\x01source")


def fit_forms(stats: DataFrame) -> DataFrame:
    """MCD estimates from a table of lang, source and stats: lang, source and ``usual`` (centre, scale, unit).

    ``unit`` makes the median distance of the peers equal to that of normally distributed ones.
    """
    each = stored(stats.filter(~base_failed("stats")).select("lang", "source", F.array(*form("stats")).alias("form")), "forms")
    forms = each.select(F.explode(F.array(*_levels())).alias("peers"), "form")

    def middle(i: int) -> Column:
        return F.percentile_approx(F.col("form")[i], 0.5, 1000)

    def width(i: int) -> Column:
        q = F.percentile_approx(F.col("form")[i], F.array(F.lit(0.25), F.lit(0.75)), 1000)
        return F.pow((q[1] - q[0]) / 1.35, 2)

    first = forms.groupBy("peers").agg(
        F.array(*map(middle, range(SIZE))).alias("centre"),
        F.array(*(width(i) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(i + 1))).alias("scatter"))
    layout = "peers string, centre array<double>, scatter array<double>, scale array<double>"
    model = stored(first.mapInPandas(_scales, layout), "form-model")
    distance = _distance([F.col("form")[i] for i in range(SIZE)], F.col("centre"), F.col("scale")).alias("distance")
    for _ in range(STEPS):
        near = forms.join(model, "peers").select("peers", "form", distance)
        # Stored, its size is known, so it is sent to the rows instead of gathering each group's rows.
        limit = stored(near.groupBy("peers").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")), "form-limits")
        core = near.join(limit, "peers").filter("distance <= limit")
        model = stored(core.groupBy("peers").agg(*_scatter("form")).mapInPandas(_scales, layout), "form-model")
    unit = forms.join(model, "peers").select("peers", distance).groupBy("peers").agg(
        F.count(F.lit(1)).cast("double").alias("n"), (F.percentile_approx("distance", 0.5, 1000) / (SIZE - 2 / 3)).alias("unit"))
    estimates = stored(unit.join(model, "peers").select(
        "peers", F.concat(F.array("n", "unit"), "centre", "scatter").alias("estimate")), "form-estimates")
    groups = each.select("lang", "source").distinct()
    for i, level in enumerate(_levels()):
        names = estimates.select(F.col("peers").alias(f"peers{i}"), F.col("estimate").alias(f"level{i}"))
        groups = groups.join(names, level == F.col(f"peers{i}")).drop(f"peers{i}")
    blended = groups.mapInPandas(_blend, "lang string, source string, centre array<double>, scale array<double>, unit double")
    return stored(blended.select("lang", "source", F.struct("centre", "scale", "unit").alias("usual")), "form-model")


def judge_forms(rows: DataFrame, model: DataFrame, stats: str = "stats", into: str = "verdict") -> DataFrame:
    """Adds a struct ``into`` (base_failed, distance, kept) to rows with lang, source and ``stats``.

    A language and source that the model lacks has no distance; the hard limits alone judge it.
    """
    usual = free_name(rows, "usual")
    rows = _with(rows, model.withColumnRenamed("usual", usual), usual)
    distance = (_distance(form(stats), F.col(f"{usual}.centre"), F.col(f"{usual}.scale"))
                / F.greatest(F.col(f"{usual}.unit"), F.lit(LEAST_UNIT)))
    failed = base_failed(stats)
    kept = ~failed & F.coalesce(distance <= CUTOFF, F.lit(True))
    return rows.withColumn(into, F.struct(failed.alias("base_failed"), distance.alias("distance"),
                                          kept.alias("kept"))).drop(usual)


def keep_usual(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns as they are."""
    model = fit_forms(stored(text_stats(docs, keep=["lang", "source"]), "text-stats"))
    stats, verdict = free_name(docs, "stats"), free_name(docs, "verdict")
    judged = judge_forms(text_stats(docs, into=stats), model, stats, verdict)
    return judged.filter(F.col(f"{verdict}.kept")).select(*docs.columns)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Form statistics of every document and whether the quality rules keep it."""
    stats = stored(text_stats(read(spark, root, "documents"), keep=["doc_id", "lang", "source"]), "text-stats")
    return judge_forms(stats, fit_forms(stats)).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
        "stats.n_repeat_words", "verdict.base_failed", "verdict.kept", "verdict.distance")
