"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of ORDER characters, learned from all its training
texts. The models of all languages share sorted arrays of hashed n-grams. A text belongs to the
language in which its characters have the lowest mean cross-entropy. If even that one is higher than
nearly all calibration texts of the language have, the row is marked ``rejected``: the language is
likely one that was never learned.

Texts count in lower case, with each run of anything but letters as one blank. Executors count all n-grams,
and every statistic rests on all of them. The models themselves hold at most MAX_GRAMS n-grams of full length for a
language, its most frequent ones, as every executor keeps them in memory; rarer ones back off to shorter ones.

Odd input: a null text or one without letters is ``und`` with score 0. Training rows without a
language are left out; if nothing is left to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkpi.llm.tables import read, stored
from ledgerkpi.llm.text_arrays import HashTable, chunks

ORDER = 4
MAX_GRAMS = 1_000_000
FLUSH = 2_000_000  # counted n-grams that a task keeps before it passes them on
REJECTED_SHARE = 0.001
QUANTILE_RANKS = 100_000  # the limit's quantile is off by one rank in so many at most
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
BLANK = 32


def _letters() -> np.ndarray:
    """For each UTF-16 unit, the letter in lower case, or a blank. Surrogates stand for themselves."""
    out = np.full(1 << 16, BLANK, np.uint16)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            out[code] = ord(low) if len(low) == 1 else code
    out[0xD800:0xE000] = np.arange(0xD800, 0xE000)
    return out


LETTERS = _letters()


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ORDER-grams of all texts as 64-bit keys, where each text's begin, and its number of letters."""
    parts, bounds, letters = [], [0], []
    for text in texts:
        units = LETTERS[np.frombuffer((text or "").encode("utf-16-le"), np.uint16)]
        filled = units != BLANK
        keep = filled.copy()
        keep[1:] |= filled[:-1]  # the first blank of a run
        found = int(filled.sum())
        if found and (units[filled] >= 0xD800).all() and (units[filled] < 0xE000).all():
            found = sum(c.isalpha() for c in text or "")
        units = units[keep] if found else units[:0]
        wide = np.full(len(units) + ORDER - 1, BLANK, np.uint64)
        wide[ORDER - 1:] = units
        key = np.zeros(len(units), np.uint64)
        for i in range(ORDER):
            key = (key << np.uint64(16)) | wide[i:i + len(units)]
        parts.append(key)
        bounds.append(bounds[-1] + len(key))
        letters.append(found)
    return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.array(bounds), np.array(letters)


@dataclass
class LanguageModels:
    """For orders 1 to ORDER, log-probabilities of seen n-grams and log back-off weights of contexts."""

    languages: list[str]
    seen: list[HashTable]
    back: list[HashTable]
    floor: float
    limits: np.ndarray
    sharpness: float = 1.0

    def log_prob(self, key: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each n-gram's last character after the others, by language."""
        if order == 0:
            return np.full((len(key), len(self.languages)), self.floor, np.float32)
        found, at = self.seen[order - 1].find(key)
        out = self.seen[order - 1].values[at]
        missing = np.flatnonzero(~found)
        if len(missing):
            rest = key[missing]
            known, at = self.back[order - 1].find(rest >> np.uint64(16))
            weight = np.where(known[:, None], self.back[order - 1].values[at], 0)
            out[missing] = weight + self.log_prob(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean cross-entropy of each text by language, and its number of letters."""
        key, bounds, letters = grams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(np.diff(bounds))
        if len(some):
            total[some] = np.add.reduceat(self.log_prob(key), bounds[some], axis=0, dtype=np.float64)
        return -total / np.maximum(np.diff(bounds), 1)[:, None], letters


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each language's texts have each ORDER-gram: lang, gram, n."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for lang, (key, n) in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(key), pa.string()), pa.array(key.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

        for part in chunks(batches, "text"):
            langs = np.array(part.column("lang").to_pylist(), object)
            texts = part.column("text").to_pylist()
            for lang in set(langs):
                key, n = np.unique(grams([texts[i] for i in np.flatnonzero(langs == lang)])[0], return_counts=True)
                if lang in held:
                    both, where = np.unique(np.concatenate([held[lang][0], key]), return_inverse=True)
                    key, n = both, np.bincount(where, np.concatenate([held[lang][1], n])).astype(np.int64)
                held[lang] = (key, n)
            if sum(len(key) for key, _ in held.values()) > FLUSH:
                yield from out()
                held = {}
        yield from out()

    rows = docs.filter("lang is not null and text is not null").select("lang", "text")
    return rows.mapInArrow(add, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int = MAX_GRAMS) -> DataFrame:
    """The ``most`` frequent n-grams of each language at most; equally frequent ones stay or go together."""
    above = F.sum("kinds").over(Window.partitionBy("lang").orderBy(F.desc("n")))
    steps = counts.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("kinds")).withColumn("above", above)
    least = steps.filter(F.col("above") <= most).groupBy(F.col("lang").alias("of")).agg(F.min("n").alias("least"))
    return counts.join(least, (F.col("lang") == F.col("of")) & (F.col("n") >= F.col("least"))).select("lang", "gram", "n")


@dataclass
class ModelCounts:
    """What the models are made of: counts of the kept n-grams, discounts by order and language, size of the alphabet.

    ``grams`` has order, lang, gram, n, and of the characters after the same context their ``total`` and ``kinds``.
    """

    grams: pd.DataFrame
    cuts: dict[tuple[int, str], float]
    alphabet: int


def model_counts(counts: DataFrame, most: int = MAX_GRAMS) -> ModelCounts:
    """Counts for ``learn`` from all ORDER-grams: lang, gram, n.

    Discounts, contexts and lower orders are counted in Spark over all n-grams, however rare. ``most`` only bounds how many
    ORDER-grams of a language, with the shorter ones they end in, become part of the models that every executor holds;
    the others back off to shorter ones.
    """
    level, chosen, grams, once_twice = counts, frequent(counts, most), [], []
    for order in range(ORDER, 0, -1):
        context = F.shiftrightunsigned("gram", 16).alias("context")
        after = level.groupBy("lang", context).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        grams.append(chosen.select("lang", context, "gram", "n").join(after, ["lang", "context"])
                     .select(F.lit(order).alias("order"), "lang", "gram", "n", "total", "kinds"))
        once_twice.append(level.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
                          .select(F.lit(order).alias("order"), "*"))
        if order > 1:  # lower orders count the kinds of characters before an n-gram
            ending = F.col("gram").bitwiseAND((1 << 16 * (order - 1)) - 1).alias("gram")
            wanted = chosen.select("lang", ending).distinct()
            level = stored(level.groupBy("lang", ending).agg(F.count(F.lit(1)).alias("n")), "language-grams")
            chosen = stored(level.join(wanted, ["lang", "gram"], "left_semi"), "language-grams")
    cuts = {(r.order, r.lang): r.once / (r.once + 2 * r.twice) if r.once and r.twice else 0.5
            for r in reduce(DataFrame.unionByName, once_twice).collect()}
    return ModelCounts(reduce(DataFrame.unionByName, grams).toPandas(), cuts, level.select("gram").distinct().count() + 1)


def learn(counts: ModelCounts) -> LanguageModels:
    """Interpolated Kneser-Ney models of every language counted."""
    languages, alphabet = sorted(counts.grams["lang"].unique()), counts.alphabet
    probs: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(ORDER)]
    backs: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(ORDER)]
    parts = dict(list(counts.grams.groupby(["lang", "order"])))
    for lang in languages:
        below = (np.zeros(1, np.uint64), np.array([1 / alphabet]))
        for order in range(1, ORDER + 1):
            own, cut = parts[lang, order], counts.cuts[order, lang]
            key = own["gram"].to_numpy(np.int64).view(np.uint64)
            n, total, kinds = (own[c].to_numpy(np.float64) for c in ("n", "total", "kinds"))
            weight = cut * kinds / total
            lower = below[1][np.searchsorted(below[0], key & np.uint64((1 << 16 * (order - 1)) - 1))]
            p = (n - cut) / total + weight * lower
            by_key = np.argsort(key)
            below = (key[by_key], p[by_key])
            contexts, first = np.unique(key >> np.uint64(16), return_index=True)
            probs[order - 1].append((key, np.log(p)))
            backs[order - 1].append((contexts, np.log(weight[first])))

    floor = float(-np.log(alphabet))
    models = LanguageModels(languages, [], [], floor, np.full(len(languages), np.inf))
    for order in range(1, ORDER + 1):
        models.back.append(_joined(backs[order - 1], lambda key, lang: np.zeros(len(key))))
        models.seen.append(_joined(probs[order - 1], lambda key, lang, o=order: _backed_off(models, key, lang, o)))
    return models


def _joined(tables: list[tuple[np.ndarray, np.ndarray]], other) -> HashTable:
    """One table with a column for each language; ``other`` gives what a language lacks."""
    keys = np.unique(np.concatenate([k for k, _ in tables]))
    values = np.zeros((len(keys), len(tables)), np.float32)
    for lang, (key, value) in enumerate(tables):
        at = np.searchsorted(keys, key)
        values[at, lang] = value
        lacks = np.ones(len(keys), bool)
        lacks[at] = False
        values[lacks, lang] = other(keys[lacks], lang)
    return HashTable(keys, values)


def _backed_off(models: LanguageModels, key: np.ndarray, lang: int, order: int) -> np.ndarray:
    known, at = models.back[order - 1].find(key >> np.uint64(16))
    weight = np.where(known, models.back[order - 1].values[at, lang], 0)
    return weight + models.log_prob(key & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)[:, lang]


def entropies(docs: DataFrame, models: LanguageModels, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of documents, with ``entropy`` by language and the number of ``letters``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    rows = docs.select(*keep, F.col("text").alias("\x01text"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "\x01text", 1 << 20):
            entropy, letters = shared.value.cross_entropy(part.column("\x01text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array(list(entropy), pa.list_(pa.float64())), pa.array(letters, pa.int64())],
                [*keep, "entropy", "letters"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep)
    return rows.mapInArrow(add, f"{schema}, entropy array<double>, letters long")


def calibrate(models: LanguageModels, known: DataFrame) -> None:
    """Set rejection limits and the sharpness of scores from all texts of known language (lang, entropy, letters)."""
    steps = [2.0 ** i for i in range(-4, 5)]
    names = F.array(*map(F.lit, models.languages))
    size, best = F.sqrt("letters"), F.array_min("entropy")

    def loss(sharpness: float) -> Column:
        others = F.aggregate("entropy", F.lit(0.0), lambda total, e: total + F.exp((best - e) * size * sharpness))
        return F.sum((F.col("own") - best) * size * sharpness + F.log(others))

    rows = (known.filter("letters > 0").withColumn("own", F.get("entropy", F.array_position(names, F.col("lang")).cast("int") - 1))
            .filter("own is not null").groupBy("lang")
            .agg((F.percentile_approx("own", 1 - REJECTED_SHARE, QUANTILE_RANKS) + F.stddev_pop("own")).alias("limit"),
                 F.array(*map(loss, steps)).alias("loss")).collect())
    for row in rows:
        models.limits[models.languages.index(row["lang"])] = row["limit"]
    if rows:
        models.sharpness = steps[int(np.argmin(np.sum([row["loss"] for row in rows], axis=0)))]


def train(docs: DataFrame) -> LanguageModels | None:
    """Models from rows with doc_id, text and lang; a twentieth of them calibrates and isn't counted."""
    aside = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(20)) == 0, F.lit(False))
    counts = stored(count_grams(docs.filter(~aside)), "language-grams")
    if counts.isEmpty():
        return None
    models = learn(model_counts(counts))
    calibrate(models, entropies(docs.filter(aside & F.col("lang").isNotNull()), models, ["lang"]))
    return models


def identify(docs: DataFrame, models: LanguageModels | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of documents, with lang_pred, score (0 to 1) and rejected."""
    if models is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    names = F.array(*map(F.lit, models.languages))
    limits = F.array(*(F.lit(float(x)) for x in models.limits))
    best = F.array_min("entropy")
    at = F.array_position("entropy", best).cast("int")
    size = F.sqrt(F.col("letters")) * models.sharpness
    others = F.aggregate("entropy", F.lit(0.0), lambda total, e: total + F.exp((best - e) * size))
    known = F.col("letters") > 0
    return entropies(docs, models, keep).select(
        *keep, F.when(known, F.element_at(names, at)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, 1 / others).otherwise(0.0).alias("score"),
        F.when(known, best > F.element_at(limits, at)).otherwise(True).alias("rejected"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from models that never saw the held-out fold."""
    docs = read(spark, root, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False)))
    return identify(docs, train(docs.filter(~F.col("held_out"))), ["doc_id", "held_out"])
