"""Mixing sources to target weights by a tree of budgets.

A token budget runs down a tree of groups (such as domain, language, source). Each group gets its
weight's share of its parent's budget. What a group can't use, even when its documents are repeated
for ``epochs``, goes to its siblings by their weights; only what no sibling can use goes back up to
the parent's siblings. Each leaf then fills its budget: whole epochs of its documents, then the first
documents of one more epoch in an order drawn from the seed, as many as fit.

One row for each leaf reaches the driver. Leaves are filled by a cut in the hash order: sums over
BUCKETS slices of the order find the slice in which the budget ends, and only this slice's
documents are added up one by one. A leaf with a third of all documents is no special case.

Odd input: null group names are names like others; null and empty texts have no tokens and count as
fitting; rows with equal ids are taken or left together; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkpi.llm.tables import free_name, read, stored

BUCKETS_LOG2 = 12
Path = tuple[str | None, ...]


def fill(budget: float, room: Sequence[float], weights: Sequence[float]) -> list[float]:
    """Split a budget by weight among children with limited room; leftovers go to those with room."""
    got = [0.0] * len(room)
    open_ = [i for i, w in enumerate(weights) if w > 0 and room[i] > 0]
    left = budget
    while open_ and left > 1e-9:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if room[i] <= left * weights[i] / total]
        if not full:
            for i in open_:
                got[i] = left * weights[i] / total
            break
        for i in full:
            got[i] = room[i]
        left -= sum(room[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return got


def budgets(tokens: Mapping[Path, int], weights: Mapping[Path, float], budget: float, epochs: int) -> dict[Path, float]:
    """Each leaf's budget. ``weights`` has the weights of nodes by path from the root; others weigh 1."""
    room: dict[Path, float] = defaultdict(float)
    below: dict[Path, set[Path]] = defaultdict(set)
    for leaf, n in tokens.items():
        usable = float(n * epochs)
        for depth in range(len(leaf), 0, -1):
            node = leaf[:depth]
            room[node] += usable
            below[leaf[:depth - 1]].add(node)
            if weights.get(node, 1.0) <= 0:  # nothing below this node serves those above it
                usable = 0.0
        room[()] += usable

    out: dict[Path, float] = {}

    def share(path: Path, amount: float) -> None:
        children = sorted(below.get(path, ()), key=lambda p: (p[-1] is None, p[-1] or ""))
        if not children:
            out[path] = amount
            return
        for child, part in zip(children, fill(amount, [room[c] for c in children], [weights.get(c, 1.0) for c in children])):
            share(child, part)

    if tokens:
        share((), min(budget, room[()]))
    return out


def _leaf(levels: Mapping[str, Column]) -> Column:
    return F.to_json(F.array(*(c.cast("string") for c in levels.values())))


def word_count(text: str = "text") -> Column:
    """Number of words between white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plan(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[Path, float], share: float,
         epochs: int = 1, seed: int = 0, tokens: Column | None = None, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """How far each leaf's documents are taken, and the table of documents it was made from.

    ``levels`` names the tree's levels and gives their columns, ``share`` is the budget as a share of
    all tokens. The plan has a row for each leaf: leaf, whole (epochs taken whole), cut (the last
    hash taken of the next epoch; null: none).
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col(key).alias("id"), _leaf(levels).alias("leaf"),
                              *(c.cast("string").alias(f"level{i}") for i, c in enumerate(levels.values())),
                              (word_count() if tokens is None else tokens).alias("tokens")), "mixture-rows")
    names = [f"level{i}" for i in range(len(levels))]
    leaves = rows.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens")).collect()
    sizes = {tuple(r[n] for n in names): r["tokens"] for r in leaves}
    want = budgets(sizes, weights, share * sum(sizes.values()), epochs)
    targets = []
    for r in leaves:
        amount, size = round(want[tuple(r[n] for n in names)]), r["tokens"]
        whole = amount // size if size else int(amount >= 0)
        targets.append((r["leaf"], whole, amount - whole * size, amount))
    target = spark.createDataFrame(targets, "leaf string, whole long, rest long, budget long")

    placed = (rows.join(F.broadcast(target) if len(targets) < 10_000 else target, "leaf").filter("rest > 0")
              .select("leaf", "rest", "tokens", order(F.col("id"), F.col("whole"), seed).alias("spot"))
              .withColumn("slice", F.shiftright("spot", 64 - BUCKETS_LOG2)))
    slices = placed.groupBy("leaf", "rest", "slice").agg(F.sum("tokens").alias("tokens"), F.max("spot").alias("last"))
    so_far = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("slice"))
    slices = stored(slices.withColumn("end", so_far), "mixture-slices")
    edge = slices.filter("end > rest and end - tokens <= rest").select("leaf", "slice", (F.col("end") - F.col("tokens")).alias("before"))
    one_by_one = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("spot").rangeBetween(Window.unboundedPreceding, 0))
    within = (placed.join(edge, ["leaf", "slice"]).withColumn("end", F.col("before") + one_by_one)
              .filter("end <= rest").select("leaf", F.col("spot").alias("last")))
    cuts = slices.filter("end <= rest").select("leaf", "last").union(within).groupBy("leaf").agg(F.max("last").alias("cut"))
    return stored(target.join(cuts, "leaf", "left"), "mixture-plan"), rows


def order(key: Column, epoch: Column, seed: int) -> Column:
    """Where a document stands in an epoch: documents are taken by ascending hash."""
    return F.xxhash64(key, epoch, F.lit(seed))


def copies(key: Column, whole: Column, cut: Column, seed: int) -> Column:
    """How often the plan takes a document."""
    return whole + F.coalesce((order(key, whole, seed) <= cut).cast("long"), F.lit(0))


def take(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[Path, float], share: float, seed: int = 0) -> DataFrame:
    """The documents of a mixture without repetition, with their columns as they are."""
    cuts, _ = plan(docs, levels, weights, share, 1, seed)
    leaf, whole, cut = (free_name(docs, n) for n in ("mixture_leaf", "mixture_whole", "mixture_cut"))
    cuts = cuts.select(F.col("leaf").alias(leaf), F.col("whole").alias(whole), F.col("cut").alias(cut))
    return (docs.withColumn(leaf, _leaf(levels)).join(cuts, leaf)
            .filter(copies(F.col("doc_id"), F.col(whole), F.col(cut), seed) > 0).select(*docs.columns))


def corpus_levels() -> dict[str, Column]:
    """Domain, language and source. Sources have no given domain; a hash of the name deals them to four."""
    return {"domain": F.concat(F.lit("domain"), (F.crc32("source") % 4).cast("string")),
            "lang": F.col("lang"), "source": F.col("source")}


#: Weights of languages within every domain.
LANGUAGES = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}
DOMAINS = ("domain0", "domain1", "domain2", "domain3")
WEIGHTS: dict[Path, float] = {(d, lang): w for d in DOMAINS for lang, w in LANGUAGES.items()}
SHARE = 0.8
EPOCHS = 3


def mixture(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Every document that the mixture takes, and how often."""
    cuts, rows = plan(read(spark, root, "documents"), corpus_levels(), WEIGHTS, SHARE, EPOCHS, seed)
    return (rows.join(cuts, "leaf")
            .select(F.col("id").alias("doc_id"), F.col("level0").alias("domain"), F.col("level1").alias("lang"),
                    F.col("level2").alias("source"), "tokens",
                    copies(F.col("id"), F.col("whole"), F.col("cut"), seed).alias("copies"))
            .filter("copies > 0"))
