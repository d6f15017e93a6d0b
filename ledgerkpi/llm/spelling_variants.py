"""Words that differ by one letter from a far more frequent one, and the form they are likely meant to be.

Two words are near if one inserted, deleted or replaced character turns one into the other. All near words are found
through the nodes of two tries, one of the words and one of the reversed words. A node of the first stands for a
beginning, one of the second for an ending, so a pair of numbers (beginning, ending) stands for a word
with a cut or a gap. Words that share a pair with a gap of one character on both sides differ in that character; if one has
a cut where the other has the gap, the gap's character is inserted. No pair is shared by more words than there are letters, plus one.

The tries are never built as trees. In the sorted list of words each word shares its first nodes with the word before it
and numbers the rest anew. Tasks number their stretch of the list; where a stretch begins, the nodes shared with the
stretch before are put in afterwards.

A word's form is its most frequent near word, if that occurs RATIO times as often. Following forms from word to word
ends at its root.

Odd input: null texts have no words; words of any length work, at a cost in line with their length. Repeated rows count
as often as they occur. Tables without rows give none, and columns other than the text aren't read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkpi.llm.tables import stored
from ledgerkpi.llm.text_arrays import LOWER, chunks

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 6, 5
RATIO = 5
HELD = 500_000  # different words that a task counts before it passes them on
ROOT = -1  # number of the node that all words share


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of LEAST_LENGTH letters or more that occur LEAST_COUNT times or more: word, n. A-Z are lower-cased."""
    run = re.compile(f"[{LETTERS}]{{{LEAST_LENGTH},}}")
    lower = LOWER.tobytes()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

        for part in chunks(batches, text):
            for value in part.column(text):
                held.update(run.findall((value.as_py() or "").encode().translate(lower).decode()))
            if len(held) > HELD:
                yield out()
                held.clear()
        yield out()

    return docs.select(text).mapInArrow(add, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _shared(a: str, b: str) -> int:
    """How many characters two words have in common from their beginning on."""
    return len(commonprefix((a, b)))


def _numbered(words: DataFrame, name: str) -> DataFrame:
    """Adds ``number``, ascending with ``key``, and ``nodes``: the trie nodes of all beginnings of ``key``.

    Keys must differ. nodes[i] stands for the first i characters.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        first = before = None
        next_node = number = task << 40
        nodes: list[int] = []
        for batch in batches:
            all_nodes, common = [], []
            for key in batch.column("key").to_pylist():
                first = key if first is None else first
                nodes = nodes[:_shared(before, key)] if before is not None else []
                fresh = len(key) - len(nodes)
                nodes = nodes + list(range(next_node, next_node + fresh))
                next_node += fresh
                before = key
                all_nodes.append(nodes)
                common.append(_shared(first, key))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(range(number, number + batch.num_rows), pa.int64()), pa.array([task] * batch.num_rows, pa.int64()),
                 pa.array(common, pa.int64()), pa.array(all_nodes, pa.list_(pa.int64()))],
                [*batch.schema.names, "number", "stretch", "common", "nodes"])
            number += batch.num_rows

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    rows = stored(words.orderBy("key").mapInArrow(add, f"{schema}, number long, stretch long, common long, nodes array<long>"), name)

    # One row for each stretch: its ends tell which nodes it shares with the stretch before.
    end = F.struct("key", "common", "nodes")
    ends = rows.groupBy("stretch").agg(F.min("key").alias("first"), F.max_by(end, "key").alias("last")).orderBy("stretch").collect()
    heads, last, nodes = [], "", []
    for row in ends:
        head = nodes[:_shared(last, row["first"])]
        heads.append((row["stretch"], head))
        last = row["last"]["key"]
        kept = min(row["last"]["common"], len(head))
        nodes = head[:kept] + row["last"]["nodes"][kept:]
    heads = words.sparkSession.createDataFrame(heads, "stretch long, head array<long>")
    kept = F.least(F.col("common"), F.size("head")).cast("int")
    whole = F.concat(F.array(F.lit(ROOT).cast("long")), F.slice("head", 1, kept), F.slice("nodes", kept + 1, F.size("nodes")))
    return rows.join(heads, "stretch").select(*words.columns, "number", whole.alias("nodes"))


def trie_nodes(words: DataFrame) -> DataFrame:
    """word, n, number (ascending in code-point order), and the nodes of all its beginnings and endings.

    endings[i] stands for what follows the first i characters.
    """
    forward = _numbered(words.select("word", "n", F.col("word").alias("key")), "beginnings")
    backward = _numbered(words.select("word", F.reverse("word").alias("key")), "endings")
    return (forward.select("word", "n", "number", F.col("nodes").alias("beginnings"))
            .join(backward.select("word", F.reverse("nodes").alias("endings")), "word"))


def node_pairs(nodes: DataFrame) -> DataFrame:
    """Every pair of nodes of each word: beginning, ending, number, n, and whether there is a gap and whether it is ``new``.

    Of equal characters in a row, only the first one's gap is new: taking out any of them gives the same word.
    """
    cut = F.arrays_zip(F.col("beginnings").alias("beginning"), F.col("endings").alias("ending"))
    cuts = nodes.select("number", "n", F.lit(False).alias("gap"), F.lit(False).alias("new"), F.inline(cut))
    length = F.length("word")
    letters = F.slice(F.split("word", ""), 1, length)
    new = F.zip_with(letters, F.concat(F.array(F.lit("")), F.slice(letters, 1, length - 1)), lambda a, b: a != b)
    gap = F.arrays_zip(new.alias("new"), F.slice("beginnings", 1, length).alias("beginning"), F.slice("endings", 2, length).alias("ending"))
    gaps = nodes.select("number", "n", F.lit(True).alias("gap"), F.inline(gap))
    columns = ["beginning", "ending", "number", "n", "gap", "new"]
    return cuts.select(columns).union(gaps.select(columns))


def near_words(nodes: DataFrame) -> DataFrame:
    """For each word with near ones: number, n_near, and ``best``, the most frequent of them (n, minus its number)."""
    members = F.collect_list(F.struct("number", "n", "gap", "new"))
    shared = node_pairs(nodes).groupBy("beginning", "ending").agg(members.alias("members")).filter(F.size("members") > 1)

    def near(one: Column, other: Column) -> Column:
        return (one["number"] != other["number"]) & ((one["gap"] & other["gap"]) | (one["gap"] != other["gap"]) & (one["new"] | other["new"]))

    one = F.col("one")
    found = (shared.select("members", F.explode("members").alias("one"))
             .select(one["number"].alias("number"), F.filter("members", lambda other: near(one, other)).alias("near"))
             .filter(F.size("near") > 0))
    best = F.array_max(F.transform("near", lambda x: F.struct(x["n"].alias("n"), (-x["number"]).alias("minus"))))
    return (found.select("number", F.size("near").alias("near"), best.alias("best"))
            .groupBy("number").agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def roots(forms: DataFrame) -> DataFrame:
    """Where words lead to: word and root, from rows with word and form. Every form must be more frequent than its word."""
    now = forms.select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps taken
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        now = ahead.select("word", "root")
        if ahead.filter("moved").isEmpty():
            return now


def variants(words: DataFrame) -> DataFrame:
    """Form and root of each word, from different words and their counts: word, form, root, n, n_near, form_n."""
    nodes = stored(trie_nodes(words), "word-nodes")
    near = stored(nodes.select("word", "n", "number").join(near_words(nodes), "number", "left"), "near-words")
    names = near.select((-F.col("number")).alias("minus"), F.col("word").alias("form"))
    forms = (near.filter(F.col("best.n") >= RATIO * F.col("n")).select("word", F.col("best.n").alias("form_n"), F.col("best.minus").alias("minus"))
             .join(names, "minus").select("word", "form", "form_n"))
    forms = stored(forms, "forms")
    return (near.join(forms, "word", "left").join(roots(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts with its form and root."""
    return variants(stored(count_words(docs), "word-counts"))
