"""The documents that match each search item best, found by scanning the texts for the items' terms.

There is no index of the documents. All terms of the items go into one Aho-Corasick automaton, each between
two blanks, so that it matches whole terms only. One scan of a text, with everything but terms blanked out, gives
how often it has each term; those counts are stored. The second step scores them: each term leads to the items that
have it, and every task keeps the best TOP documents of each item, so few rows are shuffled.

A term is a run of letters and digits; all characters beyond ASCII count as letters. A-Z are lower-cased. Scores
are BM25 with K1 = 1 and B = 0.5 in whole numbers, so they don't depend on the order of the sum.

Items are searched for in groups of about GROUP_TERMS terms, which bounds what is sent to every task. A large set of
items takes more scans, not more memory.

Odd input: texts that are null or have no term match nothing and don't count as documents. Items of equal id
are one item with the terms of all; items without terms have no rows. A null doc_id comes last among equal
scores. Tables without rows give none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkpi.llm.tables import read, stored
from ledgerkpi.llm.text_arrays import chunks, expand

TOP = 50
GROUP_TERMS = 500_000
MAX_SCORES = 4_000_000  # scores of documents for items worked out together
LAST_ID = 2**63 - 1

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: UTF-8 bytes with A-Z in lower case and a blank for each ASCII character that is neither letter nor digit.
BLANKED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def item_terms(items: DataFrame) -> DataFrame:
    """item_id and the distinct terms of each item."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    return items.select("item_id", F.explode(found).alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds whole terms, and gives their numbers."""
    out = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        out.add_word(f" {term} ", number)
    out.make_automaton()
    return out


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """For each document with a term: its number of terms, and which of ``terms`` it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton(terms))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            size, term, times = [], [], []
            for text in part.column("text"):
                blanked = (text.as_py() or "").encode().translate(BLANKED)
                size.append(len(blanked.split()))
                found = Counter(map(itemgetter(1), shared.value.iter(f" {blanked.decode()} "))) if size[-1] else {}
                term.append(list(found))
                times.append(list(found.values()))
            some = pa.array([n > 0 for n in size])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array(size, pa.int64()), pa.array(term, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc", "size", "term", "times"]).filter(some)

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), "text")
    return rows.mapInArrow(add, "doc long, size long, term array<int>, times array<int>")


def document_frequency(counts: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("term").flatten().to_numpy(), minlength=terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    out = np.zeros(terms, np.int64)
    for row in counts.select("term").mapInArrow(add, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


class BestDocuments:
    """The best TOP documents of each item among those seen so far."""

    def __init__(self, items: int) -> None:
        self.least = np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, doc: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        self.item = np.append(self.item, item)
        self.doc = np.append(self.doc, doc[row])
        self.score = np.append(self.score, scores[row, item])
        order = np.lexsort((self.doc, -self.score, self.item))
        item = self.item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[rank < TOP]
        self.item, self.doc, self.score = self.item[order], self.doc[order], self.score[order]
        full = rank[rank < TOP] == TOP - 1
        self.least[self.item[full]] = self.score[full]


def best_documents(counts: DataFrame, weight: np.ndarray, item_terms: list[np.ndarray], documents: int, total: int) -> DataFrame:
    """The best documents of each item in each task: item (its number), doc, score."""
    term = np.concatenate(item_terms)
    order = np.argsort(term, kind="stable")
    item = np.repeat(np.arange(len(item_terms)), [len(t) for t in item_terms])[order]
    first = np.searchsorted(term[order], np.arange(len(weight) + 1))
    shared = counts.sparkSession.sparkContext.broadcast((weight, item, first))
    items = len(item_terms)
    rows_at_once = max(1, MAX_SCORES // items)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, item, first = shared.value
        best = BestDocuments(items)
        for batch in batches:
            for a in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(a, rows_at_once)
                doc, size = part.column("doc").to_numpy(), part.column("size").to_numpy()
                found = part.column("term").value_lengths().to_numpy()
                term, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("term", "times"))
                row = np.repeat(np.arange(len(doc)), found)
                length = 50 + 50 * size * documents // total
                worth = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[row]))
                at, owner = expand(first[term], first[term + 1] - first[term])
                scores = np.zeros(len(doc) * items, np.int64)
                np.add.at(scores, row[owner] * items + item[at], worth[owner])
                best.add(doc, scores.reshape(len(doc), items))
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.score)], ["item", "doc", "score"])

    return counts.mapInArrow(add, "item long, doc long, score long")


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The TOP best documents of each item: item_id, rank (from 1), doc_id, score."""
    spark = docs.sparkSession
    terms = stored(item_terms(items), "item-terms")
    groups = -(-(terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // GROUP_TERMS)
    id_type = items.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for group in range(groups):
        rows = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        vocabulary = sorted({t for row in rows for t in row["terms"]})
        number = {t: i for i, t in enumerate(vocabulary)}
        counts = stored(count_terms(docs, vocabulary), "term-counts")
        documents, total = counts.agg(F.count(F.lit(1)), F.sum("size")).first()
        if not documents:
            continue
        weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * df + 1)))
                           for df in document_frequency(counts, len(vocabulary)).tolist()], np.int64)
        best = best_documents(counts, weight, [np.array([number[t] for t in row["terms"]]) for row in rows], documents, total)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc")).alias("rank")
        best = best.select("item", rank, "doc", "score").filter(F.col("rank") <= TOP)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"item long, item_id {id_type}")
        doc_id = F.when(F.col("doc") < LAST_ID, F.col("doc")).alias("doc_id")
        out = out.union(best.join(names, "item").select("item_id", "rank", doc_id, "score"))
    return out


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))
