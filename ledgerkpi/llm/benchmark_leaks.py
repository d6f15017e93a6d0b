"""Finding benchmark items in training texts: BM25 retrieval with block maxima, then a word check.

Here the roles of a search are turned round. The benchmark's items are the indexed collection and every
passage of every training text is a query. Scores are divided by the score of an item for itself,
so that a passage with all words of an item scores 1, whatever the item's length.

Retrieval is exact for all items of MIN_SCORE or more, yet most are never scored, as in block-max
WAND. An item's rarest words, up to ESSENTIAL of its weight, are its essential postings. Items lie in
blocks, and what a passage's words can give any item of a block at most is bounded by the block's
largest essential postings and the largest rest. Only blocks that can reach MIN_SCORE are scored.

What is found must then hold the item's question and after it the answer, word by word and about as close together as
the item has them. An item's last sentence counts as its answer, unless the items have an ``answer`` column. Items of fewer
than MIN_WORDS words have too few for a score; they are looked for as they are, word after word.

Passages overlap by more than the longest item, so no item falls between two. Items are indexed in groups of about
GROUP_WORDS words, which bounds what is sent to every task; a larger benchmark takes more passes over the texts. Case is
ignored for A-Z.

Odd input: null and empty texts hold nothing, and items without words are in no text; equal items and repeated rows are
each reported. Texts of any length are searched whole. Tables without rows give none; other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerkpi.llm.tables import read
from ledgerkpi.llm.text_arrays import HashTable, Texts, chunks, distinct, expand, hash_spans, mix

K1, B = 1.2, 0.75
MIN_WORDS = 8
MIN_SCORE = 0.75
ESSENTIAL = 0.6
BLOCK = 8  # items
QUESTION_SHARE, ANSWER_SHARE = 0.8, 0.6
SLACK = 0.25  # words that may lie between those of an item, as a share of its length
GROUP_WORDS = 1_000_000


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the last sentence or line is the answer."""
    cuts = [m.end() for m in re.finditer(r"[.!?]\s+|\n", text.rstrip())]
    return (text[:cuts[-1]], text[cuts[-1]:]) if cuts else (text, "")


class ItemIndex:
    """Inverted index of benchmark items, with essential postings and block maxima."""

    def __init__(self, items: list[tuple[object, str, str]]) -> None:
        """``items`` has id, question and answer of each."""
        words = [(i, self.words(q), self.words(a)) for i, q, a in items]
        self.items = [w for w in words if len(w[1]) + len(w[2]) >= MIN_WORDS]
        self.ids = [w[0] for w in self.items]
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words and hash of them all
        for i, question, answer in words:
            whole = np.concatenate([question, answer])
            if 0 < len(whole) < MIN_WORDS:
                self.short.setdefault(len(whole), {}).setdefault(int(_sequences(whole, len(whole))[0]), []).append(len(self.ids))
                self.ids.append(i)
        self.longest = max((len(q) + len(a) for _, q, a in self.items), default=MIN_WORDS)
        terms: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        for _, q, a in self.items:
            term, n = np.unique(np.concatenate([q, a]), return_counts=True)
            terms.append(term)
            counts.append(n)
        size = np.array([c.sum() for c in counts], float)
        self.vocabulary, frequency = np.unique(np.concatenate([*terms, np.empty(0, np.uint64)]), return_counts=True)
        idf = np.log(1 + (len(self.items) - frequency + 0.5) / (frequency + 0.5))
        postings = []
        self.rest = np.zeros(-(-len(self.items) // BLOCK))
        for i, (term, n) in enumerate(zip(terms, counts)):
            at = np.searchsorted(self.vocabulary, term)
            weight = idf[at] * n * (K1 + 1) / (n + K1 * (1 - B + B * size[i] / size.mean()))
            weight /= weight.sum()
            rarest = np.argsort(-idf[at], kind="stable")
            essential = np.zeros(len(at), bool)
            essential[rarest[:int(np.searchsorted(np.cumsum(weight[rarest]), ESSENTIAL)) + 1]] = True
            self.rest[i // BLOCK] = max(self.rest[i // BLOCK], weight[~essential].sum())
            postings.append((at, np.full(len(at), i), weight, essential))
        term, item, weight, essential = (np.concatenate(x) for x in zip(*postings)) if postings else [np.empty(0, int)] * 4
        by_term = np.lexsort((item, term))
        self.item, self.weight = item[by_term], weight[by_term]
        self.first = np.searchsorted(term[by_term], np.arange(len(self.vocabulary) + 1))

        essential = essential.astype(bool)
        cell = term[essential] * len(self.rest) + item[essential] // BLOCK
        cells, where = np.unique(cell, return_inverse=True)
        self.block_weight = np.zeros(len(cells))
        np.maximum.at(self.block_weight, where, weight[essential])
        self.block = cells % max(len(self.rest), 1)
        self.block_first = np.searchsorted(cells // max(len(self.rest), 1), np.arange(len(self.vocabulary) + 1))
        self.table = HashTable(self.vocabulary, np.arange(len(self.vocabulary)))

    @staticmethod
    def words(text: str) -> np.ndarray:
        texts = Texts.of(pa.array([text]), lower=True)
        return hash_spans(texts.data, *texts.words())

    def search(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages and items with a score of MIN_SCORE or more, from distinct pairs of passage and term."""
        at, owner = expand(self.block_first[term], self.block_first[term + 1] - self.block_first[term])
        blocks = len(self.rest)
        cells, where = np.unique(passage[owner] * blocks + self.block[at], return_inverse=True)
        bound = np.bincount(where, self.block_weight[at], len(cells)) + self.rest[cells % blocks]
        cells = cells[bound >= MIN_SCORE - 1e-9]
        live = np.isin(passage, cells // blocks)
        passage, term = passage[live], term[live]
        at, owner = expand(self.first[term], self.first[term + 1] - self.first[term])
        open_ = np.isin(passage[owner] * blocks + self.item[at] // BLOCK, cells)
        pairs, where = np.unique(passage[owner][open_] * len(self.items) + self.item[at][open_], return_inverse=True)
        score = np.bincount(where, self.weight[at][open_], len(pairs))
        good = score >= MIN_SCORE - 1e-9
        return pairs[good] // len(self.items), pairs[good] % len(self.items), score[good]

    def leaks(self, texts: Texts) -> list[tuple[int, int, float, float, float]]:
        """Text, item, score and the shares of question and answer found, for each leaked item."""
        start, end = texts.words()
        if not len(start):
            return []
        hashes = hash_spans(texts.data, start, end)
        bounds = np.searchsorted(start, texts.bounds)
        exact = self._exact(hashes, bounds)
        if not self.items:
            return sorted(exact)
        size = np.diff(bounds)
        known, at = self.table.find(hashes)
        word = np.flatnonzero(known)
        text = np.searchsorted(bounds, word, "right") - 1
        # Passages are 2 * longest words long and start every ``longest`` words.
        steps = np.maximum(-(-size // self.longest), 1)
        first = np.cumsum(steps) - steps
        later = first[text] + (word - bounds[text]) // self.longest
        earlier = np.maximum(later - 1, first[text])
        term = self.table.values[at[word]]
        keys = distinct(np.concatenate([later, earlier]) * len(self.vocabulary) + np.tile(term, 2))
        best: dict[tuple[int, int], tuple[int, int, float, float, float]] = {}
        for passage, item, score in zip(*self.search(keys // len(self.vocabulary), keys % len(self.vocabulary))):
            owner = int(np.searchsorted(first, passage, "right")) - 1
            begin = bounds[owner] + (passage - first[owner]) * self.longest
            there = hashes[begin:min(begin + 2 * self.longest, bounds[owner + 1])].tolist()
            _, question, answer = self.items[item]
            shares = _found(there, question, answer)
            if shares[0] >= QUESTION_SHARE and shares[1] >= ANSWER_SHARE:
                row = (owner, int(item), float(score), *shares)
                best[owner, int(item)] = max(row, best.get((owner, int(item)), row))
        return sorted([*best.values(), *exact])

    def _exact(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, float, float, float]]:
        """Texts with a short item, word after word."""
        found = set()
        for size, items in self.short.items():
            key = _sequences(hashes, size)
            for at in np.flatnonzero(np.isin(key, np.array([*items], np.uint64))).tolist():
                text = int(np.searchsorted(bounds, at, "right")) - 1
                if at + size <= bounds[text + 1]:
                    found |= {(text, item, 1.0, 1.0, 1.0) for item in items[int(key[at])]}
        return found


def _sequences(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` neighbouring words."""
    count = max(len(words) - size + 1, 0)
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = mix(out + words[i:i + count])
    return out


def _found(there: list[int], question: np.ndarray, answer: np.ndarray) -> tuple[float, float]:
    """Shares of the words of question and answer that a passage holds in order and close together; 1 if there are none.

    The longest run of equal words tells where the item would lie.
    """
    wanted = [*question.tolist(), *answer.tolist()]
    run = SequenceMatcher(None, there, wanted, autojunk=False).find_longest_match()
    slack = int(SLACK * len(wanted)) + 2
    there = there[max(run.a - run.b - slack, 0):run.a - run.b + len(wanted) + slack]
    blocks = SequenceMatcher(None, there, wanted, autojunk=False).get_matching_blocks()
    of_question = sum(max(min(b.b + b.size, len(question)) - b.b, 0) for b in blocks)
    of_answer = sum(b.size for b in blocks) - of_question
    return of_question / len(question) if len(question) else 1.0, of_answer / len(answer) if len(answer) else 1.0


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes that hold the items of a benchmark table with item_id, text and perhaps answer."""
    rows = items.filter("text is not null")
    groups = -(-(rows.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0) // GROUP_WORDS)
    for group in range(groups):
        part = rows.filter(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).collect()
        split = [(r["text"], r["answer"] or "") if "answer" in items.columns else split_item(r["text"]) for r in part]
        yield ItemIndex([(r["item_id"], *parts) for r, parts in zip(part, split)])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and item found in it: doc_id, item_id, score, question and answer share."""
    item_type = items.schema["item_id"].dataType
    item_arrow = to_arrow_type(item_type)
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type.simpleString()}, "
              "score double, question_share double, answer_share double")

    def with_index(items: ItemIndex) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(items)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in chunks(batches, "text"):
                found = index.value.leaks(Texts.of(part.column("text"), lower=True))
                text, item, *shares = zip(*found) if found else ((), (), (), (), ())
                ids = part.column("doc_id").take(pa.array(text, pa.int64()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "item_id": pa.array([index.value.ids[i] for i in item]).cast(item_arrow),
                    **{n: pa.array(s, pa.float64()) for n, s in zip(("score", "question_share", "answer_share"), shares)}})

        return docs.select("doc_id", "text").mapInArrow(add, schema)

    return reduce(DataFrame.union, map(with_index, item_indexes(items)), docs.sparkSession.createDataFrame([], schema))


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they are."""
    def with_index(docs: DataFrame, items: ItemIndex) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in chunks(batches, "text"):
                keep = np.ones(part.num_rows, bool)
                keep[[row[0] for row in index.value.leaks(Texts.of(part.column("text"), lower=True))]] = False
                yield part.filter(pa.array(keep))

        return docs.mapInArrow(clean, docs.schema)

    return reduce(with_index, item_indexes(items), docs)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
