"""Finding license texts: winnowed fingerprints pick candidates, banded alignment measures them.

Templates and documents are compared as sequences of words (runs of letters and digits, case ignored).
Of each WINDOW neighbouring GRAM-word hashes the smallest is a fingerprint, so that any
GRAM + WINDOW - 1 words in common share one. An inverted index of the templates' fingerprints
gives the places to look at. There a local alignment within BAND words of the diagonal finds which of the
template's words the document has, in order. What covers MIN_COVERAGE of a template is reported.

Where several templates match the same words, the one with the most matched words is reported, every
time it occurs; of equal ones, the shortest, which lacks the fewest words. Odd input: null and empty texts have no matches, and neither
has a table without rows; repeated rows repeat their matches; templates shorter than GRAM words can't be found and are refused.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerkpi.llm.license_texts import LICENSE_TEXTS
from ledgerkpi.llm.tables import read
from ledgerkpi.llm.text_arrays import HashTable, Texts, chunks, expand, hash_spans, mix

GRAM, WINDOW = 3, 3
BAND = 12
MIN_COVERAGE = 0.8
GAP_COST = 1

#: Bytes between words: ASCII but for letters and digits. Other letters are parts of words.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of a word sequence and their positions."""
    if len(words) < GRAM:
        return np.empty(0, np.uint64), np.empty(0, int)
    grams = words[:len(words) - GRAM + 1]
    for i in range(1, GRAM):
        grams = mix(grams) + words[i:len(words) - GRAM + 1 + i]
    grams = mix(grams)
    size = min(WINDOW, len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, size)
    at = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return grams[at], at


def align(wanted: np.ndarray, there: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Local alignment of a template with a document near the diagonal ``there[i + shift]``.

    Returns the number of equal words, and where they begin and end in the document. A match counts 1;
    a word too many, too few or different costs GAP_COST.
    """
    width = 2 * BAND + 1
    score = np.zeros((len(wanted) + 1, width + 1), int)  # the last column stays 0, beyond the band
    places = np.arange(len(wanted))[:, None] + shift - BAND + np.arange(width)
    inside = (places >= 0) & (places < len(there))
    equal = inside & (there[np.clip(places, 0, len(there) - 1)] == wanted[:, None])
    slope = GAP_COST * np.arange(width)
    for i in range(len(wanted)):
        row = np.maximum(score[i, :-1] + np.where(equal[i], 1, -GAP_COST), score[i, 1:] - GAP_COST)
        row = np.maximum(row, 0)
        score[i + 1, :-1] = np.maximum.accumulate(row + slope) - slope
    i, b = np.unravel_index(score[:, :-1].argmax(), (len(wanted) + 1, width))
    same, first, last = 0, 0, 0
    while i > 0 and score[i, b] > 0:
        if score[i, b] == score[i - 1, b] + (1 if equal[i - 1, b] else -GAP_COST):
            if equal[i - 1, b]:
                first = int(places[i - 1, b])
                last = last or first + 1
                same += 1
            i -= 1
        elif score[i, b] == score[i - 1, b + 1] - GAP_COST:
            i, b = i - 1, b + 1
        else:
            b -= 1
    return same, first, last


class Templates:
    """License wordings with an inverted index of their fingerprints."""

    def __init__(self, texts: Sequence[tuple[str, str]]) -> None:
        self.names = [name for name, _ in texts]
        found = Texts.of(pa.array([text for _, text in texts], pa.string()), lower=True)
        start, end = found.words(GAPS)
        bounds = np.searchsorted(start, found.bounds)
        hashes = hash_spans(found.data, start, end)
        self.words = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        if any(len(w) < GRAM for w in self.words):
            raise ValueError(f"a license text needs {GRAM} words or more")
        prints = [fingerprints(w) for w in self.words]
        key = np.concatenate([k for k, _ in prints])
        order = np.argsort(key, kind="stable")
        self.template = np.repeat(np.arange(len(prints)), [len(k) for k, _ in prints])[order]
        self.place = np.concatenate([p for _, p in prints])[order]
        keys, self.first, self.count = np.unique(key[order], return_index=True, return_counts=True)
        self.index = HashTable(keys, np.arange(len(keys)))

    def matches(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Matches in a document's words: first word, end, template, equal words."""
        key, place = fingerprints(words)
        known, at = self.index.find(key)
        if not known.any():
            return []
        row = self.index.values[at[known]]
        posting, owner = expand(self.first[row], self.count[row])
        shift = place[known][owner] - self.place[posting]
        found = []
        order = np.lexsort((shift, self.template[posting]))
        last, done, matched = (-1, 0), 0, False  # the alignment before: template and place; where its last match ended
        for template, s in zip(self.template[posting][order].tolist(), shift[order].tolist()):
            wanted = self.words[template]
            if last[0] != template:
                done, matched = 0, False
            elif s - last[1] <= BAND // 2 and not (matched and s >= done - len(wanted) // 2):
                continue  # the band of the alignment before holds this one
            near = max(s - BAND, done)  # a notice may follow itself
            if near >= len(words):
                continue
            same, a, b = align(wanted, words[near:s + len(wanted) + BAND + 1], s - near)
            matched = same >= MIN_COVERAGE * len(wanted)
            if matched:
                found.append((a + near, b + near, template, same))
                done = b + near
            last = (template, s)
        chosen: list[tuple[int, int, int, int]] = []
        for match in sorted(found, key=lambda m: (-m[3], len(self.words[m[2]]), m[1] - m[0], m)):
            if all(match[1] <= c[0] or match[0] >= c[1] for c in chosen):
                chosen.append(match)
        return sorted(chosen)


def find_licenses(docs: DataFrame, texts: Sequence[tuple[str, str]] = tuple(LICENSE_TEXTS)) -> DataFrame:
    """One row for each match: doc_id, license, coverage, and start and end in code points."""
    templates = Templates(texts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            whole = Texts.of(part.column("text"), lower=True)
            start, end = whole.words(GAPS)
            hashes, bounds = hash_spans(whole.data, start, end), np.searchsorted(start, whole.bounds)
            rows = []
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                for first, last, template, same in templates.matches(hashes[a:b]):
                    text = whole.data[whole.bounds[i]:end[a + last - 1]]
                    begins = np.cumsum((text & 0xC0) != 0x80)
                    at = int(start[a + first] - whole.bounds[i])
                    rows.append((i, templates.names[template], same / len(templates.words[template]),
                                 int(begins[at]) - 1, int(begins[-1])))
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                ["doc_id", "license", "coverage", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        add, f"doc_id {kind}, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every license text in every document."""
    return find_licenses(read(spark, root, "documents"))
