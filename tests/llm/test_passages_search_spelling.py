"""Repeated passages, item search and spelling variants against plain, slow versions on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerkpi.llm import item_search, repeated_passages, spelling_variants

UPPER = str.maketrans(item_search.UPPER, item_search.LOWER)


def made_up_texts():
    """Texts that share passages, with odd ones among them; ids are not in order."""
    rng = random.Random(5)
    word = lambda: rng.choice(["Été", "naïve", "x-1", "a_b", "The", "the", "of"]) if rng.random() < 0.2 else f"w{rng.randrange(900)}"
    text = lambda n: [word() for _ in range(n)]
    shared = [text(n) for n in (13, 14, 40, 200)]
    docs = []
    for i in range(120):
        words = text(rng.randrange(60))
        for passage in rng.sample(shared, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        docs.append((7 * i % 121, rng.choice([" ", "\n", " \t"]).join(words)))
    return docs + [(500, None), (501, ""), (502, " \n"), (503, "same " * 40), (504, "same " * 40), (505, " ".join(shared[0][:12])),
                   (506, " no break " * 20), (507, "\U0001F600 " * 30)]


def plain_remainders(docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in docs}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at:at + 13]), i)
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < i for k in range(13)}
        out[i] = (len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone))
    return out


@pytest.mark.parametrize("partitions", [1, 5])
def test_later_documents_lose_repeated_passages(spark, partitions):
    docs = made_up_texts()
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(partitions)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.without_repeats(rows).collect()}
    assert got == plain_remainders(docs)


def test_documents_of_equal_or_no_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in repeated_passages.without_repeats(docs).collect())
    assert got == [("1", 0), ("1", 0), ("2", 20), ("None", 20)]


def plain_search(docs, items):
    terms = {i: Counter(re.findall(item_search.TERM, (text or "").translate(UPPER))) for i, text in docs}
    terms = {i: t for i, t in terms.items() if t}
    count, total = len(terms), sum(t.total() for t in terms.values())
    frequency = Counter(t for own in terms.values() for t in own)
    out = set()
    for item, text in items:
        scores = []
        for i, own in terms.items():
            length = 50 + 50 * own.total() * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * length))
                        for t in set(re.findall(item_search.TERM, (text or "").translate(UPPER))) & own.keys())
            if score:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:item_search.TOP])}
    return out


@pytest.mark.parametrize("group_terms", [item_search.GROUP_TERMS, 20])
def test_search_equals_scoring_every_document(spark, monkeypatch, group_terms):
    monkeypatch.setattr(item_search, "GROUP_TERMS", group_terms)
    docs = made_up_texts()
    items = [(i, text) for i, text in docs[:12]] + [(900, "w1 w2 unheard"), (901, None), (902, "?!"), (903, "ÉTÉ été Été THE"), (904, "same")]
    got = item_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == plain_search(docs, items)


def plain_variants(counts):
    letters = sorted(set("".join(counts)))
    forms, near = {}, {}
    for word in counts:
        others = {word[:i] + word[i + 1:] for i in range(len(word))}
        others |= {word[:i] + c + word[i + k:] for k in (0, 1) for i in range(len(word) + 1) for c in letters}
        found = [w for w in others - {word} if w in counts]
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        near[word], forms[word] = len(found), best if best and counts[best] >= 5 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, counts[word], near[word], counts.get(forms[word])))
    return out


def test_variants_equal_trying_every_edit(spark):
    rng = random.Random(6)
    words = {"aaaaaa", "aaaaaaa", "aaaabaa", "aaabaa", "baaaaaa", "éaaaaa", "x" * 3000, "x" * 3001, "x" * 2999 + "y"}
    words |= {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 9))) for _ in range(300)}
    counts = {w: 5 ** rng.randrange(1, 7) for w in sorted(words)}
    got = spelling_variants.variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(7))
    short = {w: n for w, n in counts.items() if len(w) < 20}
    rows = {tuple(r) for r in got.collect()}
    assert {r for r in rows if len(r[0]) < 20} == plain_variants(short)
    assert {(len(r[0]), r[4]) for r in rows if len(r[0]) >= 20} == {(3000, 1), (3000, 2), (3001, 1)}


def test_words_are_counted_over_whole_texts(spark):
    docs = [(1, "Seldom sèldom SELDOM, seldom2seldom short"), (2, "seldom " * 7), (3, None), (4, ""), (4, "İstanbul " * 6)]
    got = spelling_variants.count_words(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {("seldom", 11), ("stanbul", 6)}
