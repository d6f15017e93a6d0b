"""The Jaccard join and fuzzy lines against brute force, on made-up texts with many near copies."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from ledgerkpi.llm import fuzzy_lines, near_groups, shingle_join
from ledgerkpi.llm.text_arrays import Texts
from ledgerkpi.session import settings


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(900)}"
    return words


def family_texts(rng, families=40, size=8):
    out = []
    for _ in range(families):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice((3, 5, 6, 12, 30, 80, 200, 400)))]
        out += [" ".join(edited(rng, base, rng.randrange(0, 1 + len(base) // 30))) for _ in range(size)]
    return out


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups_of(n, links):
    root = list(range(n))
    for _ in range(n):
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            return root


def test_components_equal_brute_force(spark):
    texts = family_texts(random.Random(5)) + [None, "", " ", "One two", "one  TWO", "x " * 5000]
    sets = [shingle_set(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_copies(docs).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, groups_of(len(texts), links)))}
    kept = {r.doc_id for r in shingle_join.keep_one_each(docs).collect()}
    assert kept == {c for _, c in got.values()}
    assert shingle_join.near_copies(docs.limit(0)).count() == 0


def test_linked_sets_always_share_a_key():
    texts = family_texts(random.Random(6), families=120)
    value, count = shingle_join.shingles(Texts.of(pa.array(texts), lower=True))
    ends = np.concatenate(([0], np.cumsum(count)))
    sets = [set(value[a:b].tolist()) for a, b in zip(ends, ends[1:])]
    keys, owner = shingle_join.segment_keys(value, count)
    of = [set(keys[owner == i].tolist()) for i in range(len(texts))]
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(linked) > 500 and all(of[a] & of[b] for a, b in linked)


def test_linked_sets_share_a_key_across_size_bands_and_calls():
    value = np.random.default_rng(8).integers(0, 2**63, 3000).astype(np.uint64)
    for size in (shingle_join.band(number).high for number in range(2, 12)):
        small, large = (set(shingle_join.segment_keys(value[:n], np.array([n]))[0].tolist()) for n in (size, size + size // 100 + 1))
        assert small & large


def test_union_find_on_a_long_chain(spark):
    chain = list(range(60))
    random.Random(7).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(100, 101), (7, 7)], "a long, b long")
    got = {r.item: r.group for r in near_groups.components(links).collect()}
    assert got == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}


def test_near_equal_lines_are_kept_once(spark):
    line = "The committee will publish the minutes of every meeting within fourteen working days, without exception"
    docs = [(1, f"first text\n{line}."), (2, f"{line}!\n\nown words of the second"), (3, None), (4, "first text"), (5, "\n \n")]
    got = fuzzy_lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {(2, 0, 1, 1), (4, 0, 1, 0)}


def test_short_lines_that_differ_by_a_character_or_a_word_are_kept_once(spark):
    # Made-up lines; the second text of each pair has one small edit.
    pairs = [("The harbour office opens at nine on every weekday in summer.", "The harbour office opens at nine or every weekday in summer."),
             ("They bought an old boat and painted it green for the river.", "They bought and old boat and painted it green for the river."),
             ("Seven red apples lay on the table.", "Eleven grey stones lay in the garden.")]
    docs = [(2 * i + side, pair[side]) for i, pair in enumerate(pairs) for side in (0, 1)]
    got = fuzzy_lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {(1, 0, 0, 0), (3, 0, 2, 0)}


def test_unlike_lines_of_common_words_seldom_share_a_band():
    rng = random.Random(8)
    words = ["".join(rng.choice("etaoinsh") for _ in range(rng.randrange(2, 6))) for _ in range(150)]
    texts = Texts.of(pa.array([" ".join(rng.choices(words, k=60)) for _ in range(3000)]))
    _, _, start, end = fuzzy_lines.lines(texts)
    keys = fuzzy_lines.line_bands(texts.data, start, end)
    assert keys.size - len(np.unique(keys)) < 30


def test_packed_keys_take_the_same_space_in_any_number_of_parts():
    keys = np.random.default_rng(9).integers(0, 2**63, 5000).astype(np.uint64)
    for parts in (1, 12, 300):
        rows = near_groups.pack(keys, np.arange(5000) // 10, np.arange(500), parts).to_pylist()
        assert sum(len(r["items"]) + len(r["keys"]) for r in rows) == 12 * 5000


def test_items_of_different_groups_are_compared_once_across_blocks_and_batches(spark):
    rng = np.random.default_rng(10)
    fields = {i: rng.integers(0, 256, 8, np.uint8) & rng.integers(0, 2, 8, np.uint8) * 255 for i in range(60)}
    keys = {k: sorted(rng.choice(60, n, replace=False).tolist()) for k, n in enumerate((4, 5, 40, 4, 25))}
    labelled = spark.createDataFrame([(k, i, i % 7, 1 + k % 3) for k, v in keys.items() for i in v], "key long, item long, group long, blocks long")
    sketches = spark.createDataFrame([(i, 100, bytearray(f.tobytes())) for i, f in fields.items()], "item long, size long, sketch binary")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        got = sorted(tuple(r) for r in near_groups._across(labelled, sketches, lambda a, b: (a + b) // 9).collect())
    assert got == sorted({(a, b) for v in keys.values() for a, b in combinations(v, 2)
                          if a % 7 != b % 7 and np.bitwise_count(fields[a] ^ fields[b]).sum() <= 22})
