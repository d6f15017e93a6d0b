"""Secrets, licenses, benchmark items, mixtures and shards on small made-up rows. No secret here is real."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerkpi.llm import benchmark_leaks, license_scan, mixture, secret_scan, shard_ring

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def brute_spans(text):
    out = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(out))


def test_pattern_spans_equal_brute_force(spark):
    rng = random.Random(8)
    bits = ["token", "=", "secret", ": ", "é", "'", "API_key", "AKIA", "ABCDEFGH1234", "0a" * 17, "x1", " ", "password", "abcdefgh", "\n"]
    texts = [None, "", "token = token = abcdefghij"] + ["".join(rng.choices(bits, k=rng.randrange(14))) for _ in range(300)]
    rows = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r.spans for r in rows.select("doc_id", secret_scan.listed(F.col("secrets")).alias("spans")).collect()}
    assert got == {i: brute_spans(t or "") for i, t in enumerate(texts)}


def test_random_strings_are_told_from_names(spark):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    noise = lambda: "".join(rng.choices(letters, k=30))
    name = lambda: "_".join(rng.choices(["customer", "order", "number", "table", "default", "value", "service"], k=4))
    samples = spark.createDataFrame([(noise(), True) for _ in range(300)] + [(name(), False) for _ in range(300)], "value string, secret boolean")
    model = secret_scan.markov_ratio(samples)
    texts = [f"key {noise()} end" for _ in range(20)] + [f"call {name()} now" for _ in range(20)]
    rows = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), model)
    assert {r.id for r in rows.filter("size(secrets) > 0").collect()} == set(range(20))


def test_license_spans_survive_edits(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    docs = [(1, f"é {gpl} More."), (2, "this work is LICENSED under the new GNU general public license version 3"), (3, None),
            (4, "a license to fish"), (5, gpl + " and " + gpl)]
    got = license_scan.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "GPL-3.0"), (2, "GPL-3.0"), (5, "GPL-3.0"), (5, "GPL-3.0")]
    assert docs[0][1][got[0].start:got[0].end] == gpl[:-1]
    with pytest.raises(ValueError):
        license_scan.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), [("X", "too short")])


def plain_license(text):
    """The license with the most words in common by a full alignment with each template, without index or band."""
    def split(t):
        return re.findall("[a-z0-9]+", t.lower())

    there, found = split(text), []
    for name, template in license_scan.LICENSE_TEXTS:
        wanted, best = split(template), (0, 0)
        above = [(0, 0)] * (len(there) + 1)
        for w in wanted:
            row = [(0, 0)]
            for j, t in enumerate(there):
                score, same = above[j]
                here = (score + 1, same + 1) if w == t else (score - 1, same)
                here = max(here, (above[j + 1][0] - 1, above[j + 1][1]), (row[j][0] - 1, row[j][1]))
                row.append(here if here[0] > 0 else (0, 0))
            above, best = row, max(best, *row)
        if best[1] >= 0.8 * len(wanted):
            found.append((-best[1], len(wanted), name))
    return min(found)[2] if found else None


def test_edited_notices_get_the_license_of_a_full_alignment(spark):
    rng = random.Random(12)
    texts = []
    for _, template in rng.sample(license_scan.LICENSE_TEXTS, 25):
        words = template.split()
        for _ in range(len(words) // 12):
            words[rng.randrange(len(words))] = rng.choice(["", "new", "the old"])
        texts.append("Words that stand before. " + " ".join(words) + " Others follow it.")
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.license for r in found.collect()} == {i: name for i, t in enumerate(texts) if (name := plain_license(t))}


def test_both_bsd_licenses_are_told_apart(spark):
    texts = dict(license_scan.LICENSE_TEXTS)
    names = ["BSD-2-Clause", "BSD-3-Clause", "BSD"]
    docs = spark.createDataFrame([(n, f"Copyright (c) 2020. {texts[n]} THIS SOFTWARE IS PROVIDED AS IS") for n in names], "doc_id string, text string")
    assert sorted((r.doc_id, r.license) for r in license_scan.find_licenses(docs).collect()) == sorted(zip(names, names))


def test_related_licenses_keep_their_own_names(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
           "published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.").format
    wanted = {"GPL-2.0": gnu("program", ";", "", ";", "2"), "GPL-3.0": gnu("program", ":", "", ",", "3"),
              "LGPL-2.1": gnu("library", ";", "Lesser ", ";", "2.1"), "LGPL-3.0": gnu("library", ":", "Lesser ", ",", "3"),
              "AGPL-3.0": gnu("program", ":", "Affero ", ",", "3")}
    docs = [*wanted.items(), *license_scan.LICENSE_TEXTS]
    rows = spark.createDataFrame([(i, f"Some words before. {text} Some words after.") for i, (_, text) in enumerate(docs)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in license_scan.find_licenses(rows).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(docs)]
    assert {"ISC", "Unlicense", "EPL-2.0", "Zlib"} <= {name for _, name in got}


def test_repeated_notices_are_each_found(spark):
    notice = "Released under the MIT License."
    docs = spark.createDataFrame([(n, f"Before. {' '.join([notice] * n)}{' After.' * (n % 2)}") for n in range(4)], "doc_id int, text string")
    got = sorted((r.doc_id, r.start, r.end) for r in license_scan.find_licenses(docs).collect())
    step = len(notice) + 1
    assert got == [(n, 8 + i * step, 8 + i * step + len(notice) - 1) for n in range(4) for i in range(n)]


def test_every_planted_item_is_found_and_nothing_else(spark):
    rng = random.Random(10)
    text = lambda n: " ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(n))
    items = [(i, f"{text(25)}. {text(4)}") for i in range(40)] + [(90, None), (91, ""), (92, "w1 w2")]
    docs = [(i, text(rng.randrange(400))) for i in range(200)]
    docs += [(1000 + i, f"{text(i * 7)} {items[i][1].upper() if i % 2 else items[i][1]} {text(50)}") for i in range(40)]
    docs += [(2000, None), (2001, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    short = {(i, 92) for i, text in docs if " w1 w2 " in f" {(text or '').lower()} "}
    planted = {(1000 + i, i) for i in range(40)}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(frame, bench).collect()} == planted | short
    assert benchmark_leaks.drop_leaked(frame, bench).count() == len(docs) - len({i for i, _ in planted | short})
    assert benchmark_leaks.drop_leaked(frame, bench.limit(0)).count() == len(docs)


@pytest.mark.parametrize("group_words", [benchmark_leaks.GROUP_WORDS, 30])
def test_items_lie_together_and_in_order(spark, monkeypatch, group_words):
    monkeypatch.setattr(benchmark_leaks, "GROUP_WORDS", group_words)
    rng = random.Random(14)
    question, answer = "which of the rivers in the north is the longest one?", "It is the old grey Lorn."
    item, seven = f"{question} {answer}", "seven words are few but still enough"
    filler = lambda n: [f"f{rng.randrange(300)}" for _ in range(n)]
    scattered = [w for word in item.split() for w in (*filler(8), word)]
    docs = [(1, f"so {item} so"), (2, " ".join(scattered)), (3, f"{answer} {' '.join(filler(30))} {question}"), (4, f"Yes, {seven.upper()} now"),
            (5, "seven words are few but not enough"), (6, f"so {item.replace('longest', 'very longest')}"), (7, "seven words are few but"), (8, "still enough")]
    items = [(1, item), (2, seven), (3, " ".join(filler(400)))]
    got = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 1), (6, 1), (4, 2)}


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    got = mixture.budgets(tokens, {}, 400, 1)
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200})
    tokens[("a", "y")] = 20
    assert mixture.budgets(tokens, {}, 400, 1) == pytest.approx({("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 370})


def test_each_leaf_gets_the_longest_prefix_that_fits(spark):
    rng = random.Random(11)
    docs = [(i, "w " * rng.randrange(40), rng.choice(["en", "de", None])) for i in range(900)] + [(901, None, "en")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    cuts, rows = mixture.plan(frame, {"lang": F.col("lang")}, {("en",): 3.0}, 0.9, epochs=2, seed=5)
    for leaf in cuts.collect():
        order = mixture.order(F.col("id"), F.lit(leaf.whole).cast("long"), 5)
        own = rows.filter(F.col("leaf") == leaf.leaf).select("tokens", order.alias("spot")).orderBy("spot").collect()
        taken = [r for r in own if leaf.cut is not None and r.spot <= leaf.cut]
        used = sum(r.tokens for r in taken)
        assert used <= leaf.rest and (len(taken) == len(own) or used + own[len(taken)].tokens > leaf.rest)
    taken = mixture.take(frame, {"lang": F.col("lang")}, {}, 0.5)
    assert taken.columns == frame.columns and 0 < taken.count() < 901
    assert mixture.take(frame.limit(0), {"lang": F.col("lang")}, {}, 0.5).count() == 0


def test_shards_are_even_gapless_and_stable(spark):
    docs = spark.range(10_003).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("old"))
    before, after = ({r.doc_id: (r.shard, r.slot) for r in shard_ring.assign_shards(docs, n).collect()} for n in (16, 17))
    for shard in range(16):
        slots = sorted(slot for s, slot in before.values() if s == shard)
        assert slots == list(range(len(slots))) and len(slots) in (625, 626)
    assert sum(before[i][0] != after[i][0] for i in before) < 0.2 * len(before)
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (1, None)], "doc_id long, text string")
    assert sorted(r.shard for r in shard_ring.assign_shards(odd, 3).collect()) == [0, 1, 2]
    assert shard_ring.assign_shards(odd.limit(0), 3).count() == 0


def test_many_unknown_random_strings_are_found(spark, tmp_path):
    """As many random strings as ordinary names; all are made up, like the passwords that the patterns find."""
    rng = random.Random(15)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = "customer order payment region report daily value target index status update amount number history".split()
    secret = lambda n: "".join(rng.choice(letters) for _ in range(n))
    docs = []
    for i in range(400):
        name = "_".join(rng.choice(words) for _ in range(5))
        docs.append((i, f"The {' '.join(rng.sample(words, 6))} use {name} and {secret(19 if i % 2 else 30)} with password: {secret(24)}"))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    text = dict(docs)
    found = [text[r.doc_id][int(s.split(":")[1]):int(s.split(":")[2])] for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()
             for s in r.spans.split(",") if s.startswith("random")]
    assert not [f for f in found if "_" in f]
    assert len([f for f in found if len(f) == 30]) >= 190 and len([f for f in found if len(f) == 19]) >= 180
