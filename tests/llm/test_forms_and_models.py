"""Text statistics, quality rules, the quality model and language models on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerkpi.llm import form_outliers, language_id, quality_model
from ledgerkpi.llm.text_stats import count_texts, text_stats
from ledgerkpi.llm.text_arrays import Texts

ODD = ["", None, " ", "a", "a b c a b c", "\n\nx\nx\n", "é é é é é", "x" * 30_000, "a\x0bb\x1cc", "# * $ | <ok>\n" * 3]


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_counts_equal_brute_force():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab é\n\t#.") for _ in range(rng.randrange(60))) for _ in range(400)]
    counts = count_texts(Texts.of(pa.array(texts)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [[int(counts[n][i]) for n in names] for i in range(len(texts))] == [brute_counts(t) for t in texts]


def prose(rng, n, words=("the", "river", "was", "calm", "and", "many", "boats", "lay", "near", "old", "stone", "houses")):
    return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."


def test_outliers_go_and_usual_texts_stay(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, 120), "en", "a", 1) for i in range(400)]
    junk = [(1000 + i, re.sub(" ", "### ", prose(rng, 120)).upper(), "en", "a", 1) for i in range(40)]
    odd = [(2000, None, None, None, 1), (2001, "", "en", None, 1), (2002, "too short", None, "a", 1)]
    docs = spark.createDataFrame(good + junk + odd, "doc_id long, text string, lang string, source string, stats int")
    kept = form_outliers.keep_usual(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids <= set(range(400)) and len(ids) >= 395
    assert form_outliers.keep_usual(docs.limit(0)).count() == 0


def test_small_groups_have_their_own_usual_form(spark):
    """One document more or less hardly changes what is usual, and a few odd documents don't make themselves usual."""
    rng = random.Random(5)

    def listing():
        return "".join(f"{prose(rng, 6)[:-1]} ({rng.randrange(10)});\n" for _ in range(20))

    rows = [(prose(rng, 120), "en", "books") for _ in range(500)]
    rows += [(listing(), "en", source) for source, n in (("lists", 149), ("tables", 150)) for _ in range(n)]
    rows += [(re.sub(" ", " ###$$ ", prose(rng, 120)).upper(), "en", "junk") for _ in range(5)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    usual = {r.source: r.usual for r in form_outliers.fit_forms(text_stats(docs, keep=["lang", "source"])).collect()}
    assert np.allclose(usual["lists"].centre, usual["tables"].centre, atol=0.02)
    assert not np.allclose(usual["lists"].centre, usual["books"].centre, atol=0.05)
    kept = {r.source: r["count"] for r in form_outliers.keep_usual(docs).groupBy("source").count().collect()}
    assert kept == {"books": 500, "lists": 149, "tables": 150}


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((6000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.9


def test_quality_without_labels_and_with_one_class(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "")], "doc_id long, text string")
    stats = text_stats(docs, keep=["doc_id"])
    for labels, want in (([], 0.5), ([(1, 1), (9, 0), (2, None)], 0.75)):
        model = quality_model.fit_quality(stats, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r.score for r in quality_model.score_quality(stats, model, ["doc_id"]).collect()] == pytest.approx([want] * 3)


def test_language_models_sum_to_one_and_tell_languages_apart(spark):
    rng = random.Random(4)
    words = {"aa": ("lama", "pala", "mala", "salam"), "bb": ("strk", "krtk", "brst", "trsk")}
    rows = [(i, prose(rng, 30, words[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "text", None)], "doc_id long, text string, lang string")
    models = language_id.train(docs)
    # After any context the probabilities of all characters that were learned sum to nearly one.
    chars = [ord(c) for c in " alpmstrkb"]
    context = np.uint64((ord("a") << 32) | (ord("l") << 16) | ord("a"))
    total = np.exp(models.log_prob((context << np.uint64(16)) | np.array(chars, np.uint64))).sum(0)
    assert (total < 1.0001).all() and total[0] > 0.9
    new = spark.createDataFrame([(1, "Pala lama!"), (2, "krtk brst"), (3, None), (4, "12 !"), (5, "\U0001F600")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(new, models, ["doc_id"]).collect()}
    assert got[1][0] == "aa" and got[2][0] == "bb" and got[1][1] > 0.5
    assert got[3] == got[4] == got[5] == ("und", 0.0)
    assert language_id.train(docs.filter(F.lit(False))) is None


def plain_kneser_ney(texts):
    """A function giving the probability of a string's last character after the others, by dictionaries."""
    counts = Counter()
    for text in texts:
        padded = " " * 3 + text + " "
        counts.update(padded[i:i + 4] for i in range(len(text) + 1))
    levels = {4: counts}
    for order in (3, 2, 1):
        levels[order] = Counter(gram[1:] for gram in levels[order + 1])
    sizes = {order: Counter(level.values()) for order, level in levels.items()}
    cuts = {o: n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5 for o, n in sizes.items()}

    def probability(gram, order=4):
        if not order:
            return 1 / (len(levels[1]) + 1)
        after = {g: n for g, n in levels[order].items() if g[:-1] == gram[:-1]}
        lower = probability(gram[1:], order - 1)
        if not after:
            return lower
        return (max(after.get(gram, 0) - cuts[order], 0) + cuts[order] * len(after) * lower) / sum(after.values())

    return probability, counts


@pytest.mark.parametrize("most", [10**6, 60])
def test_language_models_equal_a_plain_version_and_rare_grams_count(spark, most):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choice("abcde") for _ in range(rng.randrange(1, 5))) for _ in range(12)) for _ in range(8)]
    docs = spark.createDataFrame([(text + ".", "aa") for text in texts], "text string, lang string")
    counts = language_id.model_counts(language_id.count_grams(docs), most)
    models, (plain, grams) = language_id.learn(counts), plain_kneser_ney(texts)
    kept = counts.grams[counts.grams["order"] == 4]["gram"].to_numpy(np.int64).view(np.uint64)
    assert len(kept) == len(grams) if most > len(grams) else 0 < len(kept) <= most
    names = ["".join(chr(int(key) >> shift & 0xFFFF) for shift in (48, 32, 16, 0)) for key in kept]
    # A smaller model leaves n-grams out, but those it has keep the discounts and contexts of the whole.
    assert np.allclose(np.exp(models.log_prob(kept))[:, 0], [plain(name) for name in names], rtol=1e-4)


def test_every_language_gets_its_limit_from_a_table_sorted_by_language(spark):
    first = F.col("id") < 100_000
    docs = spark.range(0, 102_000, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.when(first, "the river and the hill").otherwise("der Fluss und der Berg").alias("text"),
        F.when(first, "en").otherwise("de").alias("lang"))
    models = language_id.train(docs)
    assert models.languages == ["de", "en"] and np.isfinite(models.limits).all()
    new = spark.createDataFrame([(1, "der Fluss und der Berg"), (2, "the river and the hill"), (3, "xqz wvk jjq")], "doc_id long, text string")
    assert {r.doc_id: r.rejected for r in language_id.identify(new, models, ["doc_id"]).collect()} == {1: False, 2: False, 3: True}
