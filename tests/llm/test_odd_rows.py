"""Every corpus operator and pipeline stage on odd tables: nulls, repeats, very long texts, clashing columns, no rows.

All texts are made up for the test.
"""

import random
import tempfile

import pytest

import corpus_pipeline
from ledgerkpi.llm import (benchmark_leaks, form_outliers, fuzzy_lines, item_search, language_id, license_scan, mixture,
                           quality_model, repeated_passages, secret_scan, shard_ring, shingle_join, spelling_variants)

#: Columns that no operator asks for, named like those that the operators add on their way.
EXTRA = ("item", "group", "key", "stats", "usual", "text_hash", "component_id", "mixture_leaf", "ring_cell", "size")
COLUMNS = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA)

PER_DOCUMENT = [quality_model.quality_scores, secret_scan.document_secrets, form_outliers.quality_verdicts,
                shingle_join.document_groups, shard_ring.document_shards, language_id.document_languages,
                repeated_passages.document_remainders]
FINDINGS = [license_scan.document_licenses, benchmark_leaks.benchmark_leaks, fuzzy_lines.document_line_repeats, mixture.mixture,
            item_search.benchmark_search]


def odd_documents():
    rng = random.Random(12)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    shared = text(90)
    texts = [(1, shared), (1, shared), (1, text(80)), (None, shared), (None, text(70)), (2, shared + " end"), (3, None), (4, ""),
             (5, " \n\t"), (6, text(60_000)), (7, "x" * 200_000), (8, "\x00\x01\x02"), (9, "\U0001F600 " * 60)]
    places = [("en", "a"), (None, "a"), ("en", None), (None, None)]
    return [(i, t, *places[n % 4], *(["odd"] * len(EXTRA))) for n, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def roots(spark):
    """Folders of tables with odd rows and without any."""
    out = []
    for rows in (odd_documents(), []):
        root = tempfile.mkdtemp(prefix="ledgerkpi-odd-")
        spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
        items = [(1, None), (2, ""), (None, "w1 w2 w3 w4 w5 w6 w7 w8 w9. w10 w11")][:len(rows)]
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        labels = [(1, 1, 0), (1, 0, 0), (None, 1, None), (2, None, 1), (77, 1, 1)][:len(rows)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
        out.append(root)
    return out


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda q: q.__name__)
def test_each_document_has_its_row(spark, roots, query):
    ids = [row[0] for row in odd_documents()]
    got = [r.doc_id for r in query(spark, roots[0]).collect()]
    assert sorted(map(str, got)) == sorted(map(str, ids))
    assert query(spark, roots[1]).collect() == []


@pytest.mark.parametrize("query", FINDINGS, ids=lambda q: q.__name__)
def test_findings_name_documents_only(spark, roots, query):
    assert {r.doc_id for r in query(spark, roots[0]).collect()} <= {row[0] for row in odd_documents()}
    assert query(spark, roots[1]).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=lambda x: x if isinstance(x, str) else "")
def test_stages_keep_rows_and_columns_as_they_are(spark, roots, name, stage):
    for root in roots:
        docs = spark.read.parquet(f"{root}/documents.parquet")
        got = stage(spark, docs, root)
        assert got.columns[:len(docs.columns)] == docs.columns
        assert got.select(*docs.columns).exceptAll(docs).count() == 0


def test_copies_go_and_other_texts_of_their_id_stay(spark, roots):
    docs = spark.read.parquet(f"{roots[0]}/documents.parquet")
    kept = [r.doc_id for r in shingle_join.keep_one_each(docs).collect()]
    assert sorted(map(str, kept)) == sorted(map(str, [1, 1, None, 3, 4, 5, 6, 7, 8, 9]))


def test_one_of_four_equal_rows_stays(spark):
    text = " ".join(f"w{i}" for i in range(30))
    for ids, kept in (([None, None, 3, 3], [3]), ([None, None], [None])):
        docs = spark.createDataFrame([(i, text) for i in ids] + [(9, None), (9, None)], "doc_id long, text string")
        assert [r.doc_id for r in shingle_join.keep_one_each(docs).orderBy("doc_id").collect()] == kept + [9, 9]


def test_lines_of_repeated_rows_are_reported(spark):
    docs = spark.createDataFrame([(1, "one line\nanother line")] * 3 + [(2, "one line")], "doc_id long, text string")
    got = sorted(tuple(r) for r in fuzzy_lines.repeated_lines(docs).collect())
    assert got == [(1, 0, 1, 0)] * 2 + [(1, 1, 1, 1)] * 2 + [(2, 0, 1, 0)]


def test_a_repeated_id_does_not_take_its_other_text_along(spark):
    rng = random.Random(13)
    one, other = (" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(2))
    docs = spark.createDataFrame([(1, one), (5, one), (5, other), (9, other)], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in shingle_join.keep_one_each(docs).collect()} == {(1, one), (5, other)}


def test_spelling_of_odd_tables(spark, roots):
    words = spelling_variants.spelling_variants(spark.read.parquet(f"{roots[0]}/documents.parquet"))
    assert {tuple(r) for r in words.collect()} == set()
    assert spelling_variants.spelling_variants(spark.read.parquet(f"{roots[1]}/documents.parquet")).collect() == []
