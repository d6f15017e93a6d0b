"""Laws of the operators: upserts, partitioning independence, consistency between queries."""

import datetime as dt

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from ledgerkpi.operators import versions
from ledgerkpi.plans import queries as q
from conftest import data_dir

SCHEMA = "k string, v string, batch_id bigint, line_no bigint"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "A", "a "]), st.text(max_size=3),
                          st.integers(1, 4), st.integers(1, 30)), max_size=25))
def test_upsert_keeps_the_last_version_and_is_idempotent(spark, rows):
    # Copies share (batch_id, line_no); drop positional clashes between different values.
    seen, clean = {}, []
    for k, v, b, l in rows:
        if (b, l) not in seen:
            seen[(b, l)] = (k, v)
            clean.append((k, v, b, l))
    batch = spark.createDataFrame(clean, SCHEMA)
    empty = spark.createDataFrame([], batch.schema)
    once = versions.upsert(empty, batch, "k")
    twice = versions.upsert(once, batch, "k")
    want = {}
    for k, v, b, l in sorted(clean, key=lambda r: (r[2], r[3])):
        want[k] = (k, v, b, l)
    assert sorted(tuple(r) for r in once.collect()) == sorted(want.values())
    assert sorted(tuple(r) for r in twice.collect()) == sorted(want.values())


def test_reapplying_an_older_batch_changes_nothing(spark):
    first = spark.createDataFrame([("a", "old", 1, 1), ("b", "b1", 1, 2)], SCHEMA)
    second = spark.createDataFrame([("a", "new", 2, 3)], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    state = versions.upsert(versions.upsert(empty, first, "k"), second, "k")
    again = versions.upsert(state, first, "k")
    assert sorted(tuple(r) for r in again.collect()) == [("a", "new", 2, 3), ("b", "b1", 1, 2)]


def test_insert_if_absent_never_overwrites(spark):
    rows = [("a", "1", 1, 1), ("a", "2", 2, 2), ("b", "3", 2, 3)]
    batch = spark.createDataFrame(rows, SCHEMA)
    current = spark.createDataFrame([("a", "0", 0, 0)], SCHEMA)
    got = sorted(tuple(r) for r in versions.insert_if_absent(current, batch, "k").collect())
    assert got == [("a", "0", 0, 0), ("b", "3", 2, 3)]


def test_results_do_not_depend_on_partitioning(spark):
    root = f"{data_dir()}/sf0.001"
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted((tuple(r) for r in q.daily_kpis(spark, root).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_product_breakdown_sums_to_daily_kpis(spark):
    root = f"{data_dir()}/sf0.01"
    from pyspark.sql import functions as F
    per_day = q.product_revenue(spark, root).groupBy("order_date").agg(F.sum("orders").alias("n"))
    kpis = q.daily_kpis(spark, root).select("order_date", F.col("order_count").alias("n"))
    assert per_day.exceptAll(kpis).count() == 0 and kpis.exceptAll(per_day).count() == 0


def test_regional_kpis_agree_with_regional_revenue(spark):
    root = f"{data_dir()}/sf0.01"
    a = q.regional_daily_kpis(spark, root).select("order_date", "region", "order_count", "net_revenue")
    b = q.regional_revenue(spark, root).select("order_date", "region", "orders", "revenue")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feed_report_totals_all_violation_rows(spark):
    root = f"{data_dir()}/odd"
    total = q.feed_validation_report(spark, root).agg({"violations": "sum"}).first()[0]
    rows = sum(f(spark, root).count() for f in (q.null_violations, q.reference_violations,
                                                q.check_violations, q.type_violations))
    assert total == rows


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_approximate_measures_meet_their_bounds(spark, sample):
    from pyspark.sql import functions as F
    root = f"{data_dir()}/{sample}"
    approx = {r.order_date: r.customers for r in q.approx_daily_customers(spark, root).collect()}
    values = q.order_values(spark, root)
    exact = {r.order_date: r.n for r in values.groupBy("order_date").agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    within = 0
    for day, n in exact.items():
        if n <= 100:
            assert approx[day] == n
        assert abs(approx[day] - n) <= 0.05 * n
        within += abs(approx[day] - n) <= 0.025 * n
    assert within >= 0.95 * len(exact)
    top = {r.customer_id for r in q.approx_top_customers(spark, root).collect()}
    n = values.where(F.col("customer_id").isNotNull()).count()
    counts = values.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count().collect()
    assert {r.customer_id for r in counts if r["count"] >= 0.01 * n} <= top
    assert all(r["count"] >= 0.009 * n for r in counts if r.customer_id in top)


def test_quantiles_meet_rank_error(spark):
    from pyspark.sql import functions as F
    root = f"{data_dir()}/sf0.01"
    got = {r.product_category: r for r in q.approx_order_value_quantiles(spark, root).collect()}
    import collections
    per = collections.defaultdict(list)
    from ledgerkpi.operators.kpis import order_values
    from ledgerkpi.plans.views import StagingView
    from ledgerkpi.sources.feeds import Feeds
    v = order_values(StagingView(Feeds.read(spark, root)).orders, "product_category")
    for r in v.where(F.col("net_revenue").isNotNull()).collect():
        per[r.product_category].append(r.net_revenue)
    for cat, xs in per.items():
        xs.sort()
        n = len(xs)
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            val = got[cat][col]
            below = sum(1 for x in xs if x < val)
            at_or_below = sum(1 for x in xs if x <= val)
            assert below <= qq * n + 0.01 * n and at_or_below >= qq * n - 0.01 * n
