"""Batch replay against a brute-force, one-batch-at-a-time load in plain Python."""

import pytest

from feeds_builder import write_feeds
from ledgerkpi.operators.ledger import replay, row_rule_counts
from ledgerkpi.plans import queries as q
from ledgerkpi.plans import queries_sql
from ledgerkpi.plans.deliveries import start_ledger
from ledgerkpi.plans.runners import load_resume
from ledgerkpi.sources.feeds import Feeds
from oracle import duckdb_connection

# Made-up deliveries over five batches. Batch 2 has a row-rule violation
# (negative amount), so its customer C3 never enters the ledger; batch 3's
# order for C3 is then refused, and batch 4's payment for that order too.
# Batch 5 re-delivers C3 and an order for it in the same batch, which
# resolves within the batch.
CUSTOMERS = [("C1", "Europe", "SMB", "2025-01-01", (20250101, 1)),
             ("C2", "APAC", "SMB", "2025-01-01", (20250101, 2)),
             ("C3", "India", "SMB", "2025-01-02", (20250102, 3)),
             ("C3", "India", "SMB", "2025-01-02", (20250105, 20))]
ORDERS = [("O1", "C1", "2025-01-01", "Software", "1", "10.00", "0.00", "completed", (20250101, 4)),
          ("O2", "C2", "2025-01-02", "Software", "1", "-1.00", "0.00", "completed", (20250102, 5)),
          ("O3", "C3", "2025-01-03", "Software", "1", "10.00", "0.00", "completed", (20250103, 6)),
          ("O4", "C1", "2025-01-04", "Software", "1", "10.00", "0.00", "completed", (20250104, 7)),
          ("O5", "C3", "2025-01-05", "Software", "1", "10.00", "0.00", "completed", (20250105, 21)),
          ("O1", "C1", "2025-01-01", "Software", "2", "20.00", "0.00", "completed", (20250105, 22))]
PAYMENTS = [("P1", "O1", "2025-01-01", "card", "success", "10.00", (20250101, 8)),
            ("P3", "O3", "2025-01-04", "card", "success", "10.00", (20250104, 9)),
            ("P4", "O4", "2025-01-04", "card", "success", "10.00", (20250104, 10)),
            ("P5", "O5", "2025-01-05", "card", "success", "10.00", (20250105, 23))]
TARGETS = [("2025-01-01", "10.00", "0.8", "1", (20250101, 11))]


def brute_force(con):
    """Apply batches in order; refuse a batch with any violation against the ledger so far."""
    row_bad = {b for (b,) in con.execute(
        f"SELECT DISTINCT batch_id FROM ({queries_sql.NULL_VIOLATIONS_SQL} UNION ALL "
        f"{queries_sql.CHECK_VIOLATIONS_SQL} UNION ALL {queries_sql.TYPE_VIOLATIONS_SQL})").fetchall()}
    feeds = {t: con.execute(f"SELECT * FROM {t}").fetchdf() for t in
             ("customer_feed", "order_feed", "payment_feed", "kpi_targets")}
    batches = sorted(set().union(*(set(df.batch_id) for df in feeds.values())))
    customers, orders, payments = set(), set(), set()
    out = []
    for b in batches:
        c_new = set(feeds["customer_feed"].query("batch_id == @b").customer_id)
        o_rows = feeds["order_feed"].query("batch_id == @b")
        p_rows = feeds["payment_feed"].query("batch_id == @b")
        o_new = set(o_rows.order_id)
        fk = sum(1 for c in o_rows.customer_id if c is not None and c not in customers | c_new)
        fk += sum(1 for o in p_rows.order_id if o is not None and o not in orders | o_new)
        ok = b not in row_bad and fk == 0
        if ok:
            customers |= c_new
            orders |= o_new
            payments |= set(p_rows.payment_id)
        out.append((b, ok, len(orders), len(payments)))
    return out


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("replay")), CUSTOMERS, ORDERS, PAYMENTS,
                       TARGETS)


def test_replay_matches_sequential_load(spark, root):
    got = sorted((r.batch_id, r.accepted, r.orders_after, r.payments_after)
                 for r in q.ledger_replay(spark, root).collect())
    want = brute_force(duckdb_connection(root))
    assert got == want
    assert [ok for _, ok, _, _ in got] == [True, False, False, False, True]


def test_refused_batches_report_their_violations(spark, root):
    got = {r.batch_id: r.violations for r in q.ledger_replay(spark, root).collect()}
    assert got[20250101] == 0 and got[20250105] == 0
    assert got[20250102] == 1 and got[20250103] == 1 and got[20250104] == 1


def test_resume_skips_done_batches(spark, tmp_path):
    # Made-up load log: batches 1 and 2 loaded, 3 failed, 4 left running.
    import datetime as dt
    t = dt.datetime(2025, 1, 6)
    runs = [(1, 20250101, t, t, "success", 0, 0, 0, None), (2, 20250102, t, t, "success", 0, 0, 0, None),
            (3, 20250103, t, t, "failed", 0, 0, 0, "boom"), (4, 20250104, t, None, "running", 0, 0, 0, None)]
    root = write_feeds(spark, str(tmp_path), CUSTOMERS, ORDERS, PAYMENTS, TARGETS, runs=runs)
    feeds = Feeds.read(spark, root)
    stored = start_ledger(Feeds(*(df.where("batch_id <= 20250102") for df in feeds.frames())), f"{tmp_path}/before")
    pending = load_resume(spark, feeds, f"{root}/load_runs.parquet", stored, f"{tmp_path}/after", f"{tmp_path}/log")
    got = sorted(tuple(r) for r in pending.collect())
    assert got == [(20250103, 0, 1, 0, 0), (20250104, 0, 1, 2, 0), (20250105, 1, 2, 1, 0)]
    log = spark.read.parquet(f"{tmp_path}/log").orderBy("run_id").collect()
    assert [(r.run_id, r.batch_id, r.status) for r in log] == [(5, 20250103, "success"), (6, 20250104, "success"), (7, 20250105, "success")]
    orders = spark.read.parquet(f"{tmp_path}/after/orders").collect()
    assert {r.order_id: r.batch_id for r in orders} == {
        "O1": 20250105, "O2": 20250102, "O3": 20250103, "O4": 20250104, "O5": 20250105}


def test_batches_done_before_are_not_judged_again(spark, tmp_path):
    """What was stored stays, though it would be refused now; its ids resolve references of pending batches."""
    root = write_feeds(spark, str(tmp_path), CUSTOMERS, ORDERS, PAYMENTS, TARGETS)
    feeds = Feeds.read(spark, root)
    stored = Feeds(*(df.where("batch_id = 20250102").drop("ingested_at") for df in feeds.frames()))
    later = Feeds(*(df.where("batch_id in (20250103, 20250104)") for df in feeds.frames()))
    result = replay(later, stored)
    assert {(r.batch_id, r.accepted, r.violations) for r in result.batches.collect()} == {(20250103, True, 0), (20250104, False, 1)}


@pytest.mark.parametrize("sample", ["sf0.001"])
def test_replay_on_sample_matches_sequential_load(spark, sample):
    from conftest import data_dir
    root = f"{data_dir()}/{sample}"
    got = sorted((r.batch_id, r.accepted, r.orders_after, r.payments_after)
                 for r in q.ledger_replay(spark, root).collect())
    assert got == brute_force(duckdb_connection(root))


def test_value_rules_read_each_feed_once(spark, tmp_path):
    write_feeds(spark, str(tmp_path), CUSTOMERS, ORDERS, PAYMENTS, TARGETS)
    counts = row_rule_counts(Feeds.read(spark, str(tmp_path)))
    assert counts._jdf.queryExecution().executedPlan().toString().count("FileScan") == 4
    assert [tuple(r) for r in counts.collect()] == [(20250102, 1)]
