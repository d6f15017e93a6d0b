"""Streams against their batch queries over the same rows, with an interruption in the middle of a micro-batch."""

import pytest
from feeds_builder import write_feeds
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerkpi.operators.table_rules import breaks_value_rule, value_failures
from ledgerkpi.plans import queries
from ledgerkpi.sources.feeds import FEEDS, read_feed
from ledgerkpi.streaming import jobs

FIRST, SECOND, THIRD = 20260201, 20260202, 20260203


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A root for the batch queries, and the same rows as landing folders of three files each."""
    root, landing = str(tmp_path_factory.mktemp("feeds")), str(tmp_path_factory.mktemp("landing"))
    customers = [("C1", "north", "retail", "2025-01-01", (FIRST, 1)), ("C2", "south", "retail", "2025-01-02", (SECOND, 1)),
                 ("C3", "south", None, "2025-13-02", (THIRD, 1))]
    orders = [("O1", "C1", "2026-01-01", "books", "1", "100.00", "0.00", "completed", (FIRST, 1)),
              ("O2", "C2", "2026-01-02", "books", "1", "50.00", "5.00", "completed", (FIRST, 2)),
              ("O3", "C9", "2026-01-03", "toys", "0", "-3.00", None, "Shipped", (FIRST, 3)),
              ("O1", "C1", "2026-01-02", "books", "1", "80.00", "0.00", "completed", (SECOND, 1)),
              ("O1", "C1", "2026-01-02", "books", "1", "80.00", "0.00", "completed", (SECOND, 1)),
              ("O4", "C2", "2026-01-04", "toys", "2", "10.00", "0.00", "completed", (SECOND, 2)),
              (None, None, "soon", "toys", "2", "10.00", "0.00", "pending", (SECOND, 3)),
              ("O4", "C2", "2026-01-04", "toys", "2", "10.00", "0.00", "cancelled", (THIRD, 1)),
              ("O5", "C3", "2026-01-05", "toys", "2", "900.00", "0.00", "completed", (THIRD, 2))]
    payments = [("P1", "O1", "2026-01-01", "card", "failed", "100.00", (FIRST, 1)),
                ("P2", "O5", "2026-01-02", "card", "success", "900.00", (FIRST, 2)),
                ("P1", "O1", "2026-01-02", "card", "success", "80.00", (SECOND, 1)),
                ("P3", "O2", "2026-01-03", "cash", "success", "44.00", (SECOND, 2)),
                ("P3", "O2", "2026-01-03", "cash", "success", "45.00", (THIRD, 1)),
                ("P4", None, None, "cash", "success", None, (THIRD, 2))]
    targets = [("2026-01-01", "90.00", "0.9", "1", (FIRST, 1)), ("2026-01-02", "-1.00", "7", "x", (SECOND, 1))]
    write_feeds(spark, root, customers, orders, payments, targets)
    for spec in FEEDS:
        rows = read_feed(spark, root, spec)
        # The newest order versions land before older ones.
        for batch in (SECOND, FIRST, THIRD):
            rows.where(F.col("batch_id") == batch).coalesce(1).write.mode("append").parquet(f"{landing}/{spec.name}")
    return root, landing


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("job_class,batch_query", [
    (jobs.OrderLedgerJob, queries.upsert_orders),
    (jobs.DailyKpisJob, queries.daily_kpis),
    (jobs.RevenueAnomaliesJob, queries.revenue_anomalies),
    (jobs.PaymentSummaryJob, queries.payment_summary),
    (jobs.UnpaidOrdersJob, queries.order_without_payment),
    (jobs.QualityIssuesDatedJob, queries.quality_issues_dated),
    (jobs.BatchValidationJob, queries.feed_validation_report),
])
def test_interrupted_stream_ends_like_its_batch_query(spark, landed, scratch, job_class, batch_query):
    root, landing = landed

    class Interrupted(job_class):
        tables = 0

        def table(self, state):
            self.tables += 1
            if self.tables == 2:
                state.count()
                raise RuntimeError("stopped in the middle of a micro-batch")
            return super().table(state)

    with pytest.raises(StreamingQueryException):
        Interrupted(spark, landing, scratch).run()
    early = _rows(job_class(spark, landing, scratch).result())
    job = job_class(spark, landing, scratch)
    job.run()
    assert _rows(job.result()) == _rows(batch_query(spark, root)) != early


def test_paid_orders_leave_the_table_of_unpaid_ones(spark, scratch):
    root, landing = f"{scratch}/feeds", f"{scratch}/landing"
    order = ("O1", "C1", "2026-01-01", "books", "1", "100.00", "0.00", "completed")
    write_feeds(spark, root, orders=[order], payments=[("P1", "O1", "2026-01-01", "card", "failed", "100.00")])
    orders, payments = (read_feed(spark, root, spec) for spec in (FEEDS[1], FEEDS[2]))
    orders.write.parquet(f"{landing}/order_feed")
    payments.limit(0).write.parquet(f"{landing}/payment_feed")
    job = jobs.UnpaidOrdersJob(spark, landing, f"{scratch}/job")
    job.run()
    assert [r.issue_key for r in job.result().collect()] == ["O1"]
    payments.write.mode("append").parquet(f"{landing}/payment_feed")
    job.run()
    assert job.result().count() == 0


@pytest.mark.parametrize("job_class,batch_query", [(jobs.DailyKpisJob, queries.daily_kpis),
                                                   (jobs.BatchValidationJob, queries.feed_validation_report)])
def test_records_lie_in_few_files_and_not_in_executor_memory(spark, landed, scratch, job_class, batch_query):
    root, landing = landed
    job = job_class(spark, landing, scratch)
    job.max_places = 1
    query = job.run()
    assert query.lastProgress.stateOperators == []
    assert len(job._finished()["rows"]) == 1
    assert _rows(job.result()) == _rows(batch_query(spark, root))


def test_shuffles_get_more_partitions_as_rows_gather(spark, landed, scratch):
    seen = []

    class Observed(jobs.DailyKpisJob):
        rows_per_partition = 1

        def table(self, received):
            seen.append((received.count(), int(received.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
            return super().table(received)

    before = int(spark.conf.get("spark.sql.shuffle.partitions"))
    job = Observed(spark, landed[1], scratch)
    job.run()
    assert seen[-1][0] > before and all(partitions == max(before, rows) for rows, partitions in seen)
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == before
    assert _rows(job.result()) == _rows(queries.daily_kpis(spark, landed[0]))


@pytest.mark.parametrize("job_class", [jobs.OrderLedgerJob, jobs.PaymentSummaryJob])
def test_stored_rows_are_read_by_more_tasks_as_they_gather(spark, landed, scratch, job_class):
    seen = []

    class Observed(job_class):
        rows_per_partition = 1

        def table(self, received):
            seen.append((received.count(), received.rdd.getNumPartitions()))
            return super().table(received)

    Observed(spark, landed[1], scratch).run()
    assert seen and all(tasks >= rows for rows, tasks in seen)


def test_unpaid_orders_need_no_order_version(spark, landed, scratch):
    plans = []

    class Observed(jobs.UnpaidOrdersJob):
        def table(self, received):
            table = super().table(received)
            plans.append(table._jdf.queryExecution().optimizedPlan().toString())
            return table

    Observed(spark, landed[1], scratch).run()
    assert plans and all(plan.count("Window [") == 1 for plan in plans)  # that of the payments


def test_rows_that_break_a_value_rule_are_known_without_listing_what_they_break(spark, landed):
    for spec in FEEDS:
        rows = read_feed(spark, landed[0], spec).select(
            breaks_value_rule(spec).alias("breaks"), F.size(value_failures(spec)).alias("failures")).collect()
        assert rows and all(r.breaks == (r.failures > 0) for r in rows)
        assert "lambda" not in str(breaks_value_rule(spec))
