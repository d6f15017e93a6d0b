"""Sources and sinks: CSV binding by name, stored tables, table writes."""

from decimal import Decimal as D

from ledgerkpi.operators import kpis
from ledgerkpi.plans.views import StagingView
from ledgerkpi.sources.feeds import read_csv_delivery, scan_csv, scan_table
from ledgerkpi.sources.sinks import write_tables


def _write(path, text):
    with open(path, "w") as handle:
        handle.write(text)


def test_csv_binds_columns_by_name(spark, scratch):
    _write(f"{scratch}/o.csv", "status,order_id,order_amount\ncompleted,O1,\"1,234.50\"\npending,O2,5\n")
    df = scan_csv(spark, f"{scratch}/o.csv", ["order_id", "order_amount", "status"])
    assert df.columns == ["order_id", "order_amount", "status"]
    assert sorted(tuple(r) for r in df.collect()) == [("O1", "1,234.50", "completed"), ("O2", "5", "pending")]


def test_csv_delivery_feeds_the_kpis(spark, scratch):
    # A made-up delivery in the original four-file layout, columns reordered
    # and the discount column absent.
    _write(f"{scratch}/customers.csv", "customer_id,region,segment,signup_date\nC1,Europe,SMB,2025-01-01\n")
    _write(f"{scratch}/orders.csv",
           "order_id,customer_id,order_date,product_category,quantity,order_amount,status\n"
           "O1,C1,2026-01-01,Software,1,100.00,completed\n"
           "O2,C1,2026-01-01,Software,1,50.00,completed\n"
           "O1,C1,2026-01-01,Software,1,80.00,completed\n")
    _write(f"{scratch}/payments.csv",
           "payment_id,order_id,payment_date,payment_method,payment_status,payment_amount\n"
           "P1,O1,2026-01-01,card,success,80.00\n")
    _write(f"{scratch}/daily_kpi_targets.csv",
           "metric_date,target_revenue,target_payment_success_rate,target_order_count\n"
           "2026-01-01,100.00,0.8,2\n")
    feeds = read_csv_delivery(spark, scratch, 20260102, "2026-01-02 00:00:00")
    view = StagingView(feeds)
    (row,) = kpis.daily_kpis(view.orders, view.payments).collect()
    # The later O1 line (80.00) replaces the earlier one within the file.
    assert (row.order_count, row.net_revenue, row.payment_success_rate) == (2, D("130.00"), D("50.00"))


def test_scan_table_reads_any_format(spark, scratch):
    spark.createDataFrame([(1, "a")], "k int, v string").write.json(f"{scratch}/t")
    assert scan_table(spark, f"{scratch}/t", format="json").count() == 1


def test_write_tables_replaces_contents(spark, scratch):
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,), (3,)], "x int")
    write_tables({"t": one}, scratch)
    write_tables({"t": two}, scratch)
    assert sorted(r.x for r in spark.read.parquet(f"{scratch}/t").collect()) == [2, 3]
