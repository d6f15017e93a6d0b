"""Tables refreshed delivery by delivery equal those built from all feed rows."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerkpi.operators import breakdowns, kpis
from ledgerkpi.plans import incremental
from ledgerkpi.plans.views import StagingView
from ledgerkpi.sources.feeds import Feeds
from oracle import diff, spark_rows


def rebuilt(feeds):
    v = StagingView(feeds)
    daily = kpis.daily_kpis(v.orders, v.payments)
    return {"daily_kpis": daily, "kpi_target_comparison": kpis.kpi_target_comparison(daily, v.targets),
            "revenue_anomalies": kpis.anomalies(daily), "regional_revenue": breakdowns.regional_revenue(v.orders, v.customers),
            "product_revenue": breakdowns.product_revenue(v.orders), "payment_summary": breakdowns.payment_summary(v.payments)}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_refreshed_tables_equal_rebuilt_ones(spark, tmp_path, sample):
    feeds = Feeds.read(spark, f"{data_dir()}/{sample}")
    batch = feeds.orders.where("batch_id >= 20260401").agg(F.min("batch_id")).first()[0]
    before = incremental.start(spark, feeds.up_to(batch - 1), f"{tmp_path}/before")
    after = incremental.refresh(spark, before, feeds.batch(batch), f"{tmp_path}/after")
    old, new = rebuilt(feeds.up_to(batch - 1)), rebuilt(feeds.up_to(batch))
    counts = {r.table_name: r for r in incremental.changes(before, after).collect()}
    for name, keys in incremental.KEYS.items():
        assert after.tables[name].columns == new[name].columns and after.tables[name].dtypes == new[name].dtypes
        was, now = spark_rows(old[name]), spark_rows(new[name])
        assert not diff(spark_rows(before.tables[name]), was), (name, diff(spark_rows(before.tables[name]), was))
        assert not diff(spark_rows(after.tables[name]), now), (name, diff(spark_rows(after.tables[name]), now))
        at = [new[name].columns.index(k) for k in keys]
        was, now = ({tuple(r[i] for i in at): r for r in rows} for rows in (was, now))
        assert counts[name][1:] == (len(was), len(now.keys() - was.keys()), sum(now[k] != was[k] for k in now.keys() & was.keys()),
                                    len(was.keys() - now.keys()), len(now)), name
    again = incremental.refresh(spark, after, feeds.batch(batch), f"{tmp_path}/again")
    assert all(r.inserted == r.updated == r.deleted == 0 for r in incremental.changes(after, again).collect())
