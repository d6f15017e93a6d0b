"""One customer can hold a large share of all orders."""

from pyspark.sql import functions as F

from ledgerkpi.operators import quality


def test_orders_of_one_unknown_customer_are_dealt_to_several_tasks(spark):
    orders = spark.range(1000).select(F.format_string("O%d", "id").alias("order_id"), F.lit("C1").alias("customer_id"))
    customers = spark.createDataFrame([("C2",)], "customer_id string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = quality.order_without_customer(orders, customers).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({r.issue_key for r in found}) == len(found) == 1000
    assert len({r.task for r in found}) > 2
