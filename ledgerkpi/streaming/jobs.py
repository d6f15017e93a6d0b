"""Streaming jobs over landing folders of feed files.

Each job is one streaming query. A micro-batch types its new rows and stores the columns that the job needs. The
job's table is then computed from all stored rows by the same operators as in the batch queries, so once every row
has arrived both are equal:

=====================  ===========================================
job                    batch query it converges to
=====================  ===========================================
OrderLedgerJob         upsert_orders (no batch limit)
DailyKpisJob           daily_kpis
RevenueAnomaliesJob    revenue_anomalies
PaymentSummaryJob      payment_summary
UnpaidOrdersJob        order_without_payment
QualityIssuesDatedJob  quality_issues_dated
BatchValidationJob     feed_validation_report
=====================  ===========================================

A row arriving after a newer version of its record loses to it, and a line arriving twice changes no record. A
restart resumes from the checkpoint: a micro-batch that was interrupted is repeated, and what it stored is ignored.

Rows are stored as Parquet files and read as in any batch query, so no executor has to hold the records between
micro-batches. Each micro-batch reads all of them: choose a trigger interval that suits the size of the ledger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerkpi.operators import breakdowns, kpis, quality, staging
from ledgerkpi.operators.table_rules import breaks_value_rule, value_failures
from ledgerkpi.operators.versions import latest_per_key
from ledgerkpi.session import ROWS_PER_TASK, task_settings
from ledgerkpi.sources.feeds import CUSTOMERS, DELIVERY_COLUMNS, FEEDS, ORDERS, PAYMENTS, FeedSpec, read_feed_stream


class FeedStreamJob:
    """Keeps one table current while files arrive in ``<landing_root>/<feed name>``.

    The table has two places under ``work_root``, written in turn. Each finished micro-batch notes where its
    table lies, so readers never see one half written; a read may take as long as the next micro-batch. It also
    notes where the rows received so far lie. Once these are more than ``max_places``, they are stored anew as one.
    """

    feeds: tuple[FeedSpec, ...] = ()
    max_places = 50
    #: Scans and shuffles get so many partitions that each holds about this many stored rows, however many there are.
    rows_per_partition = ROWS_PER_TASK

    def __init__(self, spark: SparkSession, landing_root: str, work_root: str, max_files_per_trigger: int | None = 1):
        self.spark = spark
        self.landing = landing_root.rstrip("/")
        self.work = work_root.rstrip("/")
        self.max_files = max_files_per_trigger

    def stream(self, spec: FeedSpec) -> DataFrame:
        return read_feed_stream(self.spark, f"{self.landing}/{spec.name}", spec, self.max_files)

    def arriving(self) -> DataFrame:
        """The stream of rows to store."""
        raise NotImplementedError

    def condensed(self, received: DataFrame) -> DataFrame:
        """The stored rows without those that can't change the table any more."""
        raise NotImplementedError

    def table(self, received: DataFrame) -> DataFrame:
        """The job's table, from all rows stored up to a micro-batch."""
        raise NotImplementedError

    def _finished(self, before: int | None = None) -> Row | None:
        """What the last finished micro-batch (before the given one) noted: its table's place and its rows' places."""
        notes = self.spark.read.schema("epoch long, place string, rows array<string>").parquet(f"{self.work}/finished")
        if before is not None:
            notes = notes.where(F.col("epoch") < before)
        return notes.agg(F.max_by(F.struct("place", "rows"), "epoch")).first()[0]

    def run(self, available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
        """Start the query; with ``available_now`` wait until all that has landed is processed."""
        places = f"{self.work}/tables/{uuid.uuid4().hex}"
        least = self.spark.conf.get("spark.sql.shuffle.partitions")

        def replace_table(new: DataFrame, epoch: int) -> None:
            spark = new.sparkSession  # the query's own copy of the session, so its settings change no other work
            last = self._finished(epoch) if epoch else None
            rows = [*(last["rows"] if last else []), f"{places}/rows-{epoch}"]
            new.write.option("maxRecordsPerFile", self.rows_per_partition).parquet(rows[-1])
            received = spark.read.schema(new.schema).parquet(*rows)
            spark.conf.set("spark.sql.shuffle.partitions", least)
            for name, value in task_settings(spark, received.count(), self.rows_per_partition).items():
                spark.conf.set(name, value)
            if len(rows) > self.max_places:
                rows = [f"{places}/condensed-{epoch}"]
                self.condensed(received).select(*new.columns).write.option(
                    "maxRecordsPerFile", self.rows_per_partition).parquet(rows[0])
                received = spark.read.schema(new.schema).parquet(*rows)
            place = f"{places}/{epoch % 2}"
            self.table(received).write.mode("overwrite").parquet(place)
            finished = self.spark.range(1).select(
                F.lit(epoch).cast("long").alias("epoch"), F.lit(place).alias("place"), F.array(*map(F.lit, rows)).alias("rows"))
            finished.coalesce(1).write.mode("append").parquet(f"{self.work}/finished")

        trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
        query = (self.arriving().writeStream.foreachBatch(replace_table)
                 .option("checkpointLocation", f"{self.work}/checkpoint").trigger(**trigger).start())
        if available_now:
            query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        """The table after the last finished micro-batch; an error if none has finished yet."""
        return self.spark.read.parquet(self._finished()["place"])


class _RecordsJob(FeedStreamJob):
    """A job whose table follows from the current version of each record of its feeds."""

    #: How each feed's rows are typed, and the columns to keep beside the key.
    records: dict[FeedSpec, tuple[Callable[[DataFrame], DataFrame], tuple[str, ...]]] = {}

    def _columns(self, spec: FeedSpec) -> list[str]:
        return list(dict.fromkeys((spec.key, *self.records[spec][1], *DELIVERY_COLUMNS)))

    def arriving(self) -> DataFrame:
        rows = [self.records[spec][0](self.stream(spec)).select(F.lit(spec.table).alias("feed"), *self._columns(spec))
                for spec in self.records]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)

    def condensed(self, received: DataFrame) -> DataFrame:
        rows = [self.current(received, spec).withColumn("feed", F.lit(spec.table)) for spec in self.records]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)

    def current(self, received: DataFrame, spec: FeedSpec) -> DataFrame:
        return latest_per_key(received.where(F.col("feed") == spec.table).select(*self._columns(spec)), spec.key)

    @property
    def feeds(self) -> tuple[FeedSpec, ...]:
        return tuple(self.records)


class OrderLedgerJob(_RecordsJob):
    """The delivered text of every order's current version."""

    records = {ORDERS: (lambda rows: rows, ORDERS.columns)}

    def table(self, received: DataFrame) -> DataFrame:
        return self.current(received, ORDERS).select(*ORDERS.columns, "batch_id", "line_no")


class DailyKpisJob(_RecordsJob):
    """Staging KPIs of each day; a late row or a new version changes past days."""

    records = {ORDERS: (staging.stage_orders, ("order_id", "customer_id", "order_date", "status", "order_amount",
                                               "discount_amount")),
               PAYMENTS: (staging.stage_payments, ("order_id", "payment_status"))}

    def table(self, received: DataFrame) -> DataFrame:
        return kpis.daily_kpis(self.current(received, ORDERS), self.current(received, PAYMENTS))


class RevenueAnomaliesJob(DailyKpisJob):
    """Anomaly classes of each day; a changed day reclassifies those after it."""

    def table(self, received: DataFrame) -> DataFrame:
        return kpis.anomalies(super().table(received))


class UnpaidOrdersJob(_RecordsJob):
    """Orders without any current payment; they leave the table when one arrives."""

    records = {ORDERS: (staging.stage_orders, ("order_id",)), PAYMENTS: (staging.stage_payments, ("order_id",))}

    def table(self, received: DataFrame) -> DataFrame:
        # Only an order's id matters, and all its versions share it, so none has to be chosen.
        orders = received.where(F.col("feed") == ORDERS.table).select("order_id").distinct()
        return quality.order_without_payment(orders, self.current(received, PAYMENTS))


class PaymentSummaryJob(_RecordsJob):
    """Payment counts and amounts per day and status; a new version moves a payment to its new group."""

    records = {PAYMENTS: (staging.stage_payments, ("payment_date", "payment_status", "payment_amount"))}

    def table(self, received: DataFrame) -> DataFrame:
        return breakdowns.payment_summary(self.current(received, PAYMENTS))


class QualityIssuesDatedJob(_RecordsJob):
    """The ledger's dated issues; a late payment or a corrected amount removes its issue."""

    records = {ORDERS: (staging.conform_orders, ("order_id", "order_date", "order_amount", "discount_amount")),
               PAYMENTS: (staging.conform_payments, ("payment_id", "order_id", "payment_date", "payment_amount"))}

    def table(self, received: DataFrame) -> DataFrame:
        return quality.quality_issues_dated(self.current(received, ORDERS), self.current(received, PAYMENTS))


class BatchValidationJob(FeedStreamJob):
    """Violations per batch, table and rule.

    Stored are the rows that break a value rule, those that refer to an id, and which batches bring that id. A
    parent in the same or an earlier batch clears a reference; a later one doesn't.
    """

    feeds = FEEDS
    #: The column by which a table's rows refer to a parent, and the table that refers to a feed's own ids.
    refers = {ORDERS: "customer_id", PAYMENTS: "order_id"}
    referred_by = {CUSTOMERS: ORDERS, ORDERS: PAYMENTS}

    def _marks(self, spec: FeedSpec) -> DataFrame:
        def mark(table: str, rule: Column, ref: Column, rows: int) -> Column:
            return F.struct(F.lit(table).alias("table_name"), rule.alias("rule"), ref.alias("ref"),
                            F.lit(rows).cast("bigint").alias("rows"))

        key = F.lit("foreign_key")
        none = F.array().cast("array<struct<table_name: string, rule: string, ref: string, rows: bigint>>")
        marks = [F.when(F.col("broken"), F.transform(
            value_failures(spec), lambda f: mark(spec.table, f["rule"], F.lit(None).cast("string"), 1))).otherwise(none)]
        if spec in self.refers:
            ref = F.col(self.refers[spec])
            marks.append(F.when(ref.isNotNull(), F.array(mark(spec.table, key, ref, 1))).otherwise(none))
        if spec in self.referred_by:
            marks.append(F.array(mark(self.referred_by[spec].table, key, F.col(spec.key), 0)))
        # Known before the arrays are built, as few rows break a rule and listing what they break is slow.
        rows = self.stream(spec).withColumn("broken", breaks_value_rule(spec))
        return rows.select("batch_id", F.explode(F.concat(*marks)).alias("mark")).select("batch_id", "mark.*")

    def arriving(self) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._marks, self.feeds))

    def condensed(self, received: DataFrame) -> DataFrame:
        # Rows that bring an id count 0, so they stay apart from those that refer to it.
        brings = F.col("rows") == 0
        return received.groupBy("table_name", "rule", "ref", "batch_id", brings).agg(F.sum("rows").alias("rows"))

    def table(self, received: DataFrame) -> DataFrame:
        is_reference = F.col("rule") == "foreign_key"
        references = received.where(is_reference)
        first = references.where("rows = 0").groupBy("table_name", "ref").agg(F.min("batch_id").alias("first_batch"))
        # Counted per batch before the join, so an id to which many rows refer is spread.
        referring = references.where("rows > 0").groupBy("table_name", "ref", "batch_id").agg(F.sum("rows").alias("rows"))
        unresolved = referring.join(first, ["table_name", "ref"], "left").where(
            F.col("first_batch").isNull() | (F.col("first_batch") > F.col("batch_id")))
        counts = received.where(~is_reference).select("batch_id", "table_name", "rule", "rows").unionByName(
            unresolved.select("batch_id", "table_name", F.lit("foreign_key").alias("rule"), "rows"))
        return counts.groupBy("batch_id", "table_name", "rule").agg(F.sum("rows").alias("violations"))
