"""The four finance feeds and the two log tables, as delivered.

A feed is a table of text values plus three typed delivery columns:
``batch_id`` (the arrival day as ``yyyymmdd``), ``line_no`` (position in the
delivery; higher came later) and ``ingested_at``. Rows equal in
``(batch_id, line_no)`` are copies of one line.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIVERY_COLUMNS = ("batch_id", "line_no")


@dataclass(frozen=True)
class FeedSpec:
    """A feed's stored name, ledger table name, key and delivered columns."""

    name: str
    table: str
    key: str
    columns: tuple[str, ...]


CUSTOMERS = FeedSpec("customer_feed", "customers", "customer_id",
                     ("customer_id", "region", "segment", "signup_date"))
ORDERS = FeedSpec("order_feed", "orders", "order_id",
                  ("order_id", "customer_id", "order_date", "product_category", "quantity",
                   "order_amount", "discount_amount", "status"))
PAYMENTS = FeedSpec("payment_feed", "payments", "payment_id",
                    ("payment_id", "order_id", "payment_date", "payment_method",
                     "payment_status", "payment_amount"))
TARGETS = FeedSpec("kpi_targets", "targets", "metric_date",
                   ("metric_date", "target_revenue", "target_payment_success_rate",
                    "target_order_count"))

FEEDS = (CUSTOMERS, ORDERS, PAYMENTS, TARGETS)
REVIEWS = "investigation_reviews"
LOAD_RUNS = "load_runs"


def feed_schema(spec: FeedSpec) -> T.StructType:
    """Schema of a delivered feed: text values, typed delivery columns."""
    fields = [T.StructField(c, T.StringType()) for c in spec.columns]
    fields += [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType()),
               T.StructField("ingested_at", T.TimestampType())]
    return T.StructType(fields)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """A feed bound by column name: its values as text plus delivery columns."""
    df = read_table(spark, root, spec.name)
    cols = [F.col(c).cast("string").alias(c) for c in spec.columns]
    return df.select(*cols, F.col("batch_id").cast("long").alias("batch_id"),
                     F.col("line_no").cast("long").alias("line_no"),
                     F.col("ingested_at").cast("timestamp").alias("ingested_at"))


@dataclass
class Feeds:
    """The four feeds of one delivery root, read lazily."""

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame
    targets: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(read_feed(spark, root, CUSTOMERS), read_feed(spark, root, ORDERS),
                   read_feed(spark, root, PAYMENTS), read_feed(spark, root, TARGETS))

    def up_to(self, batch_id) -> "Feeds":
        """Rows delivered in batches up to and including ``batch_id`` (int or Column)."""
        return Feeds(*(df.where(F.col("batch_id") <= batch_id) for df in self.frames()))

    def batch(self, batch_id) -> "Feeds":
        """Rows of one batch."""
        return Feeds(*(df.where(F.col("batch_id") == batch_id) for df in self.frames()))

    def frames(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return (self.customers, self.orders, self.payments, self.targets)

    def most_rows(self) -> int:
        """Rows of the largest feed."""
        return max(df.count() for df in self.frames())

    def by_spec(self) -> list[tuple[FeedSpec, DataFrame]]:
        return list(zip(FEEDS, self.frames()))


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A headered CSV read as text and bound by column name, not position; by default all its columns.

    Values keep their white space and quoted line breaks; an empty field is
    null and ``""`` an empty text. As line breaks may lie inside values, each
    file is read by one task: deliver large tables as several files.
    """
    # Spark nulls whatever equals nullValue, by default also "", so it is a text that no file holds.
    df = spark.read.csv(path, header=True, escape='"', inferSchema=False, multiLine=True, nullValue="\0",
                        emptyValue="")
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns or df.columns])


CSV_FILES = {"customer_feed": "customers.csv", "order_feed": "orders.csv",
             "payment_feed": "payments.csv", "kpi_targets": "daily_kpi_targets.csv"}
# A delivery may omit the discount column; the ledger then stores no discount.
CSV_DEFAULTS = {"discount_amount": "0.00"}


def read_csv_delivery(spark: SparkSession, folder: str, batch_id: int | None = None,
                      ingested_at: str | None = None) -> Feeds:
    """The four headered CSV files of a delivery as feeds.

    Columns are bound by header name (any order); an absent discount column
    takes its ledger default. Delivery columns that a file holds are taken from
    it. Else its rows belong to ``batch_id``, arrived at ``ingested_at`` (by
    default now), and ``line_no`` follows the position in the file.
    """
    arrived = F.lit(ingested_at).cast("timestamp") if ingested_at else F.current_timestamp()
    absent = {"batch_id": F.lit(batch_id), "line_no": F.monotonically_increasing_id() + 1, "ingested_at": arrived}
    frames = []
    for spec in FEEDS:
        raw = scan_csv(spark, f"{folder.rstrip('/')}/{CSV_FILES[spec.name]}")
        values = [F.col(c) if c in raw.columns or c not in CSV_DEFAULTS else F.lit(CSV_DEFAULTS[c]).alias(c)
                  for c in spec.columns]
        arrival = [(F.col(c) if c in raw.columns else absent[c]).cast(kind).alias(c)
                   for c, kind in (("batch_id", "long"), ("line_no", "long"), ("ingested_at", "timestamp"))]
        frames.append(raw.select(*values, *arrival))
    return Feeds(*frames)


def scan_table(spark: SparkSession, location: str, format: str = "parquet", **options) -> DataFrame:
    """A stored table read back for analysis (Parquet by default, any source format)."""
    reader = spark.read.format(format)
    if options:
        reader = reader.options(**options)
    return reader.load(location) if location else reader.load()


def read_feed_stream(spark: SparkSession, path: str, spec: FeedSpec,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed arriving as Parquet files in a landing folder, as a stream."""
    reader = spark.readStream.schema(feed_schema(spec))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
