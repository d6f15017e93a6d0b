"""Values that look nearly right, and exports that must not change what they hold. All rows are made up."""

import csv
from glob import glob

from pyspark.sql import functions as F

from ledgerkpi.functions import parsing
from ledgerkpi.operators.table_rules import review_validation
from ledgerkpi.sources.sinks import export_csv


def test_white_space_and_line_breaks(spark):
    rows = spark.createDataFrame([("\tPaid \n", "5\n", "2025-01-31\n"), (" \t", "5", "2025-01-31"), (None, None, None)],
                                 "label string, number string, day string")
    got = rows.select(parsing.normalise_label("label"), parsing.parse_int("number"), parsing.parse_money("number"),
                      parsing.parse_date("day").cast("string")).collect()
    assert [tuple(r)[:2] for r in got] == [("paid", None), (None, 5), (None, None)]
    assert got[0][2] is None and got[0][3] is None and got[1][3] == "2025-01-31"


def test_blank_severity_breaks_the_check(spark):
    review = [(1, "O1", "", "ann", "approved", None, "2025-01-01"), (2, "O1", "low", "ann", "approved", None, "2025-01-01")]
    rows = spark.createDataFrame(review, "review_id long, issue_key string, severity string, reviewer string, "
                                         "decision string, reviewer_notes string, reviewed_at string")
    got = {tuple(r) for r in review_validation(rows.withColumn("reviewed_at", F.to_timestamp("reviewed_at"))).collect()}
    assert got == {(1, "not_null", "severity"), (1, "check", "severity")}


def test_csv_export_keeps_values_and_counts_rows(spark, scratch):
    keys = [" A1 ", "B\n2", 'C"3', "D4"]
    n = export_csv(spark.createDataFrame([(k,) for k in keys], "key string").repartition(3), f"{scratch}/out", ["key"])
    file, = glob(f"{scratch}/out/*.csv")
    with open(file, newline="") as f:
        assert [r["key"] for r in csv.DictReader(f)] == sorted(keys)
    assert n == 4
