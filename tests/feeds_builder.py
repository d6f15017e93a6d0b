"""Small feeds built by the tests, written like the delivered tables."""

from __future__ import annotations

import datetime as dt

from ledgerkpi.sources.feeds import CUSTOMERS, ORDERS, PAYMENTS, TARGETS, feed_schema

REVIEW_SCHEMA = ("review_id bigint, issue_key string, severity string, reviewer string, "
                 "decision string, reviewer_notes string, reviewed_at timestamp")
RUN_SCHEMA = ("run_id bigint, batch_id bigint, started_at timestamp, finished_at timestamp, "
              "status string, orders_loaded int, payments_loaded int, issues_exported int, "
              "error_message string")


def _rows(values, batch_id):
    """Attach delivery columns: batch, line number and arrival time in line order."""
    day = dt.datetime.strptime(str(batch_id), "%Y%m%d")
    out = []
    for i, v in enumerate(values, start=1):
        if len(v) and isinstance(v[-1], tuple):
            *vals, (b, line) = v
            day_b = dt.datetime.strptime(str(b), "%Y%m%d")
            out.append(tuple(vals) + (b, line, day_b + dt.timedelta(minutes=line)))
        else:
            out.append(tuple(v) + (batch_id, i, day + dt.timedelta(minutes=i)))
    return out


def write_feeds(spark, root, customers=(), orders=(), payments=(), targets=(), batch_id=20260201,
                reviews=(), runs=()):
    """Write the four feeds (and optional logs) under ``root`` as Parquet tables.

    Each value row is a tuple of texts; a trailing ``(batch_id, line_no)``
    tuple overrides the default delivery position.
    """
    for spec, values in ((CUSTOMERS, customers), (ORDERS, orders), (PAYMENTS, payments),
                         (TARGETS, targets)):
        df = spark.createDataFrame(_rows(values, batch_id), feed_schema(spec))
        df.write.mode("overwrite").parquet(f"{root}/{spec.name}.parquet")
    spark.createDataFrame(list(reviews), REVIEW_SCHEMA).write.mode("overwrite").parquet(
        f"{root}/investigation_reviews.parquet")
    spark.createDataFrame(list(runs), RUN_SCHEMA).write.mode("overwrite").parquet(
        f"{root}/load_runs.parquet")
    return root
