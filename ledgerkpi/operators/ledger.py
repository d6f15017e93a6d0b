"""Batch-by-batch ledger loading, computed set-wise.

Loading batches one at a time (validate, refuse on any violation, else
upsert) makes each batch's fate depend on which earlier batches were accepted,
through the references it must resolve. Running one Spark job per batch would
serialise thousands of jobs, so the accepted set is found as a fixed point:

1. Start from every batch without row-rule violations (not_null, check,
   type, width): those never depend on other batches.
2. Resolve references of the remaining candidates against parents delivered
   in candidate batches up to their own batch (or in the batch itself), plus
   parents already in the ledger. Drop every candidate with an unresolved
   reference.
3. Repeat until nothing is dropped.

Resolution only gets harder as the set shrinks, so no truly accepted batch
is ever dropped; and since a batch only depends on earlier batches, the
fixed point equals the sequential result. Children are joined with their
parents once. What a round then needs is only which earlier batches could
resolve how many references of a batch, so references with the same earlier
batches are one row, and rounds read far fewer rows than were delivered. A
customer holding many orders contributes one row per batch, not one per
order. The accepted set has one row per batch, bounded by the calendar, and
is checkpointed each round to keep the plan short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkpi.operators.table_rules import feed_value_violations
from ledgerkpi.sources.feeds import Feeds


def batch_ids(feeds: Feeds) -> DataFrame:
    """Distinct batch ids present in any of the four feeds."""
    out = None
    for df in feeds.frames():
        b = df.select("batch_id").distinct()
        out = b if out is None else out.unionByName(b)
    return out.distinct()


def row_rule_counts(feeds: Feeds) -> DataFrame:
    """Per batch, the number of not_null, check, type and width violation rows."""
    return feed_value_violations(feeds).groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_violations"))


def _open_references(child: DataFrame, column: str, parent: DataFrame, key: str, stored: DataFrame | None) -> DataFrame:
    """References that only an earlier batch can resolve: (batch_id, earlier, n).

    ``n`` rows of the batch refer to ids that the batches ``earlier`` bring. Ids that are stored or come in the
    batch itself are resolved whatever happens to other batches, and left out.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("ref"), "batch_id").agg(F.count(F.lit(1)).alias("n"))
    if stored is not None:
        refs = refs.join(stored.select(F.col(key).alias("ref")), "ref", "left_anti")
    brought = parent.groupBy(F.col(key).alias("ref")).agg(F.collect_set("batch_id").alias("brought"))
    known = refs.join(brought, "ref", "left").withColumn("brought", F.coalesce("brought", F.array().cast("array<bigint>")))
    earlier = F.array_sort(F.filter("brought", lambda batch: batch < F.col("batch_id")))
    return (known.where(~F.array_contains("brought", F.col("batch_id")))
            .groupBy("batch_id", earlier.alias("earlier")).agg(F.sum("n").alias("n")))


def _unresolved(references: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per batch, the references to ids that no accepted batch brought before: (batch_id, fk_violations)."""
    brings = accepted.select(F.col("batch_id").alias("_from"), F.lit(True).alias("_resolved"))
    judged = (references.withColumn("_from", F.explode_outer("earlier")).join(brings, "_from", "left")
              .groupBy("_id", "batch_id", "n").agg(F.count("_resolved").alias("_resolved")))
    return judged.where("_resolved = 0").groupBy("batch_id").agg(F.sum("n").alias("fk_violations"))


@dataclass
class ReplayResult:
    """Outcome of replaying batches: per-batch decision and the accepted set."""

    batches: DataFrame   # batch_id, accepted, violations
    accepted: DataFrame  # batch_id of accepted batches


def replay(feeds: Feeds, stored: Feeds | None = None) -> ReplayResult:
    """Accept or refuse every batch as if loaded one by one in batch order.

    The ledger starts with the tables of ``stored``, else empty: their rows
    resolve references of every batch and aren't judged again. ``violations``
    is the number of violation rows of a refused batch against the final
    ledger state, 0 for accepted ones.
    """
    candidates = batch_ids(feeds).checkpoint()
    # One row per batch: checkpointed, so the row rules run once.
    row_counts = row_rule_counts(feeds).checkpoint()
    customers, orders = (None, None) if stored is None else (stored.customers, stored.orders)
    references = (_open_references(feeds.orders, "customer_id", feeds.customers, "customer_id", customers)
                  .unionByName(_open_references(feeds.payments, "order_id", feeds.orders, "order_id", orders))
                  .withColumn("_id", F.monotonically_increasing_id()).checkpoint())

    accepted = candidates.join(row_counts, "batch_id", "left_anti").checkpoint()
    while True:  # ends: each round refuses a batch or is the last
        fk = _unresolved(references, accepted).checkpoint()
        refused = fk.join(accepted, "batch_id", "left_semi")
        if refused.isEmpty():
            break
        accepted = accepted.join(refused, "batch_id", "left_anti").checkpoint()

    decided = (candidates.join(accepted.withColumn("accepted", F.lit(True)), "batch_id", "left")
               .join(row_counts, "batch_id", "left").join(fk, "batch_id", "left"))
    is_accepted = F.coalesce(F.col("accepted"), F.lit(False))
    violations = F.when(is_accepted, F.lit(0)).otherwise(
        F.coalesce("row_violations", F.lit(0)) + F.coalesce("fk_violations", F.lit(0)))
    batches = decided.select("batch_id", is_accepted.alias("accepted"),
                             violations.cast("bigint").alias("violations"))
    return ReplayResult(batches, accepted)


def keys_after_each_batch(feed: DataFrame, key: str, accepted: DataFrame,
                          batches: DataFrame, name: str) -> DataFrame:
    """Per batch, the number of distinct keys loaded by accepted batches up to it.

    Each key is counted at its first accepted batch; a running sum over the
    batches (one row per batch, calendar-bounded) gives the ledger size.
    """
    firsts = (feed.join(accepted, "batch_id", "left_semi")
              .groupBy(key).agg(F.min("batch_id").alias("batch_id"))
              .groupBy("batch_id").agg(F.count(F.lit(1)).alias("_new")))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return (batches.select("batch_id").join(firsts, "batch_id", "left")
            .select("batch_id", F.sum(F.coalesce("_new", F.lit(0))).over(w).cast("bigint").alias(name)))


def ledger_replay(feeds: Feeds) -> DataFrame:
    """Per batch: accepted, violations, and distinct orders and payments after it."""
    result = replay(feeds)
    every = batch_ids(feeds)
    orders = keys_after_each_batch(feeds.orders, "order_id", result.accepted, every, "orders_after")
    payments = keys_after_each_batch(feeds.payments, "payment_id", result.accepted, every,
                                     "payments_after")
    return (result.batches.join(orders, "batch_id").join(payments, "batch_id")
            .select("batch_id", "accepted", "violations", "orders_after", "payments_after"))


def accepted_rows(feeds: Feeds, accepted: DataFrame) -> Feeds:
    """The rows of accepted batches only."""
    keep = accepted.select("batch_id")
    return Feeds(*(df.join(keep, "batch_id", "left_semi") for df in feeds.frames()))
