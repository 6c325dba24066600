"""Matching payments with provider receipts.

A payment is an order event with a non-empty transaction id (the event type is
not tested); every receipt counts.  They match on exactly equal ``tx_id`` with
the receipt time within ``[pay - tolerance, pay + tolerance]``.

The band join adds a coarse time bucket to the equi-join key: receipts fall in
one bucket, payments are copied to the (at most two) buckets their band
touches.  A transaction id with very many rows is then split by time and only
rows that can match are compared, instead of every pay against every receipt
of that id.  Each (pay, receipt) pair is still produced exactly once, because
the receipt lives in exactly one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div

TOLERANCE = 5
BUCKET = 3600
MATCHED, UNMATCHED_PAYS, UNMATCHED_RECEIPTS = "matched", "unmatchedPays", "unmatchedReceipts"

PAIR_COLUMNS = ["tx_id", "order_id", "pay_s", "pay_seq", "pay_channel", "receipt_s", "receipt_seq"]


def payments(orders: DataFrame) -> DataFrame:
    """Order events carrying a transaction id, as (pay_seq, order_id, tx_id, pay_s)."""
    return orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).select(
        F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.col("epoch_s").alias("pay_s")
    )


def receipt_rows(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        F.col("seq").alias("receipt_seq"),
        F.col("tx_id").alias("r_tx_id"),
        "pay_channel",
        F.col("epoch_s").alias("receipt_s"),
    )


def tx_interval_join(
    pays: DataFrame, receipts: DataFrame, tolerance: int = TOLERANCE, bucket: int = BUCKET
) -> DataFrame:
    """Every (payment, receipt) pair with equal tx_id and receipt time within
    ``tolerance`` seconds of the pay time, both bounds included."""
    bucket = max(bucket, 2 * tolerance + 1)
    p = pays.withColumn(
        "_b",
        F.explode(
            F.sequence(
                floor_div(F.col("pay_s") - F.lit(tolerance), bucket),
                floor_div(F.col("pay_s") + F.lit(tolerance), bucket),
            )
        ),
    )
    r = receipt_rows(receipts).withColumn("_b", floor_div("receipt_s", bucket))
    cond = (
        (p["tx_id"] == r["r_tx_id"])
        & (p["_b"] == r["_b"])
        & r["receipt_s"].between(p["pay_s"] - F.lit(tolerance), p["pay_s"] + F.lit(tolerance))
    )
    return p.join(r, cond, "inner").select(*PAIR_COLUMNS)


def _spread(rows: DataFrame, tolerance: int, bucket: int) -> DataFrame:
    """A copy of each row for every time bucket that lies within ``tolerance`` seconds."""
    copies = F.explode(F.sequence(floor_div(F.col("t") - tolerance, bucket), floor_div(F.col("t") + tolerance, bucket)))
    return rows.select("*", copies.alias("bucket"))


def without_partner(rows: DataFrame, others: DataFrame, tolerance: int, bucket: int = BUCKET) -> DataFrame:
    """Rows (tx_id, t, ...) with none of ``others`` (tx_id, t) within ``tolerance`` seconds.

    Both sides meet in short time buckets, so the rows of one id are spread over many tasks.
    Rows without a time have no partner.
    """
    bucket = max(bucket, 2 * tolerance + 1)
    near = _spread(others.select("tx_id", "t").where("t is not null").distinct(), tolerance, bucket)
    near = near.select(F.col("tx_id").alias("other_id"), F.col("t").alias("other_t"), F.col("bucket").alias("other_bucket"))
    own = rows.withColumn("bucket", floor_div("t", bucket))
    same = (
        (F.col("tx_id") == F.col("other_id")) & (F.col("bucket") == F.col("other_bucket"))
        & F.col("other_t").between(F.col("t") - tolerance, F.col("t") + tolerance)
    )
    return own.join(near, same, "left_anti").drop("bucket")


def unmatched_pays(pays: DataFrame, receipts: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Payments with no receipt of their tx_id within the tolerance."""
    others = receipts.select("tx_id", F.col("epoch_s").alias("t"))
    return without_partner(pays.withColumn("t", F.col("pay_s")), others, tolerance).drop("t")


def unmatched_receipts(pays: DataFrame, receipts: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Receipts with no payment of their tx_id within the tolerance."""
    rows = receipt_rows(receipts).withColumnRenamed("r_tx_id", "tx_id").withColumn("t", F.col("receipt_s"))
    others = pays.select("tx_id", F.col("pay_s").alias("t"))
    return without_partner(rows, others, tolerance).drop("t").withColumnRenamed("tx_id", "r_tx_id")


def tx_reconcile(pays: DataFrame, receipts: DataFrame, tolerance: int | None = TOLERANCE) -> DataFrame:
    """Matched pairs plus leftover payments and receipts, labelled in ``status``.

    With a tolerance, pairs and leftovers are found in time buckets, so one transaction id with
    very many rows is spread over tasks.  ``tolerance=None`` matches on the transaction id alone:
    one full outer join, whose pairs of a hot id are the result itself.
    """
    if tolerance is not None:
        absent = lambda name, kind: F.lit(None).cast(kind).alias(name)
        pairs = tx_interval_join(pays, receipts, tolerance).select("*", F.lit(MATCHED).alias("status"))
        paid = unmatched_pays(pays, receipts, tolerance).select(
            "tx_id", "order_id", "pay_s", "pay_seq", absent("pay_channel", "string"), absent("receipt_s", "long"),
            absent("receipt_seq", "long"), F.lit(UNMATCHED_PAYS).alias("status"),
        )
        received = unmatched_receipts(pays, receipts, tolerance).select(
            F.col("r_tx_id").alias("tx_id"), absent("order_id", "long"), absent("pay_s", "long"), absent("pay_seq", "long"),
            "pay_channel", "receipt_s", "receipt_seq", F.lit(UNMATCHED_RECEIPTS).alias("status"),
        )
        return pairs.unionByName(paid).unionByName(received)
    r = receipt_rows(receipts)
    status = (
        F.when(F.col("pay_seq").isNull(), F.lit(UNMATCHED_RECEIPTS))
        .when(F.col("receipt_seq").isNull(), F.lit(UNMATCHED_PAYS))
        .otherwise(F.lit(MATCHED))
    )
    return pays.join(r, pays["tx_id"] == r["r_tx_id"], "full_outer").select(
        F.coalesce(F.col("tx_id"), F.col("r_tx_id")).alias("tx_id"),
        "order_id", "pay_s", "pay_seq", "pay_channel", "receipt_s", "receipt_seq",
        status.alias("status"),
    )
