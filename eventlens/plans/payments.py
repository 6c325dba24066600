"""Jobs over payments and provider receipts: matching and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import day_of_seconds
from eventlens.operators import payments as pay
from eventlens.operators.ingest import ingest_receipts as _ingest
from eventlens.sources.tables import read_feed


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return pay.payments(read_feed(spark, base, "order_events")), read_feed(spark, base, "receipts")


def ingest_receipts(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(read_feed(spark, base, "receipts")).valid


def tx_matches(spark: SparkSession, base: str) -> DataFrame:
    """Payment-receipt pairs of one tx_id received within 5 s either way."""
    return pay.tx_interval_join(*_inputs(spark, base))


def tx_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Matched pairs plus payments and receipts left without a partner (5 s rule)."""
    return pay.tx_reconcile(*_inputs(spark, base))


def tx_reconcile_key_only(spark: SparkSession, base: str) -> DataFrame:
    """Reconciliation on tx_id alone, with no time limit."""
    return pay.tx_reconcile(*_inputs(spark, base), tolerance=None)


def unmatched_pays(spark: SparkSession, base: str) -> DataFrame:
    """Payments with no receipt within 5 s."""
    lone = pay.unmatched_pays(*_inputs(spark, base))
    return lone.select(
        F.col("pay_seq").alias("seq"), "order_id", "tx_id", F.col("pay_s").alias("epoch_s")
    )


def unmatched_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Receipts with no payment within 5 s."""
    lone = pay.unmatched_receipts(*_inputs(spark, base))
    return lone.select(
        F.col("receipt_seq").alias("seq"), F.col("r_tx_id").alias("tx_id"), "pay_channel",
        F.col("receipt_s").alias("epoch_s"),
    )


def tx_reconcile_summary(spark: SparkSession, base: str) -> DataFrame:
    """Reconciliation rows per UTC day (of the pay, else the receipt) and status."""
    rows = pay.tx_reconcile(*_inputs(spark, base))
    return rows.groupBy(
        day_of_seconds(F.coalesce(F.col("pay_s"), F.col("receipt_s"))).alias("day"), "status"
    ).agg(F.count(F.lit(1)).alias("rows"))
