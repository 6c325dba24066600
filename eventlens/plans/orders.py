"""Jobs over the order event log: payment pattern, status, deadlines and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import day_of_seconds
from eventlens.operators import orders
from eventlens.operators.ingest import ingest_orders as _ingest
from eventlens.sources.tables import read_feed

# Rank error of the approximate percentiles is about count / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def order_events(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "order_events")


def ingest_orders(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(order_events(spark, base)).valid


def order_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Create followed by a pay within 15 minutes, else timeout (two tags)."""
    return orders.order_pay_pattern(order_events(spark, base))


def order_status(spark: SparkSession, base: str) -> DataFrame:
    """Paid in time, paid late, never paid, or paid without a create."""
    return orders.order_status(order_events(spark, base)).drop("_t")


def order_deadline_check(spark: SparkSession, base: str) -> DataFrame:
    """Paid or timed out at the 15-minute deadline, for orders created before any pay."""
    return orders.order_deadline_check(order_events(spark, base))


def order_pay_delay(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from earliest create to earliest pay per order."""
    return orders.order_pay_delay(order_events(spark, base))


def order_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders per UTC day and outcome."""
    return orders.status_by_day(orders.order_status(order_events(spark, base)))


def pay_delay_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate daily 50th, 95th and 99th percentiles of the payment delay."""
    delays = orders.order_pay_delay(order_events(spark, base))
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    daily = delays.groupBy(day_of_seconds("create_s").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return daily.select(
        "day", "orders",
        F.col("_q")[0].cast("bigint").alias("p50_s"),
        F.col("_q")[1].cast("bigint").alias("p95_s"),
        F.col("_q")[2].cast("bigint").alias("p99_s"),
    )
