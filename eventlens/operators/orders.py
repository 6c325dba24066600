"""Order payment outcomes.

Creates and pays are rows whose stripped ``event_type`` is exactly ``create``
or ``pay`` (so ``PAY`` is ignored).  Everything is per-order aggregation: the
earliest create and the earliest pay, each as the smallest ``(epoch_s, seq)``
pair, which ignores repeated lines and stays partial-aggregation friendly even
when one order carries many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import day_of_seconds, is_exactly

TIMEOUT = 900

PAID, PAID_LATE, UNPAID, NO_CREATE = (
    "payed successfully",
    "payed but already timeout",
    "order timeout",
    "already payed but not found create",
)


def _stamp() -> Column:
    return F.struct(F.col("epoch_s").alias("t"), F.col("seq").alias("seq"))


def order_sides(df: DataFrame) -> DataFrame:
    """Per order: earliest create ``c`` and earliest pay ``p`` (structs of t, seq),
    plus the smallest seq among creates and among pays."""
    is_create = is_exactly("event_type", "create")
    is_pay = is_exactly("event_type", "pay")
    return (
        df.where((is_create | is_pay) & F.col("order_id").isNotNull() & F.col("epoch_s").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_create, _stamp())).alias("c"),
            F.min(F.when(is_pay, _stamp())).alias("p"),
            F.min(F.when(is_create, F.col("seq"))).alias("c_first_seq"),
            F.min(F.when(is_pay, F.col("seq"))).alias("p_first_seq"),
        )
    )


def order_status(df: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """Four-way outcome per order: paid in time, paid late, never paid, or paid
    without a create.  A pay that arrived before its create counts as paid."""
    s = order_sides(df)
    both = F.col("c").isNotNull() & F.col("p").isNotNull()
    in_time = (F.col("p.seq") < F.col("c.seq")) | (F.col("p.t") - F.col("c.t") < timeout)
    msg = (
        F.when(both & in_time, F.lit(PAID))
        .when(both, F.lit(PAID_LATE))
        .when(F.col("c").isNotNull(), F.lit(UNPAID))
        .otherwise(F.lit(NO_CREATE))
    )
    return s.select(
        "order_id",
        msg.alias("msg"),
        F.when(msg == PAID, "payed").otherwise("timeout").alias("tag"),
        F.coalesce(F.col("c.t"), F.col("p.t")).alias("_t"),
    )


def order_pay_pattern(df: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """Create followed by a pay: the first create and the first pay after it
    (by time, then seq; rows between are skipped).  A gap under ``timeout``
    gives ``pay Success``/``payed``, otherwise ``timeout``/``timeout``.  Orders
    without a create give nothing."""
    is_create = is_exactly("event_type", "create")
    is_pay = is_exactly("event_type", "pay")
    valid = df.where(F.col("order_id").isNotNull() & F.col("epoch_s").isNotNull())
    firsts = valid.where(is_create).groupBy("order_id").agg(F.min(_stamp()).alias("c"))
    after = (
        valid.where(is_pay)
        .select("order_id", _stamp().alias("p"))
        .join(firsts, "order_id")
        .where(F.col("p") > F.col("c"))
        .groupBy("order_id")
        .agg(F.min("p").alias("p"))
    )
    joined = firsts.join(after, "order_id", "left")
    ok = F.col("p").isNotNull() & (F.col("p.t") - F.col("c.t") < timeout)
    return joined.select(
        "order_id",
        F.when(ok, "pay Success").otherwise("timeout").alias("msg"),
        F.when(ok, "payed").otherwise("timeout").alias("tag"),
    )


def order_deadlines(df: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """At the deadline (``deadline_s``) of orders whose create arrived before any pay: paid
    (pay at most ``timeout`` after the create) or timed out."""
    s = order_sides(df).where(
        F.col("c").isNotNull()
        & (F.col("p_first_seq").isNull() | (F.col("p_first_seq") >= F.col("c_first_seq")))
    )
    paid = F.col("p").isNotNull() & (F.col("p.t") <= F.col("c.t") + F.lit(timeout))
    return s.select(
        "order_id",
        F.when(paid, "order payed successfully").otherwise("order timeout").alias("msg"),
        (F.col("c.t") + F.lit(timeout)).alias("deadline_s"),
    )


def order_deadline_check(df: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    return order_deadlines(df, timeout).drop("deadline_s")


def order_pay_delay(df: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """Seconds from the earliest create to the earliest pay, per order with both."""
    s = order_sides(df).where(F.col("c").isNotNull() & F.col("p").isNotNull())
    delay = F.col("p.t") - F.col("c.t")
    return s.select(
        "order_id",
        F.col("c.t").alias("create_s"),
        F.col("p.t").alias("pay_s"),
        delay.alias("delay_s"),
        (delay >= timeout).alias("late"),
    )


def status_by_day(status: DataFrame) -> DataFrame:
    """Orders per (UTC day of the earliest create, else pay; outcome)."""
    return status.groupBy(day_of_seconds("_t").alias("day"), "msg").agg(
        F.count(F.lit(1)).alias("orders")
    )
