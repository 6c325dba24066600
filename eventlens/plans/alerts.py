"""One feed of alerts for the staff on duty, from four event logs.

An alert is a row (kind, subject, alert_s, msg).  The functions that shape alerts take the
results of the login, click, order and payment jobs, whether these are batches or streams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import orders, payments
from eventlens.plans.ads import ad_blacklist_warnings
from eventlens.plans.logins import login_fail_bursts
from eventlens.sources.tables import read_feed

ALERT = ["kind", "subject", "alert_s", "msg"]
BURST_SPAN = 2


def _alerts(rows: DataFrame, kind: Column, subject: Column, second: Column, msg: str | Column = "msg") -> DataFrame:
    columns = [kind, subject.cast("string"), second.cast("bigint"), F.col(msg) if isinstance(msg, str) else msg]
    return rows.select(*[column.alias(name) for column, name in zip(columns, ALERT)])


def burst_alerts(bursts: DataFrame) -> DataFrame:
    """Bursts of failed logins, known when their span ends."""
    return _alerts(bursts, F.lit("login_fail_bursts"), F.col("user_id"), F.col("first_fail_s") + BURST_SPAN)


def click_alerts(warnings: DataFrame) -> DataFrame:
    """Users over the click limit of an ad; the subject is ``user:ad``."""
    return _alerts(warnings, F.lit("ad_blacklist_warnings"), F.concat_ws(":", "user_id", "ad_id"), F.col("epoch_s"))


def unpaid_alerts(decisions: DataFrame) -> DataFrame:
    """Orders that were not paid by their deadline."""
    unpaid = decisions.where(F.col("msg") == orders.UNPAID)
    return _alerts(unpaid, F.lit("order_deadline_check"), F.col("order_id"), F.col("deadline_s"))


def partner_alerts(reconciled: DataFrame, tolerance: int = 5) -> DataFrame:
    """Payments and receipts without a partner, known once none can come within ``tolerance``."""
    kind = F.when(F.col("status") == "unmatchedPays", "unmatched_pays").otherwise("unmatched_receipts")
    alone = reconciled.where(F.col("status") != "matched")
    return _alerts(alone, kind, F.col("tx_id"), F.coalesce("pay_s", "receipt_s") + tolerance, "status")


def alert_feed(spark: SparkSession, base: str) -> DataFrame:
    """All alerts of the stored feeds; alerts that are equal in every column count once."""
    events = read_feed(spark, base, "order_events")
    parts = [
        burst_alerts(login_fail_bursts(spark, base)),
        click_alerts(ad_blacklist_warnings(spark, base)),
        unpaid_alerts(orders.order_deadlines(events)),
        partner_alerts(payments.tx_reconcile(payments.payments(events), read_feed(spark, base, "receipts"))),
    ]
    return reduce(DataFrame.union, parts).distinct()
