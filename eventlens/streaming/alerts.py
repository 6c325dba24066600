"""The alert feed as it grows: four streams that add to one table.

Each log has a stream of its own, with its own state, checkpoint and wait for late rows, so a
log that falls behind holds up no alerts of the others.  Every stream keeps its part of
the table merged by the alert itself.  A batch that is repeated after a stop therefore
adds nothing twice.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans.alerts import ALERT, burst_alerts, click_alerts, partner_alerts, unpaid_alerts
from eventlens.streaming import jobs, sinks

PARTS = ["logins", "clicks", "orders", "payments"]


def alert_streams(
    logins: DataFrame, clicks: DataFrame, orders: DataFrame, receipts: DataFrame,
    login_wait: str = jobs.LATE_ATTEMPTS, order_wait: str = jobs.LATE_PAYMENTS,
) -> dict[str, DataFrame]:
    """Alerts per part of the table.

    Bursts and order deadlines are decided once, when event time is ``login_wait`` or
    ``order_wait`` past them; rows that come later than that are ignored.
    """
    return {
        "logins": burst_alerts(jobs.login_bursts_stream(logins, delay=login_wait)),
        "clicks": click_alerts(jobs.click_warnings(jobs.capped_clicks_stream(clicks))),
        "orders": unpaid_alerts(jobs.order_deadlines_stream(orders, delay=order_wait)),
        "payments": partner_alerts(jobs.tx_reconcile_stream(orders, receipts, delay=order_wait)),
    }


def start_alert_feed(
    streams: dict[str, DataFrame], output: str, checkpoint: str, trigger: str | None = "availableNow"
) -> list[StreamingQuery]:
    """Add the alerts of every stream to the table at ``output``."""
    return [
        sinks.upsert_latest(alerts, os.path.join(output, part), ALERT, os.path.join(checkpoint, part), "append", trigger)
        for part, alerts in streams.items()
    ]


def read_alerts(spark: SparkSession, output: str, parts: list[str] = PARTS) -> DataFrame:
    """All alerts so far; the table can be read while the streams run."""
    return reduce(DataFrame.union, [sinks.read_latest(spark, os.path.join(output, part), ALERT) for part in parts])
