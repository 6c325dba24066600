"""Jobs over the login attempt log: failure alerts and daily attack summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import day_of_seconds, floor_div, is_exactly
from eventlens.operators import logins
from eventlens.operators.ingest import ingest_logins as _ingest
from eventlens.operators.scan import with_previous, with_running
from eventlens.sources.tables import read_feed


def login_events(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "login_events")


def ingest_logins(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(login_events(spark, base)).valid


def _known(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull() & F.col("seq").isNotNull())


def login_fail_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Arrival-order alerts on two adjacent failures less than 2 s apart."""
    return logins.login_fail_pairs(_known(login_events(spark, base)))


def login_fail_pattern_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Event-time alerts on two strictly consecutive failures 0 to 2 s apart."""
    return logins.login_fail_pattern(_known(login_events(spark, base)))


def login_fail_bursts(spark: SparkSession, base: str) -> DataFrame:
    """One alert per burst of at least two failures within 2 s of its first."""
    return logins.login_fail_bursts(_known(login_events(spark, base)))


def login_alert_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per account and UTC day: arrival-order alerts, first and last alert time."""
    alerts = login_fail_alerts(spark, base)
    return alerts.groupBy("user_id", day_of_seconds("last_fail_s").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("last_fail_s").alias("first_alert_s"),
        F.max("last_fail_s").alias("last_alert_s"),
    )


def login_attack_sources(spark: SparkSession, base: str) -> DataFrame:
    """Per client address and UTC day with at least one failure: failed and total
    attempts, distinct accounts that failed from it, first and last failure time.

    Shows where attacks come from; a count-and-distinct aggregate, so a hot
    address is combined map-side and its distinct accounts spread by account.
    """
    rows = login_events(spark, base).where(F.col("epoch_s").isNotNull())
    fail = is_exactly("event_type", "fail")
    return (
        rows.groupBy("ip", day_of_seconds("epoch_s").alias("day"))
        .agg(
            F.count_if(fail).alias("fails"),
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct(F.when(fail, F.col("user_id"))).alias("accounts"),
            F.min(F.when(fail, F.col("epoch_s"))).alias("first_fail_s"),
            F.max(F.when(fail, F.col("epoch_s"))).alias("last_fail_s"),
        )
        .where(F.col("fails") > 0)
    )


def account_takeovers(spark: SparkSession, base: str) -> DataFrame:
    """Successful logins from an address that is new to the account, after failure alerts.

    ``alerts`` counts the event-time alerts since the account's success before.
    """
    rows = _known(login_events(spark, base))
    alerts = logins.login_fail_pattern(rows).select(F.col("last_seq").alias("seq"), F.lit(1).alias("alert"))
    day = floor_div("epoch_s", 86400)
    marked = rows.join(alerts, "seq", "left").withColumn("at", F.struct("epoch_s", "seq"))
    counted = with_running(marked, ["user_id"], "at", day, {"so_far": ("sum", F.col("alert"))}, inclusive=False)
    successes = counted.where(is_exactly("event_type", "success"))
    since = F.col("so_far") - F.coalesce("before.so_far", F.lit(0))
    suspected = with_previous(successes, ["user_id"], ["epoch_s", "seq"], day, ["so_far"], out="before").select(
        "user_id", "seq", "epoch_s", "ip", since.cast("long").alias("alerts")
    )
    known = rows.where(is_exactly("event_type", "success") & F.col("ip").isNotNull())
    first_uses = known.groupBy("user_id", "ip").agg(F.min(F.struct("epoch_s", "seq")).alias("first")).select("first.seq")
    return suspected.where("alerts > 0").join(first_uses, "seq", "left_semi").select("user_id", "seq", "epoch_s", "ip", "alerts")
