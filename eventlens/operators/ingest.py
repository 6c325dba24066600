"""Validation and typing of the raw feeds.

Each ``ingest_*`` function takes the raw feed DataFrame and returns an
:class:`Ingested` pair: the typed valid rows and the rejected rows with the
first failed check in ``reason``.  With ``on_error="fail"`` a bad row stops the
job instead (the check is part of the filter, so it runs on every row without a
separate pass).  All checks are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import stripped

ON_ERROR = ("quarantine", "fail")


@dataclass
class Ingested:
    valid: DataFrame
    rejected: DataFrame


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failing check (``bad`` column true), else null."""
    expr = None
    for bad, reason in checks:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _split(raw: DataFrame, reason: Column, on_error: str, label: str) -> tuple[DataFrame, DataFrame]:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    tagged = raw.withColumn("reason", reason)
    if on_error == "fail":
        keep = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(
                F.concat(F.lit(f"invalid {label} record seq="), F.col("seq").cast("string"),
                         F.lit(": "), F.col("reason"))
            ).cast("boolean")
        )
    else:
        keep = F.col("reason").isNull()
    return tagged.where(keep), tagged.where(F.col("reason").isNotNull())


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (stripped(c) == F.lit(""))


def behavior_checks() -> Column:
    return first_failure(
        [
            (F.col("user_id").isNull(), "null user_id"),
            (F.col("category_id").isNull(), "null category_id"),
            (_blank("behavior"), "no behavior"),
            (F.col("epoch_s").isNull(), "null time"),
            (F.col("item_id").isNull(), "null item_id"),
        ]
    )


def ingest_behavior(raw: DataFrame, on_error: str = "quarantine", dedup: bool = True) -> Ingested:
    """Typed behavior records: one row per record (``seq``), behavior stripped.

    Redelivered copies share ``seq`` and are identical, so ``dedup`` keeps one.
    """
    records = raw.dropDuplicates(["seq"]) if dedup else raw
    valid, rejected = _split(records, behavior_checks(), on_error, "behavior")
    valid = valid.select(
        "seq",
        "user_id",
        "item_id",
        "category_id",
        stripped("behavior").alias("behavior"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    )
    return Ingested(valid, rejected)


# Access log lines: ``ip ident - dd/MM/yyyy:HH:mm:ss zone METHOD url [...]``.
LOG_TIME_PATTERN = r"^\d{2}/\d{2}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def parse_log_time(token: Column) -> Column:
    """Epoch seconds of a ``dd/MM/yyyy:HH:mm:ss`` token read as UTC, or null.

    Day and month need two digits and must form a real date; the calendar date
    is parsed strictly and the time of day is checked by the pattern, so no
    session time zone is involved.
    """
    date = F.try_to_date(F.substring(token, 1, 10), "dd/MM/yyyy")
    secs = (
        F.substring(token, 12, 2).cast("bigint") * 3600
        + F.substring(token, 15, 2).cast("bigint") * 60
        + F.substring(token, 18, 2).cast("bigint")
    )
    ok = F.coalesce(token.rlike(LOG_TIME_PATTERN), F.lit(False)) & date.isNotNull()
    return F.when(ok, F.unix_date(date).cast("bigint") * 86400 + secs)


def _computed(df: DataFrame, column: Column) -> DataFrame:
    """Add a column that is computed once per row.

    A filter on a plain column is pushed below it with a copy of its expression; the
    output of a generator is not taken apart like that.
    """
    return df.select("*", F.inline(F.array(F.struct(column))))


def parse_access_log(raw: DataFrame) -> DataFrame:
    """Tokens and parsed time of each line (``_tok``, ``epoch_s``, ``reason``)."""
    split = _computed(raw, F.split("line", " ", -1).alias("_tok"))
    time = F.when(F.size("_tok") >= 7, parse_log_time(F.get(F.col("_tok"), 3)))
    return (
        _computed(split, time.alias("epoch_s"))
        .withColumn(
            "reason",
            F.when(F.col("line").isNull() | (F.size("_tok") < 7), F.lit("too few fields"))
            .when(F.col("epoch_s").isNull(), F.lit("bad time")),
        )
    )


def ingest_access_log(raw: DataFrame, on_error: str = "quarantine") -> Ingested:
    """Typed access events from web server log lines (single-space split)."""
    parsed = parse_access_log(raw).withColumnRenamed("reason", "_reason")
    valid, rejected = _split(parsed, F.col("_reason"), on_error, "access log")
    valid = valid.select(
        "seq",
        F.get(F.col("_tok"), 0).alias("ip"),
        F.get(F.col("_tok"), 1).alias("user_id"),
        F.timestamp_seconds("epoch_s").alias("ts"),
        F.get(F.col("_tok"), 5).alias("method"),
        F.get(F.col("_tok"), 6).alias("url"),
    )
    rejected = rejected.select("seq", "line", "reason")
    return Ingested(valid, rejected)


def ingest_ad_clicks(raw: DataFrame, on_error: str = "quarantine") -> Ingested:
    """Typed ad clicks; province and city stripped, repeats kept."""
    reason = first_failure(
        [
            (F.col("user_id").isNull(), "null user_id"),
            (F.col("ad_id").isNull(), "null ad_id"),
            (_blank("province"), "no province"),
            (F.col("epoch_s").isNull(), "null time"),
        ]
    )
    valid, rejected = _split(raw, reason, on_error, "ad click")
    valid = valid.select(
        "seq",
        "user_id",
        "ad_id",
        stripped("province").alias("province"),
        stripped("city").alias("city"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    )
    return Ingested(valid, rejected)


def ingest_marketing(raw: DataFrame, on_error: str = "quarantine") -> Ingested:
    """Typed marketing events; values kept as stored, millisecond times."""
    reason = first_failure(
        [
            (F.col("user_id").isNull(), "null user_id"),
            (F.col("behavior").isNull(), "null behavior"),
            (F.col("epoch_ms").isNull(), "null time"),
        ]
    )
    valid, rejected = _split(raw, reason, on_error, "marketing")
    valid = valid.select(
        "seq", "user_id", "behavior", "channel", F.timestamp_millis("epoch_ms").alias("ts")
    )
    return Ingested(valid, rejected)


def ingest_logins(raw: DataFrame, on_error: str = "quarantine") -> Ingested:
    """Typed login attempts; event type stripped, order and late rows kept."""
    reason = first_failure(
        [
            (F.col("user_id").isNull(), "null user_id"),
            (F.col("event_type").isNull(), "null event_type"),
            (F.col("epoch_s").isNull(), "null time"),
        ]
    )
    valid, rejected = _split(raw, reason, on_error, "login")
    valid = valid.select(
        "seq",
        "user_id",
        "ip",
        stripped("event_type").alias("event_type"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    )
    return Ingested(valid, rejected)


def ingest_orders(raw: DataFrame, on_error: str = "quarantine") -> Ingested:
    """Typed order events; an empty transaction id stays the empty string."""
    reason = first_failure(
        [
            (F.col("order_id").isNull(), "null order_id"),
            (F.col("event_type").isNull(), "null event_type"),
            (F.col("tx_id").isNull(), "null tx_id"),
            (F.col("epoch_s").isNull(), "null time"),
        ]
    )
    valid, rejected = _split(raw, reason, on_error, "order")
    valid = valid.select(
        "seq",
        "order_id",
        stripped("event_type").alias("event_type"),
        stripped("tx_id").alias("tx_id"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    )
    return Ingested(valid, rejected)


def ingest_receipts(raw: DataFrame, on_error: str = "quarantine") -> Ingested:
    """Typed payment receipts; a null pay channel stays null."""
    reason = first_failure(
        [
            (_blank("tx_id"), "no tx_id"),
            (F.col("epoch_s").isNull(), "null time"),
        ]
    )
    valid, rejected = _split(raw, reason, on_error, "receipt")
    valid = valid.select(
        "seq",
        stripped("tx_id").alias("tx_id"),
        stripped("pay_channel").alias("pay_channel"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    )
    return Ingested(valid, rejected)


BEHAVIOR_FIELDS = [
    ("user_id", "bigint"),
    ("item_id", "bigint"),
    ("category_id", "int"),
    ("behavior", "string"),
    ("epoch_s", "bigint"),
]


def parse_behavior_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Behavior records from comma-separated text (five fields, extra ones
    ignored): typed columns plus ``reason`` for lines that do not parse.

    Numbers are stripped of spaces before the cast, text is kept as written,
    and an empty field is null (the inverse of :func:`behavior_line`).  A
    line with fewer than five fields, or a non-empty field that is not a
    number where one is expected, gets reason ``unparsable``.
    """
    parts = F.split(F.col(value_col), ",", -1)
    out = lines.withColumn("_parts", parts)
    bad = F.size("_parts") < 5
    for i, (name, dtype) in enumerate(BEHAVIOR_FIELDS):
        raw = F.when(stripped(F.get(F.col("_parts"), i)) != "", stripped(F.get(F.col("_parts"), i)))
        if dtype == "string":
            field = F.get(F.col("_parts"), i)
            out = out.withColumn(name, F.when(field != "", field))
        else:
            out = out.withColumn(name, raw.try_cast(dtype))
            bad = bad | (raw.isNotNull() & F.col(name).isNull())
    return out.withColumn("reason", F.when(bad, F.lit("unparsable"))).drop("_parts")


def behavior_line(df: DataFrame) -> Column:
    """Comma-separated text of a behavior record; a null field is empty text."""
    fields = ["user_id", "item_id", "category_id", "behavior", "epoch_s"]
    parts = []
    for i, c in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit("")))
    return F.concat(*parts)
