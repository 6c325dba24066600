"""Login-failure detection.

A failure is a row whose stripped ``event_type`` is exactly ``fail``; every
other row (``success``, ``FAIL``, null) is a non-failure that breaks a chain,
so rows are never filtered before the previous-row lookup.

All three detectors read the previous row of the same user through
:func:`eventlens.operators.scan.with_previous`, which chunks each user's rows
so an attacked account does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import SECONDS_PER_DAY, floor_div, is_exactly
from eventlens.operators.scan import with_previous, with_running

WITHIN = 2
SEQ_CHUNK = 1 << 20
TIME_CHUNK = SECONDS_PER_DAY


def _flagged(df: DataFrame) -> DataFrame:
    return df.select("seq", "user_id", "epoch_s", is_exactly("event_type", "fail").alias("is_fail"))


def _alerts(rows: DataFrame, msg: str) -> DataFrame:
    return rows.select(
        "user_id",
        F.col("prev.epoch_s").alias("first_fail_s"),
        F.col("epoch_s").alias("last_fail_s"),
        F.col("seq").alias("last_seq"),
        F.lit(msg).alias("msg"),
    )


def login_fail_pairs(df: DataFrame, within: int = WITHIN, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Arrival-order alerts: a failure whose previous attempt (by seq) is a failure
    less than ``within`` seconds earlier; a negative gap of any size alerts."""
    rows = with_previous(
        _flagged(df), ["user_id"], ["seq"], floor_div("seq", seq_chunk), ["is_fail", "epoch_s"]
    )
    hit = (
        F.col("is_fail")
        & F.coalesce(F.col("prev.is_fail"), F.lit(False))
        & (F.col("epoch_s") < F.col("prev.epoch_s") + F.lit(within))
    )
    return _alerts(rows.where(hit), f"login fail in {within} seconds")


def login_fail_pattern(df: DataFrame, within: int = WITHIN, time_chunk: int = TIME_CHUNK) -> DataFrame:
    """Event-time alerts: two strictly consecutive failures (by time, then seq)
    with ``0 <= gap < within``."""
    rows = with_previous(
        _flagged(df), ["user_id"], ["epoch_s", "seq"], floor_div("epoch_s", time_chunk),
        ["is_fail", "epoch_s"],
    )
    gap = F.col("epoch_s") - F.col("prev.epoch_s")
    hit = (
        F.col("is_fail")
        & F.coalesce(F.col("prev.is_fail"), F.lit(False))
        & (gap >= 0)
        & (gap < within)
    )
    return _alerts(rows.where(hit), "login fail")


CHAIN_CHUNK = 3600

_RUN = ["user_id", "run_s", "run_seq"]


def _chunk_starts(times: Column, opened: Column, within: int) -> Column:
    """Burst starts among a chunk's sorted failure times, if a burst was opened at ``opened`` before it."""
    first = F.struct(opened.alias("open"), F.array().cast("array<bigint>").alias("starts"))
    step = lambda found, t: F.when(t <= found["open"] + within, found).otherwise(
        F.struct(t.alias("open"), F.array_append(found["starts"], t).alias("starts"))
    )
    return F.aggregate(times, first, step, lambda found: found["starts"])


def _entering_states(chunks: Column, within: int, chunk_len: int) -> Column:
    """Walk one run's chunks in order and find the state that each is entered in."""
    first = F.struct(F.lit(0).cast("bigint").alias("entering"), F.array().cast("array<struct<_chunk:bigint,entering:bigint>>").alias("kept"))

    def step(found: Column, chunk: Column) -> Column:
        gap = (chunk["_chunk"] + 1) * chunk_len - F.get(chunk["exits"], found["entering"].cast("int"))
        kept = F.struct(chunk["_chunk"].alias("_chunk"), found["entering"].alias("entering"))
        return F.struct(
            F.when(gap <= within, gap).otherwise(0).cast("bigint").alias("entering"),
            F.array_append(found["kept"], kept).alias("kept"),
        )

    return F.aggregate(F.array_sort(chunks), first, step, lambda found: found["kept"])


def _split_long_runs(fails: DataFrame, within: int, chunk_len: int) -> DataFrame:
    """Bursts of failure runs longer than one burst span.

    The split is greedy (the next burst opens at the first failure past the
    open one's span), so it is found per chunk of ``chunk_len`` seconds for all
    states the chunk can be entered in: no open burst (0) or a burst opened ``k``
    seconds before it (``1 <= k <= within``).  A fold over one entry per chunk then
    picks the real state.  Each failure joins its burst start, which lies at most
    ``within`` seconds before it.  A chunk holds each second once, so its size is
    bounded however many attempts there are.
    """
    chunked = fails.withColumn("_chunk", floor_div("epoch_s", chunk_len))
    times = chunked.groupBy(*_RUN, "_chunk").agg(F.array_sort(F.collect_set("epoch_s")).alias("times"))
    begin = F.col("_chunk") * chunk_len
    opened = [begin - (k or within + 1) for k in range(within + 1)]
    per_chunk = times.select(*_RUN, "_chunk", F.array(*[_chunk_starts(F.col("times"), o, within) for o in opened]).alias("starts"))
    exits = F.array(*[F.coalesce(F.try_element_at(F.get("starts", F.lit(k)), F.lit(-1)), o) for k, o in enumerate(opened)])
    chosen = (
        per_chunk.groupBy(*_RUN)
        .agg(F.collect_list(F.struct("_chunk", exits.alias("exits"))).alias("chunks"))
        .select(*_RUN, F.inline(_entering_states(F.col("chunks"), within, chunk_len)))
    )
    starts = per_chunk.join(chosen, [*_RUN, "_chunk"]).select(
        *_RUN, F.explode(F.get("starts", F.col("entering").cast("int"))).alias("start_s")
    )
    candidates = fails.select(
        *_RUN, "epoch_s", "cancel_at",
        F.explode(F.sequence(F.col("epoch_s") - within, F.col("epoch_s"))).alias("start_s"),
    )
    return (
        candidates.join(starts, [*_RUN, "start_s"])
        .groupBy(*_RUN, F.col("start_s").alias("first_fail_s"))
        .agg(F.max("epoch_s").alias("last_fail_s"), F.count(F.lit(1)).alias("fails"), F.max("cancel_at").alias("cancel_at"))
    )


def login_fail_bursts(
    df: DataFrame,
    within: int = WITHIN,
    min_fails: int = 2,
    time_chunk: int = TIME_CHUNK,
    chain_chunk: int = CHAIN_CHUNK,
) -> DataFrame:
    """One alert per burst: a failure opens a burst spanning ``[t0, t0 + within]``;
    failures inside it join, a non-failure inside it cancels it with no alert,
    and the first row after it closes it and is scanned afresh.

    Any non-failure, and any gap over ``within``, leaves no burst open, so the
    user's failures split into independent runs.  A run spanning at most
    ``within`` seconds is exactly one burst and is finished with an aggregate;
    only longer runs (sustained attacks) need the greedy split, which works on
    chunks of ``chain_chunk`` seconds so one attacked account is spread over
    many tasks.  ``chain_chunk`` must exceed ``within``.
    """
    if chain_chunk <= within:
        raise ValueError("chain_chunk must exceed within")
    flagged = _flagged(df)
    rows = with_previous(
        flagged, ["user_id"], ["epoch_s", "seq"], floor_div("epoch_s", time_chunk),
        ["is_fail", "epoch_s"],
    )
    starts = F.col("is_fail") & (
        F.col("prev").isNull()
        | ~F.col("prev.is_fail")
        | (F.col("epoch_s") - F.col("prev.epoch_s") > within)
    )
    rows = rows.withColumn("_ord", F.struct("epoch_s", "seq")).withColumn(
        "_start", F.when(starts, F.col("_ord"))
    )
    runs = with_running(
        rows, ["user_id"], "_ord", floor_div("epoch_s", time_chunk),
        {"_run": ("max", F.col("_start"))},
    ).where(F.col("_run").isNotNull())
    # Each run carries the non-failures that follow it up to the next run; the
    # earliest of them ended the run and cancels its last burst if it falls
    # inside that burst's span.
    stats = runs.groupBy("user_id", "_run").agg(
        F.min(F.when(F.col("is_fail"), F.col("epoch_s"))).alias("first_fail_s"),
        F.max(F.when(F.col("is_fail"), F.col("epoch_s"))).alias("last_fail_s"),
        F.count_if(F.col("is_fail")).alias("fails"),
        F.min(F.when(~F.col("is_fail"), F.col("epoch_s"))).alias("cancel_at"),
    )
    is_short = F.col("last_fail_s") - F.col("first_fail_s") <= within
    short = stats.where(
        is_short
        & (F.col("cancel_at").isNull() | (F.col("cancel_at") > F.col("first_fail_s") + within))
    ).select("user_id", "first_fail_s", "last_fail_s", "fails")
    long_runs = stats.where(~is_short).select("user_id", "_run", "cancel_at")
    long_fails = (
        runs.where("is_fail")
        .join(long_runs, ["user_id", "_run"])
        .select("user_id", F.col("_run.epoch_s").alias("run_s"), F.col("_run.seq").alias("run_seq"),
                "epoch_s", "cancel_at")
    )
    chained = (
        _split_long_runs(long_fails, within, chain_chunk)
        .where(F.col("cancel_at").isNull() | (F.col("cancel_at") > F.col("first_fail_s") + within))
        .select("user_id", "first_fail_s", "last_fail_s", "fails")
    )
    bursts = short.unionByName(chained).where(F.col("fails") >= min_fails)
    return bursts.select(
        "user_id", "first_fail_s", "last_fail_s", "fails",
        F.concat(F.lit(f"login fail in {within} seconds for "), F.col("fails").cast("string"),
                 F.lit(".times")).alias("msg"),
    )
