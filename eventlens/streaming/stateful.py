"""Keyed state machines for the streaming jobs (``transformWithStateInPandas``).

Each processor keeps a few small values per key in the state store (RocksDB
on the cluster), sorts each micro-batch's rows of a key by arrival ``seq``,
and uses event-time or processing-time timers for deadlines.  State survives
restarts through the query checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _long(v) -> int | None:
    return None if v is None or pd.isna(v) else int(v)


def _batch(key_rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = list(key_rows)
    pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    return pdf.sort_values(order, kind="stable")


def _frame(rows: list[tuple], schema: StructType) -> Iterator[pd.DataFrame]:
    if rows:
        yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])


# ---------------------------------------------------------------- click cap

CLICK_OUTPUT = StructType(
    [
        StructField("seq", LongType()),
        StructField("user_id", LongType()),
        StructField("ad_id", LongType()),
        StructField("province", StringType()),
        StructField("city", StringType()),
        StructField("epoch_s", LongType()),
        StructField("ts", TimestampType()),
        StructField("warning", BooleanType()),
    ]
)


class ClickCapProcessor(StatefulProcessor):
    """Per (user, ad): pass the first ``max_count`` clicks of a period, emit one
    warning row (``warning`` true) at the first click over it, drop the rest.

    Rows carry their ``period`` (a day number).  Each period has its own count, so a
    late click of the day before neither resets nor enlarges today's.  A timer removes
    the count once event time is a day past the last click's day, so a pair that is never
    seen again leaves nothing behind.
    """

    def __init__(self, max_count: int = 100):
        self.max_count = max_count

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getMapState(
            "counts", StructType([StructField("period", LongType())]),
            StructType([StructField("n", LongType()), StructField("until_ms", LongType())]),
        )

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows, ["seq"])
        out = []
        for period, clicks in pdf.groupby("period", sort=False):
            known = self.counts.getValue((int(period),)) if self.counts.containsKey((int(period),)) else (0, 0)
            before = int(known[0])
            for n, r in enumerate(clicks.head(self.max_count + 1 - before).itertuples(index=False), before + 1):
                out.append((int(r.seq), int(r.user_id), int(r.ad_id), r.province, r.city,
                            int(r.epoch_s), pd.Timestamp(int(r.epoch_s), unit="s"), n > self.max_count))
            until = (int(clicks["epoch_s"].max()) // 86_400 + 2) * 86_400_000
            until = max(until, int(known[1]))
            # Past the cap the number no longer matters.
            self.counts.updateValue((int(period),), (min(before + len(clicks), self.max_count + 1), until))
            self.handle.registerTimer(until)
        yield from _frame(out, CLICK_OUTPUT)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = expiredTimerInfo.getExpiryTimeInMs()
        for period in [k[0] for k, v in self.counts.iterator() if v[1] <= now]:
            self.counts.removeKey((period,))
        yield from ()

    def close(self) -> None:
        pass


# ---------------------------------------------------------------- logins

ALERT_OUTPUT = StructType(
    [
        StructField("user_id", LongType()),
        StructField("first_fail_s", LongType()),
        StructField("last_fail_s", LongType()),
        StructField("last_seq", LongType()),
        StructField("msg", StringType()),
    ]
)
_LAST = StructType(
    [
        StructField("is_fail", BooleanType()),
        StructField("epoch_s", LongType()),
        StructField("seq", LongType()),
    ]
)


class LoginPairProcessor(StatefulProcessor):
    """Arrival-order alerts: keep the user's last attempt; a failure following a
    failure less than ``within`` seconds later (any negative gap) alerts."""

    def __init__(self, within: int = 2, ttl_ms: int | None = None):
        self.within = within
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", _LAST, self.ttl_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows, ["seq"])
        prev = self.last.get() if self.last.exists() else None
        out = []
        for r in pdf.itertuples(index=False):
            fail = bool(r.is_fail)
            if fail and prev is not None and prev[0] and r.epoch_s < prev[1] + self.within:
                out.append((int(key[0]), int(prev[1]), int(r.epoch_s), int(r.seq),
                            f"login fail in {self.within} seconds"))
            prev = (fail, int(r.epoch_s), int(r.seq))
        if prev is not None:
            self.last.update(prev)
        yield from _frame(out, ALERT_OUTPUT)

    def close(self) -> None:
        pass


class LoginPatternProcessor(StatefulProcessor):
    """Event-time alerts: buffer a user's attempts until the watermark passes
    them, then scan them in (time, seq) order; two consecutive failures with
    ``0 <= gap < within`` alert.  Rows behind the last scanned one are late and
    dropped (the watermark delay bounds the disorder that is tolerated)."""

    def __init__(self, within: int = 2):
        self.within = within

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", _LAST)
        self.last = handle.getValueState("last", _LAST)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows, ["epoch_s", "seq"])
        items = [(bool(r.is_fail), int(r.epoch_s), int(r.seq)) for r in pdf.itertuples(index=False)]
        self.buffer.appendList(items)
        for _, t, _ in items:
            self.handle.registerTimer(t * 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark_s = timerValues.getCurrentWatermarkInMs() // 1000
        pending = sorted(tuple(x) for x in self.buffer.get()) if self.buffer.exists() else []
        ready = sorted([p for p in pending if p[1] <= watermark_s], key=lambda p: (p[1], p[2]))
        keep = [p for p in pending if p[1] > watermark_s]
        prev = self.last.get() if self.last.exists() else None
        out = []
        for fail, t, seq in ready:
            if prev is not None and (t, seq) < (prev[1], prev[2]):
                continue
            if fail and prev is not None and prev[0] and 0 <= t - prev[1] < self.within:
                out.append((int(key[0]), int(prev[1]), int(t), int(seq), "login fail"))
            prev = (fail, t, seq)
        self.buffer.clear()
        if keep:
            self.buffer.put(keep)
        if prev is not None:
            self.last.update(prev)
        yield from _frame(out, ALERT_OUTPUT)

    def close(self) -> None:
        pass


BURST_OUTPUT = StructType(
    [
        StructField("user_id", LongType()),
        StructField("first_fail_s", LongType()),
        StructField("last_fail_s", LongType()),
        StructField("fails", LongType()),
        StructField("msg", StringType()),
    ]
)
_BURST = StructType([StructField(name, LongType()) for name in ("first", "last", "fails")])


class LoginBurstProcessor(StatefulProcessor):
    """Bursts of failures within ``within`` seconds of the burst's first failure.

    Attempts wait until no earlier one can arrive and are then scanned in order.  A failure
    opens a burst and sets a timer ``within`` seconds after it.  Later failures join, another
    attempt cancels the burst, and the timer or a later attempt closes it: a burst of two or
    more gives one alert.
    """

    def __init__(self, within: int = 2, min_fails: int = 2):
        self.within = within
        self.min_fails = min_fails

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", _LAST)
        self.open = handle.getValueState("open", _BURST)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows, ["epoch_s", "seq"])
        self.waiting.appendList([(bool(r.is_fail), int(r.epoch_s), int(r.seq)) for r in pdf.itertuples(index=False)])
        for t in pdf["epoch_s"].unique():
            self.handle.registerTimer(int(t) * 1000)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() // 1000
        waiting = [tuple(x) for x in self.waiting.get()] if self.waiting.exists() else []
        ready = sorted((t, seq, fail) for fail, t, seq in waiting if t <= now)
        burst = tuple(self.open.get()) if self.open.exists() else None
        alerts = []

        def close():
            if burst and burst[2] >= self.min_fails:
                alerts.append((int(key[0]), *map(int, burst), f"login fail in {self.within} seconds for {burst[2]}.times"))

        for t, _, fail in ready:
            if burst and t <= burst[0] + self.within:
                burst = (burst[0], t, burst[2] + 1) if fail else None
                continue
            close()
            burst = (t, t, 1) if fail else None
        if burst and now > burst[0] + self.within:
            close()
            burst = None
        if ready:
            self.waiting.clear()
            if len(ready) < len(waiting):
                self.waiting.put([x for x in waiting if x[1] > now])
        if burst:
            self.open.update(burst)
            self.handle.registerTimer((burst[0] + self.within + 1) * 1000)
        elif self.open.exists():
            self.open.clear()
        yield from _frame(alerts, BURST_OUTPUT)

    def close(self) -> None:
        pass


TAKEOVER_OUTPUT = StructType(
    [
        StructField("user_id", LongType()),
        StructField("seq", LongType()),
        StructField("epoch_s", LongType()),
        StructField("ip", StringType()),
        StructField("alerts", LongType()),
    ]
)
_LOGIN = StructType(
    [
        StructField("epoch_s", LongType()),
        StructField("seq", LongType()),
        StructField("is_fail", BooleanType()),
        StructField("is_success", BooleanType()),
        StructField("ip", StringType()),
    ]
)


class TakeoverProcessor(StatefulProcessor):
    """Successes from an address that is new to the account, after quick failures.

    Attempts wait until no earlier one can arrive and are then scanned in order.  Two
    neighbouring failures less than ``within`` seconds apart count as an alert, and a success
    ends the count.  Addresses of successes are kept for good, one entry each.
    """

    def __init__(self, within: int = 2):
        self.within = within

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", _LOGIN)
        self.addresses = handle.getMapState(
            "addresses", StructType([StructField("ip", StringType())]), StructType([StructField("first_s", LongType())])
        )
        # The time of the last attempt if it failed, else null, and the alerts since the last success.
        self.scanned = handle.getValueState(
            "scanned", StructType([StructField("fail_s", LongType()), StructField("alerts", LongType())])
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows, ["epoch_s", "seq"])
        self.waiting.appendList([
            (int(r.epoch_s), int(r.seq), bool(r.is_fail), bool(r.is_success), None if pd.isna(r.ip) else r.ip)
            for r in pdf.itertuples(index=False)
        ])
        # One timer is enough: it finds all attempts that are due and sets the next.
        self.handle.registerTimer(int(pdf["epoch_s"].min()) * 1000)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() // 1000
        waiting = [tuple(x) for x in self.waiting.get()] if self.waiting.exists() else []
        ready = sorted((x for x in waiting if x[0] <= now), key=lambda x: x[:2])
        if not ready:
            return
        fail_s, alerts = self.scanned.get() if self.scanned.exists() else (None, 0)
        found = []
        for t, seq, is_fail, is_success, ip in ready:
            if is_fail and fail_s is not None and t - fail_s < self.within:
                alerts += 1
            fail_s = t if is_fail else None
            if is_success:
                if ip is not None and not self.addresses.containsKey((ip,)):
                    self.addresses.updateValue((ip,), (t,))
                    if alerts:
                        found.append((int(key[0]), seq, t, ip, alerts))
                alerts = 0
        self.scanned.update((fail_s, alerts))
        self.waiting.clear()
        later = [x for x in waiting if x[0] > now]
        if later:
            self.waiting.put(later)
            self.handle.registerTimer(min(x[0] for x in later) * 1000)
        yield from _frame(found, TAKEOVER_OUTPUT)

    def close(self) -> None:
        pass


# ---------------------------------------------------------------- orders

ORDER_OUTPUT = StructType(
    [
        StructField("order_id", LongType()),
        StructField("msg", StringType()),
        StructField("tag", StringType()),
        StructField("epoch_s", LongType()),
    ]
)


# A checkpoint holds state by bucket, so a job with another number cannot resume from it.
BUCKETS = 256


class SharedState:
    """Keys that wait for a deadline, kept together for a bucket of keys.

    Handing one key's rows and state to Python takes longer than hundreds of
    transitions.  So what is known of a bucket's keys is one state value, with an
    array per field of ``entry``, and its timeout is their earliest deadline.

    A subclass names the fields of an entry (first the key, last the deadline
    ``timer_ms``) and says how a row and a deadline change it.
    """

    entry: StructType
    output: StructType
    order: list[str]

    def on_row(self, waiting: dict, row) -> tuple | None:
        """Enter a row into ``waiting`` (entries by key, without the key); a result, if there is one."""
        raise NotImplementedError

    def on_deadline(self, waiting: dict, key, entry: tuple) -> tuple | None:
        """Change or remove an entry whose deadline has passed; a result, if there is one."""
        raise NotImplementedError

    def results(self, rows: DataFrame) -> DataFrame:
        """Results of a stream of rows with a watermark."""
        key = self.entry.names[0]
        arrays = StructType([StructField(f.name, ArrayType(f.dataType)) for f in self.entry.fields])
        return rows.withColumn("bucket", F.pmod(F.hash(key), F.lit(BUCKETS))).groupBy("bucket").applyInPandasWithState(
            self._advance, self.output, arrays, "append", "EventTimeTimeout"
        )

    def _advance(self, bucket: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting = {}
        if state.exists:
            keys, *fields = state.get
            waiting = dict(zip(keys, zip(*fields)))
        found = []
        if not state.hasTimedOut:
            found += [self.on_row(waiting, row) for row in _batch(frames, self.order).itertuples(index=False)]
        now = state.getCurrentWatermarkMs()
        due = [(key, entry) for key, entry in waiting.items() if entry[-1] < now]
        found += [self.on_deadline(waiting, key, entry) for key, entry in due]
        if waiting:
            state.update((list(waiting), *map(list, zip(*waiting.values()))))
            state.setTimeoutTimestamp(max(now, min(entry[-1] for entry in waiting.values())))
        elif state.exists:
            state.remove()
        if rows := [r for r in found if r]:
            # As objects, since numbers beside nulls would become floats and large ids inexact.
            yield pd.DataFrame(rows, columns=self.output.names, dtype=object)


class OrderStatuses(SharedState):
    """Four-way order status driven by event-time timers.

    A create waits for its pay until ``create + timeout``; a pay that arrives
    first waits for its create until the watermark reaches the pay.  A pay
    before the deadline resolves the order (in time or late); an expired create
    gives ``order timeout`` and an expired pay ``already payed but not found
    create``.  A slow pay that comes after its order expired finds no create any
    more and appears as an orphan, too.  After a result, the order is remembered
    for ``retention`` seconds of event time, so repeated lines are ignored.
    """

    entry = StructType(
        [
            StructField("order_id", LongType()),
            StructField("kind", StringType()),
            StructField("epoch_s", LongType()),
            StructField("timer_ms", LongType()),
        ]
    )
    output = ORDER_OUTPUT
    order = ["seq"]

    def __init__(self, timeout: int = 900, retention: int = 3600):
        self.timeout = timeout
        self.retention = retention

    def _settle(self, waiting: dict, order_id: int, msg: str, t: int, kind: str = "done") -> tuple:
        waiting[order_id] = (kind, t, (t + self.retention) * 1000)
        return order_id, msg, "payed" if msg == "payed successfully" else "timeout", t

    def on_row(self, waiting: dict, row) -> tuple | None:
        order_id, t = int(row.order_id), int(row.epoch_s)
        kind, since, _ = waiting.get(order_id, (None, None, None))
        if row.event_type == "create":
            if kind == "pay":
                return self._settle(waiting, order_id, "payed successfully", t)
            if kind is None:
                waiting[order_id] = ("create", t, (t + self.timeout) * 1000)
        elif kind == "expired":
            return self._settle(waiting, order_id, "already payed but not found create", t)
        elif kind == "create":
            msg = "payed successfully" if t - since < self.timeout else "payed but already timeout"
            return self._settle(waiting, order_id, msg, t)
        elif kind is None:
            waiting[order_id] = ("pay", t, t * 1000)
        return None

    def on_deadline(self, waiting: dict, key: int, entry: tuple) -> tuple | None:
        kind, t, _ = entry
        if kind == "create":
            return self._settle(waiting, key, "order timeout", t + self.timeout, "expired")
        if kind == "pay":
            return self._settle(waiting, key, "already payed but not found create", t)
        del waiting[key]
        return None


_SIDES = StructType(
    [
        StructField(name, LongType())
        for name in ("create_s", "create_seq", "pay_s", "pay_seq", "first_create_seq", "first_pay_seq", "timer_ms")
    ]
    + [StructField("msg", StringType())]
)


class _OrderSides(StatefulProcessor):
    """What is known of an order: its earliest create and pay, and the first of each to arrive.

    Orders are forgotten ``retention`` seconds of event time after their last row.
    """

    def __init__(self, timeout: int = 900, retention: int = 7 * 86_400):
        self.timeout = timeout
        self.retention = retention

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.order = handle.getValueState("order", _SIDES)

    def _updated(self, rows) -> dict:
        """The order with a batch of rows added, by field name."""
        order = dict(zip(_SIDES.names, self.order.get() if self.order.exists() else [None] * len(_SIDES)))
        pdf = _batch(rows, ["epoch_s", "seq"])
        for side in ("create", "pay"):
            of_side = pdf[pdf["event_type"] == side]
            if len(of_side):
                first = (int(of_side["epoch_s"].iloc[0]), int(of_side["seq"].iloc[0]))
                if order[f"{side}_s"] is None or first < (order[f"{side}_s"], order[f"{side}_seq"]):
                    order[f"{side}_s"], order[f"{side}_seq"] = first
                arrived = int(of_side["seq"].min())
                known = order[f"first_{side}_seq"]
                order[f"first_{side}_seq"] = arrived if known is None else min(known, arrived)
        self.handle.registerTimer((int(pdf["epoch_s"].max()) + self.retention) * 1000)
        return order

    def _keep(self, order: dict) -> None:
        self.order.update(tuple(order[name] for name in _SIDES.names))

    def _expired(self, order: dict, now: int) -> bool:
        """Forget an order whose last time is long past."""
        last = max(t for t in (order["create_s"], order["pay_s"]) if t is not None)
        if now < (last + self.retention) * 1000:
            return False
        self.order.clear()
        return True

    def close(self) -> None:
        pass


class OrderOutcomeProcessor(_OrderSides):
    """The current status of every order, for a table with one row per order.

    An order with one side waits: a create until its deadline has passed, a pay until event
    time reaches it.  When the other side arrives later the status is stated anew, so an
    unpaid order that is paid in the end becomes one that was paid late.
    """

    def _status(self, order: dict) -> str:
        create, pay = order["create_s"], order["pay_s"]
        if create is None:
            return "already payed but not found create"
        if pay is None:
            return "order timeout"
        in_time = order["pay_seq"] < order["create_seq"] or pay - create < self.timeout
        return "payed successfully" if in_time else "payed but already timeout"

    def _stated(self, key, order: dict) -> Iterator[pd.DataFrame]:
        msg = self._status(order)
        if msg != order["msg"]:
            order["msg"] = msg
            tag = "payed" if msg == "payed successfully" else "timeout"
            t = order["pay_s"] if order["pay_s"] is not None else order["create_s"] + self.timeout
            yield from _frame([(int(key[0]), msg, tag, int(t))], ORDER_OUTPUT)
        self._keep(order)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        order = self._updated(rows)
        if order["create_s"] is not None and order["pay_s"] is not None:
            yield from self._stated(key, order)
            return
        wait = order["pay_s"] if order["create_s"] is None else order["create_s"] + self.timeout
        order["timer_ms"] = wait * 1000
        self.handle.registerTimer(order["timer_ms"])
        self._keep(order)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.order.exists():
            order, now = dict(zip(_SIDES.names, self.order.get())), expiredTimerInfo.getExpiryTimeInMs()
            if not self._expired(order, now) and now == order["timer_ms"]:
                yield from self._stated(key, order)


DEADLINE_OUTPUT = StructType(
    [StructField("order_id", LongType()), StructField("msg", StringType()), StructField("deadline_s", LongType())]
)


class OrderDeadlineProcessor(_OrderSides):
    """One decision per order, when its deadline has passed: was it paid by then?

    Orders whose pay arrived before their create are left out.
    """

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        order = self._updated(rows)
        if order["create_s"] is not None and order["msg"] is None:
            # A row at the deadline itself still counts.
            order["timer_ms"] = (order["create_s"] + self.timeout + 1) * 1000
            self.handle.registerTimer(order["timer_ms"])
        self._keep(order)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.order.exists():
            return
        order, now = dict(zip(_SIDES.names, self.order.get())), expiredTimerInfo.getExpiryTimeInMs()
        if self._expired(order, now) or now != order["timer_ms"] or order["msg"] is not None:
            return
        deadline = order["create_s"] + self.timeout
        paid = order["pay_s"] is not None and order["pay_s"] <= deadline
        order["msg"] = "order payed successfully" if paid else "order timeout"
        self._keep(order)
        if order["first_pay_seq"] is None or order["first_pay_seq"] >= order["first_create_seq"]:
            yield from _frame([(int(key[0]), order["msg"], deadline)], DEADLINE_OUTPUT)


PATTERN_OUTPUT = StructType(
    [
        StructField("order_id", LongType()),
        StructField("msg", StringType()),
        StructField("tag", StringType()),
    ]
)
_PENDING = StructType(
    [
        StructField("kind", StringType()),
        StructField("epoch_s", LongType()),
        StructField("seq", LongType()),
        StructField("timer_ms", LongType()),
    ]
)


class OrderPatternProcessor(StatefulProcessor):
    """Create followed by a pay within ``timeout``.

    An order's events wait until the watermark has passed the first create's
    deadline, so it does not matter in which batches they arrive.  Then the first
    pay after that create, by time and ``seq``, decides between success and
    ``timeout``.  Pays without a create give nothing.  An order is forgotten
    ``retention`` seconds after its last event or result.
    """

    def __init__(self, timeout: int = 900, retention: int = 86_400):
        self.timeout = timeout
        self.retention = retention

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.events = handle.getListState("events", _PENDING)
        self.done = handle.getValueState("done", StructType([StructField("until_ms", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if self.done.exists():
            return
        for r in _batch(rows, ["epoch_s", "seq"]).itertuples(index=False):
            wait = self.timeout if r.event_type == "create" else self.retention
            timer = (int(r.epoch_s) + wait) * 1000
            self.events.appendValue((r.event_type, int(r.epoch_s), int(r.seq), timer))
            self.handle.registerTimer(timer)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = expiredTimerInfo.getExpiryTimeInMs()
        if self.done.exists():
            if self.done.get()[0] <= now:
                self.done.clear()
            return
        events = sorted((e[1], e[2], e[0], e[3]) for e in self.events.get())
        creates = [e for e in events if e[2] == "create"]
        if creates and creates[0][3] <= now:
            t, seq = creates[0][:2]
            pay = next((e for e in events if e[2] == "pay" and e[:2] > (t, seq)), None)
            paid = pay is not None and pay[0] - t < self.timeout
            self.events.clear()
            until = now + self.retention * 1000
            self.done.update((until,))
            self.handle.registerTimer(until)
            yield from _frame([(int(key[0]), *(("pay Success", "payed") if paid else ("timeout", "timeout")))],
                              PATTERN_OUTPUT)
        elif not creates and events and events[-1][3] <= now:
            self.events.clear()

    def close(self) -> None:
        pass


# ---------------------------------------------------------------- payments

SLOT_OUTPUT = StructType(
    [
        StructField("tx_id", StringType()),
        StructField("order_id", LongType()),
        StructField("pay_s", LongType()),
        StructField("pay_seq", LongType()),
        StructField("pay_channel", StringType()),
        StructField("receipt_s", LongType()),
        StructField("receipt_seq", LongType()),
        StructField("status", StringType()),
    ]
)


class SingleSlotReconciliation(SharedState):
    """One waiting payment or receipt per transaction id.

    A row meets whatever waits on the other side, whatever the times, and the
    pair is ``matched``.  Otherwise it waits, replacing an earlier waiting row
    of its side (which is lost), and ``flush`` seconds of event time later it is
    reported as ``unmatchedPays`` or ``unmatchedReceipts``.
    """

    entry = StructType(
        [
            StructField("tx_id", StringType()),
            StructField("side", StringType()),
            StructField("seq", LongType()),
            StructField("epoch_s", LongType()),
            StructField("order_id", StringType()),
            StructField("pay_channel", StringType()),
            StructField("timer_ms", LongType()),
        ]
    )
    output = SLOT_OUTPUT
    order = ["epoch_s", "side", "seq"]

    def __init__(self, flush: int = 5):
        self.flush = flush

    def on_row(self, waiting: dict, row) -> tuple | None:
        new = (row.side, int(row.seq), int(row.epoch_s), row.order_id, row.pay_channel, (int(row.epoch_s) + self.flush) * 1000)
        old = waiting.get(row.tx_id)
        if old is None or old[0] == row.side:
            waiting[row.tx_id] = new
            return None
        del waiting[row.tx_id]
        pay, receipt = (new, old) if row.side == "pay" else (old, new)
        return row.tx_id, _long(pay[3]), pay[2], pay[1], receipt[4], receipt[2], receipt[1], "matched"

    def on_deadline(self, waiting: dict, key: str, entry: tuple) -> tuple | None:
        del waiting[key]
        side, seq, t, order_id, channel, _ = entry
        if side == "pay":
            return key, _long(order_id), t, seq, None, None, None, "unmatchedPays"
        return key, None, None, None, channel, t, seq, "unmatchedReceipts"
