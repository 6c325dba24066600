"""Hand-worked cases on small rows built by each test."""

import random

from pyspark.sql import functions as F

from eventlens.functions.columns import bitmap_offset, utc_text
from eventlens.operators import ads, logins, orders, payments
from eventlens.operators.ingest import ingest_access_log, ingest_behavior
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import with_previous, with_running
from eventlens.operators.windows import window_counts, window_sums
from eventlens.plans.behavior import page_views

BEHAVIOR = "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_page_views_drop_redelivered_copies(spark):
    view = (1, None, 7, None, " pv", 50)
    data = [view, view, view, (2, 5, 7, 3, "pv", 50), (3, 5, 7, 3, "PV", 50), (4, 5, 7, 3, "pv", None), (5, 5, 7, 3, None, 50)]
    unnamed = (None, 5, 8, 3, "pv", 60)
    df = spark.createDataFrame([*data, unnamed, unnamed], BEHAVIOR).repartition(3)
    got = {tuple(r) for r in page_views(df).collect()}
    assert got == {(1, None, 7, None, 50), (2, 5, 7, 3, 50), (None, 5, 8, 3, 60)}
    assert page_views(df).count() == 3 and page_views(df, dedup=False).count() == 6
    assert page_views(df.limit(0)).isEmpty()


def test_page_views_are_not_kept_in_hash_tables(spark):
    plan = page_views(spark.createDataFrame([], BEHAVIOR))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange") == 1


def test_tumbling_hours(spark):
    df = spark.createDataFrame([(0,), (3599,), (3600,)], "epoch_s bigint")
    assert rows(window_counts(df, "epoch_s", 3600, 3600), "window_end", "cnt") == [(3600, 2), (7200, 1)]


def test_one_view_lies_in_twelve_windows(spark):
    df = spark.createDataFrame([(3600, 1)], "epoch_s bigint, item_id bigint")
    got = rows(window_counts(df, "epoch_s", 3600, 300, ["item_id"]), "window_end", "cnt")
    assert got == [(3900 + 300 * i, 1) for i in range(12)]


def test_window_plans_agree(spark):
    data = [(t, k) for k, ts in enumerate([[0, 1, 7, 9, 4000], [5, 5, 86399, 86400], [123456]]) for t in ts]
    data += [(None, 0), (200000, None)]
    df = spark.createDataFrame(data, "epoch_s bigint, k bigint")
    for size, slide in [(3600, 5), (600, 5), (3600, 300), (10, 15), (100, 30)]:
        ref = None
        for method, bucket in [("explode", None), ("deltas", None), ("deltas", 3)]:
            got = rows(
                window_counts(df, "epoch_s", size, slide, ["k"], method=method, bucket_slides=bucket),
                "window_end", "k", "cnt",
            )
            ref = ref or got
            assert got == ref, (size, slide, method, bucket)
        brute = {}
        for t, k in data:
            if t is None:
                continue
            e = (t // slide + 1) * slide
            while e - size <= t:
                if t < e:
                    brute[(e, k)] = brute.get((e, k), 0) + 1
                e += slide
        assert ref == sorted((e, k, n) for (e, k), n in brute.items()), (size, slide)


def test_panes_are_not_copied_to_a_dozen_windows(spark):
    df = spark.createDataFrame([(0, 1)], "epoch_s bigint, item_id bigint")
    counts = window_counts(df, "epoch_s", 3600, 300, ["item_id"])
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1  # per pane, never again per window


def test_panes_are_shuffled_before_they_are_split(spark):
    df = spark.createDataFrame([(0, 1)], "epoch_s bigint, item_id bigint")
    plan = window_counts(df, "epoch_s", 3600, 300, ["item_id"])._jdf.queryExecution().optimizedPlan().toString()
    above = plan.split("RepartitionByExpression")[0]
    assert above.count("Generate explode") == 2  # the two events of a pane, and the windows


def test_twelve_windows_of_odd_times(spark):
    # Nanoseconds taken for seconds, times before 1970, a gap between views, no item and no time.
    times = [1_700_000_000_123_456_789 + 14 * 86_400 * i for i in range(40)] + [-1, -3600, 0, 0, 7200, None]
    df = spark.createDataFrame([(t, k) for t in times for k in (1, None)], "epoch_s bigint, item_id bigint")
    expected = {}
    for t in times:
        for i in range(1, 13) if t is not None else ():
            end = (t // 300 + i) * 300
            expected[end] = expected.get(end, 0) + 1
    for item in (1, None):
        got = window_counts(df, "epoch_s", 3600, 300, ["item_id"]).where(F.col("item_id").eqNullSafe(F.lit(item)))
        assert rows(got, "window_end", "cnt") == sorted(expected.items())


def test_sliding_sums_total(spark):
    df = spark.createDataFrame([(t,) for t in range(0, 50000, 7)], "epoch_s bigint")
    got = window_sums(df, "epoch_s", 3600, 5, sums={"s": F.col("epoch_s")})
    total = got.agg(F.sum("cnt")).first()[0]
    assert total == 720 * df.count()


def test_top_items_ties_by_smaller_id(spark):
    df = spark.createDataFrame([(9, 0), (9, 0), (5, 0), (3, 0), (7, 0)], "item_id bigint, epoch_s bigint")
    counts = window_counts(df, "epoch_s", 3600, 300, ["item_id"])
    ranked = top_n(counts, 3, tie_cols=["item_id"])
    per_window = {}
    for r in ranked.collect():
        per_window.setdefault(r["window_end"], []).append((r["rank"], r["item_id"]))
    assert len(per_window) == 12
    assert all(sorted(v) == [(1, 9), (2, 3), (3, 5)] for v in per_window.values())


def test_bitmap_offsets(spark):
    df = spark.createDataFrame([(10220,), (3972619,), (0,), (9223372036854775807,)], "u bigint")
    got = dict(rows(df.select("u", bitmap_offset("u").alias("h")), "u", "h"))
    assert got[10220] == got[3972619] == 152659533
    assert got[0] == 48
    assert got[9223372036854775807] == 206843804


def test_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(1748822400,)], "e bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert df.select(utc_text("e")).first()[0] == "2025-06-02 00:00:00.0"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_click_cap_two(spark):
    clicks = spark.createDataFrame(
        [(i, 7, 1, "p", "c", t) for i, t in enumerate([1, 2, 3, 4, 86400])],
        "seq bigint, user_id bigint, ad_id bigint, province string, city string, epoch_s bigint",
    )
    assert rows(ads.cap_ad_clicks(clicks, 2), "epoch_s") == [(1,), (2,), (86400,)]
    warn = ads.ad_blacklist_warnings(clicks, 2).collect()
    assert [(w["epoch_s"], w["msg"]) for w in warn] == [(3, "Click over maxCount2times today")]


def _logins(spark, spec):
    data = [(i, 1, "ip", "fail" if k == "f" else "success", t) for i, (k, t) in enumerate(spec)]
    return spark.createDataFrame(data, "seq bigint, user_id bigint, ip string, event_type string, epoch_s bigint")


def test_login_cases(spark):
    f, s = "f", "s"
    cases = [
        ([(f, 10), (f, 11), (f, 12)], [(10, 11), (11, 12)], [(10, 11), (11, 12)], [(10, 12, 3)]),
        ([(f, 10), (f, 12)], [], [], [(10, 12, 2)]),
        ([(f, 10), (s, 10), (f, 11)], [], [], []),
        ([(f, 14), (f, 10)], [(14, 10)], [], []),
        ([(f, 10), (s, 13), (f, 11)], [], [(10, 11)], [(10, 11, 2)]),
        ([(f, 10), (f, 11), (s, 12)], [(10, 11)], [(10, 11)], []),
        ([(f, 10), (f, 11), (s, 13)], [(10, 11)], [(10, 11)], [(10, 11, 2)]),
    ]
    for spec, pairs, pattern, bursts in cases:
        df = _logins(spark, spec)
        assert rows(logins.login_fail_pairs(df), "first_fail_s", "last_fail_s") == pairs, spec
        assert rows(logins.login_fail_pattern(df), "first_fail_s", "last_fail_s") == pattern, spec
        assert rows(logins.login_fail_bursts(df), "first_fail_s", "last_fail_s", "fails") == bursts, spec


def test_long_failure_run_splits_into_bursts(spark):
    df = _logins(spark, [("f", t) for t in [0, 1, 2, 3, 4, 5, 6, 8, 9]])
    got = rows(logins.login_fail_bursts(df), "first_fail_s", "last_fail_s", "fails")
    assert got == [(0, 2, 3), (3, 5, 3), (6, 8, 2)]


def _bursts_by_scan(spec, within=2):
    """Row-by-row scan of one user's attempts, in (time, seq) order."""
    out, start = [], None
    for _, (kind, t) in sorted(enumerate(spec), key=lambda r: (r[1][1], r[0])):
        if start is not None and t > start[0] + within:
            out.append(start)
            start = None
        if start is None:
            if kind == "f":
                start = [t, t, 1]
        elif kind == "f":
            start[1:] = [t, start[2] + 1]
        else:
            start = None
    if start is not None:
        out.append(start)
    return sorted(tuple(b) for b in out if b[2] >= 2)


def test_long_runs_match_a_scan_for_any_chunk_length(spark):
    rng = random.Random(7)
    spec = []
    t = 0
    for _ in range(400):
        t += rng.choice([0, 1, 1, 1, 2, 2, 3, 5])
        spec.append(("s" if rng.random() < 0.04 else "f", t))
    want = _bursts_by_scan(spec)
    df = _logins(spark, spec).cache()
    for chunk in (3, 4, 7, 50, 3600):
        got = rows(logins.login_fail_bursts(df, chain_chunk=chunk), "first_fail_s", "last_fail_s", "fails")
        assert got == want, chunk


def test_success_cancels_last_burst_of_long_run(spark):
    df = _logins(spark, [("f", 0), ("f", 2), ("f", 3), ("f", 4), ("s", 5), ("f", 9), ("f", 10)])
    got = rows(logins.login_fail_bursts(df), "first_fail_s", "last_fail_s", "fails")
    assert got == [(0, 2, 2), (9, 10, 2)]


def _orders(spark, spec):
    data = [(i, 1, e, "tx" if e == "pay" else "", t) for i, (e, t) in enumerate(spec)]
    return spark.createDataFrame(data, "seq bigint, order_id bigint, event_type string, tx_id string, epoch_s bigint")


def test_order_cases(spark):
    c, p = "create", "pay"
    cases = [
        ([(c, 100), (p, 999)], "pay Success", "payed successfully", "order payed successfully"),
        ([(c, 100), (p, 100)], "pay Success", "payed successfully", "order payed successfully"),
        ([(c, 100), (p, 1000)], "timeout", "payed but already timeout", "order payed successfully"),
        ([(c, 100), (p, 1001)], "timeout", "payed but already timeout", "order timeout"),
        ([(c, 100)], "timeout", "order timeout", "order timeout"),
        ([(p, 100)], None, "already payed but not found create", None),
        ([(p, 105), (c, 100)], "pay Success", "payed successfully", None),
    ]
    for spec, pattern, status, deadline in cases:
        df = _orders(spark, spec)
        got = [r["msg"] for r in orders.order_pay_pattern(df).collect()]
        assert got == ([pattern] if pattern else []), spec
        assert [r["msg"] for r in orders.order_status(df).collect()] == [status], spec
        got = [r["msg"] for r in orders.order_deadline_check(df).collect()]
        assert got == ([deadline] if deadline else []), spec


def test_payment_cases(spark):
    pays = spark.createDataFrame([(1, 9, "tx", 100)], "pay_seq bigint, order_id bigint, tx_id string, pay_s bigint")
    schema = "seq bigint, tx_id string, pay_channel string, epoch_s bigint"
    for times, pairs, statuses, key_only in [
        ([95], 1, ["matched"], ["matched"]),
        ([105], 1, ["matched"], ["matched"]),
        ([106], 0, ["unmatchedPays", "unmatchedReceipts"], ["matched"]),
        ([101, 102], 2, ["matched", "matched"], ["matched", "matched"]),
    ]:
        rec = spark.createDataFrame([(10 + i, "tx", "card", t) for i, t in enumerate(times)], schema)
        assert payments.tx_interval_join(pays, rec).count() == pairs
        assert sorted(r["status"] for r in payments.tx_reconcile(pays, rec).collect()) == statuses
        got = sorted(r["status"] for r in payments.tx_reconcile(pays, rec, tolerance=None).collect())
        assert got == key_only


def test_band_join_across_time_buckets(spark):
    pays = spark.createDataFrame(
        [(1, 9, "tx", 3598), (2, 9, "tx", 3603)], "pay_seq bigint, order_id bigint, tx_id string, pay_s bigint"
    )
    rec = spark.createDataFrame(
        [(10, "tx", "card", 3601), (11, "tx", "card", 3594)], "seq bigint, tx_id string, pay_channel string, epoch_s bigint"
    )
    got = rows(payments.tx_interval_join(pays, rec, bucket=60), "pay_seq", "receipt_seq")
    assert got == [(1, 10), (1, 11), (2, 10)]


def test_scan_carries_across_chunks(spark):
    data = [(k, s, (s * 37) % 11) for k in (1, 2) for s in range(0, 60, 3)]
    df = spark.createDataFrame(data, "k bigint, seq bigint, v bigint")
    for width in (1, 4, 1000):
        prev = with_previous(df, ["k"], ["seq"], F.floor(F.col("seq") / width), ["v"])
        got = sorted((r["k"], r["seq"], r["prev"]["v"] if r["prev"] else None) for r in prev.collect())
        expect = []
        for k in (1, 2):
            last = None
            for s in range(0, 60, 3):
                expect.append((k, s, last))
                last = (s * 37) % 11
        assert got == sorted(expect), width
        run = with_running(df, ["k"], "seq", F.floor(F.col("seq") / width),
                           {"tot": ("sum", F.col("v")), "top": ("max", F.col("v"))}, inclusive=False)
        got = sorted((r["k"], r["seq"], r["tot"], r["top"]) for r in run.collect())
        expect = []
        for k in (1, 2):
            tot, top = 0, None
            for s in range(0, 60, 3):
                expect.append((k, s, tot, top))
                v = (s * 37) % 11
                tot, top = tot + v, v if top is None else max(top, v)
        assert got == sorted(expect), width


def test_access_log_edge_lines(spark):
    # Made-up log lines for the test, each with one planted defect.
    lines = [
        (1, "10.0.0.1 - - 02/06/2025:00:00:07 +0000 GET /item/3"),
        (2, "10.0.0.1 - - 02/06/2025:00:00:07 +0200 GET /a extra tokens"),
        (3, "10.0.0.1 - - 32/06/2025:00:00:07 +0000 GET /item/3"),
        (4, "10.0.0.1 - - 2/06/2025:00:00:07 +0000 GET /item/3"),
        (5, "10.0.0.1 - -  02/06/2025:00:00:07 +0000 GET /item/3"),
        (6, "10.0.0.1 - - 02/06/2025"),
        (7, ""),
        (8, "10.0.0.1 u7 - 02-06-2025:00:00:07 +0000 GET /x"),
        (9, "10.0.0.1 - - 31/06/2025:00:00:07 +0000 GET /x"),
    ]
    got = ingest_access_log(spark.createDataFrame(lines, "seq bigint, line string"))
    valid = rows(got.valid.select("seq", F.unix_seconds("ts").alias("t"), "url"), "seq", "t", "url")
    assert valid == [(1, 1748822407, "/item/3"), (2, 1748822407, "/a")]
    rejected = rows(got.rejected, "seq", "reason")
    assert rejected == [(3, "bad time"), (4, "bad time"), (5, "bad time"), (6, "too few fields"),
                        (7, "too few fields"), (8, "bad time"), (9, "bad time")]


def test_behavior_ingest_fail_mode(spark):
    raw = spark.createDataFrame([(1, None, 2, 3, "pv", 10), (2, 1, 2, 3, " pv", 11)], BEHAVIOR)
    got = ingest_behavior(raw)
    assert rows(got.valid, "seq", "behavior") == [(2, "pv")]
    assert rows(got.rejected, "seq", "reason") == [(1, "null user_id")]
    try:
        ingest_behavior(raw, on_error="fail").valid.collect()
    except Exception as exc:
        assert "null user_id" in str(exc)
    else:
        raise AssertionError("expected a failure")
