"""Jobs whose results are estimates: check the stated error bounds."""

import math

from eventlens.functions.columns import day_of_seconds
from eventlens.plans import behavior, orders


def test_approx_visitors_within_bound(spark, odd_dir):
    est = {r["window_end"]: r["uv_estimate"] for r in behavior.approx_unique_visitors(spark, odd_dir).collect()}
    exact = {r["window_end"]: r["uv"] for r in behavior.unique_visitors(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    for hour, n in exact.items():
        allowed = 1 if n < 10 else 0.1 * n
        assert abs(est[hour] - n) <= allowed, (hour, n, est[hour])


def test_approx_visitors_ignore_repeats(spark, odd_dir):
    a = behavior.approx_unique_visitors(spark, odd_dir).orderBy("window_end").collect()
    b = behavior.approx_unique_visitors(spark, odd_dir).orderBy("window_end").collect()
    assert a == b


def test_delay_percentiles_rank_error(spark, odd_dir):
    got = orders.pay_delay_percentiles(spark, odd_dir).collect()
    delays = orders.order_pay_delay(spark, odd_dir).select(
        day_of_seconds("create_s").alias("day"), "delay_s"
    ).toPandas()
    assert len(got) == delays["day"].nunique()
    for row in got:
        values = sorted(delays.loc[delays["day"] == row["day"], "delay_s"])
        n = len(values)
        assert row["orders"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((50, row["p50_s"]), (95, row["p95_s"]), (99, row["p99_s"])):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (row["day"], q, v)
            assert min(abs(r - target) for r in ranks) <= slack, (row["day"], q, v, target)
