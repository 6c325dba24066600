import random

from eventlens.operators.logins import login_fail_bursts


def bursts(times, within=2):
    found = []
    for t in sorted(times):
        if found and t <= found[-1][0] + within:
            found[-1] = (found[-1][0], t, found[-1][2] + 1)
        else:
            found.append((t, t, 1))
    return [burst for burst in found if burst[2] > 1]


def test_long_runs_are_split_without_python(spark):
    """Made-up failures of three accounts, at most two seconds apart, so each account has one long run."""
    draw, rows, expected = random.Random(5), [], set()
    for user in range(3):
        times, t = [], 1000 + user
        for _ in range(200):
            times.append(t)
            t += draw.choice([0, 1, 1, 2])
        rows += [(len(rows) + i, user, "fail", t) for i, t in enumerate(times)]
        expected |= {(user, *burst) for burst in bursts(times)}
    attempts = spark.createDataFrame(rows, "seq long, user_id long, event_type string, epoch_s long")
    for chunk in (3, 7, 3600):
        found = login_fail_bursts(attempts, chain_chunk=chunk)
        assert {tuple(r)[:4] for r in found.collect()} == expected
        assert "InPandas" not in found._jdf.queryExecution().toString()
