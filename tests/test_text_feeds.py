"""Comma-separated text logs into typed tables, from files and from a stream."""

import pytest

from eventlens.operators.text_feeds import parse_lines
from eventlens.plans.landing import land_text_feeds, start_landing
from eventlens.sources.tables import read_lines

GOOD = ["7,8,9, pv ,100", "\t7 ,+8,009,PV\x01,-5,more,fields", "7,8,9,,100", "9223372036854775807,8,2147483647,pv,1"]
BAD = {
    "": "too few fields", "7,8,9,pv": "too few fields", ",8,9,pv,100": "user_id is no bigint",
    "7,8.0,9,pv,100": "item_id is no bigint", "7,8,2147483648,pv,100": "category_id is no int",
    "9223372036854775808,8,9,pv,1": "user_id is no bigint", "7,8,9,pv,1e3": "epoch_s is no bigint", "7,8,9,pv,٣": "epoch_s is no bigint",
}


def write(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_fields_follow_the_schema(spark):
    rows = parse_lines(spark.createDataFrame([(x,) for x in GOOD + list(BAD) + [None]], "value string"), "user_behavior").collect()
    assert [r.behavior for r in rows[:4]] == ["pv", "PV", "", "pv"]
    assert [(r.user_id, r.item_id, r.category_id, r.ts.timestamp()) for r in rows[:2]] == [(7, 8, 9, 100), (7, 8, 9, -5)]
    assert [r.reason for r in rows] == [None] * 4 + list(BAD.values()) + ["too few fields"]
    assert all(r.user_id is r.behavior is r.ts is None for r in rows[4:])


def test_files_and_streams_land_alike(spark, tmp_path):
    logs = tmp_path / "logs" / "user_behavior"
    write(logs, "a.csv", GOOD[:2] + list(BAD)[1:4])
    write(logs, "b.csv", GOOD[2:] + list(BAD)[4:])
    land_text_feeds(spark, str(tmp_path / "logs"), str(tmp_path / "batch"), ["user_behavior"])
    for _ in range(2):  # the second run finds nothing new
        query = start_landing(read_lines(spark, str(logs), streaming=True), "user_behavior", str(tmp_path / "stream"), str(tmp_path / "ckpt"))
        query.awaitTermination()
    for table, n in (("user_behavior", 4), ("quarantine/feed=user_behavior", 7)):
        batch, stream = (spark.read.parquet(str(tmp_path / kind / table)) for kind in ("batch", "stream"))
        assert batch.count() == n and batch.exceptAll(stream.drop("batch_id")).isEmpty() and stream.count() == n


def test_bad_lines_can_stop_the_job(spark, tmp_path):
    write(tmp_path / "receipts", "a.csv", ["t1,card,5", "t2,card"])
    with pytest.raises(Exception, match="invalid receipts line: too few fields: t2,card"):
        land_text_feeds(spark, str(tmp_path), str(tmp_path / "out"), ["receipts"], on_error="fail")
