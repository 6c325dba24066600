"""Tables that micro-batches keep up to date, and the visitor counts built on them."""

from pyspark.sql import functions as F

from eventlens.plans import behavior
from eventlens.sources.tables import FEED_SCHEMAS, read_feed
from eventlens.streaming.merged_table import MergedTable, latest_per
from eventlens.streaming.rollups import read_visitor_rollup, start_visitor_rollup


def test_latest_rows_and_flat_reading_cost(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), latest_per(["k"]), fan=3)
    assert table.read() is None
    expected, most = {}, 0
    for batch in range(30):
        rows = [(k, batch) for k in {batch % 7, batch % 4}]
        for _ in range(2 if batch == 8 else 1):  # a batch that is repeated after a failure
            table.add(spark.createDataFrame(rows, "k int, v int").coalesce(1), batch)
        expected |= dict(rows)
        most = max(most, len(table.runs()))
        if batch % 9 == 8 or batch > 27:
            assert {r.k: r.v for r in table.read().collect()} == expected
    assert most <= 7


def test_visitor_rollup_across_a_restart(spark, sf_small, tmp_path):
    feed = read_feed(spark, sf_small, "user_behavior")
    cuts = feed.approxQuantile("seq", [0.3, 0.6], 0.01)
    parts = [feed.where(F.col("seq") < cuts[0]), feed.where(F.col("seq").between(*cuts)), feed.where(F.col("seq") > cuts[1])]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / "in" / f"{i}"))
        raw = spark.readStream.schema(FEED_SCHEMAS["user_behavior"]).parquet(str(tmp_path / "in" / "*"))
        start_visitor_rollup(raw, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    got, expected = read_visitor_rollup(spark, str(tmp_path / "out")), behavior.visitor_rollup(spark, sf_small)
    assert got.exceptAll(expected).isEmpty() and got.count() == expected.count() > 168
