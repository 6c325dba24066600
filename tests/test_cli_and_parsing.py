import os
import uuid

from pyspark.sql import functions as F

from eventlens import cli
from eventlens.operators.ingest import parse_behavior_lines
from eventlens.plans import behavior


def test_behavior_lines_parse(spark):
    # Made-up topic messages for the test, some of them deliberately broken.
    lines = spark.createDataFrame(
        [(1, "7,42,2,pv,1704067200"), (2, " 7 , 42 ,2, pv ,1704067200,extra"), (3, "7,42,2,pv"),
         (4, "x,42,2,pv,1704067200"), (5, ",42,,pv,1704067200")],
        "seq bigint, value string",
    )
    got = {r["seq"]: r for r in parse_behavior_lines(lines).collect()}
    assert got[1]["reason"] is None and got[1]["epoch_s"] == 1704067200 and got[1]["behavior"] == "pv"
    assert got[2]["reason"] is None and got[2]["user_id"] == 7 and got[2]["behavior"] == " pv "
    assert got[3]["reason"] == "unparsable"
    assert got[4]["reason"] == "unparsable"
    assert got[5]["reason"] is None and got[5]["user_id"] is None and got[5]["category_id"] is None


def test_messages_round_trip(spark, odd_dir):
    msgs = behavior.behavior_messages(spark, odd_dir)
    parsed = parse_behavior_lines(msgs).drop("value", "reason")
    records = behavior.behavior_records(spark, odd_dir)

    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    assert sorted(map(tuple, parsed.collect()), key=key) == sorted(map(tuple, records.collect()), key=key)


def test_batch_command_writes_result(spark, sf_small):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "cli-" + uuid.uuid4().hex[:8])
    cli.main(["batch", "page_view_counts", "--feeds", sf_small, "--output", out])
    written = spark.read.parquet(os.path.join(out, "page_view_counts"))
    expect = behavior.page_view_counts(spark, sf_small)
    assert written.exceptAll(expect).count() == 0 and expect.exceptAll(written).count() == 0


def test_quality_history_appends(spark, sf_small):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "hist-" + uuid.uuid4().hex[:8])
    cli.append_quality_report(spark, sf_small, out)
    cli.append_quality_report(spark, sf_small, out)
    hist = spark.read.parquet(out)
    assert hist.count() == 14
    assert hist.select("run_time").where(F.col("run_time").isNull()).count() == 0
