import os
import uuid

from pyspark.sql import functions as F

from eventlens.sources.tables import FEED_SCHEMAS
from eventlens.streaming import jobs, sinks

FAR = 2_000_000_000  # an epoch second after every other row


def source(spark, folder, feed, *batches):
    for i, rows in enumerate(batches):
        rows.select(*FEED_SCHEMAS[feed].names).coalesce(1).write.parquet(os.path.join(folder, f"slice-{i}"))
    return spark.readStream.schema(FEED_SCHEMAS[feed]).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "slice-*"))


def finished(query):
    """State rows after each batch."""
    query.awaitTermination()
    assert query.exception() is None
    return [operator.numRowsTotal for progress in query.recentProgress for operator in progress.stateOperators]


def work_folder(spark):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), "shared-state", uuid.uuid4().hex[:10])


def test_waiting_orders_share_state(spark):
    work = work_folder(spark)
    creates = spark.range(5000).select(
        F.col("id").alias("seq"), F.col("id").alias("order_id"), F.lit("create").alias("event_type"), F.lit("").alias("tx_id"),
        F.lit(1000).cast("long").alias("epoch_s"),
    )
    pays = creates.where("order_id % 2 = 0").withColumns(
        {"seq": F.col("seq") + 5000, "event_type": F.lit("pay"), "epoch_s": F.col("epoch_s") + 10}
    )
    last = creates.limit(1).withColumns({"order_id": F.lit(-1).cast("long"), "epoch_s": F.lit(FAR).cast("long")})
    stream = jobs.order_status_stream(source(spark, os.path.join(work, "in"), "order_events", creates, pays, last))
    states = finished(sinks.write_append(stream, os.path.join(work, "out"), os.path.join(work, "checkpoint")))
    found = spark.read.parquet(os.path.join(work, "out")).groupBy("msg").count().collect()
    assert {r.msg: r["count"] for r in found} == {"payed successfully": 2500, "order timeout": 2500}
    assert 0 < max(states) <= 256


def test_waiting_payments_share_state(spark):
    work = work_folder(spark)
    large = 2**53 + 1  # not exact as a float
    pays = spark.range(2000).select(
        F.col("id").alias("seq"), (F.col("id") * 2 + large).alias("order_id"), F.lit("pay").alias("event_type"),
        F.col("id").cast("string").alias("tx_id"), F.lit(1000).cast("long").alias("epoch_s"),
    )
    receipts = pays.where("seq % 2 = 0").withColumn("pay_channel", F.lit("card"))
    last = pays.limit(1).withColumns({"tx_id": F.lit("last"), "epoch_s": F.lit(FAR).cast("long"), "pay_channel": F.lit("card")})
    stream = jobs.tx_single_slot_stream(
        source(spark, os.path.join(work, "orders"), "order_events", pays, last),
        source(spark, os.path.join(work, "receipts"), "receipts", receipts, last),
    )
    states = finished(sinks.write_append(stream, os.path.join(work, "out"), os.path.join(work, "checkpoint")))
    found = {(r.tx_id, r.order_id, r.status) for r in spark.read.parquet(os.path.join(work, "out")).where("tx_id != 'last'").collect()}
    assert found == {(str(i), 2 * i + large, "unmatchedPays" if i % 2 else "matched") for i in range(2000)}
    assert 0 < max(states) <= 256
