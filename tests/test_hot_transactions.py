from pyspark.sql import functions as F

from eventlens.operators.payments import payments, tx_reconcile


def test_rows_of_one_transaction_are_spread_over_tasks(spark):
    n = 100_000
    pays = spark.range(n).select(
        F.col("id").alias("seq"), F.col("id").alias("order_id"), F.lit("pay").alias("event_type"), F.lit("t").alias("tx_id"),
        (F.col("id") * 20).alias("epoch_s"),
    )
    # Every second payment has a receipt three seconds later, and as many receipts have no payment near them.
    later = F.when(F.col("seq") % 2 == 0, 3).otherwise(10)
    receipts = pays.select("seq", "tx_id", F.lit("card").alias("pay_channel"), (F.col("epoch_s") + later).alias("epoch_s"))
    found = tx_reconcile(payments(pays), receipts)
    assert {r.status: r["count"] for r in found.groupBy("status").count().collect()} == {
        "matched": n // 2, "unmatchedPays": n // 2, "unmatchedReceipts": n // 2,
    }
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = tx_reconcile(payments(pays), receipts).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) == 24 and max(r["count"] for r in tasks) < n // 5
