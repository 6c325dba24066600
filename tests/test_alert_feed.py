"""The streamed alert table against the batch feed, stopped and resumed between slices."""

import os

from pyspark.sql import functions as F

from eventlens.plans.alerts import alert_feed
from eventlens.sources.tables import FEED_SCHEMAS, read_feed
from eventlens.streaming import sinks
from eventlens.streaming.alerts import alert_streams, read_alerts, start_alert_feed
from tests.test_streams import SENTINELS, run, same, work

__all__ = ["work"]

LOGS = ["login_events", "ad_clicks", "order_events", "receipts"]


def test_alert_table(spark, sf_small, work):
    sinks.use_rocksdb_state(spark)
    tables = {name: read_feed(spark, sf_small, name) for name in LOGS}
    cuts = {name: table.approxQuantile("seq", [0.5], 0.001)[0] for name, table in tables.items()}
    slices = [
        {name: table.where(F.col("seq") <= cuts[name]) for name, table in tables.items()},
        {name: table.where(F.col("seq") > cuts[name]) for name, table in tables.items()},
        # Made-up rows far in the future let all that is still open be decided.
        {name: spark.createDataFrame([SENTINELS[name]], FEED_SCHEMAS[name]) for name in LOGS},
    ]
    for i, parts in enumerate(slices):
        for name, part in parts.items():
            part.coalesce(1).write.parquet(os.path.join(work, name, f"slice-{i}"))
        raw = [spark.readStream.schema(FEED_SCHEMAS[name]).parquet(os.path.join(work, name, "slice-*")) for name in LOGS]
        # Two hours cover every late order and receipt of the feeds.
        for query in start_alert_feed(alert_streams(*raw, order_wait="2 hours"), f"{work}/alerts", f"{work}/ckpt"):
            run(query)
    same(read_alerts(spark, f"{work}/alerts"), alert_feed(spark, sf_small))
