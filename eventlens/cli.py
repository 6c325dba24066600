"""Run any job on its own: ``python -m eventlens.cli <job> [options]``.

Streaming jobs read new Parquet files of each feed from ``<feeds>/<feed>/``
(or the behavior topic with ``--kafka``), write their tables under
``--output`` and keep their progress and state in ``--checkpoint``, so a
stopped job resumes where it left off.  ``batch <query>`` runs a batch job over
``<feeds>/<feed>.parquet`` and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ingest import parse_behavior_lines
from eventlens.operators.text_feeds import TEXT_FEEDS
from eventlens.plans.landing import FEEDS, land_feeds, land_text_feeds, start_landing
from eventlens.sources.tables import read_feed_stream, read_lines
from eventlens.streaming import jobs, sinks
from eventlens.streaming.alerts import alert_streams, start_alert_feed
from eventlens.streaming.rollups import start_visitor_rollup

BATCH_JOBS = {
    "ingest_behavior": ("behavior", "ingest_behavior"),
    "behavior_rejects": ("behavior", "behavior_rejects"),
    "behavior_messages": ("behavior", "behavior_messages"),
    "item_view_counts": ("behavior", "item_view_counts"),
    "hot_items": ("behavior", "hot_items"),
    "hot_items_report": ("behavior", "hot_items_report"),
    "mean_event_time": ("behavior", "mean_event_time"),
    "hot_categories": ("behavior", "hot_categories"),
    "behavior_counts_sliding": ("behavior", "behavior_counts_sliding"),
    "page_view_counts": ("behavior", "page_view_counts"),
    "unique_visitors": ("behavior", "unique_visitors"),
    "bitmap_visitors": ("behavior", "bitmap_visitors"),
    "visitor_rollup": ("behavior", "visitor_rollup"),
    "traffic_hourly": ("behavior", "traffic_hourly"),
    "approx_unique_visitors": ("behavior", "approx_unique_visitors"),
    "running_unique_visitors": ("behavior", "running_unique_visitors"),
    "ingest_access_log": ("weblog", "ingest_access_log"),
    "access_log_rejects": ("weblog", "access_log_rejects"),
    "url_hit_counts": ("weblog", "url_hit_counts"),
    "hot_urls": ("weblog", "hot_urls"),
    "hot_urls_report": ("weblog", "hot_urls_report"),
    "capped_ad_clicks": ("ads", "capped_ad_clicks"),
    "ad_blacklist_warnings": ("ads", "ad_blacklist_warnings"),
    "ad_clicks_by_province": ("ads", "ad_clicks_by_province"),
    "hot_provinces": ("ads", "hot_provinces"),
    "ad_blacklist_daily": ("ads", "ad_blacklist_daily"),
    "marketing_by_channel": ("marketing", "marketing_by_channel"),
    "marketing_total": ("marketing", "marketing_total"),
    "marketing_channel_daily": ("marketing", "marketing_channel_daily"),
    "login_fail_alerts": ("logins", "login_fail_alerts"),
    "login_fail_pattern_alerts": ("logins", "login_fail_pattern_alerts"),
    "login_fail_bursts": ("logins", "login_fail_bursts"),
    "login_alert_daily": ("logins", "login_alert_daily"),
    "login_attack_sources": ("logins", "login_attack_sources"),
    "order_timeouts": ("orders", "order_timeouts"),
    "order_status": ("orders", "order_status"),
    "order_deadline_check": ("orders", "order_deadline_check"),
    "order_pay_delay": ("orders", "order_pay_delay"),
    "pay_delay_percentiles": ("orders", "pay_delay_percentiles"),
    "order_status_summary": ("orders", "order_status_summary"),
    "tx_matches": ("payments", "tx_matches"),
    "tx_reconcile": ("payments", "tx_reconcile"),
    "tx_reconcile_key_only": ("payments", "tx_reconcile_key_only"),
    "unmatched_pays": ("payments", "unmatched_pays"),
    "unmatched_receipts": ("payments", "unmatched_receipts"),
    "tx_reconcile_summary": ("payments", "tx_reconcile_summary"),
    "late_arrivals": ("quality", "late_arrivals"),
    "rejected_records": ("landing", "rejected_records"),
    "user_sessions": ("shoppers", "user_sessions"),
    "next_items": ("shoppers", "next_items"),
    "install_attribution": ("marketing", "install_attribution"),
    "account_takeovers": ("logins", "account_takeovers"),
    "alert_feed": ("alerts", "alert_feed"),
    "purchase_funnel": ("shoppers", "purchase_funnel"),
    "user_retention": ("shoppers", "user_retention"),
}


def session(app: str) -> SparkSession:
    spark = (
        SparkSession.builder.appName(f"eventlens-{app}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    sinks.use_rocksdb_state(spark)
    return spark


def _feed(spark, args, name):
    return read_feed_stream(spark, os.path.join(args.feeds, name), name, args.max_files)


def _behavior(spark, args):
    """The behavior feed: topic lines parsed with the fixed five-field schema
    (unparsable records go to ``rejects``), or Parquet files of the feed."""
    if not args.kafka:
        return _feed(spark, args, "user_behavior"), None
    lines = sinks.read_kafka_lines(spark, args.kafka, args.topic, "earliest")
    parsed = parse_behavior_lines(lines)
    rejects = parsed.where(F.col("reason").isNotNull()).select("partition", "seq", "value", "reason")
    return parsed.where(F.col("reason").isNull()).drop("reason", "value", "arrival_ts"), rejects


def run_stream(job: str, args) -> list:
    spark = session(job)
    out, ck, trig = args.output, args.checkpoint, args.trigger

    def at(name):
        return os.path.join(out, name), os.path.join(ck, name)

    started = []
    if job in ("hot_items", "page_views", "unique_visitors", "bitmap_visitors", "behavior_dedup", "visitor_rollup",
               "user_sessions"):
        raw, rejects = _behavior(spark, args)
        if rejects is not None:
            started.append(sinks.write_append(rejects, *at("rejects"), trig))
        if job == "hot_items":
            started.append(jobs.start_ranked_job(jobs.item_counts_stream(raw), jobs.rank_items,
                                                 jobs.item_report, out, os.path.join(ck, "ranking"), trig))
        elif job == "page_views":
            started.append(sinks.write_append(jobs.hourly_page_views_stream(raw), *at("page_views"), trig))
        elif job == "unique_visitors":
            started.append(sinks.write_append(jobs.hourly_visitors_stream(raw), *at("unique_visitors"), trig))
        elif job == "bitmap_visitors":
            started.append(sinks.upsert_latest(jobs.bitmap_visitors_stream(raw), os.path.join(out, "bitmap_visitors"),
                                               ["window_end"], os.path.join(ck, "bitmap_visitors"), trigger=trig))
        elif job == "visitor_rollup":
            started.append(start_visitor_rollup(raw, out, os.path.join(ck, job), trig))
        elif job == "user_sessions":
            started.append(sinks.write_append(jobs.user_sessions_stream(raw, args.idle), *at("sessions"), trig))
        else:
            started.append(sinks.write_append(jobs.behavior_records_stream(raw), *at("records"), trig))
    elif job == "hot_urls":
        started.append(jobs.start_url_rankings(_feed(spark, args, "access_log"), out, os.path.join(ck, job), trigger=trig))
    elif job in ("marketing_channel", "marketing_total"):
        started.append(jobs.start_marketing_counts(_feed(spark, args, "marketing_events"), os.path.join(out, job),
                                                   os.path.join(ck, job), job == "marketing_channel", trig))
    elif job in ("ad_geo", "ad_cap_wall_clock"):
        reset = "wall_clock" if job == "ad_cap_wall_clock" else "event_day"
        started.append(jobs.start_click_cap(_feed(spark, args, "ad_clicks"), out, os.path.join(ck, job), reset=reset,
                                            trigger=trig))
    elif job == "login_fail":
        started.append(sinks.write_append(jobs.login_pairs_stream(_feed(spark, args, "login_events")),
                                          *at("alerts"), trig))
    elif job == "login_fail_cep":
        started.append(sinks.write_append(jobs.login_pattern_stream(_feed(spark, args, "login_events")),
                                          *at("alerts"), trig))
    elif job == "login_bursts":
        started.append(sinks.write_append(jobs.login_bursts_stream(_feed(spark, args, "login_events")), *at("alerts"), trig))
    elif job == "account_takeovers":
        takeovers = jobs.account_takeovers_stream(_feed(spark, args, "login_events"), delay=args.login_wait)
        started.append(sinks.write_append(takeovers, *at("takeovers"), trig))
    elif job == "order_deadlines":
        started.append(sinks.write_append(jobs.order_deadlines_stream(_feed(spark, args, "order_events")),
                                          *at("decisions"), trig))
    elif job in ("order_timeout", "order_status"):
        raw = _feed(spark, args, "order_events")
        stream = jobs.order_pattern_stream(raw) if job == "order_timeout" else jobs.order_outcomes_stream(raw)
        started.append(sinks.route_outputs(
            stream, "tag", {"payed": os.path.join(out, "payed"), "timeout": os.path.join(out, "timeout")},
            os.path.join(ck, job), trigger=trig,
            all_rows_path=os.path.join(out, "status") if job == "order_status" else None, keys=["order_id"]))
    elif job in ("tx_match", "tx_reconcile", "tx_single_slot"):
        o, r = _feed(spark, args, "order_events"), _feed(spark, args, "receipts")
        if job == "tx_match":
            started.append(sinks.write_append(jobs.tx_matches_stream(o, r), *at("matched"), trig))
        else:
            stream = jobs.tx_reconcile_stream(o, r) if job == "tx_reconcile" else jobs.tx_single_slot_stream(o, r)
            paths = {s: os.path.join(out, s) for s in ("matched", "unmatchedPays", "unmatchedReceipts")}
            started.append(sinks.route_outputs(stream, "status", paths, os.path.join(ck, job), trigger=trig))
    elif job == "alert_feed":
        feeds = [_feed(spark, args, name) for name in ("login_events", "ad_clicks", "order_events", "receipts")]
        streams = alert_streams(*feeds, login_wait=args.login_wait, order_wait=args.order_wait)
        started += start_alert_feed(streams, os.path.join(out, "alerts"), ck, trig)
    elif job == "behavior_publish":
        from eventlens.operators.ingest import behavior_line

        raw = jobs.behavior_records_stream(_feed(spark, args, "user_behavior"))
        msgs = raw.select("seq", behavior_line(raw).alias("value"))
        started.append(sinks.write_kafka_lines(msgs, args.kafka, args.topic, os.path.join(ck, "publish"), trigger=trig))
    elif job == "land_text":
        for feed in args.query.split(",") if args.query else TEXT_FEEDS:
            lines = read_lines(spark, os.path.join(args.feeds, feed), streaming=True)
            started.append(start_landing(lines, feed, out, os.path.join(ck, feed), args.on_error, trig))
    else:
        raise SystemExit(f"unknown streaming job {job}")
    return started


def run_batch(query: str, args) -> None:
    import importlib

    spark = session(query)
    module, fn = BATCH_JOBS[query]
    df = getattr(importlib.import_module(f"eventlens.plans.{module}"), fn)(spark, args.feeds)
    df.write.mode("overwrite").parquet(os.path.join(args.output, query))


def append_quality_report(spark: SparkSession, feeds: str, history: str) -> None:
    """Append this run's ingest quality report, stamped with the run time."""
    from eventlens.plans.quality import ingest_quality_report

    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    report = ingest_quality_report(spark, feeds).withColumn("run_time", F.lit(stamp).cast("timestamp"))
    report.write.mode("append").parquet(history)


def run_landing(args) -> None:
    """Write valid rows and rejects of the chosen feeds, or of all."""
    names = args.query.split(",") if args.query else list(FEEDS)
    land_feeds(session("land"), args.feeds, args.output, names, args.on_error)


STREAM_JOBS = [
    "hot_items", "hot_urls", "page_views", "unique_visitors", "bitmap_visitors",
    "behavior_dedup", "behavior_publish", "marketing_channel", "marketing_total", "ad_geo",
    "ad_cap_wall_clock", "login_fail", "login_fail_cep", "order_timeout", "order_status",
    "tx_match", "tx_reconcile", "tx_single_slot", "login_bursts", "order_deadlines", "visitor_rollup", "user_sessions",
    "land_text", "alert_feed", "account_takeovers",
]


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="eventlens")
    p.add_argument("job", help="a streaming job, 'batch', 'land', 'land_text' (a stream with --checkpoint), or 'quality_report'")
    p.add_argument("query", nargs="?", help="batch query name (with 'batch'), or feeds to land, comma-separated")
    p.add_argument("--feeds", required=True, help="folder of the feeds")
    p.add_argument("--output", required=True, help="folder for result tables")
    p.add_argument("--checkpoint", help="checkpoint folder (streaming jobs)")
    p.add_argument("--trigger", default="availableNow", help="'availableNow' or an interval like '1 minute'")
    p.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    p.add_argument("--on-error", default="quarantine", choices=["quarantine", "fail"],
                   help="with 'land' and 'land_text': set bad records aside, or stop at the first")
    p.add_argument("--idle", type=int, default=1800, help="with 'user_sessions': idle seconds that end a visit")
    p.add_argument("--login-wait", default=jobs.LATE_ATTEMPTS,
                   help="with 'alert_feed' and 'account_takeovers': how long to wait for late logins")
    p.add_argument("--order-wait", default=jobs.LATE_PAYMENTS,
                   help="with 'alert_feed': how long to wait for late orders and receipts")
    p.add_argument("--kafka", help="bootstrap servers of the behavior topic")
    p.add_argument("--topic", default="user_behavior")
    args = p.parse_args(argv)
    if args.job == "batch":
        run_batch(args.query, args)
    elif args.job == "land":
        run_landing(args)
    elif args.job == "land_text" and not args.checkpoint:
        feeds = args.query.split(",") if args.query else TEXT_FEEDS
        land_text_feeds(session("land"), args.feeds, args.output, feeds, args.on_error)
    elif args.job == "quality_report":
        append_quality_report(session("quality"), args.feeds, args.output)
    else:
        if not args.checkpoint:
            raise SystemExit("--checkpoint is required for streaming jobs")
        for q in run_stream(args.job, args):
            if q is not None:
                q.awaitTermination()


if __name__ == "__main__":
    main()
