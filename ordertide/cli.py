"""Command line entry points for the long-running applications.

    python -m ordertide.cli producer   --tables DIR --root DIR
    python -m ordertide.cli stream-app --tables DIR --root DIR [--window-seconds 60]
    python -m ordertide.cli sink       --tables DIR --root DIR [--topics a,b,c]
    python -m ordertide.cli consumer   --tables DIR --root DIR --group NAME
    python -m ordertide.cli retry-consumer --tables DIR --root DIR [--attempts 3 --backoff 1]
    python -m ordertide.cli loader     --tables DIR --root DIR [--batch-size 50 --jdbc-url URL]
    python -m ordertide.cli rebuild    --tables DIR --root DIR
    python -m ordertide.cli job NAME   --tables DIR --out DIR

``--tables`` is the folder the input tables land in (``order_events``,
``order_changes``, ``topic_messages``, ``schema_subjects``), ``--root`` the
folder for outputs, topic folders and checkpoints, ``--group`` names the
checkpoint (consumer group).  Without ``--continuous`` an app handles what is
present and stops; with it, the app keeps running on a trigger interval.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ordertide import schemas
from ordertide.sources.avro import load_catalogue
from ordertide.sources.tables import stream_table
from ordertide.sources.topics import read_topics, stream_topic_messages
from ordertide.streaming import apps, consumers
from ordertide.streaming.analytics import rebuild_analytics


def _session(app: str) -> SparkSession:
    return SparkSession.builder.appName(f"ordertide-{app}").getOrCreate()


def _wait(queries, continuous: bool) -> None:
    if not continuous:
        return
    qs = queries if isinstance(queries, list) else [queries]
    for q in qs:
        q.awaitTermination()


def _events(spark, args):
    return stream_table(spark, args.tables, args.input_table, args.max_files)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ordertide")
    sub = p.add_subparsers(dest="cmd", required=True)

    def common(sp, group_default, input_table="order_events"):
        sp.add_argument("--tables", required=True, help="folder the input tables land in")
        sp.add_argument("--root", required=True, help="folder for outputs and checkpoints")
        sp.add_argument("--group", default=group_default, help="consumer group / checkpoint name")
        sp.add_argument("--input-table", default=input_table)
        sp.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
        sp.add_argument("--continuous", action="store_true")

    common(sub.add_parser("producer"), "orders-producer", "order_changes")
    sa = sub.add_parser("stream-app")
    common(sa, "orders-stream-app")
    sa.add_argument("--window-seconds", type=float, default=60)
    sk = sub.add_parser("sink")
    common(sk, "orders-sink", "topic_messages")
    sk.add_argument("--topics", default=",".join(schemas.TOPIC_TABLES))
    common(sub.add_parser("consumer"), "orders-log")
    rc = sub.add_parser("retry-consumer")
    common(rc, "orders-retry")
    rc.add_argument("--attempts", type=int, default=3)
    rc.add_argument("--backoff", type=float, default=1.0)
    ld = sub.add_parser("loader")
    common(ld, "orders-loader")
    ld.add_argument("--batch-size", type=int, default=50)
    ld.add_argument("--jdbc-url", default=None)
    ld.add_argument("--table", default="orders_raw_events")
    rb = sub.add_parser("rebuild", help="take the change log through all topics into the analytics tables")
    rb.add_argument("--tables", required=True)
    rb.add_argument("--root", required=True)
    jb = sub.add_parser("job", help="run one batch job and store its result")
    jb.add_argument("name")
    jb.add_argument("--tables", required=True)
    jb.add_argument("--out", required=True)

    args = p.parse_args(argv)
    spark = _session(args.cmd)
    live = not getattr(args, "continuous", False)

    if args.cmd == "producer":
        changes = stream_table(spark, args.tables, args.input_table, args.max_files)
        _wait(apps.run_producer(changes, args.root, load_catalogue(spark, args.tables), available_now=live, group=args.group), not live)
    elif args.cmd == "stream-app":
        qs = apps.run_stream_app(_events(spark, args), args.root, load_catalogue(spark, args.tables), args.window_seconds,
                                 available_now=live, group=args.group)
        _wait(qs, not live)
    elif args.cmd == "sink":
        topics = [t for t in args.topics.split(",") if t]
        msgs = read_topics(stream_topic_messages(spark, args.tables, args.max_files), topics)
        _wait(apps.run_sink(msgs, args.root, load_catalogue(spark, args.tables), topics, available_now=live, group=args.group), not live)
    elif args.cmd == "consumer":
        _wait(consumers.run_log_consumer(_events(spark, args), args.root, args.group, available_now=live), not live)
    elif args.cmd == "retry-consumer":
        cat = load_catalogue(spark, args.tables)
        subject = f"{schemas.INPUT_TOPIC}-value"
        q = consumers.run_retry_consumer(_events(spark, args), args.root, cat.texts[subject], cat.schema_id(subject),
                                         attempts=args.attempts, backoff=args.backoff, group=args.group, available_now=live)
        _wait(q, not live)
    elif args.cmd == "loader":
        q = consumers.run_batch_loader(_events(spark, args), args.root, args.batch_size, args.jdbc_url, args.table,
                                       group=args.group, available_now=live)
        _wait(q, not live)
    elif args.cmd == "rebuild":
        changes = stream_table(spark, args.tables, "order_changes")
        rebuild_analytics(changes, args.root, load_catalogue(spark, args.tables))
    elif args.cmd == "job":
        from ordertide.plans import analytics_jobs, change_jobs, event_jobs, storage_jobs, store_jobs, stream_jobs, topic_jobs

        for mod in (event_jobs, store_jobs, change_jobs, storage_jobs, topic_jobs, stream_jobs, analytics_jobs):
            fn = getattr(mod, args.name, None)
            if callable(fn) and not args.name.startswith("_"):
                fn(spark, args.tables).write.mode("errorifexists").parquet(args.out)
                return
        raise SystemExit(f"unknown job {args.name}")


if __name__ == "__main__":
    main()
