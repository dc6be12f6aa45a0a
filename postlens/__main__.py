"""Command line: batch enrichment, the streaming pipeline, or any job by name.

    python -m postlens enrich --tables DIR [--out DIR]
    python -m postlens stream --tables DIR [--out DIR] (--kafka-bootstrap HOST:PORT --topic NAME | --log-dir DIR)
                              [--mode files|live] [--available-now] [--geocoder-url URL]
    python -m postlens expire --tables DIR --out DIR [--as-of EPOCH_MS]
    python -m postlens relay --tables DIR (--kafka-bootstrap HOST:PORT --topic NAME | --log-dir DIR)
                             (--to-dir DIR | --to-bootstrap HOST:PORT --to-topic NAME) [--all]
    python -m postlens run JOB --tables DIR --out DIR
"""

from __future__ import annotations

import argparse
import sys


def _session(args):
    from postlens.config import WORK_DIR_CONF, build_session

    spark = build_session("postlens", master=args.master, partitions=args.shuffle_partitions)
    if args.out:
        spark.conf.set(WORK_DIR_CONF, args.out)
    return spark


def _enrich(args) -> int:
    from postlens.config import new_run_dir
    from postlens.plans.batch import run_enrich_batch
    from postlens.plans.inputs import inputs_for

    spark = _session(args)
    root = new_run_dir(spark, "enrich")
    result = run_enrich_batch(spark, inputs_for(spark, args.tables), root)
    print(f"archive rows: {result.archive.count()}  quarantined: {result.quarantine.count()}  written under {root}")
    return 0


def _stream(args) -> int:
    from postlens.config import work_dir
    from postlens.operators.geocode import http_fetcher
    from postlens.plans.inputs import inputs_for
    from postlens.sinks.stores import sinks_from_rows
    from postlens.sources.messages import read_post_messages_kafka, read_post_messages_stream
    from postlens.streaming.pipeline import StreamSettings, start_enrich_stream

    spark = _session(args)
    inp = inputs_for(spark, args.tables)
    root = f"{work_dir(spark)}/stream"
    if args.kafka_bootstrap:
        messages = read_post_messages_kafka(spark, args.kafka_bootstrap, args.topic, args.max_offsets)
    else:
        messages = read_post_messages_stream(spark, args.log_dir, max_files_per_trigger=args.max_files)
    fetch = http_fetcher(args.geocoder_url) if args.geocoder_url else None
    settings = StreamSettings(
        inp.rules, inp.phrase_words, sinks_from_rows(inp.sinks), inp.gazetteer, root, args.mode, fetch,
        honour_deletes=args.honour_deletes,
    )
    query = start_enrich_stream(
        spark, messages, settings, inp.cache, f"{root}/_checkpoint", available_now=args.available_now
    )
    query.awaitTermination()
    return 0


def _expire(args) -> int:
    import time

    from postlens.config import work_dir
    from postlens.plans.inputs import inputs_for
    from postlens.sinks.deletions import remove_deleted
    from postlens.sinks.retention import expire_stores
    from postlens.sinks.stores import sinks_from_rows

    spark = _session(args)
    as_of = args.as_of if args.as_of is not None else int(time.time() * 1000)
    sinks = sinks_from_rows(inputs_for(spark, args.tables).sinks)
    for row in expire_stores(spark, sinks, f"{work_dir(spark)}/stream", as_of).collect():
        print(f"{row.name}: kept {row.kept}, removed {row.removed}")
    for name in remove_deleted(spark, sinks, f"{work_dir(spark)}/stream"):
        print(f"{name}: deleted posts removed")
    return 0


def _relay(args) -> int:
    from postlens.config import work_dir
    from postlens.plans.inputs import inputs_for
    from postlens.sources.messages import read_post_messages_kafka, read_post_messages_stream
    from postlens.streaming.publish import start_relay_stream

    spark = _session(args)
    if args.kafka_bootstrap:
        messages = read_post_messages_kafka(spark, args.kafka_bootstrap, args.topic)
    else:
        messages = read_post_messages_stream(spark, args.log_dir)
    words = None if args.all else inputs_for(spark, args.tables).phrase_words
    query = start_relay_stream(
        messages,
        words,
        f"{work_dir(spark)}/relay/_checkpoint",
        path=args.to_dir,
        bootstrap_servers=args.to_bootstrap,
        topic=args.to_topic,
        available_now=args.available_now,
    )
    query.awaitTermination()
    return 0


def _run(args) -> int:
    from postlens.plans import jobs, streams

    spark = _session(args)
    fn = getattr(jobs, args.job, None) or getattr(streams, args.job, None)
    if fn is None or args.job.startswith("_"):
        print(f"unknown job {args.job}", file=sys.stderr)
        return 2
    df = fn(spark, args.tables)
    target = f"{args.out.rstrip('/')}/{args.job}"
    df.write.mode("errorifexists").parquet(target)
    print(f"{args.job}: written to {target}")
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postlens")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument(
        "--shuffle-partitions", type=int, default=None, help="spark.sql.shuffle.partitions (default: cluster setting)"
    )
    sub = parser.add_subparsers(dest="command", required=True)

    enrich = sub.add_parser("enrich", help="enrich the whole log in one batch")
    enrich.add_argument("--tables", required=True)
    enrich.add_argument("--out")
    enrich.set_defaults(func=_enrich)

    stream = sub.add_parser("stream", help="run the streaming pipeline until stopped")
    stream.add_argument("--tables", required=True, help="folder with settings and geodata tables")
    stream.add_argument("--out")
    stream.add_argument("--kafka-bootstrap")
    stream.add_argument("--topic")
    stream.add_argument("--max-offsets", type=int, default=None)
    stream.add_argument("--log-dir", help="folder of Parquet log files, instead of Kafka")
    stream.add_argument("--max-files", type=int, default=None)
    stream.add_argument("--mode", choices=["files", "live"], default="files")
    stream.add_argument("--available-now", action="store_true")
    stream.add_argument(
        "--geocoder-url",
        help="online geocoder URL with {address}; misses are resolved against the gazetteer without it",
    )
    stream.add_argument("--honour-deletes", action="store_true", help="store no post that a delete notice named before")
    stream.set_defaults(func=_stream)

    expire = sub.add_parser("expire", help="purge the stream's rolling stores to their retention and all stores of deleted posts, between micro-batches")
    expire.add_argument("--tables", required=True, help="folder holding sink_registry")
    expire.add_argument("--out", required=True, help="the stream's --out")
    expire.add_argument("--as-of", type=int, default=None, help="event time in epoch ms that windows end at (default: now)")
    expire.set_defaults(func=_expire)

    relay = sub.add_parser("relay", help="forward tracked (or all) raw messages to a topic or folder")
    relay.add_argument("--tables", required=True, help="folder holding topic_rules")
    relay.add_argument("--out")
    relay.add_argument("--kafka-bootstrap")
    relay.add_argument("--topic")
    relay.add_argument("--log-dir")
    relay.add_argument("--to-dir")
    relay.add_argument("--to-bootstrap")
    relay.add_argument("--to-topic")
    relay.add_argument("--all", action="store_true", help="forward every payload, not only tracked ones")
    relay.add_argument("--available-now", action="store_true")
    relay.set_defaults(func=_relay)

    run = sub.add_parser("run", help="run one job by name and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.set_defaults(func=_run)

    args = parser.parse_args(argv)
    if args.command in ("stream", "relay") and not (args.kafka_bootstrap and args.topic) and not args.log_dir:
        parser.error(f"{args.command} needs --kafka-bootstrap and --topic, or --log-dir")
    if args.command == "relay" and not args.to_dir and not (args.to_bootstrap and args.to_topic):
        parser.error("relay needs --to-dir, or --to-bootstrap and --to-topic")
    return args.func(args)


if __name__ == "__main__":
    sys.exit(main())
