"""Command line: run a named job over a data folder, or start a live stream.

    python -m ordertide list
    python -m ordertide run user_summary --data /data/tables --out /data/out/user_summary
    python -m ordertide stream order-lines --bootstrap broker:9092 --out /shared/order_lines
    python -m ordertide stream capture --records /data/change_feed --out /shared/capture
    python -m ordertide stream order-state --records /data/change_feed --out /shared/state
    python -m ordertide stream monitor-load --landed /shared/order_lines/lines --warehouse /shared/wh

The same commands run under spark-submit; cluster settings come from its options.
"""

from __future__ import annotations

import argparse
import sys

from ordertide.plans import capture, ingest, lines, logs, streams, topic

JOB_MODULES = (topic, lines, capture, ingest, logs, streams)


def jobs() -> dict:
    """Every job of the plans modules that takes (spark, data_dir), by name."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordertide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result to this new folder as Parquet (else show it)")
    run.add_argument("--show", type=int, default=20)
    stream = sub.add_parser("stream", help="start a live stream and run until stopped")
    stream.add_argument("kind", choices=["order-lines", "capture", "order-state", "monitor-load"])
    stream.add_argument("--bootstrap", help="Kafka brokers of the event topic")
    stream.add_argument("--topic", default="orders-cdc")
    stream.add_argument("--messages", help="folder of topic messages as Parquet, when there is no broker")
    stream.add_argument("--records", help="folder of change records as Parquet")
    stream.add_argument("--landed", help="landed order-lines folder")
    stream.add_argument("--warehouse", help="warehouse root folder")
    stream.add_argument("--out", help="job folder for outputs and checkpoints")
    stream.add_argument("--interval", help="processing-time trigger, e.g. '10 seconds'")
    stream.add_argument("--max-per-trigger", type=int,
                        help="cap on Kafka offsets (or folder files) per micro-batch, for long backlogs")
    return parser


def _stream(spark, args) -> None:
    from ordertide.operators.warehouse import Warehouse
    from ordertide.schemas import CHANGE_RECORD_DDL, FACT_DDL
    from ordertide.sources.topic import read_topic
    from ordertide.streaming import jobs as stream_jobs

    if args.kind == "order-lines":
        messages = read_topic(spark, args.topic, bootstrap_servers=args.bootstrap, folder=args.messages,
                              streaming=True, max_offsets_per_trigger=args.max_per_trigger,
                              max_files_per_trigger=args.max_per_trigger)
        job = stream_jobs.OrderLinesJob(args.out)
        interval = args.interval or stream_jobs.DEFAULT_LINES_TRIGGER
        queries = [job.start_lines(messages, interval), job.start_quarantine(messages, interval)]
    elif args.kind == "order-state":
        from ordertide.streaming.state_table import OrderStateTable
        records = spark.readStream.schema(CHANGE_RECORD_DDL).parquet(args.records)
        table = OrderStateTable(spark, f"{args.out}/order_state")
        queries = [table.start(records, f"{args.out}/_checkpoints/order_state",
                               interval=args.interval or stream_jobs.DEFAULT_LINES_TRIGGER)]
    elif args.kind == "capture":
        records = spark.readStream.schema(CHANGE_RECORD_DDL).parquet(args.records)
        queries = [stream_jobs.start_capture(records, args.out, bootstrap_servers=args.bootstrap, topic=args.topic,
                                             interval=args.interval or stream_jobs.DEFAULT_LINES_TRIGGER)]
    else:
        from pyspark.sql import functions as F
        landed = (spark.readStream.schema(FACT_DDL).option("pathGlobFilter", "*.parquet").parquet(args.landed)
                  .select(F.col("_metadata.file_path").alias("file_path"), "*"))
        warehouse = Warehouse(spark, args.warehouse)
        warehouse.load_folder(args.landed)
        queries = [stream_jobs.start_monitor_load(landed, warehouse, args.out or f"{args.warehouse}/_jobs",
                                                  interval=args.interval or stream_jobs.DEFAULT_LOAD_TRIGGER, folder=args.landed)]
        try:
            stream_jobs.await_all(queries)
        finally:
            warehouse.refresh_summary()
        return
    stream_jobs.await_all(queries)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return 0
    from ordertide.session import build_session

    spark = build_session("ordertide")
    if args.command == "run":
        result = jobs()[args.job](spark, args.data)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0
    _stream(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
