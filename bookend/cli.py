"""Run Bookend's jobs from the command line."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bookend.catalog import JOBS, STREAMS
from bookend.session import create_submit_session
from bookend.sources.folders import Folder
from bookend.sources.kafka import create_kafka_feed, create_topic_writer
from bookend.sources.logs import SNAPSHOT_SCHEMA, create_rate_limited_feed, stream_log
from bookend.sources.tables import VersionedTable
from bookend.streaming.jobs import Feed


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bookend", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="say what each job and stream does")

    run = commands.add_parser("run", help="run a job on stored logs")
    run.set_defaults(action=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder that holds the captured tables"
    )
    run.add_argument("--output", help="folder for the tables that the job maintains")
    run.add_argument("--state", help="folder for the saved state of a replayed stream")
    run.add_argument(
        "--result", help="write the result to this new folder instead of showing it"
    )

    stream = commands.add_parser("stream", help="run a stream on live input")
    stream.set_defaults(action=_run_stream)
    stream.add_argument("job", choices=STREAMS, metavar="STREAM")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input", help="folder with a subfolder of log files for each topic"
    )
    source.add_argument(
        "--kafka", metavar="SERVERS", help="read the topics from these brokers"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the stream's tables"
    )
    stream.add_argument(
        "--state", required=True, help="folder for the stream's saved state"
    )
    stream.add_argument(
        "--snapshot", help="pending requests for the service's first start"
    )
    stream.add_argument(
        "--batch-limit",
        type=int,
        metavar="N",
        help="bytes of files, or Kafka records, per micro-batch; give it from the first start on",
    )
    trigger = stream.add_mutually_exclusive_group()
    trigger.add_argument(
        "--every", metavar="INTERVAL", help="keep running; else catch up and stop"
    )
    trigger.add_argument(
        "--final", action="store_true", help="the input has ended: close all"
    )

    for command in (run, stream):
        command.add_argument(
            "--set",
            type=_parse_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a further parameter of the job",
        )

    send = commands.add_parser(
        "send", help="keep sending a published topic's folder to Kafka"
    )
    send.set_defaults(action=_send_to_kafka)
    send.add_argument("--input", required=True, help="the topic's folder")
    send.add_argument("--kafka", required=True, metavar="SERVERS", help="the brokers")
    send.add_argument(
        "--state", required=True, help="folder that records what has been sent"
    )
    return parser


def _list_jobs() -> None:
    for heading, entries in (
        ("Jobs, for 'run'", JOBS),
        ("Streams, for 'stream'", STREAMS),
    ):
        print(f"{heading}:")
        for name, entry in entries.items():
            print(f"  {name:30}{inspect.getdoc(entry).splitlines()[0]}")


def _call_job(job, name: str, *args, **kwargs):
    try:
        inspect.signature(job).bind(*args, **kwargs)
    except TypeError as error:
        raise SystemExit(f"bookend: {name}: {error}") from None
    return job(*args, **kwargs)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    folders = {"output_dir": args.output, "state_dir": args.state}
    options = {name: folder for name, folder in folders.items() if folder} | dict(
        args.set
    )
    result_df = _call_job(JOBS[args.job], args.job, spark, args.data, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _read_snapshot(folder: Folder) -> DataFrame:
    """Read the latest version of a restored snapshot, or plain Parquet with the same schema."""
    table = VersionedTable(folder, SNAPSHOT_SCHEMA)
    if table.batches():
        return table.read()
    return folder.spark.read.schema(SNAPSHOT_SCHEMA).parquet(folder.path)


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> str | Feed:
    topics = STREAMS[args.job].TOPICS
    limit = args.batch_limit
    if args.kafka:
        options = {"maxOffsetsPerTrigger": str(limit)} if limit else {}
        return create_kafka_feed(spark, args.kafka, topics, **options)
    return (
        create_rate_limited_feed(spark, args.input, topics, limit)
        if limit
        else args.input
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    source = _resolve_source(spark, args)
    options = dict(args.set)
    if args.kafka and "servers" in inspect.signature(STREAMS[args.job]).parameters:
        options.setdefault("servers", args.kafka)
    if args.snapshot:
        options["snapshot"] = _read_snapshot(Folder(spark, args.snapshot))
    job = _call_job(
        STREAMS[args.job], args.job, spark, source, args.output, args.state, **options
    )
    if args.every:
        job.keep_running(args.every)
    else:
        print(f"read {job.catch_up(final=args.final)} rows")


def _send_to_kafka(spark: SparkSession, args: argparse.Namespace) -> None:
    create_topic_writer(
        stream_log(spark, args.input), args.kafka, args.state
    ).start().awaitTermination()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
    else:
        args.action(spark or create_submit_session(), args)
