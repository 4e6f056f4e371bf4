"""Command-line entry points, for ``spark-submit`` or ``python -m playtally``.

    produce  generate synthetic plays and publish them (Kafka or a topic archive folder)
    stream   count plays per genre per window from a topic into a CSV results log
    demo     produce plays, then run the counting stream for a fixed duration
    analyze  rank the genres of a CSV results log by total plays and print them

Each command only parses options and calls the library; the session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings are given to spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from playtally.operators.synthetic import synthetic_plays
from playtally.plans.log_jobs import analyze_results_log
from playtally.schema import DEFAULT_TOPIC, EVENT_FIELDS
from playtally.session import pin_utc
from playtally.sources import event_files, topic
from playtally.streaming import window_count_stream as wcs

REQUEST_SCHEMA = "request_id bigint, topic string, rate int, total bigint, duration int, start_ts timestamp, seed bigint"


def _source(spark, args):
    if getattr(args, "drop_folder", None):
        return event_files.stream_event_files(spark, args.drop_folder, args.max_files_per_trigger)
    if args.archive:
        return topic.stream_archive(spark, args.archive, max_files_per_trigger=args.max_files_per_trigger)
    limits = wcs.kafka_batch_options(args.batch_messages) if args.batch_messages else None
    return topic.stream_kafka(spark, args.bootstrap_servers, args.topic, extra_options=limits)


def produce(spark, args) -> None:
    """Generate one request's synthetic plays and publish them."""
    start = dt.datetime.fromisoformat(args.start) if args.start else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    request = spark.createDataFrame([(0, args.topic, args.rate, args.total, args.duration, start, args.seed)], REQUEST_SCHEMA)
    messages = topic.event_messages(synthetic_plays(request).select("topic", *EVENT_FIELDS))
    if args.archive:
        topic.publish_archive(messages, args.archive)
    else:
        topic.publish_kafka(messages, args.bootstrap_servers)


def stream(spark, args) -> None:
    """Run the counting stream until it stops (or once, with ``--available-now``)."""
    trigger = {"availableNow": True} if args.available_now else {"processingTime": f"{args.trigger_seconds} seconds"}
    from_files = bool(args.drop_folder)
    query = wcs.start_window_count_stream(
        _source(spark, args), args.output_path, args.checkpoint_location, trigger=trigger,
        events=wcs.file_events if from_files else wcs.topic_events,
        quarantine_dir=None if from_files else args.quarantine_path, preview=args.preview,
    )
    query.awaitTermination()


def demo(spark, args) -> None:
    """Produce plays, count them for a fixed time with a final pass, then print the ranking."""
    produce(spark, args)
    run_seconds = args.duration_seconds if args.duration_seconds is not None else args.duration or 60
    wcs.run_bounded(lambda: _source(spark, args), args.output_path, args.checkpoint_location, run_seconds)
    analyze_results_log(spark, args.output_path)


def analyze(spark, args) -> None:
    """Print the genre ranking of a results log."""
    analyze_results_log(spark, args.results_path, args.top)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playtally")
    commands = parser.add_subparsers(dest="command", required=True)

    def topic_options(p):
        p.add_argument("--bootstrap-servers", default="localhost:9092")
        p.add_argument("--topic", "--input-topic", dest="topic", default=DEFAULT_TOPIC)
        p.add_argument("--archive", help="topic archive folder to use instead of Kafka")

    def generator_options(p, duration_default=None):
        p.add_argument("--rate", type=int, default=1, help="events per second")
        p.add_argument("--total", type=int, default=100, help="events when no duration is given")
        p.add_argument("--duration", type=int, default=duration_default, help="seconds of traffic; overrides --total")
        p.add_argument("--seed", type=int, help="random seed (reproducible output)")
        p.add_argument("--start", help="time of the first event, ISO-8601 (default: now)")

    def stream_options(p, output_default="./output"):
        p.add_argument("--output-path", default=output_default)
        p.add_argument("--checkpoint-location", default="./checkpoint")
        p.add_argument("--max-files-per-trigger", type=int, help="files per batch (default: all there are)")
        p.add_argument("--batch-messages", type=int, help="Kafka messages per batch (default: all there are)")

    p = commands.add_parser("produce", help="publish synthetic plays")
    topic_options(p)
    generator_options(p)

    p = commands.add_parser("stream", help="count plays into the results log")
    topic_options(p)
    stream_options(p)
    p.add_argument("--drop-folder", help="read dropped JSON-lines event files instead of a topic")
    p.add_argument("--quarantine-path", help="where undecodable topic messages are kept")
    p.add_argument("--trigger-seconds", type=int, default=10)
    p.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    p.add_argument("--preview", action="store_true", help="print each batch's counts")

    p = commands.add_parser("demo", help="produce, count for a fixed time, then rank")
    topic_options(p)
    generator_options(p, duration_default=60)
    stream_options(p, output_default="./demo_output")
    p.add_argument("--duration-seconds", type=float, help="stream run time (default: --duration)")

    p = commands.add_parser("analyze", help="rank the genres of a results log")
    p.add_argument("--results-path", default="./demo_output")
    p.add_argument("--top", type=int, default=20)
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen command on the session from the builder."""
    args = _parser().parse_args(argv)
    spark = pin_utc(SparkSession.builder.appName(f"playtally-{args.command}").getOrCreate())
    {"produce": produce, "stream": stream, "demo": demo, "analyze": analyze}[args.command](spark, args)


if __name__ == "__main__":
    main()
