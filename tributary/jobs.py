"""Command-line jobs: ``python -m tributary.jobs <job> [options]`` (or through spark-submit).

Every job takes its inputs, outputs and endpoints as arguments. Streaming jobs
keep their checkpoint under ``<output>/checkpoint`` and resume from it when
restarted with the same output.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _spark(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"tributary-{name}").getOrCreate()


def _trigger(seconds: float | None) -> dict:
    return {"availableNow": True} if not seconds else {"processingTime": f"{seconds} seconds"}


def word_count(args) -> None:
    from tributary.plans.text import batch_word_count

    batch_word_count(_spark("word-count"), args.input, args.output)


def watch_word_count(args) -> None:
    from tributary.streaming.text import watch_word_counts

    watch_word_counts(_spark("watch-word-count"), args.watch, args.output, _trigger(args.every))


def line_count(args) -> None:
    from tributary.streaming.text import watch_line_counts

    watch_line_counts(_spark("line-count"), args.watch, args.output, _trigger(args.every))


def topic_line_count(args) -> None:
    from tributary.sources.kafka import stream_topic, utf8_text
    from tributary.streaming.jobs import land, running_line_counts, use_disk_state, wait

    spark = _spark("topic-line-count")
    use_disk_state(spark)
    values = stream_topic(spark, args.brokers, args.topic).select(utf8_text("value").alias("value"))
    wait(land(running_line_counts(values), f"{args.output}/table", f"{args.output}/checkpoint", _trigger(args.every)))


def relay(args) -> None:
    from tributary.sinks.kafka import as_topic_records, publish_stream
    from tributary.sources.kafka import stream_topic, utf8_text
    from tributary.streaming.jobs import wait

    spark = _spark("relay")
    records = as_topic_records(stream_topic(spark, args.brokers, args.source), None, utf8_text("value"))
    wait(publish_stream(records, args.brokers, args.target, args.checkpoint, _trigger(args.every)))


def publish(args) -> None:
    from tributary.sinks.kafka import as_topic_records, publish as send
    from tributary.sinks.records import delimited_record

    table = _spark("publish").read.parquet(args.input)
    send(as_topic_records(table, args.key, delimited_record(table.columns, ",", "")), args.brokers, args.topic)


def warehouse_load(args) -> None:
    from tributary.sources.kafka import stream_topic, utf8_text
    from tributary.streaming.jobs import load_batches, wait

    spark = _spark("warehouse-load")
    values = stream_topic(spark, args.brokers, args.topic).select(utf8_text("value").alias("value"))
    wait(load_batches(values, ["value"], f"{args.output}/loads", f"{args.output}/checkpoint", _trigger(args.every)))


def land_topic(args) -> None:
    from tributary.sources.kafka import decode_records, stream_topic
    from tributary.streaming.jobs import land, merge_new_rows, wait

    spark = _spark("land-topic")
    rows = decode_records(stream_topic(spark, args.brokers, args.topic))
    if args.merge:
        q = merge_new_rows(rows, ["topic", "partition", "offset"], f"{args.output}/table",
                           f"{args.output}/checkpoint", _trigger(args.every), growing="offset")
    else:
        q = land(rows.drop("timestamp"), f"{args.output}/table", f"{args.output}/checkpoint", _trigger(args.every))
    wait(q)


def sensor_alerts(args) -> None:
    from tributary.sources.tables import SCHEMAS
    from tributary.streaming import sensors

    spark = _spark("sensor-alerts")
    lines = spark.readStream.schema(SCHEMAS["sensor_lines"]).parquet(args.watch)
    sensors.run(spark, lines.select("seq", F.col("line")), args.output, _trigger(args.every))


def top_pages(args) -> None:
    from tributary.sources.tables import SCHEMAS
    from tributary.streaming.jobs import report_top_pages, wait

    clicks = _spark("top-pages").readStream.schema(SCHEMAS["page_views"]).parquet(args.watch)
    wait(report_top_pages(clicks, args.output, f"{args.output}/checkpoint", trigger=_trigger(args.every)))


def login_attacks(args) -> None:
    from tributary.plans.logins import stream_incidents
    from tributary.sources.tables import SCHEMAS
    from tributary.streaming.jobs import land, wait

    logins = _spark("login-attacks").readStream.schema(SCHEMAS["login_events"]).parquet(args.watch)
    wait(land(stream_incidents(logins), f"{args.output}/incidents", f"{args.output}/checkpoint", _trigger(args.every)))


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tributary.jobs", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("word-count", help="count words of text files once into one 'word count' file")
    s.add_argument("--input", nargs="+", required=True)
    s.add_argument("--output", required=True)
    s.set_defaults(run=word_count)

    every = "seconds between batches; 0 reads all there is, then stops (default: %(default)s)"
    for name, fn, seconds, text in [
        ("watch-word-count", watch_word_count, 0, "running count per word occurrence of a watched folder"),
        ("line-count", line_count, 1, "resumable running count per whole line of a watched folder"),
        ("top-pages", top_pages, 0, "the most viewed pages of each sliding window of watched clicks, with a report"),
        ("login-attacks", login_attacks, 0, "attacks on accounts in watched logins, each reported once"),
        ("sensor-alerts", sensor_alerts, 0, "parse watched sensor lines (Parquet seq, line): channels and quarantine"),
    ]:
        s = sub.add_parser(name, help=text)
        s.add_argument("--watch", required=True)
        s.add_argument("--output", required=True)
        s.add_argument("--every", type=float, default=seconds, help=every)
        s.set_defaults(run=fn)

    for name, fn, seconds, text in [
        ("topic-line-count", topic_line_count, 5, "resumable running count per record value, state on disk"),
        ("warehouse-load", warehouse_load, 10, "load record values in the 0x01/0x02 stream-load format per batch"),
        ("land-topic", land_topic, 0, "land records with coordinates and decoded key and value"),
    ]:
        s = sub.add_parser(name, help=text)
        s.add_argument("--brokers", required=True)
        s.add_argument("--topic", required=True)
        s.add_argument("--output", required=True)
        s.add_argument("--every", type=float, default=seconds, help=every)
        if name == "land-topic":
            s.add_argument("--merge", action="store_true", help="merge on (topic, partition, offset): each record once")
        s.set_defaults(run=fn)

    s = sub.add_parser("relay", help="republish a topic's values, unchanged, to another topic")
    s.add_argument("--brokers", required=True)
    s.add_argument("--source", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--every", type=float, default=0, help=every)
    s.set_defaults(run=relay)

    s = sub.add_parser("publish", help="send a table's rows to a topic, values joined by commas")
    s.add_argument("--input", required=True, help="Parquet table")
    s.add_argument("--key", help="column to use as the record key")
    s.add_argument("--brokers", required=True)
    s.add_argument("--topic", required=True)
    s.set_defaults(run=publish)

    args = p.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
