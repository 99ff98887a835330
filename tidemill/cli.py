"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import SparkSession

from tidemill.jobs import events, ingest, persons, readings, sales, values, words
from tidemill.queries.catalog import REPORTS
from tidemill.session import session_builder
from tidemill.sources.topic import EARLIEST, LATEST, Topic
from tidemill.streaming.run import LIVE, RunningJob, Trigger

_MAX_PARTITIONS_SHOWN = 1000
_TOPIC_OPTIONS = ("source", "brokers", "topic", "starting", "group_id", "max_records")


def report(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a built-in report on a folder of captured streams and print it or write it as Parquet."""
    if name not in REPORTS:
        raise SystemExit(
            f"there is no report {name!r}; choose from: {', '.join(sorted(REPORTS))}"
        )
    report_df = REPORTS[name](spark, data_dir)
    if output:
        report_df.write.parquet(output)
    else:
        report_df.show(truncate=40)


def show_lag(spark: SparkSession, topic: Topic, output: str, checkpoint: str) -> None:
    """Show per-partition lag for the consumer group ingesting the topic into an output folder."""
    ingest.group_lag(spark, topic, checkpoint).orderBy("partition_no").show(
        _MAX_PARTITIONS_SHOWN
    )


COMMANDS: list[Callable] = [
    ingest.capture_lines,
    ingest.land_text,
    ingest.land_topic,
    ingest.land_topic_in_group,
    ingest.watch,
    words.word_window_aggregates,
    words.word_early_sums,
    words.sliding_word_counts,
    words.top_words,
    words.vocabulary_sketches,
    words.wall_clock_word_sums,
    words.wall_clock_word_windows,
    events.event_time_summary,
    events.raw_text_summary,
    events.filter_resends,
    events.stamp_ids,
    events.validate_event_lines,
    events.backfill_summaries,
    events.publish_on_time_summaries,
    events.merge_late_events,
    readings.watermarked_statistics,
    readings.early_sums,
    readings.sensor_lifetimes,
    readings.moving_means,
    readings.flag_anomalies,
    values.keyed_state,
    values.expiring_minimum,
    values.expiring_totals,
    values.live_window_sums,
    persons.join_persons,
    persons.age_statistics,
    sales.running_totals,
    sales.snapshot_totals,
    sales.buffered_sink,
    sales.count_window_sums,
    sales.target_alerts,
    sales.current_totals,
    sales.hot_keys,
    sales.strict_load,
    sales.validate_sales,
    show_lag,
    report,
]


def int_or_none(text: str) -> int | None:
    """Parse an integer argument, returning None for the literal ``none``."""
    return None if text == "none" else int(text)


_OPTION_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int_or_none},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[int]: {"type": int, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command to completion. An interrupt stops a streaming job and keeps its checkpoint."""
    command, kwargs = parse_command(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemill").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(command.__name__).getOrCreate()
    )
    running_job = command(spark, **kwargs)
    if running_job:
        _wait_or_stop_on_signal(running_job)


def parse_command(argv: Sequence[str] | None = None) -> tuple[Callable, dict]:
    """Return the selected command and its keyword arguments, excluding the Spark session."""
    parser = argparse.ArgumentParser(prog="tidemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers, command)

    kwargs = vars(parser.parse_args(argv))
    try:
        if "starting" in kwargs:
            topic_args = [kwargs.pop(name) for name in _TOPIC_OPTIONS]
            kwargs["topic"] = Topic(
                *topic_args, settings=dict(kwargs.pop("consumer_setting"))
            )
        if "run" in kwargs:
            run_mode, every_ms, max_bytes = map(
                kwargs.pop, ("run", "every_ms", "max_bytes")
            )
            every_ms = every_ms if run_mode == "live" else None
            kwargs["trigger"] = Trigger(every_ms, run_mode == "final", max_bytes)
    except ValueError as error:
        parser.error(str(error))
    if "checkpoint" in kwargs and not kwargs["checkpoint"]:
        kwargs["checkpoint"] = f"{kwargs['output']}/checkpoint"
    return kwargs.pop("command"), kwargs


def _wait_or_stop_on_signal(job: RunningJob) -> None:
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.wait(stop_event)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _add_command(subparsers: argparse.Action, command: Callable) -> None:
    description = inspect.getdoc(command).replace("``", "")
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(command=command)
    for parameter in inspect.signature(command).parameters.values():
        _add_options(parser, parameter)


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Topic:
        parser.add_argument("--source", help="a folder of captured topic records")
        parser.add_argument(
            "--brokers", help="Kafka bootstrap servers, instead of a folder"
        )
        parser.add_argument("--topic", help="the topic's name")
        parser.add_argument("--starting", choices=[EARLIEST, LATEST], default=EARLIEST)
        parser.add_argument("--group-id", help="the consumer group")
        parser.add_argument(
            "--max-records", type=int, help="the most records per micro-batch"
        )
        parser.add_argument(
            "--consumer-setting",
            action="append",
            default=[],
            type=lambda setting: setting.split("=", 1),
            metavar="NAME=VALUE",
            help="a setting for the brokers' client; may be repeated",
        )
    elif parameter.annotation is Trigger:
        parser.add_argument(
            "--run",
            choices=["live", "catch-up", "final"],
            default="live",
            help="keep running (default), stop when caught up, or also close all open windows",
        )
        parser.add_argument(
            "--every-ms",
            type=int,
            default=LIVE.every_ms,
            help="time between live micro-batches",
        )
        parser.add_argument(
            "--max-bytes", type=int, help="the most bytes of files per micro-batch"
        )
    elif parameter.name == "checkpoint":
        parser.add_argument("--checkpoint", help="default: OUTPUT/checkpoint")
    elif parameter.annotation in _OPTION_BY_TYPE:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=parameter.default,
            help=None if required else f"default: {parameter.default}",
            **_OPTION_BY_TYPE[parameter.annotation],
        )
