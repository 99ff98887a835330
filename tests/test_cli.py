"""Test the command-line interface."""

import inspect

import pytest

from tests.feeds import at
from tests.support import collect_sorted_rows
from tidemill import cli
from tidemill.jobs import sales
from tidemill.sources.topic import Topic
from tidemill.streaming.run import Trigger


def test_topic_job_defaults_to_live_mode_with_five_second_trigger():
    command, arguments = cli.parse_command(
        "buffered-sink --brokers broker:9092 --topic sales --output out --threshold 5".split()
    )
    assert command is sales.buffered_sink
    assert arguments == {
        "topic": Topic(brokers="broker:9092", name="sales"),
        "output": "out",
        "checkpoint": "out/checkpoint",
        "threshold": 5,
        "partitions_per_lane": 1,
        "by_clock": False,
        "trigger": Trigger(every_ms=5_000),
    }


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_accepts_all_required_arguments(command):
    _, *parameters = inspect.signature(command).parameters.values()
    required_names = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    options = [
        f"--{'source' if name == 'topic' else name}=1" for name in required_names
    ]
    _, arguments = cli.parse_command(
        [arg.replace("_", "-") for arg in (command.__name__, *options)]
    )
    inspect.signature(command).bind(None, **arguments)


def test_rejects_topic_job_without_source(capsys):
    with pytest.raises(SystemExit):
        cli.parse_command(["running-totals", "--output", "out"])
    assert "either a folder or brokers" in capsys.readouterr().err


def test_runs_job(feed):
    value_feed = feed("keyed_values").deliver((0, at(0), 5, 2), (1, at(0), 5, 4))
    path_args = ["--source", value_feed.source, "--output", value_feed.output]
    cli.main(
        ["keyed-state", *path_args, "--initial-minimum", "none", "--run", "catch-up"]
    )
    assert collect_sorted_rows(value_feed.read("records")) == [
        (0, 5, 2, 2, 0),
        (1, 5, 4, 2, 2),
    ]


def test_runs_report(spark, data_dirs, capsys):
    cli.main(["report", "--name", "topic_offset_audit", "--data-dir", data_dirs["odd"]])
    assert "longest_gap" in capsys.readouterr().out
