"""Window joins of age and sex records, with summary statistics and an audit of unmatched records."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.clock import SECOND_MS
from tidemill.jobs import persons as jobs
from tidemill.operators.joins import find_unmatched_records
from tidemill.operators.windows import WINDOW_END, WINDOW_START
from tidemill.sinks.files import read_output
from tidemill.sources.captured import read_table, table_path
from tidemill.sources.replay import (
    replay_in_arrival_order,
    replay_in_lockstep,
    run_on_stored_tables,
)

_KINDS = ("age_records", "sex_records")
_PERSON = ["age_seq", "sex_seq", "person_name", "sex", "age"]


def person_window_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two bounded streams into person records by name and three-second event-time window."""
    output_dir = run_on_stored_tables(
        spark, jobs.join_persons, *_get_table_paths(data_dir)
    )
    return read_output(spark, f"{output_dir}/persons").select(
        *_PERSON, WINDOW_START, WINDOW_END
    )


def person_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the person records from the two stored tables, without any streaming state."""
    ages, sexes = (read_table(spark, data_dir, table_name) for table_name in _KINDS)
    persons = jobs.person_records(ages, sexes, 3 * SECOND_MS)
    return persons.select(*_PERSON, WINDOW_START, WINDOW_END)


def stream_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the person join across a restart, bounding state with a ten-second watermark delay."""
    ages, sexes = (
        replay_in_arrival_order(spark, data_dir, table_name, unused=["received_at"])
        for table_name in _KINDS
    )
    for trigger in replay_in_lockstep(ages, sexes):
        paths = ages.source, sexes.source, ages.output, ages.checkpoint
        jobs.join_persons(
            spark, *paths, delay_ms=10 * SECOND_MS, trigger=trigger
        ).wait()
    return ages.read("persons").select(*_PERSON, WINDOW_START)


def join_age_stats_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age statistics for the person records by sex and minute."""
    output_dir = run_on_stored_tables(
        spark, jobs.age_statistics, *_get_table_paths(data_dir)
    )
    table = jobs.age_statistics_table(spark, output_dir)
    return table.read(jobs.AGE_STATISTICS_KEYS).selectExpr(
        "sex",
        "period_start_ms AS minute_start_ms",
        "n AS n_pairs",
        "n_values AS n_ages",
        "lowest AS youngest",
        "highest AS oldest",
        "mean AS mean_age",
    )


def join_unmatched_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with no match in the join, with the reason for each."""
    sides = {
        "age": read_table(spark, data_dir, "age_records"),
        "sex": read_table(spark, data_dir, "sex_records"),
    }
    return find_unmatched_records(
        sides, "person_name", "event_at", "seq", 3 * SECOND_MS
    )


def _get_table_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, table_name) for table_name in _KINDS]
