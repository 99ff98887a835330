"""Test the load forecast. Accuracy on held-out windows is covered by the report tests."""

from pyspark.sql import functions as F

from tests.feeds import at
from tests.support import collect_sorted_rows
from tidemill.operators.forecast import forecast_window_load
from tidemill.queries import CUTOVER_MS
from tidemill.sources.captured import read_table


def test_forecast_does_not_leak_future_data(spark, data_dirs):
    horizon_ms = CUTOVER_MS + 600_000

    def collect_predictions(df):
        forecast = forecast_window_load(
            df, ["sensor"], "received_at", 10_000, CUTOVER_MS
        )
        return collect_sorted_rows(
            forecast.filter(F.col("window_start_ms") < horizon_ms).drop("next_n")
        )

    readings = read_table(spark, data_dirs["typical"], "readings")
    readings_before_horizon = readings.filter(
        F.unix_millis("received_at") < horizon_ms
    ).repartition(3)
    assert (
        collect_predictions(readings_before_horizon)
        == collect_predictions(readings)
        != []
    )


def test_forecast_falls_back_to_current_count_without_varied_history(spark):
    df = spark.createDataFrame(
        [("a", at(ms)) for ms in (0, 20, 100, 101, 110)], ["key", "time"]
    )
    forecast = forecast_window_load(df, ["key"], "time", 10, cutoff_ms=100)
    assert collect_sorted_rows(forecast) == [
        ("a", 100, 2, 1, 2.0),
        ("a", 110, 1, 0, 1.0),
    ]
