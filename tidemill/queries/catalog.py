"""Registry of all reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemill.queries import custom, events, persons, readings, sales, values, words

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (readings, values, words, events, sales, persons, custom)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
