"""Run queries by name over a date window parsed from strings, with defaults relative to today."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybars.period import DateWindow
from daybars.plans import (
    database_load,
    history,
    ingest,
    learning,
    limit_history,
    lists,
    nightly,
    quality,
    repair,
    reports,
    requests,
    streams,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    reports,
    nightly,
    ingest,
    database_load,
    lists,
    quality,
    repair,
    requests,
    history,
    limit_history,
    streams,
    learning,
)


class Analysis:
    """Query runner for one market and date window. ``data_dir`` is a table directory or a populated download workspace.

    Dates are ``yyyyMMdd`` or ``yyyy-MM-dd``. ``end`` defaults to today, and ``start`` to 30 days before ``end``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        start: str | None = None,
        end: str | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.window = DateWindow.parse(start, end)

    def run(self, name: str, **kwargs: object) -> DataFrame:
        """Run the named query. Single-day queries default to the end date, and comparisons to all industries."""
        query = discover_queries()[name]
        defaults = {
            "window": self.window,
            "day": self.window.end,
            "train_until": self.window.start,
            "sectors": (),
        }
        query_defaults = {
            key: value
            for key, value in defaults.items()
            if key in get_query_parameters(query)
        }
        return query(self.spark, self.data_dir, **(query_defaults | kwargs))


def discover_queries() -> dict[str, Query]:
    """Return the plan module functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_query_parameters(query: Query) -> list[str]:
    """Return a query's parameter names, excluding ``spark`` and ``data_dir``."""
    return list(inspect.signature(query).parameters)[2:]
