"""Discover named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filingtone.plans import (
    companies,
    features,
    filings,
    panel,
    prediction,
    results,
    study,
    text,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            companies,
            panel,
            filings,
            text,
            features,
            results,
            study,
            prediction,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
