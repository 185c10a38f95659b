"""Collect job metrics during a write, avoiding a separate pass over the data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_sums(
    df: DataFrame, **metrics: Column | str
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return the observed DataFrame and a function that retrieves the named sums once it has been written.

    Call this after the last shuffle. Spark counts final-stage tasks once, but counts earlier-stage tasks again
    whenever they are rerun after an executor loss.
    """
    observation = Observation()

    def get_totals() -> dict[str, int]:
        observed = observation.get
        return {name: observed.get(name) or 0 for name in metrics}

    return (
        df.observe(
            observation, *(F.sum(value).alias(name) for name, value in metrics.items())
        ),
        get_totals,
    )
