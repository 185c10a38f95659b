"""Streaming consolidation of the result files written by feature runs."""

from pyspark.sql import DataFrame

from filingtone.operators.results import (
    RESULT_KEYS,
    extract_keyed_lines,
    latest_lines,
    scored_sections,
)
from filingtone.streaming.job import KeyedAggregationJob


class ResultJob(KeyedAggregationJob):
    """Maintains the latest result line for each filing from a stream of ``result_files``.

    State holds whole lines rather than sections, so a newer line also removes any sections it omits.
    """

    keys = RESULT_KEYS

    def updates(self, stream: DataFrame) -> DataFrame:
        return latest_lines(extract_keyed_lines(stream))

    def result(self) -> DataFrame:
        """Return the latest features for each filing, one row per scored section."""
        return scored_sections(super().result())
