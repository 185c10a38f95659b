"""Streaming jobs over filing sections: a monthly tone index and alerts on spikes in negative tone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    current_timestamp,
    inline,
    least,
    signum,
    struct,
    trunc,
    when,
)

from filingtone.functions.text import tokens
from filingtone.layout import CATEGORIES
from filingtone.operators.digests import table_digest
from filingtone.operators.lexicon import hits_to_shares, stateless_category_hits
from filingtone.operators.ordered import RunningAggregate, with_running_aggregates
from filingtone.operators.sections import SECTION_KEYS
from filingtone.sources.stored import VersionedTable
from filingtone.streaming.job import StreamJob, save_batch
from filingtone.workspace import materialize, materialize_table

_MONTH_KEYS = ["month_start", "section_name"]
_COUNT_COLUMNS = ["n_sections", "word_count", *CATEGORIES]
_SERIES_KEYS = ["cik", "section_name"]

# Maps each of a company's historical totals to the per-section count column it sums.
_HISTORY_COLUMNS = {"history_words": "word_count", "history_hits": "negative_hits"}


def _count_hits(sections: DataFrame, flags: DataFrame) -> DataFrame:
    return stateless_category_hits(
        sections.withColumn("tokens", tokens("section_text")).drop("section_text"),
        flags,
    )


def _change(version_col: str, sign: int) -> Column:
    """Return the signed delta that a section version applies to its month's counts."""
    counts = ((sign * col(version_col)[name]).alias(name) for name in _COUNT_COLUMNS)
    return struct(col(version_col)["month_start"].alias("month_start"), *counts)


class MonthlyToneJob(StreamJob):
    """Aggregates tone by filing month and section name from a stream of ``section_texts``.

    State holds the counts for every delivered version of a section, so a correction can retract them. The
    ``index`` has only one row per month and section name, so each batch writes a full snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str, flags: DataFrame) -> None:
        super().__init__(spark, folder)
        self.flags = materialize(flags)
        self.index = VersionedTable(spark, f"{folder}/index")

    def digest(self) -> str:
        return table_digest(self.flags)

    def updates(self, stream: DataFrame) -> DataFrame:
        month = trunc("filing_date", "month").alias("month_start")
        hits = _count_hits(
            stream.select("section_id", *SECTION_KEYS, month, "section_text"),
            self.flags,
        )
        # The timestamp is constant per micro-batch, even on replay, so it separates new versions from earlier ones.
        batch_time = current_timestamp()
        counts = hits.withColumns(
            {"n_sections": signum("word_count").cast("long"), "batch_time": batch_time}
        )
        version = struct("section_id", "month_start", *_COUNT_COLUMNS, "batch_time")
        sections = counts.groupBy(*SECTION_KEYS).agg(
            collect_set(version).alias("deliveries")
        )
        previous = F.filter("deliveries", lambda x: x["batch_time"] != batch_time)
        versions_df = sections.withColumns(
            {"current": array_max("deliveries"), "replaced": array_max(previous)}
        )
        deltas = inline(array(_change("current", 1), _change("replaced", -1)))
        return versions_df.select("section_name", deltas).dropna(subset="n_sections")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df
        if self.index.latest(before=batch_id) >= 0:
            counts = counts.unionByName(self.index.read(before=batch_id))
        totals = counts.groupBy(*_MONTH_KEYS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        save_batch(self.index, totals.coalesce(1), batch_id)

    def result(self) -> DataFrame:
        """Return the section count, word count and category shares per month and section name."""
        return hits_to_shares(self.index.read().filter(col("n_sections") > 0))


class ToneAlertJob(StreamJob):
    """Emits an alert when a section's negative share exceeds 1.5 times the company's historical share for that section.

    Across batches, sections must arrive ordered by ``landed_at`` and ``section_id``. Order within a batch does
    not matter, and a skewed company with many sections is split across tasks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, flags: DataFrame, min_words: int = 100
    ) -> None:
        super().__init__(spark, folder)
        self.flags = materialize(flags)
        self.min_words = min_words
        self.alerts = VersionedTable(spark, f"{folder}/alerts")

    def digest(self) -> str:
        return f"{table_digest(self.flags)}-{self.min_words}"

    def updates(self, stream: DataFrame) -> DataFrame:
        """Return the counts for each new section, plus updated series totals as rows with a null ``section_id``."""
        delivery = struct(
            "section_id", *_SERIES_KEYS, "filing_date", "landed_at"
        ).alias("delivery")
        hits = _count_hits(stream.select(delivery, "section_text"), self.flags)
        # Both branches need every shuffled column, so Spark reuses the exchange and tokenizes each text only once.
        shuffled = hits.select("delivery", "word_count", "negative").repartition(
            "delivery", "word_count", "negative"
        )
        counts = shuffled.select(
            "delivery.*", "word_count", col("negative").alias("negative_hits")
        )
        totals = counts.groupBy(*_SERIES_KEYS).agg(
            *(F.sum(name).alias(name) for name in _HISTORY_COLUMNS.values())
        )
        return counts.unionByName(totals, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A section's history is the updated total (which sorts last) minus this section and all later ones.
        timeline = materialize_table(batch_df).withColumn(
            "is_total", col("section_id").isNull()
        )
        sign = when(col("is_total"), 1).otherwise(-1)
        running_sums = {
            name: RunningAggregate("sum", sign * col(source), backwards=True)
            for name, source in _HISTORY_COLUMNS.items()
        }
        history_df = with_running_aggregates(
            timeline,
            _SERIES_KEYS,
            ["is_total", "landed_at", "section_id"],
            **running_sums,
        )
        has_min_words = least("word_count", "history_words") >= self.min_words
        is_spike = 2 * col("negative_hits") * col("history_words") > 3 * col(
            "history_hits"
        ) * col("word_count")
        alerts = history_df.filter(when(~col("is_total"), has_min_words & is_spike))
        self.alerts.write(alerts.drop("landed_at", "is_total"), batch_id)

    def result(self) -> DataFrame:
        """Return all alerts emitted so far, without duplicates."""
        return self.alerts.read_all()
