"""Build features in long format (one row per section) and wide format (one row per filing)."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when, year

from filingtone.layout import FEATURE_COLUMNS, METRICS, SECTION_CELL_TYPES, SECTIONS
from filingtone.operators.joins import latest_per_key
from filingtone.operators.scoring import Scorer
from filingtone.operators.sections import current_section_keys, select_sections


def pivot_sections(
    filings: DataFrame, section_metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pivot each filing's section metrics into the 68 feature columns.

    ``filings`` must have ``cik``, ``filing_date`` and the join ``keys``; other columns are passed through
    ahead of the features. All 13 columns of an unscored section are null.
    """
    # Conditional aggregates over numeric columns let the pivot run as a single hash aggregation.
    pivoted = section_metrics.groupBy(*keys).agg(
        *(
            expr(f"max(if(section_name = '{s}', {m}, null)) AS {s}_{m}")
            for s in SECTIONS
            for m in METRICS
        )
    )
    section_names = {
        f"{s}_section": when(col(f"{s}_word_count").isNotNull(), s) for s in SECTIONS
    }
    filing_keys = {
        "cik_code": col("cik"),
        "year": year("filing_date"),
        "date": col("filing_date"),
    }
    extra_columns = [
        name for name in filings.columns if name not in ("cik", "filing_date")
    ]
    return (
        filings.join(pivoted, list(keys), "left")
        .withColumns(section_names | filing_keys)
        .select(*extra_columns, *FEATURE_COLUMNS)
    )


def unpivot_sections(
    wide_df: DataFrame,
    keys: Sequence[str],
    extra_columns: Sequence[str] = (),
    include_section: bool = False,
) -> DataFrame:
    """Unpivot each wide row into five rows of ``keys``, ``section_name``, ``extra_columns`` and section metrics.

    ``include_section`` also returns the section's own name column, as ``section``.
    """
    value_columns = list(SECTION_CELL_TYPES if include_section else METRICS)
    structs = (
        f"struct('{s}' AS section_name, {', '.join(f'{s}_{c} AS {c}' for c in value_columns)})"
        for s in SECTIONS
    )
    long_df = wide_df.select(
        *keys, *extra_columns, expr(f"inline(array({', '.join(structs)}))")
    )
    return long_df.select(*keys, "section_name", *extra_columns, *value_columns)


def report_features(
    reports: DataFrame,
    sections: DataFrame,
    scorer: Scorer,
    cached_metrics: DataFrame | None = None,
) -> DataFrame:
    """Build one wide feature row per report from its extracted sections.

    ``reports`` must have ``cik``, ``filing_date`` and ``download_id``. ``cached_metrics`` holds precomputed
    section metrics for other downloads. Reports without sections are kept.
    """
    metrics = scorer.section_metrics(
        sections.select("download_id", "section_name", "section_text")
    )
    return pivot_sections(
        reports,
        metrics if cached_metrics is None else metrics.unionByName(cached_metrics),
        ["download_id"],
    )


def report_features_by_task(
    reports: DataFrame,
    sections: DataFrame,
    scorer: Scorer,
    cached_metrics: DataFrame | None,
    partition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``report_features`` so that each task can write its rows without waiting for other tasks.

    ``partition`` repartitions rows by company ``number`` and adds the ``task`` column. Every later aggregation and join
    has ``task`` as a key, so there are no further shuffles. The merge hints keep Spark from broadcasting the scores.
    """
    keys = ["task", "download_id", "section_name"]
    metrics = scorer.section_metrics(partition(sections).select(*keys, "section_text"))
    if cached_metrics is not None:
        cached_metrics = cached_metrics.join(
            reports.select("download_id", "number"), "download_id"
        )
        all_sections = partition(
            cached_metrics.unionByName(
                sections.drop("section_text"), allowMissingColumns=True
            )
        )
        scored = metrics.withColumnsRenamed(
            {name: f"scored_{name}" for name in METRICS}
        ).hint("merge")
        coalesced_metrics = (
            coalesce(name, f"scored_{name}").alias(name) for name in METRICS
        )
        metrics = all_sections.join(scored, keys, "left").select(
            *keys, *coalesced_metrics
        )
    return pivot_sections(partition(reports).hint("merge"), metrics, keys[:2])


def delivered_features(deliveries: DataFrame, scorer: Scorer) -> DataFrame:
    """Build one wide feature row per filing, with its ``accession_number``, from the current delivered sections."""
    keys = ["cik", "accession_number", "filing_date"]
    current_keys = current_section_keys(deliveries)
    sections = select_sections(
        current_keys.filter(col("section_name").isin(*SECTIONS)), deliveries
    )
    return pivot_sections(
        current_keys.select(*keys).distinct(),
        scorer.section_metrics(sections.drop("section_id")),
        keys,
    )


def merge_fresh_features(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert newly scored rows into the existing features, marking them in ``origin``.

    If several updates share a company, filing date and section name, the latest delivery is kept.
    """
    keys = ["cik", "filing_date", "section_name"]
    updates = updates.withColumn("origin", lit("fresh")).select(
        *existing.columns, "section_id"
    )
    # Existing rows get a null section_id, which sorts below every ID, so updates take precedence.
    combined = existing.unionByName(updates, allowMissingColumns=True)
    return latest_per_key(combined, keys, ["section_id"]).drop("section_id")
