"""End-to-end pipeline from a vendor export to a consolidated feature table."""

from pyspark.sql import DataFrame

from filingtone.jobs.companies import CompanyList, resolve_list
from filingtone.jobs.features import run_features
from filingtone.jobs.panel import reshape_export
from filingtone.jobs.results import ConsolidationResult, consolidate_folder
from filingtone.operators.scoring import Scorer
from filingtone.sources.filesystem import require_no_overlap
from filingtone.sources.filings import Filings


def run_pipeline(
    export_path: str,
    output: str,
    *,
    directory: DataFrame,
    filings: Filings,
    scorer: Scorer,
) -> ConsolidationResult:
    """Resolve CIKs by company name, reshape the export into a panel, score its reports and consolidate the results.

    Each step writes CSV under ``output`` (``resolved``, ``panel``, ``run/results`` and ``features``) for the next step
    to read. The resolved list includes a ``row_id`` because reshaping keeps the first of any duplicate figures.
    A rerun recomputes the cheap steps and resumes the feature run, which fails if the panel has changed.
    """
    spark = directory.sparkSession
    require_no_overlap(spark, output, export_path)
    company_list = CompanyList(export_path, "ragione_sociale", row_id="row_id")
    resolve_list(company_list, directory, f"{output}/resolved", cik="cik_extracted")
    reshape_export(
        spark, f"{output}/resolved", f"{output}/panel", f"{output}/bad_records"
    )
    feature_run = run_features(
        f"{output}/panel", f"{output}/run", filings=filings, scorer=scorer
    )
    return consolidate_folder(spark, feature_run.results_folder, f"{output}/features")
