"""Resolve company names to CIKs and join company lists."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filingtone.jobs.inputs import read_input
from filingtone.jobs.threads import run_concurrently
from filingtone.operators.companies import (
    latest_search_results,
    merge_lists,
    resolve_ids,
    resolve_lists,
    with_search_result,
)
from filingtone.sources.csv_files import (
    from_vendor_headers,
    save_csv,
    to_vendor_headers,
    write_csv,
)
from filingtone.sources.filesystem import require_no_overlap
from filingtone.workspace import materialize


@dataclass(frozen=True)
class CompanyList:
    """A company list's path, its company name column, and the DDL of any non-string columns.

    ``row_id`` names a column that holds the row order in the file; it is added if missing.
    """

    path: str
    name_column: str
    typed_columns: str = ""
    row_id: str | None = None

    def read(self, spark: SparkSession, *string_columns: str) -> DataFrame:
        """Read the list, which must contain the name column, the typed columns and ``string_columns``."""
        string_fields = [
            f"{name} string" for name in (self.name_column, *string_columns)
        ]
        ddl = ", ".join(filter(None, [*string_fields, self.typed_columns]))
        return read_input(spark, self.path, ddl, row_id=self.row_id)


def _save_companies(companies: DataFrame, path: str) -> DataFrame:
    return from_vendor_headers(save_csv(to_vendor_headers(companies), path))


def resolve_list(
    companies: CompanyList, directory: DataFrame, output: str, cik: str = "cik"
) -> DataFrame:
    """Resolve each company name to a CIK, then write and return the list.

    Pass ``cik="cik_extracted"`` to overwrite the CIKs from a previous lookup, which the other jobs read.
    """
    spark = directory.sparkSession
    require_no_overlap(spark, output, companies.path)
    return _save_companies(
        resolve_ids(companies.read(spark), companies.name_column, directory, cik),
        output,
    )


def link_lists(
    cases: CompanyList, financials: CompanyList, directory: DataFrame, output: str
) -> DataFrame:
    """Resolve both lists by name and join on CIK, writing ``cases``, ``financials`` and ``linked`` to ``output``."""
    spark = directory.sparkSession
    require_no_overlap(spark, output, cases.path, financials.path)
    dfs = run_concurrently(partial(cases.read, spark), partial(financials.read, spark))
    resolved = resolve_lists(
        list(zip(dfs, (cases.name_column, financials.name_column), strict=True)),
        directory,
    )
    left, right = run_concurrently(
        *(partial(materialize, to_vendor_headers(df)) for df in resolved)
    )
    joined, *_ = run_concurrently(
        lambda: _save_companies(merge_lists(left, right, "cik"), f"{output}/linked"),
        lambda: write_csv(left, f"{output}/cases"),
        lambda: write_csv(right, f"{output}/financials"),
    )
    return joined


def merge_keyed_lists(
    spark: SparkSession, cases: CompanyList, financials: CompanyList, output: str
) -> DataFrame:
    """Join two lists on their existing ``cik_extracted`` column, then write and return the result."""
    require_no_overlap(spark, output, cases.path, financials.path)
    left, right = run_concurrently(
        *(
            partial(source.read, spark, "cik_extracted")
            for source in (cases, financials)
        )
    )
    return _save_companies(merge_lists(left, right, "cik_extracted"), output)


def apply_lookup_results(
    lists: Mapping[str, CompanyList], pages: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Add CIKs from saved name search results to each list, and write it to ``output`` under its name.

    The written lists keep all rows and columns, with the new key in ``CIK_extracted``. The returned DataFrames also
    include ``_answer``, which records the source of each CIK.
    """
    spark = pages.sparkSession
    require_no_overlap(spark, output, *(companies.path for companies in lists.values()))
    search_results = materialize(latest_search_results(pages))
    resolved = {}
    for name, companies in lists.items():
        df = with_search_result(
            companies.read(spark), companies.name_column, search_results
        )
        resolved[name] = materialize(df.withColumn("cik_extracted", col("_answer.cik")))
        write_csv(to_vendor_headers(resolved[name].drop("_answer")), f"{output}/{name}")
    return resolved
