"""Logistic regression models that predict bankruptcy within two years from filing tone and financial ratios."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zip_with,
)

from filingtone.functions.arrays import collection_literal
from filingtone.functions.cells import is_finite
from filingtone.layout import CATEGORIES, RATIOS
from filingtone.models.scaling import standardize_features
from filingtone.sources.tables import create_small_table
from filingtone.workspace import materialize

LOGIT_PREDICTORS = ("negative", "positive", "uncertainty", "litigious", *RATIOS)
FEATURE_SETS = {
    "financial": RATIOS,
    "tone": CATEGORIES,
    "combined": (*CATEGORIES, *RATIOS),
}

# Clip outliers caused by unit errors. Unlike fitted percentiles, fixed bounds cause no leakage between folds.
RATIO_LIMITS = {
    "roa": (-1.0, 1.0),
    "leverage": (0.0, 3.0),
    "current_ratio": (0.0, 10.0),
    "turnover": (0.0, 5.0),
}
SHARE_LIMITS = (0.0, 1.0)

# A filing's two-year outcome is always known by the start of the third calendar year after its filing year.
OUTCOME_LAG_YEARS = 3
CONCURRENT_FITS = 8


def logit_coefficients(study_df: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Return the standardised coefficients that minimise mean log loss + ``penalty`` * their squared L2 norm."""
    train_df = standardize_features(study_df, LOGIT_PREDICTORS, ["failed"]).withColumn(
        "label", col("failed").cast("double")
    )
    n_rows, n_failed = train_df.agg(count("*"), count_if("failed")).first()
    terms = []
    if 0 < n_failed < n_rows:
        model = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-14, maxIter=500
        ).fit(train_df)
        terms = zip(
            [*LOGIT_PREDICTORS, "intercept"],
            [*model.coefficients.toArray(), model.intercept],
            strict=True,
        )
    rows = [(*term, n_rows, n_failed) for term in terms]
    return create_small_table(
        study_df.sparkSession,
        rows,
        "term string, coefficient double, n_rows bigint, n_failed bigint",
    )


def _build_inputs(columns: Sequence[str]) -> Column:
    """Build a feature array with each predictor, clipped or imputed as 0, followed by its missing-value indicator."""
    features = []
    for name in columns:
        lower, upper = RATIO_LIMITS.get(name, SHARE_LIMITS)
        is_valid = is_finite(col(name))
        features += [
            when(is_valid, least(greatest(name, lit(lower)), lit(upper))).otherwise(0.0)
        ]
        features += [when(is_valid, 0.0).otherwise(1.0)]
    return array(*features)


def _fit_logit(
    train_df: DataFrame, features_col: str, n_rows: int, n_failed: int
) -> list[float]:
    """Return the fitted intercept and coefficients, or only the smoothed base-rate log-odds if a class is missing."""
    if not 0 < n_failed < n_rows:
        return [math.log((n_failed + 0.5) / (n_rows - n_failed + 0.5))]
    examples = train_df.select(
        array_to_vector(features_col).alias("features"),
        col("failed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _fit_concurrently(
    spark: SparkSession, fit_model: Callable, tasks: Sequence
) -> list[list[float]]:
    """Fit models concurrently, since a single fit leaves the cluster idle between iterations."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        return list(pool.map(inheritable_thread_target(spark)(fit_model), tasks))


def _predict_risk(
    features_col: str, models: list[list[float]], model_index: Column
) -> Column:
    """Return the failure probability predicted by the model at ``model_index``."""
    weights = collection_literal(models, "array<array<double>>")[model_index]
    terms = zip_with(
        array_prepend(features_col, 1.0),
        weights,
        lambda x, w: coalesce(x * w, lit(0.0)),
    )
    return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def _count_outcomes(filings: DataFrame, group_col: str) -> dict[int, tuple[int, int]]:
    counts = filings.groupBy(group_col).agg(count("*"), count_if("failed")).collect()
    return {key: (n_rows, n_failed) for key, n_rows, n_failed in counts}


def _sum_outcome_counts(
    counts: dict[int, tuple[int, int]], predicate: Callable[[int], bool]
) -> tuple[int, int]:
    selected_counts = [pair for key, pair in counts.items() if predicate(key)]
    return sum(n_rows for n_rows, _ in selected_counts), sum(
        n_failed for _, n_failed in selected_counts
    )


def cross_validated_risks(study_df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return each filing's out-of-fold risk for each feature set, with folds grouped by company."""
    keys = ["cik", "filing_date"]
    fold = (col("cik").cast("long") % n_folds).cast("int").alias("fold")
    feature_arrays = (
        _build_inputs(columns).alias(name) for name, columns in FEATURE_SETS.items()
    )
    filings = materialize(study_df.select(*keys, fold, "failed", *feature_arrays))
    counts = _count_outcomes(filings, "fold")

    def fit_fold(task: tuple[str, int]) -> list[float]:
        name, test_fold = task
        return _fit_logit(
            filings.filter(col("fold") != test_fold),
            name,
            *_sum_outcome_counts(counts, lambda key: key != test_fold)
        )

    models = _fit_concurrently(
        study_df.sparkSession, fit_fold, list(product(FEATURE_SETS, range(n_folds)))
    )
    risks = [
        struct(
            lit(name).alias("feature_set"),
            _predict_risk(name, models, col("fold") + index * n_folds).alias("risk"),
        )
        for index, name in enumerate(FEATURE_SETS)
    ]
    return filings.select("*", inline(array(*risks))).select(
        *keys, "feature_set", "fold", "failed", "risk"
    )


def walk_forward_risks(study_df: DataFrame, min_per_outcome: int = 5) -> DataFrame:
    """Score each filing with a model trained only on outcomes known before its filing year.

    Years with fewer than ``min_per_outcome`` training examples of either class are excluded.
    """
    keys = ["cik", "filing_date", "year", "failed"]
    features = _build_inputs(FEATURE_SETS["combined"]).alias("inputs")
    filings = materialize(
        study_df.withColumn("year", F.year("filing_date")).select(*keys, features)
    )
    counts = _count_outcomes(filings, "year")

    def get_train_counts(year: int) -> tuple[int, int]:
        return _sum_outcome_counts(
            counts, lambda filing_year: filing_year <= year - OUTCOME_LAG_YEARS
        )

    def fit_year(year: int) -> list[float]:
        return _fit_logit(
            filings.filter(col("year") <= year - OUTCOME_LAG_YEARS),
            "inputs",
            *get_train_counts(year)
        )

    train_counts = {year: get_train_counts(year) for year in sorted(counts)}
    years = [
        year
        for year, (n_rows, n_failed) in train_counts.items()
        if min(n_failed, n_rows - n_failed) >= min_per_outcome
    ]
    model_index = (
        array_position(lit(years).cast("array<int>"), col("year")).cast("int") - 1
    )
    n_train = lit([train_counts[year][0] for year in years]).cast("array<bigint>")[
        model_index
    ]
    risk = _predict_risk(
        "inputs", _fit_concurrently(study_df.sparkSession, fit_year, years), model_index
    )
    return filings.filter(model_index >= 0).select(
        *keys, n_train.alias("n_train"), risk.alias("risk")
    )
