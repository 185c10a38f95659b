"""Test statistical models against NumPy reference solutions and on held-out companies."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import isnan

from filingtone.layout import CATEGORIES, RATIOS
from filingtone.models import distress
from filingtone.models.fixed_effects import tone_residuals
from filingtone.models.profiles import cluster_profiles, principal_components
from filingtone.plans import prediction, study
from filingtone.plans.results_sql import LATEST_RESULTS_SQL
from filingtone.plans.study_sql import RESEARCH_DATASET_SQL
from tests.compare import area_under_curve, assert_rows_equal, sql_to_pandas

KEYS = ["cik", "filing_date", "section_name"]
SHARES_DDL = ", ".join(f"{name} double" for name in CATEGORIES)


@pytest.fixture(scope="module")
def results(data_dir):
    return sql_to_pandas(LATEST_RESULTS_SQL, data_dir)


def _z_scores(pdf: pd.DataFrame, columns) -> np.ndarray:
    values = pdf[list(columns)]
    return ((values - values.mean()) / values.std()).to_numpy()


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, results):
    summary = study.approx_feature_quantiles(spark, data_dir).collect()
    assert len(summary) == 60
    for row in summary:
        values = (
            results.loc[results.section_name == row.section_name, row.metric]
            .dropna()
            .sort_values()
            .to_numpy()
        )
        assert row[2:6] == pytest.approx(
            (len(values), values[0], values[-1], values.mean())
        )
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), row[6:], strict=True
        ):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.001 * row.n + 1


def test_expected_tone_matches_least_squares_fit(spark, data_dir, results):
    fitted = study.abnormal_tone(spark, data_dir).toPandas()
    assert len(fitted) == results.negative.count()
    assert np.allclose(fitted.abnormal, fitted.negative - fitted.expected)
    for _, group in fitted.groupby("section_name"):
        years = group.filing_date.map(lambda filing_date: filing_date.year)
        design = np.hstack([pd.get_dummies(group.cik), pd.get_dummies(years)]).astype(
            float
        )
        assert np.allclose(
            group.expected,
            design @ np.linalg.lstsq(design, group.negative)[0],
            rtol=0,
            atol=1e-10,
        )


def test_disconnected_years_are_fitted_independently(table):
    rows = [
        ("1", 2001, 1.0),
        ("1", 2002, 2.0),
        ("2", 2001, 1.0),
        ("2", 2002, 6.0),
        ("3", 2009, 7.0),
        ("4", 2009, None),
    ]
    schema = "cik string, filing_date date, section_name string, negative double"
    fitted = tone_residuals(
        table(
            schema,
            *((cik, date(year, 1, 1), "item1", value) for cik, year, value in rows),
        )
    )
    assert_rows_equal(
        fitted.select("cik", "expected"),
        [("1", 0.0), ("1", 3.0), ("2", 2.0), ("2", 5.0), ("3", 7.0)],
    )


def test_clusters_are_compact_and_centroid_distances_are_exact(
    spark, data_dir, results
):
    pdf = study.tone_clusters(spark, data_dir).toPandas().merge(results, on=KEYS)
    assert len(pdf) == len(results.dropna(subset=list(CATEGORIES)))
    points = _z_scores(pdf, CATEGORIES)
    assert set(pdf.cluster) == set(range(8))
    centroids = np.array(
        [points[pdf.cluster == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        pdf.distance, distances[pdf.index, pdf.cluster], rtol=0, atol=1e-9
    )
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.95
    assert (pdf.distance**2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "values",
    [[], [0.1] * 3, [0.0] * 300 + [1.0, 2.0], [0.0] * 300 + [0.1**n for n in range(8)]],
)
def test_cluster_count_is_capped_by_distinct_points(table, values):
    schema = f"cik string, filing_date date, section_name string, {SHARES_DDL}"
    points = table(
        schema,
        *(
            (str(i), date(2020, 1, 1), "item1", v, *[0.1] * 6)
            for i, v in enumerate(values)
        ),
    )
    assert cluster_profiles(points).summary.count() == min(8, len(set(values)))
    assert principal_components(points).sections.where(~isnan("pc1")).count() == len(
        values
    )


def test_principal_components_match_leading_eigenvectors(spark, data_dir, results):
    pdf = study.tone_components(spark, data_dir).toPandas().merge(results, on=KEYS)
    assert len(pdf) == len(results.dropna(subset=list(CATEGORIES)))
    points = _z_scores(pdf, CATEGORIES)
    eigenvectors = np.linalg.eigh(np.cov(points.T))[1].T[::-1]
    for name, vector in zip(("pc1", "pc2"), eigenvectors, strict=False):
        assert np.allclose(
            pdf[name],
            points @ vector * np.sign(vector[np.abs(vector).argmax()]),
            rtol=0,
            atol=1e-8,
        )


def test_logit_coefficients_match_newtons_method(spark, data_dir):
    pdf = sql_to_pandas(RESEARCH_DATASET_SQL, data_dir).dropna(
        subset=list(distress.LOGIT_PREDICTORS)
    )
    design = np.column_stack(
        [_z_scores(pdf, distress.LOGIT_PREDICTORS), np.ones(len(pdf))]
    )
    ridge = np.diag([0.01] * 8 + [0])
    coefficients = np.zeros(9)
    for _ in range(30):
        risk = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (risk - pdf.failed.to_numpy(float)) / len(pdf)
            + ridge @ coefficients
        )
        coefficients -= np.linalg.solve(
            design.T * (risk * (1 - risk)) @ design / len(pdf) + ridge, gradient
        )
    fitted = prediction.distress_logit(spark, data_dir).toPandas()
    assert list(fitted.term) == [*distress.LOGIT_PREDICTORS, "intercept"]
    assert np.allclose(fitted.coefficient, coefficients, rtol=0, atol=1e-6)
    assert (set(fitted.n_rows), set(fitted.n_failed)) == (
        {len(pdf)},
        {pdf.failed.sum()},
    )


def test_cross_validated_risks_are_accurate_and_calibrated(spark, samples):
    risks = prediction.distress_risk_scores(spark, f"{samples}/sf0.1").toPandas()
    assert (
        risks.risk.between(0, 1).all()
        and (risks.fold == risks.cik.astype(int) % 5).all()
    )
    for feature_set, min_auc in {
        "financial": 0.65,
        "tone": 0.8,
        "combined": 0.8,
    }.items():
        subset = risks[risks.feature_set == feature_set]
        assert len(subset) * 3 == len(risks)
        assert area_under_curve(subset) >= min_auc
        assert abs(subset.risk.mean() - subset.failed.mean()) <= 0.03


def test_walk_forward_risks_are_accurate(spark, samples):
    risks = prediction.walk_forward_scores(spark, f"{samples}/sf0.1").toPandas()
    assert risks.risk.between(0, 1).all() and area_under_curve(risks) >= 0.75


@pytest.fixture
def filings(table):
    """Return a factory for synthetic filings (20 companies, 5 years, null ratios) labeled by ``label_fn``."""
    schema = (
        f"cik string, filing_date date, failed boolean, {SHARES_DDL}, "
        + ", ".join(f"{r} double" for r in RATIOS)
    )
    company_years = [(cik, year) for cik in range(1, 21) for year in range(2010, 2015)]
    return lambda label_fn: table(
        schema,
        *(
            (str(c), date(y, 6, 1), label_fn(c, y), *[c % 7 / 10] * 7, *[None] * 4)
            for c, y in company_years
        ),
    ).coalesce(1)


def test_cross_validation_does_not_leak_held_out_labels(filings):
    def score_fold_0(label_fn):
        return (
            distress.cross_validated_risks(filings(label_fn), n_folds=2)
            .where("fold = 0")
            .drop("failed")
        )

    assert_rows_equal(
        score_fold_0(lambda cik, _: cik in (1, 3)),
        score_fold_0(lambda cik, _: cik in (1, 2, 3, 4)),
    )


def test_walk_forward_does_not_leak_future_labels(filings):
    def predict_risks(future_label):
        return distress.walk_forward_risks(
            filings(lambda c, y: c <= 3 if y <= 2011 else future_label)
        ).drop("failed")

    assert_rows_equal(predict_risks(True).select("year", "n_train"), [(2014, 40)] * 20)
    assert_rows_equal(predict_risks(True), predict_risks(False))


def test_distress_models_return_no_rows_without_positive_labels(filings):
    non_failed_filings = filings(lambda *_: False).fillna(1.0)
    assert (
        distress.logit_coefficients(non_failed_filings).isEmpty()
        and distress.walk_forward_risks(non_failed_filings).collect() == []
    )
