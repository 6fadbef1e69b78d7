import numpy as np
import pytest

from tablewright.plans.patients import duckdb_sql, queries, risk, statistics
from tablewright.sources.inputs import read_input
from tests.support import assert_matches_sql, make_input_df, name_of, tuples

EXPECTED_SQL = {
    queries.patient_population_summary: duckdb_sql.POPULATION_SUMMARY,
    queries.patient_cohort_table: duckdb_sql.COHORT_TABLE,
    queries.patient_sql_filter: duckdb_sql.INACTIVE_PATIENTS,
    queries.age_bmi_scatter: duckdb_sql.AGE_BMI_GRID,
    queries.threshold_profile: duckdb_sql.VALUE_PROFILE,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), EXPECTED_SQL[query], folder)


@pytest.mark.parametrize("count", [1, 3, 10])
def test_identical_values_are_not_outliers(spark, count):
    patients_df = make_input_df(
        spark, "patients", [{"sex": 0, "bmi": 0.1}] * count
    ).coalesce(1)
    assert ("high_bmi", 0, None) in tuples(statistics.cohort_table(patients_df))


def newton_risks(features, labels):
    """Fit L2-regularized logistic regression with Newton's method and score every record."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    train_mask = [label in (0, 1) for label in labels]
    x = design_matrix[train_mask]
    y = np.array(labels)[train_mask].astype(float)
    ridge = np.diag([0] + [2 * risk.REG_PARAM] * len(features[0]))
    weights = np.zeros(len(ridge))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(y) + ridge, gradient)
    return 1 / (1 + np.exp(-design_matrix @ weights))


def test_risk_scores_match_newton_reference(spark, folder):
    ranges = risk.FEATURE_RANGES.items()
    valid_rows = [
        row
        for row in read_input(spark, folder, "patients").orderBy("record_id").collect()
        if all(
            row[name] is not None and low <= row[name] <= high
            for name, (low, high) in ranges
        )
    ]
    features = [[row[name] for name in risk.FEATURE_RANGES] for row in valid_rows]
    ids, trained_on, risks = zip(
        *tuples(queries.diabetes_risk_model(spark, folder)), strict=True
    )
    assert list(ids) == [row.record_id for row in valid_rows]
    assert list(trained_on) == [row.diabetes in (0, 1) for row in valid_rows]
    expected = newton_risks(features, [row.diabetes for row in valid_rows])
    assert risks == pytest.approx(expected, abs=1e-6)


def test_single_class_input_yields_null_risk_and_no_model(spark, awkward, tmp_path):
    patients_df = read_input(spark, awkward, "patients").filter(
        "diabetes IS DISTINCT FROM 1"
    )
    scored_df = risk.fit_and_score(patients_df, str(tmp_path / "model"))
    assert set(tuples(scored_df, "risk")) == {(None,)}
    assert not (tmp_path / "model").exists()
