"""DuckDB SQL equivalents of the patient reports, using views named after the input tables."""


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded half up to one decimal place, using integer arithmetic."""
    tenths = f"sign({numerator}) * ((20 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0))"
    return f"CAST(CAST({tenths} AS DECIMAL(30,0)) * 0.1 AS DECIMAL(12,1))"


def _mean_age_sql(cohort_filter: str) -> str:
    return _rounded_ratio_sql(
        f"sum(age) FILTER ({cohort_filter})", f"count(age) FILTER ({cohort_filter})"
    )


def _percentage_sql(condition: str, cohort_filter: str = "true") -> str:
    return _rounded_ratio_sql(
        f"100 * count(*) FILTER ({cohort_filter} AND {condition})",
        f"count(*) FILTER ({cohort_filter})",
    )


def _cohort_row_sql(metric: str, condition: str) -> str:
    percentages = f"{_percentage_sql(condition, 'sex = 0')}, {_percentage_sql(condition, 'sex = 1')}"
    return f"UNION ALL SELECT '{metric}', {percentages} FROM patients"


_BMI_OUTLIER_THRESHOLD = (
    "(SELECT avg(bmi) + 2 * stddev_samp(bmi) FROM patients WHERE isfinite(bmi))"
)

POPULATION_SUMMARY = f"""
SELECT count(*) AS total_patients, {_mean_age_sql("true")} AS mean_age,
       {_mean_age_sql("sex = 0")} AS mean_age_male, {_mean_age_sql("sex = 1")} AS mean_age_female,
       {_percentage_sql("fruits = 1 AND veggies = 1")} AS pct_fruits_veggies,
       {_percentage_sql("smoker = 1")} AS pct_smokers,
       {_percentage_sql("isfinite(bmi) AND bmi > 26 AND phys_activity = 0")} AS pct_high_bmi_inactive
FROM patients"""

COHORT_TABLE = f"""
SELECT 'average_age' AS metric, {_mean_age_sql("sex = 0")} AS male, {_mean_age_sql("sex = 1")} AS female
FROM patients
{_cohort_row_sql("diabetes", "diabetes = 1")}
{_cohort_row_sql("high_cholesterol", "high_chol = 1")}
{_cohort_row_sql("high_bmi", f"isfinite(bmi) AND bmi > {_BMI_OUTLIER_THRESHOLD}")}
{_cohort_row_sql("no_physical_activity", "phys_activity = 0")}
{_cohort_row_sql("high_blood_pressure", "high_bp = 1")}"""

INACTIVE_PATIENTS = """
SELECT record_id, age, sex, bmi FROM patients
WHERE isfinite(bmi) AND bmi > 26 AND phys_activity = 0"""

AGE_BMI_GRID = """
WITH usable AS (SELECT age, bmi FROM patients WHERE age IS NOT NULL AND abs(bmi) < 1e9)
SELECT CAST(floor(age / 5) * 5 AS BIGINT) AS age_from,
       CAST(floor(bmi / 2) * 2 AS BIGINT) AS bmi_from, count(*) AS records,
       (SELECT CASE WHEN count(DISTINCT age) > 1 AND count(DISTINCT bmi) > 1
               THEN corr(age, bmi) END FROM usable) AS correlation
FROM usable GROUP BY 1, 2"""

VALUE_PROFILE = f"""
SELECT count(*) AS total_rows, count(*) FILTER (isfinite(value) AND value > 11) AS rows_over,
       {_percentage_sql("isfinite(value) AND value > 11")} AS pct_over,
       max(value) FILTER (isfinite(value)) AS max_value
FROM events"""
