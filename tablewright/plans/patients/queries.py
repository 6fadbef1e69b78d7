"""Entry points for statistics and profiling on a folder's ``patients`` and ``events`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.adhoc import run_sql
from tablewright.operators.profiling import profile_measure, build_scatter_grid
from tablewright.plans.patients import risk, statistics
from tablewright.sources.csv_files import write_csv
from tablewright.sources.inputs import read_input
from tablewright.sources.scratch import scratch_path

# NaN sorts above infinity in Spark, so the upper bound excludes both.
INACTIVE_PATIENTS = """
    SELECT record_id, age, sex, bmi FROM patient_records
    WHERE bmi > :bmi AND bmi < double('inf') AND phys_activity = :activity"""

# A BMI of this magnitude is a data entry error and would distort the plot's scale.
_MAX_PLOTTABLE_BMI = 1e9


def _read_patients(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "patients")


def patient_population_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the patient count, mean ages and three percentages from a CSV copy of the records."""
    path = scratch_path(spark, "patients-csv")
    write_csv(_read_patients(spark, folder), path)
    return statistics.population_summary(statistics.read_patient_file(spark, path))


def patient_cohort_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute six health metrics for the male and female cohorts."""
    return statistics.cohort_table(_read_patients(spark, folder))


def patient_sql_filter(
    spark: SparkSession,
    folder: str,
    bmi: float = statistics.HIGH_BMI_THRESHOLD,
    activity: int = 0,
) -> DataFrame:
    """Select patients above a BMI threshold with a given activity flag, using parameterized SQL."""
    tables = {"patient_records": _read_patients(spark, folder)}
    return run_sql(spark, INACTIVE_PATIENTS, tables, {"bmi": bmi, "activity": activity})


def age_bmi_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients in bins of 5 years by 2 BMI points, and compute the age-BMI correlation."""
    is_valid = F.col("age").isNotNull() & (F.abs("bmi") < _MAX_PLOTTABLE_BMI)
    return build_scatter_grid(
        _read_patients(spark, folder).filter(is_valid), "age", 5, "bmi", 2
    )


def diabetes_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the diabetes risk model and score every complete record, labelled or not."""
    scored = risk.fit_and_score(
        _read_patients(spark, folder), scratch_path(spark, "risk-model")
    )
    return scored.select("record_id", "trained_on", "risk")


def threshold_profile(
    spark: SparkSession, folder: str, threshold: float = 11
) -> DataFrame:
    """Profile event values: row count, percentage above the threshold and maximum."""
    return profile_measure(read_input(spark, folder, "events"), "value", threshold)
