"""Population and cohort statistics. Each report computes all of its metrics in one aggregation.

Flags are 0 or 1. Nulls and other codes, such as 9 for a refused answer, match neither value, but
those records still count in every denominator.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.numbers import (
    try_cast_number,
    finite_or_null,
    percent,
    ratio,
)
from tablewright.functions.text import quoted
from tablewright.operators.reshape import summarize
from tablewright.sources.csv_files import normalize_heading, read_csv_lines
from tablewright.sources.inputs import SCHEMAS

SEX_CODES = {"male": 0, "female": 1}

HIGH_BMI_THRESHOLD = 26

# A BMI is an outlier when it is this many standard deviations above the mean of all patients.
OUTLIER_STDDEVS = 2


def read_patient_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a patient CSV with schema inference. Values invalid for their numeric type become null.

    Header matching ignores case and underscores, so ``HighBP`` maps to high_bp.
    Columns missing from the file are omitted.
    """
    raw_df = read_csv_lines(spark, path, infer_types=True)
    headings = {normalize_heading(name): name for name in raw_df.columns}
    return raw_df.select(
        [
            try_cast_number(
                F.col(quoted(headings[normalized_name])), field.dataType
            ).alias(field.name)
            for field in StructType.fromDDL(SCHEMAS["patients"])
            if (normalized_name := normalize_heading(field.name)) in headings
        ]
    )


def _mean_age(cohort: Column) -> Column:
    age = F.when(cohort, F.col("age"))
    return ratio(F.sum(age), F.count(age), 1).cast("decimal(12,1)")


def _percentage_where(condition: Column, cohort: Column) -> Column:
    return percent(F.count_if(cohort & condition), F.count_if(cohort))


def _build_cohort_filters() -> dict[str, Column]:
    return {name: F.col("sex") == code for name, code in SEX_CODES.items()}


def population_summary(patients: DataFrame) -> DataFrame:
    """Return the patient count, mean ages, and the percentage of patients with each of three habits."""
    all_patients = F.lit(True)
    habits = {
        "pct_fruits_veggies": (F.col("fruits") == 1) & (F.col("veggies") == 1),
        "pct_smokers": F.col("smoker") == 1,
        "pct_high_bmi_inactive": (finite_or_null(F.col("bmi")) > HIGH_BMI_THRESHOLD)
        & (F.col("phys_activity") == 0),
    }
    return patients.agg(
        F.count("*").alias("total_patients"),
        _mean_age(all_patients).alias("mean_age"),
        *[
            _mean_age(cohort).alias(f"mean_age_{name}")
            for name, cohort in _build_cohort_filters().items()
        ],
        *[
            _percentage_where(habit, all_patients).alias(name)
            for name, habit in habits.items()
        ],
    )


def cohort_table(patients: DataFrame) -> DataFrame:
    """Return one row per metric (mean age and five percentages), with male and female columns."""
    bmi = finite_or_null(F.col("bmi"))
    # Rounding error can put the mean of identical values just below them, flagging all as outliers.
    outlier_threshold = F.greatest(
        F.avg(bmi), F.min(bmi)
    ) + OUTLIER_STDDEVS * F.stddev_samp(bmi)
    flagged_df = patients.withColumn(
        "outlier", bmi > patients.agg(outlier_threshold).scalar()
    )
    conditions = {
        "diabetes": F.col("diabetes") == 1,
        "high_cholesterol": F.col("high_chol") == 1,
        "high_bmi": F.col("outlier"),
        "no_physical_activity": F.col("phys_activity") == 0,
        "high_blood_pressure": F.col("high_bp") == 1,
    }
    cohorts = _build_cohort_filters()
    metrics = {
        "average_age": {name: _mean_age(cohort) for name, cohort in cohorts.items()}
    }
    for metric, condition in conditions.items():
        metrics[metric] = {
            name: _percentage_where(condition, cohort)
            for name, cohort in cohorts.items()
        }
    return summarize(flagged_df, "metric", metrics)
