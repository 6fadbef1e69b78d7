"""Diabetes risk prediction from the other health features, using logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_in_range
from tablewright.sources.scratch import materialize, scratch_scope

# Valid range of each feature in a complete record, in the order of the model's coefficients.
FEATURE_RANGES = {
    "age": (0, 120),
    "bmi": (5, 150),
    "sex": (0, 1),
    "fruits": (0, 1),
    "veggies": (0, 1),
    "smoker": (0, 1),
    "phys_activity": (0, 1),
    "high_chol": (0, 1),
    "high_bp": (0, 1),
}

# L2 regularization strength: the objective is mean log loss + REG_PARAM * sum of squared coefficients.
REG_PARAM = 0.0005


def _filter_complete_records(patients: DataFrame) -> DataFrame:
    return patients.filter(all_in_range(FEATURE_RANGES))


def _is_labelled() -> Column:
    return F.col("diabetes").isin(0, 1).eqNullSafe(True)


def fit_risk_model(patients: DataFrame) -> LogisticRegressionModel | None:
    """Fit a model on all complete, labelled records. Return None unless both classes are present.

    Duplicate records are first collapsed into one weighted row. This gives the same model, and each
    training iteration scans only the distinct records.
    """
    training_df = (
        _filter_complete_records(patients)
        .filter(_is_labelled())
        .groupBy(*FEATURE_RANGES, "diabetes")
        .count()
    )
    with scratch_scope(patients.sparkSession):
        weighted_df = materialize(training_df)
        if weighted_df.select("diabetes").distinct().count() < 2:
            return None
        estimator = LogisticRegression(
            labelCol="diabetes",
            weightCol="count",
            regParam=2 * REG_PARAM,
            standardization=False,
            maxIter=500,
            tol=1e-12,
        )
        features = array_to_vector(F.array(*FEATURE_RANGES))
        return estimator.fit(weighted_df.withColumn("features", features))


def load_risk_model(model_path: str) -> LogisticRegressionModel:
    """Load a model saved by ``fit_and_score``."""
    return LogisticRegressionModel.load(model_path)


def score(patients: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Return the complete records with a ``risk`` column, which is null if ``model`` is None."""
    if model is None:
        return _filter_complete_records(patients).withColumn(
            "risk", F.lit(None).cast("double")
        )
    weights = zip(FEATURE_RANGES, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
    return _filter_complete_records(patients).withColumn(
        "risk", 1 / (1 + F.exp(-log_odds))
    )


def fit_and_score(patients: DataFrame, model_path: str) -> DataFrame:
    """Fit a model, save it to a new path for later inference, and score the input records."""
    model = fit_risk_model(patients)
    if model is not None:
        model.save(model_path)
    return score(patients, model).withColumn("trained_on", _is_labelled())
