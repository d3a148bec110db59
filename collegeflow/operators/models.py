"""Models fitted with Spark ML on the admissions snapshot."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGRESSION_TERMS = ("reading_25", "math_25", "writing_25")


def acceptance_rate_training_rows(college_admissions: DataFrame) -> DataFrame:
    """One row per distinct unit with a usable acceptance rate and three SAT 25th bands.

    Usable means applicants above 0 and admissions present and not above applicants. The
    target ``acceptance_rate`` is admissions over applicants.
    """
    units = college_admissions.dropDuplicates(["unit_id"])
    usable = (
        (F.col("applicants_total") > 0)
        & F.col("admissions_total").isNotNull()
        & (F.col("admissions_total") <= F.col("applicants_total"))
        & F.col("sat_reading_25").isNotNull()
        & F.col("sat_math_25").isNotNull()
        & F.col("sat_writing_25").isNotNull()
    )
    return units.where(usable).select(
        (F.col("admissions_total") / F.col("applicants_total")).alias("acceptance_rate"),
        F.col("sat_reading_25").cast("double").alias("reading_25"),
        F.col("sat_math_25").cast("double").alias("math_25"),
        F.col("sat_writing_25").cast("double").alias("writing_25"),
    )


def acceptance_rate_regression(college_admissions: DataFrame) -> DataFrame:
    """Ordinary least squares of the acceptance rate on the three SAT 25th bands, with intercept.

    The normal-equation solver aggregates the Gram matrix of the features in one distributed
    pass and solves the small system on the driver: exact least squares, no regularisation
    and no feature scaling. Returns one row per term (intercept first) with its coefficient.
    """
    rows = acceptance_rate_training_rows(college_admissions)
    features = VectorAssembler(inputCols=list(REGRESSION_TERMS), outputCol="features").transform(rows)
    model = LinearRegression(
        featuresCol="features",
        labelCol="acceptance_rate",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    ).fit(features)
    terms = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(REGRESSION_TERMS, model.coefficients.toArray())
    ]
    return college_admissions.sparkSession.createDataFrame(terms, "term string, coefficient double")
