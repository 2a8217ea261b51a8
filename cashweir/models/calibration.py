"""Calibrate the risk score to a probability of default."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cashweir.commands import command
from cashweir.functions.money import ratio
from cashweir.models.outcomes import HORIZON_DAYS, load_labelled_cases, count_outcomes
from cashweir.period import REPORTING_YEAR, Period
from cashweir.sources.scratch import materialize, resolve_output_dir
from cashweir.sources.tables import store


def calibrate(cases: DataFrame) -> DataFrame:
    """Fit a non-decreasing ``default_probability`` for each score using isotonic regression.

    Fitting per-score default rates weighted by case count has the same optimum as fitting individual cases,
    so the regression needs at most 1,001 points.
    """
    counts = materialize(count_outcomes(cases, "risk_score"))
    points = counts.withColumns(
        {
            "score": col("risk_score").cast("double"),
            "rate": ratio("default_count", "cases"),
        }
    )
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="cases",
        predictionCol="default_probability",
    )
    return (
        regression.fit(points)
        .transform(points)
        .select(*counts.columns, "default_probability")
    )


@command
def score_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_YEAR,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit and save a monotonic mapping from risk score to probability of default.

    Returns one row per distinct score in the labelled cases.
    """
    mapping = calibrate(load_labelled_cases(spark, data_dir, period, horizon_days))
    return store(mapping, resolve_output_dir(spark, output_dir) / "score_calibration")
