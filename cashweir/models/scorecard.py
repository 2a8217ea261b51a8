"""Logistic regression models of default, fitted with MLlib and stored as human-readable coefficients."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, exp, explode, lit

from cashweir.commands import command
from cashweir.functions.columns import alias_columns
from cashweir.functions.scoring import behaviour_factors, clamp
from cashweir.models.outcomes import HORIZON_DAYS, load_labelled_cases
from cashweir.period import REPORTING_YEAR, Period
from cashweir.sources.location import Location, write_run_metrics
from cashweir.sources.scratch import materialize, resolve_output_dir

# L2 regularization: loss = mean log loss + WEIGHT_PENALTY * sum of squared weights.
WEIGHT_PENALTY = 0.0005
MAX_ITERATIONS = 200
TOLERANCE = 1e-9

# Task completion order causes small floating-point differences between fits. Rounding makes reruns reproducible.
COEFFICIENT_DECIMALS = 5


@dataclass(frozen=True)
class Scorecard:
    """A fitted model and its training metadata. ``coefficients`` is empty unless training saw both classes."""

    features: list[str]
    coefficients: dict[str, float]
    converged: bool
    iterations: int
    cases: int
    default_rate: float
    first_month: str | None
    last_month: str | None

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the probability of default as a native Spark expression, or the training default rate if unfitted."""
        if not self.coefficients:
            return lit(self.default_rate)
        terms = {"intercept": lit(1.0), **features}
        return 1 / (
            1
            + exp(
                -sum(weight * terms[name] for name, weight in self.coefficients.items())
            )
        )

    def save(self, file: Location) -> None:
        """Write the model as one JSON record."""
        file.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> "Scorecard":
        """Read a saved model."""
        return cls(**file.read_json())


def capped_factors() -> dict[str, Column]:
    """Return the score's four behavioural factors, clamped to [0, 1]. Vulnerability is never used as a feature."""
    return {
        name: clamp(factor, 0.0, 1.0)
        for name, factor in behaviour_factors("affordability_ratio").items()
    }


def fit_scorecard(cases: DataFrame, features: Mapping[str, Column]) -> Scorecard:
    """Fit a ridge logistic regression for ``defaulted`` on all cases, without standardizing the features."""
    training_df = materialize(
        cases.select("year_month", "defaulted", *alias_columns(features))
    )
    training_stats = training_df.agg(
        count("*").alias("cases"),
        coalesce(avg("defaulted"), lit(0.0)).alias("default_rate"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
    ).first()
    if training_stats.default_rate in (0, 1):
        return Scorecard(
            list(features), {}, converged=False, iterations=0, **training_stats.asDict()
        )
    # MLlib scales the L2 penalty by 1/2, so double regParam to compensate.
    regression = LogisticRegression(
        labelCol="defaulted",
        regParam=2 * WEIGHT_PENALTY,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = regression.fit(
        training_df.select(
            "defaulted", array_to_vector(array(*features)).alias("features")
        )
    )
    named_weights = zip(
        ["intercept", *features], [model.intercept, *model.coefficients], strict=True
    )
    coefficients = {
        name: round(float(value), COEFFICIENT_DECIMALS) for name, value in named_weights
    }
    iterations = model.summary.totalIterations
    converged = iterations < MAX_ITERATIONS
    return Scorecard(
        list(features), coefficients, converged, iterations, **training_stats.asDict()
    )


@command
def score_weight_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_YEAR,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Refit the score's manually set weights on observed defaults and report convergence.

    Returns the intercept and four coefficients of a ridge logistic regression. The result is empty unless both
    classes are present.
    """
    scorecard = fit_scorecard(
        load_labelled_cases(spark, data_dir, period, horizon_days), capped_factors()
    )
    metrics_file = write_run_metrics(
        resolve_output_dir(spark, output_dir), "score_weight_refit", **asdict(scorecard)
    )
    metrics_df = spark.read.schema("coefficients map<string, double>").json(
        metrics_file.path
    )
    return metrics_df.select(explode("coefficients").alias("term", "coefficient"))
