"""Train a challenger to the manually weighted risk score and evaluate it on an out-of-time month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from cashweir.commands import command
from cashweir.functions.scoring import in_arrears
from cashweir.models.outcomes import HORIZON_DAYS, load_labelled_cases
from cashweir.models.scorecard import Scorecard, capped_factors, fit_scorecard
from cashweir.models.validation import discrimination_metrics
from cashweir.operators.ranking import is_in_first_ntile, rank_rows
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.profile import VENTILES
from cashweir.sources.location import Location
from cashweir.sources.scratch import materialize, resolve_output_dir
from cashweir.sources.tables import store

# This month's 180-day outcomes are known before the last month of the reporting year ends.
LAST_TRAINING_MONTH = "2025-12"

# Round probabilities to a bounded set of distinct values, as required by histogram-based ranking and AUC.
PROBABILITY_DECIMALS = 5


def challenger_features() -> dict[str, Column]:
    """Return the score's behavioural factors plus binary risk threshold indicators, with no personal attributes."""
    indicators = {
        "over_limit": col("utilisation_ratio") > 1,
        "overdue": col("days_past_due") > 0,
        "in_arrears": in_arrears(),
        "missed_any": col("missed_payments_12m") > 0,
        "overspending": col("affordability_ratio") > 1,
    }
    return capped_factors() | {
        name: indicator.cast("double") for name, indicator in indicators.items()
    }


def train_and_score_challenger(
    cases: DataFrame, model_file: Location, last_training_month: str, scoring_month: str
) -> DataFrame:
    """Train and save the challenger, then reload it and return its predictions for ``scoring_month``."""
    if scoring_month <= last_training_month:
        raise ValueError(
            f"training up to {last_training_month} would see the scoring month {scoring_month}"
        )
    is_training = col("year_month") <= last_training_month
    is_scoring = col("year_month") == scoring_month
    cases = materialize(cases.where(is_training | is_scoring))
    fit_scorecard(cases.where(is_training), challenger_features()).save(model_file)
    probability = Scorecard.load(model_file).probability(challenger_features())
    return cases.where(is_scoring).select(
        "loan_id",
        "customer_id",
        "risk_score",
        "defaulted",
        F.round(probability, PROBABILITY_DECIMALS).alias("default_probability"),
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Return one row with each model's AUC, the defaults captured in its top 5%, and the overlap of those sets."""

    def select_top_ventile(score_col: str, model_name: str) -> DataFrame:
        top_cases = rank_rows(predictions, ["loan_id"], score=score_col).where(
            is_in_first_ntile(VENTILES)
        )
        return top_cases.select("loan_id", "defaulted", lit(True).alias(model_name))

    def compute_metrics(score_col: str) -> Column:
        return (
            discrimination_metrics(predictions, score_col)
            .select(struct("cases", "default_count", "auc"))
            .scalar()
        )

    champion = col("champion")
    challenger = col("challenger")
    defaulted = col("defaulted") == 1
    top_ventile_counts = (
        select_top_ventile("risk_score", "champion")
        .join(
            select_top_ventile("default_probability", "challenger"),
            ["loan_id", "defaulted"],
            "full",
        )
        .agg(
            count(champion).alias("top_cases"),
            count_if(champion & defaulted).alias("champion_caught"),
            count_if(challenger & defaulted).alias("challenger_caught"),
            count_if(champion & challenger).alias("shared_top_cases"),
        )
    )
    return top_ventile_counts.withColumns(
        {
            "champion": compute_metrics("risk_score"),
            "challenger": compute_metrics("default_probability"),
        }
    ).select(
        "champion.cases",
        "champion.default_count",
        *top_ventile_counts.columns,
        champion["auc"].alias("champion_auc"),
        challenger["auc"].alias("challenger_auc"),
        when(challenger["auc"] > champion["auc"], "challenger")
        .otherwise("champion")
        .alias("winner"),
    )


@command
def challenger_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_YEAR,
    horizon_days: int = HORIZON_DAYS,
    last_training_month: str = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Train a challenger on earlier months, save it, and predict default for the period's last month.

    The model is a logistic regression on loan behaviour only; age, names and vulnerability are not used.
    """
    cases = load_labelled_cases(spark, data_dir, period, horizon_days)
    model_file = resolve_output_dir(spark, output_dir) / "challenger_model.json"
    return train_and_score_challenger(
        cases, model_file, last_training_month, period.month_labels[-1]
    )


@command
def champion_challenger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_YEAR,
    horizon_days: int = HORIZON_DAYS,
    last_training_month: str = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Compare the manually weighted score with the challenger and save the result for model risk approval.

    Returns one row for the period's last month. The challenger wins only with a strictly higher AUC.
    """
    output_root = resolve_output_dir(spark, output_dir)
    predictions = challenger_default_model(
        spark, data_dir, output_root.path, period, horizon_days, last_training_month
    )
    return store(
        compare_models(store(predictions, output_root / "challenger_predictions")),
        output_root / "champion_challenger",
    )
