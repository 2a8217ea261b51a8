"""Forecast the risk band distribution with a Markov chain."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    transform,
)

from cashweir.commands import command
from cashweir.functions.columns import sum_counts_where
from cashweir.functions.money import ratio
from cashweir.functions.scoring import BAND_NAMES
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.history import monthly_scores, with_previous_band
from cashweir.plans.silver import read_or_derive_silver


def fit_markov_chain(scores: DataFrame) -> DataFrame:
    """Return one row with the latest month's loan counts per band (``mix``) and pooled transition ``rates``.

    ``rates`` is indexed by target band, then source band. A band with no observed transitions from it, including
    to itself, is treated as an absorbing state.
    """
    transitions = (
        with_previous_band(scores)
        .groupBy("year_month", "from_band", "risk_band")
        .count()
    )
    transitions = transitions.withColumn(
        "latest", col("year_month") == F.max("year_month").over(Window.partitionBy())
    )

    def transition_rate(source: str, target: str) -> Column:
        is_source = col("from_band") == source
        observed = ratio(
            sum_counts_where("count", is_source & (col("risk_band") == target)),
            sum_counts_where("count", is_source),
        )
        return coalesce(observed, lit(float(source == target)))

    band_counts = [
        sum_counts_where("count", col("latest") & (col("risk_band") == band)).cast(
            "double"
        )
        for band in BAND_NAMES
    ]
    rates = [
        array(*[transition_rate(source, target) for source in BAND_NAMES])
        for target in BAND_NAMES
    ]
    return transitions.agg(
        array(*band_counts).alias("mix"), array(*rates).alias("rates")
    )


def forecast_band_counts(chain: DataFrame, months: int) -> DataFrame:
    """Return expected loan counts per band for 0 to ``months`` months ahead, assuming no loans open or close."""

    def dot(left: Column, right: Column) -> Column:
        return sum(left[index] * right[index] for index in range(len(BAND_NAMES)))

    def apply_transition(band_counts: Column, _: Column) -> Column:
        return transform("rates", lambda inbound_rates: dot(band_counts, inbound_rates))

    expected = aggregate(
        array_repeat(lit(0), "months_ahead"), col("mix"), apply_transition
    )
    return chain.withColumn(
        "months_ahead", explode(sequence(lit(0), lit(months)))
    ).select(
        "months_ahead",
        explode(map_from_arrays(lit(BAND_NAMES), expected)).alias(
            "risk_band", "expected_loans"
        ),
    )


@command
def band_migration_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    months: int = 12,
) -> DataFrame:
    """Forecast the portfolio's risk band distribution from the observed monthly transition rates.

    Returns one row per band and forecast month. Assumes that rates are constant and no loans open or close.
    """
    return forecast_band_counts(
        fit_markov_chain(
            monthly_scores(read_or_derive_silver(spark, data_dir), period)
        ),
        months,
    )
