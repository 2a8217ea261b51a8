"""The explainable risk score, its bands, and the arrears buckets.

The score uses manually chosen weights to prioritise customer support. It is not a lending model.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, isnull, least, lit

from cashweir.functions.columns import ColumnOrName, as_column, first_matching_label


class RiskBand(NamedTuple):
    """A risk band with its minimum score and recommended action."""

    name: str
    starts_at: int
    action: str


# Scoring policy: factor weights, the values at which each factor reaches its full weight, and the bands.
WEIGHTS = {
    "utilisation": 42,
    "arrears": 25,
    "missed": 18,
    "affordability": 10,
    "vulnerability": 5,
}
DAYS_PAST_DUE_SCALE = 90
MISSED_PAYMENTS_SCALE = 4
STRESSED_AFFORDABILITY = Decimal("1.1")
MAX_SCORE = 100
BANDS = (
    RiskBand("Low", 0, "Maintain and monitor"),
    RiskBand("Medium", 40, "Digital budgeting nudge"),
    RiskBand("High", 60, "Proactive affordability contact"),
    RiskBand("Critical", 75, "Specialist support and arrears review"),
)
BAND_NAMES = [band.name for band in BANDS]
HIGH_RISK_BANDS = ["High", "Critical"]

# Inclusive lower bounds, in days past due, for arrears and for each overdue bucket.
ARREARS_DAYS = 30
CURRENT_BUCKET = "0"
OVERDUE_BUCKETS = {"1-29": 1, "30-59": 30, "60-89": 60, "90+": 90}
DPD_BUCKETS = [CURRENT_BUCKET, *OVERDUE_BUCKETS]

SCORE_TYPE = "decimal(5,1)"
LOAN_INPUTS = ["utilisation_ratio", "days_past_due", "missed_payments_12m"]
SCORE_INPUTS = [*LOAN_INPUTS, "vulnerability_flag"]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def behaviour_factors(affordability: ColumnOrName) -> dict[str, Column]:
    """Return a loan's four behavioural factors, uncapped and normalised so that 1 earns the full weight."""
    return {
        "utilisation": col("utilisation_ratio").cast("double"),
        "arrears": col("days_past_due") / DAYS_PAST_DUE_SCALE,
        "missed": col("missed_payments_12m") / MISSED_PAYMENTS_SCALE,
        "affordability": as_column(affordability) / float(STRESSED_AFFORDABILITY),
    }


def score_points(affordability: ColumnOrName) -> dict[str, Column]:
    """Return each factor's weighted points. Utilisation is uncapped so the score reflects large limit breaches."""
    factors = behaviour_factors(affordability)
    for name in ("arrears", "missed", "affordability"):
        factors[name] = least(factors[name], lit(1.0))
    factors["vulnerability"] = col("vulnerability_flag").cast("double")
    return {
        f"{name}_points": weight * factors[name] for name, weight in WEIGHTS.items()
    }


def missing_score_input() -> Column:
    """Return the name of the first null score input, or null if the row can be scored."""
    return first_matching_label({name: isnull(name) for name in SCORE_INPUTS})


def risk_score(points: list[ColumnOrName]) -> Column:
    """Sum the points, clamp to 0-100 and round half up to one decimal place.

    Rounding to six places first removes floating-point error, which would put an exact 59.95 in the lower band.
    """
    return (
        clamp(sum(map(as_column, points)), 0.0, MAX_SCORE)
        .cast("decimal(9,6)")
        .cast(SCORE_TYPE)
    )


def risk_band(score: ColumnOrName) -> Column:
    """Return the risk band for a rounded score."""
    return first_matching_label(
        {band.name: as_column(score) >= band.starts_at for band in reversed(BANDS)}
    )


def recommended_action(band_name: ColumnOrName) -> Column:
    """Return the recommended staff action for a risk band."""
    return first_matching_label(
        {band.action: as_column(band_name) == band.name for band in BANDS}
    )


def is_high_risk() -> Column:
    """Return whether ``risk_band`` is High or Critical."""
    return col("risk_band").isin(HIGH_RISK_BANDS)


def in_arrears(days_past_due: ColumnOrName = "days_past_due") -> Column:
    """Return whether a loan is 30 or more days past due, or null if ``days_past_due`` is null."""
    return as_column(days_past_due) >= ARREARS_DAYS


def dpd_bucket(days_past_due: ColumnOrName) -> Column:
    """Return the days-past-due bucket, or ``unknown`` for null."""
    days = as_column(days_past_due)
    overdue_conditions = {
        label: days >= min_days for label, min_days in reversed(OVERDUE_BUCKETS.items())
    }
    return first_matching_label(
        {**overdue_conditions, CURRENT_BUCKET: days <= 0, "unknown": days.isNull()}
    )
