"""Row-level security by region for report users. Rows with a null region are never visible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cashweir.functions.text import ascii_lower
from cashweir.operators.joins import broadcast_if_small

MAX_REGIONS_IN_A_FILTER = 100_000


def normalise_grants(region_access: DataFrame) -> DataFrame:
    """Lowercase user names and deduplicate the (user, region) pairs."""
    return region_access.select(
        ascii_lower("user_principal").alias("user_principal"), "region"
    ).distinct()


def filter_by_user_access(
    df: DataFrame, region_access: DataFrame, user: str
) -> DataFrame:
    """Filter any DataFrame with a ``region`` column to the user's granted regions.

    The grants are broadcast when small enough, to avoid a shuffle on the skewed ``region`` key.
    """
    return df.join(
        broadcast_if_small(_select_user_regions(region_access, user)),
        "region",
        "left_semi",
    ).select(*df.columns)


def get_granted_regions(region_access: DataFrame, user: str) -> list[str]:
    """Collect a user's granted regions for use in a filter. Return an empty list if the user has no grants."""
    regions = [
        row.region
        for row in _select_user_regions(region_access, user).head(
            MAX_REGIONS_IN_A_FILTER + 1
        )
    ]
    if len(regions) > MAX_REGIONS_IN_A_FILTER:
        raise ValueError(
            f"{user} has been granted more than {MAX_REGIONS_IN_A_FILTER} regions"
        )
    return regions


def _select_user_regions(region_access: DataFrame, user: str) -> DataFrame:
    return (
        normalise_grants(region_access)
        .where(col("user_principal") == ascii_lower(lit(user)))
        .select("region")
        .dropna()
    )
