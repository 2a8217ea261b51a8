"""The date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    lit,
    month,
    quarter,
    year,
)

from cashweir.commands import command
from cashweir.functions.dates import date_key, year_month
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.silver import read_or_derive_silver
from cashweir.sources.scratch import resolve_output_dir
from cashweir.sources.tables import store


def calendar(spark: SparkSession, period: Period = REPORTING_YEAR) -> DataFrame:
    """Build the date dimension, with one row per day of the period."""
    day = date_add(lit(period.first_day), col("id").cast("int"))
    return spark.range(period.day_count, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("calendar_date"),
        year(day).alias("calendar_year"),
        month(day).alias("month_number"),
        date_format(day, "MMMM").alias("month_name"),
        year_month(day).alias("year_month"),
        quarter(day).alias("quarter_number"),
    )


@command
def dim_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Write the date dimension and return it with the number of transactions posted each day.

    The count is not persisted. It helps identify days with no data in the transaction feed.
    """
    dates_df = store(
        calendar(spark, period), resolve_output_dir(spark, output_dir) / "dim_date"
    )
    daily_counts_df = (
        read_or_derive_silver(spark, data_dir)
        .transactions.where(period.contains("transaction_date"))
        .groupBy(col("transaction_date").alias("calendar_date"))
        .count()
    )
    return dates_df.join(daily_counts_df, "calendar_date", "left").select(
        *dates_df.columns, coalesce("count", lit(0)).alias("posted_transactions")
    )
