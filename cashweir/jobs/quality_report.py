"""Machine-readable data quality report for a run."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct

from cashweir.commands import command
from cashweir.functions.text import is_blank
from cashweir.operators.ranking import integer_divide
from cashweir.plans.profile import VENTILES, build_scored_book
from cashweir.plans.reconciliation import filter_failures, reconcile
from cashweir.plans.silver import Silver, clean, with_materialised_postings
from cashweir.sources.location import Location, write_run_metrics
from cashweir.sources.schemas import CUSTOMERS, TRANSACTIONS, to_ddl
from cashweir.sources.scratch import resolve_output_dir
from cashweir.sources.tables import Tables, read_raw


def compute_quality_metrics(
    raw: Tables, silver: Silver, reconciliation: DataFrame, scored_book: DataFrame
) -> DataFrame:
    """Return one row of metrics: raw, clean, dropped and imputed rows, reconciliation failures and top-5% customers."""
    row_count = count("*")
    clean_counts = silver.transactions.agg(
        struct(row_count.alias("rows"), count_if("category_imputed").alias("imputed"))
    )
    raw_counts = raw[TRANSACTIONS.name].agg(
        row_count.alias("rows"), count_if(is_blank(TRANSACTIONS.id)).alias("blank")
    )
    return raw_counts.withColumn("kept", clean_counts.scalar()).select(
        raw[CUSTOMERS.name].agg(row_count).scalar().alias("raw_customer_rows"),
        silver.customers.agg(row_count).scalar().alias("valid_customers"),
        col("rows").alias("raw_transaction_rows"),
        col("kept.rows").alias("clean_transaction_rows"),
        col("blank").alias("blank_transaction_ids"),
        (col("rows") - col("blank") - col("kept.rows")).alias(
            "duplicate_transactions_removed"
        ),
        col("kept.imputed").alias("missing_categories_imputed"),
        filter_failures(reconciliation)
        .agg(row_count)
        .scalar()
        .alias("reconciliation_failures"),
        scored_book.agg(integer_divide(row_count + (VENTILES - 1), VENTILES))
        .scalar()
        .alias("top_5pct_customers"),
    )


def write_quality_report(metrics: DataFrame, folder: Location) -> DataFrame:
    """Stamp the counters, write them as ``data_quality_report.json`` and return the record as written."""
    run_timestamp = datetime.now(UTC).isoformat()
    report_file = write_run_metrics(
        folder,
        "data_quality_report",
        run_timestamp_utc=run_timestamp,
        **metrics.first().asDict()
    )
    schema = to_ddl({"run_timestamp_utc": "timestamp", **dict(metrics.dtypes)})
    return folder.spark.read.schema(schema).json(report_file.path)


@command
def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data quality report: raw, clean, dropped and imputed row counts, plus summary metrics.

    Writes one JSON record, overwriting the previous one. The reconciliation counts reversed postings as movements.
    """
    raw = read_raw(spark, data_dir)
    silver = with_materialised_postings(clean(raw), "category_imputed")
    metrics = compute_quality_metrics(
        raw, silver, reconcile(silver, count_reversed=True), build_scored_book(silver)
    )
    return write_quality_report(metrics, resolve_output_dir(spark, output_dir))
