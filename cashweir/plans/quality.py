"""Data quality checks on the raw extracts and consistency checks across reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    struct,
    when,
)

from cashweir.commands import command
from cashweir.functions.columns import sum_counts_where, alias_columns, pass_or_fail
from cashweir.functions.money import amount_or_zero, total
from cashweir.functions.text import is_blank, null_if_blank
from cashweir.operators.constraints import count_violations
from cashweir.operators.integrity import Relation, check_relations
from cashweir.operators.skew import salted_lookup_join
from cashweir.operators.stacking import union_with_label
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.calendar import calendar
from cashweir.plans.executive import get_latest_customer_scores, build_regional_summary
from cashweir.plans.facts import ReportModel
from cashweir.plans.measures import evaluate_measures
from cashweir.plans.profile import build_scored_book
from cashweir.plans.reconciliation import with_movements
from cashweir.plans.silver import (
    Silver,
    read_or_derive_silver,
    deduplicate_transactions,
    with_kept_row_id,
)
from cashweir.plans.star import CONSTRAINTS
from cashweir.session import run_concurrently
from cashweir.sources.schemas import (
    ACCOUNTS,
    BALANCE_SNAPSHOTS,
    CUSTOMERS,
    EXTRACTS,
    LOAN_SNAPSHOTS,
    LOANS,
    TRANSACTIONS,
    Extract,
)
from cashweir.sources.tables import Tables, read_raw, read_table

# A posting is late when it is loaded more than this many days after its transaction date.
LATE_AFTER_DAYS = 7

# Each table's foreign keys, mapped to the dimensions they reference.
RAW_RELATIONS = {
    ACCOUNTS.name: {"customer_id": "customer"},
    LOANS.name: {"customer_id": "customer"},
    TRANSACTIONS.name: {"account_id": "account", "transaction_date": "day"},
    BALANCE_SNAPSHOTS.name: {"account_id": "account", "snapshot_date": "day"},
    LOAN_SNAPSHOTS.name: {"customer_id": "customer", "snapshot_date": "day"},
}


def repeated_deliveries(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return the duplicate keys in a raw extract. A ``version_count`` above 1 means the duplicates conflict."""
    versions = (
        with_kept_row_id(raw, extract, "inner")
        .groupBy(*extract.columns)
        .agg(
            count("*").alias("copies"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    snapshot_date = (
        col("snapshot_date")
        if "snapshot_date" in extract.key
        else lit(None).cast("date")
    )
    return versions.groupBy(
        col(extract.id).alias("key_id"), snapshot_date.alias("snapshot_date")
    ).agg(
        F.sum("copies").alias("duplicate_count"),
        count("*").alias("version_count"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
    )


def find_orphan_accounts(silver: Silver) -> DataFrame:
    """Return the current accounts that have no matching customer, with the reason."""
    known_customers = silver.customers.select("customer_id", lit(True).alias("known"))
    reason = when(is_blank("customer_id"), "blank_customer").otherwise(
        "unknown_customer"
    )
    return (
        salted_lookup_join(
            silver.accounts,
            known_customers,
            "customer_id",
            spread_by="account_id",
            how="left",
        )
        .where(isnull("known"))
        .select("account_id", "customer_id", reason.alias("reason"), "opening_balance")
    )


def count_unresolved_references(raw: Tables, date_dim: DataFrame) -> DataFrame:
    """For each foreign key, count the raw rows where it is blank or has no match in its dimension."""
    dimensions = {
        "customer": raw[CUSTOMERS.name].select("customer_id").distinct(),
        "account": raw[ACCOUNTS.name].select("account_id").distinct(),
        "day": date_dim.select(col("calendar_date").cast("string")),
    }
    relations = [
        Relation(
            table,
            column,
            dimension,
            raw[table].select(null_if_blank(col(column).cast("string"))),
        )
        for table, foreign_keys in RAW_RELATIONS.items()
        for column, dimension in foreign_keys.items()
    ]
    all_resolved = (col("blank_rows") == 0) & (col("unmatched_rows") == 0)
    return check_relations(relations, dimensions).withColumn(
        "status", pass_or_fail(all_resolved)
    )


def compute_load_health(
    raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """For each load date, count the raw transactions and compute data quality metrics for the new ones."""
    raw_counts = raw.groupBy("load_date").agg(
        count("*").alias("raw_rows"),
        count_if(is_blank("transaction_id")).alias("blank_id_rows"),
    )
    delay_days = datediff("load_date", "transaction_date")
    quality_metrics = {
        "imputed_rows": count_if("category_imputed"),
        "undated_rows": count_if(isnull("transaction_date")),
        "late_rows": count_if(delay_days > late_after_days),
    }
    new_row_stats = (
        deduplicate_transactions(raw)
        .groupBy("load_date")
        .agg(
            count("*").alias("new_rows"),
            *alias_columns(quality_metrics),
            F.max(delay_days).alias("max_delay_days")
        )
    )
    duplicate_count = col("raw_rows") - col("blank_id_rows") - col("new_rows")
    return (
        raw_counts.join(new_row_stats, "load_date", "left")
        .fillna(0, ["new_rows", *quality_metrics])
        .select(
            *raw_counts.columns,
            "new_rows",
            duplicate_count.alias("duplicate_rows"),
            *quality_metrics,
            "max_delay_days"
        )
    )


def tie_out(silver: Silver, period: Period = REPORTING_YEAR) -> DataFrame:
    """Reconcile customer counts and exposure across four sources, using the risk profile as the baseline.

    Gaps are informational rather than errors, because the sources differ in grain and coverage.
    """
    scored_loans = build_scored_book(silver)
    summary = build_regional_summary(get_latest_customer_scores(silver, period))
    loan_aggs = [
        count_distinct(null_if_blank("customer_id")),
        total("outstanding_balance"),
    ]
    sources = {
        "risk_profile": scored_loans.agg(*loan_aggs),
        "loan_extract": silver.loans.agg(*loan_aggs),
        "report_cards": evaluate_measures(
            ReportModel(customers=silver.customers, book=scored_loans),
            ["total_customers", "total_exposure"],
        ),
        "executive_summary": summary.agg(
            sum_counts_where("customers"), total("exposure")
        ),
    }
    source_totals = union_with_label(
        "source_name",
        {name: df.toDF("customers", "exposure") for name, df in sources.items()},
    )
    is_profile = col("source_name") == "risk_profile"
    profile_totals = F.max(when(is_profile, struct("customers", "exposure"))).over(
        Window.partitionBy()
    )
    gaps = {
        "customer_gap": col("customers") - col("profile.customers"),
        "exposure_gap": amount_or_zero(col("exposure") - col("profile.exposure")),
    }
    return (
        source_totals.withColumn("profile", profile_totals)
        .select(*source_totals.columns, *alias_columns(gaps))
        .withColumn(
            "status",
            pass_or_fail((col("customer_gap") == 0) & (col("exposure_gap") == 0)),
        )
    )


@command
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the extracts, distinguishing exact duplicates from conflicting records.

    Returns one row per table and key. ``version_count`` is 1 if all records for the key are identical.
    """
    raw = read_raw(spark, data_dir)
    checks = {
        extract.name: partial(repeated_deliveries, raw[extract.name], extract)
        for extract in EXTRACTS
    }
    return union_with_label("source_table", run_concurrently(spark, **checks))


@command
def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts with no matching customer and summarise their postings, which customer reports exclude.

    Only the current record is checked, so an account is no longer listed once its owner is corrected.
    """
    silver = read_or_derive_silver(spark, data_dir)
    return with_movements(find_orphan_accounts(silver), silver.transactions).drop(
        "excluded_count", "valid_movement"
    )


@command
def referential_checks(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count the raw rows that violate referential integrity, for each foreign key in the model.

    Duplicates are counted because the check runs on the extracts before cleaning. Dates must fall within the period.
    """
    return count_unresolved_references(
        read_raw(spark, data_dir), calendar(spark, period)
    )


@command
def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that would violate each of the warehouse's column constraints.

    Returns one row per table, column and rule, including rules with no violations.
    """
    raw = read_raw(spark, data_dir)
    return union_with_label(
        "source_table",
        {
            name: count_violations(raw[name], rules)
            for name, rules in CONSTRAINTS.items()
        },
    )


@command
def delivery_monitor(
    spark: SparkSession, data_dir: str, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Report each daily transaction load's volume, duplicates, imputed rows, unparseable dates and late arrivals.

    Rows are classified as blank-ID, new or duplicate, with deduplication across all loads. The other metrics cover
    only the new rows.
    """
    return compute_load_health(
        read_table(spark, data_dir, TRANSACTIONS), late_after_days
    )


@command
def report_tie_out(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Reconcile customer counts and exposure in the loan extract and the reports against the risk profile.

    Returns one row per source. A gap is positive if the source covers more than the profile, negative if less.
    """
    return tie_out(read_or_derive_silver(spark, data_dir), period)
