"""Silver layer: clean the raw extracts and deduplicate them by business key."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lit, max_by, struct

from cashweir.commands import command
from cashweir.functions.columns import first_matching_label, alias_columns
from cashweir.functions.dates import month_of, parse_iso_date
from cashweir.functions.text import clean_category, is_blank
from cashweir.operators.bloom import with_bloom_match_flag
from cashweir.operators.skew import find_duplicate_keys, adaptive_lookup_join
from cashweir.operators.stacking import union_with_label
from cashweir.operators.survivors import first_per_key
from cashweir.period import Period
from cashweir.session import run_concurrently
from cashweir.sources.location import Location, write_run_metrics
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
from cashweir.sources.scratch import materialize, resolve_output_dir
from cashweir.sources.tables import Tables, read_raw, read_table, store

CUSTOMER_COLUMNS = [*CUSTOMERS.columns, "row_id", "deliveries"]
TRANSACTION_COLUMNS = [*TRANSACTIONS.columns, "row_id", "load_date"]
SNAPSHOT_FOLDER = "silver_snapshot"

# The partition column of stored transactions.
POSTING_MONTH = "posting_month"


class Silver(Tables):
    """The cleaned input tables for all reports, either stored or derived on the fly.

    The first four have one row per id. The snapshot tables keep their restatements, because each report
    deduplicates them at its own grain (per account, per month, per date) in a single shuffle.
    """

    customers: DataFrame
    accounts: DataFrame
    loans: DataFrame
    transactions: DataFrame
    balance_snapshots: DataFrame
    loan_snapshots: DataFrame


def drop_blank_ids(raw: DataFrame, extract: Extract) -> DataFrame:
    """Drop rows with a blank business id."""
    return raw.where(~is_blank(extract.id))


def deduplicate(raw: DataFrame, extract: Extract) -> DataFrame:
    """Keep the first or last row per key, as set by ``extract.first_wins``. Nulls are never filled from other rows."""
    arrival_order = asc("row_id") if extract.first_wins else desc("row_id")
    return first_per_key(drop_blank_ids(raw, extract), extract.key, arrival_order)


def deduplicate_stored(
    raw: DataFrame, extract: Extract, keys: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`deduplicate` to stored rows, for jobs that need every column.

    Duplicates are found eagerly by key alone, and only potential duplicates are sorted and shuffled. If the
    rows are expensive to read, pass a stored copy of their ``keys`` with ``row_id``.
    """
    duplicate_keys = materialize(
        _find_duplicates(raw if keys is None else keys, extract).select("_key")
    )
    flagged = with_bloom_match_flag(
        _with_dedup_key(drop_blank_ids(raw, extract), extract),
        duplicate_keys,
        "_contested",
    )
    deduplicated = deduplicate(flagged.where("_contested"), extract)
    return (
        flagged.where("NOT _contested").unionByName(deduplicated).select(*raw.columns)
    )


def _with_dedup_key(raw: DataFrame, extract: Extract) -> DataFrame:
    # Wrap composite keys in a struct so that null dates compare equal in joins.
    return raw.withColumn(
        "_key", struct(*extract.key) if len(extract.key) > 1 else col(extract.id)
    )


def _find_duplicates(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return each duplicated ``_key`` with its ``kept_row_id``."""
    keyed = _with_dedup_key(drop_blank_ids(raw, extract), extract)
    row_id_agg = F.min if extract.first_wins else F.max
    return find_duplicate_keys(keyed, "_key", "row_id", row_id_agg).withColumnRenamed(
        "row_id", "kept_row_id"
    )


def get_current_records(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return the latest record for each key, with a summary of its load history."""
    latest_aggs = {
        name: max_by(name, "row_id")
        for name in extract.columns
        if name not in extract.key
    }
    history_aggs = {
        "row_id": F.max("row_id"),
        "load_date": max_by("load_date", "row_id"),
        "deliveries": count("*"),
        "first_row_id": F.min("row_id"),
        "first_load_date": F.min("load_date"),
        "last_load_date": F.max("load_date"),
    }
    return (
        drop_blank_ids(raw, extract)
        .groupBy(*extract.key)
        .agg(*alias_columns({**latest_aggs, **history_aggs}))
    )


def standardise_transactions(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse transaction dates (null if invalid) and clean categories, passing through any ``extra_columns``."""
    cleaned_columns = {
        "transaction_date": parse_iso_date("transaction_date"),
        "category": clean_category("category"),
    }
    is_imputed = is_blank("category").alias("category_imputed")
    return raw.select(*TRANSACTION_COLUMNS, is_imputed, *extra_columns).withColumns(
        cleaned_columns
    )


def deduplicate_transactions(raw: DataFrame) -> DataFrame:
    """Standardise transactions and keep the first record received for each id."""
    return deduplicate(standardise_transactions(raw), TRANSACTIONS)


def blank_id_rows(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return the raw rows that :func:`drop_blank_ids` removes, with their ``reason``."""
    return raw.where(is_blank(extract.id)).withColumn("reason", lit("blank_id"))


def with_kept_row_id(raw: DataFrame, extract: Extract, how: str = "left") -> DataFrame:
    """Add ``kept_row_id``, the id of the retained row, to rows with duplicate keys. An inner join returns only those.

    Duplicates are found by key alone. They are rare, so the full rows are usually not shuffled.
    """
    keyed = _with_dedup_key(raw, extract)
    duplicate_keys = materialize(_find_duplicates(raw, extract))
    return adaptive_lookup_join(
        keyed, duplicate_keys, "_key", spread_by="row_id", how=how
    ).select(*raw.columns, "kept_row_id")


def drop_reason(extract: Extract) -> Column:
    """Return the rejection reason for a row from :func:`with_kept_row_id`, or null if the row is retained."""
    dedup_reason = "duplicate" if extract.first_wins else "superseded"
    return first_matching_label(
        {
            "blank_id": is_blank(extract.id),
            dedup_reason: col("row_id") != col("kept_row_id"),
        }
    )


def get_dropped_duplicates(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return the raw rows dropped as duplicate or superseded, with a ``reason`` and the ``kept_row_id``."""
    duplicates = with_kept_row_id(raw, extract, "inner")
    return duplicates.select(
        *raw.columns, drop_reason(extract).alias("reason"), "kept_row_id"
    ).dropna(subset="reason")


def get_dropped_rows(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return all raw rows that :func:`deduplicate` removes."""
    return get_dropped_duplicates(raw, extract).unionByName(
        blank_id_rows(raw, extract), allowMissingColumns=True
    )


def clean(raw: Tables) -> Silver:
    """Build the silver tables as lazy plans over the raw tables, so each report shuffles only the columns it uses."""
    return Silver(
        customers=lambda: get_current_records(raw[CUSTOMERS.name], CUSTOMERS).select(
            *CUSTOMER_COLUMNS
        ),
        accounts=lambda: deduplicate(raw[ACCOUNTS.name], ACCOUNTS),
        loans=lambda: deduplicate(raw[LOANS.name], LOANS),
        transactions=lambda: deduplicate_transactions(raw[TRANSACTIONS.name]),
        balance_snapshots=lambda: raw[BALANCE_SNAPSHOTS.name],
        loan_snapshots=lambda: drop_blank_ids(raw[LOAN_SNAPSHOTS.name], LOAN_SNAPSHOTS),
    )


def clean_for_storing(raw: Tables) -> Silver:
    """Build silver for jobs that write all transaction columns, without shuffling every wide row for a few duplicates."""
    return clean(raw).replace(
        transactions=lambda: standardise_transactions(
            deduplicate_stored(raw[TRANSACTIONS.name], TRANSACTIONS)
        )
    )


def read_or_derive_silver(
    spark: SparkSession, data_dir: str, derive: Callable[[Tables], Silver] = clean
) -> Silver:
    """Read the tables that ``silver_snapshot`` stored in ``data_dir``, or derive them from the raw tables if absent."""
    snapshot_dir = (Location(spark, data_dir) / SNAPSHOT_FOLDER).settled()
    return (
        read_silver(snapshot_dir)
        if snapshot_dir.exists()
        else derive(read_raw(spark, data_dir))
    )


def read_silver(folder: Location) -> Silver:
    """Read the silver tables stored in ``folder``, keyed by name."""
    folder.settle_contents()
    return Silver(
        **{
            name: partial(folder.spark.read.parquet, (folder / name).path)
            for name in folder.children()
        }
    )


def with_materialised_postings(silver: Silver, *columns: str) -> Silver:
    """Materialise the postings unless already stored, so jobs that aggregate them repeatedly deduplicate only once."""

    def load_postings() -> DataFrame:
        if POSTING_MONTH in silver.transactions.columns:
            return silver.transactions
        return materialize(
            silver.transactions.select("account_id", "amount", "is_reversed", *columns)
        )

    return silver.replace(transactions=load_postings)


def filter_postings_by_period(transactions: DataFrame, period: Period) -> DataFrame:
    """Return the postings dated within ``period``, using partition pruning if the table is stored."""
    if POSTING_MONTH in transactions.columns:
        transactions = transactions.where(
            col(POSTING_MONTH).between(period.months[0], period.last_day)
        )
    return transactions.where(period.contains("transaction_date"))


def store_silver(
    silver: Silver, names: Iterable[str], folder: Location
) -> dict[str, DataFrame]:
    """Write the named silver tables for reuse, partitioning transactions by month.

    Deduplication spreads the postings of each account and month across all tasks. Rebalancing co-locates them
    again, so readers benefit from partial aggregation before their first shuffle. It also splits skewed partitions.
    """

    def write_table(name: str) -> DataFrame:
        if name != "transactions":
            return store(silver[name], folder / name)
        transactions = silver.transactions.withColumn(
            POSTING_MONTH, month_of("transaction_date")
        )
        return store(
            transactions.hint("rebalance", "account_id", POSTING_MONTH),
            folder / name,
            [POSTING_MONTH],
        )

    return run_concurrently(
        folder.spark, **{name: partial(write_table, name) for name in names}
    )


@command
def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's current record, and report how many rows had no id.

    Returns one row per id, with all values from its latest record; ``deliveries`` counts the records received.
    """
    output_location = resolve_output_dir(spark, output_dir)
    raw = read_raw(spark, data_dir)
    results = run_concurrently(
        spark,
        table=partial(store, clean(raw).customers, output_location / "clean_customers"),
        rejected=blank_id_rows(raw[CUSTOMERS.name], CUSTOMERS).count,
    )
    write_run_metrics(
        output_location, "clean_customers_report", rejected_rows=results["rejected"]
    )
    return results["table"]


@command
def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated, standardised transactions, and report counts of removed rows and imputed categories.

    Keeps the first record per id. Reversed and undated postings, null amounts and unknown accounts are all
    retained, so that each report can apply its own rules to them.
    """
    output_location = resolve_output_dir(spark, output_dir)
    raw = read_table(spark, data_dir, TRANSACTIONS)
    observation = Observation()
    cleaned = standardise_transactions(deduplicate_stored(raw, TRANSACTIONS)).observe(
        observation,
        count("*").alias("rows"),
        count_if("category_imputed").alias("imputed"),
    )
    results = run_concurrently(
        spark,
        table=partial(
            store,
            cleaned.select(*TRANSACTION_COLUMNS),
            output_location / "clean_transactions",
        ),
        received=raw.count,
    )
    write_run_metrics(
        output_location,
        "clean_transactions_report",
        rows_removed=results["received"] - observation.get["rows"],
        categories_imputed=observation.get["imputed"],
    )
    return results["table"]


@command
def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row that cleaning drops, and list each with its reason and the row kept instead.

    The reason is ``blank_id``, ``duplicate`` (a later copy of a transaction) or ``superseded`` (an earlier
    version of any other record). The retained and dropped row counts sum to the raw row count.
    """
    raw = read_raw(spark, data_dir)
    quarantine_dir = resolve_output_dir(spark, output_dir) / "rejected_rows"

    def quarantine_rows(extract: Extract) -> DataFrame:
        return store(
            get_dropped_rows(raw[extract.name], extract), quarantine_dir / extract.name
        )

    quarantined = run_concurrently(
        spark,
        **{extract.name: partial(quarantine_rows, extract) for extract in EXTRACTS}
    )
    rejections = {
        name: df.select("row_id", "reason", "kept_row_id")
        for name, df in quarantined.items()
    }
    return union_with_label("source_table", rejections)
