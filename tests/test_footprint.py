"""Tests for the jobs' resource footprint: sorts, shuffles, broadcasts and writes. All data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, struct, when

from cashweir.commands import discover_commands
from cashweir.jobs.lakehouse import Lakehouse
from cashweir.jobs.processed_model import read_processed
from cashweir.operators import skew
from cashweir.period import REPORTING_YEAR
from cashweir.plans import silver
from cashweir.plans.history import get_scorable_customers
from cashweir.sources import batches
from cashweir.sources.batches import BatchTable, UpsertTable
from cashweir.sources.csv_extracts import read_csv_extracts
from cashweir.sources.csv_files import store_csv
from cashweir.sources.location import Location
from cashweir.sources.schemas import BALANCE_SNAPSHOTS, TRANSACTIONS
from cashweir.sources.scratch import materialize
from cashweir.sources.tables import write_with_quarantine, read_raw
from tests.banks import write_csv_extracts
from tests.comparing import collect_sorted_rows
from tests.frames import get_physical_plan

# 200 transactions, plus a later duplicate of the first that deduplication must drop.
POSTINGS = [{"amount": 1}] * 200 + [{"transaction_id": "T00001", "amount": 7}]


def test_large_key_set_is_not_broadcast_despite_small_file_size(spark, out):
    table = UpsertTable(out, ["id"])
    table.upsert(spark.range(200_000))
    matched_df = table.current(among=materialize(spark.range(0, 300_000, 2)))
    assert not re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(matched_df))
    assert matched_df.count() == 100_000


@pytest.fixture
def sorted_postings(monkeypatch):
    """Record the number of transactions sorted by each `first_per_key` deduplication call."""
    row_counts = []
    original_first_per_key = silver.first_per_key

    def first_per_key_spy(df, key, *order_by):
        if "transaction_id" in key:
            row_counts.append(df.count())
        return original_first_per_key(df, key, *order_by)

    monkeypatch.setattr(silver, "first_per_key", first_per_key_spy)
    return row_counts


@pytest.mark.parametrize(
    "extract", [TRANSACTIONS, BALANCE_SNAPSHOTS], ids=lambda extract: extract.name
)
def test_deduplicate_stored_matches_deduplicate_with_exact_duplicates(
    spark, awkward_bank, extract
):
    raw_df = read_raw(spark, awkward_bank)[extract.name]
    raw_df = raw_df.union(raw_df.where(col("row_id") % 5 == 0))
    assert collect_sorted_rows(
        silver.deduplicate_stored(raw_df, extract)
    ) == collect_sorted_rows(silver.deduplicate(raw_df, extract))


def test_model_build_sorts_only_duplicates_and_compresses_output(
    spark, tmp_path, out, sorted_postings
):
    input_dir = write_csv_extracts(tmp_path / "in", bank_transactions=POSTINGS)
    totals_df = discover_commands()["processed_model_build"](
        spark, input_dir, out.path, stamped=False
    )
    assert ("fact_transaction", 200, 200) in collect_sorted_rows(totals_df)
    assert {
        file.suffix for file in (tmp_path / "out" / "fact_transaction").glob("part-*")
    } == {".gz"}
    assert max(sorted_postings) < 10


def test_read_processed_supports_uncompressed_and_compressed_csv(spark, bank, out):
    accounts_df = read_raw(
        spark, bank(bank_accounts=[{"status": 'a "b",\n\u00e9'}])
    ).bank_accounts
    accounts_df = accounts_df.drop("row_id", "load_date")
    for compressed in (False, True):
        store_csv(accounts_df, out / "dim_account", compressed=compressed)
        assert collect_sorted_rows(
            read_processed(out, "dim_account")
        ) == collect_sorted_rows(accounts_df)


def test_silver_load_sorts_only_duplicates(spark, tmp_path, out, sorted_postings):
    input_dir = write_csv_extracts(tmp_path / "in", bank_transactions=POSTINGS)
    discover_commands()["bronze_to_silver"](
        spark, input_dir, out.path, 0, stamped=False
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet((out / "fact_transaction").path), "amount"
        )
        == [(1,)] * 200
    )
    assert max(sorted_postings) < 10


@pytest.fixture
def writes(monkeypatch):
    """Record the physical plan and the per-task concurrent file writer limit of each Parquet write."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        recorded_writes.append(
            (
                get_physical_plan(writer._df),
                int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")),
            )
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded_writes


def test_write_with_quarantine_uses_concurrent_writers_to_avoid_sort(
    spark, out, writes
):
    df = spark.range(24).withColumns(
        {"month": col("id"), "aside": when(col("id") >= 12, struct("id"))}
    )
    valid_df, quarantined_df = write_with_quarantine(
        df, "aside", out / "kept", out / "aside", ["month"]
    )
    assert (
        collect_sorted_rows(valid_df) == [(month, month) for month in range(12)]
        and quarantined_df.count() == 12
    )
    assert writes[0][1] > 12
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_duplicate_detection_scales_partitions_with_row_count(
    spark, bank, writes, monkeypatch
):
    monkeypatch.setattr(skew, "KEYS_PER_TASK", 20)
    silver.with_kept_row_id(
        read_raw(spark, bank(bank_transactions=POSTINGS)).bank_transactions,
        TRANSACTIONS,
    )
    assert re.search(r"partial_count.*\n.*hashpartitioning\(_key.*, 11\)", writes[0][0])


def test_lakehouse_sorts_only_duplicates_and_compresses_output(
    spark, bank, out, sorted_postings
):
    discover_commands()["lakehouse_refresh"](
        spark, bank(bank_transactions=POSTINGS), out.path, "run"
    )
    stored_df = Lakehouse(out).table("clean_transactions").latest()
    assert collect_sorted_rows(stored_df, "amount") == [(1,)] * 200
    assert all(file.endswith(".zstd.parquet") for file in stored_df.inputFiles())
    assert max(sorted_postings) < 10


@pytest.fixture
def inbox(spark, bank, tmp_path):
    raw_tables = read_raw(
        spark,
        bank(bank_transactions=POSTINGS, balance_snapshots=[{"closing_balance": 200}]),
    )
    for extract in (TRANSACTIONS, BALANCE_SNAPSHOTS):
        raw_tables[extract.name].write.parquet(str(tmp_path / "inbox" / extract.name))
    return str(tmp_path / "inbox")


def test_stream_clean_transactions_sorts_only_duplicates(
    spark, inbox, out, sorted_postings
):
    cleaned_df = discover_commands()["stream_clean_transactions"](
        spark, inbox, out.path
    )
    assert collect_sorted_rows(cleaned_df, "amount") == [(1,)] * 200
    assert max(sorted_postings) < 10


def test_large_batch_with_few_existing_keys_is_not_shuffled(
    shuffling_spark, out, monkeypatch
):
    monkeypatch.setattr(batches, "BROADCAST_ROWS", 50)
    table = BatchTable(Location(shuffling_spark, out.path))
    table.append(shuffling_spark.range(1_000))
    unseen_df = table.unseen(shuffling_spark.range(990, 2_000), "id")
    assert "Exchange hashpartitioning" not in get_physical_plan(unseen_df)
    assert collect_sorted_rows(unseen_df) == [(key,) for key in range(1_000, 2_000)]


def test_daily_cashflow_sorts_only_duplicates(spark, bank, inbox, out, sorted_postings):
    cashflow_df = discover_commands()["stream_daily_cashflow"](
        spark, bank(), inbox, out.path
    )
    assert collect_sorted_rows(cashflow_df, "posting_count", "inflows") == [(200, 200)]
    assert max(sorted_postings) < 10


def test_stream_reconciliation_sorts_only_duplicates(
    spark, bank, inbox, out, sorted_postings
):
    reconciliation_df = discover_commands()["stream_reconciliation"](
        spark, bank(bank_accounts=[{}]), inbox, out.path
    )
    assert collect_sorted_rows(reconciliation_df, "net_movement", "status") == [
        (200, "PASS")
    ]
    assert max(sorted_postings) < 10


def test_cashflow_refresh_sorts_only_duplicates(spark, bank, sorted_postings):
    data_dir = bank(bank_customers=[{}], bank_accounts=[{}], bank_transactions=POSTINGS)
    assert collect_sorted_rows(
        discover_commands()["incremental_cashflow_refresh"](spark, data_dir), "inflows"
    ) == [(200,)]
    assert max(sorted_postings) < 10


def test_clean_transactions_sorts_only_duplicates(spark, bank, sorted_postings):
    assert (
        collect_sorted_rows(
            silver.clean_transactions(spark, bank(bank_transactions=POSTINGS)), "amount"
        )
        == [(1,)] * 200
    )
    assert max(sorted_postings) < 10


def test_silver_snapshot_sorts_only_duplicates(spark, bank, sorted_postings):
    totals_df = discover_commands()["silver_snapshot"](
        spark, bank(bank_transactions=POSTINGS)
    )
    assert ("transactions", 200, 200) in collect_sorted_rows(totals_df)
    assert max(sorted_postings) < 10


def test_monthly_rows_are_rebalanced_by_customer_before_trailing_sums(
    shuffling_spark, empty_bank
):
    customers_df = get_scorable_customers(
        silver.read_or_derive_silver(shuffling_spark, empty_bank), REPORTING_YEAR
    )
    assert re.search(
        r"partial_sum.*\n.*hashpartitioning\(customer_id.*REBALANCE",
        get_physical_plan(customers_df),
    )


def test_hot_key_duplicates_are_salted_and_dropped(spark, bank, writes, monkeypatch):
    monkeypatch.setattr(skew, "KEYS_PER_TASK", 20)
    raw_df = read_raw(
        spark, bank(bank_transactions=[{"transaction_id": "T"}] * 100 + [{}] * 20)
    ).bank_transactions
    dropped_df = silver.get_dropped_rows(raw_df, TRANSACTIONS)
    assert collect_sorted_rows(dropped_df, "row_id", "kept_row_id") == [
        (row_id, 1) for row_id in range(2, 101)
    ]
    assert re.search(r"hashpartitioning\(_key#\w+, _salt", writes[0][0])


def test_staged_extract_uses_zstd_compression(spark, tmp_path, out):
    input_dir = Location(
        spark, write_csv_extracts(tmp_path / "in", bank_transactions=POSTINGS)
    )
    parsed_df = read_csv_extracts(input_dir, out, stamped=False).bank_transactions
    assert parsed_df.count() == len(POSTINGS)
    assert all(file.endswith(".zstd.parquet") for file in parsed_df.inputFiles())


def test_profile_and_reconciliation_share_transaction_aggregate(
    spark, tmp_path, out, monkeypatch
):
    outputs_scanning_transactions = []

    def store_csv_spy(df, location, **kwargs):
        if any(TRANSACTIONS.name in file for file in df.inputFiles()):
            outputs_scanning_transactions.append(location.name)
        return store_csv(df, location, **kwargs)

    monkeypatch.setattr("cashweir.jobs.processed_model.store_csv", store_csv_spy)
    input_dir = write_csv_extracts(
        tmp_path / "in",
        bank_customers=[{}],
        bank_accounts=[{}],
        bank_loans=[{}],
        bank_transactions=[
            *POSTINGS,
            {"amount": -30},
            {"amount": -20, "is_reversed": 1},
            {"amount": None},
        ],
        balance_snapshots=[{"closing_balance": 150}],
    )
    discover_commands()["processed_model_build"](
        spark, input_dir, out.path, stamped=False
    )
    assert collect_sorted_rows(
        read_processed(out, "customer_risk_profile"),
        "annual_inflows",
        "annual_outflows",
    ) == [(200, 50)]
    assert collect_sorted_rows(
        read_processed(out, "balance_reconciliation"), "net_movement", "status"
    ) == [(150, "PASS")]
    assert outputs_scanning_transactions == ["fact_transaction"]


def test_daily_cashflow_lookup_scales_partitions_with_account_count_without_sort(
    spark, bank, inbox, out, writes, monkeypatch
):
    monkeypatch.setattr(skew, "KEYS_PER_TASK", 20)
    data_dir = bank(
        bank_customers=[{}], bank_accounts=[{"account_id": f"A{n}"} for n in range(140)]
    )
    cashflow_df = discover_commands()["stream_daily_cashflow"](
        spark, data_dir, inbox, out.path
    )
    assert collect_sorted_rows(cashflow_df, "region", "posting_count", "inflows") == [
        ("North", 200, 200)
    ]
    (aggregation_plan,) = [plan for plan, _ in writes if "partial_count(if" in plan]
    assert "ShuffledHashJoin" in aggregation_plan and "Sort " not in aggregation_plan
    assert (
        len(
            re.findall(
                r"hashpartitioning\(account_id#\w+, _salt#\w+, 7\)", aggregation_plan
            )
        )
        == 2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join_with_hot_null_and_unmatched_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "KEYS_PER_TASK", 20)
    skewed_df = spark.range(400).withColumn(
        "key", expr("CASE WHEN id < 200 THEN 7 WHEN id < 380 THEN id - 200 END")
    )
    lookup_df = spark.range(140).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = skew.salted_lookup_join(
        skewed_df, lookup_df, "key", spread_by="id", how=how, table_rows=140
    )
    assert collect_sorted_rows(joined_df, "id", "key", "value") == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how), "id", "key", "value"
    )


def test_sparse_join_scales_partitions_with_existing_key_count(spark, monkeypatch):
    monkeypatch.setattr(batches, "BROADCAST_ROWS", 50)
    monkeypatch.setattr(skew, "KEYS_PER_TASK", 100)
    unseen_df = batches.sparse_join(
        spark.range(500, 2_000), spark.range(1_100), ["id"], "left_anti"
    )
    assert (
        len(re.findall(r"hashpartitioning\(id#\w+, 11\)", get_physical_plan(unseen_df)))
        == 2
    )
    assert collect_sorted_rows(unseen_df) == [(key,) for key in range(1_100, 2_000)]


def test_stream_reconciliation_scales_partitions_with_transaction_count(
    spark, bank, inbox, out, writes, monkeypatch
):
    monkeypatch.setattr(skew, "KEYS_PER_TASK", 20)
    reconciliation_df = discover_commands()["stream_reconciliation"](
        spark, bank(bank_accounts=[{}]), inbox, out.path
    )
    assert collect_sorted_rows(reconciliation_df, "net_movement", "status") == [
        (200, "PASS")
    ]
    salted_sum_pattern = r"partial_sum\(amount.*\n(.*\n){1,2}.*hashpartitioning\(account_id#\w+, _salt#\w+, 11\)"
    assert any(re.search(salted_sum_pattern, plan) for plan, _ in writes)
