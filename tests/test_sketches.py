"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from cashweir.crosscheck import SqlCatalog
from cashweir.plans import sketches
from cashweir.sources.schemas import CORE_EXTRACTS
from tests.comparing import sort_rows, collect_sorted_rows, fetch_sql_rows

SQL = SqlCatalog()


@pytest.fixture(params=["larger_bank", "awkward_bank", "empty_bank"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_last_column_approx_equal(estimated_df, exact_rows):
    for (*labels, estimate), (*exact_labels, exact_value) in zip(
        collect_sorted_rows(estimated_df), sort_rows(exact_rows), strict=True
    ):
        assert labels == exact_labels
        assert estimate == pytest.approx(exact_value, rel=0.03, abs=2)


def test_stored_sketches_approximate_active_customer_counts(spark, data, out):
    sketches.approx_active_customers(spark, data, out.path)
    estimated_df = sketches.build_active_customer_cube(
        spark.read.parquet((out / "activity_sketches").path)
    )
    assert_last_column_approx_equal(
        estimated_df,
        [
            list(row.values())
            for row in fetch_sql_rows(SQL["exact_active_customers"], data)
        ],
    )


def test_profile_has_exact_row_counts_and_approximate_distinct_counts(spark, data):
    exact_rows = []
    for extract in CORE_EXTRACTS:
        rows = fetch_sql_rows(f"FROM {extract.name}", data)
        for column in extract.columns:
            non_blank_values = [
                row[column]
                for row in rows
                if row[column] is not None and str(row[column]).strip(" ")
            ]
            exact_rows.append(
                (
                    extract.name,
                    column,
                    len(rows),
                    len(rows) - len(non_blank_values),
                    len(set(non_blank_values)),
                )
            )
    assert_last_column_approx_equal(
        sketches.approx_extract_profile(spark, data), exact_rows
    )


def test_quantiles_are_observed_payments_within_rank_tolerance(spark, data):
    payments_by_group = {
        (row["segment"], row["category"]): row["payments"]
        for row in fetch_sql_rows(SQL["sorted_payments"], data)
    }
    for row in sketches.approx_spend_quantiles(spark, data).collect():
        payments = payments_by_group.pop((row.segment, row.category))
        assert row.payment_count == len(payments)
        for column, quantile in sketches.PAYMENT_QUANTILES.items():
            min_rank = bisect_left(payments, row[column]) + 1
            max_rank = bisect_right(payments, row[column])
            tolerance = 0.001 * len(payments) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(payments)
                <= max_rank + tolerance
            )
    assert not payments_by_group


def test_quantiles_preserve_decimal_precision_for_large_payments(spark, bank):
    amounts = ["0.01", "1234567890123456.78", "9999999999999999.99"]
    transactions = [{"category": amount, "amount": f"-{amount}"} for amount in amounts]
    quantiles_df = sketches.approx_spend_quantiles(
        spark,
        bank(bank_customers=[{}], bank_accounts=[{}], bank_transactions=transactions),
    )
    assert collect_sorted_rows(quantiles_df, "p50", "p90", "p99") == [
        (Decimal(amount),) * 3 for amount in amounts
    ]
