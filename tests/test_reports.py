"""Report tests on synthetic datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from cashweir.crosscheck import SqlCatalog
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans import (
    access,
    calendar,
    cashflow,
    executive,
    explanations,
    history,
    landing,
    overrides,
    profile,
    reconciliation,
    silver,
    support,
)
from tests.banks import make_landing_lines, line
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows

SINGLE_CUSTOMER_TABLES = {"bank_customers": [{}], "bank_accounts": [{}]}


def postings(*dated_amounts):
    return [
        {"transaction_date": day, "amount": amount} for day, amount in dated_amounts
    ]


def test_clean_transactions_keeps_first_record_and_normalizes_values(spark, bank, out):
    data = bank(
        bank_transactions=[
            {
                "transaction_id": "T1",
                "category": " ",
                "amount": None,
                "transaction_date": "15/01/2026",
            },
            {"transaction_id": "T1", "amount": 5},
            {"transaction_id": "T1 ", "category": " Food ", "amount": 7},
            {"transaction_id": " "},
        ]
    )
    cleaned_df = silver.clean_transactions(spark, data, out.path)
    assert collect_sorted_rows(
        cleaned_df, "transaction_id", "transaction_date", "category", "amount"
    ) == [
        ("T1", None, "Unclassified", None),
        ("T1 ", date(2026, 1, 15), "Food", 7),
    ]
    assert (out / "clean_transactions_report.json").read_json() == {
        "rows_removed": 2,
        "categories_imputed": 1,
    }


def test_clean_customers_keeps_latest_record_including_nulls(spark, bank, out):
    data = bank(
        bank_customers=[{"region": "South"}, {"region": None}, {"customer_id": ""}]
    )
    cleaned_df = silver.clean_customers(spark, data, out.path)
    assert collect_sorted_rows(cleaned_df, "customer_id", "region", "deliveries") == [
        ("C1", None, 2)
    ]
    assert (out / "clean_customers_report.json").read_json() == {"rejected_rows": 1}


def test_reject_reason_is_first_failed_check(spark, bank, out):
    lines = [
        line("T1"),
        'T2,"A1',
        line(" ", "never"),
        line("T4", "2026-02-30", "n/a"),
        line("T5", amount="1e3"),
    ]
    landing_rows = make_landing_lines(
        "a.csv", *lines, line("T6") + "0"
    ) + make_landing_lines("b.csv", line("T7"), header="id,account")
    validated_df = landing.landing_schema_enforcement(
        spark, bank(landing_lines=landing_rows), out.path
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(validated_df, "row_id", "reject_reason")
    ]
    assert reasons == [
        None,
        "bad_shape",
        "blank_id",
        "bad_date",
        "bad_amount",
        "bad_flag",
        "bad_header",
    ]
    assert collect_sorted_rows(
        spark.read.parquet((out / "accepted_lines").path), "transaction_id", "amount"
    ) == [("T1", 10)]
    assert ('T2,"A1',) in collect_sorted_rows(
        spark.read.parquet((out / "rejected_lines").path), "line_text"
    )


def test_calendar_covers_reporting_year(spark):
    days = collect_sorted_rows(calendar.calendar(spark))
    assert len(days) == 365
    assert days[0] == (20250701, date(2025, 7, 1), 2025, 7, "July", "2025-07", 3)
    assert days[-1] == (20260630, date(2026, 6, 30), 2026, 6, "June", "2026-06", 2)


def test_reconciliation_tolerance_is_one_cent(spark, bank, out):
    closing_balances = {
        "exact": 100,
        "one cent": "100.01",
        "two cents": "99.98",
        "unknown": None,
    }
    data = bank(
        bank_accounts=[
            {"account_id": account_id, "opening_balance": 100}
            for account_id in (*closing_balances, "unreported")
        ],
        bank_transactions=[
            {"account_id": "exact", "amount": 9, "is_reversed": flag}
            for flag in (1, 2, None)
        ],
        balance_snapshots=[
            {"account_id": account_id, "closing_balance": balance}
            for account_id, balance in closing_balances.items()
        ]
        + [
            {"account_id": "exact", "snapshot_date": day, "closing_balance": 1}
            for day in ("2026-05-31", None)
        ],
    )
    statuses = dict(
        collect_sorted_rows(
            reconciliation.balance_reconciliation(spark, data, out.path),
            "account_id",
            "status",
        )
    )
    assert statuses == {
        "exact": "PASS",
        "one cent": "PASS",
        "two cents": "FAIL",
        "unknown": "FAIL",
    }
    assert (out / "balance_reconciliation_report.json").read_json() == {
        "accounts_without_snapshot": 1
    }


def test_reconciliation_exceptions_are_classified_by_cause(spark, bank):
    closing_balances = {"fine": 0, "stale": 0, "undone": 5, "gap": 3, "blank": None}
    data = bank(
        bank_accounts=[{"account_id": account_id} for account_id in closing_balances],
        balance_snapshots=[
            {"account_id": account_id, "closing_balance": balance}
            for account_id, balance in closing_balances.items()
        ],
        bank_transactions=[
            {"account_id": "stale", "amount": 5, "transaction_date": "2026-07-01"},
            {"account_id": "undone", "amount": 5, "is_reversed": 1},
        ],
    )
    assert dict(
        collect_sorted_rows(
            reconciliation.reconciliation_exceptions(spark, data), "account_id", "cause"
        )
    ) == {
        "stale": "postings_after_snapshot",
        "undone": "reversals_not_applied",
        "gap": "unexplained",
        "blank": "missing_balance",
    }


def test_missing_posting_in_long_run_of_null_balances_causes_one_break(spark, bank):
    ledger = [
        {"amount": 1, "balance_after": None if 50 < n < 400 else n}
        for n in range(1, 501)
        if n != 200
    ]
    breaks_df = reconciliation.running_balance_breaks(
        spark, bank(bank_accounts=[{}], bank_transactions=ledger)
    )
    assert collect_sorted_rows(
        breaks_df, "balance_after", "expected_balance", "gap"
    ) == [(400, 399, 1)]


def test_rolling_average_skips_inactive_months_and_rolling_sum_includes_them(
    spark, bank
):
    transactions = postings(
        ("2026-01-31", 30), ("2026-02-01", -10), ("2026-05-15", 100)
    )
    data = bank(**SINGLE_CUSTOMER_TABLES, bank_transactions=transactions)
    period = Period.parse("2026-01-01/2026-05-31")
    averages = collect_sorted_rows(
        cashflow.customer_monthly_cashflow(spark, data, period),
        "year_month",
        "rolling_3m_avg_net",
    )
    assert averages == [("2026-01", 30), ("2026-02", 10), ("2026-05", 40)]
    sums = collect_sorted_rows(
        cashflow.rolling_3m_cashflow(spark, data, period),
        "year_month",
        "rolling_3m_net_cashflow",
    )
    assert [net for _, net in sums] == [30, 20, 20, -10, 100]


def test_risk_scoring_sums_factors_and_reports_unscored_loans(spark, bank, out):
    data = bank(
        bank_customers=[{"vulnerability_flag": 1}],
        bank_accounts=[{}],
        bank_transactions=[{"amount": 1000}, {"amount": -550}],
        bank_loans=[
            {"utilisation_ratio": "0.5", "days_past_due": 45, "missed_payments_12m": 9},
            {"loan_id": "L2", "days_past_due": None},
            {"loan_id": "L3", "customer_id": "c1"},
        ],
    )
    scores = collect_sorted_rows(profile.loan_risk_scores(spark, data, out.path))
    assert scores == [("L1", "C1", 21, 12.5, 18, 5, 5, Decimal("61.5"), "High")]
    unscored = collect_sorted_rows(
        spark.read.parquet((out / "unscored_loans").path), "loan_id", "reason"
    )
    assert unscored == [("L2", "missing_days_past_due"), ("L3", "unknown_customer")]


def test_monthly_scores_use_trailing_twelve_months_without_lookahead(spark, bank):
    data = bank(
        **SINGLE_CUSTOMER_TABLES,
        bank_transactions=postings(
            ("2024-08-01", 100),
            ("2025-07-31", -50),
            ("2025-09-30", 200),
            ("2025-10-01", 1),
        ),
        loan_snapshots=[
            {"snapshot_date": day} for day in ("2025-07-15", "2025-08-31", "2025-09-30")
        ],
    )
    scores = collect_sorted_rows(
        history.monthly_loan_scores(spark, data), "year_month", "affordability_ratio"
    )
    assert scores == [("2025-07", 0.5), ("2025-08", 50), ("2025-09", 0.25)]


@pytest.mark.parametrize("period", ["2023-01-01/2026-06-30", "2025-10-15/2025-10-31"])
def test_monthly_scores_are_independent_of_reporting_period(
    spark, awkward_bank, period
):
    period = Period.parse(period)
    baseline_rows = fetch_sql_rows(SqlCatalog()["monthly_loan_scores"], awkward_bank)
    expected = [
        tuple(row.values())
        for row in baseline_rows
        if period.first_day <= row["snapshot_date"] <= period.last_day
    ]
    scores_df = history.monthly_loan_scores(spark, awkward_bank, period=period)
    assert expected
    assert_same_rows(
        scores_df.where(REPORTING_YEAR.contains("snapshot_date")).collect(), expected
    )


def test_top_50_risk_is_limited_to_fifty_rows_despite_ties(spark, bank):
    customer_ids = [f"C{i:04d}" for i in range(1100)]
    data = bank(
        bank_customers=[{"customer_id": customer_id} for customer_id in customer_ids],
        loan_snapshots=[
            {"customer_id": customer_id, "loan_id": customer_id}
            for customer_id in customer_ids
        ],
    )
    top_customers = collect_sorted_rows(
        executive.top_50_risk(spark, data),
        "list_position",
        "customer_id",
        "risk_rank_dense",
    )
    assert top_customers == [(i + 1, customer_ids[i], 1) for i in range(50)]


def test_band_worsening_is_attributed_to_factor_with_largest_increase(spark, bank):
    states = [
        ("2026-04-30", "0.8", 0),
        ("2026-05-31", "0.9", 90),
        ("2026-06-30", "0.9", 0),
    ]
    snapshots = [
        {"snapshot_date": day, "utilisation_ratio": ratio, "days_past_due": dpd}
        for day, ratio, dpd in states
    ]
    reasons_df = explanations.band_worsening_reasons(
        spark, bank(**SINGLE_CUSTOMER_TABLES, loan_snapshots=snapshots)
    )
    assert collect_sorted_rows(reasons_df) == [
        ("L1", "2026-05", "C1", "Low", "High", Decimal("29.2"), "arrears", 25)
    ]


def test_affordability_stress_requires_ratio_strictly_above_threshold(spark, bank):
    outflows = {"on": "-3.30", "above": "-3.31"}
    data = bank(
        bank_customers=[{"customer_id": customer_id} for customer_id in outflows],
        bank_accounts=[
            {"customer_id": customer_id, "account_id": customer_id}
            for customer_id in outflows
        ],
        bank_loans=[
            {"customer_id": customer_id, "loan_id": customer_id}
            for customer_id in outflows
        ],
        bank_transactions=[
            {
                "account_id": customer_id,
                "amount": amount,
                "transaction_date": "2026-05-01",
            }
            for customer_id in outflows
            for amount in (3, outflows[customer_id])
        ],
    )
    assert collect_sorted_rows(
        support.emerging_affordability_stress(spark, data), "customer_id"
    ) == [("above",)]


def test_latest_valid_override_applies_and_invalid_overrides_are_reported(
    spark, bank, out
):
    override_rows = [
        {"override_band": "Medium"},
        {"override_band": "High", "expires_on": "2026-06-30"},
        {"override_band": "Critical", "expires_on": "2026-06-29"},
        {"override_band": "Critical", "decided_at": "2026-07-01T00:00:00Z"},
        {"override_band": "Critical", "approved_by": " "},
        {"override_band": "critical"},
    ]
    data = bank(**SINGLE_CUSTOMER_TABLES, bank_loans=[{}], band_overrides=override_rows)
    assert collect_sorted_rows(
        overrides.effective_risk_band(spark, data, out.path)
    ) == [("L1", "C1", "Low", "High", 2, "approver")]
    review_df = spark.read.parquet((out / "override_review").path)
    assert collect_sorted_rows(review_df, "override_id", "defect") == [
        (5, "not_approved"),
        (6, "unknown_band"),
    ]


def test_row_level_access_deduplicates_grants_and_excludes_null_regions(spark, bank):
    regions = {"C1": "North", "C2": "north", "C3": None}
    grants = [("Ann", "North"), ("ANN", "North"), ("ann", None), ("ann ", "north")]
    data = bank(
        bank_customers=[
            {"customer_id": customer_id, "region": region}
            for customer_id, region in regions.items()
        ],
        bank_loans=[
            {
                "customer_id": customer_id,
                "loan_id": customer_id,
                "outstanding_balance": customer_id[1],
            }
            for customer_id in regions
        ],
        region_access=[
            {"user_principal": user, "region": region} for user, region in grants
        ],
    )
    assert collect_sorted_rows(
        access.entitled_profile_rows(spark, data, "aNN"), "customer_id", "risk_rank"
    ) == [("C1", 3)]
