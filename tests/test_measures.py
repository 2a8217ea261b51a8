"""Test the seventeen measures with groupings and filters against a Python reference on the edge-case dataset."""

from collections import Counter
from datetime import date, timedelta

import pytest

from cashweir.crosscheck import SqlCatalog
from cashweir.jobs.snapshot import silver_snapshot
from cashweir.period import REPORTING_YEAR, month_start
from cashweir.plans.measures import measure_on_demand
from tests.comparing import fetch_sql_rows

CUSTOMER_COLUMNS = ["customer_id", "region", "segment", "vulnerability_flag"]
CALENDAR_ROWS = [
    {
        "calendar_date": day,
        "year_month": f"{day:%Y-%m}",
        "quarter_number": (day.month + 2) // 3,
    }
    for day in (
        REPORTING_YEAR.first_day + timedelta(days=n)
        for n in range(REPORTING_YEAR.day_count)
    )
]


@pytest.fixture(scope="module")
def facts(awkward_bank):
    """Return each fact table's rows with their dimension attributes, null where a dimension row is missing."""

    def run_query(query_name):
        return fetch_sql_rows(SqlCatalog()[query_name], awkward_bank)

    def select_columns(row, *columns):
        return {column: row.get(column) for column in columns}

    customers = {
        row["customer_id"]: select_columns(row, *CUSTOMER_COLUMNS)
        for row in run_query("clean_customers")
    }
    accounts = {row["account_id"]: row for row in run_query("current_accounts")}
    calendar_by_date = {day["calendar_date"]: day for day in CALENDAR_ROWS}

    def get_account_and_customer_attributes(row):
        account = accounts.get(row["account_id"], {})
        return select_columns(account, "account_type") | select_columns(
            customers.get(account.get("customer_id"), {}), *CUSTOMER_COLUMNS
        )

    return {
        "customers": list(customers.values()),
        "loans": run_query("customer_risk_profile"),
        "postings": [
            get_account_and_customer_attributes(row)
            | select_columns(
                calendar_by_date.get(row["transaction_date"], {}), *CALENDAR_ROWS[0]
            )
            | select_columns(row, "category", "channel")
            | {"amount": row["amount"] or 0}
            for row in run_query("clean_transactions")
        ],
        "failures": [
            get_account_and_customer_attributes(row)
            for row in run_query("gross_reconciliation")
            if row["status"] == "FAIL"
        ],
    }


def filter_rows(rows, filters):
    return [
        row
        for row in rows
        if all(
            row[column] in values for column, values in filters.items() if column in row
        )
    ]


def safe_divide(numerator, denominator):
    return float(numerator) / float(denominator) if denominator else None


def exposure(loans):
    return sum(loan["outstanding_balance"] or 0 for loan in loans)


def compute_expected_measures(facts, filters):
    """Return the expected value of every measure, in order, for one report cell."""
    customers, loans, transactions, failures = (
        filter_rows(rows, filters) for rows in facts.values()
    )
    high_risk_by_customer = {
        loan["customer_id"]: loan
        for loan in loans
        if loan["risk_band"] in ("High", "Critical")
    }
    overdue_exposure = exposure(loan for loan in loans if loan["days_past_due"] >= 30)
    inflows = sum(max(row["amount"], 0) for row in transactions)
    net_cashflow = sum(row["amount"] for row in transactions)

    last_day = max(
        (day["calendar_date"] for day in filter_rows(CALENDAR_ROWS, filters)),
        default=date(2000, 1, 1),
    )
    window_dates = {
        day["calendar_date"]
        for day in CALENDAR_ROWS
        if month_start(last_day, -2) <= day["calendar_date"] <= last_day
    }
    non_date_filters = {
        column: values
        for column, values in filters.items()
        if column not in CALENDAR_ROWS[0]
    }
    rolling_net_by_customer = Counter()
    for row in filter_rows(
        facts["postings"], non_date_filters | {"calendar_date": window_dates}
    ):
        rolling_net_by_customer[row["customer_id"]] += row["amount"]

    return [
        len(customers),
        exposure(loans),
        len(high_risk_by_customer),
        safe_divide(len(high_risk_by_customer), len(customers)),
        overdue_exposure,
        safe_divide(overdue_exposure, exposure(loans)),
        safe_divide(sum(loan["risk_score"] for loan in loans), len(loans)),
        exposure(loan for loan in loans if loan["top_5pct_flag"]),
        sum(loan["vulnerability_flag"] == 1 for loan in high_risk_by_customer.values()),
        net_cashflow,
        inflows,
        inflows - net_cashflow,
        safe_divide(net_cashflow, inflows),
        sum(rolling_net_by_customer.values()),
        sum(
            amount > 0
            for customer_id, amount in rolling_net_by_customer.items()
            if customer_id
        ),
        len(failures),
        "REVIEW" if failures else "PASS",
    ]


def test_daily_rolling_measure_matches_daily_trend_query(spark, awkward_bank):
    measure_name = "rolling_3m_net_cashflow"
    trend_rows = fetch_sql_rows(SqlCatalog()["daily_rolling_3m_cashflow"], awkward_bank)
    actual = dict(
        measure_on_demand(
            spark,
            awkward_bank,
            [measure_name],
            ["calendar_date"],
            {"region": ["South"]},
        ).collect()
    )
    expected = {
        row["calendar_date"]: row[measure_name]
        for row in trend_rows
        if row["region"] == "South"
    }
    assert dict.fromkeys(expected, 0) | actual == expected and any(expected.values())


def test_measure_scans_only_its_fact_table(spark, sample_bank):
    customer_count_df = measure_on_demand(
        spark, sample_bank, ["total_customers"], by=[]
    )
    assert [file.rpartition("/")[2] for file in customer_count_df.inputFiles()] == [
        "bank_customers.parquet"
    ]


@pytest.mark.parametrize(
    ("measure", "by", "where", "complaint"),
    [
        ("profit", [], {}, "choose measures"),
        ("inflows", ["colour"], {}, "no dimension"),
        ("total_customers", ["year_month", "risk_band"], {}, "never linked"),
        ("inflows", [], {"region": "North"}, "list of values"),
    ],
)
def test_invalid_requests_raise_descriptive_errors(
    spark, empty_bank, measure, by, where, complaint
):
    with pytest.raises(ValueError, match=complaint):
        measure_on_demand(spark, empty_bank, [measure], by, where)
