"""Explicit schemas for the raw tables. Loads never rely on schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass

from cashweir.functions.money import MONEY_TYPE
from cashweir.functions.scoring import SCORE_TYPE

RATE_TYPE = "decimal(9,4)"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Table:
    """A table's name and its source columns with their types."""

    name: str
    columns: Mapping[str, str]

    @property
    def layout(self) -> Mapping[str, str]:
        """All stored columns with their types."""
        return self.columns

    @property
    def schema(self) -> str:
        """The stored schema as a DDL string."""
        return to_ddl(self.layout)

    @property
    def parquet_name(self) -> str:
        """The table's Parquet file or directory name within the raw data directory."""
        return f"{self.name}.parquet"


@dataclass(frozen=True)
class Extract(Table):
    """A source extract, in which a business key may appear any number of times.

    The loader adds ``row_id``, a unique id that increases in arrival order, and ``load_date`` to the source
    columns. Deduplication keeps the latest record per key, or the earliest if ``first_wins`` is set.
    """

    key: tuple[str, ...]
    first_wins: bool = False

    @property
    def layout(self) -> Mapping[str, str]:
        return {"row_id": "bigint", **self.columns, "load_date": "date"}

    @property
    def csv_name(self) -> str:
        """The extract's CSV file name, such as ``customers.csv``."""
        return f"{self.name.removeprefix('bank_')}.csv"

    @property
    def id(self) -> str:
        """The business id column: the part of the key that must not be blank."""
        return self.key[0]


CUSTOMERS = Extract(
    "bank_customers",
    {
        "customer_id": "string",
        "full_name": "string",
        "birth_year": "int",
        "region": "string",
        "segment": "string",
        "annual_income": MONEY_TYPE,
        "tenure_months": "int",
        "vulnerability_flag": "int",
        "data_classification": "string",
    },
    key=("customer_id",),
)
ACCOUNTS = Extract(
    "bank_accounts",
    {
        "account_id": "string",
        "customer_id": "string",
        "account_type": "string",
        "open_date": "date",
        "status": "string",
        "opening_balance": MONEY_TYPE,
    },
    key=("account_id",),
)
LOANS = Extract(
    "bank_loans",
    {
        "loan_id": "string",
        "customer_id": "string",
        "product_type": "string",
        "original_principal": MONEY_TYPE,
        "outstanding_balance": MONEY_TYPE,
        "interest_rate": RATE_TYPE,
        "monthly_payment": MONEY_TYPE,
        "days_past_due": "int",
        "missed_payments_12m": "int",
        "credit_limit": MONEY_TYPE,
        "utilisation_ratio": RATE_TYPE,
    },
    key=("loan_id",),
)
TRANSACTIONS = Extract(
    "bank_transactions",
    {
        "transaction_id": "string",
        "account_id": "string",
        "transaction_date": "string",
        "transaction_type": "string",
        "category": "string",
        "amount": MONEY_TYPE,
        "balance_after": MONEY_TYPE,
        "channel": "string",
        "is_reversed": "int",
    },
    key=("transaction_id",),
    first_wins=True,
)
BALANCE_SNAPSHOTS = Extract(
    "balance_snapshots",
    {"snapshot_date": "date", "account_id": "string", "closing_balance": MONEY_TYPE},
    key=("account_id", "snapshot_date"),
)
LOAN_SNAPSHOTS = Extract(
    "loan_snapshots",
    {
        "loan_id": "string",
        "customer_id": "string",
        "snapshot_date": "date",
        "outstanding_balance": MONEY_TYPE,
        "credit_limit": MONEY_TYPE,
        "utilisation_ratio": RATE_TYPE,
        "days_past_due": "int",
        "missed_payments_12m": "int",
    },
    key=("loan_id", "snapshot_date"),
)

# The core extracts describe the bank's current state; the loan history is needed only for trends and models.
CORE_EXTRACTS = (CUSTOMERS, ACCOUNTS, LOANS, TRANSACTIONS, BALANCE_SNAPSHOTS)
EXTRACTS = (*CORE_EXTRACTS, LOAN_SNAPSHOTS)

LANDING_LINES = Table(
    "landing_lines",
    {
        "row_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "line_text": "string",
    },
)
LOAN_DEFAULTS = Table(
    "loan_defaults",
    {"loan_id": "string", "default_date": "date", "default_reason": "string"},
)
BAND_OVERRIDES = Table(
    "band_overrides",
    {
        "override_id": "bigint",
        "customer_id": "string",
        "decided_at": "timestamp",
        "override_band": "string",
        "expires_on": "date",
        "approved_by": "string",
        "review_note": "string",
    },
)
RISK_BANDS = Table(
    "risk_bands",
    {
        "risk_band_key": "bigint",
        "risk_band": "string",
        "minimum_score": SCORE_TYPE,
        "maximum_score": SCORE_TYPE,
        "sort_order": "int",
    },
)
REGION_ACCESS = Table("region_access", {"user_principal": "string", "region": "string"})

# Reports read these tables directly, without a cleaning step.
SIDE_TABLES = (LOAN_DEFAULTS, BAND_OVERRIDES, RISK_BANDS, REGION_ACCESS)
RAW_TABLES = (*EXTRACTS, LANDING_LINES, *SIDE_TABLES)
