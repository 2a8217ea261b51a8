"""Small bank datasets for tests. All names, ids and amounts are synthetic, and many are deliberately corrupted."""

import csv
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cashweir.period import REPORTING_YEAR, month_start
from cashweir.plans.landing import HEADER
from cashweir.sources.schemas import CORE_EXTRACTS, RAW_TABLES, Table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,4)": pa.decimal128(9, 4),
    "decimal(5,1)": pa.decimal128(5, 1),
}

# Defaults for the columns that a test does not specify.
DEFAULT_VALUES = {
    "customer_id": "C1",
    "full_name": "Made Up",
    "birth_year": 1980,
    "region": "North",
    "segment": "Mass",
    "annual_income": 30000,
    "tenure_months": 12,
    "vulnerability_flag": 0,
    "data_classification": "SYNTHETIC",
    "account_id": "A1",
    "account_type": "Current",
    "status": "Active",
    "opening_balance": 0,
    "loan_id": "L1",
    "outstanding_balance": 1000,
    "days_past_due": 0,
    "missed_payments_12m": 0,
    "utilisation_ratio": 0,
    "transaction_date": "2026-01-15",
    "category": "Rent",
    "channel": "App",
    "is_reversed": 0,
    "snapshot_date": "2026-06-30",
    "load_date": "2026-01-16",
    "file_name": "postings.csv",
    "landed_at": "2026-07-11T02:00:00Z",
    "decided_at": "2026-06-01T12:00:00Z",
    "approved_by": "approver",
}

STANDARD_BANDS = [
    {
        "risk_band_key": key,
        "risk_band": name,
        "minimum_score": low,
        "maximum_score": high,
        "sort_order": key,
    }
    for key, (name, low, high) in enumerate(
        [
            ("Low", 0, "39.9"),
            ("Medium", 40, "59.9"),
            ("High", 60, "74.9"),
            ("Critical", 75, 100),
        ],
        start=1,
    )
]


def build_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the table's schema. ``row_id`` and ``transaction_id`` default to sequential values."""
    records = [
        {
            **DEFAULT_VALUES,
            "row_id": row_num,
            "override_id": row_num,
            "transaction_id": f"T{row_num:05d}",
            **row,
        }
        for row_num, row in enumerate(rows, start=1)
    ]
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(row.get(name), dtype) for row in records],
                ARROW_TYPES[dtype],
            )
            for name, dtype in table.layout.items()
        }
    )


def write_bank(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all raw tables as Parquet and return their directory. Unspecified tables are written empty."""
    assert set(tables) <= {table.name for table in RAW_TABLES}
    folder.mkdir(parents=True, exist_ok=True)
    for table in RAW_TABLES:
        pq.write_table(
            build_arrow_table(table, tables.get(table.name, [])),
            folder / table.parquet_name,
        )
    return str(folder)


def write_csv_extracts(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write the core extracts as a source system would: CSV files without ``row_id`` and ``load_date``."""
    folder.mkdir(parents=True, exist_ok=True)
    for extract in CORE_EXTRACTS:
        with (folder / extract.csv_name).open(
            "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, list(extract.columns), extrasaction="ignore")
            writer.writeheader()
            writer.writerows(
                build_arrow_table(extract, tables.get(extract.name, [])).to_pylist()
            )
    return str(folder)


def make_landing_lines(file_name: str, *lines: str, header: str = HEADER) -> list[dict]:
    """Build the ``landing_lines`` rows for one file."""
    return [{"file_name": file_name, "line_text": text} for text in (header, *lines)]


def line(
    transaction_id: str,
    transaction_date: str = "2026-07-03",
    amount: object = 10,
    account_id: str = "A1",
) -> str:
    """Return a well-formed CSV line for a landing file."""
    return (
        f"{transaction_id},{account_id},{transaction_date},Credit,Rent,{amount},,App,0"
    )


def _coerce_value(value: object, dtype: str) -> object:
    if value is None:
        return None
    if dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp"):
        return (
            date.fromisoformat(value)
            if dtype == "date"
            else datetime.fromisoformat(value)
        )
    return value


BLANKS = [None, "", "   "]
EDGE_CASE_TEXT = [
    *BLANKS,
    "\t",
    " ",
    " North",
    "NORTH",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "～",
    "\U0001f600" * 25,
    "#hash",
    "null",
    "x" * 120,
]
EDGE_CASE_AMOUNTS = [None, 0, "0.01", "-0.01", "9999999999999.99", "-9999999999999.99"]
EDGE_CASE_DATE_STRINGS = [
    *BLANKS,
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-02-29",
        "2025-02-29",
        "2025-13-01",
    ),
    *(
        "2025-7-01",
        "2025-07-01 ",
        "2025-07-01\n",
        "2025-07-01T00",
        "２025-07-01",
        "20250701",
    ),
    *(
        "2024-07-31",
        "2024-08-01",
        "2025-01-15",
        "2025-06-30",
        "2026-07-01",
        "2026-07-31",
        "2026-08-01",
    ),
]
EDGE_CASE_DATES = [
    None,
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2025-06-30",
    "2026-07-01",
    "2026-02-14",
    "2025-07-01",
]
EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    " ",
    '"a,b"',
    '"say ""hi"""',
    'a"b',
    '"open',
    '"shut"x',
    "n/a",
    "1e3",
    '"1,204.50"',
    "1.234",
]
EDGE_CASE_CSV_FIELDS += [
    "-0",
    "+5",
    ".5",
    "5.",
    "1" * 16,
    "1" * 17,
    "2",
    '"1"',
    "2026-02-30",
    "0000-01-01",
    "a\nb",
    "0\r",
]


class EdgeCaseBank:
    """Random bank dataset with edge cases in every column and hot keys that account for a third of each table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.customers = [f"C{n}" for n in range(70)] + [
            "C～",
            "C\U0001f600",
            " C1",
            "C" * 21,
        ]
        self.accounts = [f"A{n}" for n in range(90)] + ['A"x', "A" * 21]
        self.loans = {f"L{n}": self.key(self.customers) for n in range(130)}
        self.month_ends = [
            month_start(month, 1) - timedelta(days=1) for month in REPORTING_YEAR.months
        ]

    def write(self, folder: Path) -> str:
        """Write the tables and return their directory."""
        overrides = [self.override(override_id) for override_id in range(80)]
        return write_bank(
            folder,
            bank_customers=self.arrive(
                [self.customer(key) for key in self.with_repeats(self.customers)]
            ),
            bank_accounts=self.arrive(
                [self.account(key) for key in self.with_repeats(self.accounts)]
            ),
            bank_loans=self.arrive(
                [self.loan(key) for key in self.with_repeats(list(self.loans))]
            ),
            bank_transactions=self.arrive(self.transactions()),
            balance_snapshots=self.arrive([self.balance() for _ in range(700)]),
            loan_snapshots=self.arrive(
                [
                    {
                        **self.loan(self.odd(loan_id, BLANKS, 0.01)),
                        "snapshot_date": self.odd(day, EDGE_CASE_DATES),
                    }
                    for loan_id in self.with_repeats(list(self.loans))
                    for day in self.month_ends
                ]
            ),
            landing_lines=self.landing_lines(),
            loan_defaults=[
                {
                    "loan_id": f"L{self.random.randrange(150)}",
                    "default_date": self.odd(self.day(550), EDGE_CASE_DATES),
                }
                for _ in range(70)
            ],
            band_overrides=overrides + overrides[:9],
            risk_bands=[
                {
                    "risk_band_key": 7,
                    "risk_band": "Low",
                    "minimum_score": -5,
                    "maximum_score": 45,
                    "sort_order": 1,
                },
                {
                    "risk_band_key": 3,
                    "risk_band": "Medium",
                    "minimum_score": 40,
                    "maximum_score": 55,
                },
                {
                    "risk_band_key": 4,
                    "risk_band": "High",
                    "minimum_score": 60,
                    "maximum_score": None,
                },
                {
                    "risk_band_key": 5,
                    "risk_band": None,
                    "minimum_score": 70,
                    "maximum_score": 80,
                },
                {
                    "risk_band_key": 6,
                    "risk_band": "Critical",
                    "minimum_score": 75,
                    "maximum_score": "9999.9",
                },
            ],
            region_access=[
                {"user_principal": user, "region": region}
                for user in (
                    "analyst01@bank.example",
                    "ANALYST01@bank.example",
                    "analyst01@banK.example",
                    " b",
                )
                for region in self.random.choices(
                    ["North", "South", "East", "NORTH", "", None], k=3
                )
            ]
            + [{"user_principal": "nobody", "region": None}],
        )

    def odd(
        self, default: object, edge_cases: Sequence, probability: float = 0.08
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def key(self, keys: Sequence[str]) -> str | None:
        sampled_key = (
            keys[0] if self.random.random() < 1 / 3 else self.random.choice(keys)
        )
        return self.odd(
            sampled_key,
            [*BLANKS, sampled_key.lower(), f"{sampled_key} ", "unknown", "\t"],
        )

    def with_repeats(self, keys: Sequence[str]) -> list[str | None]:
        return [*keys, *(self.key(keys) for _ in range(len(keys) // 2))]

    def amount(self, low: int, high: int) -> object:
        return self.odd(
            Decimal(self.random.randint(low * 100, high * 100)) / 100,
            EDGE_CASE_AMOUNTS,
            0.03,
        )

    def day(self, num_days: int = 365) -> date:
        return REPORTING_YEAR.first_day + timedelta(
            days=self.random.randrange(num_days)
        )

    def arrive(self, rows: list[dict]) -> list[dict]:
        """Add exact duplicates, then assign random load dates and row ids unrelated to file order or load date."""
        rows = rows + self.random.choices(rows, k=len(rows) // 20)
        row_ids = self.random.sample(range(-50, 10**12), len(rows))
        return [
            {**row, "row_id": row_id, "load_date": self.day()}
            for row, row_id in zip(rows, row_ids, strict=True)
        ]

    def customer(self, customer_id: str | None) -> dict:
        if customer_id == self.customers[0]:
            return {
                "customer_id": customer_id,
                "vulnerability_flag": 1,
                "tenure_months": self.random.randrange(9),
            }
        return {
            "customer_id": customer_id,
            "full_name": self.odd("Made Up", EDGE_CASE_TEXT, 0.4),
            "region": self.odd(
                self.random.choice(["North", "South", "East"]),
                [None, None, *EDGE_CASE_TEXT],
                0.25,
            ),
            "segment": self.odd(self.random.choice(["Mass", "Affluent"]), BLANKS),
            "annual_income": self.amount(0, 90000),
            "tenure_months": self.odd(24, [None, -1]),
            "vulnerability_flag": self.odd(self.random.randrange(2), [None, 2, -1]),
            "data_classification": self.odd(
                "SYNTHETIC", [None, "synthetic", "SYNTHETIC "]
            ),
        }

    def account(self, account_id: str | None) -> dict:
        return {
            "account_id": account_id,
            "customer_id": (
                self.customers[0]
                if account_id == self.accounts[0]
                else self.key(self.customers)
            ),
            "account_type": self.odd(
                self.random.choice(["Current", "Savings"]), EDGE_CASE_TEXT
            ),
            "open_date": self.odd("2020-01-01", EDGE_CASE_DATES),
            "status": self.odd("Active", EDGE_CASE_TEXT),
            "opening_balance": self.odd(0, EDGE_CASE_AMOUNTS, 0.3),
        }

    def loan(self, loan_id: str | None) -> dict:
        return {
            "loan_id": loan_id,
            "customer_id": self.odd(self.loans.get(loan_id), self.customers, 0.03),
            "outstanding_balance": self.odd(
                self.amount(-50, 9000), [None, 0, 500], 0.4
            ),
            "credit_limit": self.amount(0, 9000),
            "days_past_due": self.odd(
                self.random.choice([0, 0, 1, 29, 30, 59, 60, 89, 90]),
                [None, -5, 2**31 - 1],
            ),
            "missed_payments_12m": self.odd(
                self.random.randrange(6), [None, -(2**31)], 0.04
            ),
            "utilisation_ratio": self.odd(
                Decimal(self.random.randrange(12000)) / 10000,
                [None, "-0.0001", "0.1", 2, 3, 3, "99999.9999"],
                0.4,
            ),
        }

    def transactions(self) -> list[dict]:
        """Generate transactions with mostly consistent running balances, plus many duplicates of one transaction."""
        balances: dict[str | None, Decimal] = {}
        rows = []
        for i in range(1800):
            account = self.key(self.accounts)
            amount = self.amount(-500, 500)
            is_reversed = self.odd(0, [1, 1, None, 2])
            delta = (
                Decimal(str(amount)) if is_reversed == 0 and amount is not None else 0
            )
            balances[account] = (
                balances.get(account, Decimal(0))
                + delta
                + Decimal(self.odd("0", ["0.01", "0.02"]))
            )
            rows.append(
                {
                    "transaction_id": self.odd(f"T{i:05d}", EDGE_CASE_TEXT, 0.02),
                    "account_id": account,
                    "transaction_date": self.odd(
                        self.day().isoformat(), EDGE_CASE_DATE_STRINGS, 0.15
                    ),
                    "transaction_type": self.odd("Debit", EDGE_CASE_TEXT),
                    "category": self.odd(
                        self.random.choice(["Rent", "Food", "Travel"]),
                        EDGE_CASE_TEXT,
                        0.2,
                    ),
                    "amount": amount,
                    "balance_after": self.odd(balances[account], [None], 0.4),
                    "channel": self.odd(
                        self.random.choice(["App", "Card"]), EDGE_CASE_TEXT
                    ),
                    "is_reversed": is_reversed,
                }
            )
        return rows + [
            {**rows[7], "amount": self.random.randrange(3)} for _ in range(900)
        ]

    def balance(self) -> dict:
        return {
            "account_id": self.key(self.accounts[:80]),
            "snapshot_date": self.odd(
                self.random.choice(self.month_ends), EDGE_CASE_DATES, 0.15
            ),
            "closing_balance": self.odd(
                self.amount(-900, 900), [None, 0, "0.01", "0.02"], 0.5
            ),
        }

    def override(self, override_id: int) -> dict:
        boundary_times = ["2026-06-30T23:59:59.999999Z", "2026-07-01T00:00:00Z"]
        return {
            "override_id": override_id,
            "customer_id": self.key(self.customers),
            "decided_at": self.odd(
                datetime(2026, self.random.randint(5, 7), 1, 9, tzinfo=UTC),
                boundary_times,
                0.3,
            ),
            "override_band": self.odd(
                self.random.choice(["Low", "High", "Critical"]),
                [None, "low", "Severe"],
                0.2,
            ),
            "expires_on": self.random.choice([None, None, "2026-06-29", "2026-06-30"]),
            "approved_by": self.odd("approver", [*BLANKS, "\t"], 0.2),
        }

    def landing_lines(self) -> list[dict]:
        """Generate interleaved lines from several files, some clean and some with nonstandard headers."""
        headers = {
            "hot.csv": HEADER,
            "café 100%+1=.csv": HEADER,
            "clean.csv": HEADER,
            "only header.csv": "a,b",
        }
        headers |= {
            "wider.csv": f"{HEADER},",
            "broken.csv": 'a,"b',
            "quoted.csv": f'"{HEADER}'.replace(",", '",', 1),
        }
        lines = [
            {"file_name": "clean.csv", "line_text": self.line(f"N{n}", f"A{n}", 0)}
            for n in range(30)
        ]
        for _ in range(400):
            name = self.odd(
                "hot.csv",
                ["café 100%+1=.csv", "wider.csv", "broken.csv", "quoted.csv"],
                0.4,
            )
            transaction_id = self.random.choice(
                [
                    f"N{self.random.randrange(150)}",
                    f"T{self.random.randrange(3000):05d}",
                ]
            )
            line = self.line(transaction_id, self.key(self.accounts) or "", 0.05)
            text = self.odd(
                line,
                ["", HEADER, f"{line},", line[:20], "," * 8, f'{line},"{"x" * 20000}"'],
            )
            lines.append({"file_name": name, "line_text": text})
        self.random.shuffle(lines)
        return [
            {"file_name": name, "line_text": text} for name, text in headers.items()
        ] + lines

    def line(self, transaction_id: str, account_id: str, edge_case_rate: float) -> str:
        category = self.random.choice(["Rent", " Food ", "", '"Cafes, bars"'])
        amount = self.random.choice(["0", "12.5", "-300.25", '"-7"'])
        fields = [
            transaction_id,
            account_id,
            self.day(400).isoformat(),
            "Debit",
            category,
            amount,
            "1.00",
            "App",
            "0",
        ]
        return ",".join(
            self.odd(field, EDGE_CASE_CSV_FIELDS, edge_case_rate) for field in fields
        )
