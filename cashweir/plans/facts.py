"""The report model: each fact's base measures and the attributes it can be grouped and filtered by.

An attribute applies only to the facts related to its dimension::

    customer -> loan (which also has the risk band)
    customer -> loan snapshot <- date
    customer -> account -> posting (which also has category and channel) <- date
                account -> balance snapshot <- date
                account -> reconciliation

For example, a month filters cash-flow measures but not current exposure, and a band filters exposure but not the
customer count. Fact rows with no matching dimension row are included in totals and grouped under null.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    date_add,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from cashweir.functions.dates import months_before
from cashweir.functions.money import inflows, outflows, total
from cashweir.functions.scoring import in_arrears, is_high_risk
from cashweir.operators.skew import salted_lookup_join
from cashweir.operators.survivors import first_per_key
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.calendar import calendar
from cashweir.plans.cashflow import ROLLING_MONTHS
from cashweir.plans.profile import risk_profile, build_scored_book
from cashweir.plans.reconciliation import reconcile
from cashweir.plans.silver import Silver, filter_postings_by_period, drop_blank_ids
from cashweir.sources.schemas import BALANCE_SNAPSHOTS, LOAN_SNAPSHOTS, Extract
from cashweir.sources.tables import Tables

CUSTOMER_ATTRIBUTES = ("customer_id", "region", "segment", "vulnerability_flag")
ACCOUNT_ATTRIBUTES = (*CUSTOMER_ATTRIBUTES, "account_type", "account_status")
DATE_ATTRIBUTES = (
    "calendar_date",
    "calendar_year",
    "quarter_number",
    "month_number",
    "month_name",
    "year_month",
)
LOAN_ATTRIBUTES = (*CUSTOMER_ATTRIBUTES, "risk_band")
OWN_POSTING_ATTRIBUTES = ("category", "channel")
POSTING_ATTRIBUTES = (*ACCOUNT_ATTRIBUTES, *DATE_ATTRIBUTES, *OWN_POSTING_ATTRIBUTES)


class ReportModel(Tables):
    """Fact tables and dimension tables with unique keys. ``book`` is the risk profile, which may be unranked."""

    customers: DataFrame
    accounts: DataFrame
    calendar: DataFrame
    book: DataFrame
    profile: DataFrame
    transactions: DataFrame
    reconciliation: DataFrame
    balance_snapshots: DataFrame
    loan_snapshots: DataFrame


def build_report_model(
    spark: SparkSession, silver: Silver, period: Period = REPORTING_YEAR
) -> ReportModel:
    """Build the model directly from Silver. Facts are built lazily, only when a requested measure reads them."""
    return ReportModel(
        customers=lambda: silver.customers,
        accounts=lambda: silver.accounts,
        calendar=lambda: calendar(spark, period),
        book=lambda: build_scored_book(silver),
        profile=lambda: risk_profile(silver),
        transactions=lambda: silver.transactions,
        reconciliation=lambda: reconcile(silver, count_reversed=True),
        balance_snapshots=lambda: silver.balance_snapshots,
        loan_snapshots=lambda: silver.loan_snapshots,
    )


@dataclass(frozen=True)
class Selection:
    """A query's grouping attributes (``by``) and allowed values per filtered attribute (``where``).

    ``granted`` restricts the visible regions regardless of other filters; ``None`` means unrestricted access.
    """

    by: Sequence[str] = ()
    where: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    granted: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.attributes) - {*LOAN_ATTRIBUTES, *POSTING_ATTRIBUTES}:
            raise ValueError(f"no dimension has the attributes {sorted(unknown)}")
        if any(
            isinstance(values, str) or not isinstance(values, Collection)
            for values in self.where.values()
        ):
            raise ValueError("give each filter a list of values")

    @property
    def attributes(self) -> list[str]:
        """All attributes used for grouping or filtering."""
        return list(dict.fromkeys([*self.by, *self.where]))

    def within(self, attributes: Sequence[str]) -> "Selection":
        """Return a selection with only the grouping keys and filters on the given attributes."""
        filters = {
            name: values for name, values in self.where.items() if name in attributes
        }
        return Selection([name for name in self.by if name in attributes], filters)

    def limited_to(self, regions: Sequence[str] | None) -> "Selection":
        """Return this selection restricted to ``regions``, or unchanged if ``regions`` is ``None``."""
        if regions is None:
            return self
        allowed_regions = [
            region for region in self.where.get("region", regions) if region in regions
        ]
        return Selection(self.by, {**self.where, "region": allowed_regions})

    def per_customer(self) -> "Selection":
        """Return this selection with ``customer_id`` added to the grouping keys."""
        return Selection(list(dict.fromkeys(["customer_id", *self.by])), self.where)

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows that match all filters. A ``None`` filter value matches nulls."""
        for name, values in self.where.items():
            df = df.where(
                col(name).isin(list(values)) | (isnull(name) & (None in values))
            )
        return df


def _build_customer_fact(
    model: ReportModel, selection: Selection, _: Collection[str]
) -> DataFrame:
    return selection.filter(model.customers).withColumn("total_customers", lit(1))


def _build_borrower_fact(
    model: ReportModel, selection: Selection, wanted: Collection[str]
) -> DataFrame:
    """Pre-aggregate loans per customer so distinct customer counts can be computed as sums."""
    aggregations = {
        "total_exposure": total("outstanding_balance"),
        "exposure_30plus_dpd": total("outstanding_balance", in_arrears()),
        "top_5pct_exposure": total("outstanding_balance", col("top_5pct_flag") == 1),
        "score_total": total("risk_score"),
        "scored_loans": count("*"),
        "high_risk_customers": bool_or(is_high_risk()).cast("int"),
        "vulnerable_high_risk_customers": bool_or(
            is_high_risk() & (col("vulnerability_flag") == 1)
        ).cast("int"),
    }
    loans = selection.filter(
        model.profile if "top_5pct_exposure" in wanted else model.book
    )
    return loans.groupBy(*selection.per_customer().by).agg(
        *[aggregations[name].alias(name) for name in wanted]
    )


def _build_posting_fact(
    model: ReportModel, selection: Selection, _: Collection[str]
) -> DataFrame:
    date_selection = selection.within(DATE_ATTRIBUTES)
    account_selection = selection.within(ACCOUNT_ATTRIBUTES)
    posting_selection = selection.within(OWN_POSTING_ATTRIBUTES)
    postings = posting_selection.filter(model.transactions)
    # Filters that allow nulls also match postings outside the calendar, so they cannot bound the date range.
    if any(None not in values for values in date_selection.where.values()):
        postings = _filter_to_date_range(
            postings, date_selection.filter(model.calendar).select("calendar_date")
        )
    if date_selection.attributes:
        dates = model.calendar.select(
            col("calendar_date").alias("transaction_date"), *date_selection.attributes
        )
        postings = date_selection.filter(
            postings.join(broadcast(dates), "transaction_date", "left")
        )
    aggregations = [inflows().alias("inflows"), outflows().alias("outflows")]
    return _join_account_attributes(
        postings.groupBy(
            *_get_account_grouping_key(account_selection),
            *date_selection.by,
            *posting_selection.by,
        ).agg(*aggregations),
        model,
        account_selection,
    )


def _filter_to_date_range(postings: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter postings to the range spanned by ``dates``, using literal bounds to allow predicate pushdown."""
    min_date, max_date = dates.agg(
        F.min(dates.columns[0]), F.max(dates.columns[0])
    ).first()
    return (
        filter_postings_by_period(postings, Period(min_date, max_date))
        if min_date
        else postings.where(lit(False))
    )


def _build_rolling_cashflow_fact(
    model: ReportModel, selection: Selection, wanted: Collection[str]
) -> DataFrame:
    """Compute net cash flow over the three months ending on each group's last selected date.

    Date filters only determine where the window ends. A posting can fall in up to 92 groups' windows, so
    postings are pre-aggregated before the join to limit fan-out.
    """
    if "customers_improving" in wanted:
        selection = selection.per_customer()
    account_selection = selection.within(ACCOUNT_ATTRIBUTES)
    posting_selection = selection.within(OWN_POSTING_ATTRIBUTES)
    windows = _build_trailing_windows(model.calendar, selection.within(DATE_ATTRIBUTES))
    date_buckets = windows.select("transaction_date", "stretch").distinct()
    per_account = (
        _filter_to_date_range(
            posting_selection.filter(model.transactions),
            windows.select("transaction_date"),
        )
        .join(broadcast(date_buckets), "transaction_date")
        .groupBy(
            *_get_account_grouping_key(account_selection),
            *posting_selection.by,
            "stretch",
        )
        .agg(total("amount").alias("amount"))
    )
    net_cashflow = (
        _join_account_attributes(per_account, model, account_selection)
        .join(broadcast(windows.drop("transaction_date").distinct()), "stretch")
        .groupBy(*selection.by)
        .agg(total("amount").alias("rolling_3m_net_cashflow"))
    )
    if "customers_improving" in wanted:
        is_improving = (col("rolling_3m_net_cashflow") > 0) & isnotnull("customer_id")
        net_cashflow = net_cashflow.withColumn(
            "customers_improving", is_improving.cast("int")
        )
    return net_cashflow


def _build_trailing_windows(dates: DataFrame, date_selection: Selection) -> DataFrame:
    """Return the dates in each group's window. Dates in the same set of windows share a bucket key, ``stretch``."""
    window_ends = (
        date_selection.filter(dates)
        .groupBy(*date_selection.by)
        .agg(F.max("calendar_date").alias("last_day"))
    )
    date_sequence = sequence(
        date_add(months_before("last_day", ROLLING_MONTHS), 1), "last_day"
    )
    calendar_dates = dates.select(col("calendar_date").alias("transaction_date"))
    window_dates = window_ends.withColumn(
        "transaction_date", explode(date_sequence)
    ).join(calendar_dates, "transaction_date")
    by_date = Window.partitionBy("transaction_date")
    bucket_key = array(F.min("last_day").over(by_date), F.max("last_day").over(by_date))
    return window_dates.select(
        *date_selection.by, "transaction_date", bucket_key.alias("stretch")
    )


def _build_reconciliation_fact(
    model: ReportModel, selection: Selection, _: Collection[str]
) -> DataFrame:
    failure_flag = (
        (col("status") == "FAIL").cast("int").alias("reconciliation_failures")
    )
    return _join_account_attributes(
        model.reconciliation.select("account_id", failure_flag), model, selection
    )


def _build_balance_fact(
    model: ReportModel, selection: Selection, _: Collection[str]
) -> DataFrame:
    latest_snapshots = _get_latest_selected_snapshots(
        model.balance_snapshots, BALANCE_SNAPSHOTS, model, selection
    )
    measures = {"reported_accounts": lit(1), "total_balance": col("closing_balance")}
    return _join_account_attributes(
        latest_snapshots.withColumns(measures),
        model,
        selection.within(ACCOUNT_ATTRIBUTES),
    )


def _build_loan_snapshot_fact(
    model: ReportModel, selection: Selection, _: Collection[str]
) -> DataFrame:
    measures = {
        "reported_loans": lit(1),
        "reported_exposure": col("outstanding_balance"),
        "reported_exposure_30plus_dpd": when(in_arrears(), col("outstanding_balance")),
    }
    latest_snapshots = _get_latest_selected_snapshots(
        model.loan_snapshots, LOAN_SNAPSHOTS, model, selection
    ).withColumns(measures)
    customer_selection = selection.within(CUSTOMER_ATTRIBUTES)
    return (
        customer_selection.filter(
            _with_customer_attributes(latest_snapshots, model, "loan_id")
        )
        if customer_selection.attributes
        else latest_snapshots
    )


def _get_latest_selected_snapshots(
    snapshots: DataFrame, extract: Extract, model: ReportModel, selection: Selection
) -> DataFrame:
    """Return the latest snapshot per ID and date group, since balances are not additive over time."""
    date_selection = selection.within(DATE_ATTRIBUTES)
    dates = date_selection.filter(model.calendar).select(
        col("calendar_date").alias("snapshot_date"), *date_selection.by
    )
    selected_snapshots = drop_blank_ids(snapshots, extract).join(
        broadcast(dates), "snapshot_date"
    )
    return first_per_key(
        selected_snapshots,
        [extract.id, *date_selection.by],
        desc("snapshot_date"),
        desc("row_id"),
    )


def _with_customer_attributes(
    df: DataFrame, model: ReportModel, salt_column: str
) -> DataFrame:
    """Left-join customer attributes. For unmatched rows they are all null, including ``customer_id``."""
    customers = model.customers.select(
        col("customer_id").alias("owner"), *CUSTOMER_ATTRIBUTES
    )
    keyed_df = df.withColumnRenamed("customer_id", "owner")
    return salted_lookup_join(
        keyed_df, customers, "owner", spread_by=salt_column, how="left"
    )


def _get_account_grouping_key(account_selection: Selection) -> list[str]:
    """Return ``account_id`` as a grouping key only if the selection uses account or customer attributes."""
    return ["account_id"] if account_selection.attributes else []


def _join_account_attributes(
    per_account: DataFrame, model: ReportModel, account_selection: Selection
) -> DataFrame:
    """Join the selected account and customer attributes and apply their filters."""
    if not account_selection.attributes:
        return per_account
    accounts = model.accounts.select(
        "account_id", "account_type", "status", "customer_id"
    )
    enriched_accounts = _with_customer_attributes(
        accounts.withColumnRenamed("status", "account_status"), model, "account_id"
    )
    return account_selection.filter(
        per_account.join(
            enriched_accounts.select("account_id", *account_selection.attributes),
            "account_id",
            "left",
        )
    )


class Fact(NamedTuple):
    """A fact definition: its DataFrame builder, applicable attributes and base measures.

    The unsliced total of a ``public`` fact is bank-wide for every user.
    """

    rows: Callable[[ReportModel, Selection, Collection[str]], DataFrame]
    attributes: Sequence[str]
    counts: Sequence[str] = ()
    amounts: Sequence[str] = ()
    public: bool = False
    reads_postings: bool = True


FACTS = (
    Fact(
        _build_customer_fact,
        CUSTOMER_ATTRIBUTES,
        counts=["total_customers"],
        reads_postings=False,
    ),
    Fact(
        _build_borrower_fact,
        LOAN_ATTRIBUTES,
        counts=[
            "scored_loans",
            "high_risk_customers",
            "vulnerable_high_risk_customers",
        ],
        amounts=[
            "total_exposure",
            "exposure_30plus_dpd",
            "top_5pct_exposure",
            "score_total",
        ],
    ),
    Fact(_build_posting_fact, POSTING_ATTRIBUTES, amounts=["inflows", "outflows"]),
    Fact(
        _build_rolling_cashflow_fact,
        POSTING_ATTRIBUTES,
        counts=["customers_improving"],
        amounts=["rolling_3m_net_cashflow"],
    ),
    Fact(
        _build_reconciliation_fact,
        ACCOUNT_ATTRIBUTES,
        counts=["reconciliation_failures"],
        public=True,
    ),
    Fact(
        _build_balance_fact,
        (*ACCOUNT_ATTRIBUTES, *DATE_ATTRIBUTES),
        counts=["reported_accounts"],
        amounts=["total_balance"],
        reads_postings=False,
    ),
    Fact(
        _build_loan_snapshot_fact,
        (*CUSTOMER_ATTRIBUTES, *DATE_ATTRIBUTES),
        counts=["reported_loans"],
        amounts=["reported_exposure", "reported_exposure_30plus_dpd"],
        reads_postings=False,
    ),
)
