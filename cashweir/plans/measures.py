"""The 17 report measures and five snapshot measures, evaluated with arbitrary groupings and filters.

Every measure is a sum, or a formula over sums, so it can be computed once at a fine grain and rolled up.
Each sum belongs to one fact table; :mod:`cashweir.plans.facts` defines which attributes can group or filter it.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cashweir.commands import command
from cashweir.functions.columns import sum_counts_where, alias_columns
from cashweir.functions.dates import year_month
from cashweir.functions.money import amount_or_zero, ratio, total
from cashweir.operators.joins import null_safe_join
from cashweir.operators.slicers import aggregate_grouping_sets
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.cashflow import join_accounts_to_customers, aggregate_account_months
from cashweir.plans.facts import (
    FACTS,
    OWN_POSTING_ATTRIBUTES,
    Fact,
    ReportModel,
    Selection,
    build_report_model,
)
from cashweir.plans.grants import get_granted_regions
from cashweir.plans.silver import (
    Silver,
    read_or_derive_silver,
    with_materialised_postings,
)
from cashweir.sources.schemas import REGION_ACCESS
from cashweir.sources.tables import read_table

RISK_MEASURES = (
    "total_customers",
    "total_exposure",
    "high_risk_customers",
    "high_risk_rate",
    "exposure_30plus_dpd",
    "exposure_30plus_dpd_pct",
    "average_risk_score",
    "top_5pct_exposure",
    "vulnerable_high_risk_customers",
)
CASHFLOW_MEASURES = (
    "net_cashflow",
    "inflows",
    "outflows",
    "savings_rate",
    "rolling_3m_net_cashflow",
    "customers_improving",
)
MEASURES = (
    *RISK_MEASURES,
    *CASHFLOW_MEASURES,
    "reconciliation_failures",
    "model_status",
)

# Evaluated as of the latest snapshot within the selected dates.
SNAPSHOT_MEASURES = (
    "reported_accounts",
    "total_balance",
    "reported_loans",
    "reported_exposure",
    "reported_exposure_30plus_dpd",
)

# Derived measures, each mapped to its formula and the base measures it takes as arguments.
FORMULAS: dict[str, tuple[Callable[..., Column], tuple[str, ...]]] = {
    "high_risk_rate": (ratio, ("high_risk_customers", "total_customers")),
    "exposure_30plus_dpd_pct": (ratio, ("exposure_30plus_dpd", "total_exposure")),
    "average_risk_score": (ratio, ("score_total", "scored_loans")),
    "net_cashflow": (
        lambda inflows, outflows: amount_or_zero(inflows - outflows),
        ("inflows", "outflows"),
    ),
    "savings_rate": (
        lambda inflows, outflows: ratio(inflows - outflows, inflows),
        ("inflows", "outflows"),
    ),
    "model_status": (
        lambda failures: when(failures == 0, "PASS").otherwise("REVIEW"),
        ("reconciliation_failures",),
    ),
}

COUNT_MEASURES = {name for fact in FACTS for name in fact.counts}


def get_base_aggregates(measures: Sequence[str]) -> dict[str, Column]:
    """Return the aggregate expressions that roll up the base measures of ``measures`` to a coarser grain."""
    names = [
        name
        for measure in measures
        for name in (FORMULAS[measure][1] if measure in FORMULAS else [measure])
    ]
    return {
        name: sum_counts_where(name) if name in COUNT_MEASURES else total(name)
        for name in names
    }


def build_measure_columns(measures: Sequence[str]) -> list[Column]:
    """Build a column expression for each measure from the aggregated base measure columns."""
    formulas = {
        name: formula(*map(col, inputs)) for name, (formula, inputs) in FORMULAS.items()
    }
    return [formulas.get(measure, col(measure)).alias(measure) for measure in measures]


def get_required_facts(
    measures: Sequence[str], selection: Selection
) -> list[tuple[Fact, list[str]]]:
    """Return the facts to read, each with its base measures.

    If none has every ``selection.by`` attribute, an extra fact is added to supply the groups.
    """
    if not measures or set(measures) - {*MEASURES, *SNAPSHOT_MEASURES}:
        raise ValueError(
            f"choose measures from {MEASURES + SNAPSHOT_MEASURES}, not {list(measures)}"
        )
    covering_facts = [
        fact for fact in FACTS if set(selection.by) <= set(fact.attributes)
    ]
    if not covering_facts:
        raise ValueError(
            f"no fact has all of {list(selection.by)}, and facts are never linked"
        )
    base_aggs = get_base_aggregates(measures)
    required = [
        (fact, [name for name in (*fact.counts, *fact.amounts) if name in base_aggs])
        for fact in FACTS
    ]
    required = [(fact, names) for fact, names in required if names]
    if not any(fact in covering_facts for fact, _ in required):
        required.append(
            (
                covering_facts[0],
                [*covering_facts[0].counts, *covering_facts[0].amounts][:1],
            )
        )
    return required


def aggregate_base_measures(
    model: ReportModel, measures: Sequence[str], selection: Selection
) -> DataFrame:
    """Aggregate the base measures for each combination of ``selection.by`` that occurs in their facts."""
    base_aggs = get_base_aggregates(measures)
    fact_totals = []
    for fact, names in get_required_facts(measures, selection):
        fact_selection = selection.within(fact.attributes)
        if fact_selection.attributes or not fact.public:
            fact_selection = fact_selection.limited_to(selection.granted)
        grouped = fact.rows(model, fact_selection, names).groupBy(*fact_selection.by)
        fact_totals.append(
            (fact_selection.by, grouped.agg(*alias_columns(get_base_aggregates(names))))
        )
    # Join from the finest grain. A coarser fact's values repeat across the grouping attributes it lacks.
    (finest_keys, joined), *coarser_totals = sorted(
        fact_totals, key=lambda entry: -len(entry[0])
    )
    for keys, totals in coarser_totals:
        if keys:
            joined = null_safe_join(joined, totals, keys, "full")
        else:
            joined = joined.withColumn(
                "_all", totals.select(struct("*")).scalar()
            ).select(*joined.columns, "_all.*")
    return joined.withColumns(
        {
            name: (
                coalesce(name, lit(0))
                if name in COUNT_MEASURES
                else amount_or_zero(name)
            )
            for name in base_aggs
        }
    )


def evaluate_measures(
    model: ReportModel,
    measures: Sequence[str] = MEASURES,
    selection: Selection | None = None,
) -> DataFrame:
    """Evaluate the measures for a selection, or return a single grand total row if none is given."""
    selection = selection or Selection()
    return aggregate_base_measures(model, measures, selection).select(
        *selection.by, *build_measure_columns(measures)
    )


def build_risk_cube(
    model: ReportModel, measures: Sequence[str] = RISK_MEASURES
) -> DataFrame:
    """Compute customer and credit-risk measures for every combination of the region and segment slicers."""
    slicers = {"by_region": "region", "by_segment": "segment"}
    base_totals = aggregate_base_measures(
        model, measures, Selection(list(slicers.values()))
    )
    cube = aggregate_grouping_sets(base_totals, slicers, get_base_aggregates(measures))
    return cube.select(*slicers, *slicers.values(), *build_measure_columns(measures))


def build_cashflow_cube(silver: Silver, period: Period = REPORTING_YEAR) -> DataFrame:
    """Aggregate known customers' cash flow in the period for every combination of month, region and segment."""
    measures = ["inflows", "outflows", "net_cashflow", "savings_rate"]
    slicers = {"by_month": "year_month", "by_region": "region", "by_segment": "segment"}
    base_totals = (
        aggregate_account_months(silver.transactions, period)
        .join(join_accounts_to_customers(silver), "account_id")
        .groupBy("month", "region", "segment")
        .agg(*alias_columns(get_base_aggregates(measures)))
        .withColumn("year_month", year_month("month"))
    )
    cube = aggregate_grouping_sets(base_totals, slicers, get_base_aggregates(measures))
    return cube.select(*slicers, *slicers.values(), *build_measure_columns(measures))


@command
def measure_on_demand(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = ("region", "year_month"),
    where: Mapping[str, Sequence[Any]] | None = None,
    period: Period = REPORTING_YEAR,
    user: str | None = None,
) -> DataFrame:
    """Evaluate measures with custom groupings and filters, for the whole bank or with one user's access.

    ``by`` and ``where`` take attributes of the customer (customer_id, region, segment, vulnerability_flag), the
    account (account_type, account_status), the date (calendar_date, calendar_year, quarter_number,
    month_number, month_name, year_month), the posting (category, channel) and risk_band. ``where`` maps an
    attribute to its allowed values. A measure repeats across grouping attributes that do not apply to its fact.

    Besides the 17 default measures there are reported_accounts, total_balance, reported_loans,
    reported_exposure and reported_exposure_30plus_dpd, evaluated as of the latest snapshot in the selected dates.
    A ``user`` sees only the customers in their granted regions, plus the bank-wide reconciliation failure count.
    """
    granted_regions = (
        None
        if user is None
        else get_granted_regions(read_table(spark, data_dir, REGION_ACCESS), user)
    )
    selection = Selection(by, where or {}, granted_regions)
    silver = read_or_derive_silver(spark, data_dir)
    if (
        sum(fact.reads_postings for fact, _ in get_required_facts(measures, selection))
        > 1
    ):
        silver = with_materialised_postings(
            silver,
            "transaction_date",
            *selection.within(OWN_POSTING_ATTRIBUTES).attributes,
        )
    return evaluate_measures(
        build_report_model(spark, silver, period), measures, selection
    )


@command
def risk_measures_by_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine customer and credit-risk measures for every combination of region and segment.

    ``by_region`` and ``by_segment`` distinguish subtotal rows from groups whose value is null.
    """
    return build_risk_cube(
        build_report_model(spark, read_or_derive_silver(spark, data_dir))
    )


@command
def cashflow_measures_by_slicer(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute inflows, outflows, net cash flow and savings rate for every combination of month, region and segment.

    The ``by_`` flags distinguish subtotal rows from groups whose value is null. Reversed postings are included.
    """
    return build_cashflow_cube(read_or_derive_silver(spark, data_dir), period)
