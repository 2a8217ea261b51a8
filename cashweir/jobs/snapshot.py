"""Snapshot the cleaned Silver tables for reuse across reports.

When run on raw tables, every report first deduplicates the transactions, which is its largest shuffle. A snapshot
does that once: pass its directory as ``data_dir`` to the cash-flow, risk and model reports.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cashweir.commands import command
from cashweir.operators.stacking import compute_control_totals, union_with_label
from cashweir.plans.silver import (
    SNAPSHOT_FOLDER,
    clean_for_storing,
    read_or_derive_silver,
    store_silver,
)
from cashweir.session import run_concurrently
from cashweir.sources.location import Location
from cashweir.sources.schemas import SIDE_TABLES, TRANSACTIONS
from cashweir.sources.scratch import resolve_output_dir
from cashweir.sources.tables import read_raw, store_all

# Control total column for each Silver table.
CONTROL_TOTAL_COLUMNS = {
    "customers": "annual_income",
    "accounts": "opening_balance",
    "loans": "outstanding_balance",
    "transactions": "amount",
    "balance_snapshots": "closing_balance",
    "loan_snapshots": "outstanding_balance",
}


@command
def silver_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned tables to a directory that reports can read, and return their control totals."""
    raw = read_raw(spark, data_dir)
    output = resolve_output_dir(spark, output_dir)
    if (output / TRANSACTIONS.parquet_name).exists():
        raise ValueError(
            f"{output.path} holds raw tables, whose later loads a snapshot would hide"
        )
    input_names = Location(spark, data_dir).children()
    side_tables = {
        table.parquet_name: raw[table.name]
        for table in SIDE_TABLES
        if table.parquet_name in input_names
    }
    with (output / SNAPSHOT_FOLDER).new_version() as version_dir:
        run_concurrently(
            spark,
            silver=partial(
                store_silver, clean_for_storing(raw), CONTROL_TOTAL_COLUMNS, version_dir
            ),
            side_tables=partial(store_all, output, **side_tables),
        )
    stored = read_or_derive_silver(spark, output.path)
    return union_with_label(
        "table_name",
        {
            name: compute_control_totals(stored[name], column)
            for name, column in CONTROL_TOTAL_COLUMNS.items()
        },
    )
