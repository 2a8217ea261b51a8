"""Tests for report execution: physical plans for large tables and correctness under task retries."""

import re
from inspect import signature

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from cashweir.commands import discover_commands
from cashweir.crosscheck import SqlCatalog
from cashweir.plans.cashflow import customer_affordability
from cashweir.plans.history import exposure_trend
from cashweir.plans.portfolio import exposure_by_dpd
from cashweir.plans.profile import risk_profile
from cashweir.plans.reconciliation import find_balance_breaks
from cashweir.plans.silver import read_or_derive_silver
from tests.comparing import assert_matches_sql
from tests.frames import assert_native_plan, get_physical_plan

READ_ONLY_COMMANDS = {
    name: command
    for name, command in discover_commands().items()
    if {"data_dir", "output_dir"} & set(signature(command).parameters) == {"data_dir"}
}


@pytest.mark.parametrize("name", READ_ONLY_COMMANDS)
def test_report_plan_has_no_python_udfs_or_cartesian_joins(
    shuffling_spark, empty_bank, name
):
    assert_native_plan(READ_ONLY_COMMANDS[name](shuffling_spark, empty_bank))


def test_transactions_are_column_pruned_and_deduplicated_before_shuffle(
    shuffling_spark, sample_bank
):
    plan = get_physical_plan(customer_affordability(shuffling_spark, sample_bank))
    assert (
        "struct<row_id:bigint,transaction_id:string,account_id:string,amount:decimal(18,2)>"
        in plan
    )
    assert re.search(
        r"hashpartitioning\(transaction_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_period_filter_is_pushed_down_to_loan_history_scan(
    shuffling_spark, sample_bank
):
    shuffling_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    assert "GreaterThanOrEqual(snapshot_date,2025-07-01)" in get_physical_plan(
        exposure_trend(shuffling_spark, sample_bank)
    )


def test_report_without_scores_does_not_scan_transactions(spark, sample_bank):
    assert not any(
        "transactions" in file
        for file in exposure_by_dpd(spark, sample_bank).inputFiles()
    )


def test_results_are_unchanged_by_task_retries(spark, awkward_bank):
    @udf("boolean")
    def fail_on_first_attempt(row_id):
        if TaskContext.get().attemptNumber() == 0 and row_id % 7 == 0:
            raise ConnectionError("a made-up loss of this task")
        return True

    silver = read_or_derive_silver(spark, awkward_bank)
    flaky_silver = silver.replace(
        **{
            name: silver[name].where(fail_on_first_attempt("row_id"))
            for name in ("transactions", "loans")
        }
    )
    assert_matches_sql(
        risk_profile(flaky_silver), SqlCatalog()["customer_risk_profile"], awkward_bank
    )
    assert_matches_sql(
        find_balance_breaks(flaky_silver),
        SqlCatalog()["running_balance_breaks"],
        awkward_bank,
    )
