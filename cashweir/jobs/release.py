"""Release the reporting tables with write-audit-publish: stage, validate, and publish only if the gates pass."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col, count, lit

from cashweir.commands import command
from cashweir.errors import report_check_failures
from cashweir.functions.columns import sum_counts_where, pass_or_fail
from cashweir.jobs.gold_views import (
    VIEWS,
    create_views,
    write_view_inputs,
    latest_scores_from_silver,
)
from cashweir.jobs.star_load import STAR_FOLDER, load_star
from cashweir.operators.integrity import duplicated_ids
from cashweir.operators.stacking import compute_control_totals, union_with_label
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.executive import (
    CUSTOMER_SCORE_COLUMNS,
    compute_band_ranges,
    build_review_list,
)
from cashweir.plans.quality import find_orphan_accounts
from cashweir.plans.reconciliation import filter_failures, reconcile
from cashweir.plans.silver import Silver, read_or_derive_silver
from cashweir.session import run_concurrently
from cashweir.sources.location import STAGING_FOLDER, Location
from cashweir.sources.schemas import RISK_BANDS
from cashweir.sources.scratch import materialize, resolve_output_dir
from cashweir.sources.tables import read_raw, read_table, store, store_all

# Control total column for each star schema check. The first three are release gates and must return no rows.
STAR_CHECKS = {
    "duplicate_transaction_ids": None,
    "orphan_accounts": None,
    "failed_reconciliations": "difference",
    "band_distribution": "customers",
    "top_50_risk": "outstanding_balance",
}
STAR_GATES = list(STAR_CHECKS)[:3]


def evaluate_release_gates(
    staged: Silver, customer_scores: DataFrame, risk_bands: DataFrame
) -> DataFrame:
    """Return the failure count and status of each of the four gates, and whether all of them passed."""
    score_counts = customer_scores.groupBy("risk_band", "risk_score").count()
    band_bounds = risk_bands.select(
        col("risk_band").alias("band"), "minimum_score", "maximum_score"
    )
    within_band = (col("risk_band") == col("band")) & col("risk_score").between(
        col("minimum_score"), col("maximum_score")
    )
    failure_counts = {
        "duplicate_transaction_ids": duplicated_ids(
            staged.transactions, "transaction_id"
        ).agg(count("*")),
        "orphan_accounts": find_orphan_accounts(staged).agg(count("*")),
        "failed_reconciliations": filter_failures(reconcile(staged)).agg(count("*")),
        "scores_outside_band": score_counts.join(
            band_bounds, within_band, "left_anti"
        ).agg(sum_counts_where("count")),
    }
    passed = col("failures") == 0
    return union_with_label(
        "check_name", {name: df.toDF("failures") for name, df in failure_counts.items()}
    ).withColumns(
        {
            "status": pass_or_fail(passed),
            "released": bool_and(passed).over(Window.partitionBy()),
        }
    )


def current_release(folder: Location) -> Location | None:
    """Return the directory of the latest release, or None if there are no releases."""
    release_numbers = _list_release_numbers(folder)
    return folder / "releases" / str(max(release_numbers)) if release_numbers else None


def _list_release_numbers(folder: Location) -> list[int]:
    return [int(name) for name in (folder / "releases").children() if name.isdecimal()]


def _promote_candidate(candidate_dir: Location, folder: Location) -> None:
    candidate_dir.move_to(
        folder / "releases" / str(max(_list_release_numbers(folder), default=0) + 1)
    )


@command
def deployment_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_YEAR,
    fail_on_checks: bool = False,
) -> DataFrame:
    """Stage the reporting tables and run the release gates on them.

    If all gates pass, a single rename promotes the staged tables to ``releases/<next number>``. Otherwise they stay
    under ``_staging`` for inspection, and readers continue to see the previous release.
    """
    output = resolve_output_dir(spark, output_dir)
    staging_dir = output / STAGING_FOLDER / uuid.uuid4().hex
    staged = write_view_inputs(
        read_or_derive_silver(spark, data_dir), staging_dir, period
    )
    customer_scores = materialize(latest_scores_from_silver(staged))
    results = store_all(
        output,
        deployment_checks=evaluate_release_gates(
            staged, customer_scores, read_table(spark, data_dir, RISK_BANDS)
        ),
        band_distribution=compute_band_ranges(customer_scores),
        top_50_risk=build_review_list(customer_scores),
    )["deployment_checks"]
    failure_counts = dict(results.select("check_name", "failures").collect())
    if not any(failure_counts.values()):
        _promote_candidate(staging_dir, output)
    report_check_failures(failure_counts, insist=fail_on_checks)
    return results


@command
def star_reporting_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_YEAR,
    fail_on_checks: bool = False,
) -> DataFrame:
    """Load a star schema, run the four views and five checks on it, and release it as a unit if the gates pass.

    Views and checks read the stored star schema, so rejected customers appear in no view. Each check's rows are
    written to ``checks``. If there are no duplicate transaction ids, orphan accounts or reconciliation failures, a
    single rename promotes the star schema to ``releases/<next number>``. Otherwise it stays in ``candidate``, and the
    views revert to the previous release. Returns the row count and control total of each view and check.
    """
    output = resolve_output_dir(spark, output_dir)
    load_star(read_raw(spark, data_dir), output / "candidate", period=period)
    candidate_dir = output / "candidate" / STAR_FOLDER
    stored = create_views(candidate_dir, period)

    views = {name: spark.table(name) for name in VIEWS}
    reused_views = ("customer_risk_ranking", "balance_reconciliation")
    views |= run_concurrently(
        spark, **{name: partial(materialize, views[name]) for name in reused_views}
    )
    customer_scores = views["customer_risk_ranking"].select(*CUSTOMER_SCORE_COLUMNS)
    result_tables = views | store_all(
        output / "checks",
        duplicate_transaction_ids=duplicated_ids(stored.transactions, "transaction_id"),
        orphan_accounts=find_orphan_accounts(stored),
        failed_reconciliations=filter_failures(views["balance_reconciliation"]),
        band_distribution=compute_band_ranges(customer_scores),
        top_50_risk=build_review_list(customer_scores),
    )
    failure_counts = {gate: result_tables[gate].count() for gate in STAR_GATES}
    passed = not any(failure_counts.values())
    totals = {
        name: compute_control_totals(result_tables[name], column or lit(0))
        for name, column in (VIEWS | STAR_CHECKS).items()
    }
    results = store(
        union_with_label("result_name", totals).withColumn("released", lit(passed)),
        output / "release_results",
    )

    if passed:
        _promote_candidate(candidate_dir, output)
    if release_dir := current_release(output):
        create_views(release_dir, period)
    report_check_failures(failure_counts, insist=fail_on_checks)
    return results
