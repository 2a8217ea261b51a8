"""Resumable refresh of the Bronze, Silver and Gold layers from a single entry point.

Every run publishes a new, complete version of each table as ``<stage>/<table>/batch=<version>``. The run
log is derived from the metadata published with those versions, so it is always consistent with the tables.
"""

import contextlib
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cashweir.commands import command
from cashweir.operators.stacking import union_with_label
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.cashflow import repartition_postings_by_account, monthly_cashflow
from cashweir.plans.profile import risk_profile
from cashweir.plans.reconciliation import reconcile
from cashweir.plans.silver import TRANSACTION_COLUMNS, clean_for_storing
from cashweir.session import run_concurrently
from cashweir.sources.batches import COMPACT_CODEC, BatchTable
from cashweir.sources.location import Location
from cashweir.sources.schemas import CORE_EXTRACTS
from cashweir.sources.scratch import resolve_output_dir
from cashweir.sources.tables import Tables, read_raw

STAGES = {
    "bronze": [extract.name for extract in CORE_EXTRACTS],
    "silver": ["clean_customers", "clean_transactions", "balance_reconciliation"],
    "gold": ["customer_monthly_cashflow", "customer_risk_profile"],
}
STAGE_OF = {name: stage for stage, names in STAGES.items() for name in names}

PlanBuilder = Callable[[], DataFrame]

# Called with a table's name and staged rows before they are published. Raise to abort the attempt.
AuditHook = Callable[[str, DataFrame], None]


class Lakehouse:
    """Versioned Bronze, Silver and Gold tables stored under one directory."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def table(self, name: str) -> BatchTable:
        """Return the versioned table. Use ``latest()`` to read its current version."""
        return BatchTable(self.folder / STAGE_OF[name] / name, codec=COMPACT_CODEC)

    def refresh(
        self,
        raw: Tables,
        run_id: str,
        period: Period = REPORTING_YEAR,
        audit: AuditHook | None = None,
    ) -> None:
        """Start or resume a run. Tables published by an earlier attempt are reused instead of rebuilt."""
        publish = partial(self._publish, run_id, self._begin_attempt(run_id), audit)

        def publish_all(**builders: PlanBuilder) -> Tables:
            tasks = {
                name: partial(publish, name, build_plan)
                for name, build_plan in builders.items()
            }
            return Tables(**run_concurrently(self.folder.spark, **tasks))

        bronze = publish_all(
            **{name: lambda name=name: raw[name] for name in STAGES["bronze"]}
        )
        cleaned = clean_for_storing(bronze)
        published = publish_all(
            clean_customers=lambda: cleaned.customers,
            clean_transactions=lambda: cleaned.transactions.select(
                *TRANSACTION_COLUMNS
            ),
        )
        silver = cleaned.replace(
            customers=published.clean_customers,
            transactions=published.clean_transactions,
        )
        publish_all(balance_reconciliation=lambda: reconcile(silver))
        publish_all(
            customer_monthly_cashflow=lambda: monthly_cashflow(
                repartition_postings_by_account(silver), period
            ),
            customer_risk_profile=lambda: risk_profile(silver),
        )

    def run_log(self, run_id: str) -> DataFrame:
        """Return the stage, row count, attempt number and publish count of each table published by a run."""
        entries = {
            name: self.table(name)
            .read([max(publications)])
            .agg(
                lit(stage).alias("stage"),
                count("*").alias("row_count"),
                lit(max(publications.values())).alias("attempt"),
                lit(len(publications)).alias("times_published"),
            )
            for name, stage in STAGE_OF.items()
            if (publications := self._publications(name, run_id))
        }
        if not entries:
            raise FileNotFoundError(
                f"run {run_id!r} has published nothing to {self.folder.path}"
            )
        return union_with_label("table_name", entries)

    def _publish(
        self,
        run_id: str,
        attempt: int,
        audit: AuditHook | None,
        name: str,
        build_plan: PlanBuilder,
    ) -> DataFrame:
        """Return the run's version of a table, building and publishing it if no earlier attempt has."""
        table = self.table(name)
        if publications := self._publications(name, run_id):
            return table.read(list(publications))
        staged = table.stage(build_plan())
        if audit:
            audit(name, staged.rows)
        return table.publish(
            staged, run_id=run_id, attempt=attempt, published_at=datetime.now(UTC)
        )

    def _publications(self, name: str, run_id: str) -> dict[int, int]:
        """Map each table version published by a run to its attempt number. Versions predating the run are not read."""
        table = self.table(name)
        first_attempt = self._attempts(run_id) / "1.json"
        base_version = (
            first_attempt.read_json().get("earlier_versions", {}).get(name, -1)
            if first_attempt.exists()
            else -1
        )
        metadata = {
            version: table.notes(version)
            for version in table.batches()
            if version > base_version
        }
        return {
            version: entry["attempt"]
            for version, entry in metadata.items()
            if entry["run_id"] == run_id
        }

    def _begin_attempt(self, run_id: str) -> int:
        attempt = len(self._attempts(run_id).children()) + 1
        latest_versions = {
            name: max(self.table(name).batches(), default=-1) for name in STAGE_OF
        }
        metadata = {
            "started_at": datetime.now(UTC),
            "earlier_versions": latest_versions,
        }
        (self._attempts(run_id) / f"{attempt}.json").write_json(metadata)
        return attempt

    def _attempts(self, run_id: str) -> Location:
        return self.folder / "attempts" / f"run={quote(run_id, safe='')}"


@command
def lakehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_id: str,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Refresh Bronze, Silver and Gold. Rerun with the same run id to resume an interrupted run."""
    lakehouse = Lakehouse(Location(spark, output_dir))
    lakehouse.refresh(read_raw(spark, data_dir), run_id, period)
    return lakehouse.run_log(run_id)


class _SimulatedFailure(Exception):
    """Raised to interrupt a refresh during a recovery drill."""


@command
def lakehouse_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "recovery-drill",
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Run a recovery drill: fail a refresh between staging and publishing Gold, resume it, and return the run log."""

    def fail_on_gold(name: str, _: DataFrame) -> None:
        if STAGE_OF[name] == "gold":
            raise _SimulatedFailure(name)

    output = resolve_output_dir(spark, output_dir)
    with contextlib.suppress(_SimulatedFailure):
        Lakehouse(output).refresh(
            read_raw(spark, data_dir), run_id, period, audit=fail_on_gold
        )
    return lakehouse_refresh(spark, data_dir, output.path, run_id, period)
