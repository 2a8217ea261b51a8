"""Alerts for loans that enter arrears, with corrections for late or restated snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, isnull, lag, lit, struct

from cashweir.commands import command
from cashweir.functions.columns import first_matching_label
from cashweir.functions.scoring import in_arrears
from cashweir.plans.silver import deduplicate
from cashweir.sources.batches import BatchTable, UpsertTable
from cashweir.sources.location import Location
from cashweir.sources.schemas import LOAN_SNAPSHOTS
from cashweir.streaming.job import StreamJob, read_extract_stream

KEY = list(LOAN_SNAPSHOTS.key)
LOAN_DETAILS = ["customer_id", "days_past_due", "outstanding_balance"]
ALERT_DETAILS = [*LOAN_DETAILS, "previous_date", "previous_days_past_due"]
WITHDRAWN_STATUS = "withdrawn"


def find_arrears_entries(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots at which a loan enters arrears. Expects one snapshot per loan and date."""
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_date")
    with_previous = snapshots.dropna(subset="days_past_due").select(
        *KEY,
        *LOAN_DETAILS,
        lag("snapshot_date").over(loan_window).alias("previous_date"),
        lag("days_past_due").over(loan_window).alias("previous_days_past_due"),
    )
    return with_previous.where(
        in_arrears() & (isnull("previous_date") | ~in_arrears("previous_days_past_due"))
    )


def diff_alerts(expected_alerts: DataFrame, active_alerts: DataFrame) -> DataFrame:
    """Compare expected and active alerts, and return those to raise, amend or withdraw."""
    joined = expected_alerts.select(*KEY, struct(*ALERT_DETAILS).alias("due")).join(
        active_alerts.select(*KEY, struct(*ALERT_DETAILS).alias("standing")),
        KEY,
        "full",
    )
    change_type = first_matching_label(
        {
            "raised": isnull("standing"),
            WITHDRAWN_STATUS: isnull("due"),
            "amended": col("due") != col("standing"),
        }
    )
    changes = joined.select(
        *KEY, coalesce("due", "standing").alias("alert"), change_type.alias("change")
    )
    return changes.dropna(subset="change").select(*KEY, "alert.*", "change")


class ArrearsAlerts(StreamJob):
    """Recomputes alerts for the loans in each micro-batch and writes only the changes.

    ``alert_feed`` is a change feed of ``raised``, ``amended`` and ``withdrawn`` alerts for downstream
    consumers. It is separate from the alerts table, whose periodic full snapshots repeat old rows.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.snapshots = UpsertTable(folder / "loan_states", KEY)
        self.alerts = UpsertTable(folder / "arrears_alerts", KEY)
        self.feed = BatchTable(folder / "alert_feed")

    def source(self, inbox_dir: str) -> DataFrame:
        return read_extract_stream(self.folder.spark, inbox_dir, LOAN_SNAPSHOTS)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        incoming = deduplicate(
            batch_df.dropna(subset="snapshot_date"), LOAN_SNAPSHOTS
        ).select(*KEY, *LOAN_DETAILS, "row_id")
        # In a backlog, a restatement may be read before the row that it replaces.
        is_newer = isnull("stored") | (col("row_id") > col("stored.row_id"))
        self.snapshots.upsert(
            self.snapshots.changes(incoming, {}).where(is_newer).drop("stored"), batch
        )
        affected_loans = self.snapshots.read([batch]).select("loan_id").distinct()
        expected_alerts = find_arrears_entries(
            self.snapshots.current(among=affected_loans).drop("row_id")
        )
        active_alerts = (
            self._standing(among=affected_loans)
            if self.alerts.batches()
            else expected_alerts.where(lit(False))
        )
        self.alerts.upsert(
            self.feed.append(diff_alerts(expected_alerts, active_alerts), batch), batch
        )

    def result(self) -> DataFrame:
        return self._standing()

    def _standing(self, among: DataFrame | None = None) -> DataFrame:
        return (
            self.alerts.current(among)
            .where(col("change") != WITHDRAWN_STATUS)
            .drop("change")
        )


@command
def stream_arrears_alerts(
    spark: SparkSession, inbox_dir: str, output_dir: str, follow: bool = False
) -> DataFrame:
    """Raise an alert when a loan reaches 30 days past due, and return the active alerts.

    A loan that recovers can trigger a new alert. Late and restated snapshots amend or withdraw earlier alerts.
    """
    return ArrearsAlerts(Location(spark, output_dir)).run(inbox_dir, follow=follow)
