"""Daily cash flow per region, aggregated incrementally from the transaction stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, datediff

from cashweir.commands import command
from cashweir.functions.columns import sum_counts_where, alias_columns
from cashweir.functions.money import inflows, is_effective_posting, outflows, total
from cashweir.operators.skew import salted_lookup_join
from cashweir.plans.cashflow import join_accounts_to_customers
from cashweir.plans.quality import LATE_AFTER_DAYS
from cashweir.plans.silver import Silver, read_or_derive_silver
from cashweir.session import run_concurrently
from cashweir.sources.batches import BatchTable
from cashweir.sources.location import Location
from cashweir.sources.scratch import materialize
from cashweir.streaming.job import StreamJob
from cashweir.streaming.transactions import admit_first_arrivals, read_posting_stream

POSTING_COLUMNS = [
    "account_id",
    "transaction_date",
    "amount",
    "is_reversed",
    "load_date",
]
GRAIN = ["transaction_date", "region"]


class DailyCashflow(StreamJob):
    """Aggregates postings by day and region, and routes late arrivals to a separate table.

    Lateness is a posting's load date minus its transaction date. With a watermark, one far-future date would
    make all subsequent rows late. The totals are small, so each batch writes a full snapshot of them.
    """

    def __init__(
        self, folder: Location, silver: Silver, late_after_days: int = LATE_AFTER_DAYS
    ) -> None:
        super().__init__(folder)
        self.regions = materialize(
            join_accounts_to_customers(silver).select("account_id", "region")
        )
        self.account_count = self.regions.count()
        self.late_after_days = late_after_days
        self.seen = BatchTable(folder / "seen_transactions")
        self.late = BatchTable(folder / "late_transactions")
        self.totals = BatchTable(folder / "daily_cashflow")

    def source(self, inbox_dir: str) -> DataFrame:
        return read_posting_stream(self.folder.spark, inbox_dir, *POSTING_COLUMNS)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        new_transactions = admit_first_arrivals(
            self.seen, batch_df, batch, self.inbox_dir
        )
        postings = new_transactions.where(is_effective_posting()).dropna(
            subset=["transaction_date", "amount"]
        )
        is_late = datediff("load_date", "transaction_date") > self.late_after_days
        count_aggs = {
            "posting_count": count_if(~is_late),
            "late_count": count_if(is_late),
        }
        amount_aggs = {
            "inflows": inflows(~is_late),
            "outflows": outflows(~is_late),
            "late_amount": total("amount", is_late),
        }
        with_region = salted_lookup_join(
            postings,
            self.regions,
            "account_id",
            spread_by="transaction_id",
            how="left",
            table_rows=self.account_count,
        )
        totals = with_region.groupBy(*GRAIN).agg(
            *alias_columns({**count_aggs, **amount_aggs})
        )
        if self.totals.batches():
            merge_aggs = {
                **{name: sum_counts_where(name) for name in count_aggs},
                **{name: total(name) for name in amount_aggs},
            }
            totals = (
                totals.unionByName(self.totals.latest())
                .groupBy(*GRAIN)
                .agg(*alias_columns(merge_aggs))
            )
        run_concurrently(
            batch_df.sparkSession,
            totals=partial(self.totals.append, totals, batch),
            late=partial(self.late.append, postings.where(is_late), batch),
        )

    def result(self) -> DataFrame:
        return self.totals.latest().select(
            *GRAIN, "posting_count", "inflows", "outflows", "late_count", "late_amount"
        )


@command
def stream_daily_cashflow(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    output_dir: str,
    late_after_days: int = LATE_AFTER_DAYS,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update daily inflows and outflows per region. Customers and accounts are read once, at startup.

    Postings loaded more than ``late_after_days`` after their transaction date are counted separately and written
    to a side table, so that previously reported figures do not change.
    """
    job = DailyCashflow(
        Location(spark, output_dir),
        read_or_derive_silver(spark, data_dir),
        late_after_days,
    )
    return job.run(inbox_dir, follow=follow)
