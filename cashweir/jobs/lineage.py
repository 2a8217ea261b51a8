"""Row-level lineage for customer risk profiles, so that any score can be traced and reproduced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cashweir.commands import command
from cashweir.operators.skew import salted_lookup_join
from cashweir.operators.stacking import union_with_label
from cashweir.plans.profile import risk_profile
from cashweir.plans.silver import Silver, clean, deduplicate, with_materialised_postings
from cashweir.sources.schemas import ACCOUNTS, CUSTOMERS, LOANS, TRANSACTIONS
from cashweir.sources.scratch import resolve_output_dir
from cashweir.sources.tables import create, read_raw


def lineage(profile: DataFrame, silver: Silver) -> DataFrame:
    """Return one row per raw record used to build a profile. All Silver tables must include ``load_date``."""
    customer_ids = profile.select("customer_id").distinct()
    accounts = salted_lookup_join(
        silver.accounts, customer_ids, "customer_id", spread_by="account_id"
    )
    account_owners = accounts.select("account_id", "customer_id").hint("rebalance")
    sources = [
        (LOANS, silver.loans.join(profile, "loan_id", "left_semi")),
        (CUSTOMERS, silver.customers.join(customer_ids, "customer_id", "left_semi")),
        (ACCOUNTS, accounts),
        (
            TRANSACTIONS,
            salted_lookup_join(
                silver.transactions,
                account_owners,
                "account_id",
                spread_by="transaction_id",
            ),
        ),
    ]
    lineage_by_source = {
        extract.name: df.select(
            "row_id", "load_date", col(extract.id).alias("source_id"), "customer_id"
        )
        for extract, df in sources
    }
    return union_with_label("source_table", lineage_by_source)


@command
def risk_profile_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the risk profile and its lineage: the source rows and load dates for each customer.

    Returns one row per raw loan, customer, account or transaction row. A customer's rows are enough to reproduce
    their scores. Profile and lineage are published as one version of ``traced_profile``, so they stay consistent.
    """
    raw = read_raw(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir) / "traced_profile"
    silver = with_materialised_postings(
        clean(raw), "transaction_id", "row_id", "load_date"
    )
    silver = silver.replace(customers=deduplicate(raw[CUSTOMERS.name], CUSTOMERS))
    with folder.new_version() as version_dir:
        profile = create(risk_profile(silver), version_dir / "customer_risk_profile")
        schema = create(lineage(profile, silver), version_dir / "lineage").schema
    return spark.read.schema(schema).parquet((folder / "lineage").path)
