"""Suggest categories for unclassified transactions.

The model is a back-off table: it predicts the most frequent category for a transaction's features, falling back to
shorter feature prefixes when there are too few examples. Training only aggregates counts, so it takes one pass,
is deterministic, and supports any number of categories and channels.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    count,
    dayofmonth,
    explode,
    floor,
    lit,
    log2,
    map_from_arrays,
    max_by,
    min_by,
    signum,
    size,
    struct,
    when,
)

from cashweir.commands import command
from cashweir.functions.text import UNCLASSIFIED
from cashweir.operators.skew import salted_lookup_join
from cashweir.period import REPORTING_YEAR
from cashweir.plans.silver import read_or_derive_silver
from cashweir.sources.location import write_run_metrics
from cashweir.sources.scratch import materialize, resolve_output_dir
from cashweir.sources.tables import store

# Maps each allowed feature prefix length to the minimum number of training examples for a rule of that length.
MIN_EXAMPLES_BY_PREFIX_LENGTH = {0: 1, 2: 1, 3: 40, 4: 40}
HOLDOUT_START = REPORTING_YEAR.months[-1]


def description() -> Column:
    """Return a transaction's features, most informative first: channel, sign, week of month, log2 amount bucket."""
    week = ceil(dayofmonth("transaction_date") / 7)
    magnitude = floor(log2(F.abs("amount")))
    return array(
        "channel",
        *[col.cast("int").cast("string") for col in (signum("amount"), week, magnitude)]
    )


def _explode_description_prefixes() -> Column:
    return explode(
        array(
            *[
                F.slice("description", 1, length)
                for length in MIN_EXAMPLES_BY_PREFIX_LENGTH
            ]
        )
    ).alias("traits")


def learn_rules(examples: DataFrame) -> DataFrame:
    """Return the most frequent category for each feature prefix (``traits``) with enough examples.

    Ties go to the category that sorts first by code point.
    """
    min_examples = map_from_arrays(
        lit(list(MIN_EXAMPLES_BY_PREFIX_LENGTH)),
        lit(list(MIN_EXAMPLES_BY_PREFIX_LENGTH.values())),
    )
    return (
        examples.groupBy(description().alias("description"), "category")
        .count()
        .select(_explode_description_prefixes(), "category", "count")
        .groupBy("traits", "category")
        .agg(F.sum("count").alias("count"))
        .groupBy("traits")
        .agg(
            min_by("category", struct(-F.col("count"), "category")).alias(
                "suggested_category"
            ),
            F.sum("count").alias("examples"),
        )
        .where(F.col("examples") >= min_examples[size("traits")])
    )


def suggest_categories(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suggested_category`` from the most specific matching rule, resolved once per distinct feature array."""
    with_features = transactions.withColumn("description", description())
    category_lookup = (
        with_features.select("description")
        .distinct()
        .select("description", _explode_description_prefixes())
        .join(rules, "traits")
        .groupBy("description")
        .agg(max_by("suggested_category", size("traits")).alias("suggested_category"))
    )
    return salted_lookup_join(
        with_features,
        category_lookup,
        "description",
        spread_by="transaction_id",
        how="left",
    ).drop("description")


@command
def category_suggestion_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = HOLDOUT_START,
) -> DataFrame:
    """Train on earlier transactions and save category suggestions for the rest, separately from the cleaned data.

    Categorised transactions not used for training form the holdout set, on which accuracy is reported.
    """
    output_root = resolve_output_dir(spark, output_dir)
    row_role = (
        when(F.col("category") == UNCLASSIFIED, "repair")
        .when(F.col("transaction_date") < holdout_from, "training")
        .otherwise("holdout")
    )
    transactions = materialize(
        read_or_derive_silver(spark, data_dir).transactions.select(
            "transaction_id",
            "category",
            row_role.alias("row_role"),
            "channel",
            "amount",
            "transaction_date",
        )
    )
    is_training = F.col("row_role") == "training"
    rules = store(
        learn_rules(transactions.where(is_training)), output_root / "category_rules"
    )
    predictions = suggest_categories(transactions.where(~is_training), rules)
    suggestions = store(
        predictions.select(
            "transaction_id", "category", "row_role", "suggested_category"
        ),
        output_root / "category_suggestions",
    )
    is_correct = F.col("suggested_category").eqNullSafe(F.col("category")).cast("int")
    holdout_metrics = suggestions.where(F.col("row_role") == "holdout").agg(
        count("*"), avg(is_correct)
    )
    n_rows, accuracy = holdout_metrics.first()
    write_run_metrics(
        output_root,
        "category_model_report",
        holdout_from=holdout_from,
        holdout_rows=n_rows,
        holdout_accuracy=accuracy,
    )
    return suggestions
