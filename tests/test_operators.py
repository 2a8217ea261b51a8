"""Test the generic operators against plain Spark or Python equivalents, with skewed and null keys."""

import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    when,
)
from cashweir.operators.joins import null_safe_join
from cashweir.operators.ranking import (
    descending_sort_keys,
    is_in_first_ntile,
    rank_rows,
    ntile_bucket,
)
from cashweir.operators.skew import (
    ROWS_PER_SLICE_SETTING,
    salted_lookup_join,
    with_ordered_slices,
)
from cashweir.operators.slicers import aggregate_grouping_sets
from tests.comparing import collect_sorted_rows
from tests.frames import create_df, get_max_partition_share, get_physical_plan


def skewed_df(spark):
    """Return 3,000 rows: a third with key 0, a third with a null key, and a third with evenly distributed keys."""
    key = when(col("id") < 1000, 0).when(col("id") < 2000, col("id") % 200)
    return spark.range(3000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_reduces_skew(shuffling_spark, how):
    df = skewed_df(shuffling_spark)
    lookup_df = create_df(
        shuffling_spark,
        "key bigint, label string",
        [(key, f"is {key}") for key in (None, *range(150))],
    )
    salted_df = salted_lookup_join(df, lookup_df, "key", spread_by="id", how=how)
    unsalted_df = df.join(lookup_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert (
        get_max_partition_share(salted_df)
        < 0.15
        < 1 / 3
        <= get_max_partition_share(unsalted_df)
    )


def test_salted_lookup_does_not_broadcast_left_side(spark):
    small_df = skewed_df(spark)
    large_lookup_df = spark.range(10**9).toDF("key")
    assert "SortMergeJoin" in get_physical_plan(
        salted_lookup_join(small_df, large_lookup_df, "key", spread_by="id")
    )


def test_salted_lookup_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="inner or a left"):
        salted_lookup_join(
            spark.range(1), spark.range(1), "id", spread_by="id", how="full"
        )


@pytest.mark.parametrize("rows_per_slice", [1, 20])
def test_slices_are_contiguous_and_bounded_in_size(shuffling_spark, rows_per_slice):
    shuffling_spark.conf.set(ROWS_PER_SLICE_SETTING, rows_per_slice)
    sliced_df = with_ordered_slices(
        skewed_df(shuffling_spark), ["key"], col("id"), spread_by="id"
    )
    rows = collect_sorted_rows(sliced_df, "key", "id", "slice")
    assert len(rows) == 3000
    assert all(a[0] != b[0] or a[2] <= b[2] for a, b in itertools.pairwise(rows))
    assert (
        max(
            len(list(slice_rows))
            for _, slice_rows in itertools.groupby(rows, lambda row: (row[0], row[2]))
        )
        < 150
    )


@pytest.fixture(scope="module")
def loans():
    """Return loan rows, half of which tie on region, score and balance."""
    rng = random.Random(5)
    balances = [None, Decimal("-3.50"), Decimal(0), Decimal(7), Decimal("1200.25")]
    random_rows = [
        (rng.choice(["North", "South", None]), rng.randrange(8), rng.choice(balances))
        for _ in range(300)
    ]
    rows = random_rows + [("North", 3, Decimal(7))] * 303
    return [
        (f"L{number}", *row)
        for number, row in zip(rng.sample(range(10_000), len(rows)), rows, strict=True)
    ]


@pytest.mark.parametrize(
    ("score", "within"), [("score", []), ("score", ["region"]), (None, ["region"])]
)
def test_ranks_and_totals_match_native_window_functions(
    shuffling_spark, loans, score, within
):
    df = create_df(
        shuffling_spark,
        "id string, region string, score int, balance decimal(18,2)",
        loans,
    )
    ranked_df = rank_rows(
        df,
        [*descending_sort_keys("balance"), "id"],
        score=score,
        within=within,
        amount="balance",
    )
    partition_window = Window.partitionBy(*within)
    score_order = [desc(score)] if score else []
    ordered_window = partition_window.orderBy(
        *score_order, desc_nulls_last("balance"), "id"
    )
    expected = {
        "position": row_number().over(ordered_window),
        "population": count("*").over(partition_window),
        "running_total": coalesce(F.sum("balance").over(ordered_window), lit(0)),
        "grand_total": F.sum("balance").over(partition_window),
        **(
            {"dense_rank": dense_rank().over(partition_window.orderBy(*score_order))}
            if score
            else {}
        ),
    }
    assert collect_sorted_rows(ranked_df, "id", *expected) == collect_sorted_rows(
        df.withColumns(expected), "id", *expected
    )


def test_ranking_stays_distributed_when_all_scores_tie(shuffling_spark):
    ranked_df = rank_rows(
        shuffling_spark.range(3000).withColumn("score", col("id") * 0),
        ["id"],
        score="score",
    )
    assert (
        get_max_partition_share(ranked_df.where(col("position") == col("id") + 1)) < 0.2
    )


def test_ranking_supports_high_shuffle_partition_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    ranked_df = rank_rows(
        session.range(200, numPartitions=1).withColumn("score", col("id") * 0),
        ["id"],
        score="score",
    )
    assert collect_sorted_rows(ranked_df, "id", "position") == [
        (number, number + 1) for number in range(200)
    ]


def test_ntile_bucket_matches_native_ntile_across_population_sizes(spark):
    df = create_df(
        spark,
        "population bigint, position bigint",
        [(n, p + 1) for n in range(1, 90) for p in range(n)],
    )
    ntile = F.ntile(20).over(Window.partitionBy("population").orderBy("position"))
    for actual, is_first_bucket, expected in df.select(
        ntile_bucket(20), is_in_first_ntile(20), ntile
    ).collect():
        assert (actual, is_first_bucket) == (expected, expected == 1)


def test_null_keys_match_in_a_null_safe_join(spark):
    left_df = create_df(spark, "key string, a int", [(None, 1), ("left", 2)])
    right_df = create_df(spark, "key string, b int", [(None, 3), ("right", 4)])
    joined_df = null_safe_join(left_df, right_df, ["key"], "full")
    assert collect_sorted_rows(joined_df) == [
        (None, 1, 3),
        ("left", 2, None),
        ("right", None, 4),
    ]


def test_grouping_sets_distinguish_null_values_from_totals(spark):
    df = create_df(spark, "region string, amount int", [(None, 1), ("North", 2)])
    aggregated_df = aggregate_grouping_sets(
        df, {"by_region": "region"}, {"amount": F.sum("amount")}
    )
    assert collect_sorted_rows(aggregated_df) == [
        (False, None, 3),
        (True, None, 1),
        (True, "North", 2),
    ]
