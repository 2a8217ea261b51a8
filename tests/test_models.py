"""Test the trained models against brute-force reference solutions and on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from cashweir.crosscheck import SqlCatalog
from cashweir.models.calibration import score_calibration
from cashweir.models.categories import category_suggestion_model
from cashweir.models.challenger import (
    train_and_score_challenger,
    challenger_default_model,
    champion_challenger,
)
from cashweir.models.outcomes import HORIZON_DAYS, load_labelled_cases
from cashweir.models.scorecard import Scorecard, score_weight_refit
from cashweir.period import REPORTING_YEAR
from cashweir.sources.location import Location
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows

SQL = SqlCatalog()


def labelled_cases(data_dir):
    scores = {
        (row["loan_id"], row["year_month"]): row
        for row in fetch_sql_rows(SQL["monthly_loan_scores"], data_dir)
    }
    return [
        scores[case["loan_id"], case["year_month"]] | case
        for case in fetch_sql_rows(SQL["default_outcomes"], data_dir)
    ]


def compute_pairwise_auc(rows, score_column):
    positive_scores, negative_scores = (
        np.array(
            [float(row[score_column]) for row in rows if row["defaulted"] == label]
        )
        for label in (1, 0)
    )
    return (
        float(np.mean(np.sign(positive_scores[:, None] - negative_scores[None, :])) + 1)
        / 2
    )


@pytest.mark.parametrize("tables", ["sample_bank", "awkward_bank"])
def test_refit_weights_match_newtons_method(spark, request, tables, out):
    data_dir = request.getfixturevalue(tables)
    cases = labelled_cases(data_dir)
    scales = {
        "utilisation_ratio": 1,
        "days_past_due": 90,
        "missed_payments_12m": 4,
        "affordability_ratio": 1.1,
    }
    features = np.clip(
        [
            [1, *(float(case[name]) / scale for name, scale in scales.items())]
            for case in cases
        ],
        0,
        1,
    )
    labels = np.array([case["defaulted"] for case in cases])
    l2_penalty = np.diag([0] + [0.001] * 4)
    weights = np.zeros(5)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probabilities - labels) / len(cases) + l2_penalty @ weights
        )
        weights -= np.linalg.solve(
            (features.T * probabilities * (1 - probabilities)) @ features / len(cases)
            + l2_penalty,
            gradient,
        )

    expected = dict(
        zip(
            ["intercept", "utilisation", "arrears", "missed", "affordability"],
            weights,
            strict=True,
        )
    )
    assert dict(
        score_weight_refit(spark, data_dir, out.path).collect()
    ) == pytest.approx(expected, abs=0.002)
    assert (out / "score_weight_refit.json").read_json()["converged"]


def test_calibration_matches_isotonic_regression(spark, awkward_bank, out):
    labels_by_score = defaultdict(list)
    for case in labelled_cases(awkward_bank):
        labels_by_score[case["risk_score"]].append(case["defaulted"])
    pools = []
    for score in sorted(labels_by_score):
        pools.append(([score], labels_by_score[score]))
        while len(pools) > 1 and np.mean(pools[-2][1]) > np.mean(pools[-1][1]):
            pools[-2:] = [(pools[-2][0] + pools[-1][0], pools[-2][1] + pools[-1][1])]
    expected = [
        (
            score,
            len(labels_by_score[score]),
            sum(labels_by_score[score]),
            float(np.mean(pooled_labels)),
        )
        for scores, pooled_labels in pools
        for score in scores
    ]
    score_calibration(spark, awkward_bank, out.path)
    assert_same_rows(
        spark.read.parquet((out / "score_calibration").path).collect(), expected
    )


@pytest.fixture(scope="module")
def contest(spark, larger_bank, tmp_path_factory):
    output_dir = Location(spark, str(tmp_path_factory.mktemp("contest")))
    comparison = champion_challenger(spark, larger_bank, output_dir.path).first()
    predictions = spark.read.parquet(
        (output_dir / "challenger_predictions").path
    ).collect()
    return comparison, predictions, Scorecard.load(output_dir / "challenger_model.json")


def test_challenger_meets_auc_and_brier_baselines_out_of_time(contest):
    _, predictions, model = contest
    assert (model.first_month, model.last_month, model.converged) == (
        "2025-07",
        "2025-12",
        True,
    )
    assert (
        compute_pairwise_auc(predictions, "default_probability")
        >= compute_pairwise_auc(predictions, "risk_score") - 0.02
    )
    brier_score = np.mean(
        [(row.default_probability - row.defaulted) ** 2 for row in predictions]
    )
    assert brier_score < np.mean(
        [(model.default_rate - row.defaulted) ** 2 for row in predictions]
    )


def test_comparison_metrics_match_predictions(contest):
    comparison, predictions, _ = contest
    score_columns = ["risk_score", "default_probability"]
    top_k = math.ceil(len(predictions) / 20)
    top_k_sets = [
        set(sorted(predictions, key=lambda row: (-row[column], row.loan_id))[:top_k])
        for column in score_columns
    ]
    default_counts = [
        sum(row.defaulted for row in rows) for rows in (predictions, *top_k_sets)
    ]
    champion_auc, challenger_auc = (
        compute_pairwise_auc(predictions, column) for column in score_columns
    )
    winner = "challenger" if challenger_auc > champion_auc else "champion"
    expected = (
        len(predictions),
        default_counts[0],
        top_k,
        *default_counts[1:],
        len(top_k_sets[0] & top_k_sets[1]),
        champion_auc,
        challenger_auc,
        winner,
    )
    assert_same_rows([comparison], [expected])


def test_predictions_are_independent_of_future_labels_vulnerability_and_row_order(
    spark, larger_bank, contest, out
):
    is_after_cutoff = col("year_month") > "2025-12"
    overrides = {
        "defaulted": when(is_after_cutoff, 1).otherwise(col("defaulted")),
        "vulnerability_flag": lit(1),
    }
    cases_df = (
        load_labelled_cases(spark, larger_bank, REPORTING_YEAR, HORIZON_DAYS)
        .withColumns(overrides)
        .repartition(3)
    )
    predictions_df = train_and_score_challenger(
        cases_df, out / "model.json", "2025-12", "2026-06"
    )
    expected = sorted((row.loan_id, row.default_probability) for row in contest[1])
    assert (
        collect_sorted_rows(predictions_df, "loan_id", "default_probability")
        == expected
    )


def test_challenger_rejects_training_on_scoring_month(spark, empty_bank):
    with pytest.raises(ValueError, match="would see the scoring month"):
        challenger_default_model(spark, empty_bank, last_training_month="2026-06")


def test_fitting_is_skipped_for_single_class_labels(spark, bank):
    data_dir = bank(
        bank_customers=[{}],
        loan_snapshots=[{"snapshot_date": "2025-12-31"}, {"loan_id": "L2"}],
        loan_defaults=[
            {"default_date": "2026-01-05"},
            {"loan_id": "L2", "default_date": "2026-07-05"},
        ],
    )
    assert score_weight_refit(spark, data_dir).isEmpty()
    assert collect_sorted_rows(
        challenger_default_model(spark, data_dir), "loan_id", "default_probability"
    ) == [("L2", 1)]


def test_models_handle_empty_input(spark, empty_bank):
    assert score_calibration(spark, empty_bank).isEmpty()
    assert collect_sorted_rows(champion_challenger(spark, empty_bank)) == [
        (0, 0, 0, 0, 0, 0, None, None, "champion")
    ]


def test_suggestion_accuracy_meets_majority_class_baseline_by_channel_and_direction(
    spark, larger_bank, out
):
    def get_channel_and_direction(row):
        return row["channel"], (
            None if row["amount"] is None else row["amount"].compare(0)
        )

    category_counts = defaultdict(Counter)
    scoring_rows = {}
    for row in fetch_sql_rows(SQL["clean_transactions"], larger_bank):
        if row["category"] != "Unclassified" and (
            row["transaction_date"] or date.max
        ) < date(2026, 6, 1):
            category_counts[get_channel_and_direction(row)][row["category"]] += 1
        else:
            scoring_rows[row["transaction_id"]] = row
    majority_categories = {
        key: counts.most_common(1)[0][0] for key, counts in category_counts.items()
    }

    suggestions = category_suggestion_model(spark, larger_bank, out.path).collect()
    holdout = [row for row in suggestions if row.row_role == "holdout"]
    accuracy = np.mean([row.suggested_category == row.category for row in holdout])
    baseline = np.mean(
        [
            majority_categories.get(
                get_channel_and_direction(scoring_rows[row.transaction_id])
            )
            == row.category
            for row in holdout
        ]
    )
    assert sorted(row.transaction_id for row in suggestions) == sorted(scoring_rows)
    assert all(
        row.suggested_category not in (None, "Unclassified") for row in suggestions
    )
    assert accuracy >= baseline
    assert (out / "category_model_report.json").read_json()[
        "holdout_accuracy"
    ] == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("training", "suggested"),
    [([{"category": "b"}, {"category": "a"}], "a"), ([], None)],
)
def test_unseen_features_fall_back_to_most_frequent_category_if_any(
    spark, bank, training, suggested
):
    unseen_transaction = {
        "category": None,
        "channel": None,
        "transaction_date": None,
        "amount": 0,
    }
    suggestions_df = category_suggestion_model(
        spark, bank(bank_transactions=[*training, unseen_transaction])
    )
    assert collect_sorted_rows(suggestions_df.drop("transaction_id")) == [
        ("Unclassified", "repair", suggested)
    ]
