"""Test the held-out accuracy and rejection behaviour of the compression-based language classifier."""

import random
import string

from cashweir.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from cashweir.llm.queries import language_predictions, read_corpus_table
from tests.llm.texts import EDGE_CASE_ROWS

LABELLED_SCHEMA = "lang string, text string"
DICTIONARIES = {
    "de": b"der hund und die katze schlafen zusammen in dem warmen haus",
    "en": b"the dog and the cat are sleeping together in the warm house",
}


def collect_predictions(df, dictionaries) -> dict:
    return {
        row.doc_id: (row.lang_pred, row.score, row.rejected)
        for row in identify_languages(df, dictionaries).collect()
    }


def test_held_out_accuracy_and_rejection_rate(spark, larger_bank):
    predictions_df = language_predictions(spark, larger_bank).join(
        read_corpus_table(spark, larger_bank), "doc_id"
    )
    accuracy, rejection_rate = (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(rejected))")
        .first()
    )
    assert accuracy >= 0.98
    assert rejection_rate <= 0.02


def test_unseen_scripts_and_noise_are_rejected(spark, larger_bank, table):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + "    ",
        "абвгдежзиклмнопрстуя   ",
    ]
    noise_df = table(
        enumerate("".join(rng.choices(alphabet, k=3_000)) for alphabet in alphabets)
    )
    assert (
        drop_unidentified(
            noise_df, train_dictionaries(read_corpus_table(spark, larger_bank))
        ).collect()
        == []
    )


def test_prediction_uses_end_of_long_text(table):
    text = "0 " * 200_000 + DICTIONARIES["en"].decode()
    assert collect_predictions(table([(1, text)]), DICTIONARIES)[1][0] == "en"


def test_tie_is_broken_alphabetically_and_rejected(table):
    identical_dictionaries = dict.fromkeys(["zz", "aa"], DICTIONARIES["en"])
    assert collect_predictions(
        table([(1, "the dog and the cat are sleeping")]), identical_dictionaries
    ) == {1: ("aa", 0.0, True)}


def test_edge_case_rows(table):
    predictions = collect_predictions(
        table([*EDGE_CASE_ROWS, (20, "12 + 34 = ½ 😀")]), DICTIONARIES
    )
    assert [predictions.pop(doc_id) for doc_id in (0, 1, 2, 20)] == [
        ("und", 0.0, True)
    ] * 4
    assert all(
        language in DICTIONARIES and 0 <= score <= 1
        for language, score, _ in predictions.values()
    )


def test_retained_rows_are_unchanged(table):
    docs_df = table(
        [(1, "die katze schlafen zusammen in dem warmen haus")] * 2 + [(2, None)]
    )
    assert (
        drop_unidentified(docs_df, DICTIONARIES).collect()
        == docs_df.where("doc_id = 1").collect()
    )


def test_training_uses_only_distinct_labelled_texts_with_letters(table):
    rows = [("en", "the dog")] * 3 + [("en", None), (None, "unlabelled"), ("xx", "123")]
    assert train_dictionaries(table(rows, LABELLED_SCHEMA)) == {"en": b"the dog"}


def test_empty_inputs_and_minimal_dictionary(table):
    assert collect_predictions(
        table([(1, "text")]), train_dictionaries(table([], LABELLED_SCHEMA))
    ) == {1: ("und", 0.0, True)}
    assert collect_predictions(table([(1, "text")]), {"en": b"a"})[1][0] == "en"
    assert collect_predictions(table([]), DICTIONARIES) == {}
