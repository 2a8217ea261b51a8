"""Tests for scalar functions. The malformed dates and lines are synthetic."""

import itertools
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, lit, transform

from cashweir.functions.dates import months_before, parse_iso_date
from cashweir.functions.delimited import field_value, split_fields
from cashweir.functions.money import ratio, rounded_ratio
from cashweir.functions.scoring import dpd_bucket, risk_band, risk_score
from cashweir.functions.text import ascii_lower, clean_category
from cashweir.period import Period
from tests.frames import create_df


def assert_expression_results(spark, data_type, expression, expected):
    """Assert that the expression maps each key of ``expected``, passed as column ``x``, to its value."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
    assert dict(df.select("x", expression).collect()) == expected


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    malformed = [
        None,
        "",
        "2025",
        "2025-7-01",
        " 2025-07-01",
        "2025-07-01\n",
        "2025-07-01T00",
        "２025-07-01",
    ]
    out_of_range = ["2025-02-29", "2025-13-01", "0000-01-01"]
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    assert_expression_results(
        spark,
        "string",
        parse_iso_date("x"),
        dict.fromkeys(malformed + out_of_range) | valid,
    )


def test_month_ends_map_to_month_ends(spark):
    expected = {
        date(2026, 6, 30): date(2026, 3, 31),
        date(2026, 6, 29): date(2026, 3, 29),
        date(2026, 5, 30): date(2026, 2, 28),
        date(2026, 2, 28): date(2025, 11, 30),
    }
    assert_expression_results(spark, "date", months_before("x", 3), expected)


def test_clean_category_treats_only_spaces_as_whitespace(spark):
    blank_cases = dict.fromkeys([None, "", "  "], "Unclassified")
    assert_expression_results(
        spark,
        "string",
        clean_category("x"),
        blank_cases | {" rent ": "rent", "\t": "\t", "\xa0Rent ": "\xa0Rent"},
    )


def test_ascii_lower_lowercases_only_ascii_letters(spark):
    assert_expression_results(
        spark,
        "string",
        ascii_lower("x"),
        {"Ann@BANK": "ann@bank", "ban\u212a": "ban\u212a", "É": "É"},
    )


def parse_csv_line(line):
    """Parse a CSV line character by character, returning its fields or None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else [field or None for field in fields]


def test_split_fields_matches_reference_parser(spark):
    lines = [
        "".join(characters)
        for length in range(7)
        for characters in itertools.product('a,"\n', repeat=length)
    ]
    lines.append('"' + 'x""' * 50_000 + '"' + ',""' * 50_000)
    fields = transform(split_fields(col("x")), field_value)
    assert_expression_results(
        spark, "string", fields, {line: parse_csv_line(line) for line in lines}
    )


def test_rounded_ratio_avoids_double_rounding(spark):
    pairs = [
        ("1", "3"),
        ("2", "3"),
        ("12345", "100000"),
        ("1234499999999999.99", "10000000000000000"),
        ("0", "1"),
    ]
    pairs = [(Decimal(dividend), Decimal(divisor)) for dividend, divisor in pairs]
    df = create_df(spark, "a decimal(28,2), b decimal(28,2)", pairs).withColumn(
        "ratio", rounded_ratio("a", "b")
    )
    with localcontext(prec=60):
        for dividend, divisor, rounded in df.collect():
            assert rounded == (dividend / divisor).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )


def test_ratio_is_null_for_zero_or_null_divisor(spark):
    assert_expression_results(
        spark, "int", ratio(lit(1), "x"), {0: None, None: None, 4: 0.25}
    )


def test_risk_score_is_clamped_and_rounded_without_floating_point_error(spark):
    expected = {
        -3.0: "0.0",
        250.0: "100.0",
        59.949999999999996: "60.0",
        59.9499: "59.9",
        0.05: "0.1",
    }
    assert_expression_results(
        spark, "double", risk_score(["x"]).cast("string"), expected
    )


def test_risk_band_lower_bounds_are_inclusive(spark):
    expected = {
        None: None,
        0.0: "Low",
        39.9: "Low",
        40.0: "Medium",
        59.9: "Medium",
        60.0: "High",
        75.0: "Critical",
    }
    assert_expression_results(spark, "double", risk_band("x"), expected)


def test_dpd_bucket_boundaries(spark):
    expected = {
        None: "unknown",
        -1: "0",
        0: "0",
        1: "1-29",
        29: "1-29",
        30: "30-59",
        89: "60-89",
        90: "90+",
    }
    assert_expression_results(spark, "int", dpd_bucket("x"), expected)


def test_period_computes_months_and_day_count():
    period = Period.parse("2025-11-15/2026-01-02")
    assert period.months == [date(2025, 11, 1), date(2025, 12, 1), date(2026, 1, 1)]
    assert period.day_count == 49
    assert str(Period.months_ending(date(2024, 2, 10), 3)) == "2023-12-01/2024-02-29"


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="cannot start"):
        Period.parse("2026-01-02/2026-01-01")
