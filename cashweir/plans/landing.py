"""Pre-load validation of raw transaction files in the landing zone.

Input lines have the columns ``row_id`` (unique, in arrival order), ``file_name`` and ``line_text``. The line with
the lowest ``row_id`` in each file is its header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    when,
)

from cashweir.commands import command
from cashweir.functions.columns import first_matching_label, alias_columns
from cashweir.functions.dates import parse_iso_date
from cashweir.functions.delimited import field_value, split_fields
from cashweir.functions.text import is_blank, full_match
from cashweir.operators.skew import salted_lookup_join
from cashweir.sources.schemas import LANDING_LINES, TRANSACTIONS
from cashweir.sources.scratch import materialize, resolve_output_dir
from cashweir.sources.tables import read_table, store_all

FIELD_TYPES = {**TRANSACTIONS.columns, "transaction_date": "date"}
FIELDS = list(FIELD_TYPES)
HEADER = ",".join(FIELDS)

# A cast alone would accept 1e3 as an amount and silently round off a third decimal place.
AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
INTEGER_PATTERN = "-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every data line with a ``reject_reason`` if invalid, or its nine typed fields if valid."""
    headers = lines.groupBy("file_name").agg(
        F.min("row_id").alias("header_row_id"),
        min_by(col("line_text") == HEADER, "row_id").alias("header_is_right"),
    )
    parsed = (
        salted_lookup_join(lines, headers, "file_name", spread_by="row_id")
        .where(col("row_id") != col("header_row_id"))
        .withColumn("fields", split_fields(col("line_text")))
        .withColumns(
            {
                name: field_value(get("fields", index))
                for index, name in enumerate(FIELDS)
            }
        )
    )
    reject_conditions = {
        "bad_header": ~col("header_is_right"),
        "bad_shape": ~array_size("fields").eqNullSafe(len(FIELDS)),
        "blank_id": is_blank("transaction_id") | is_blank("account_id"),
        "bad_date": parse_iso_date("transaction_date").isNull(),
        "bad_amount": isnull("amount")
        | ~full_match("amount", AMOUNT_PATTERN)
        | ~full_match("balance_after", AMOUNT_PATTERN),
        "bad_flag": isnull("is_reversed") | ~col("is_reversed").isin("0", "1"),
    }
    is_valid = isnull("reject_reason")
    typed_columns = {
        name: when(is_valid, col(name).try_cast(data_type))
        for name, data_type in FIELD_TYPES.items()
    }
    return parsed.withColumn(
        "reject_reason", first_matching_label(reject_conditions)
    ).select(*lines.columns, "reject_reason", *alias_columns(typed_columns))


def accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return validated_lines.where(isnull("reject_reason")).drop(
        "line_text", "reject_reason"
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and reject reason."""
    return validated_lines.where(isnotnull("reject_reason")).drop(*FIELDS)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Statistics are also grouped by field count, and only groups matching the header's field count are kept.
    This excludes malformed lines without joining every line to its file's header.
    """
    header_ids = (
        lines.groupBy("file_name").agg(F.min("row_id").alias("row_id")).select("row_id")
    )
    column_key = ["file_name", "width", "index"]

    def explode_fields(join_type: str) -> DataFrame:
        parsed = lines.join(header_ids, "row_id", join_type).withColumn(
            "fields", split_fields(col("line_text"))
        )
        fields = parsed.select(
            "file_name",
            array_size("fields").alias("width"),
            posexplode("fields").alias("index", "field"),
        )
        return fields.select(*column_key, field_value(col("field")).alias("value"))

    column_stats = (
        explode_fields("left_anti")
        .groupBy(*column_key)
        .agg(
            count("value").alias("filled_values"),
            count_if(isnull("value")).alias("null_values"),
            count_if(full_match("value", INTEGER_PATTERN)).alias("integer"),
            count_if(full_match("value", NUMBER_PATTERN)).alias("number"),
            count(parse_iso_date("value")).alias("date"),
        )
    )
    type_conditions = {
        data_type: col(data_type) == col("filled_values")
        for data_type in ("integer", "number", "date")
    }
    inferred_type = first_matching_label(
        {"empty": col("filled_values") == 0, **type_conditions, "text": lit(True)}
    )
    return (
        explode_fields("left_semi")
        .join(column_stats, column_key, "left")
        .fillna(0, ["filled_values", "null_values"])
        .select(
            "file_name",
            (col("index") + 1).alias("column_position"),
            col("value").alias("column_name"),
            inferred_type.alias("inferred_type"),
            "filled_values",
            "null_values",
            coalesce(col("value") == get(lit(FIELDS), "index"), lit(False)).alias(
                "as_expected"
            ),
        )
    )


@command
def landing_schema_enforcement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split landed lines into typed and quarantine tables, and return each line's validation result.

    The reject reason is the first match among ``bad_header``, ``bad_shape``, ``blank_id``, ``bad_date``,
    ``bad_amount`` and ``bad_flag``. Invalid lines never fail the job, and deduplication is left to the load step.
    """
    validated_lines = materialize(
        validate_lines(read_table(spark, data_dir, LANDING_LINES))
    )
    store_all(
        resolve_output_dir(spark, output_dir),
        accepted_lines=accepted_lines(validated_lines),
        rejected_lines=rejected_lines(validated_lines),
    )
    return validated_lines.select("row_id", "file_name", "reject_reason", *FIELDS)


@command
def landing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types to detect schema drift and mixed-type columns.

    Returns one row per file and header field. ``as_expected`` is true if the field has the expected name for its
    position.
    """
    return infer_column_types(read_table(spark, data_dir, LANDING_LINES))
