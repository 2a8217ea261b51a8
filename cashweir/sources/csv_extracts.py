"""Parse CSV extracts into typed rows using multiple tasks per file, and quarantine bad records.

In multiline mode, Spark's CSV reader assigns each file to a single task. This module reads files as lines instead,
which keeps them splittable. A quick first pass finds the files that have a line with an odd number of quotes. Of those,
small files are read whole, while large files have their lines numbered and merged back into records.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    current_date,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from cashweir.errors import ChecksFailed
from cashweir.functions.columns import sum_counts_where, first_matching_label
from cashweir.functions.delimited import FIELD_PATTERN, field_value, split_fields
from cashweir.functions.text import full_match
from cashweir.operators.skew import adaptive_lookup_join
from cashweir.operators.stacking import union_all
from cashweir.session import run_concurrently
from cashweir.sources.batches import COMPACT_CODEC
from cashweir.sources.location import Location, write_run_metrics
from cashweir.sources.positions import with_row_numbers, with_file_metadata
from cashweir.sources.schemas import EXTRACTS, Extract
from cashweir.sources.scratch import materialize, new_scratch_dir
from cashweir.sources.tables import Tables, write_with_quarantine, store

BAD_RECORDS = "bad_records"

# Files up to this size can be split into records by a single task.
SMALL_FILE_BYTES = 16 << 20

# In larger files, a quote not closed within this many lines is treated as unmatched, and each line is validated alone.
MAX_LINES_PER_RECORD = 100_000

QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
OPENING_QUOTE_PATTERN = f'(?:(?:{FIELD_PATTERN}),)*+"{QUOTED_CONTENT_PATTERN}'
CLOSING_QUOTE_PATTERN = f'{QUOTED_CONTENT_PATTERN}"(?:,(?:{FIELD_PATTERN}))*+\r?'


class CsvExtract(NamedTuple):
    """An extract's typed rows and its quarantined records (``file_name``, ``text``, ``reason``, ``bad_column``)."""

    accepted: DataFrame
    quarantined: DataFrame


def load_csv_extract(
    folder: Location,
    extract: Extract,
    target: Location,
    output_dir: Location,
    last_row_id: int | None = None,
    codec: str | None = None,
) -> CsvExtract:
    """Parse an extract's CSV file or directory once and write it to the new Parquet table ``target``.

    Bad records overwrite ``<output_dir>/bad_records/<extract>``. Raises ``ChecksFailed`` if a header is invalid
    or the line counts do not reconcile. Extracts straight from the source system lack ``row_id`` and ``load_date``:
    pass ``last_row_id`` to assign increasing ids after that value, in file order, along with the current date.
    """
    stamped = last_row_id is None
    column_types = extract.layout if stamped else extract.columns
    read_text = partial(
        folder.spark.read.text, (folder / extract.csv_name).settled().pattern
    )
    lines_df = with_file_metadata(
        read_text(lineSep="\n", wholetext=False)
    ).withColumnRenamed("value", "text")
    line_count, small_files, large_files = _inspect_files(lines_df, list(column_types))
    order_sensitive_files = small_files + large_files

    if stamped:
        record_dfs = [
            lines_df.where(
                ~col("_file").isin(order_sensitive_files)
                & ~_is_header(list(column_types))
            )
        ]
        if small_files:
            record_dfs.append(
                _split_files_into_records(
                    with_file_metadata(read_text(wholetext=True)).where(
                        col("_file").isin(small_files)
                    ),
                    len(column_types),
                )
            )
        if large_files:
            record_dfs.append(
                _merge_multiline_records(
                    _get_data_lines(lines_df.where(col("_file").isin(large_files))),
                    len(column_types),
                )
            )
        records_df = union_all(df.select("file_name", "text") for df in record_dfs)
    else:
        records_df = (
            _merge_multiline_records(_get_data_lines(lines_df), len(column_types))
            if order_sensitive_files
            else _get_data_lines(lines_df)
        )
        records_df = records_df.withColumns(
            {"row_id": col("row_id") - 1 + last_row_id, "load_date": current_date()}
        )

    validated_df = _validate_records(records_df, column_types).select(
        *extract.layout, "bad_record"
    )
    valid_df, invalid_df = write_with_quarantine(
        validated_df,
        "bad_record",
        target,
        target.parent / f"{target.name}-bad",
        codec=codec,
    )
    results = run_concurrently(
        folder.spark,
        quarantined=partial(store, invalid_df, output_dir / BAD_RECORDS / extract.name),
        verified=partial(
            _reconcile_line_counts,
            line_count,
            valid_df,
            invalid_df,
            bool(order_sensitive_files),
            output_dir / BAD_RECORDS,
            extract,
        ),
    )
    return CsvExtract(valid_df, results["quarantined"])


def read_csv_extracts(
    folder: Location, output_dir: Location, *, stamped: bool = True
) -> Tables:
    """Return each extract's valid rows by name. An extract is parsed into scratch space on first access."""

    def read_extract(extract: Extract) -> DataFrame:
        target = new_scratch_dir(folder.spark) / extract.name
        return load_csv_extract(
            folder, extract, target, output_dir, None if stamped else 0, COMPACT_CODEC
        ).accepted

    return Tables(
        **{extract.name: partial(read_extract, extract) for extract in EXTRACTS}
    )


def _inspect_files(
    lines_df: DataFrame, columns: Sequence[str]
) -> tuple[int, list[str], list[str]]:
    """Validate headers and return the data line count, then the small and the large order-sensitive files.

    A file is order-sensitive if it repeats the header or has a line with an odd number of quotes.
    """
    # A single task reads each block in order, so the lowest id in a file's first block identifies its first line.
    indexed_df = lines_df.select(
        "*",
        monotonically_increasing_id().alias("place"),
        _is_header(columns).alias("is_header"),
    )
    file_stats_df = indexed_df.groupBy("_file").agg(
        count("*").alias("lines"),
        (F.sum(octet_length("text") + 1) <= SMALL_FILE_BYTES).alias("small"),
        min_by("is_header", when(col("_block") == 0, col("place"))).alias("headed"),
        (bool_or(_has_odd_quotes()) | (count_if("is_header") > 1)).alias("tangled"),
    )
    line_count, small_files, large_files, invalid_header_file = file_stats_df.agg(
        sum_counts_where(col("lines") - 1),
        collect_list(when(col("tangled") & col("small"), col("_file"))),
        collect_list(when(col("tangled") & ~col("small"), col("_file"))),
        F.min(when(~col("headed"), col("_file"))),
    ).first()
    if invalid_header_file:
        raise ChecksFailed(
            f"the header does not conform to {','.join(columns)} in {invalid_header_file}"
        )
    return line_count, small_files, large_files


def _split_files_into_records(files: DataFrame, width: int) -> DataFrame:
    """Split each whole-file ``value`` into records, minus the header. Same rules as :func:`_merge_multiline_records`."""
    field = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^",\n]*+)'
    line_end = r"\r?(?=\n|\z)"
    valid_record = f"{field}(?:,{field}){{{width - 1}}}{line_end}"
    guarded_field = rf'(?:"(?:[^"\n]++|""|\n(?!{valid_record}))*+"|[^",\n]*+)'
    record_pattern = rf'(?!\z)([^"\n]*+{line_end}|{valid_record}|{guarded_field}(?:,{guarded_field})*+{line_end}|[^\n]*+)\n?'
    records = posexplode(regexp_extract_all("value", lit(record_pattern)))
    return files.select("file_name", records.alias("place", "text")).where(
        col("place") > 0
    )


def _get_data_lines(lines_df: DataFrame) -> DataFrame:
    return with_row_numbers(lines_df).where(col("line_number") > 1)


def _merge_multiline_records(numbered_df: DataFrame, width: int) -> DataFrame:
    """Merge numbered lines into records. Each record keeps the ``row_id`` of its first line."""
    multiline_df = materialize(
        _drop_overlapping_spans(_find_quoted_spans(numbered_df, width)).select(
            "row_id", "file_name", "text", "last"
        )
    )
    merged_ids_df = multiline_df.select(
        explode(sequence("row_id", "last")).alias("row_id"), "last"
    )
    single_line_df = adaptive_lookup_join(
        numbered_df, merged_ids_df, "row_id", spread_by="row_id", how="left"
    ).where(isnull("last"))
    return single_line_df.select(*multiline_df.columns).union(multiline_df).drop("last")


def _find_quoted_spans(numbered_df: DataFrame, width: int) -> DataFrame:
    """Concatenate the lines from each opening quote through its closing line, whose row id is ``last``.

    If a span has the wrong field count but one of its lines has the right one, the quote is treated as unmatched
    and the span is dropped.
    """
    odd_quotes_df = numbered_df.where(_has_odd_quotes()).select(
        "row_id",
        (col("row_id") - col("line_number")).alias("file_start"),
        full_match("text", OPENING_QUOTE_PATTERN).alias("opens"),
        full_match("text", CLOSING_QUOTE_PATTERN).alias("closes"),
    )
    spans_df = odd_quotes_df.withColumn(
        "last", lead(when(col("closes"), col("row_id"))).over(_file_window())
    )
    spans_df = spans_df.where(
        col("opens") & (col("last") - col("row_id") < MAX_LINES_PER_RECORD)
    )
    span_row_ids = explode(sequence("row_id", "last"))
    span_lines_df = spans_df.select(
        "file_start", col("row_id").alias("first"), "last", span_row_ids.alias("row_id")
    )

    has_valid_field_count = array_size(split_fields(_strip_line_ending())) == width
    merged_text = array_join(
        sort_array(collect_list(struct("row_id", "text")))["text"], "\n"
    )
    return (
        adaptive_lookup_join(
            numbered_df, materialize(span_lines_df), "row_id", spread_by="row_id"
        )
        .groupBy("file_start", "file_name", col("first").alias("row_id"), "last")
        .agg(
            merged_text.alias("text"),
            count_if(has_valid_field_count).alias("records_inside"),
        )
        .withColumn("fits", has_valid_field_count)
        .where(col("fits") | (~col("fits") & (col("records_inside") == 0)))
    )


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Resolve overlaps where one line closes a span and opens the next.

    Spans with the expected field count take precedence. In a chain of tied spans, every other one is kept.
    """
    overlaps_prev = lag("last").over(_file_window()).eqNullSafe(col("row_id"))
    overlaps_next = lead("row_id").over(_file_window()).eqNullSafe(col("last"))
    overlaps_valid_span = (overlaps_prev & lag("fits").over(_file_window())) | (
        overlaps_next & lead("fits").over(_file_window())
    )
    candidates_df = spans_df.withColumn(
        "stands", col("fits") | ~overlaps_valid_span
    ).where("stands")
    chains_df = candidates_df.withColumn("fresh", ~overlaps_prev).withColumn(
        "chain", count_if("fresh").over(_file_window())
    )
    chain_position = row_number().over(
        Window.partitionBy("file_start", "chain").orderBy("row_id")
    )
    return chains_df.withColumn("link", chain_position).where(col("link") % 2 == 1)


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_start").orderBy("row_id")


def _validate_records(
    records_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Add the typed columns and ``bad_record``, which is null if the field count matches and every cast succeeds."""
    # Unquote all fields in one step. Doing it per column makes the generated code too large to compile.
    fields = split_fields(_strip_line_ending())
    values = when(col("text").contains('"'), transform(fields, field_value)).otherwise(
        fields
    )
    raw_cols = {
        name: nullif(get("values", index), lit(""))
        for index, name in enumerate(column_types)
    }
    typed_cols = {
        f"typed_{name}": _strict_cast(name, dtype)
        for name, dtype in column_types.items()
        if dtype != "string"
    }
    cast_failures = {
        name: isnotnull(name) & isnull(f"typed_{name}")
        for name in column_types
        if f"typed_{name}" in typed_cols
    }
    has_valid_field_count = array_size("values").eqNullSafe(len(column_types))
    return (
        records_df.withColumn("values", values)
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn(
            "bad_column",
            when(has_valid_field_count, first_matching_label(cast_failures)),
        )
        .withColumn(
            "reason",
            first_matching_label(
                {
                    "bad_shape": ~has_valid_field_count,
                    "bad_value": isnotnull("bad_column"),
                }
            ),
        )
        .withColumn(
            "bad_record",
            when(
                isnotnull("reason"), struct("file_name", "text", "reason", "bad_column")
            ),
        )
        .withColumns({name: col(f"typed_{name}") for name in cast_failures})
    )


def _strict_cast(name: str, kind: str) -> Column:
    """Cast a column to ``kind``, or null unless its format is exact. A plain cast rounds amounts and guesses dates."""
    if kind == "date":
        pattern = "[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
    elif kind.startswith("decimal"):
        pattern = (
            rf"[+-]?[0-9]*(?:\.[0-9]{{0,{kind.rstrip(')').partition(',')[2]}}}0*)?"
        )
    else:
        pattern = "[+-]?[0-9]+"
    return when(full_match(name, pattern), col(name).try_cast(kind))


def _reconcile_line_counts(
    delivered: int,
    accepted: DataFrame,
    quarantined: DataFrame,
    has_breaks: bool,
    folder: Location,
    extract: Extract,
) -> None:
    """Reconcile the input line count with the stored accepted and quarantined tables, and record the counts."""

    def count_records_and_newlines(df: DataFrame, *string_cols: str) -> Column:
        newline_count = (
            _count_occurrences(concat_ws("", *string_cols), "\n")
            if has_breaks
            else lit(0)
        )
        return df.agg(array(count("*"), sum_counts_where(newline_count))).scalar()

    string_cols = [name for name, dtype in extract.columns.items() if dtype == "string"]
    valid_counts, invalid_counts = (
        folder.spark.range(1, numPartitions=1)
        .select(
            count_records_and_newlines(accepted, *string_cols),
            count_records_and_newlines(quarantined, "text"),
        )
        .first()
    )
    write_run_metrics(
        folder,
        extract.name,
        delivered_lines=delivered,
        accepted_records=valid_counts[0],
        bad_records=invalid_counts[0],
    )
    if sum(valid_counts) + sum(invalid_counts) != delivered:
        raise ChecksFailed(
            f"{extract.csv_name} has {delivered} lines of data, but {sum(valid_counts) + sum(invalid_counts)} were stored"
        )


def _is_header(columns: Sequence[str]) -> Column:
    header_variants = [",".join(columns), ",".join(f'"{name}"' for name in columns)]
    return col("text").isin(
        [header + line_end for header in header_variants for line_end in ("", "\r")]
    )


def _has_odd_quotes() -> Column:
    return col("text").contains('"') & (_count_occurrences(col("text"), '"') % 2 == 1)


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _strip_line_ending() -> Column:
    return when(col("text").endswith("\r"), left("text", length("text") - 1)).otherwise(
        col("text")
    )
