"""Import CSV extracts as raw tables, so that a bank can run the reports from the extracts alone."""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, length, lit, struct

from cashweir.commands import command
from cashweir.functions.columns import sum_counts_where, alias_columns
from cashweir.functions.money import total
from cashweir.functions.scoring import BANDS, MAX_SCORE
from cashweir.operators.stacking import union_with_label
from cashweir.period import REPORTING_YEAR
from cashweir.session import run_concurrently
from cashweir.sources.csv_extracts import CsvExtract, load_csv_extract
from cashweir.sources.location import Location
from cashweir.sources.schemas import (
    CORE_EXTRACTS,
    LOAN_SNAPSHOTS,
    LOANS,
    RISK_BANDS,
    Extract,
)
from cashweir.sources.tables import read_table, store

SCORE_STEP = Decimal("0.1")
ROW_ID_WATERMARKS = "_last_row_ids"


def build_band_dimension(spark: SparkSession) -> DataFrame:
    """Build the risk band dimension from the scoring policy. Each band ends one ``SCORE_STEP`` below the next."""
    max_scores = [*(band.starts_at - SCORE_STEP for band in BANDS[1:]), MAX_SCORE]
    rows = [
        struct(
            *map(lit, [ordinal, band.name, band.starts_at, max_score, ordinal])
        ).cast(f"struct<{RISK_BANDS.schema}>")
        for ordinal, (band, max_score) in enumerate(
            zip(BANDS, max_scores, strict=True), start=1
        )
    ]
    return spark.tvf.inline(array(*rows))


def load_extracts(
    source: Location, target: Location, previous_import: Location | None
) -> dict[str, CsvExtract]:
    """Load the five extracts in ``source`` into raw tables in ``target``, quarantining bad records alongside them.

    For extracts without ``row_id``, generated IDs continue from the high-water mark of ``previous_import``.
    """

    def load_extract(extract: Extract) -> CsvExtract:
        table = target / extract.parquet_name
        watermark_path = f"{ROW_ID_WATERMARKS}/{extract.name}.json"
        watermark_files = [
            root / watermark_path
            for root in (previous_import, target)
            if root and (root / watermark_path).exists()
        ]
        last_row_id = max(
            (file.read_json()["last_row_id"] for file in watermark_files), default=0
        )
        with table.new_version() as version:
            loaded = load_csv_extract(
                source,
                extract,
                version,
                target,
                last_row_id if previous_import else None,
            )
            # Advance the watermark before committing, so an interrupted run may skip IDs but never reuse them.
            max_row_id = loaded.accepted.agg(F.max("row_id")).first()[0] or 0
            (target / watermark_path).write_json(
                {"last_row_id": max(last_row_id, max_row_id)}
            )
        return loaded._replace(accepted=read_table(target.spark, target.path, extract))

    return run_concurrently(
        target.spark,
        **{extract.name: partial(load_extract, extract) for extract in CORE_EXTRACTS},
    )


def summarise_outcomes(loaded: CsvExtract, extract: Extract) -> DataFrame:
    """Count records by outcome and bad column. For accepted records, also sum the first decimal column and text lengths."""
    amount_col = next(
        name for name, dtype in extract.columns.items() if dtype.startswith("decimal")
    )
    lengths = [
        coalesce(length(name), lit(0))
        for name, dtype in extract.columns.items()
        if dtype == "string"
    ]
    accepted_df = loaded.accepted.select(
        lit("accepted").alias("outcome"), amount_col, sum(lengths).alias("characters")
    )
    rejected_df = loaded.quarantined.select(
        col("reason").alias("outcome"), "bad_column"
    )
    metrics = {
        "record_count": count("*"),
        "control_total": total(amount_col),
        "text_length": sum_counts_where("characters"),
    }
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("outcome", "bad_column")
        .agg(*alias_columns(metrics))
    )


@command
def extract_quarantine_load(
    spark: SparkSession, input_dir: str, output_dir: str, *, stamped: bool = True
) -> DataFrame:
    """Load five CSV extracts using their declared schemas, quarantine bad records, and summarise the outcomes.

    A record with malformed quoting or the wrong number of fields is a ``bad_shape``, and one with a value that does
    not fit its column's type is a ``bad_value``. Both are written to ``bad_records`` with their file, raw text and
    reason, without failing the load. A rerun overwrites all outputs.
    """
    output_location = Location(spark, output_dir)
    loaded = load_extracts(
        Location(spark, input_dir),
        output_location,
        None if stamped else output_location,
    )
    return union_with_label(
        "source_table",
        {
            extract.name: summarise_outcomes(loaded[extract.name], extract)
            for extract in CORE_EXTRACTS
        },
    )


@command
def import_extracts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    stamped: bool = True,
    continue_from: str | None = None,
    as_of: date = REPORTING_YEAR.last_day,
) -> DataFrame:
    """Import five CSV extracts, typed but not cleaned, into a folder that other commands accept as ``data_dir``.

    The loan book is undated, so it is also written as a loan history with a single snapshot dated ``as_of``.
    The risk band table is derived from the scoring policy. Returns the row count of each table written.

    Unstamped rows get IDs that continue from the last import into ``output_dir``, so imports can be merged in order.
    If the previous import used a different folder, pass it as ``continue_from``.
    """
    output_location = Location(spark, output_dir)
    previous_import = None if stamped else Location(spark, continue_from or output_dir)
    loaded = load_extracts(Location(spark, input_dir), output_location, previous_import)
    snapshots_df = (
        loaded[LOANS.name]
        .accepted.withColumn("snapshot_date", lit(as_of))
        .select(*LOAN_SNAPSHOTS.layout)
    )
    tables = {
        name: extract.accepted for name, extract in loaded.items()
    } | run_concurrently(
        spark,
        loan_snapshots=partial(
            store, snapshots_df, output_location / LOAN_SNAPSHOTS.parquet_name
        ),
        risk_bands=partial(
            store,
            build_band_dimension(spark),
            output_location / RISK_BANDS.parquet_name,
        ),
    )
    return union_with_label(
        "table_name",
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()},
    )
