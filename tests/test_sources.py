"""Tests for file and table I/O, including round trips and safe handling of failed writes. All data is synthetic."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from cashweir.errors import ChecksFailed
from cashweir.session import run_concurrently
from cashweir.sources import batches, csv_extracts
from cashweir.sources.batches import BatchTable, UpsertTable
from cashweir.sources.csv_extracts import CsvExtract, load_csv_extract
from cashweir.sources.csv_files import store_csv
from cashweir.sources.location import REPLACED_FOLDER, Location
from cashweir.sources.positions import with_row_numbers, with_file_metadata
from cashweir.sources.schemas import BALANCE_SNAPSHOTS
from cashweir.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_dir,
    working_space,
)
from cashweir.sources.tables import Tables, read_table, store
from tests.banks import EDGE_CASE_TEXT
from tests.comparing import collect_sorted_rows
from tests.frames import create_df, get_physical_plan

HEADER = "snapshot_date,account_id,closing_balance"


def test_csv_round_trip_preserves_edge_case_text(spark, out):
    rows = list(
        enumerate(
            [
                *(text for text in EDGE_CASE_TEXT if text != ""),
                "lone\rreturn",
                '""',
                "tail ",
            ]
        )
    )
    assert (
        collect_sorted_rows(
            store_csv(create_df(spark, "place int, text string", rows), out / "texts")
        )
        == rows
    )


def load_balances(
    spark, directory: Path, *lines: str, header: str = HEADER, stamped: bool = False
) -> CsvExtract:
    """Write a balance snapshot CSV and load it using small input splits."""
    (directory / "balance_snapshots.csv").write_bytes(
        "\n".join([header, *lines]).encode()
    )
    location = Location(spark.newSession(), str(directory))
    location.spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    return load_csv_extract(
        location,
        BALANCE_SNAPSHOTS,
        location / "table",
        location,
        None if stamped else 0,
    )


def test_extract_without_row_ids_is_numbered_in_file_order(spark, tmp_path):
    extract = load_balances(
        spark,
        tmp_path,
        "2026-05-31,A2,\r",
        '2026-06-30,"A\n1",1.5\r\n',
        header=f"\ufeff{HEADER}\r",
    )
    assert collect_sorted_rows(
        extract.accepted, "row_id", "account_id", "closing_balance"
    ) == [(1, "A2", None), (2, "A\n1", 1.5)]


def test_parallel_extract_read_preserves_row_order(spark, tmp_path):
    accepted_df = load_balances(
        spark, tmp_path, *(f"2026-06-30,A{i},1" for i in range(1, 301))
    ).accepted
    assert len(accepted_df.inputFiles()) > 4
    assert collect_sorted_rows(accepted_df, "row_id", "account_id") == [
        (i, f"A{i}") for i in range(1, 301)
    ]


@pytest.fixture(
    params=[0, csv_extracts.SMALL_FILE_BYTES],
    ids=["as a large file", "as a small file"],
)
def either_size(request, monkeypatch):
    monkeypatch.setattr(csv_extracts, "SMALL_FILE_BYTES", request.param)


def test_unbalanced_quotes_do_not_drop_valid_records(spark, tmp_path, either_size):
    valid = {1: "1,,between,,", 2: '2,,"\nopens like an end",,', 3: "3,,last,,"}
    malformed = [
        '9,,"stray',
        'ends in a quote"',
        '9,,"stray again',
        '9,,"too\nshort"',
        "",
    ]
    lines = [
        malformed[0],
        valid[1],
        malformed[1],
        malformed[2],
        valid[2],
        malformed[3],
        malformed[4],
        valid[3],
    ]
    extract = load_balances(
        spark, tmp_path, *lines, header=f"\ufeffrow_id,{HEADER},load_date", stamped=True
    )
    assert collect_sorted_rows(extract.accepted, "row_id") == [
        (row_id,) for row_id in valid
    ]
    assert collect_sorted_rows(extract.quarantined, "text") == sorted(
        (text,) for text in malformed
    )


def test_multiline_values_are_preserved_across_input_splits(
    spark, tmp_path, either_size
):
    texts = [
        "plain",
        "\n",
        ",\r\n,",
        'a "b"\n\n"c',
        "x\n7,2026-06-30,looks like a record,1,2026-07-01\ny",
        "z\n" * 700,
    ]
    rows = list(enumerate(texts * 5))
    lines = [
        '{},2026-06-30,"{}",1,2026-07-01'.format(row_id, text.replace('"', '""'))
        for row_id, text in rows
    ]
    extract = load_balances(
        spark, tmp_path, *lines, header=f"row_id,{HEADER},load_date", stamped=True
    )
    assert collect_sorted_rows(extract.accepted, "row_id", "account_id") == rows
    assert extract.quarantined.isEmpty()


def test_invalid_records_are_quarantined_without_affecting_valid_records(
    spark, tmp_path
):
    invalid_records = {
        "2026-06-30,A,n/a": ("bad_value", "closing_balance"),
        "2026-06-30,A,1.005": ("bad_value", "closing_balance"),
        "2026-02-30,A,1e3": ("bad_value", "snapshot_date"),
        HEADER: ("bad_value", "snapshot_date"),
        "2026-06-30,A": ("bad_shape", None),
        "2026-06-30,A,1,2": ("bad_shape", None),
        "": ("bad_shape", None),
        '2026-06-30,"too\nshort"': ("bad_shape", None),
        '2026-06-30,"never closed,1': ("bad_shape", None),
    }
    extract = load_balances(
        spark,
        tmp_path,
        *invalid_records,
        "2026-06-30,good,-1.500",
        '2026-06-30,"two\nlines",2',
    )
    assert collect_sorted_rows(extract.accepted, "account_id", "closing_balance") == [
        ("good", -1.5),
        ("two\nlines", 2),
    ]
    assert collect_sorted_rows(extract.quarantined) == sorted(
        ("balance_snapshots.csv", text, *error)
        for text, error in invalid_records.items()
    )


def test_header_mismatch_raises_data_quality_error(spark, tmp_path):
    with pytest.raises(ChecksFailed, match="header does not conform"):
        load_balances(
            spark,
            tmp_path,
            "2026-06-30,1,1",
            HEADER,
            header="snapshot_date,closing_balance,account_id",
        )


def test_missing_column_raises_instead_of_returning_nulls(spark, empty_bank, out):
    store(
        read_table(spark, empty_bank, BALANCE_SNAPSHOTS),
        out / BALANCE_SNAPSHOTS.parquet_name,
    )
    read_table(spark, out.path, BALANCE_SNAPSHOTS)
    store(spark.range(1).toDF("row_id"), out / BALANCE_SNAPSHOTS.parquet_name)
    with pytest.raises(PySparkException, match="snapshot_date"):
        read_table(spark, out.path, BALANCE_SNAPSHOTS)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    file_names = ["a 100%+.txt", "b.txt"]
    for name in file_names:
        (tmp_path / name).write_text(
            "".join(f"{line_number}\n" for line_number in range(1, 501))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines_df = with_row_numbers(with_file_metadata(session.read.text(str(tmp_path))))
    expected = [
        (500 * file_index + n, name, n, str(n))
        for file_index, name in enumerate(file_names)
        for n in range(1, 501)
    ]
    assert (
        collect_sorted_rows(lines_df, "row_id", "file_name", "line_number", "value")
        == expected
    )


def test_store_replaces_table_only_on_success_and_keeps_backup(spark, out):
    store(spark.range(1), out / "table")
    with pytest.raises(PySparkException, match="stopped"):
        store(
            spark.range(9).where(assert_true(col("id") < 8, "stopped").isNull()),
            out / "table",
        )
    assert collect_sorted_rows(spark.read.parquet((out / "table").path)) == [(0,)]

    assert collect_sorted_rows(store(spark.range(5, 6), out / "table")) == [(5,)]
    (backup_name,) = (out / REPLACED_FOLDER).children()
    assert collect_sorted_rows(
        spark.read.parquet((out / REPLACED_FOLDER / backup_name).path)
    ) == [(0,)]


def test_staged_rows_are_not_visible_and_batch_replay_is_idempotent(spark, out):
    table = BatchTable(out)
    table.append(spark.range(2), batch=0, source="first")
    table.stage(spark.range(7, 9))
    table.append(spark.range(5), batch=0, source="replay")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(out.path), "id")
        == [(0,), (1,)]
    )
    assert table.notes(0)["source"] == "first"


def test_publish_fails_if_batch_already_exists(spark, out):
    table = BatchTable(out)
    staged_batch = table.stage(spark.range(1))
    table.append(spark.range(2), batch=0)
    with pytest.raises(FileExistsError):
        table.publish(staged_batch, batch=0)


def test_new_row_lookup_pushes_down_min_key_filter(spark, out):
    table = BatchTable(out)
    table.append(spark.range(100))
    new_rows_df = table.unseen(spark.range(98, 102), "id")
    assert "GreaterThanOrEqual(id,98)" in get_physical_plan(new_rows_df)
    assert collect_sorted_rows(new_rows_df) == [(100,), (101,)]


def test_small_batch_with_old_duplicate_does_not_shuffle_history(shuffling_spark, out):
    table = BatchTable(Location(shuffling_spark, out.path))
    table.append(shuffling_spark.range(100_000))
    new_rows_df = table.unseen(
        create_df(shuffling_spark, "id bigint", [(0,), (99_999,), (100_000,)]), "id"
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(new_rows_df)
    assert collect_sorted_rows(new_rows_df) == [(100_000,)]


def test_lookups_return_correct_rows_above_broadcast_threshold(spark, out, monkeypatch):
    monkeypatch.setattr(batches, "BROADCAST_ROWS", 2)
    table = UpsertTable(out, ["id"])
    incoming_df = create_df(spark, "id bigint", [(0,), (999,), (1_000,)])
    table.upsert(spark.range(1_000))
    assert collect_sorted_rows(table.unseen(incoming_df, "id")) == [(1_000,)]
    assert collect_sorted_rows(table.current(among=incoming_df)) == [(0,), (999,)]


def test_key_lookup_prunes_partitions(spark, out):
    table = UpsertTable(out, ["id", "part"], partition_by=["part"])
    table.upsert(spark.range(9).withColumn("part", col("id")))
    matched_df = table.current(
        among=create_df(spark, "id bigint, part bigint", [(0, 0), (8, 8)])
    )
    assert re.search(
        r"PartitionFilters: .*part#\w+ IN \((0,8|8,0)\)", get_physical_plan(matched_df)
    )
    assert collect_sorted_rows(matched_df) == [(0, 0), (8, 8)]


def test_upsert_keeps_latest_row_per_key_across_full_snapshots(spark, out):
    table = UpsertTable(out, ["key"], full_copy_every=2)
    expected = {}
    for version, keys in enumerate([["a", "d"], ["b"], ["d"], ["a", "c"]]):
        table.upsert(
            create_df(
                spark, "key string, version int", [(key, version) for key in keys]
            )
        )
        expected |= dict.fromkeys(keys, version)
        assert dict(table.current().collect()) == expected
    assert {Path(file).parent.name for file in table.current().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_working_space_cleans_up_only_its_own_scratch_dirs(spark):
    def materialize_and_get_dir():
        return Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        ).parent

    existing_dir = materialize_and_get_dir()
    with working_space(spark):
        scoped_dir = run_concurrently(spark, copy=materialize_and_get_dir)["copy"]
        assert scoped_dir.exists() and scoped_dir.is_relative_to(
            spark.conf.get(SHARED_FOLDER_SETTING)
        )
    assert existing_dir.exists() and not scoped_dir.exists()


def test_scratch_dir_requires_shared_storage_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_shared_table_dependency_is_built_once(spark):
    build_calls = []

    def build_base():
        build_calls.append("base")
        return spark.range(1)

    tables = Tables(
        base=build_base,
        left=lambda: tables.base,
        right=lambda: tables.base,
        unused=build_base,
    )
    tables.replace(extra=spark.range(2)).build(spark, ["base", "left", "right"])
    assert build_calls == ["base"]
