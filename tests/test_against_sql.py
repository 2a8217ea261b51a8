"""Check that every command with a reference SQL query matches DuckDB's result for that query.

Also validates the query plan of every table a command writes, including intermediate tables.
"""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cashweir.commands import discover_commands
from cashweir.crosscheck import SqlCatalog
from tests.comparing import assert_matches_sql
from tests.frames import assert_native_plan

ALL_COMMANDS = discover_commands()
SQL = SqlCatalog()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a serial run on such small tables would leave most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            ALL_COMMANDS[name](spark.newSession(), data_dir), SQL[name], data_dir
        )

    def get_checked_writer(df: DataFrame, original_getter=DataFrame.write.fget):
        assert_native_plan(df)
        return original_getter(df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with patch.object(
        DataFrame, "write", property(get_checked_writer)
    ), ThreadPoolExecutor(max_workers=5) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("tables", ["sample_bank", "awkward_bank", "empty_bank"])
@pytest.mark.parametrize("name", [name for name in ALL_COMMANDS if name in SQL])
def test_command_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
