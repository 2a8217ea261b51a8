"""Fault injection helpers that interrupt a job in the middle of a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from cashweir.sources.batches import BatchTable
from cashweir.sources.location import Location


@contextmanager
def stopped_before_publishing(table_name: str) -> Iterator[None]:
    """Inject and expect a failure after a batch of the table is written but before it is published."""
    original_publish = BatchTable.publish

    def failing_publish(table: BatchTable, *args, **kwargs):
        if table.location.path.endswith(f"/{table_name}"):
            raise InterruptedError("planned stop")
        return original_publish(table, *args, **kwargs)

    with patch.object(BatchTable, "publish", failing_publish), pytest.raises(
        Exception, match="planned stop"
    ):
        yield


@contextmanager
def stopped_between_renames(name: str) -> Iterator[None]:
    """Inject and expect a failure after a directory's old version is moved away but before the new one is moved in."""
    original_move_to = Location.move_to

    def failing_move_to(source: Location, target: Location) -> None:
        if target.name == name:
            raise KeyboardInterrupt
        original_move_to(source, target)

    with patch.object(Location, "move_to", failing_move_to), pytest.raises(
        KeyboardInterrupt
    ):
        yield
