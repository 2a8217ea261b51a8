"""Temporary views that are refreshed when their underlying tables change.

Spark lists a table's files once, when a view over it is defined. This module tracks each view's source directory,
so that publishing a table in that directory refreshes the view's file listing.
"""

from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cashweir.sources.location import Location

_folders: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()
_lock = Lock()


def define_view(name: str, df: DataFrame, source_dir: Location) -> None:
    """Create or replace a temporary view over tables in ``source_dir``, and register it for refresh."""
    df.createOrReplaceTempView(name)
    with _lock:
        _folders.setdefault(source_dir.spark, {})[name] = source_dir.qualified()


def refresh_views(location: Location) -> None:
    """Refresh the views that depend on a table or directory that was just overwritten."""
    path = f"{location.qualified()}/"
    with _lock:
        for spark, dirs_by_view in _folders.items():
            for name, source_dir in dirs_by_view.items():
                if path.startswith(f"{source_dir}/") and spark.catalog.tableExists(
                    name
                ):
                    spark.catalog.refreshTable(name)
