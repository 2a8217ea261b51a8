"""Reference SQL queries for the reports, used to cross-check Spark's results in DuckDB.

Each ``sql`` folder holds the queries for its parent package, written for clarity rather than scale. A query
references the raw tables by name and declares its dependencies on other queries in a ``-- uses:`` line.
"""

from collections.abc import Iterator, Mapping
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


class SqlCatalog(Mapping[str, str]):
    """Maps each bundled ``.sql`` file's stem to a self-contained query. Extra folders add or override queries."""

    def __init__(self, *folders: Path) -> None:
        files = [
            file
            for folder in (Path(__file__).parent, *folders)
            for file in folder.rglob("*.sql")
        ]
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __getitem__(self, name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in self._steps(name)
        )
        return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"

    def __iter__(self) -> Iterator[str]:
        return iter(self._texts)

    def __len__(self) -> int:
        return len(self._texts)

    def _steps(self, name: str) -> list[str]:
        """Return the names of the query and its transitive dependencies in topological order."""
        lines = [
            line.removeprefix(USES_DIRECTIVE)
            for line in self._texts[name].splitlines()
            if line.startswith(USES_DIRECTIVE)
        ]
        dependencies = [
            cte_name
            for line in lines
            for dep in line.split(",")
            for cte_name in self._steps(dep.strip())
        ]
        return list(dict.fromkeys([*dependencies, name]))
