"""Reporting periods."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"a period cannot start on {self.first_day} and end on {self.last_day}"
            )

    def __str__(self) -> str:
        return f"{self.first_day}/{self.last_day}"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse an ISO interval such as ``2025-07-01/2026-06-30``."""
        first_day, last_day = text.split("/")
        return cls(date.fromisoformat(first_day), date.fromisoformat(last_day))

    @classmethod
    def months_ending(cls, day: date, num_months: int) -> "Period":
        """Return a period of ``num_months`` full calendar months, ending with the month of ``day``."""
        return cls(
            month_start(day, 1 - num_months), month_start(day, 1) - timedelta(days=1)
        )

    @property
    def day_count(self) -> int:
        """The number of days in the period."""
        return (self.last_day - self.first_day).days + 1

    @property
    def months(self) -> list[date]:
        """The first day of every month that overlaps the period, in order."""
        month_diff = (
            (self.last_day.year - self.first_day.year) * 12
            + self.last_day.month
            - self.first_day.month
        )
        return [month_start(self.first_day, offset) for offset in range(month_diff + 1)]

    @property
    def month_labels(self) -> list[str]:
        """The period's :attr:`months` formatted as ``yyyy-MM``."""
        return [month.isoformat()[:7] for month in self.months]

    def contains(self, column: str) -> Column:
        """Return whether a date column falls within the period, or null if the date is null."""
        return col(column).between(self.first_day, self.last_day)

    def month_index(self, column: str) -> Column:
        """Return the zero-based index of a date column's month in :attr:`months`."""
        return (
            F.year(column) * 12
            + F.month(column)
            - (self.first_day.year * 12 + self.first_day.month)
        )


REPORTING_YEAR = Period(date(2025, 7, 1), date(2026, 6, 30))
