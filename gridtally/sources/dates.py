"""Ranges of settlement dates to load or read."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column

# Output data is published days late and restated for weeks, so each run reprocesses this window.
LOOKBACK_DAYS = 25


@dataclass(frozen=True)
class DateRange:
    """The dates from `first` to `last`, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def ending(cls, end_date: date, days: int = LOOKBACK_DAYS) -> DateRange:
        """Return the trailing window of `days` dates that ends on `end_date`."""
        if days < 1:
            raise ValueError(f"a lookback needs at least one day, not {days}")
        return cls(end_date - timedelta(days=days - 1), end_date)

    @classmethod
    def chosen(
        cls,
        from_date: date | None = None,
        to_date: date | None = None,
        lookback_days: int | None = None,
        today: date | None = None,
    ) -> DateRange:
        """Build a range from job arguments: either explicit bounds or a lookback from `today`.

        `today` defaults to the current UTC date.
        """
        if (from_date is None) != (to_date is None):
            raise ValueError("give both a from date and a to date, or neither")
        if (from_date is None) == (lookback_days is None):
            raise ValueError("give either lookback days or a from date and a to date")
        if lookback_days is None:
            return cls(from_date, to_date)
        return cls.ending(today or datetime.now(UTC).date(), lookback_days)

    def dates(self) -> list[date]:
        """Return every date in the range in ascending order."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def holds(self, iso_date: Column) -> Column:
        """Check if an ISO date is in range. String comparison allows Parquet predicate pushdown."""
        return iso_date.between(self.first.isoformat(), self.last.isoformat())
