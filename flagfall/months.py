"""Calendar months, the granularity at which trips are published, loaded and replayed."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

LABEL_PATTERN = r"^([0-9]{4})-(0[1-9]|1[0-2])$"


class Month(NamedTuple):
    """The calendar month that identifies a source file. Use ``of`` or ``parse`` to validate user input."""

    year: int
    month: int

    @classmethod
    def of(cls, year: int, month: int) -> Month:
        if not 1 <= month <= 12:
            raise ValueError(f"month must lie in 1-12, got {month}")
        return cls(year, month)

    @classmethod
    def parse(cls, label: str) -> Month:
        match = re.fullmatch(LABEL_PATTERN, label)
        if match is None:
            raise ValueError(f"expected a month as YYYY-MM, got {label!r}")
        return cls.of(int(match[1]), int(match[2]))

    @classmethod
    def from_ordinal(cls, ordinal: int) -> Month:
        return cls(ordinal // 12, ordinal % 12 + 1)

    @property
    def ordinal(self) -> int:
        """Months since January of year 0, so consecutive months differ by one."""
        return self.year * 12 + self.month - 1

    @property
    def label(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        return self.shift(1).first_day - timedelta(days=1)

    def shift(self, months: int) -> Month:
        return Month.from_ordinal(self.ordinal + months)


def month_range(
    first_year: int, last_year: int, month_numbers: Iterable[int] = range(1, 13)
) -> list[Month]:
    """Return the given months of every year in an inclusive range, in chronological order."""
    month_numbers = sorted(set(month_numbers))
    if first_year > last_year:
        raise ValueError(f"year range {first_year}-{last_year} is reversed")
    if not month_numbers:
        raise ValueError("at least one month is required")
    return [
        Month.of(year, month)
        for year in range(first_year, last_year + 1)
        for month in month_numbers
    ]
