"""Date arguments for jobs and reports."""

import re
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column

from daybars.conventions import DEFAULT_WINDOW_DAYS

# Matches yyyyMMdd or yyyy-MM-dd, excluding the invalid year 0000.
DATE_PATTERN = "(?!0000)(?:[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})"


def parse_day(text: str | None = None) -> date:
    """Parse ``text`` as yyyyMMdd or yyyy-MM-dd, defaulting to today if it is None or empty."""
    if not text:
        return date.today()
    if not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"expected a date as yyyyMMdd or yyyy-MM-dd, got {text!r}")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class DateWindow:
    """A job's date range. Reports cover ``(start, end]``; downloads also include ``start``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str | None = None, end: str | None = None) -> Self:
        """Parse both bounds from strings. ``end`` defaults to today, ``start`` to 30 days before ``end``."""
        end_date = parse_day(end)
        return cls(
            parse_day(start) if start else end_date - timedelta(DEFAULT_WINDOW_DAYS),
            end_date,
        )

    def holds(self, date_col: Column) -> Column:
        """Check whether a date is in ``(start, end]``."""
        return (date_col > self.start) & (date_col <= self.end)


# Default window for the named queries (autumn 2020).
STUDY_WINDOW = DateWindow.parse("2020-10-19", "2020-11-17")
# Download windows for the study period and the follow-up run at the end of November.
STUDY_DOWNLOAD_WINDOWS = (STUDY_WINDOW, DateWindow.parse(end="2020-11-30"))
