"""Date partitioning for stored tables. Each partition value is the start date of a calendar period."""

import calendar
from collections.abc import Collection, Iterable
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc

from hangarcast.functions.calendar import day_of
from hangarcast.sources.stored_table import Partitioning


def add_days(day: date, days: int) -> date:
    """Add `days` to a date, clamping to the valid range so warehouse sentinel dates don't overflow."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


class Period(StrEnum):
    """Partition granularity. Updates rewrite every affected partition, so use shorter periods for larger fleets."""

    DAY = "day"
    WEEK = "week"
    MONTH = "month"

    def partitioning(
        self, time_col: str = "timeid", gather: bool = True
    ) -> Partitioning:
        day = day_of(time_col)
        return Partitioning(
            self.value, day if self is Period.DAY else trunc(day, self.value), gather
        )

    def first_day(self, day: date) -> date:
        if self is Period.MONTH:
            return day.replace(day=1)
        return day - timedelta(days=day.weekday()) if self is Period.WEEK else day

    def last_day(self, day: date) -> date:
        if self is Period.MONTH:
            return day.replace(day=calendar.monthrange(day.year, day.month)[1])
        return add_days(day, 6 - day.weekday()) if self is Period.WEEK else day

    def extended(self, partitions: Iterable[str], days: int) -> set[str]:
        """Return `partitions` plus the partitions covering the `days` days after each one ends."""
        end_dates = [
            self.last_day(date.fromisoformat(partition)) for partition in partitions
        ]
        return {
            self.first_day(add_days(end, offset)).isoformat()
            for end in end_dates
            for offset in range(days + 1)
        }

    def months(self, partitions: Iterable[str]) -> set[str]:
        """Return the start dates of the months that overlap `partitions`."""
        start_dates = list(map(date.fromisoformat, partitions))
        return {
            day.replace(day=1).isoformat()
            for day in (*start_dates, *map(self.last_day, start_dates))
        }

    def spanned_by(self, partitions: Collection[str], day: Column) -> Column:
        """Build a range filter on `day` from the earliest through the latest partition, for predicate pushdown."""
        if not partitions:
            return lit(False)
        return day.between(
            date.fromisoformat(min(partitions)),
            self.last_day(date.fromisoformat(max(partitions))),
        )
