"""Calendar and null-ordering conventions that differ between warehouses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, dayofweek, lit, pmod, weekday

_MONDAY, _SUNDAY = 0, 6


@dataclass(frozen=True)
class MartConventions:
    """Weekday numbering, first day of the week and null ordering used by the marts."""

    sunday_number: int
    first_weekday: int
    null_rates_first: bool

    def day_of_week(self, day: Column | str) -> Column:
        """Return the day-of-week number, starting at `sunday_number` on Sunday."""
        return (dayofweek(day) - 1 + self.sunday_number).cast("long")

    def week_start(self, day: Column | str) -> Column:
        """Return the first day of the week containing `day`."""
        return date_sub(day, pmod(weekday(day) - self.first_weekday, lit(7)))

    def week_of(self, day: date) -> list[date]:
        """Return the seven dates of the week containing `day`."""
        start_date = day - timedelta(days=(day.weekday() - self.first_weekday) % 7)
        return [start_date + timedelta(days=offset) for offset in range(7)]


LOCAL_CONVENTIONS = MartConventions(
    sunday_number=0, first_weekday=_MONDAY, null_rates_first=False
)
CLOUD_CONVENTIONS = MartConventions(
    sunday_number=1, first_weekday=_SUNDAY, null_rates_first=True
)
