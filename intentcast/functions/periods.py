"""Time windows around a cutoff. Timestamps are timezone-naive, in the shop's local time."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from intentcast.functions.sql import array, literal

EVENT_DATE = "CAST(action_time AS DATE)"
AT_MIDNIGHT = f"action_time = CAST({EVENT_DATE} AS TIMESTAMP_NTZ)"

# A binary search over more days than this generates a method too large for the JIT compiler.
_COMPARED_DAYS = 48


@dataclass(frozen=True)
class Period:
    """The half-open interval [`start`, `end`), with both bounds at midnight."""

    start: date
    end: date

    @classmethod
    def before(cls, cutoff: date, days: int) -> Period:
        """Return the period of length `days` that ends at the cutoff."""
        return cls(cutoff - timedelta(days), cutoff)

    @classmethod
    def after(cls, cutoff: date, days: int) -> Period:
        """Return the period of length `days` that starts at the cutoff."""
        return cls(cutoff, cutoff + timedelta(days))

    @classmethod
    def spanning(cls, periods: Iterable[Period]) -> Period:
        """Return the shortest period that covers all the given periods."""
        starts, ends = zip(*((period.start, period.end) for period in periods))
        return cls(min(starts), max(ends))

    @property
    def condition(self) -> str:
        """A predicate for events in the period that can be pushed down to Parquet scans."""
        return f"action_time >= {midnight(self.start)} AND action_time < {midnight(self.end)}"

    @property
    def moment(self) -> str:
        """An event's time bucket within the period, at the granularity that cutoffs require.

        The bucket is twice the zero-based day index, plus 1 unless the event is exactly at midnight.
        A binary search over day boundaries is much cheaper than casting the timestamp to a date.
        """

        def bisect_days(days: range) -> str:
            mid = len(days) // 2
            pivot = midnight(self.start + timedelta(days[mid]))
            if not mid:
                return f"IF(action_time = {pivot}, {2 * days[0]}, {2 * days[0] + 1})"
            return f"IF(action_time < {pivot}, {bisect_days(days[:mid])}, {bisect_days(days[mid:])})"

        if 0 < (num_days := (self.end - self.start).days) <= _COMPARED_DAYS:
            return bisect_days(range(num_days))
        return f"(2 * datediff({EVENT_DATE}, {literal(self.start)}) + IF({AT_MIDNIGHT}, 0, 1))"


def midnight(day: date) -> str:
    """Return a TIMESTAMP_NTZ literal for the start of the day."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def daily_cutoffs(latest: date, count: int) -> list[date]:
    """Return `count` consecutive daily cutoffs ending at `latest`, in ascending order."""
    if count < 1:
        raise ValueError("at least one cutoff is needed")
    return [latest - timedelta(offset) for offset in reversed(range(count))]


def explode_cutoffs(day: str, days: int) -> str:
    """Explode `day` into one row per cutoff whose trailing window of `days` contains it."""
    return f"explode({array(f'date_add({day}, {offset})' for offset in range(1, days + 1))})"


def days_back(cutoff: str) -> str:
    """Return the calendar days from an event to the cutoff: 1 for any time on the previous day."""
    return f"datediff({cutoff}, {EVENT_DATE})"


def age_days(cutoff: str) -> str:
    """Return an event's age at the cutoff in full 24-hour periods.

    Events on the previous day have age 0, except those exactly at midnight, which have age 1.
    """
    return f"({days_back(cutoff)} - IF({AT_MIDNIGHT}, 0, 1))"
