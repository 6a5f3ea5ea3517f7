"""Helpers for batch dates, which are always formatted as ``YYYY-MM-DD``."""

from datetime import UTC, date, datetime, timedelta


def resolve_batch_date(batch_date: str | None = None) -> str:
    """Normalize the date to ``YYYY-MM-DD``, defaulting to today in UTC if it is None or empty."""
    day = date.fromisoformat(batch_date) if batch_date else datetime.now(UTC).date()
    return day.isoformat()


def date_range(start_date: str, end_date: str) -> list[str]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    return [
        (start + timedelta(days=n)).isoformat() for n in range((end - start).days + 1)
    ]


def days_between(start_date: str, end_date: str) -> int:
    """Return the number of days from ``start_date`` to ``end_date``."""
    return (date.fromisoformat(end_date) - date.fromisoformat(start_date)).days
