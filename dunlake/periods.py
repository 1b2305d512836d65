"""Default reporting dates. Every job that uses one takes it as an argument."""

from __future__ import annotations

from datetime import date, timedelta

# Start and end of the reporting period, inclusive.
PERIOD_START = date(2024, 1, 1)
CUTOFF = date(2025, 12, 31)

# Last day of model training data; the following quarter is the holdout period.
TRAINING_CUTOFF = date(2025, 9, 30)


def month_end(base_date: date, month_offset: int = 0) -> date:
    """Return the last day of the month `month_offset` months after `base_date`."""
    year, month = divmod(base_date.year * 12 + base_date.month + month_offset, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return every month-end date from the month of `start_date` through the month of `end_date`."""
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return [month_end(start_date, offset) for offset in range(num_months)]
