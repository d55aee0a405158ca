"""The default reporting period for jobs. No job depends on the system clock."""

from datetime import date

FIRST_MONTH = date(2025, 10, 1)
LATEST_MONTH = date(2026, 3, 1)
LAST_DAY = date(2026, 3, 31)
