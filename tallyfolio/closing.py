"""Dates of the 2024 year-end close, used as defaults by the built-in queries."""

from datetime import date, datetime

# As-of timestamp for claim reconciliation and aging.
RUN_TIME = datetime(2025, 1, 1)

# Date range of the missed nightly runs to backfill.
FIRST_MISSED_RUN = date(2024, 9, 1)
LAST_MISSED_RUN = date(2025, 1, 1)

# Bookings paid before this timestamp are archived.
ARCHIVE_CUTOFF = datetime(2024, 7, 1)

# Each model is trained on rows created before its cutoff and evaluated on later rows.
REJECTION_CUTOFF = datetime(2024, 6, 1)
BILLING_DELAY_CUTOFF = datetime(2024, 7, 1)
MATCHING_CUTOFF = datetime(2024, 11, 1)
FORECAST_CUTOFF = date(2024, 11, 4)
