"""Read-only reports for clerks, account managers and the financial close team."""
