"""Data quality checks for constraints that Parquet does not enforce, and ledger audits."""
