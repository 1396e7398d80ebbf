"""Models for reconciliation planning and triage.

Models are stored as plain tables in the book and applied as column expressions, so scoring needs only a join and
arithmetic. Each job evaluates its model against a simple baseline on a time-based holdout set.
"""
