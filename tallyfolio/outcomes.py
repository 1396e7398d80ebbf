"""Reconciliation outcome codes and names for claims."""

# Outcome codes, as stored in the ledger's status_id column.
CHECKOUT_PENDING = 1
WRONG_CURRENCY = 2
ERROR_TOLERANCE = 3
NOT_FOUND = 4
CONCILIATED = 5

# Outcome names, as used by the status views and the legacy schema.
NAMES = {
    CHECKOUT_PENDING: "CHECKOUT_PENDING",
    WRONG_CURRENCY: "WRONG_CURRENCY",
    ERROR_TOLERANCE: "ERROR_TOLERANCE",
    NOT_FOUND: "NOT_FOUND",
    CONCILIATED: "CONCILIATED",
}

# The status of a claim or order without a decision. It has no code.
PENDING = "PENDING"

CODES = list(NAMES)
RETRYABLE_CODES = [CHECKOUT_PENDING, NOT_FOUND]
DISPUTED_CODES = [WRONG_CURRENCY, ERROR_TOLERANCE]
REFUSED = [WRONG_CURRENCY, ERROR_TOLERANCE, NOT_FOUND]

# Outcomes of the tolerance check. Only their ledger rows record the order and the amount.
TOLERANCE_CHECKED_CODES = [ERROR_TOLERANCE, CONCILIATED]
