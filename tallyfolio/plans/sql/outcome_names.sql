-- The five outcome codes with their names and their labels in the audit trail.
SELECT * FROM (VALUES
    (1, 'CHECKOUT_PENDING', 'Checkout Pending'),
    (2, 'WRONG_CURRENCY', 'Wrong Currency'),
    (3, 'ERROR_TOLERANCE', 'Error Tolerance'),
    (4, 'NOT_FOUND', 'Not Found'),
    (5, 'CONCILIATED', 'Conciliated')
) names(code, name, label)
