-- An expression: the ledger columns that depend on the outcome, as a struct.
{
    payment_order_id: if(status_id IN (3, 5), order_id, NULL),
    conciliated_amount: if(status_id IN (3, 5), amount, NULL),
    conciliated_amount_currency: if(status_id IN (3, 5), currency, NULL),
    adjustment_amount: CAST(if(status_id = 5, total_cost - amount, NULL) AS DECIMAL(10, 2)),
    adjustment_amount_currency: if(status_id = 5, currency, NULL)
}
