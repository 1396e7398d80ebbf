-- Each ledger row of a paid run beside its trail and its payment.
SELECT id, hotel_statement_id, l.status_id, l.payment_order_id, conciliated_amount, adjustment_amount,
    t.supplier_id, t.record_locator, t.payment_order_id AS matched_order_id, label,
    if(l.status_id = 5, d.amount, NULL) AS paid_amount, r.currency AS paid_currency, r.payable AS payment_total
FROM ${reconcile_claims} l
JOIN ${audit_trail} t USING (hotel_statement_id)
JOIN ${run_decisions} d USING (hotel_statement_id)
LEFT JOIN ${supplier_remittance} r
    ON r.supplier_id = if(l.status_id = 5, d.supplier_id, NULL) AND r.currency IS NOT DISTINCT FROM d.total_cost_currency
