-- A run's accepted claims as one payment per supplier and currency.
SELECT supplier_id, total_cost_currency AS currency, legal_name, tax_payer_id, count(*) AS claim_count,
    CAST(sum(amount) AS DECIMAL(20, 2)) AS payable,
    CAST(sum(total_cost - amount) AS DECIMAL(20, 2)) AS adjustment,
    CAST(sum(total_cost) AS DECIMAL(20, 2)) AS expected_cost
FROM ${run_decisions} JOIN hotel_supplier s ON s.id = supplier_id
WHERE status_id = 5
GROUP BY supplier_id, total_cost_currency, legal_name, tax_payer_id
