-- What a reload makes of each dump line.
WITH judged AS ${judged_lines}
SELECT table_name, line_no, j.verdict, l.id, l.supplier_id, l.record_locator,
    coalesce(l.amount, l.total_cost, l.conciliation_tolerance_max) AS amount, l.created
FROM judged j
LEFT JOIN (FROM judged WHERE verdict = 'LOADED') l USING (table_name, line_no)
