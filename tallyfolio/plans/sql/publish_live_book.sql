-- The totals of the status views before and after a run.
WITH grown AS (FROM conciliation UNION ALL BY NAME FROM ${reconcile_claims})
SELECT 'BEFORE' AS stage, * FROM ${view_totals}
UNION ALL
SELECT 'AFTER', * FROM (WITH conciliation AS (FROM grown) FROM ${view_totals})
