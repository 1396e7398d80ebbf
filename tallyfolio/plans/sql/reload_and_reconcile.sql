-- The statement run, on the loaded lines in place of the stored tables.
WITH loaded AS MATERIALIZED (FROM ${judged_lines} WHERE verdict = 'LOADED'),
    hotel_supplier AS (FROM loaded WHERE table_name = 'import_supplier'),
    legacy_payment_order AS (FROM loaded WHERE table_name = 'import_payment_order'),
    legacy_hotel_statement AS (FROM loaded WHERE table_name = 'import_hotel_statement'),
    legacy_conciliation AS (FROM loaded WHERE false)
SELECT * FROM ${reconcile_legacy_statements}
