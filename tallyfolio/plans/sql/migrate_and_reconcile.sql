-- The ledger-driven run, on the migrated rows in place of the current tables.
WITH moved AS (FROM ${migrate_legacy_tables} WHERE verdict = 'MIGRATED'),
    hotel_statement AS (
        FROM legacy_hotel_statement WHERE id IN (SELECT id FROM moved WHERE table_name = 'legacy_hotel_statement')
    ),
    payment_order AS (
        FROM legacy_payment_order WHERE id IN (SELECT id FROM moved WHERE table_name = 'legacy_payment_order')
    ),
    conciliation AS (FROM legacy_conciliation)
SELECT * FROM ${reconcile_claims}
