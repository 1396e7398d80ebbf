-- Every filled value of the text dump, with its problem if it has one.
WITH cells AS (
    SELECT 'import_supplier' AS table_name, 10 AS status_width, *
    FROM (UNPIVOT import_supplier ON COLUMNS(* EXCLUDE line_no) INTO NAME column_name VALUE raw_value)
    UNION ALL
    SELECT 'import_payment_order', 20, *
    FROM (UNPIVOT import_payment_order ON COLUMNS(* EXCLUDE line_no) INTO NAME column_name VALUE raw_value)
    UNION ALL
    SELECT 'import_hotel_statement', 200, *
    FROM (UNPIVOT import_hotel_statement ON COLUMNS(* EXCLUDE line_no) INTO NAME column_name VALUE raw_value)
)
SELECT table_name, line_no, column_name, raw_value, trim(raw_value, ' ') AS bare,
    CASE
        WHEN column_name IN ('id', 'supplier_id') THEN CASE
            WHEN NOT regexp_full_match(bare, '[0-9]+') THEN 'BAD_NUMBER'
            WHEN length(ltrim(bare, '0')) > 10 THEN 'OUT_OF_RANGE' END
        WHEN column_name IN ('amount', 'total_amount', 'total_cost') OR column_name LIKE '%tolerance%' THEN CASE
            WHEN NOT regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?') THEN 'BAD_NUMBER'
            WHEN regexp_matches(ltrim(bare, '-0'), '^([0-9]{9}|99999999\.99[5-9])') THEN 'OUT_OF_RANGE' END
        WHEN column_name IN ('checkin', 'checkout', 'created', 'modified') THEN CASE
            WHEN NOT regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                OR bare LIKE '0000%' OR TRY_CAST(bare AS TIMESTAMP) IS NULL THEN 'BAD_TIME' END
        WHEN strlen(rtrim(raw_value, ' ')) > CASE column_name
            WHEN 'record_locator' THEN 6 WHEN 'statement_locator' THEN 20 WHEN 'legal_name' THEN 100
            WHEN 'tax_payer_id' THEN 20 WHEN 'country' THEN 2 WHEN 'conciliation_criteria' THEN 10
            WHEN 'status' THEN status_width ELSE 3 END THEN 'TOO_LONG'
    END AS problem
FROM cells
WHERE raw_value <> ''
