-- Each supplier with all those that a chain of equal tax ids or names reaches.
WITH RECURSIVE spellings AS (
    SELECT id, unnest([
        'tax ' || nullif(upper(regexp_replace(tax_payer_id, '[^A-Za-z0-9]', '', 'g')), ''),
        'name ' || nullif(regexp_replace(trim(lower(legal_name), ' '), ' +', ' ', 'g'), '')
    ]) AS spelling
    FROM hotel_supplier
), reached(id, other) AS (
    SELECT id, id FROM hotel_supplier
    UNION
    SELECT r.id, b.id FROM reached r JOIN spellings a ON a.id = r.other JOIN spellings b USING (spelling)
)
SELECT id AS supplier_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
