-- The claims that the next run decides, with their orders and outcomes.
SELECT * FROM ${claims_judged} c
WHERE NOT EXISTS (FROM conciliation l WHERE l.hotel_statement_id = c.hotel_statement_id)
