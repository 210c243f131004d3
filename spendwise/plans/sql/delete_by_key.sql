-- Rules without ids 3, 4 and 999.
SELECT * FROM pause_rules WHERE id NOT IN (3, 4, 999)
