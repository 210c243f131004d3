-- Rule 1 switched off and rule 2 on; an edit of unknown id 999 is ignored.
SELECT id,
       CASE WHEN id = 1 THEN false WHEN id = 2 THEN true ELSE enabled END AS enabled,
       remark, advertisers, min_cost, max_cost, active_count, require_roas,
       operator, operation, check_hour, check_minute
FROM pause_rules
