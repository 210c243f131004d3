-- Rules due at 2025-06-01 10:30.
SELECT r.*
FROM pause_rules r
WHERE r.enabled AND r.advertisers IS NOT NULL
  AND (r.check_hour IS NULL OR NOT EXISTS (
        SELECT 1 FROM ops_log l
        WHERE l.kind = 'rule_run' AND l.task_id = r.id AND l.stat_date = DATE '2025-06-01'))
  AND (r.check_hour IS NULL OR r.check_minute IS NULL OR (r.check_hour = 10 AND r.check_minute <= 30))
