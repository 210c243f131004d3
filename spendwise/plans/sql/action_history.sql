-- The rule action log, newest first, with its total.
SELECT entry_id, stat_date, task_id, operation, campaign_id, cost, iaa, active_count,
       strftime(logged_at, '%Y-%m-%d %H:%M:%S') AS create_time,
       CAST(count(*) OVER () AS BIGINT) AS total
FROM ops_log
WHERE kind = 'rule_action'
ORDER BY entry_id DESC
