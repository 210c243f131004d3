-- Days of the look-back windows the load ledger lacks, as of 2025-06-01.
WITH days AS (
  SELECT 'spend' AS source, CAST(d AS DATE) AS stat_date, 'run' AS mode
  FROM range(DATE '2025-03-03', DATE '2025-06-01', INTERVAL 1 DAY) t(d)
  UNION ALL
  SELECT 'earnings', CAST(d AS DATE), 'day'
  FROM range(DATE '2025-03-03', DATE '2025-06-01', INTERVAL 1 DAY) t(d)
  UNION ALL
  SELECT 'retention', CAST(d AS DATE), 'run'
  FROM range(DATE '2025-05-01', DATE '2025-06-01', INTERVAL 1 DAY) t(d)
)
SELECT source, stat_date FROM days
WHERE (mode = 'day' AND NOT EXISTS (
         SELECT 1 FROM ops_log l WHERE l.kind = days.source AND l.stat_date = days.stat_date))
   OR (mode = 'run' AND NOT EXISTS (
         SELECT 1 FROM ops_log l WHERE l.kind = days.source AND l.stat_date = DATE '2025-06-01'))
