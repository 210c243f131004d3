-- Daily spend of yesterday's snapshot (the spend half of the overview).
SELECT stat_date, CAST(sum(cost) AS DECIMAL(18,6)) AS cost
FROM spend_snapshots
WHERE record_date = DATE '2025-05-31' AND country = 'ALL'
GROUP BY stat_date
