-- Payback curve per package by age of the snapshot in days.
SELECT package_name,
       CAST(record_date - stat_date AS INTEGER) AS age,
       CAST(count(DISTINCT stat_date) AS BIGINT) AS cohorts,
       CAST(sum(cost) AS DECIMAL(18,6)) AS cost,
       CAST(sum(iaa) AS DECIMAL(18,6)) AS iaa,
       CASE WHEN sum(cost) > 0 THEN CAST(sum(iaa) / sum(cost) AS DOUBLE) ELSE 0.0 END AS roas
FROM spend_snapshots
WHERE country = 'ALL'
GROUP BY package_name, record_date - stat_date
