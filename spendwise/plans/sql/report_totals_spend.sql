-- Spend totals of the current 'ALL' rows with first-day iaa.
SELECT CAST(sum(c.cost) AS DECIMAL(18,6)) AS cost, CAST(sum(c.active) AS BIGINT) AS active,
       CAST(sum(c.iaa) AS DECIMAL(18,6)) AS iaa, CAST(sum(d.iaa) AS DECIMAL(18,6)) AS first_day_iaa
FROM spend_snapshots c
LEFT JOIN spend_snapshots d
  ON d.advertiser_id = c.advertiser_id AND d.package_name = c.package_name
 AND d.country = c.country AND d.stat_date = c.stat_date AND d.record_date = d.stat_date
WHERE c.record_date IN (DATE '2025-06-01', DATE '2025-05-31') AND c.country = 'ALL'
