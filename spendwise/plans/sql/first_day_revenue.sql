-- Current snapshot rows with the iaa filed on their own stat day.
SELECT c.advertiser_id, c.package_name, c.country, c.stat_date, c.record_date,
       c.cost, c.iaa, c.active, d.iaa AS first_day_iaa
FROM spend_snapshots c
LEFT JOIN spend_snapshots d
  ON d.advertiser_id = c.advertiser_id AND d.package_name = c.package_name
 AND d.country = c.country AND d.stat_date = c.stat_date AND d.record_date = d.stat_date
WHERE c.record_date IN (DATE '2025-06-01', DATE '2025-05-31')
