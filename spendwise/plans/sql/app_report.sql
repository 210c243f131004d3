-- The flagship report over current 'ALL' snapshot rows, given the derived
-- tables retention (per appkey and day) and earnings_rollup (per app, day
-- and ad type) as views beside the stored tables.
WITH cur AS (
  SELECT c.*, d.iaa AS first_day_iaa
  FROM spend_snapshots c
  LEFT JOIN spend_snapshots d
    ON d.advertiser_id = c.advertiser_id AND d.package_name = c.package_name
   AND d.country = c.country AND d.stat_date = c.stat_date AND d.record_date = d.stat_date
  WHERE c.record_date IN (DATE '2025-06-01', DATE '2025-05-31') AND c.country = 'ALL'
), j AS (
  SELECT cur.*, a.app_id, a.app_name, acc.remark, r.duration, r.r1
  FROM cur
  LEFT JOIN ad_apps a ON a.package_name = cur.package_name
  LEFT JOIN analytics_apps k ON k.package_name = cur.package_name
  LEFT JOIN retention r ON r.appkey = k.appkey AND r.stat_date = cur.stat_date
  LEFT JOIN ad_accounts acc ON acc.client_id = a.client_id
), e AS (
  SELECT app_id, sum(earnings) AS earnings FROM earnings_rollup WHERE ad_type = 'ALL' GROUP BY app_id
)
SELECT j.package_name, j.app_id, j.app_name, j.remark,
       CAST(sum(j.cost) AS DECIMAL(18,6)) AS cost,
       CAST(sum(j.active) AS BIGINT) AS active,
       CAST(sum(j.iaa) AS DECIMAL(18,6)) AS iaa,
       CAST(sum(j.first_day_iaa) AS DECIMAL(18,6)) AS first_day_iaa,
       CAST(round(avg(j.duration)) AS BIGINT) AS duration,
       avg(j.r1) AS r1,
       CAST(any_value(e.earnings) AS DECIMAL(18,6)) AS earnings
FROM j LEFT JOIN e ON e.app_id = j.app_id
GROUP BY j.package_name, j.app_id, j.app_name, j.remark
