-- The flagship report per day and analytics appkey, given the derived
-- views retention, earnings_rollup and daily_activity.
WITH cur AS (
  SELECT c.*, d.iaa AS first_day_iaa
  FROM spend_snapshots c
  LEFT JOIN spend_snapshots d
    ON d.advertiser_id = c.advertiser_id AND d.package_name = c.package_name
   AND d.country = c.country AND d.stat_date = c.stat_date AND d.record_date = d.stat_date
  WHERE c.record_date IN (DATE '2025-06-01', DATE '2025-05-31') AND c.country = 'ALL'
), j AS (
  SELECT cur.*, a.app_id, a.app_name, acc.remark, k.appkey, r.duration, r.r1
  FROM cur
  LEFT JOIN ad_apps a ON a.package_name = cur.package_name
  LEFT JOIN analytics_apps k ON k.package_name = cur.package_name
  LEFT JOIN retention r ON r.appkey = k.appkey AND r.stat_date = cur.stat_date
  LEFT JOIN ad_accounts acc ON acc.client_id = a.client_id
), g AS (
  SELECT stat_date, appkey, package_name, app_id, app_name, remark,
         CAST(sum(cost) AS DECIMAL(18,6)) AS cost, CAST(sum(active) AS BIGINT) AS active,
         CAST(sum(iaa) AS DECIMAL(18,6)) AS iaa, CAST(sum(first_day_iaa) AS DECIMAL(18,6)) AS first_day_iaa,
         CAST(round(avg(duration)) AS BIGINT) AS duration, avg(r1) AS r1
  FROM j GROUP BY stat_date, appkey, package_name, app_id, app_name, remark
)
SELECT g.stat_date, g.appkey, g.package_name, g.app_id, g.app_name, g.remark, g.cost, g.active, g.iaa,
       g.first_day_iaa, g.duration, g.r1,
       CAST(e.earnings AS DECIMAL(18,6)) AS earnings,
       CAST(e.reached_ad_requests AS BIGINT) AS reached_ad_requests,
       CAST(e.matched_reached_ad_requests AS BIGINT) AS matched_reached_ad_requests,
       CAST(e.show_count AS BIGINT) AS show_count, CAST(e.click_count AS BIGINT) AS click_count,
       CAST(t.activityUsers AS BIGINT) AS activityUsers, CAST(t.newUsers AS BIGINT) AS newUsers
FROM g
LEFT JOIN earnings_rollup e ON e.app_id = g.app_id AND e.stat_date = g.stat_date AND e.ad_type = 'ALL'
LEFT JOIN daily_activity t ON t.appkey = g.appkey AND t.stat_date = g.stat_date
