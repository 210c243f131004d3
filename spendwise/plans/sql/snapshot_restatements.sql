-- Change of each snapshot row since the previous record day it was filed under.
WITH s AS (
  SELECT *,
         lag(record_date) OVER w AS prev_record_date,
         lag(cost) OVER w AS prev_cost,
         lag(iaa) OVER w AS prev_iaa,
         lag(active) OVER w AS prev_active
  FROM spend_snapshots
  WINDOW w AS (PARTITION BY advertiser_id, package_name, country, stat_date ORDER BY record_date)
)
SELECT advertiser_id, package_name, country, stat_date, record_date, prev_record_date,
       CAST(cost - prev_cost AS DECIMAL(18,6)) AS d_cost,
       CAST(iaa - prev_iaa AS DECIMAL(18,6)) AS d_iaa,
       CAST(active - prev_active AS BIGINT) AS d_active
FROM s
WHERE prev_record_date IS NOT NULL
  AND (cost <> prev_cost OR iaa <> prev_iaa OR active <> prev_active)
