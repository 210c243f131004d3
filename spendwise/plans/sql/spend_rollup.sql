-- Spend by advertiser, package, day and country (NULL country as UNKNOWN),
-- plus an 'ALL' row per advertiser, package and day, given the spend facts
-- as view spend_facts; rows with zero cost, active and iaa are dropped.
WITH f AS (
  SELECT advertiser_id, package_name, stat_date, coalesce(country, 'UNKNOWN') AS country,
         cost, install_count, active_count, attribution_income_iaa
  FROM spend_facts
), g AS (
  SELECT advertiser_id, package_name, country, stat_date,
         sum(cost) AS cost, sum(attribution_income_iaa) AS iaa,
         sum(active_count) AS active, sum(install_count) AS install_count
  FROM f GROUP BY advertiser_id, package_name, stat_date, country
  UNION ALL
  SELECT advertiser_id, package_name, 'ALL', stat_date,
         sum(cost), sum(attribution_income_iaa), sum(active_count), sum(install_count)
  FROM f GROUP BY advertiser_id, package_name, stat_date
)
SELECT advertiser_id, package_name, country, stat_date,
       CAST(cost AS DECIMAL(18,6)) AS cost, CAST(iaa AS DECIMAL(18,6)) AS iaa,
       CAST(active AS BIGINT) AS active, CAST(install_count AS BIGINT) AS install_count
FROM g
WHERE NOT (cost = 0 AND active = 0 AND iaa = 0)
