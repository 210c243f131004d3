-- Earnings per app, day and ad type plus an 'ALL' row per app and day,
-- given the earnings facts as view earnings_facts.
SELECT app_id, stat_date, ad_type,
       CAST(sum(earnings) AS DECIMAL(18,6)) AS earnings,
       CAST(sum(reached_ad_requests) AS BIGINT) AS reached_ad_requests,
       CAST(sum(matched_reached_ad_requests) AS BIGINT) AS matched_reached_ad_requests,
       CAST(sum(show_count) AS BIGINT) AS show_count,
       CAST(sum(click_count) AS BIGINT) AS click_count
FROM earnings_facts GROUP BY app_id, stat_date, ad_type
UNION ALL
SELECT app_id, stat_date, 'ALL',
       CAST(sum(earnings) AS DECIMAL(18,6)), CAST(sum(reached_ad_requests) AS BIGINT),
       CAST(sum(matched_reached_ad_requests) AS BIGINT), CAST(sum(show_count) AS BIGINT),
       CAST(sum(click_count) AS BIGINT)
FROM earnings_facts GROUP BY app_id, stat_date
