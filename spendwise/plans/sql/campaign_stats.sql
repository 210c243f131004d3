-- Cost, iaa and activations of 2025-06-01 per package, campaign and
-- advertiser, given the spend facts as view spend_facts.
SELECT package_name, campaign_id, advertiser_id,
       CAST(sum(attribution_income_iaa) AS DECIMAL(18,6)) AS iaa,
       CAST(sum(cost) AS DECIMAL(18,6)) AS cost,
       CAST(sum(active_count) AS BIGINT) AS active
FROM spend_facts
WHERE stat_date = DATE '2025-06-01'
GROUP BY package_name, campaign_id, advertiser_id
