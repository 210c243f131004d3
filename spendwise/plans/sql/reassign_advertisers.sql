-- Owner 1 takes exactly advertisers 7300012 and 730010.
SELECT advertiser_id,
       CAST(CASE WHEN advertiser_id IN ('7300012', '730010') THEN 1
                 WHEN owner_uid = 1 THEN NULL
                 ELSE owner_uid END AS BIGINT) AS owner_uid,
       remark
FROM advertisers
