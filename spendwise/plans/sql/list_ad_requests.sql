-- Ad requests with advertiser labels, newest id first.
SELECT r.id, r.request_id, r.advertiser_id, a.remark, r.campaign_name, r.uid, r.campaign_id,
       strftime(r.create_time, '%Y-%m-%d %H:%M:%S') AS create_time
FROM ad_requests r
LEFT JOIN advertisers a ON a.advertiser_id = r.advertiser_id
ORDER BY r.id DESC
