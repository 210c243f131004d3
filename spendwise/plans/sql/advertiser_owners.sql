-- Owners and the advertisers they own.
SELECT owner_uid AS uid, advertiser_id, remark FROM advertisers WHERE owner_uid IS NOT NULL
