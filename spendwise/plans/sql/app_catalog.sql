-- Apps with their analytics appkeys.
SELECT a.id, a.app_id, a.app_name, a.client_id, a.package_name, a.icon, k.appkey
FROM ad_apps a
LEFT JOIN analytics_apps k ON k.package_name = a.package_name
