-- Apps without a package.
SELECT id, app_id, app_name, client_id, icon FROM ad_apps WHERE package_name IS NULL
