-- Stored assets named with 'Merge', as png or jpg, of 720x1280 or 1080x1920.
SELECT id, assets_name, file_hash_sha256, asset_type, file_format, width, height, file_url, local_path
FROM local_assets
WHERE local_path IS NOT NULL
  AND strpos(assets_name, 'Merge') > 0
  AND file_format IN ('png', 'jpg')
  AND ((width = 720 AND height = 1280) OR (width = 1080 AND height = 1920))
ORDER BY id
