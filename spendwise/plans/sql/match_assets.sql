-- Stored 720x1280 images.
SELECT id, assets_name, file_hash_sha256, asset_type, file_format, width, height, file_url, local_path
FROM local_assets
WHERE local_path IS NOT NULL AND asset_type = 'image' AND width = 720 AND height = 1280
