-- Snapshot rows recorded on the run day (2025-06-01) or the day before.
SELECT advertiser_id, package_name, country, stat_date, record_date, cost, iaa, active, install_count
FROM spend_snapshots
WHERE record_date IN (DATE '2025-06-01', DATE '2025-05-31')
