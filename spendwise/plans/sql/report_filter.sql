-- Current rows of May for the listed countries (detail rows only).
SELECT advertiser_id, package_name, country, stat_date, record_date, cost, iaa, active, install_count
FROM spend_snapshots
WHERE record_date IN (DATE '2025-06-01', DATE '2025-05-31')
  AND stat_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
  AND country IN ('US', 'BR')
