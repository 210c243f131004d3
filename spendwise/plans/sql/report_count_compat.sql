-- Number of current 'ALL' snapshot rows.
SELECT CAST(count(*) AS BIGINT) AS total
FROM spend_snapshots
WHERE record_date IN (DATE '2025-06-01', DATE '2025-05-31') AND country = 'ALL'
