-- Missing weeks on each store's 7-day grid.
WITH l AS (SELECT * FROM scan_matched UNION ALL SELECT * FROM scan_unmatched),
w AS (SELECT DISTINCT store_id, CAST(week_end AS DATE) AS week FROM l
      WHERE active AND store_id IS NOT NULL AND week_end IS NOT NULL),
span AS (SELECT store_id, min(week) AS w0, max(week) AS w1 FROM w GROUP BY store_id),
expected AS (
  SELECT store_id, CAST(unnest(generate_series(w0, w1, INTERVAL 7 DAY)) AS DATE) AS missing_week
  FROM span
)
SELECT e.store_id, e.missing_week FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.store_id = e.store_id AND w.week = e.missing_week)
