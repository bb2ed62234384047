-- Stores per submitter and week against the median of its last eight reported weeks.
WITH s AS (
  SELECT submitter, CAST(week_end AS DATE) AS week, count(DISTINCT store_id) AS stores
  FROM (SELECT * FROM scan_matched UNION ALL SELECT * FROM scan_unmatched)
  WHERE active AND submitter IS NOT NULL AND store_id IS NOT NULL AND week_end IS NOT NULL
  GROUP BY ALL
),
u AS (
  SELECT *, median(stores) OVER (PARTITION BY submitter ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
              AS usual_stores
  FROM s
)
SELECT submitter, week, stores, CAST(usual_stores AS DOUBLE) AS usual_stores,
       coalesce(stores * 2 < usual_stores, false) AS incomplete
FROM u
