-- Per submitter and week: stores, submissions and lines by feed.
WITH l AS (
  SELECT 'm' AS f, * FROM scan_matched UNION ALL SELECT 'u', * FROM scan_unmatched
)
SELECT submitter, CAST(week_end AS DATE) AS week, count(DISTINCT store_id) AS stores,
       count(DISTINCT row(store_id, submitted_at)) AS submissions,
       count(*) FILTER (WHERE f = 'm') AS matched_lines,
       count(*) FILTER (WHERE f = 'u') AS unmatched_lines,
       count(*) FILTER (WHERE active IS NOT TRUE) AS inactive_lines
FROM l WHERE week_end IS NOT NULL
GROUP BY submitter, CAST(week_end AS DATE)
