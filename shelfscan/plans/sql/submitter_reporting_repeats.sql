-- Submitter keys recorded several times.
SELECT submitter, week_end, submitted_at, count(*) AS rows,
       count(*) FILTER (WHERE active) AS active_rows,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM submitter_reporting
GROUP BY submitter, week_end, submitted_at
HAVING count(*) >= 2
