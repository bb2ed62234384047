-- Distinct submitter tuples per feed with their line counts.
SELECT 'scan_matched' AS feed, submitter, week_end, submitted_at, active, count(*) AS lines
FROM scan_matched GROUP BY submitter, week_end, submitted_at, active
UNION ALL
SELECT 'scan_unmatched', submitter, week_end, submitted_at, active, count(*)
FROM scan_unmatched GROUP BY submitter, week_end, submitted_at, active
