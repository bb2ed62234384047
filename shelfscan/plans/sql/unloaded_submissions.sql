-- Store submissions without an active loaded row.
WITH {lines_cte}
SELECT submitter, store_id, week_end, submitted_at, count(*) AS lines
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM retail_reporting r WHERE r.active AND r.submitter = l.submitter
                    AND r.store_id = l.store_id AND r.week_end = l.week_end
                    AND r.submitted_at = l.submitted_at)
GROUP BY submitter, store_id, week_end, submitted_at
