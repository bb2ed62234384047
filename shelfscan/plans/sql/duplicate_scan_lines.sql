-- Identical lines within a feed.
SELECT 'scan_matched' AS feed, submitter, store_id, week_end, submitted_at, material_id, active,
       count(*) AS copies
FROM scan_matched GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'scan_unmatched', submitter, store_id, week_end, submitted_at, material_id, active, count(*)
FROM scan_unmatched GROUP BY ALL HAVING count(*) >= 2
