-- Store weeks a submitter sent more than once.
WITH l AS (SELECT * FROM scan_matched UNION ALL SELECT * FROM scan_unmatched)
SELECT submitter, store_id, CAST(week_end AS DATE) AS week,
       count(DISTINCT submitted_at) AS submissions, min(submitted_at) AS first_at,
       max(submitted_at) AS last_at
FROM l
WHERE active AND submitter IS NOT NULL AND store_id IS NOT NULL AND week_end IS NOT NULL
  AND submitted_at IS NOT NULL
GROUP BY submitter, store_id, CAST(week_end AS DATE)
HAVING count(DISTINCT submitted_at) >= 2
