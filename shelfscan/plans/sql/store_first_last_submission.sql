-- Per store: first and last submission, weeks, submitters and lines.
WITH l AS (SELECT * FROM scan_matched UNION ALL SELECT * FROM scan_unmatched)
SELECT store_id, min(submitted_at) AS first_at, max(submitted_at) AS last_at,
       count(DISTINCT CAST(week_end AS DATE)) AS weeks, count(DISTINCT submitter) AS submitters,
       count(*) AS lines
FROM l WHERE active AND store_id IS NOT NULL
GROUP BY store_id
