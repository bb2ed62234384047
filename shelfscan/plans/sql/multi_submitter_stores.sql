-- Store weeks reported by several submitters.
WITH l AS (SELECT * FROM scan_matched UNION ALL SELECT * FROM scan_unmatched)
SELECT store_id, CAST(week_end AS DATE) AS week, list_sort(list(DISTINCT submitter)) AS submitters
FROM l
WHERE active AND submitter IS NOT NULL AND store_id IS NOT NULL AND week_end IS NOT NULL
GROUP BY store_id, CAST(week_end AS DATE)
HAVING count(DISTINCT submitter) >= 2
