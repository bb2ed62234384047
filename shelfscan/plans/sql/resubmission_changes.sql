-- Materials that each resubmission of a store week added and dropped.
WITH l AS (
  SELECT submitter, store_id, CAST(week_end AS DATE) AS week, submitted_at, material_id
  FROM (SELECT * FROM scan_matched UNION ALL SELECT * FROM scan_unmatched)
  WHERE active AND submitter IS NOT NULL AND store_id IS NOT NULL AND week_end IS NOT NULL
    AND submitted_at IS NOT NULL
),
s AS (SELECT DISTINCT submitter, store_id, week, submitted_at FROM l),
p AS (
  SELECT a.submitter, a.store_id, a.week, a.submitted_at, max(b.submitted_at) AS previous_at
  FROM s a JOIN s b ON b.submitter = a.submitter AND b.store_id = a.store_id AND b.week = a.week
       AND b.submitted_at < a.submitted_at
  GROUP BY ALL
),
m AS (
  SELECT p.submitter, p.store_id, p.week, p.submitted_at, p.previous_at, l.material_id,
         bool_or(l.submitted_at = p.submitted_at) AS now, bool_or(l.submitted_at = p.previous_at) AS before
  FROM p JOIN l ON l.submitter = p.submitter AND l.store_id = p.store_id AND l.week = p.week
       AND l.submitted_at IN (p.submitted_at, p.previous_at)
  GROUP BY ALL
)
SELECT submitter, store_id, week, submitted_at, previous_at,
       coalesce(list(material_id ORDER BY material_id) FILTER (material_id IS NOT NULL AND NOT before), []) AS added,
       coalesce(list(material_id ORDER BY material_id) FILTER (material_id IS NOT NULL AND NOT now), []) AS dropped,
       count(material_id) FILTER (now AND before) AS kept
FROM m
GROUP BY submitter, store_id, week, submitted_at, previous_at
