-- The whole target after a restatement: rows that stay, rows withdrawn and rows added.
WITH {lines_cte}, {config_ctes}, {dim_cte}, {retail_ctes},
expected AS (
  SELECT DISTINCT submitter, store_id, week_end, submitted_at, category_id, own_reported, other_reported
  FROM (SELECT * FROM up UNION ALL SELECT * FROM pr)
),
sent AS (
  SELECT submitter, store_id, week_end, submitted_at FROM scan_matched
  UNION SELECT submitter, store_id, week_end, submitted_at FROM scan_unmatched
),
judged AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.active, r.submitter, r.store_id, r.week_end, r.submitted_at, r.category_id,
      r.own_reported, r.other_reported ORDER BY created_at, created_by, updated_at, updated_by) AS place,
    e.own_reported IS NOT NULL AS is_expected, s.found IS NOT NULL AS is_sent
  FROM retail_reporting r
  LEFT JOIN expected e ON e.submitter IS NOT DISTINCT FROM r.submitter AND e.store_id IS NOT DISTINCT FROM r.store_id
    AND e.week_end IS NOT DISTINCT FROM r.week_end AND e.submitted_at IS NOT DISTINCT FROM r.submitted_at
    AND e.category_id IS NOT DISTINCT FROM r.category_id AND e.own_reported = r.own_reported
    AND e.other_reported = r.other_reported
  LEFT JOIN (SELECT *, true AS found FROM sent) s ON s.submitter IS NOT DISTINCT FROM r.submitter
    AND s.store_id IS NOT DISTINCT FROM r.store_id AND s.week_end IS NOT DISTINCT FROM r.week_end
    AND s.submitted_at IS NOT DISTINCT FROM r.submitted_at
),
decided AS (
  SELECT *, active IS NOT TRUE OR NOT is_sent OR (is_expected AND place = 1) AS stays FROM judged
)
SELECT submitter, store_id, week_end, submitted_at, category_id, own_reported, other_reported,
       CASE WHEN stays THEN active ELSE false END AS active, created_at, created_by,
       CASE WHEN stays THEN updated_at ELSE {run_time} END AS updated_at,
       CASE WHEN stays THEN updated_by ELSE {user} END AS updated_by
FROM decided
UNION ALL
SELECT e.*, true, {run_time}, {user}, {run_time}, {user}
FROM (SELECT * FROM expected EXCEPT SELECT submitter, store_id, week_end, submitted_at, category_id, own_reported,
      other_reported FROM retail_reporting WHERE active) e
