-- A second run adds, per feed, the inactive tuples and those with a NULL key part.
SELECT submitter, week_end, submitted_at, active, {rerun_time} AS created_at, {user} AS created_by,
       {rerun_time} AS updated_at, {user} AS updated_by
FROM (SELECT DISTINCT submitter, week_end, submitted_at, active FROM scan_matched
      UNION ALL
      SELECT DISTINCT submitter, week_end, submitted_at, active FROM scan_unmatched) f
WHERE active IS NOT TRUE OR submitter IS NULL OR week_end IS NULL OR submitted_at IS NULL
