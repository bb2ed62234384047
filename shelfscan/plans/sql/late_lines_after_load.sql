-- Store submissions whose lines a retail load ignores, with the load time.
WITH {lines_cte},
g AS (SELECT submitter, store_id, week_end, submitted_at, count(*) AS lines FROM lines
      GROUP BY submitter, store_id, week_end, submitted_at),
ld AS (SELECT submitter, store_id, week_end, submitted_at, min(created_at) AS loaded_at
       FROM retail_reporting WHERE active GROUP BY submitter, store_id, week_end, submitted_at)
SELECT g.submitter, g.store_id, g.week_end, g.submitted_at, g.lines, ld.loaded_at
FROM g JOIN ld ON g.submitter = ld.submitter AND g.store_id = ld.store_id
     AND g.week_end = ld.week_end AND g.submitted_at = ld.submitted_at
