-- Per group: the earliest time, the first day that brought it, and how many days brought an earlier time than before.
WITH {config_ctes}, {scope_cte},
days AS (
  SELECT r.store_id, s.company_id, r.category_id, CAST(r.created_at AS DATE) AS day, min(r.submitted_at) AS t
  FROM retail_reporting r JOIN scope s ON r.category_id = s.category_id AND r.submitted_at >= s.cutoff
  WHERE r.active GROUP BY ALL
),
steps AS (
  SELECT *, min(t) OVER (PARTITION BY store_id, company_id, category_id ORDER BY day
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM days
)
SELECT store_id, company_id, category_id, min(t) AS first_submitted_at, arg_min(day, (t, day)) AS found_on,
       count(*) FILTER (WHERE t < before) AS revisions
FROM steps GROUP BY ALL
