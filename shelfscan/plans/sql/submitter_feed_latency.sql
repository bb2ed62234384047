-- Store weeks per submitter and month, on time or late by first arrival.
WITH {mm_cte},
l AS (SELECT * FROM scan_matched UNION ALL SELECT * FROM scan_unmatched),
w AS (
  SELECT submitter, store_id, week_end, min(submitted_at) AS first_at FROM l
  WHERE active AND store_id IS NOT NULL AND week_end IS NOT NULL AND submitted_at IS NOT NULL
  GROUP BY submitter, store_id, week_end
),
p AS (
  SELECT w.*, date_diff('day', CAST(w.week_end AS DATE), CAST(w.first_at AS DATE)) AS lag_days,
         m.code AS period_code
  FROM w LEFT JOIN mm m ON w.week_end BETWEEN m.start_at AND m.end_at
)
SELECT submitter, period_code, count(*) AS store_weeks,
       count(*) FILTER (WHERE lag_days <= {late_days}) AS on_time_weeks,
       count(*) FILTER (WHERE lag_days > {late_days}) AS late_weeks,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM p GROUP BY submitter, period_code
