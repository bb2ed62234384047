-- Store submissions sent long after their week end.
WITH l AS (SELECT * FROM scan_matched UNION ALL SELECT * FROM scan_unmatched),
s AS (SELECT submitter, store_id, week_end, submitted_at, count(*) AS lines FROM l
      WHERE active GROUP BY submitter, store_id, week_end, submitted_at)
SELECT submitter, store_id, week_end, submitted_at,
       CAST(date_diff('day', CAST(week_end AS DATE), CAST(submitted_at AS DATE)) AS INTEGER) AS lag_days,
       lines
FROM s
WHERE week_end IS NOT NULL AND submitted_at IS NOT NULL
  AND date_diff('day', CAST(week_end AS DATE), CAST(submitted_at AS DATE)) > {late_days}
