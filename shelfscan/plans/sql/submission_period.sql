-- Month period holding each distinct store submission's time.
WITH {mm_cte},
subs AS (
  SELECT submitter, store_id, week_end, submitted_at FROM scan_matched
  UNION
  SELECT submitter, store_id, week_end, submitted_at FROM scan_unmatched
)
SELECT s.submitter, s.store_id, s.week_end, s.submitted_at, m.code AS period_code,
       m.start_at AS period_start
FROM subs s LEFT JOIN mm m ON s.submitted_at BETWEEN m.start_at AND m.end_at
